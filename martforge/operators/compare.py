"""Diff two snapshots of a table. All comparisons are null-safe, and NaN equals NaN."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct, to_json
from pyspark.sql.types import StructField, StructType

from martforge.functions.names import quoted_col, quote_identifier
from martforge.operators.joins import key_columns

IS_ADDED = "_is_added"


def to_comparable(schema: StructType) -> Column:
    """Pack the schema's columns into a comparable struct. Spark cannot compare maps, so they are serialized to JSON."""

    def to_column(field: StructField) -> Column:
        return (
            to_json(quoted_col(field.name))
            if "map<" in field.dataType.simpleString()
            else quoted_col(field.name)
        )

    return struct(*(to_column(field).alias(field.name) for field in schema))


def diff_by_key(old: DataFrame, new: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Return one row per inserted, updated or deleted key, comparing the columns of ``new``.

    Keys must be unique on each side. The result holds the key and the structs ``old`` and ``new``; ``old``
    is null for inserts and ``new`` is null for deletes.
    """
    keys = [quote_identifier(name) for name in key_columns(key)]
    values_sql = ", ".join(
        name for name in map(quote_identifier, new.columns) if name not in keys
    )
    before = old.selectExpr(*keys, f"struct({values_sql}) AS old").alias("before")
    after = new.selectExpr(*keys, f"struct({values_sql}) AS new").alias("after")
    return (
        before.join(
            after,
            expr(" AND ".join(f"before.{name} <=> after.{name}" for name in keys)),
            "full",
        )
        .where("NOT (old <=> new)")
        .selectExpr(
            *(f"coalesce(before.{name}, after.{name}) AS {name}" for name in keys),
            "old",
            "new",
        )
    )


def diff_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the added and removed rows, with ``IS_ADDED`` true for those from ``new``. Each side is scanned once."""
    combined = new.withColumn("_weight", lit(1)).unionByName(
        old.withColumn("_weight", lit(-1))
    )
    columns = [quote_identifier(name) for name in new.columns]
    return (
        combined.groupBy(*columns)
        .agg(F.sum("_weight").alias("_weight"))
        .where("_weight != 0")
        .selectExpr(*columns, f"_weight > 0 AS {IS_ADDED}")
    )
