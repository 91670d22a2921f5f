"""Salted join that handles key skew without relying on adaptive query execution."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from martforge.functions.names import make_unique_column_name

# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
_MAX_SALTED_KEYS = 1000
_ROWS_PER_SALT = 100


def _salts_per_key(counts: DataFrame, key: str, output_column: str) -> DataFrame:
    num_partitions = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_keys_df = (
        counts.where(col("count") > _ROWS_PER_SALT)
        .orderBy(desc("count"), key)
        .limit(_MAX_SALTED_KEYS)
    )
    return hot_keys_df.select(
        key,
        least(ceil(col("count") / _ROWS_PER_SALT), lit(num_partitions)).alias(
            output_column
        ),
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    counts: DataFrame,
    spread_by: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting hot keys to distribute their rows across tasks.

    ``counts`` has the columns ``key`` and ``count``, giving the approximate row count per key in ``rows``. The salt
    is a hash of the input partition ID and the ``spread_by`` columns, so identical rows are also distributed and
    task retries assign the same salts.
    """
    salt_column = make_unique_column_name("salt", rows, table)
    hot_keys_df = broadcast(_salts_per_key(counts, key, salt_column))
    num_salts = coalesce(col(salt_column), lit(1))
    salted_df = rows.join(hot_keys_df, key, "left").withColumn(
        salt_column, pmod(xxhash64(spark_partition_id(), *spread_by), num_salts)
    )
    replicated_df = table.join(hot_keys_df, key, "left").withColumn(
        salt_column, explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [key, salt_column], how).drop(salt_column)
