"""Collapse exact duplicates so that each deduplication algorithm processes them as a single record."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    first,
    min_by,
    monotonically_increasing_id,
    sha2,
    struct,
    to_json,
    unhex,
)

from martforge.llm.support.columns import text_or_empty


def text_hash_key() -> Column:
    """Return the SHA-256 digest of the text, used as its deduplication key."""
    return unhex(sha2(text_or_empty(), 256))


def collapse_exact_duplicates(
    df: DataFrame, key: Column, id_column: str, **columns: Column
) -> DataFrame:
    """Return one row per ``key`` with its row ``count``, its minimum id as ``first_id``, and the given columns.

    Each row gets a surrogate id, ``node``. It is non-deterministic, so the result must be materialised before use.
    """
    aliased_columns = [column.alias(name) for name, column in columns.items()]
    keyed = df.select(key.alias("key"), col(id_column).alias("id"), *aliased_columns)
    deduplicated = keyed.groupBy("key").agg(
        F.min("id").alias("first_id"),
        count("*").alias("count"),
        *[first(name).alias(name) for name in columns]
    )
    return deduplicated.withColumn("node", monotonically_increasing_id())


def join_canonical_docs(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """Join deduplicated ``texts`` to their canonical (minimum id) document, adding its full row as ``doc``.

    The join key includes the id as well as the text hash, so heavily duplicated texts do not cause skew.
    """
    join_key = struct(
        text_hash_key().alias("key"), col("doc_id").alias("first_id")
    ).alias("identity")
    keyed_docs = docs.select(join_key, struct("*").alias("doc"))
    tie_break = to_json(col("doc").dropFields("text"))
    distinct_docs = keyed_docs.groupBy("identity").agg(
        min_by("doc", tie_break).alias("doc")
    )
    return (
        texts.withColumn("identity", struct("key", "first_id"))
        .join(distinct_docs, "identity")
        .drop("identity")
    )
