"""Joins that handle skewed keys."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, struct

from martforge.functions.names import (
    quoted_col,
    quote_identifier,
    make_unique_column_name,
)
from martforge.operators.skew import salted_join
from martforge.workspace import materialize

BROADCAST_ID_LIMIT = 1_000_000


def key_columns(key: str | Sequence[str] | None) -> list[str]:
    """Normalize a single or composite key to a list of column names. Raise ``ValueError`` if it is missing."""
    if not key:
        raise ValueError("a key is required")
    return [key] if isinstance(key, str) else list(key)


def is_key_non_null(keys: Sequence[str]) -> Column:
    """Return a predicate that is true when every key column is non-null."""
    return expr(" AND ".join(f"{quote_identifier(name)} IS NOT NULL" for name in keys))


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str | Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join a potentially skewed ``df`` to a lookup table of any size with one row per key.

    Adaptive query execution broadcasts the lookup if it is small at runtime, and otherwise splits the skewed
    partitions of ``df``. Splitting requires both sides to come directly from a shuffle. A lookup aggregated on
    the join key does not, so it is rebalanced first.
    """
    keys = key_columns(key)
    lookup_df = lookup_df.hint("rebalance")
    if not nulls_match:
        return df.join(lookup_df, keys, how)
    aliases = {name: f"_lookup_{name}" for name in keys}
    condition = reduce(
        operator.and_,
        (
            quoted_col(name).eqNullSafe(quoted_col(alias))
            for name, alias in aliases.items()
        ),
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def join_totals(
    df: DataFrame, totals_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join ``df``, which has one row per key, to totals aggregated on the same key.

    The totals grow with the input and are already partitioned by the join key, so a sort-merge join is used
    to reuse that partitioning and avoid broadcasting them.
    """
    return df.join(totals_df.hint("merge"), key, how)


def filter_by_key_list(
    df: DataFrame, key: str | Sequence[str], key_list_df: DataFrame
) -> DataFrame:
    """Return the rows whose key is in ``key_list_df``, without duplicating them. Null keys never match.

    The columns of ``key_list_df`` map to the key columns by position.
    """
    return _join_key_list(df, key_columns(key), key_list_df, "left_semi")


def exclude_by_key_list(
    df: DataFrame, key: str | Sequence[str], key_list_df: DataFrame
) -> DataFrame:
    """Return the rows whose key is not in the list. Unlike ``NOT IN``, a null on either side excludes nothing."""
    return _join_key_list(df, key_columns(key), key_list_df, "left_anti")


def _join_key_list(
    df: DataFrame, keys: list[str], key_list_df: DataFrame, how: str
) -> DataFrame:
    """Join to the distinct keys, materializing them first so that Spark plans the join from their actual size.

    A small list is broadcast, which avoids shuffling ``df``. For a large list, hot keys are salted.
    """
    if len(key_list_df.columns) != len(keys):
        raise ValueError(
            f"the list has {len(key_list_df.columns)} values per entry, but the key has {len(keys)} columns"
        )
    distinct_keys_df = materialize(
        key_list_df.toDF(*keys).where(is_key_non_null(keys)).distinct()
    )
    if distinct_keys_df.count() <= BROADCAST_ID_LIMIT:
        return df.join(distinct_keys_df, keys, how).selectExpr(
            *map(quote_identifier, df.columns)
        )
    key = make_unique_column_name("key", df)
    common_schema = (
        df.selectExpr(*map(quote_identifier, keys)).union(distinct_keys_df).schema
    )
    key_struct = struct(*map(quoted_col, keys)).cast(common_schema).alias(key)
    keyed_df = df.select("*", key_struct)
    return salted_join(
        keyed_df,
        distinct_keys_df.select(key_struct),
        key,
        keyed_df.groupBy(key).count(),
        how=how,
    ).drop(key)
