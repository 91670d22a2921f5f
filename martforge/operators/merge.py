"""Merge a batch into a target DataFrame.

Columns are matched by name. As in SQL, a key containing a null never matches, so its row is always
inserted. Keyed merges expect one batch row per key; use ``deduplicate_by_key`` to ensure this.
"""

from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import count, expr

from martforge.functions.names import quote_identifier
from martforge.operators.joins import is_key_non_null, key_columns


class LoadMode(StrEnum):
    """How to handle a batch row whose key already exists in the target."""

    APPEND = "append"
    """Insert the row without checking keys."""
    UPSERT = "upsert"
    """Overwrite the columns present in the batch, even with nulls, and preserve the others."""
    IGNORE = "ignore"
    """Skip the batch row and keep the existing row."""
    REPLACE = "replace"
    """Replace the entire row, setting columns missing from the batch to null."""


class DuplicateKeyError(ValueError):
    """Raised when a batch has duplicate keys and no ordering to deduplicate by."""


def deduplicate_by_key(
    rows: DataFrame,
    key: str | Sequence[str],
    order_by: str | Sequence[str],
    last: bool = True,
) -> DataFrame:
    """Return the last (or first) row for each key, ordered by ``order_by`` with nulls first.

    Uses an aggregate instead of a window so that partial aggregation reduces hot keys before the shuffle.
    Rows with a null in any key column are all kept and are not shuffled.
    """
    keys = key_columns(key)
    order_sql = ", ".join(map(quote_identifier, key_columns(order_by)))
    values_sql = ", ".join(
        quote_identifier(name) for name in rows.columns if name not in keys
    )
    deduplicated_df = (
        rows.where(is_key_non_null(keys))
        .groupBy(*map(quote_identifier, keys))
        .agg(
            expr(
                f"{'max_by' if last else 'min_by'}(struct({values_sql}), struct({order_sql})) AS _winner"
            )
        )
        .selectExpr(
            *(
                (
                    quote_identifier(name)
                    if name in keys
                    else f"_winner.{quote_identifier(name)}"
                )
                for name in rows.columns
            )
        )
    )
    if not any(rows.schema[name].nullable for name in keys):
        return deduplicated_df
    return deduplicated_df.union(rows.where(~is_key_non_null(keys)))


def find_duplicate_key(rows: DataFrame, key: str | Sequence[str]) -> Row | None:
    """Return an arbitrary duplicate key that contains no nulls, or None. Only the key columns are read."""
    keys = key_columns(key)
    counts_df = (
        rows.where(is_key_non_null(keys))
        .groupBy(*map(quote_identifier, keys))
        .agg(count("*").alias("_copies"))
    )
    return counts_df.where("_copies > 1").drop("_copies").first()


def require_unique(rows: DataFrame, key: str | Sequence[str]) -> None:
    if duplicate := find_duplicate_key(rows, key):
        raise DuplicateKeyError(
            f"the batch repeats the key {duplicate.asDict()}; name an order to choose a row"
        )


def append(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Append the batch to the target, filling columns missing from the batch with nulls."""
    require_known_columns(batch, target.columns)
    return target.unionByName(batch, allowMissingColumns=True)


def anti_join(
    rows: DataFrame, other_df: DataFrame, key: str | Sequence[str]
) -> DataFrame:
    """Return the ``rows`` whose key does not occur in ``other_df``."""
    keys = key_columns(key)
    return rows.join(
        other_df.selectExpr(*map(quote_identifier, keys)), keys, "left_anti"
    ).selectExpr(*map(quote_identifier, rows.columns))


def replace(target: DataFrame, batch: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Remove the target rows whose key is in the batch, then append the batch."""
    return append(anti_join(target, batch, key), batch)


def upsert(target: DataFrame, batch: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Insert rows with new keys. For existing keys, overwrite only the batch's columns, even with nulls.

    Uses a left join and an anti join instead of a full outer join, so that a small batch can be broadcast
    without shuffling the target's wide rows.
    """
    keys = key_columns(key)
    update_columns = [name for name in batch.columns if name not in keys]
    incoming_df = batch.selectExpr(
        *map(quote_identifier, keys),
        f"struct({', '.join(map(quote_identifier, update_columns))}) AS _new",
    )

    def build_merge_expr(name: str) -> str:
        quoted = quote_identifier(name)
        return (
            f"if(_new IS NULL, {quoted}, _new.{quoted}) AS {quoted}"
            if name in update_columns
            else quoted
        )

    updated_df = target.join(incoming_df, keys, "left").selectExpr(
        *map(build_merge_expr, target.columns)
    )
    return append(updated_df, anti_join(batch, target, keys))


def require_known_columns(batch: DataFrame, target_columns: Sequence[str]) -> None:
    unknown_columns = [name for name in batch.columns if name not in target_columns]
    if unknown_columns:
        raise ValueError(
            f"the target has no columns named {', '.join(unknown_columns)}"
        )
