"""Keyed loads into stored tables. A load rewrites only the partitions that contain changed rows."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, expr
from pyspark.sql.types import IntegralType, StructType

from martforge.functions.names import quoted_col, quote_identifier, require_columns
from martforge.operators import joins, merge
from martforge.operators.compare import to_comparable
from martforge.operators.id_scope import IdScope
from martforge.operators.joins import key_columns
from martforge.operators.merge import LoadMode
from martforge.operators.projection import cast_to_schema, align_to_schema
from martforge.sinks.table import StoredTable, TableVersion
from martforge.workspace import staged

Key = str | Sequence[str]

# Full rows use far more memory than keys alone, so their broadcast limit is lower.
_BROADCAST_ROW_LIMIT = 100_000


def load(
    table: StoredTable,
    batch: DataFrame,
    mode: LoadMode,
    key: Key | None = None,
    order_by: Key | None = None,
) -> None:
    """Load a batch atomically, matching columns by name. An empty batch is a no-op.

    Every mode except append requires a ``key``. Duplicate keys in the batch raise an error unless ``order_by``
    is given, in which case ignore mode keeps the first row and other modes keep the last. Ordering columns
    that are not in the table schema are dropped; any other unknown column raises an error.
    """
    mode = LoadMode(mode)
    if mode is LoadMode.APPEND:
        table.append(batch)
        return
    keys, base = key_columns(key), table.version()
    if base.partitions:
        with stage_keyed_batch(batch, base.schema, mode, keys, order_by) as staged_df:
            load_staged(table, staged_df, mode, keys, base)
    else:
        unique_check = None if order_by else partial(merge.require_unique, key=keys)
        table.write(
            _deduplicate_batch(batch, base.schema, mode, keys, order_by),
            base=base,
            check=unique_check,
        )


def load_unique(
    table: StoredTable, batch: DataFrame, mode: LoadMode, key: Key | None
) -> None:
    """Like ``load``, but skip the duplicate check for a batch whose keys are known to be unique."""
    mode, base = LoadMode(mode), table.version()
    if mode is LoadMode.APPEND or not base.partitions:
        table.write(batch, base=base)
        return
    with staged(cast_to_schema(batch, base.schema)) as staged_df:
        load_staged(table, staged_df, mode, key, base)


def load_staged(
    table: StoredTable,
    batch: DataFrame,
    mode: LoadMode,
    key: Key,
    base: TableVersion | None = None,
) -> None:
    """Like ``load_unique``, for a batch already cast to the table's types and staged on disk, so it is safe to re-read.

    The batch is counted first because Spark estimates size from compressed files and could broadcast a large batch.
    """
    mode = LoadMode(mode)
    keys = key_columns(key)
    base = base or table.version()
    if mode is LoadMode.APPEND or not base.partitions:
        table.write(batch, base=base)
        return
    row_count = batch.count()
    is_large = row_count > joins.BROADCAST_ID_LIMIT
    if mode is LoadMode.IGNORE:
        candidate_df = _hint_shuffle_join_if(
            is_large, read_candidate_rows(table, batch, keys, base)
        )
        table.write(merge.anti_join(batch, candidate_df, keys), base=base)
    else:
        merge.require_known_columns(batch, base.schema.names)
        batch = (
            align_to_schema(batch, base.schema) if mode is LoadMode.REPLACE else batch
        )
        candidate_df = _hint_shuffle_join_if(
            is_large or row_count > _BROADCAST_ROW_LIMIT,
            read_candidate_rows(table, batch, keys, base),
        )
        with staged(
            _match_existing_rows(candidate_df, base, batch, keys)
        ) as matched_df:
            affected_partitions = {
                row[0]
                for row in matched_df.where("NOT _is_same")
                .select("_home")
                .distinct()
                .collect()
            }
            changed_df = merge.anti_join(
                batch,
                _hint_shuffle_join_if(is_large, matched_df.where("_is_same")),
                keys,
            )
            existing_df = _hint_shuffle_join_if(
                is_large, table.read(affected_partitions, base)
            )
            merge_fn = merge.replace if mode is LoadMode.REPLACE else merge.upsert
            table.write(
                merge_fn(existing_df, changed_df, keys), affected_partitions, base
            )


def upsert_newer(
    table: StoredTable, batch: DataFrame, key: Key, sequence_col: str
) -> None:
    """Upsert only rows whose ``sequence_col`` exceeds the stored value, ignoring replayed and stale updates.

    The sequence column is persisted in the table; a stored null means the row was never updated. The batch is
    read twice, so it should be file-backed.
    """
    keys, base = key_columns(key), table.version()
    if not base.partitions:
        load(table, batch, LoadMode.UPSERT, keys, sequence_col)
        return
    existing_df = read_candidate_rows(table, batch, keys, base).select(
        *keys, quoted_col(sequence_col).alias("_stored")
    )
    latest_df = _deduplicate_batch(
        batch, base.schema, LoadMode.UPSERT, keys, sequence_col
    ).join(existing_df, keys, "left")
    is_newer = col("_stored").isNull() | (quoted_col(sequence_col) > col("_stored"))
    with staged(latest_df.where(is_newer).drop("_stored")) as updates_df:
        load_staged(table, updates_df, LoadMode.UPSERT, keys, base)


def replace_keys(
    table: StoredTable,
    keys_df: DataFrame,
    rows: DataFrame,
    base: TableVersion | None = None,
    notes: Mapping[str, Any] | None = None,
) -> None:
    """Atomically delete every row whose key is in ``keys_df`` and insert ``rows``.

    The columns of ``keys_df`` define the key. It is evaluated several times, so it should be cheap to read.
    """
    base = base or table.version()
    affected_partitions = _find_partitions_with_keys(
        table, base, keys_df, keys_df.columns
    )
    if affected_partitions:
        rows = merge.append(
            merge.anti_join(
                table.read(affected_partitions, base), keys_df, keys_df.columns
            ),
            rows,
        )
    table.write(rows, affected_partitions, base, notes)


@contextmanager
def track_unprocessed_rows(
    rows: DataFrame, key: str, ledger: StoredTable
) -> Iterator[DataFrame]:
    """Yield the rows whose key is not yet in ``ledger``, and record those keys as processed if the block succeeds."""
    with staged(
        merge.anti_join(rows, ledger.read(), key) if ledger.is_loaded() else rows
    ) as unprocessed_df:
        yield unprocessed_df
        ledger.append(unprocessed_df.select(quoted_col(key)).distinct())


@contextmanager
def stage_keyed_batch(
    batch: DataFrame,
    target: StructType | None,
    mode: LoadMode,
    key: Key | None,
    order_by: Key | None,
) -> Iterator[DataFrame]:
    """Yield the batch cast to the target types with one row per key, staged so that the source is read only once."""
    keys = key_columns(key)
    with staged(_deduplicate_batch(batch, target, mode, keys, order_by)) as staged_df:
        if not order_by:
            merge.require_unique(staged_df, keys)
        yield staged_df


def _deduplicate_batch(
    batch: DataFrame,
    target: StructType | None,
    mode: LoadMode,
    keys: list[str],
    order_by: Key | None,
) -> DataFrame:
    require_columns(batch, keys)
    target = target or batch.schema
    batch = cast_to_schema(batch, target)
    if order_by:
        order_only_cols = [
            name for name in key_columns(order_by) if name not in target.names
        ]
        batch = merge.deduplicate_by_key(
            batch, keys, order_by, last=mode is not LoadMode.IGNORE
        ).drop(*order_only_cols)
    merge.require_known_columns(batch, target.names)
    return batch


def _hint_shuffle_join_if(is_large: bool, rows: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to ``rows`` if ``is_large``, so that neither side is broadcast."""
    return rows.hint("merge") if is_large else rows


def _match_existing_rows(
    candidate_df: DataFrame, base: TableVersion, batch: DataFrame, keys: list[str]
) -> DataFrame:
    """For each existing row matching a batch key, return its key, its partition and whether it is unique and unchanged."""
    comparable_values = to_comparable(batch.drop(*keys).schema)
    key_cols = list(map(quoted_col, keys))
    partition_col = expr(base.layout.partition_sql).alias("_home")
    existing_df = candidate_df.select(
        *key_cols, partition_col, comparable_values.alias("_old")
    )
    is_unchanged = col("_old").eqNullSafe(col("_new")) & (
        count("*").over(Window.partitionBy(*key_cols)) == 1
    )
    return existing_df.join(
        batch.select(*key_cols, comparable_values.alias("_new")), keys
    ).select(*key_cols, "_home", is_unchanged.alias("_is_same"))


def _find_partitions_with_keys(
    table: StoredTable, base: TableVersion, batch: DataFrame, keys: list[str]
) -> set[str]:
    """Return the partitions that contain any batch key, reading only the key and partition columns."""
    if not base.partitions:
        return set()
    candidate_df = read_candidate_rows(table, batch, keys, base)
    matched_df = candidate_df.join(
        batch.selectExpr(*map(quote_identifier, keys)), keys, "left_semi"
    )
    return {
        row[0]
        for row in matched_df.selectExpr(base.layout.partition_sql).distinct().collect()
    }


def read_candidate_rows(
    table: StoredTable, batch: DataFrame, keys: Sequence[str], base: TableVersion
) -> DataFrame:
    """Read a superset of the rows matching the batch keys, pruning by bucket and ID range where possible."""
    buckets = None
    if base.layout.buckets > 1 and set(base.layout.bucket_key) <= set(keys):
        buckets_df = (
            cast_to_schema(batch, base.schema)
            .selectExpr(base.layout.partition_sql)
            .distinct()
        )
        buckets = {row[0] for row in buckets_df.collect()}
    existing_df = table.read(buckets, base)
    if len(keys) == 1 and isinstance(batch.schema[keys[0]].dataType, IntegralType):
        return IdScope(batch, keys[0]).keep(existing_df, keys[0])
    return existing_df
