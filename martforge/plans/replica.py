"""Keep the warehouse's replica of a master table in sync with its source.

A replica cannot store NUL characters, so they are stripped from strings before copying or comparing.
"""

import logging
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, expr, when

from martforge.functions.names import quote_identifier
from martforge.functions.times import timestamp_ntz_literal
from martforge.operators.cleaning import TextRule, clean_text
from martforge.operators.compare import diff_by_key
from martforge.operators.joins import key_columns
from martforge.operators.merge import LoadMode
from martforge.operators.windows import changed_in
from martforge.periods import TimeWindow
from martforge.sinks.loads import Key, load, replace_keys
from martforge.sinks.table import StoredTable
from martforge.workspace import staged

log = logging.getLogger(__name__)

_DRIFT_TYPE_EXPR = "CASE WHEN old IS NULL THEN 'missing' WHEN new IS NULL THEN 'extra' ELSE 'stale' END AS problem"


class SyncCounts(NamedTuple):
    inserted: int
    updated: int
    deleted: int


def repair_replica(
    master_df: DataFrame,
    replica: StoredTable,
    key: Key,
    first: date | None = None,
    last: date | None = None,
    change_columns: tuple[str, ...] = ("created_at",),
) -> DataFrame:
    """Upsert the master rows created from midnight on ``first`` to midnight on ``last``; return the replica.

    This is a low-cost daily backfill of replication gaps. It reads only the window and does not diff the tables, so
    it misses deletes and, unless ``change_columns`` includes an update timestamp, later updates.
    """
    batch_df = master_df.where(
        changed_in(change_columns, TimeWindow.between_midnights(first, last))
    )
    load(replica, clean_text(batch_df, TextRule.UPSERT), LoadMode.UPSERT, key)
    return replica.read()


def find_drift(master_df: DataFrame, replica_df: DataFrame, key: Key) -> DataFrame:
    """Return the keys that are 'missing', 'extra' or 'stale' in the replica, with the changed columns of stale rows."""
    keys = key_columns(key)
    column_diffs = [
        when(
            expr(f"NOT old.{quote_identifier(name)} <=> new.{quote_identifier(name)}"),
            name,
        )
        for name in master_df.columns
        if name not in keys
    ]
    changed_columns = when(
        expr("old IS NOT NULL AND new IS NOT NULL"), concat_ws(",", *column_diffs)
    )
    return _diff_replica(master_df, replica_df, keys).select(
        *keys, expr(_DRIFT_TYPE_EXPR), changed_columns.alias("changed_columns")
    )


def sync_replica(
    master_df: DataFrame,
    replica: StoredTable,
    key: Key,
    run_time: datetime,
    timestamp_column: str = "synced_at",
) -> SyncCounts:
    """Atomically delete extra rows and upsert missing and stale ones, timestamped with ``run_time``."""
    keys = key_columns(key)
    base_version = replica.version()
    drift_df = _diff_replica(
        master_df, replica.read(version=base_version), keys
    ).select(*keys, expr(_DRIFT_TYPE_EXPR), "new")
    with staged(drift_df) as changes_df:
        drift_counts = dict(changes_df.groupBy("problem").count().collect())
        if drift_counts:
            audit_columns = (
                [timestamp_ntz_literal(run_time).alias(timestamp_column)]
                if timestamp_column in base_version.schema.names
                else []
            )
            upserts_df = changes_df.where("new IS NOT NULL").select(
                *keys, "new.*", *audit_columns
            )
            replace_keys(replica, changes_df.select(*keys), upserts_df, base_version)
    counts = SyncCounts(
        *(
            drift_counts.get(drift_type, 0)
            for drift_type in ("missing", "stale", "extra")
        )
    )
    log.info("synced %s: %s", replica.path, counts)
    return counts


def _diff_replica(
    master_df: DataFrame, replica_df: DataFrame, keys: list[str]
) -> DataFrame:
    return diff_by_key(
        clean_text(replica_df, TextRule.UPSERT),
        clean_text(master_df, TextRule.UPSERT),
        keys,
    )
