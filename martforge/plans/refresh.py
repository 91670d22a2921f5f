"""Incrementally refresh a fact table and its rollups with late-arriving and corrected transactions.

Only days with changed fact rows are rebuilt, including both the old and new day of a row that moved. These days
are marked as pending in the fact table's metadata in the same commit as the change, and the marker is cleared when
the last rollup finishes. An interrupted refresh therefore loses nothing, and the next refresh completes it.

``rollups`` are the marts that a refresh maintains (all by default). Any other loaded rollup is also kept up to date.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from martforge.marts.layers import OWNER_KEYS, Fact, Layer, MartFamily, Rollup
from martforge.marts.transactions import Transactions
from martforge.operators.compare import IS_ADDED, diff_by_key, diff_rows
from martforge.operators.id_scope import IdScope
from martforge.operators.merge import anti_join
from martforge.operators.windows import in_window
from martforge.periods import TimeWindow
from martforge.plans.corrections import (
    SEQUENCE_COLUMN,
    corrected_headers,
    corrections_table,
    with_corrections,
)
from martforge.plans.mart_loads import roll_up
from martforge.plans.warehouse import Warehouse
from martforge.session import run_concurrently
from martforge.sinks.loads import track_unprocessed_rows, upsert_newer
from martforge.sinks.table import StoredTable
from martforge.sources.schemas import SOLD_AT, TRANSACTION_ID
from martforge.sources.tables import Source, RangeFilter
from martforge.workspace import Stage, staging

_PENDING_REFRESH_KEY = "unfinished_refresh"
_RELEASE_KEY = "release"


@dataclass(frozen=True)
class RefreshResult:
    """The days that a refresh rebuilt, and each job's table version before the refresh."""

    days: Sequence[date]
    versions_before: Mapping[str, int]


def apply_corrections(
    family: MartFamily,
    source: Source,
    warehouse: Warehouse,
    corrections_df: DataFrame,
    rollups: Sequence[Rollup] | None = None,
) -> RefreshResult:
    """Store a batch of header corrections and apply them to the family's stored tables.

    The highest ``update_id`` ever seen is kept for each header, so batches can be replayed or arrive out of order.
    Child rows are read only for transactions that have no stored fact, such as restored sales.
    """
    table = corrections_table(warehouse)
    upsert_newer(table, corrections_df, TRANSACTION_ID, SEQUENCE_COLUMN)
    with staging(warehouse.spark) as stage:
        # Reuse the same ids to look up the latest corrections, their headers and their stored facts.
        ids = IdScope(
            stage(corrections_df.select(TRANSACTION_ID).distinct()), TRANSACTION_ID
        )
        headers_df = corrected_headers(
            source, stage(ids.keep(table.read(), TRANSACTION_ID)), ids
        )
        _replace_facts(
            family, source, warehouse, headers_df, stage, same_children=True, ids=ids
        )
    return _rebuild_changed_days(family, warehouse, rollups)


def apply_correction_feed(
    families: Sequence[MartFamily],
    source: Source,
    warehouse: Warehouse,
    feed_df: DataFrame,
) -> None:
    """Apply the rows of an append-only corrections feed that no previous run has applied to all ``families``."""
    with track_unprocessed_rows(
        feed_df, SEQUENCE_COLUMN, warehouse.plain_table("applied_corrections")
    ) as corrections_df:
        if not corrections_df.isEmpty():
            for family in families:
                apply_corrections(family, source, warehouse, corrections_df, rollups=[])


def apply_headers(
    family: MartFamily,
    source: Source,
    warehouse: Warehouse,
    headers_df: DataFrame,
    rollups: Sequence[Rollup] | None = None,
) -> RefreshResult:
    """Apply new or changed headers (one per id) to the stored tables, deleting facts that no longer qualify."""
    with staging(warehouse.spark) as stage:
        if corrections_table(warehouse).is_loaded():
            headers_df = with_corrections(stage(headers_df), warehouse)
        _replace_facts(family, source, warehouse, headers_df, stage)
    return _rebuild_changed_days(family, warehouse, rollups)


def apply_arrivals(
    family: MartFamily,
    source: Source,
    warehouse: Warehouse,
    window: TimeWindow,
    rollups: Sequence[Rollup] | None = None,
) -> RefreshResult:
    """Apply the headers that arrived in the database during a window, regardless of their sale time.

    Loads by sale time miss sales that arrive after their day was loaded; running this job over consecutive
    windows picks them up. A header with a null arrival time falls back to its sale time.
    """
    arrived_in_window = in_window("updatedate", window) | (
        col("updatedate").isNull() & in_window(SOLD_AT, window)
    )
    range_filters = [
        RangeFilter(name, window.start, window.end) for name in ("updatedate", SOLD_AT)
    ]
    return apply_headers(
        family,
        source,
        warehouse,
        source.table("pos_transactions", range_filters).where(arrived_in_window),
        rollups,
    )


def get_restated_groups(
    rollup: Rollup, warehouse: Warehouse, refresh: RefreshResult, keys: Sequence[str]
) -> DataFrame:
    """Return the groups of a mart that a refresh added, removed or changed, with their old and new measures.

    ``keys`` are the mart's grouping columns besides merchant and outlet, without their prefix.
    """
    mart = warehouse.mart(rollup)
    days = rollup.grain.whole_periods(refresh.days)
    new_df = rollup.plain(mart.read_days(days))
    previous_version = refresh.versions_before[rollup.job]
    old_df = (
        rollup.plain(mart.read_days(days, mart.version(previous_version)))
        if previous_version
        else new_df.where("false")
    )
    measures = [name for name in new_df.columns if name not in (*OWNER_KEYS, *keys)]
    return diff_by_key(old_df, new_df, [*OWNER_KEYS, *keys]).selectExpr(
        *OWNER_KEYS,
        *keys,
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_type",
        *(
            f"{side}.`{name}` AS {side}_{name}"
            for side in ("old", "new")
            for name in measures
        ),
    )


def record_release(
    mart: StoredTable, released_days: Iterable[date], held_back_days: Iterable[date]
) -> None:
    """Record a mart's published periods in its metadata. Refreshes then add no others and skip held-back periods."""
    base_version = mart.version()
    days_by_state = {"released": released_days, "held_back": held_back_days}
    mart.annotate(
        {
            _RELEASE_KEY: {
                state: sorted(base_version.layout.partitions_of(days))
                for state, days in days_by_state.items()
            }
        },
        base_version,
    )


def _filter_released_days(mart: StoredTable, days: Sequence[date]) -> Sequence[date]:
    version = mart.version()
    if not (release := version.notes.get(_RELEASE_KEY)):
        return days
    published_partitions = version.partitions.union(release["released"]).difference(
        release["held_back"]
    )
    return [
        day
        for day in days
        if version.layout.partitions_of([day]) <= published_partitions
    ]


def rebuild_downstream(
    layer: Layer,
    rollups: Sequence[Rollup],
    warehouse: Warehouse,
    days: Sequence[date] | None = None,
) -> None:
    """Rebuild the periods containing ``days`` in the ``rollups`` downstream of ``layer``.

    A rollup is built in full if ``days`` is None or it has never been loaded.
    """

    def rebuild(rollup: Rollup) -> None:
        if days is None or not warehouse.mart(rollup).is_loaded():
            roll_up(rollup, warehouse)
        elif released_days := _filter_released_days(warehouse.mart(rollup), days):
            roll_up(rollup, warehouse, rollup.grain.whole_periods(released_days))
        rebuild_downstream(rollup, rollups, warehouse, days)

    run_concurrently(
        warehouse.spark,
        [partial(rebuild, rollup) for rollup in rollups if rollup.below == layer],
    )


def _rebuild_changed_days(
    family: MartFamily, warehouse: Warehouse, rollups: Sequence[Rollup] | None
) -> RefreshResult:
    requested_rollups = family.rollups if rollups is None else rollups
    maintained_rollups = [
        rollup
        for rollup in family.rollups
        if rollup in requested_rollups or warehouse.mart(rollup).is_loaded()
    ]
    fact_table = warehouse.mart(family.fact)
    version = fact_table.version()
    refresh_state = version.notes.get(_PENDING_REFRESH_KEY) or _init_refresh_state(
        family, warehouse
    )
    days = [date.fromisoformat(day) for day in refresh_state["days"]]
    rebuild_downstream(family.fact, maintained_rollups, warehouse, days)
    if days:
        fact_table.annotate({_PENDING_REFRESH_KEY: None}, version)
    return RefreshResult(days, refresh_state["versions"])


def _init_refresh_state(family: MartFamily, warehouse: Warehouse) -> dict:
    return {
        "days": [],
        "versions": {
            layer.job: warehouse.mart(layer).version().number for layer in family.layers
        },
    }


def _restate_facts(
    fact: Fact,
    source: Source,
    headers_df: DataFrame,
    existing_df: DataFrame,
    stage: Stage,
) -> DataFrame:
    """Recompute the facts for ``headers_df``, reusing columns derived from child rows for those in ``existing_df``."""
    header_facts_df = fact.prefixed(fact.header_rule(headers_df))
    restated_df = header_facts_df.join(
        existing_df.drop(*header_facts_df.drop(fact.key).columns), fact.key
    ).select(*existing_df.columns)
    new_ids_df = anti_join(header_facts_df, existing_df, fact.key).select(
        col(fact.key).alias(TRANSACTION_ID)
    )
    new_headers_df = stage(headers_df.join(new_ids_df, TRANSACTION_ID, "left_semi"))
    return (
        restated_df
        if new_headers_df.isEmpty()
        else restated_df.unionByName(
            fact.compute(Transactions(source, new_headers_df, stage))
        )
    )


def _replace_facts(
    family: MartFamily,
    source: Source,
    warehouse: Warehouse,
    headers_df: DataFrame,
    stage: Stage,
    same_children: bool = False,
    ids: IdScope | None = None,
) -> None:
    """Replace the headers' stored facts with recomputed ones, and mark the changed days as pending refresh.

    Pass ``ids`` to reuse the header ids if they have already been computed.
    """
    fact = family.fact
    table = warehouse.mart(family.fact)
    base_version = table.version()
    transactions = Transactions(source, stage(headers_df), stage)
    if not base_version.number:
        table.write(fact.compute(transactions), base=base_version)
        return
    existing_df = (ids or transactions.header_ids).keep(
        table.read(version=base_version), fact.key
    )
    if same_children:
        existing_df = stage(existing_df)
        current_df = _restate_facts(
            fact, source, transactions.headers, existing_df, stage
        )
    else:
        current_df = fact.compute(transactions)
    changes_df = stage(diff_rows(existing_df, current_df))
    changed_days = changes_df.selectExpr(fact.day, IS_ADDED).distinct().collect()
    if not changed_days:
        return
    refresh_state = base_version.notes.get(_PENDING_REFRESH_KEY) or _init_refresh_state(
        family, warehouse
    )
    refresh_state = refresh_state | {
        "days": sorted(
            {*refresh_state["days"], *(day.isoformat() for day, _ in changed_days)}
        )
    }
    partitions_to_rewrite = base_version.layout.partitions_of(
        day for day, is_added in changed_days if not is_added
    )
    unchanged_df = anti_join(
        table.read(partitions_to_rewrite, base_version),
        changes_df.where(f"NOT {IS_ADDED}"),
        fact.key,
    )
    table.write(
        unchanged_df.unionByName(changes_df.where(IS_ADDED).drop(IS_ADDED)),
        partitions_to_rewrite,
        base_version,
        {_PENDING_REFRESH_KEY: refresh_state},
    )
