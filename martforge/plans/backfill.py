"""Backfill and catch-up jobs that use the load history to find pending days."""

import logging
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from martforge.marts.layers import Fact, Layer, MartFamily, Rollup
from martforge.operators.windows import collect_distinct_dates, in_daily_windows
from martforge.periods import ONE_DAY, Grain, calendar_days
from martforge.plans.corrections import all_current_headers
from martforge.plans.history import LoadHistory, last_attempts
from martforge.plans.mart_loads import load_fact, load_fact_days, roll_up
from martforge.plans.refresh import record_release
from martforge.plans.warehouse import Warehouse
from martforge.session import scale_shuffle_partitions
from martforge.sinks.loads import load_unique
from martforge.sources.schemas import SOLD_AT
from martforge.sources.tables import Source
from martforge.workspace import create_scratch_folder

log = logging.getLogger(__name__)

DAYS_PER_LOAD = 31


@dataclass(frozen=True)
class MonthlyRelease:
    """The stored monthly mart and the incomplete days of each unreleased month."""

    mart: DataFrame
    held_back: Mapping[date, Sequence[date]]


def backfill(
    family: MartFamily,
    source: Source,
    warehouse: Warehouse,
    start_date: date | None = None,
    end_date: date | None = None,
    days_per_load: int = DAYS_PER_LOAD,
) -> DataFrame:
    """Backfill every layer from ``start_date`` through ``end_date`` (default: all dates) and return control totals.

    Each layer is loaded in batches of ``days_per_load`` days. Completed batches are recorded in the load history and
    skipped on restart. The first fact batch reads the sources for all pending days. A monthly or yearly mart batch
    rebuilds entire periods, completing all of their pending days.
    """
    days = (
        calendar_days(start_date, end_date)
        if start_date and end_date
        else _trading_calendar(source, warehouse, start_date, end_date)
    )
    history = LoadHistory(warehouse)
    for layer in family.layers:
        pending_days = _get_pending_days(history, layer, days)
        batches = _split_into_batches(pending_days, days_per_load, layer.grain) or (
            [] if warehouse.mart(layer).is_loaded() else [[]]
        )
        is_full_load = start_date is None and end_date is None and pending_days == days
        if isinstance(layer, Fact) and len(batches) > 1:
            _load_fact_in_batches(
                layer, source, warehouse, history, batches, is_full_load
            )
            continue
        for batch in batches:
            with history.attempt(layer.job, batch):
                if isinstance(layer, Rollup):
                    roll_up(layer, warehouse, layer.grain.whole_periods(batch))
                elif is_full_load:
                    load_fact(layer, source, warehouse)
                else:
                    load_fact_days(layer, source, warehouse, batch)
    return control_totals(family, warehouse)


def control_totals(family: MartFamily, warehouse: Warehouse) -> DataFrame:
    """Return row counts and totals per stored layer and year. Each year's totals must reconcile across layers."""

    def aggregate_layer(layer: Layer) -> DataFrame:
        layer_name = lit(layer.job.removeprefix(f"{family.name}_")).alias("layer")
        df = layer.plain(
            warehouse.read(layer).withColumn(
                "calendar_year", expr(f"year({layer.day})")
            )
        )
        by_year = df.groupBy(layer_name, col("calendar_year").alias("year"))
        return by_year.agg(count("*").alias("row_count"), *family.control_totals(layer))

    return reduce(DataFrame.union, map(aggregate_layer, family.layers))


def catch_up(
    fact: Fact, source: Source, warehouse: Warehouse, days_per_load: int = DAYS_PER_LOAD
) -> DataFrame:
    """Recover from an outage by loading the incomplete days between the job's earliest and latest attempted dates.

    Days are marked complete only after their rows are written. Returns the stored fact table.
    """
    history = LoadHistory(warehouse)
    attempts = history.attempts(fact.job)
    pending_days = _get_pending_days(
        history, fact, calendar_days(min(attempts), max(attempts)) if attempts else []
    )
    log.info("%s: %d days are due", fact.job, len(pending_days))
    for batch in _split_into_batches(pending_days, days_per_load):
        with history.attempt(fact.job, batch):
            load_fact_days(fact, source, warehouse, batch)
    return (
        warehouse.read(fact)
        if warehouse.mart(fact).is_loaded()
        else load_fact_days(fact, source, warehouse, [])
    )


def release_ready_months(
    rollup: Rollup, warehouse: Warehouse, history_df: DataFrame, daily_job: str
) -> MonthlyRelease:
    """Roll up the months in which ``daily_job`` succeeded for every calendar day, leaving other months unchanged.

    Subsequent refreshes also skip a month until it has been released.
    """
    attempts = last_attempts(history_df.where(col("job_name") == daily_job)).get(
        daily_job, {}
    )
    known_days = [
        *attempts,
        *collect_distinct_dates(
            warehouse.read(rollup.below), Grain.MONTH.first_day_sql(rollup.below.day)
        ),
    ]
    days = Grain.MONTH.whole_periods(known_days)
    incomplete_months: dict[date, list[date]] = {}
    for day in days:
        if day not in attempts or not attempts[day].succeeded:
            incomplete_months.setdefault(Grain.MONTH.first_day(day), []).append(day)
    for month, pending_days in incomplete_months.items():
        log.warning(
            "%s holds back %s; unfinished: %s",
            rollup.job,
            f"{month:%Y-%m}",
            ", ".join(map(str, pending_days)),
        )
    ready_days = [
        day for day in days if Grain.MONTH.first_day(day) not in incomplete_months
    ]
    roll_up(rollup, warehouse, ready_days)
    record_release(warehouse.mart(rollup), ready_days, incomplete_months)
    return MonthlyRelease(warehouse.read(rollup), incomplete_months)


def _load_fact_in_batches(
    fact: Fact,
    source: Source,
    warehouse: Warehouse,
    history: LoadHistory,
    batches: list[list[date]],
    is_full_load: bool,
) -> None:
    """Stage the fact rows for all batches in one pass, then load each batch by key and record it in the history.

    Child tables have no date column, so computing batches separately would rescan them for every batch.
    """
    pending_days = [day for batch in batches for day in batch]
    with create_scratch_folder(warehouse.spark, "facts") as folder:
        staging = replace(warehouse, root=folder.path)
        for batch in batches:
            with history.attempt(fact.job, batch):
                if batch is batches[0]:
                    with scale_shuffle_partitions(warehouse.spark, len(batches)):
                        load_fact_days(
                            fact,
                            source,
                            warehouse,
                            pending_days,
                            into=staging,
                            are_all=is_full_load,
                        )
                # A daily window includes the following midnight, which is stored under the next day.
                staged_df = staging.mart(fact).read_days(
                    {*batch, *(day + ONE_DAY for day in batch)}
                )
                load_unique(
                    warehouse.mart(fact),
                    staged_df.where(in_daily_windows(fact.sold_at, batch)),
                    fact.mode,
                    fact.key,
                )


def _trading_calendar(
    source: Source, warehouse: Warehouse, start_date: date | None, end_date: date | None
) -> list[date]:
    """Return all days of months with transactions, within the bounds. The end defaults to the last transaction date."""
    transaction_dates = collect_distinct_dates(
        all_current_headers(source, warehouse), f"to_date({SOLD_AT})"
    )
    return [
        day
        for day in Grain.MONTH.whole_periods(transaction_dates)
        if (start_date or day) <= day <= (end_date or transaction_dates[-1])
    ]


def _get_pending_days(
    history: LoadHistory, layer: Layer, days: Sequence[date]
) -> list[date]:
    """Return the days the layer has not loaded successfully since its upstream layer last loaded them."""
    attempts = history.attempts(layer.job)
    upstream_attempts = (
        history.attempts(layer.below.job) if isinstance(layer, Rollup) else {}
    )

    def is_up_to_date(day: date) -> bool:
        return (
            day in attempts
            and attempts[day].succeeded
            and (
                day not in upstream_attempts
                or upstream_attempts[day].id < attempts[day].id
            )
        )

    return [day for day in days if not is_up_to_date(day)]


def _split_into_batches(
    days: list[date], days_per_load: int, grain: Grain = Grain.DAY
) -> list[list[date]]:
    """Split sorted ``days`` into batches, extending each to a period boundary so that no period spans two batches."""
    if days_per_load < 1:
        raise ValueError("a load needs at least one day")
    batches = []
    while days:
        end = bisect_right(days, grain.last_day(days[:days_per_load][-1]))
        batches.append(days[:end])
        days = days[end:]
    return batches
