"""Load facts from the sources, and each rollup from its stored upstream layer. Every load is idempotent."""

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from martforge.marts import compliments
from martforge.marts.layers import Fact, Layer, Rollup
from martforge.marts.transactions import Transactions
from martforge.operators.windows import in_daily_windows, in_window
from martforge.periods import ALL_TIME, Grain, TimeWindow, calendar_days, day_ranges
from martforge.plans.corrections import all_current_headers, current_headers
from martforge.plans.history import LoadHistory
from martforge.plans.warehouse import Warehouse
from martforge.sinks.loads import load, load_unique
from martforge.sinks.table import TableNotLoadedError
from martforge.sources.schemas import MERCHANT, SOLD_AT
from martforge.sources.tables import Source, RangeFilter
from martforge.workspace import staging


def load_fact(
    fact: Fact,
    source: Source,
    warehouse: Warehouse,
    window: TimeWindow = ALL_TIME,
    merchant: int | None = None,
    key: str | Sequence[str] | None = None,
) -> DataFrame:
    """Load facts, optionally filtered by time window and merchant, and return the stored table.

    Existing rows with a matching ``key`` (the transaction id by default) are replaced; all others are unchanged.
    """
    if window.is_open and merchant is None:
        all_transactions = Transactions(
            source, all_current_headers(source, warehouse), are_all=True
        )
        return _store_facts(fact, warehouse, all_transactions, key)
    with _read_transactions(
        source, warehouse, in_window(SOLD_AT, window), [window], merchant
    ) as transactions:
        return _store_facts(fact, warehouse, transactions, key)


def load_fact_days(
    fact: Fact,
    source: Source,
    warehouse: Warehouse,
    days: Collection[date],
    merchant: int | None = None,
    into: Warehouse | None = None,
    are_all: bool = False,
) -> DataFrame:
    """Load ``days`` in a single job, equivalent to one daily run per day, and return the stored table.

    Corrections are read from ``warehouse`` even if ``into`` sets a different target. ``are_all`` indicates that
    ``days`` cover every sale, so filtering the child tables can be skipped.
    """
    windows = [TimeWindow.of_days(first, last) for first, last in day_ranges(days)]
    with _read_transactions(
        source, warehouse, in_daily_windows(SOLD_AT, days), windows, merchant, are_all
    ) as transactions:
        return _store_facts(fact, into or warehouse, transactions)


def load_compliments(
    source: Source,
    warehouse: Warehouse,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Upsert the compliments from midnight on ``first`` to midnight on ``last``, and return the stored mart."""
    return load_fact(
        compliments.FACT, source, warehouse, TimeWindow.between_midnights(first, last)
    )


def roll_up_days(
    rollup: Rollup,
    warehouse: Warehouse,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Rebuild an hourly or daily mart for one day, a date range or (by default) all days; return the stored mart."""
    if first is None and last is not None:
        raise ValueError("a last day needs a first day")
    return _roll_up_if_complete(
        rollup, Grain.DAY, warehouse, first and calendar_days(first, last or first)
    )


def roll_up_month(
    rollup: Rollup, warehouse: Warehouse, as_of: date | None = None
) -> DataFrame:
    """Rebuild the month-to-date totals through ``as_of``, or every month; return the stored mart."""
    return _roll_up_if_complete(
        rollup,
        Grain.MONTH,
        warehouse,
        as_of and calendar_days(as_of.replace(day=1), as_of),
    )


def roll_up_year(
    rollup: Rollup, warehouse: Warehouse, year: int | None = None
) -> DataFrame:
    """Rebuild one year of a yearly mart, or every year; return the stored mart."""
    return _roll_up_if_complete(
        rollup,
        Grain.YEAR,
        warehouse,
        year and Grain.YEAR.whole_periods([date(year, 1, 1)]),
    )


def roll_up(
    rollup: Rollup, warehouse: Warehouse, days: Collection[date] | None = None
) -> None:
    """Aggregate ``days`` from the upstream layer and overwrite the periods containing them; None means all days.

    Groups and periods that no longer have upstream rows are deleted. Other periods are unchanged.
    """
    upstream = warehouse.mart(rollup.below)
    mart = warehouse.mart(rollup)
    if days is None:
        mart.overwrite(rollup.sum_up(upstream.read()))
    else:
        mart.replace_days(
            rollup.sum_up(upstream.read_days(days)), rollup.grain.whole_periods(days)
        )


@contextmanager
def _read_transactions(
    source: Source,
    warehouse: Warehouse,
    in_time: Column,
    windows: Sequence[TimeWindow],
    merchant: int | None,
    are_all: bool = False,
) -> Iterator[Transactions]:
    predicate = in_time if merchant is None else in_time & (col(MERCHANT) == merchant)
    range_filters = [
        [RangeFilter(SOLD_AT, window.start, window.end) for window in windows],
        RangeFilter(MERCHANT, merchant, merchant),
    ]
    with staging(warehouse.spark) as stage:
        # Skip staging on a full load: a copy of all headers would be no cheaper to read than the source.
        headers_df = current_headers(
            source,
            warehouse,
            predicate,
            range_filters,
            (lambda df: df) if are_all else stage,
        )
        yield Transactions(source, headers_df, stage, are_all)


def _store_facts(
    fact: Fact,
    warehouse: Warehouse,
    transactions: Transactions,
    key: str | Sequence[str] | None = None,
) -> DataFrame:
    table = warehouse.mart(fact)
    if key is None:
        load_unique(table, fact.compute(transactions), fact.mode, fact.key)
    else:
        load(table, fact.compute(transactions), fact.mode, key)
    return table.read()


def _roll_up_if_complete(
    rollup: Rollup, grain: Grain, warehouse: Warehouse, days: list[date] | None
) -> DataFrame:
    if rollup.grain is not grain:
        raise ValueError(f"{rollup.job} is rolled up by {rollup.grain}, not by {grain}")
    _require_successful_loads(rollup.below, warehouse, days)
    roll_up(rollup, warehouse, days)
    return warehouse.read(rollup)


def _require_successful_loads(
    layer: Layer, warehouse: Warehouse, days: Collection[date] | None
) -> None:
    """Raise if the latest recorded load of any of ``days`` did not succeed. In-progress loads are never visible."""
    incomplete_days = {
        day
        for day, attempt in LoadHistory(warehouse).attempts(layer.job).items()
        if not attempt.succeeded
    }
    blocking_days = (
        incomplete_days if days is None else incomplete_days.intersection(days)
    )
    if blocking_days:
        raise TableNotLoadedError(
            f"{layer.job} has not finished for {len(blocking_days)} days, from {min(blocking_days)} on"
        )
