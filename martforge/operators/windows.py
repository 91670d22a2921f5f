"""Filter rows by run window and calendar day.

Predicates compare columns directly with literals so that they can be pushed down to Parquet and JDBC scans.
"""

import operator
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    col,
    concat,
    count,
    count_if,
    date_sub,
    explode,
    expr,
    lit,
    when,
)

from martforge.functions.times import add_hours, timestamp_ntz_literal
from martforge.periods import ONE_DAY, DailySchedule, TimeWindow, day_ranges


def in_window(time_column: str, window: TimeWindow) -> Column:
    """Return a predicate matching timestamps in the window, inclusive of both bounds. Nulls never match."""
    timestamp = col(time_column)
    predicate = timestamp.isNotNull()
    if window.start:
        predicate &= timestamp >= timestamp_ntz_literal(window.start)
    if window.end:
        predicate &= timestamp <= timestamp_ntz_literal(window.end)
    return predicate


def in_daily_windows(time_column: str, days: Iterable[date]) -> Column:
    """Return a predicate matching timestamps in the run window of any of ``days``, midnight to midnight inclusive."""
    predicates = [
        f"({time_column} >= TIMESTAMP_NTZ '{start}' AND {time_column} <= TIMESTAMP_NTZ '{end + ONE_DAY}')"
        for start, end in day_ranges(days)
    ]
    return expr(" OR ".join(predicates) or "false")


def on_days(date_expr: str, days: Iterable[date]) -> Column:
    """Return a predicate that is true when the SQL expression ``date_expr`` is one of ``days``."""
    predicates = [
        f"({date_expr} >= DATE '{start}' AND {date_expr} <= DATE '{end}')"
        for start, end in day_ranges(days)
    ]
    return expr(" OR ".join(predicates) or "false")


def collect_distinct_dates(df: DataFrame, date_expr: str) -> list[date]:
    """Collect the sorted, distinct values of a SQL date expression. Dates have low cardinality, so this is safe."""
    return sorted(
        row[0] for row in df.selectExpr(date_expr).distinct().collect() if row[0]
    )


def changed_in(change_columns: Sequence[str], window: TimeWindow) -> Column:
    """Match rows with any change timestamp in the window. With no change columns, match every row (a full load)."""
    if not change_columns:
        return lit(True)
    return reduce(operator.or_, (in_window(name, window) for name in change_columns))


def run_dates_for_timestamp(timestamp: Column, schedule: DailySchedule) -> Column:
    """Return the dates of the runs that read ``timestamp``: two on a window boundary, none for a null."""
    shifted_timestamp = add_hours(timestamp, -schedule.offset_hours)
    run_date = shifted_timestamp.cast("date")
    return (
        when(timestamp.isNull(), array())
        .when(
            shifted_timestamp == run_date.cast("timestamp_ntz"),
            array(run_date, date_sub(run_date, 1)),
        )
        .otherwise(array(run_date))
    )


def rows_per_run(
    df: DataFrame, time_column: str, schedules: Mapping[str, DailySchedule]
) -> DataFrame:
    """Return the window, row count and number of rows shared with the next run, for each schedule and run."""
    timestamp = col(time_column)

    def summarize_runs(name: str, schedule: DailySchedule) -> DataFrame:
        start = add_hours(col("run_date").cast("timestamp_ntz"), schedule.offset_hours)
        end = add_hours(start, 24)
        return (
            df.select(
                timestamp,
                explode(run_dates_for_timestamp(timestamp, schedule)).alias("run_date"),
            )
            .groupBy(
                lit(name).alias("schedule"),
                "run_date",
                start.alias("window_start"),
                end.alias("window_end"),
            )
            .agg(
                count("*").alias("rows_read"),
                count_if(timestamp == end).alias("rows_at_end"),
            )
        )

    return reduce(
        DataFrame.union,
        (summarize_runs(name, schedule) for name, schedule in schedules.items()),
    )


def changes_per_run(
    df: DataFrame, flags: Mapping[str, str], schedule: DailySchedule
) -> DataFrame:
    """Return each row once per run that selects it, with ``run_date`` as the first column.

    ``flags`` maps each change column to a new boolean column indicating whether it falls in that run's window.
    """
    run_dates = {
        flag: run_dates_for_timestamp(col(name), schedule)
        for name, flag in flags.items()
    }
    exploded_df = df.select(
        explode(array_distinct(concat(*run_dates.values()))).alias("run_date"), "*"
    )
    return exploded_df.withColumns(
        {
            flag: array_contains(dates, col("run_date"))
            for flag, dates in run_dates.items()
        }
    )
