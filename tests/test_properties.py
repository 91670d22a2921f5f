"""Property-based tests for invariants that must hold for any input."""

import tempfile
from datetime import date

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from martforge.operators.merge import LoadMode
from martforge.periods import ONE_DAY, DailySchedule, Grain, calendar_days, day_ranges
from martforge.session import create_small_dataframe
from martforge.sinks.loads import load
from martforge.sinks.table import PartitionLayout, StoredTable
from tests.support import assert_rows

DAYS = st.dates(date(2023, 12, 20), date(2024, 3, 5))
ROWS = st.tuples(
    st.sampled_from([None, 1, 2, 3]),
    st.sampled_from([None, date(2023, 12, 31), date(2024, 1, 1)]),
)
MODES = st.sampled_from([LoadMode.UPSERT, LoadMode.IGNORE, LoadMode.REPLACE])


@given(st.lists(DAYS))
def test_day_ranges_cover_input_exactly_and_are_not_adjacent(days):
    ranges = day_ranges(days)
    assert [
        day for first, last in ranges for day in calendar_days(first, last)
    ] == sorted(set(days))
    assert all(last + ONE_DAY not in days for _, last in ranges)


@given(DAYS, st.sampled_from(Grain))
def test_whole_periods_returns_all_days_with_same_period_start(day, grain):
    period = grain.whole_periods([day])
    assert day in period and {grain.first_day(period_day) for period_day in period} == {
        period[0]
    }
    assert grain.first_day(period[-1] + ONE_DAY) == period[-1] + ONE_DAY


@given(
    DAYS,
    st.builds(DailySchedule, st.integers(0, 23), st.integers(-30, 30), st.booleans()),
)
def test_schedule_windows_are_contiguous(day, schedule):
    assert schedule.window(day).end == schedule.window(day + ONE_DAY).start


@settings(
    max_examples=5,
    derandomize=True,
    deadline=None,
    suppress_health_check=[HealthCheck.too_slow],
)
@given(
    st.lists(
        st.tuples(MODES, st.lists(ROWS, min_size=3, max_size=6)), min_size=3, max_size=3
    )
)
def test_keyed_loads_match_row_by_row_reference(spark, batches):
    expected_by_key, null_key_rows = {}, []
    with tempfile.TemporaryDirectory() as table_dir:
        table = StoredTable(spark, table_dir, PartitionLayout.by_period("day"))
        table.create("id long, day date")
        for mode, rows in batches:
            indexed_rows = [(*row, position) for position, row in enumerate(rows)]
            load(
                table,
                create_small_dataframe(
                    spark, indexed_rows, "id long, day date, position int"
                ),
                mode,
                "id",
                "position",
            )
            for key, day in rows:
                if key is None:
                    null_key_rows.append((key, day))
                elif mode is not LoadMode.IGNORE or key not in expected_by_key:
                    expected_by_key[key] = day
        assert_rows(table.read(), [*expected_by_key.items(), *null_key_rows])
