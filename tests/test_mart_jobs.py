"""Tests for loads, backfills and the nightly run: time windows, job ordering and failure recovery."""

from dataclasses import replace
from datetime import date, datetime

import pytest

from martforge.marts import sales, tax
from martforge.marts.transactions import Transactions
from martforge.periods import Grain, TimeWindow, calendar_days
from martforge.plans.backfill import backfill, catch_up, release_ready_months
from martforge.plans.config import Config
from martforge.plans.history import LoadHistory
from martforge.plans.mart_loads import (
    load_fact,
    roll_up_days,
    roll_up_month,
    roll_up_year,
)
from martforge.plans.nightly import run_nightly
from martforge.sinks.table import TableNotLoadedError
from martforge.sources.schemas import SCHEMAS, SchemaMismatchError
from martforge.sources.tables import ParquetSource
from tests.shop_tables import DAY, NEXT_DAY, SHOP, make_header, write_tables
from tests.support import assert_rows

NIGHTLY_TOTALS = [
    ("sales_fact", 5, 270),
    ("sales_hourly", 3, 210),
    ("sales_daily", 2, 210),
    ("tax_fact", 3, 19),
    ("tax_daily", 2, 19),
    ("compliment_fact", 1, 15),
    ("replica_repair", 3, 37),
]


def attempts(frame, job, *days_and_states):
    rows = [
        (attempt_id, job, day, 1, state, None, None)
        for attempt_id, (day, state) in enumerate(days_and_states, 1)
    ]
    return frame(SCHEMAS["load_history"], *rows)


def test_consecutive_windows_load_midnight_boundary_once(shop, warehouse):
    for day in (DAY, NEXT_DAY, DAY):
        fact_df = load_fact(sales.FACT, shop, warehouse, TimeWindow.of_days(day))
    assert_rows(fact_df, sales.FACT.compute(Transactions(shop)))


def test_empty_extract_is_noop(shop, warehouse):
    assert load_fact(tax.FACT, shop, warehouse, merchant=11).isEmpty()
    load_fact(tax.FACT, shop, warehouse, merchant=10)
    version = warehouse.mart(tax.FACT).version()
    assert (
        load_fact(
            tax.FACT, shop, warehouse, TimeWindow(end=datetime(2020, 1, 1))
        ).count()
        == 3
    )
    assert warehouse.mart(tax.FACT).version() == version


def test_sale_moved_to_another_day_is_not_duplicated(spark, shop, warehouse, tmp_path):
    load_fact(tax.FACT, shop, warehouse)
    updated_source = ParquetSource(
        spark,
        write_tables(
            tmp_path, {"pos_transactions": [make_header(4, "2023-11-20 10:00", 80)]}
        ),
    )
    fact_df = load_fact(
        tax.FACT, updated_source, warehouse, TimeWindow.of_days(date(2023, 11, 20))
    )
    assert_rows(
        fact_df.select(tax.FACT.key, tax.FACT.day),
        [(1, DAY), (5, NEXT_DAY), (4, date(2023, 11, 20))],
    )


@pytest.mark.parametrize(
    ("status", "problem"), [("status AS state", "missing"), ("1 AS status", "int")]
)
def test_load_fails_on_source_schema_mismatch(
    spark, shop, warehouse, tmp_path, status, problem
):
    invalid_df = shop.table("pos_transactions").selectExpr("* EXCEPT (status)", status)
    invalid_df.write.parquet(str(tmp_path / "pos_transactions.parquet"))
    with pytest.raises(SchemaMismatchError, match=f"status is {problem}"):
        load_fact(sales.FACT, ParquetSource(spark, str(tmp_path)), warehouse)


def test_orphan_line_with_extreme_values_does_not_fail_load(
    spark, shop, warehouse, tmp_path
):
    lines = [*SHOP["transaction_detail"], (99, 404, 500, 2_000_000_000, 50_000_000)]
    addons = [
        *SHOP["transaction_addon_detail"],
        (99, 2_000_000_000, 2_000_000_000, 50_000_000),
    ]
    source_dir = write_tables(
        tmp_path,
        SHOP | {"transaction_detail": lines, "transaction_addon_detail": addons},
    )
    assert_rows(
        load_fact(sales.FACT, ParquetSource(spark, source_dir), warehouse),
        sales.FACT.compute(Transactions(shop)),
    )


def test_rollups_overwrite_only_target_period(shop, warehouse):
    load_fact(tax.FACT, shop, warehouse)
    assert roll_up_days(tax.DAILY, warehouse, NEXT_DAY).count() == 1
    assert roll_up_days(tax.DAILY, warehouse, DAY).count() == 3
    month_to_date_df = tax.MONTHLY.plain(
        roll_up_month(tax.MONTHLY, warehouse, as_of=DAY)
    )
    assert_rows(
        month_to_date_df.select("base_type", "transaction_value"), [(1, 80), (2, 100)]
    )
    roll_up_month(tax.MONTHLY, warehouse, as_of=NEXT_DAY)
    assert roll_up_year(tax.YEARLY, warehouse, 2024).isEmpty()
    assert_rows(
        roll_up_year(tax.YEARLY, warehouse, 2023),
        tax.YEARLY.compute(Transactions(shop)),
    )


def test_rollup_fails_when_fact_load_is_incomplete(shop, warehouse, frame):
    with pytest.raises(TableNotLoadedError):
        roll_up_days(tax.DAILY, warehouse)
    load_fact(tax.FACT, shop, warehouse)
    LoadHistory(warehouse).table.append(
        attempts(frame, "tax_fact", (DAY, "success"), (DAY, "failed"))
    )
    with pytest.raises(TableNotLoadedError, match="2023-10-02"):
        roll_up_days(tax.DAILY, warehouse, DAY, NEXT_DAY)


def test_restarted_backfill_skips_completed_loads_and_matches_full_build(
    shop, warehouse, break_writes
):
    break_writes(tax.MONTHLY.table)
    with pytest.raises(OSError):
        backfill(tax.FAMILY, shop, warehouse, DAY, NEXT_DAY, days_per_load=1)
    committed_versions = [
        warehouse.mart(layer).version() for layer in (tax.FACT, tax.DAILY)
    ]

    totals_df = backfill(tax.FAMILY, shop, warehouse, DAY, NEXT_DAY, days_per_load=1)
    assert [
        warehouse.mart(layer).version() for layer in (tax.FACT, tax.DAILY)
    ] == committed_versions
    assert_rows(totals_df.drop("layer", "row_count"), [(2023, 190, 19, 5)] * 4)
    for layer in tax.FAMILY.layers:
        assert_rows(warehouse.read(layer), layer.compute(Transactions(shop)))


def test_backfill_recomputes_stale_rollups(shop, warehouse):
    backfill(tax.FAMILY, shop, warehouse, DAY, DAY)
    with LoadHistory(warehouse).attempt(tax.FACT.job, [DAY]):
        warehouse.mart(tax.FACT).overwrite(
            warehouse.read(tax.FACT).where(f"{tax.FACT.key} = 4")
        )
    totals_df = backfill(tax.FAMILY, shop, warehouse, DAY, DAY)
    assert_rows(totals_df.select("transaction_value"), [(80,)] * 4)


def test_catch_up_loads_incomplete_days_and_is_idempotent(shop, warehouse, frame):
    history = LoadHistory(warehouse)
    day_after_gap = date(2023, 10, 4)
    prior_attempts = [
        (DAY, "success"),
        (day_after_gap, "success"),
        (day_after_gap, None),
    ]
    history.table.append(attempts(frame, "tax_fact", *prior_attempts))
    assert_rows(catch_up(tax.FACT, shop, warehouse).select(tax.FACT.key), [(5,)])
    new_attempts_df = (
        history.table.read()
        .where("attempt_id > 3")
        .select("data_date", "try_number", "run_state")
    )
    assert_rows(
        new_attempts_df, [(NEXT_DAY, 1, "success"), (day_after_gap, 2, "success")]
    )

    versions = history.table.version(), warehouse.mart(tax.FACT).version()
    catch_up(tax.FACT, shop, warehouse)
    assert (history.table.version(), warehouse.mart(tax.FACT).version()) == versions


def test_catch_up_loads_nothing_without_history(shop, warehouse):
    assert catch_up(tax.FACT, shop, warehouse).isEmpty()


def test_incomplete_month_is_not_released_or_modified(shop, warehouse, frame):
    load_fact(tax.FACT, shop, warehouse)
    roll_up_days(tax.DAILY, warehouse)
    month_to_date_df = roll_up_month(tax.MONTHLY, warehouse, as_of=DAY)
    october_attempts = [
        (day, "success") for day in calendar_days(date(2023, 10, 1), date(2023, 10, 31))
    ]

    incomplete_result = release_ready_months(
        tax.MONTHLY,
        warehouse,
        attempts(frame, "tax_fact", *october_attempts[:-1]),
        "tax_fact",
    )
    assert incomplete_result.held_back == {date(2023, 10, 1): [date(2023, 10, 31)]}
    assert_rows(incomplete_result.mart, month_to_date_df)
    complete_result = release_ready_months(
        tax.MONTHLY,
        warehouse,
        attempts(frame, "tax_fact", *october_attempts),
        "tax_fact",
    )
    assert not complete_result.held_back
    assert_rows(complete_result.mart, tax.MONTHLY.compute(Transactions(shop)))


def test_nightly_run_retries_failed_job_and_applies_config(
    shop, warehouse, break_writes
):
    custom_warehouse = replace(
        warehouse, grain=Grain.MONTH, table_names={"tax_fact": "taxed_sales"}
    )
    config = Config(
        shop,
        custom_warehouse,
        keys={"tax_fact": ["raw_mart_tax_report_no_nota"]},
        retry_delay_seconds=0,
    )
    break_writes("taxed_sales")
    assert_rows(run_nightly(config, DAY), NIGHTLY_TOTALS)
    attempts_df = (
        LoadHistory(warehouse)
        .table.read()
        .where("job_name = 'tax_fact'")
        .select("try_number", "run_state")
    )
    assert_rows(attempts_df, [(1, "failed"), (2, "success")])


def test_nightly_run_fails_after_exhausting_retries_and_recovers_on_rerun(
    shop, warehouse, break_writes
):
    config = Config(shop, warehouse, retry_delay_seconds=0)
    break_writes(tax.FACT.table, times=2)
    with pytest.raises(OSError):
        run_nightly(config, DAY)
    assert not warehouse.mart(tax.DAILY).is_loaded()
    assert warehouse.mart(sales.DAILY).is_loaded()
    assert_rows(run_nightly(config, DAY), NIGHTLY_TOTALS)
