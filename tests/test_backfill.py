"""Tests that a backfill avoids redundant work and gives the same result as running each load separately."""

from collections import Counter
from dataclasses import replace
from datetime import date

import pytest

from martforge.marts import compliments, sales, tax
from martforge.marts.transactions import Transactions
from martforge.periods import Grain, calendar_days
from martforge.plans.backfill import backfill
from martforge.plans.corrections import corrections_table
from martforge.plans.history import LoadHistory
from martforge.plans.mart_loads import load_fact_days
from martforge.sources.tables import ParquetSource
from tests.shop_tables import (
    DAY,
    HEADERS,
    NEXT_DAY,
    SHOP,
    make_correction,
    make_header,
    write_tables,
)
from tests.support import SpySource, assert_rows

FIRST_DAY = date(2023, 10, 1)
LAST_DAY = date(2023, 10, 4)


def without_rollups(family):
    return replace(family, rollups=())


def get_load_states(warehouse, layer):
    return {
        day: attempt.state
        for day, attempt in LoadHistory(warehouse).attempts(layer.job).items()
    }


@pytest.fixture(scope="module")
def odd_shop(spark, tmp_path_factory):
    # Synthetic edge cases: null and duplicate IDs, a null sale timestamp, and sales around a midnight batch boundary.
    authorised = {"otoritas": 7, "id_kasir_bayar": 3}
    headers = [
        make_header(None, "2023-10-03 00:00", 1),
        make_header(1, "2023-10-04 08:00", 2),
        make_header(5, "2023-10-04 09:00", 3),
        *[make_header(8, "2023-10-01 09:00", 4, m_user_id_user=None)] * 2,
        make_header(9, "2023-10-02 09:00", 5, tgl=None),
        make_header(10, "2023-10-03 00:00", 6, **authorised),
        make_header(11, "2023-10-03 00:00:01", 7, **authorised),
    ]
    extra_rows = {
        "pos_transactions": headers,
        "transaction_detail": [
            (91, None, 500, 1, 1, 1, 1, 1),
            (92, 404, 500, 1, 1, 1, 1, 1),
            (None, 8),
            (93, 9),
        ],
        "transaction_addon_detail": [(None, 1, 1, 1), (92, 1, 1, 1)],
        "transaction_has_promo": [(3, 10, 4, 1), (4, 11, 4, 2), (5, None, 4, 3)],
        "transaction_updates": [
            make_correction(1, 4, "2023-10-04 12:00", 81),
            make_correction(2, 12, "2023-10-01 12:00", 8),
        ],
    }
    tables = SHOP | {
        name: [*SHOP.get(name, []), *rows] for name, rows in extra_rows.items()
    }
    return ParquetSource(
        spark, write_tables(tmp_path_factory.mktemp("odd_shop"), tables)
    )


@pytest.mark.parametrize(
    "family, bounds",
    [(sales.FAMILY, ()), (tax.FAMILY, (DAY, NEXT_DAY))],
    ids=["all", "bounded"],
)
def test_reads_each_child_table_once_across_batches(shop, warehouse, family, bounds):
    source = SpySource(shop)
    backfill(without_rollups(family), source, warehouse, *bounds, days_per_load=1)
    read_counts = Counter(
        name for name, *_ in source.requests if name != "pos_transactions"
    )
    assert read_counts == Counter(family.fact.child_tables)
    assert_rows(warehouse.read(family.fact), family.fact.compute(Transactions(shop)))


@pytest.mark.parametrize(
    "family, grain, is_corrected",
    [
        (sales.FAMILY, Grain.DAY, False),
        (tax.FAMILY, Grain.MONTH, True),
        (compliments.FAMILY, Grain.DAY, False),
    ],
    ids=["sales", "tax", "compliment"],
)
def test_matches_incremental_loads_on_edge_cases(
    odd_shop, warehouse, tmp_path, family, grain, is_corrected
):
    backfilled = replace(warehouse, grain=grain)
    incremental = replace(warehouse, root=str(tmp_path / "apart"))
    if is_corrected:
        for target in (backfilled, incremental):
            corrections_table(target).append(odd_shop.table("transaction_updates"))
    backfill(without_rollups(family), odd_shop, backfilled, days_per_load=2)
    for batch in ([FIRST_DAY, DAY], [NEXT_DAY, LAST_DAY]):
        load_fact_days(family.fact, odd_shop, incremental, batch)
    assert_rows(backfilled.read(family.fact), incremental.read(family.fact))


def test_resumes_after_failure_without_reloading_completed_batches(
    shop, warehouse, break_writes, monkeypatch
):
    original_attempt = LoadHistory.attempt

    def fail_on_second_day(history, job, days):
        break_writes(tax.FACT.table, times=int(DAY in days))
        return original_attempt(history, job, days)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(LoadHistory, "attempt", fail_on_second_day)
        backfill(without_rollups(tax.FAMILY), shop, warehouse, days_per_load=1)
    assert get_load_states(warehouse, tax.FACT) == {FIRST_DAY: "success", DAY: "failed"}

    backfill(without_rollups(tax.FAMILY), shop, warehouse, days_per_load=1)
    attempts_df = (
        LoadHistory(warehouse)
        .table.read()
        .where("run_state = 'success'")
        .select("data_date", "try_number")
    )
    assert_rows(attempts_df, [(FIRST_DAY, 1), (DAY, 2), (NEXT_DAY, 1)])
    assert_rows(warehouse.read(tax.FACT), tax.FACT.compute(Transactions(shop)))


def test_shared_pass_scales_partitions_and_records_failure_on_first_batch(
    spark, shop, warehouse
):
    original_conf = spark.conf.getAll
    partition_counts = []

    def failing_rule(_):
        for bound in ("initial", "min"):
            partition_counts.append(
                int(
                    spark.conf.get(
                        f"spark.sql.adaptive.coalescePartitions.{bound}PartitionNum"
                    )
                )
            )
        raise OSError("the source went away")

    with pytest.raises(OSError):
        backfill(
            replace(tax.FAMILY, fact=replace(tax.FACT, rule=failing_rule)),
            shop,
            warehouse,
            days_per_load=1,
        )
    assert partition_counts == [
        3 * int(original_conf["spark.sql.shuffle.partitions"]),
        3 * spark.sparkContext.defaultParallelism,
    ]
    assert spark.conf.getAll == original_conf
    assert get_load_states(warehouse, tax.FACT) == {FIRST_DAY: "failed"}


def test_each_month_and_year_is_rolled_up_once(spark, warehouse, tmp_path):
    sale_dates = ["2023-11-01", "2023-12-01", "2023-12-31", "2024-01-02"]
    headers = [
        make_header(transaction_id, day, 10)
        for transaction_id, day in enumerate(sale_dates)
    ]
    source = ParquetSource(spark, write_tables(tmp_path, {"pos_transactions": headers}))
    backfill(tax.FAMILY, source, warehouse)
    for layer in (tax.MONTHLY, tax.YEARLY):
        assert not [
            path for path in warehouse.mart(layer).unused_paths(1) if "/load-" in path
        ]
        assert_rows(warehouse.read(layer), layer.compute(Transactions(source)))
        assert get_load_states(warehouse, layer) == dict.fromkeys(
            calendar_days(date(2023, 11, 1), date(2024, 1, 2)), "success"
        )


@pytest.mark.parametrize("headers", [[], HEADERS[-2:]], ids=["no headers", "no sales"])
def test_source_without_sales_produces_empty_fact_table(
    spark, warehouse, tmp_path, headers
):
    source = ParquetSource(spark, write_tables(tmp_path, {"pos_transactions": headers}))
    assert backfill(
        without_rollups(tax.FAMILY), source, warehouse, days_per_load=1
    ).isEmpty()
