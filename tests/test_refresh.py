"""Tests that incrementally applying corrections to stored marts matches a full rebuild."""

import shutil
from datetime import date, datetime

import pytest

from martforge.marts import sales, tax
from martforge.marts.transactions import Transactions
from martforge.operators.id_scope import IdScope
from martforge.periods import TimeWindow, calendar_days
from martforge.plans.backfill import release_ready_months
from martforge.plans.mart_loads import load_fact
from martforge.plans.refresh import (
    apply_arrivals,
    apply_correction_feed,
    apply_corrections,
    rebuild_downstream,
    get_restated_groups,
)
from martforge.plans.warehouse import Warehouse
from martforge.sources.schemas import SCHEMAS
from martforge.sources.tables import ParquetSource, RangeFilter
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

NEW_YEAR = date(2024, 1, 1)
VOID_FIRST_SALE = make_correction(1, 1, "2023-10-02 09:15", 100, status="9")
MOVE_LAST_SALE = make_correction(3, 5, "2024-01-01 12:00", 12)
SUPERSEDED = make_correction(2, 5, "2023-12-01 12:00", 11)


@pytest.fixture
def batch(spark, tmp_path_factory):
    """Return a factory, ``batch(*corrections)``, that builds a DataFrame from correction rows."""

    def make_batch(*corrections):
        source_dir = write_tables(
            tmp_path_factory.mktemp("batch"), {"transaction_updates": corrections}
        )
        return ParquetSource(spark, source_dir).table("transaction_updates")

    return make_batch


@pytest.fixture
def corrected(spark, tmp_path):
    """Return the transactions with ``VOID_FIRST_SALE`` and ``MOVE_LAST_SALE`` already applied at the source."""
    headers = [*HEADERS[1:4], make_header(5, "2024-01-01 12:00", 12)]
    source_dir = write_tables(
        tmp_path / "corrected", SHOP | {"pos_transactions": headers}
    )
    return Transactions(ParquetSource(spark, source_dir))


def build_marts(family, source, warehouse):
    load_fact(family.fact, source, warehouse)
    rebuild_downstream(family.fact, family.rollups, warehouse)


@pytest.fixture(scope="module")
def built_once(spark, shop, tmp_path_factory):
    base_warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("built")))
    build_marts(tax.FAMILY, shop, base_warehouse)
    return base_warehouse.root


@pytest.fixture
def warehouse(warehouse, built_once):
    """Return a warehouse preloaded with the shop's tax tables."""
    shutil.copytree(built_once, warehouse.root)
    return warehouse


def versions(family, warehouse):
    return [warehouse.mart(layer).version() for layer in family.layers]


def test_refresh_matches_full_rebuild_and_is_idempotent(
    shop, warehouse, batch, corrected
):
    build_marts(sales.FAMILY, shop, warehouse)
    refresh = apply_corrections(
        sales.FAMILY,
        shop,
        warehouse,
        batch(VOID_FIRST_SALE, MOVE_LAST_SALE, MOVE_LAST_SALE),
    )
    assert refresh.days == [DAY, NEXT_DAY, NEW_YEAR]
    for layer in sales.FAMILY.layers:
        assert_rows(warehouse.read(layer), layer.compute(corrected))

    refreshed_versions = versions(sales.FAMILY, warehouse)
    assert not apply_corrections(
        sales.FAMILY, shop, warehouse, batch(SUPERSEDED, VOID_FIRST_SALE)
    ).days
    assert versions(sales.FAMILY, warehouse) == refreshed_versions


def test_refresh_skips_unaffected_partitions_and_drops_empty_ones(
    shop, warehouse, batch
):
    versions_before = versions(tax.FAMILY, warehouse)
    apply_corrections(tax.FAMILY, shop, warehouse, batch(MOVE_LAST_SALE))
    for old, new in zip(
        versions_before[:2], versions(tax.FAMILY, warehouse), strict=False
    ):
        assert new.partitions == {str(DAY), str(NEW_YEAR)}
        assert new.loads[str(DAY)] == old.loads[str(DAY)]


@pytest.mark.parametrize(
    "stopped_at", [tax.FACT, tax.DAILY, tax.YEARLY], ids=lambda layer: layer.job
)
def test_rerun_completes_interrupted_refresh(
    shop, warehouse, batch, corrected, break_writes, stopped_at
):
    corrections_df = batch(VOID_FIRST_SALE, MOVE_LAST_SALE)
    break_writes(stopped_at.table)
    with pytest.raises(OSError):
        apply_corrections(tax.FAMILY, shop, warehouse, corrections_df)

    refresh = apply_corrections(tax.FAMILY, shop, warehouse, corrections_df)
    for layer in (tax.DAILY, tax.YEARLY):
        assert_rows(warehouse.read(layer), layer.compute(corrected))
    changes_df = get_restated_groups(
        tax.MONTHLY, warehouse, refresh, ["year", "month", "base_type"]
    )
    assert_rows(
        changes_df.select(
            "month",
            "base_type",
            "change_type",
            "old_transaction_value",
            "new_transaction_value",
        ),
        [
            (10, 2, "removed", 100, None),
            (10, 1, "changed", 90, 80),
            (1, 1, "added", None, 12),
        ],
    )


def test_reloading_past_day_preserves_corrections(shop, warehouse, batch, corrected):
    apply_corrections(
        tax.FAMILY, shop, warehouse, batch(VOID_FIRST_SALE, MOVE_LAST_SALE), rollups=[]
    )
    assert_rows(
        load_fact(tax.FACT, shop, warehouse, TimeWindow.of_days(DAY)),
        tax.FACT.compute(corrected),
    )
    assert_rows(load_fact(sales.FACT, shop, warehouse), sales.FACT.compute(corrected))
    assert not apply_arrivals(
        tax.FAMILY, shop, warehouse, TimeWindow.of_days(DAY), rollups=[]
    ).days


def test_child_tables_are_read_for_restored_but_not_repriced_sales(
    shop, warehouse, batch
):
    source = SpySource(shop)

    def apply_and_track_reads(correction):
        source.requests.clear()
        apply_corrections(tax.FAMILY, source, warehouse, batch(correction))
        fact_df = tax.FACT.plain(warehouse.read(tax.FACT)).where("id_transaction = 1")
        return fact_df.select("transaction_value", "tax_value").collect(), {
            name for name, *_ in source.requests
        }

    assert apply_and_track_reads(make_correction(1, 1, "2023-10-02", 70)) == (
        [(70, 11)],
        {"pos_transactions"},
    )
    assert apply_and_track_reads(
        make_correction(2, 1, "2023-10-02", 70, status="9")
    ) == ([], {"pos_transactions"})
    assert apply_and_track_reads(make_correction(3, 1, "2023-10-02", 60)) == (
        [(60, 11)],
        {"pos_transactions", *tax.FACT.child_tables},
    )


def test_id_scope_is_built_once_from_deduplicated_batch_ids(
    shop, warehouse, batch, monkeypatch
):
    captured_ids, original_init = [], IdScope.__init__

    def spy_init(scope, df, id_column):
        captured_ids.append(sorted(row[id_column] for row in df.collect()))
        original_init(scope, df, id_column)

    monkeypatch.setattr(IdScope, "__init__", spy_init)
    apply_corrections(
        tax.FAMILY, shop, warehouse, batch(VOID_FIRST_SALE, SUPERSEDED, MOVE_LAST_SALE)
    )
    assert captured_ids == [[1, 5]]


def test_empty_batches_null_ids_and_duplicates_are_ignored(
    shop, warehouse, batch, corrected
):
    # Synthetic case: a correction with a null transaction ID.
    null_id_correction = make_correction(9, None, "2023-10-02 12:00", 5)
    versions_before = versions(tax.FAMILY, warehouse)
    for corrections_df in (batch(), batch(null_id_correction)):
        assert not apply_corrections(tax.FAMILY, shop, warehouse, corrections_df).days
    assert versions(tax.FAMILY, warehouse) == versions_before

    apply_corrections(
        tax.FAMILY,
        shop,
        warehouse,
        batch(null_id_correction, *[VOID_FIRST_SALE, MOVE_LAST_SALE] * 2),
    )
    assert_rows(warehouse.read(tax.FACT), tax.FACT.compute(corrected))


def test_correction_feed_skips_already_applied_records(shop, warehouse, batch):
    source = SpySource(shop)
    apply_correction_feed([tax.FAMILY], shop, warehouse, batch(VOID_FIRST_SALE))
    apply_correction_feed([tax.FAMILY], source, warehouse, batch(VOID_FIRST_SALE))
    assert not source.requests and warehouse.read(tax.FACT).count() == 2


def test_windowed_jobs_read_headers_once_with_pushed_down_filters(shop, warehouse):
    source = SpySource(shop)
    bounds = (datetime(2023, 10, 2), datetime(2023, 10, 3))
    apply_arrivals(tax.FAMILY, source, warehouse, TimeWindow(*bounds))
    load_fact(tax.FACT, source, warehouse, TimeWindow(*bounds), merchant=10)
    sale_time_filter = RangeFilter("transaction_tgl", *bounds)
    assert [
        filters for name, *filters in source.requests if name == "pos_transactions"
    ] == [
        [[RangeFilter("updatedate", *bounds), sale_time_filter]],
        [[sale_time_filter], RangeFilter("m_user_id_user", 10, 10)],
    ]


def test_refresh_updates_only_released_months(shop, warehouse, batch, frame):
    october_days = calendar_days(date(2023, 10, 1), date(2023, 10, 31))
    attempts = [
        (attempt_id, "tax_fact", day, 1, "success", None, None)
        for attempt_id, day in enumerate([*october_days, NEW_YEAR])
    ]
    release_ready_months(
        tax.MONTHLY, warehouse, frame(SCHEMAS["load_history"], *attempts), "tax_fact"
    )
    apply_corrections(
        tax.FAMILY,
        shop,
        warehouse,
        batch(MOVE_LAST_SALE, make_correction(4, 1, "2024-05-01", 100)),
    )
    assert_rows(
        tax.MONTHLY.plain(warehouse.read(tax.MONTHLY)).select(
            "month", "transaction_value"
        ),
        [(10, 80)],
    )
    assert_rows(tax.YEARLY.plain(warehouse.read(tax.YEARLY)).select("year"), [(2023,)])
