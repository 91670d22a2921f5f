"""Tests for file-based streams covering micro-batches, restarts, replays and out-of-order data."""

import json
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, hour, to_date

from martforge.marts import compliments, sales, tax
from martforge.marts.layers import OWNER_KEYS
from martforge.marts.transactions import Transactions
from martforge.plans.config import Config
from martforge.plans.mart_loads import load_fact
from martforge.plans.refresh import apply_corrections, apply_headers
from martforge.sources.schemas import select_product_fields
from martforge.sources.tables import ParquetSource
from martforge.streaming import marts, tables
from martforge.streaming.closing import DailySalesFinalizer
from martforge.streaming.runner import StreamRun
from martforge.streaming.tumbling import stream_tumbling_sales
from martforge.workspace import materialize
from tests.shop_tables import (
    DAY,
    HEADERS,
    NEXT_DAY,
    make_correction,
    make_header,
    write_file,
    write_tables,
)
from tests.support import assert_rows


class StreamInputFolders:
    """Per-table input directories where tests write files for a stream to read."""

    def __init__(self, spark, folder):
        self._folder = folder
        self._source = ParquetSource(spark, str(folder))
        self._delivered = 0

    def deliver(self, table, *rows):
        self._delivered += 1
        write_file(
            self._folder / f"{table}.parquet" / f"{self._delivered}.parquet",
            table,
            rows,
        )

    def stream(self, table):
        (self._folder / f"{table}.parquet").mkdir(parents=True, exist_ok=True)
        return self._source.stream(table, files_per_batch=1)


class CrashingRun(StreamRun):
    """Fails after a batch is loaded but before Spark commits it, so a restart replays the batch."""

    def start(self, stream, load, *args, **kwargs):
        def load_and_crash(batch_df, batch_name):
            load(batch_df, batch_name)
            raise OSError("the cluster went away")

        return super().start(stream, load_and_crash, *args, **kwargs)


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamInputFolders(spark, tmp_path / "inbox")


@pytest.fixture
def run(tmp_path):
    return StreamRun(str(tmp_path / "checkpoint"))


def run_with_replay(start_query, run):
    with pytest.raises(StreamingQueryException, match="the cluster went away"):
        start_query(CrashingRun(run.checkpoint)).awaitTermination()
    start_query(run).awaitTermination()


def test_keeps_highest_sequence_regardless_of_arrival_order(inbox, warehouse, run):
    target = warehouse.dated_table("headers", "transaction_tgl")

    def start_query(stream_run):
        stream = inbox.stream("transaction_updates")
        return tables.stream_corrections(
            stream, target, "id_transaction", "update_id", stream_run
        )

    inbox.deliver("transaction_updates", make_correction(9, 1, "2023-10-02", 90))
    run_with_replay(start_query, run)
    inbox.deliver(
        "transaction_updates",
        make_correction(4, 1, "2023-10-03", 40),
        make_correction(5, 2, "2023-10-03", 50),
    )
    inbox.deliver("transaction_updates")
    start_query(run).awaitTermination()
    assert_rows(
        target.read().select("id_transaction", "transaction_total"), [(1, 90), (2, 50)]
    )


def test_stream_replica_preserves_replica_only_columns_and_rows(
    inbox, shop, warehouse, run
):
    replica = Config(shop, warehouse).replica()
    inbox.deliver(
        "m_item_attribute",
        {"id": 1, "name": "huge\x00", "updated_at": datetime(2023, 10, 9)},
        {"id": 2},
    )
    master_df = inbox.stream("m_item_attribute")
    run_with_replay(
        lambda stream_run: tables.stream_replica(
            master_df, replica, "id", "updated_at", stream_run
        ),
        run,
    )
    assert_rows(
        replica.read().select("id", "name", "synced_at"),
        [(1, "huge", datetime(2023, 10, 2, 9)), (2, None, None), (9, "gone", None)],
    )


@pytest.mark.parametrize(
    ("family", "mart"),
    [(sales.FAMILY, sales.HOURLY), (tax.FAMILY, tax.DAILY)],
    ids=["sales", "tax"],
)
def test_late_and_duplicate_headers_are_counted_once_by_event_time(
    inbox, shop, warehouse, run, family, mart
):
    def start_query(stream_run):
        return marts.stream_headers(
            family,
            inbox.stream("pos_transactions"),
            shop,
            warehouse,
            stream_run,
            [mart],
        )

    inbox.deliver("pos_transactions", HEADERS[4], HEADERS[1])
    start_query(run).awaitTermination()
    inbox.deliver("pos_transactions", *HEADERS, HEADERS[0])
    run_with_replay(start_query, run)
    assert_rows(warehouse.read(mart), mart.compute(Transactions(shop)))


def test_streamed_corrections_retract_sale_from_original_date(
    inbox, shop, warehouse, run
):
    def start_query(stream_run):
        stream = inbox.stream("transaction_updates")
        return marts.stream_header_corrections(
            tax.FAMILY, stream, shop, warehouse, stream_run, [tax.DAILY]
        )

    load_fact(tax.FACT, shop, warehouse)
    inbox.deliver("transaction_updates", make_correction(8, 5, "2023-10-02 12:00", 15))
    run_with_replay(start_query, run)
    stale = make_correction(7, 5, "2023-10-09", 99)
    void = make_correction(9, 1, "2023-10-02", 1, status="9")
    inbox.deliver("transaction_updates", stale, void)
    start_query(run).awaitTermination()
    assert_rows(
        tax.DAILY.plain(warehouse.read(tax.DAILY)).select("date", "transaction_value"),
        [(DAY, 95)],
    )


def test_compliments_join_matches_across_restarts_in_either_arrival_order(
    inbox, warehouse, run
):
    def run_stream_and_read_values():
        headers_df = inbox.stream("pos_transactions")
        promos_df = inbox.stream("transaction_has_promo")
        marts.stream_compliments(
            headers_df, promos_df, warehouse, run
        ).awaitTermination()
        return compliments.FACT.plain(warehouse.read(compliments.FACT)).select(
            "transaction_id", "value"
        )

    inbox.deliver(
        "pos_transactions",
        make_header(1, "2023-10-02", 0, otoritas=7, id_kasir_bayar=3),
    )
    inbox.deliver("transaction_has_promo", (20, 2, 4, 8), (21, 3, 4, 9))
    assert_rows(run_stream_and_read_values(), [])
    inbox.deliver(
        "pos_transactions",
        make_header(2, "2023-10-02", 0, otoritas=7, id_kasir_bayar=3),
    )
    inbox.deliver("transaction_has_promo", (11, 1, 4, 5))
    assert_rows(run_stream_and_read_values(), [(1, 5), (2, 8)])
    inbox.deliver("transaction_has_promo", (10, 1, 4, None), (9, 2, 3, 1))
    assert_rows(run_stream_and_read_values(), [(1, None), (2, 8)])


def test_streamed_compliments_use_latest_header_and_stored_corrections(
    spark, inbox, warehouse, run, tmp_path
):
    def make_order(order_id, **overrides):
        return make_header(
            order_id,
            "2023-10-02",
            0,
            **{"otoritas": 7, "id_kasir_bayar": 3, "catatan": "z"} | overrides,
        )

    voided = {
        "pos_transactions": [make_order(1)],
        "transaction_updates": [make_correction(1, 1, "2023-10-02", 0, status="9")],
    }
    source = ParquetSource(spark, write_tables(tmp_path / "source", voided))
    updated_at = datetime(2023, 10, 5)
    apply_corrections(
        compliments.FAMILY, source, warehouse, source.table("transaction_updates")
    )
    inbox.deliver(
        "transaction_has_promo", *((order_id, order_id, 4, 5) for order_id in (1, 2, 3))
    )
    inbox.deliver(
        "pos_transactions",
        make_order(1),
        make_order(2, catatan="a", updatedate=updated_at),
        make_order(3),
    )
    inbox.deliver(
        "pos_transactions",
        make_order(2),
        make_order(3, otoritas=None, updatedate=updated_at),
    )
    headers_df = inbox.stream("pos_transactions")
    promos_df = inbox.stream("transaction_has_promo")
    query = marts.stream_compliments(headers_df, promos_df, warehouse, run)
    query.awaitTermination()
    assert_rows(
        compliments.FACT.plain(warehouse.read(compliments.FACT)).select(
            "transaction_id", "note"
        ),
        [(2, "a")],
    )
    assert not query.lastProgress.stateOperators


def test_document_versions_are_counted_once_despite_a_replay(inbox, warehouse, run):
    target = warehouse.revised_table("latest", ["_id"], tables.get_latest_versions)
    quarantine = warehouse.plain_table("quarantine")

    def make_json_row(line_number, **fields):
        return line_number, json.dumps({"_id": {"$oid": "a"}, **fields})

    def start_query(stream_run):
        stream = inbox.stream("product_documents")
        return tables.stream_latest_documents(
            stream, target, quarantine, stream_run, select_product_fields("name", "qty")
        )

    inbox.deliver("product_documents", make_json_row(5, name="newest"))
    start_query(run).awaitTermination()
    inbox.deliver(
        "product_documents",
        make_json_row(1, name="old", qty=3),
        make_json_row(2, name="old", qty=3),
        (3, "{"),
    )
    run_with_replay(start_query, run)
    assert_rows(target.read(), [("a", 5, "newest", None, 3)])
    assert_rows(quarantine.read(), [(3, "{", "not_a_json_object")])
    assert target.folded.version().number == 1
    target.fold()
    assert_rows(target.read(), [("a", 5, "newest", None, 3)])


def test_batch_names_are_unique_across_streams(inbox, tmp_path):
    batch_names = []
    inbox.deliver("product_documents", (1, "{}"))
    for checkpoint in ("first", "second"):
        run = StreamRun(str(tmp_path / checkpoint))
        run.start(
            inbox.stream("product_documents"), lambda _, name: batch_names.append(name)
        ).awaitTermination()
    assert len(set(batch_names)) == 2


def test_closed_day_is_emitted_once_and_late_sales_are_tracked_separately(
    inbox, shop, warehouse, run
):
    finalizer = DailySalesFinalizer(warehouse, lateness=timedelta(hours=2))

    def start_query(stream_run):
        return finalizer.start(inbox.stream("pos_transactions"), shop, stream_run)

    def read_balance():
        return finalizer.balance().select("state", "date", "sales_value")

    on_time_header = make_header(
        102, "2023-10-02 23:00", 2, updatedate=datetime(2023, 10, 3, 1, 59)
    )
    inbox.deliver(
        "pos_transactions", make_header(101, "2023-10-02 10:00", 1), on_time_header
    )
    start_query(run).awaitTermination()
    assert_rows(read_balance(), [("open", DAY, 3)])

    inbox.deliver("pos_transactions", make_header(103, "2023-10-03 02:00", 4))
    run_with_replay(start_query, run)
    inbox.deliver(
        "pos_transactions", make_header(104, "2023-10-02 11:00", 8), on_time_header
    )
    start_query(run).awaitTermination()
    assert_rows(
        read_balance(), [("closed", DAY, 3), ("open", NEXT_DAY, 4), ("late", DAY, 8)]
    )


def test_future_arrival_time_closes_no_days_and_late_sales_update_marts(
    spark, inbox, warehouse, run, tmp_path
):
    on_time = [
        make_header(1, "2023-10-02", 1),
        make_header(2, "2023-10-09", 2, updatedate=datetime(2999, 1, 1)),
    ]
    late = make_header(3, "2023-10-02", 4, updatedate=datetime(2023, 10, 9))
    source = ParquetSource(
        spark, write_tables(tmp_path / "source", {"pos_transactions": [*on_time, late]})
    )
    on_time_df = source.table("pos_transactions").where("id_transaction < 3")
    apply_headers(sales.FAMILY, source, warehouse, on_time_df, [sales.DAILY])

    finalizer = DailySalesFinalizer(warehouse)
    last_day = date(2023, 10, 9)
    inbox.deliver("pos_transactions", *on_time, late)
    finalizer.start(inbox.stream("pos_transactions"), source, run).awaitTermination()
    assert_rows(
        finalizer.balance().select("state", "date"),
        [("closed", DAY), ("open", last_day), ("late", DAY)],
    )
    assert finalizer.absorb_late_sales(source).days == [DAY]
    daily_df = sales.DAILY.plain(warehouse.read(sales.DAILY))
    assert_rows(daily_df.select("date", "sales_value"), [(DAY, 5), (last_day, 2)])


def test_tumbling_windows_include_late_sales_and_do_not_double_count_replays(
    spark, warehouse, run, tmp_path
):
    sale_times = [
        "2023-10-20 09:15",
        "2024-10-20 09:00",
        "2023-10-20 09:59",
        "2023-09-01 23:30",
        "1969-12-31 23:59",
    ]
    headers = [
        make_header(sale_id, sale_time, 2**sale_id)
        for sale_id, sale_time in enumerate(sale_times)
    ]
    transactions = Transactions(
        ParquetSource(
            spark, write_tables(tmp_path / "source", {"pos_transactions": headers})
        )
    )
    facts_df = materialize(sales.FACT.compute(transactions))
    folder = str(tmp_path / "facts")
    target = warehouse.dated_table("windows", "window_start")
    for sale_id in range(len(sale_times)):
        facts_df.where(col(sales.FACT.key) == sale_id).coalesce(1).write.parquet(
            folder, mode="append"
        )
    stream = (
        spark.readStream.schema(facts_df.schema)
        .option("maxFilesPerTrigger", 1)
        .parquet(folder)
    )
    run_with_replay(
        lambda stream_run: stream_tumbling_sales(stream, target, stream_run), run
    )
    hour_and_date = hour("window_start"), to_date("window_start")
    hourly_df = target.read().select(
        *OWNER_KEYS, "order_type", *hour_and_date, *sales.MEASURES
    )
    assert_rows(hourly_df, sales.HOURLY.compute(transactions))


def test_daily_tumbling_windows_start_at_local_midnight_and_accumulate_batches(
    spark, shop, warehouse, run, tmp_path
):
    facts_df = sales.FACT.compute(Transactions(shop))
    folder = str(tmp_path / "facts")
    target = warehouse.dated_table("windows", "window_start")
    for sale_ids in ([1, 3], [2, 4, 5]):
        facts_df.where(col(sales.FACT.key).isin(sale_ids)).write.parquet(
            folder, mode="append"
        )
        stream = spark.readStream.schema(facts_df.schema).parquet(folder)
        stream_tumbling_sales(stream, target, run, length="1 day").awaitTermination()
    windows_df = target.read().withColumn("window_start", to_date("window_start"))
    assert_rows(windows_df, sales.DAILY.compute(Transactions(shop)))
