"""Streaming jobs that process all available source files and then stop."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from martforge.marts import compliments, sales, tax
from martforge.marts.layers import MartFamily, Rollup
from martforge.operators.projection import DOCUMENT_ID
from martforge.plans.corrections import SEQUENCE_COLUMN
from martforge.plans.warehouse import Warehouse
from martforge.queries.documents import create_document_warehouse
from martforge.queries.marts import built
from martforge.queries.trial import (
    create_headers_table,
    create_replica_table,
    create_source_and_warehouse,
)
from martforge.sources.schemas import TRANSACTION_ID, select_product_fields
from martforge.sources.tables import ParquetSource
from martforge.streaming import marts, tables
from martforge.streaming.closing import DailySalesFinalizer
from martforge.streaming.runner import StreamRun
from martforge.workspace import create_scratch_folder


def create_stream_run(spark: SparkSession) -> StreamRun:
    return StreamRun(create_scratch_folder(spark, "stream").path)


def _stream_headers(
    spark: SparkSession, data_dir: str, family: MartFamily, rollups: Sequence[Rollup]
) -> Warehouse:
    source, warehouse = create_source_and_warehouse(spark, data_dir)
    headers = source.stream("pos_transactions")
    marts.stream_headers(
        family, headers, source, warehouse, create_stream_run(spark), rollups
    ).awaitTermination()
    return warehouse


def stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of corrections into the headers table, keeping the row with the highest sequence number per ID."""
    source = ParquetSource(spark, data_dir)
    target = create_headers_table(source)
    corrections = source.stream("transaction_updates")
    tables.stream_corrections(
        corrections, target, TRANSACTION_ID, SEQUENCE_COLUMN, create_stream_run(spark)
    ).awaitTermination()
    return target.read().drop(SEQUENCE_COLUMN)


def stream_replica_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of master rows into the replica and return the updated table."""
    source = ParquetSource(spark, data_dir)
    replica = create_replica_table(source)
    master = source.stream("m_item_attribute")
    tables.stream_replica(
        master, replica, "id", "updated_at", create_stream_run(spark)
    ).awaitTermination()
    return replica.read()


def stream_sales_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact table from a stream of headers and the static child tables."""
    return _stream_headers(spark, data_dir, sales.FAMILY, []).read(sales.FACT)


def stream_sales_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the hourly sales mart from a stream of headers."""
    return _stream_headers(spark, data_dir, sales.FAMILY, [sales.HOURLY]).read(
        sales.HOURLY
    )


def stream_tax_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily tax report from a stream of headers."""
    return _stream_headers(spark, data_dir, tax.FAMILY, [tax.DAILY]).read(tax.DAILY)


def stream_sales_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the daily sales mart from a stream of corrections (voids, refunds and moved sales)."""
    source, warehouse = built(spark, data_dir, sales.FAMILY, [sales.DAILY])
    corrections = source.stream("transaction_updates")
    run = create_stream_run(spark)
    marts.stream_header_corrections(
        sales.FAMILY, corrections, source, warehouse, run, [sales.DAILY]
    ).awaitTermination()
    return warehouse.read(sales.DAILY)


def stream_compliments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the compliment mart from the header and promotion streams."""
    source, warehouse = create_source_and_warehouse(spark, data_dir)
    headers = source.stream("pos_transactions")
    promos = source.stream("transaction_has_promo")
    marts.stream_compliments(
        headers, promos, warehouse, create_stream_run(spark)
    ).awaitTermination()
    return warehouse.read(compliments.FACT)


def stream_documents_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's latest version and version count from a stream of raw JSON lines."""
    warehouse, quarantine = create_document_warehouse(spark)
    lines = ParquetSource(spark, data_dir).stream("product_documents")
    target = warehouse.revised_table(
        "products_latest", [DOCUMENT_ID], tables.get_latest_versions
    )
    fields = select_product_fields(
        "name", "has_active_status", "qty", "tags", "created_at", "updated_at"
    )
    tables.stream_latest_documents(
        lines, target, quarantine, create_stream_run(spark), fields
    ).awaitTermination()
    return target.read()


def stream_sales_closed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily sales by state: 'open', 'closed' (one day after the day ends) or 'late' (arrived after closing)."""
    source, warehouse = create_source_and_warehouse(spark, data_dir)
    finalizer = DailySalesFinalizer(warehouse)
    finalizer.start(
        source.stream("pos_transactions"), source, create_stream_run(spark)
    ).awaitTermination()
    return finalizer.balance()
