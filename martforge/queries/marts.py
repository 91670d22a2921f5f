"""Queries that load, backfill and refresh the sales, tax and compliment marts."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr

from martforge.marts import compliments, sales, tax
from martforge.marts.layers import OWNER_KEYS, MartFamily, Rollup
from martforge.operators.projection import union_with_label
from martforge.periods import TimeWindow, calendar_days
from martforge.plans.backfill import backfill, catch_up, release_ready_months
from martforge.plans.config import Config
from martforge.plans.history import LoadHistory
from martforge.plans.mart_loads import (
    load_compliments,
    load_fact,
    load_fact_days,
    roll_up_days,
    roll_up_month,
    roll_up_year,
)
from martforge.plans.nightly import run_nightly
from martforge.plans.refresh import (
    apply_arrivals,
    apply_corrections,
    rebuild_downstream,
    get_restated_groups,
)
from martforge.plans.warehouse import Warehouse
from martforge.queries.trial import create_source_and_warehouse
from martforge.sources.schemas import MERCHANT
from martforge.sources.tables import ParquetSource

SCHEDULED_DAY = date(2023, 12, 23)


def built(
    spark: SparkSession,
    data_dir: str,
    family: MartFamily,
    rollups: Sequence[Rollup] = (),
) -> tuple[ParquetSource, Warehouse]:
    """Build the family's fact table and ``rollups`` for all dates, and return the source and warehouse."""
    source, warehouse = create_source_and_warehouse(spark, data_dir)
    load_fact(family.fact, source, warehouse)
    rebuild_downstream(family.fact, rollups, warehouse)
    return source, warehouse


def sales_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales fact table: one row per valid sale, with totals aggregated from its child rows."""
    return load_fact(sales.FACT, *create_source_and_warehouse(spark, data_dir))


def sales_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the sales fact table into the hourly mart."""
    _, warehouse = built(spark, data_dir, sales.FAMILY)
    return roll_up_days(sales.HOURLY, warehouse)


def sales_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the sales fact table into the daily mart."""
    _, warehouse = built(spark, data_dir, sales.FAMILY)
    return roll_up_days(sales.DAILY, warehouse)


def sales_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the daily sales mart into the monthly mart."""
    _, warehouse = built(spark, data_dir, sales.FAMILY, [sales.DAILY])
    return roll_up_month(sales.MONTHLY, warehouse)


def sales_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the monthly sales mart into the yearly mart."""
    _, warehouse = built(spark, data_dir, sales.FAMILY, [sales.DAILY, sales.MONTHLY])
    return roll_up_year(sales.YEARLY, warehouse)


def sales_fact_merchant_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily sales fact loads for October 2023, filtered to the merchant with the most transactions."""
    source, warehouse = create_source_and_warehouse(spark, data_dir)
    merchant_counts = (
        source.table("pos_transactions")
        .where(col(MERCHANT).isNotNull())
        .groupBy(MERCHANT)
        .count()
    )
    top_merchant = merchant_counts.orderBy(desc("count"), MERCHANT).first()
    days = calendar_days(date(2023, 10, 1), date(2023, 10, 31)) if top_merchant else []
    return load_fact_days(
        sales.FACT,
        source,
        warehouse,
        days,
        merchant=top_merchant and top_merchant[MERCHANT],
    )


def sales_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all five sales tables over the full history and return control totals per layer and year."""
    return backfill(sales.FAMILY, *create_source_and_warehouse(spark, data_dir))


def sales_ready_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly sales mart for months in which the load history shows every day as completed."""
    source, warehouse = built(spark, data_dir, sales.FAMILY, [sales.DAILY])
    return release_ready_months(
        sales.MONTHLY, warehouse, source.table("load_history"), sales.FACT.job
    ).mart


def sales_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply corrections and return the union of the daily, monthly and yearly sales marts."""
    source, warehouse = built(spark, data_dir, sales.FAMILY, sales.FAMILY.rollups)
    apply_corrections(
        sales.FAMILY, source, warehouse, source.table("transaction_updates")
    )

    def read_rollup(mart: Rollup) -> DataFrame:
        df = mart.plain(warehouse.read(mart).withColumn("period_start", expr(mart.day)))
        return df.select("period_start", *OWNER_KEYS, "order_type", *sales.MEASURES)

    return union_with_label(
        "grain",
        {
            mart.grain.value: read_rollup(mart)
            for mart in (sales.DAILY, sales.MONTHLY, sales.YEARLY)
        },
    )


def sales_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily sales mart in two incremental runs split by arrival time.

    The second run adds late-arriving sales to the dates loaded by the first.
    """
    source, warehouse = create_source_and_warehouse(spark, data_dir)
    cutoff = datetime(2024, 2, 15)
    for window in (TimeWindow(end=cutoff), TimeWindow(start=cutoff)):
        apply_arrivals(sales.FAMILY, source, warehouse, window, [sales.DAILY])
    return warehouse.read(sales.DAILY)


def sales_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return before and after values for the published daily sales figures restated by corrections."""
    source, warehouse = built(spark, data_dir, sales.FAMILY, [sales.DAILY])
    refresh = apply_corrections(
        sales.FAMILY,
        source,
        warehouse,
        source.table("transaction_updates"),
        [sales.DAILY],
    )
    return get_restated_groups(sales.DAILY, warehouse, refresh, ["order_type", "date"])


def tax_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tax fact table: one row per taxable sale."""
    return load_fact(tax.FACT, *create_source_and_warehouse(spark, data_dir))


def tax_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the tax fact table into the daily report."""
    _, warehouse = built(spark, data_dir, tax.FAMILY)
    return roll_up_days(tax.DAILY, warehouse)


def tax_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the daily tax report into the monthly report."""
    _, warehouse = built(spark, data_dir, tax.FAMILY, [tax.DAILY])
    return roll_up_month(tax.MONTHLY, warehouse)


def tax_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the monthly tax report into the yearly report."""
    _, warehouse = built(spark, data_dir, tax.FAMILY, [tax.DAILY, tax.MONTHLY])
    return roll_up_year(tax.YEARLY, warehouse)


def tax_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all four tax tables over the full history and return control totals per layer and year."""
    return backfill(tax.FAMILY, *create_source_and_warehouse(spark, data_dir))


def tax_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load tax facts only for dates with no completed run in the load history."""
    source, warehouse = create_source_and_warehouse(spark, data_dir)
    LoadHistory(warehouse).table.append(source.table("load_history"))
    return catch_up(tax.FACT, source, warehouse)


def tax_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return before and after values for the monthly tax figures restated by corrections."""
    source, warehouse = built(spark, data_dir, tax.FAMILY, tax.FAMILY.rollups)
    refresh = apply_corrections(
        tax.FAMILY, source, warehouse, source.table("transaction_updates")
    )
    return get_restated_groups(
        tax.MONTHLY, warehouse, refresh, ["year", "month", "base_type"]
    )


def compliment_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the mart of authorised complimentary orders."""
    return load_compliments(*create_source_and_warehouse(spark, data_dir))


def compliment_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply corrections to the compliment mart, removing voided orders and updating changed dates and outlets."""
    source, warehouse = built(spark, data_dir, compliments.FAMILY)
    apply_corrections(
        compliments.FAMILY, source, warehouse, source.table("transaction_updates")
    )
    return warehouse.read(compliments.FACT)


def nightly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all daily jobs for ``SCHEDULED_DAY`` and return a summary of each target's contents."""
    return run_nightly(
        Config(*create_source_and_warehouse(spark, data_dir)), SCHEDULED_DAY
    )
