"""Dashboard views, sales breakdowns and approximate aggregates."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from martforge.marts import compliments, sales, tax
from martforge.marts.transactions import Transactions
from martforge.periods import Grain
from martforge.queries.marts import SCHEDULED_DAY, built
from martforge.queries.trial import create_source_and_warehouse
from martforge.reports import breakdowns, dashboard, sketches
from martforge.session import run_concurrently
from martforge.sinks.table import PartitionLayout, StoredTable
from martforge.sources.tables import ParquetSource


def _read_transactions(spark: SparkSession, data_dir: str) -> Transactions:
    return Transactions(ParquetSource(spark, data_dir))


def sales_month_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-to-date sales measures as of the end of each trading day."""
    return dashboard.month_to_date(
        sales.DAILY.compute(_read_transactions(spark, data_dir))
    )


def sales_period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each outlet's day, month-to-date and full-year totals from the stored daily mart."""
    _, warehouse = built(spark, data_dir, sales.FAMILY, [sales.DAILY])
    return dashboard.build_period_summary(warehouse, SCHEDULED_DAY)


def outlet_daily_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales, tax and compliment marts, then combine them by outlet and trading day."""
    (source, warehouse), marts = create_source_and_warehouse(spark, data_dir), (
        sales.DAILY,
        tax.DAILY,
        compliments.FACT,
    )
    run_concurrently(
        spark,
        [
            partial(warehouse.mart(mart).overwrite, mart.compute(Transactions(source)))
            for mart in marts
        ],
    )
    return dashboard.build_outlet_overview(*map(warehouse.read, marts))


def compliments_by_authoriser(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate complimentary orders by outlet, month and authoriser, with each authoriser's share of the value."""
    return dashboard.compliments_by_authoriser(
        compliments.FACT.compute(_read_transactions(spark, data_dir))
    )


def payment_method_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments and fees by outlet, day and payment method."""
    return breakdowns.aggregate_payments_by_method(_read_transactions(spark, data_dir))


def item_margin_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross sales, costs and margin by item and month."""
    return breakdowns.compute_item_margins(_read_transactions(spark, data_dir))


def split_bill_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each split bill to its root bill, with the count and total value of bills sharing that root."""
    return breakdowns.resolve_split_bill_roots(
        _read_transactions(spark, data_dir).headers
    )


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of sale value per merchant, by month and year."""
    return sketches.estimate_ticket_quantiles(
        _read_transactions(spark, data_dir).headers
    )


def approx_distinct_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct item and outlet counts by day, month and year from stored daily sketches."""
    source, warehouse = create_source_and_warehouse(spark, data_dir)
    sketch_table = StoredTable(
        spark,
        warehouse.path("daily_variety"),
        PartitionLayout.by_period("sale_date", Grain.YEAR),
    )
    return sketches.estimate_distinct_by_period(
        sketches.store_daily_sketches(source, sketch_table)
    )
