"""Approximate non-additive metrics (quantiles and distinct counts), rolled up using mergeable sketches."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
)

from martforge.functions.numbers import AMOUNT_TYPE, zero_if_null
from martforge.functions.times import month_start
from martforge.marts.transactions import Transactions, unrefunded_sales, valid_sales
from martforge.operators.windows import in_daily_windows, on_days
from martforge.periods import Grain
from martforge.sinks.table import StoredTable
from martforge.sources.schemas import MERCHANT, OUTLET, SOLD_AT, TRANSACTION_ID
from martforge.sources.tables import Source

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# These sizes give about 0.15% rank error for KLL and about 0.8% cardinality error for HLL.
_KLL_SIZE = 2048
_HLL_LOG_BUCKETS = 14


def _explode_periods(date_col: str, *grains: Grain) -> Column:
    """Explode each row into one row per grain, with the ``grain`` and ``period_start`` for ``date_col``."""
    periods = ", ".join(
        f"struct('{grain}' AS grain, {grain.first_day_sql(date_col)} AS period_start)"
        for grain in grains
    )
    return inline(expr(f"array({periods})"))


def estimate_ticket_quantiles(headers: DataFrame) -> DataFrame:
    """Estimate monthly and yearly quantiles of unrefunded sale totals per merchant.

    The sketches store integer cents, so each estimate is an observed value. Yearly estimates merge the monthly sketches.
    """
    total_cents = (col("transaction_total") * 100).cast("bigint")
    monthly_sketches = (
        unrefunded_sales(headers)
        .where("transaction_total IS NOT NULL")
        .groupBy(MERCHANT, month_start(SOLD_AT).alias("month"))
        .agg(
            count("*").alias("sales"),
            kll_sketch_agg_bigint(total_cents, _KLL_SIZE).alias("sketch"),
        )
    )
    quantile_cols = {
        name: (
            kll_sketch_get_quantile_bigint("sketch", lit(rank)).cast("decimal(20,0)")
            / 100
        ).cast(AMOUNT_TYPE)
        for name, rank in QUANTILES.items()
    }
    return (
        monthly_sketches.select(_explode_periods("month", Grain.MONTH, Grain.YEAR), "*")
        .groupBy("grain", "period_start", MERCHANT)
        .agg(
            F.sum("sales").alias("sale_count"),
            kll_merge_agg_bigint("sketch", _KLL_SIZE).alias("sketch"),
        )
        .withColumns(quantile_cols)
        .drop("sketch")
    )


def store_daily_sketches(
    source: Source, summary_table: StoredTable, days: Collection[date] | None = None
) -> DataFrame:
    """Write daily line counts and HLL sketches of sold items and active outlets for ``days`` (default: all days)."""
    sale_date_sql = f"to_date({SOLD_AT})"
    if days is None:
        transactions = Transactions(source)
    else:
        date_filter = in_daily_windows(SOLD_AT, days) & on_days(sale_date_sql, days)
        transactions = Transactions(
            source, source.table("pos_transactions").where(date_filter)
        )
    # Pre-aggregate lines by transaction and item so that a very large transaction does not skew the join.
    line_counts = (
        transactions.children("transaction_detail")
        .groupBy(TRANSACTION_ID, "m_item_id_item")
        .count()
    )
    daily_sketches = (
        line_counts.join(valid_sales(transactions.headers), TRANSACTION_ID)
        .groupBy(expr(sale_date_sql).alias("sale_date"))
        .agg(
            F.sum("count").alias("line_count"),
            hll_sketch_agg("m_item_id_item", _HLL_LOG_BUCKETS).alias("items"),
            hll_sketch_agg(OUTLET, _HLL_LOG_BUCKETS).alias("outlets"),
        )
    )
    if days is None:
        summary_table.overwrite(daily_sketches)
    else:
        summary_table.replace_days(daily_sketches, days)
    return summary_table.read()


def estimate_distinct_by_period(daily_summaries: DataFrame) -> DataFrame:
    """Roll up daily summaries to line counts and approximate distinct item and outlet counts by day, month and year."""
    distinct_count_cols = [
        zero_if_null(hll_sketch_estimate(hll_union_agg(name))).alias(f"distinct_{name}")
        for name in ("items", "outlets")
    ]
    return (
        daily_summaries.select(_explode_periods("sale_date", *Grain), "*")
        .groupBy("grain", "period_start")
        .agg(F.sum("line_count").alias("line_count"), *distinct_count_cols)
    )
