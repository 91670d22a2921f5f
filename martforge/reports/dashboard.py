"""Dashboard views, each computed from marts rather than from the source tables."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    try_divide,
    when,
)

from martforge.functions.numbers import zero_if_null, total
from martforge.functions.times import month_start
from martforge.marts import compliments, sales, tax
from martforge.marts.layers import OWNER_KEYS, aggregate_to_grain, sum_measures
from martforge.operators.joins import join_lookup
from martforge.operators.projection import union_with_label
from martforge.operators.windows import on_days
from martforge.periods import Grain, calendar_days
from martforge.plans.warehouse import Warehouse
from martforge.sources.schemas import OUTLET


def month_to_date(sales_daily: DataFrame) -> DataFrame:
    """Compute month-to-date running totals for each trading day. Each window partition has at most 31 rows."""
    daily_df = sales.DAILY.plain(sales_daily)
    mtd_window = (
        Window.partitionBy(*OWNER_KEYS, "order_type", month_start("date"))
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    mtd_cols = [
        F.sum(name).over(mtd_window).cast(daily_df.schema[name].dataType).alias(name)
        for name in sales.MEASURES
    ]
    return daily_df.select(
        *OWNER_KEYS, "order_type", col("date").alias("as_of"), *mtd_cols
    )


def build_period_summary(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Aggregate each outlet's measures for the day, month to date and full year in a single scan of that year."""
    year_days = Grain.YEAR.whole_periods([as_of])
    periods = {
        "day": [as_of],
        "month_to_date": calendar_days(as_of.replace(day=1), as_of),
        "year": year_days,
    }
    period_labels = array_compact(
        array(*(when(on_days("date", days), name) for name, days in periods.items()))
    )
    daily_df = aggregate_to_grain(
        sales.DAILY.plain(warehouse.mart(sales.DAILY).read_days(year_days)),
        ["date"],
        sales.MEASURES,
    )
    return (
        daily_df.withColumn("period", explode(period_labels))
        .groupBy("period", *OWNER_KEYS)
        .agg(count("*").alias("trading_days"), *sum_measures(daily_df, sales.MEASURES))
    )


def build_outlet_overview(
    sales_daily: DataFrame, tax_daily: DataFrame, compliment_facts: DataFrame
) -> DataFrame:
    """Combine sales, tax and compliment totals into one row per outlet and trading day.

    The marts are unioned and aggregated rather than joined. This takes a single shuffle, groups null keys
    together and avoids join fan-out.
    """
    key_exprs = [*OWNER_KEYS, "date AS sale_date"]
    marts = {
        "sales": sales.DAILY.plain(sales_daily).selectExpr(*key_exprs, *sales.MEASURES),
        "tax": tax.DAILY.plain(tax_daily).selectExpr(*key_exprs, "tax_value"),
        "compliment": compliments.FACT.plain(compliment_facts).selectExpr(
            *key_exprs, "value"
        ),
    }
    return (
        union_with_label("mart", marts)
        .groupBy(*OWNER_KEYS, "sale_date")
        .agg(
            *(
                total(name).alias(name)
                for name in ("sales_value", "gross_value", "refund")
            ),
            F.sum("transaction").alias("transaction_count"),
            total("tax_value").alias("tax_value"),
            count_if(col("mart") == "compliment").alias("compliments"),
            total("value").alias("compliment_value"),
        )
        .where("transaction_count IS NOT NULL")
    )


def compliments_by_authoriser(compliment_facts: DataFrame) -> DataFrame:
    """Aggregate compliments by authoriser, outlet and month, with each authoriser's share of the outlet total."""
    outlet_month_keys = [OUTLET, "month_start"]
    authoriser_totals = (
        compliments.FACT.plain(compliment_facts)
        .groupBy(OUTLET, month_start("date").alias("month_start"), "auth_id")
        .agg(
            count("*").alias("compliments"),
            count_distinct("cashier_id").alias("cashiers"),
            zero_if_null(F.sum("product_qty")).alias("product_qty"),
            total("value").alias("compliment_value"),
        )
    )
    outlet_totals = authoriser_totals.groupBy(*outlet_month_keys).agg(
        F.sum("compliment_value").alias("outlet_value")
    )
    value_share = try_divide(
        col("compliment_value").cast("double"), col("outlet_value").cast("double")
    )
    joined_df = join_lookup(
        authoriser_totals, outlet_totals, outlet_month_keys, nulls_match=True
    )
    return joined_df.withColumn("value_share", value_share).drop("outlet_value")
