"""Reconcile the tax report with its sources and with the sales mart."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    lit,
    month,
    struct,
    to_json,
    when,
    year,
)

from martforge.functions.numbers import from_cents, zero_if_null, total
from martforge.functions.times import month_start
from martforge.marts import sales, tax
from martforge.marts.layers import OWNER_KEYS
from martforge.marts.transactions import Transactions, unrefunded_sales
from martforge.operators.joins import join_totals
from martforge.operators.projection import union_with_label
from martforge.sources.schemas import MERCHANT, SOLD_AT, TRANSACTION_ID

# Order matters: a non-taxable, unrefunded sale is attributed to the first condition it fails.
_GAPS = {
    "gap_epoch": tax.HAS_VALID_TIMESTAMP,
    "gap_null_refund": tax.HAS_NO_REFUND,
    "gap_no_receipt": tax.HAS_RECEIPT,
}


def compare_header_and_line_tax(transactions: Transactions) -> DataFrame:
    """Aggregate header, line and reported tax by merchant, month and each sale's line-level tax coverage.

    For sales with 'mixed' coverage, line order determines whether the report uses header or line tax.
    """
    coverage = (
        when(col("line_count").isNull(), "no_lines")
        .when(col("marked_lines") == 0, "none")
        .when(col("marked_lines") < col("line_count"), "mixed")
        .otherwise("all")
    )
    return (
        join_totals(
            tax.taxable_sales(transactions.headers),
            tax.line_taxes(transactions),
            TRANSACTION_ID,
        )
        .withColumn("line_tax_once", from_cents("line_tax_once"))
        .groupBy(
            MERCHANT,
            month_start(SOLD_AT).alias("month_start"),
            coverage.alias("coverage"),
        )
        .agg(
            count("*").alias("sale_count"),
            count_if(
                zero_if_null("transaction_tax_nominal") != zero_if_null("line_tax_once")
            ).alias("mismatches"),
            total("transaction_tax_nominal").alias("header_tax"),
            total("line_tax_once").alias("line_tax"),
            total(tax.reported_tax()).alias("reported_tax"),
        )
    )


def reconcile_sales_with_tax(
    sales_monthly: DataFrame, tax_monthly: DataFrame, headers: DataFrame
) -> DataFrame:
    """Break down sales value per outlet and month into taxable value and non-taxable value by reason.

    The reasons are derived from the headers, independently of both marts. Evaluating the result raises an error
    if any difference remains unexplained, which indicates a stale or incorrect mart.
    """
    group_keys = [*OWNER_KEYS, "year", "month"]
    gap_reason = coalesce(
        *(
            when(expr(f"({condition}) IS NOT TRUE"), gap)
            for gap, condition in _GAPS.items()
        )
    )
    untaxed_sales = (
        unrefunded_sales(headers)
        .where(gap_reason.isNotNull())
        .select(
            *OWNER_KEYS,
            year(SOLD_AT).alias("year"),
            month(SOLD_AT).alias("month"),
            *(
                when(gap_reason == gap, col("transaction_total")).alias(gap)
                for gap in _GAPS
            ),
        )
    )
    input_dfs = {
        "sales": sales.MONTHLY.plain(sales_monthly).select(*group_keys, "sales_value"),
        "tax": tax.MONTHLY.plain(tax_monthly).select(
            *group_keys, col("transaction_value").alias("taxable_value")
        ),
        "untaxed": untaxed_sales,
    }
    aggregations = [
        total(name).alias(name) for name in ("sales_value", "taxable_value", *_GAPS)
    ]
    is_reconciled = expr(f"sales_value = taxable_value + {' + '.join(_GAPS)}")
    error_message = concat(
        lit("unexplained difference between sales and tax: "), to_json(struct("*"))
    )
    totals_df = (
        union_with_label("side", input_dfs)
        .groupBy(*group_keys)
        .agg(*aggregations)
        .withColumn("complaint", error_message)
    )
    return totals_df.where(assert_true(is_reconciled, col("complaint")).isNull()).drop(
        "complaint"
    )
