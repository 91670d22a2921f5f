"""Detect valid sales that distort the marts: duplicates, late arrivals and payment mismatches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    expr,
    min_by,
    to_date,
    when,
)

from martforge.functions.numbers import AMOUNT_TYPE, TOTAL_TYPE, zero_if_null, total
from martforge.functions.times import add_hours
from martforge.marts.transactions import (
    CASH_METHOD,
    Transactions,
    unrefunded_sales,
    valid_sales,
)
from martforge.operators.joins import join_totals
from martforge.sources.schemas import MERCHANT, OUTLET, SOLD_AT, TRANSACTION_ID

NIGHTLY_LOAD_HOUR = 1


def find_duplicate_receipts(headers: DataFrame) -> DataFrame:
    """Find duplicate receipt numbers among each outlet's valid sales, with the total value of all but the first."""
    sale_value = zero_if_null("transaction_total")
    return (
        valid_sales(headers)
        .where(f"{OUTLET} IS NOT NULL AND transaction_no_nota != ''")
        .groupBy(OUTLET, "transaction_no_nota")
        .agg(
            count("*").alias("copies"),
            F.min(TRANSACTION_ID).alias("first_id"),
            F.max(TRANSACTION_ID).alias("last_id"),
            (F.sum(sale_value) - min_by(sale_value, TRANSACTION_ID))
            .cast(TOTAL_TYPE)
            .alias("surplus_value"),
        )
        .where("copies > 1")
    )


def find_late_arrivals(
    headers: DataFrame, load_hour: int = NIGHTLY_LOAD_HOUR
) -> DataFrame:
    """Find the dates to reprocess per merchant because sales arrived after ``load_hour`` on the following day."""
    sale_date = to_date(SOLD_AT)
    is_late = col("updatedate") > add_hours(
        sale_date.cast("timestamp_ntz"), 24 + load_hour
    )
    return (
        valid_sales(headers)
        .groupBy(MERCHANT, sale_date.alias("sale_date"))
        .agg(
            count("*").alias("sale_count"),
            count_if(is_late).alias("late_count"),
            total(when(is_late, col("transaction_total"))).alias("late_value"),
            F.max(when(is_late, datediff(to_date("updatedate"), sale_date))).alias(
                "max_days_late"
            ),
        )
        .where("late_count > 0")
    )


def find_payment_mismatches(transactions: Transactions) -> DataFrame:
    """Find paid, unrefunded sales whose payments (net of change if any was cash) differ from the sale total."""
    payment_totals = (
        transactions.children("transaction_has_payment_method")
        .groupBy(TRANSACTION_ID)
        .agg(
            count("*").alias("payment_count"),
            F.sum("transaction_has_payment_method_value").alias("tendered"),
            bool_or(col("payment_method_id_payment_method") == CASH_METHOD).alias(
                "has_cash"
            ),
        )
    )
    paid_sales = unrefunded_sales(transactions.headers).where(
        "transaction_tgl_payment IS NOT NULL"
    )
    return (
        join_totals(paid_sales, payment_totals, TRANSACTION_ID)
        .select(
            TRANSACTION_ID,
            zero_if_null("payment_count").alias("payment_count"),
            zero_if_null("tendered").cast(AMOUNT_TYPE).alias("tendered"),
            zero_if_null(when(col("has_cash"), col("transaction_kembalian"))).alias(
                "change_given"
            ),
            zero_if_null("transaction_total").alias("sales_value"),
        )
        .withColumn(
            "difference",
            expr("tendered - change_given - sales_value").cast(AMOUNT_TYPE),
        )
        .where("difference != 0")
    )
