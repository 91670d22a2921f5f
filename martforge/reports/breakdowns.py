"""Sales breakdowns by dimensions not available in the marts: payment method, item and split bill."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, to_date, when

from martforge.functions.numbers import (
    TOTAL_TYPE,
    to_cents_sql,
    from_cents,
    zero_if_null,
    total,
)
from martforge.functions.times import month_start
from martforge.marts.layers import OWNER_KEYS
from martforge.marts.sales import line_totals
from martforge.marts.transactions import CASH_METHOD, Transactions, unrefunded_sales
from martforge.operators.ancestry import find_roots
from martforge.operators.joins import join_lookup
from martforge.sources.schemas import OUTLET, SOLD_AT, TRANSACTION_ID


def aggregate_payments_by_method(transactions: Transactions) -> DataFrame:
    """Aggregate payments, fees and change by outlet, day and payment method for settlement.

    Payments are pre-aggregated by transaction and method. This counts each sale and its change once without a
    distinct aggregate, and avoids key skew in the join.
    """
    payments = (
        transactions.children("transaction_has_payment_method")
        .groupBy(
            TRANSACTION_ID,
            col("payment_method_id_payment_method").alias("payment_method"),
        )
        .agg(
            count("*").alias("payments"),
            expr(
                f"sum({to_cents_sql('transaction_has_payment_method_value')}) AS tendered"
            ),
            expr(f"sum({to_cents_sql('transaction_has_payment_method_mdr')}) AS fees"),
        )
    )
    cash_change = when(
        col("payment_method") == CASH_METHOD, col("transaction_kembalian")
    )
    return (
        unrefunded_sales(transactions.headers)
        .join(payments, TRANSACTION_ID)
        .groupBy(*OWNER_KEYS, to_date(SOLD_AT).alias("sale_date"), "payment_method")
        .agg(
            F.sum("payments").alias("payment_count"),
            count("*").alias("sale_count"),
            total(from_cents("tendered")).alias("tendered"),
            total(from_cents("fees")).alias("fees"),
            total(cash_change).alias("change_given"),
        )
        .withColumn(
            "net_value", expr("tendered - change_given - fees").cast(TOTAL_TYPE)
        )
    )


def compute_item_margins(transactions: Transactions) -> DataFrame:
    """Compute gross sales, costs and margin for unrefunded sales by item and month.

    Line items are pre-aggregated by transaction and item. This avoids a distinct aggregate when counting sales
    and reduces skew by spreading the best-selling item's aggregation across all tasks.
    """
    sale_item_totals = line_totals(transactions, "m_item_id_item")
    return (
        sale_item_totals.join(unrefunded_sales(transactions.headers), TRANSACTION_ID)
        .groupBy("m_item_id_item", month_start(SOLD_AT).alias("month_start"))
        .agg(
            count("*").alias("sale_count"),
            zero_if_null(F.sum("product")).alias("product_qty"),
            *(
                total(from_cents(name)).alias(name)
                for name in ("gross_sales", "hpp_product", "hpp_addon")
            ),
        )
        .withColumn(
            "margin", expr("gross_sales - hpp_product - hpp_addon").cast(TOTAL_TYPE)
        )
    )


def resolve_split_bill_roots(headers: DataFrame) -> DataFrame:
    """Return each split bill's root bill and depth, with the count and total value of bills sharing that root.

    A bill's parent is the lowest-ID split bill at the same outlet that matches its parent receipt number. Bills
    in a cycle, or whose ancestors form one, have null root, depth and family columns.
    """
    bills = headers.where("transaction_pisah = 1").withColumnRenamed(
        TRANSACTION_ID, "id"
    )
    parent_lookup = (
        bills.where("transaction_no_nota != ''")
        .groupBy(OUTLET, col("transaction_no_nota").alias("transaction_no_nota_parent"))
        .agg(F.min("id").alias("parent_id"))
    )
    edges = join_lookup(bills, parent_lookup, [OUTLET, "transaction_no_nota_parent"])
    roots = find_roots(edges.selectExpr("id", "nullif(parent_id, id) AS parent_id"))
    bills_with_roots = bills.select("id", "transaction_total").join(roots, "id", "left")
    totals_by_root = bills_with_roots.groupBy("root_id").agg(
        count("*").alias("family_size"),
        total("transaction_total").alias("family_total"),
    )
    return join_lookup(bills_with_roots, totals_by_root, "root_id").selectExpr(
        f"id AS {TRANSACTION_ID}",
        "root_id",
        "CAST(depth AS INT) AS depth",
        "family_size",
        "family_total",
    )
