"""Sales dashboard marts: one fact row per valid sale, and eight measures by hour, day, month and year."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, hour, lit, min_by, to_date

from martforge.functions.numbers import (
    TOTAL_TYPE,
    to_cents_sql,
    multiply_cents_sql,
    from_cents,
    zero_if_null,
)
from martforge.marts.layers import (
    OWNER_KEYS,
    Fact,
    Layer,
    MartFamily,
    Rollup,
    month_and_year,
    aggregate_to_grain,
)
from martforge.marts.transactions import (
    CASH_METHOD,
    LINE_ID,
    Transactions,
    is_refund,
    valid_sales,
)
from martforge.operators.joins import join_totals
from martforge.periods import Grain
from martforge.sources.schemas import SOLD_AT, TRANSACTION_ID

UNKNOWN_ORDER_TYPE = 99

_COST = "(mdr + hpp_product + hpp_addon + commission)"

# A fact row's contribution to each measure. A refund adds its value and its costs back to the gross value.
_CONTRIBUTIONS = {
    "sales_value": "if(is_refund, 0, sales_value)",
    "payment_value": "if(is_refund, 0, payment_value)",
    "gross_value": f"if(is_refund, sales_value + {_COST}, sales_value - {_COST})",
    "gross_sales": "if(is_refund, 0, gross_sales)",
    "product_qty": "if(is_refund, 0, product)",
    "transaction": "count_transaction",
    "refund": "if(is_refund, refund, 0)",
    "commission": "if(is_refund, -commission, commission)",
}
_COUNTS = ("product_qty", "transaction")
MEASURES = tuple(_CONTRIBUTIONS)


def addon_costs(addons: DataFrame) -> DataFrame:
    """Sum add-on costs per line item, in cents. The cost is not multiplied by the line item's own quantity."""
    quantity_columns = (
        "transaction_addon_detail_quantity",
        "transaction_addon_detail_quantity_bahan",
    )
    cost_sql = multiply_cents_sql(
        "transaction_addon_detail_harga_modal", *quantity_columns
    )
    return addons.groupBy(LINE_ID).agg(expr(f"sum({cost_sql}) AS hpp_addon"))


def line_totals(transactions: Transactions, *line_columns: str) -> DataFrame:
    """Sum ``product`` quantity, gross sales and costs by transaction and ``line_columns``. Amounts are in cents.

    Line items and add-ons are unioned rather than joined. This lets the largest table's amounts be aggregated
    map-side, and only its ids are shuffled to look up each add-on's transaction.
    """
    keys = [TRANSACTION_ID, *line_columns]
    lines = transactions.children("transaction_detail")
    line_amounts = lines.selectExpr(
        *keys,
        "transaction_detail_jumlah AS product",
        f"{to_cents_sql('transaction_detail_total_price')} AS gross_sales",
        f"{multiply_cents_sql('transaction_detail_price_modal', 'transaction_detail_jumlah')} AS hpp_product",
    )
    addon_amounts = join_totals(
        lines,
        addon_costs(transactions.children("transaction_addon_detail")),
        LINE_ID,
        "inner",
    )
    return (
        line_amounts.unionByName(
            addon_amounts.select(*keys, "hpp_addon"), allowMissingColumns=True
        )
        .groupBy(*keys)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("product", "gross_sales", "hpp_product", "hpp_addon")
            )
        )
    )


def payment_totals(payments: DataFrame) -> DataFrame:
    """Return each transaction's fees and amount tendered in cents, non-null amount count and first payment method."""
    return payments.groupBy(TRANSACTION_ID).agg(
        expr(f"sum({to_cents_sql('transaction_has_payment_method_mdr')}) AS mdr"),
        expr(
            f"sum({to_cents_sql('transaction_has_payment_method_value')}) AS tendered"
        ),
        count("transaction_has_payment_method_value").alias("tenders"),
        min_by("payment_method_id_payment_method", "payment_id").alias("first_method"),
    )


def commission_totals(commissions: DataFrame) -> DataFrame:
    """Sum ``commission`` per transaction in cents, whether or not it is earned."""
    return commissions.groupBy(TRANSACTION_ID).agg(
        expr(f"sum({to_cents_sql('commission_total_nominal')}) AS commission")
    )


def earns_commission() -> Column:
    """Return whether a sale earns commission: it must be paid and, on a split bill, be the first payment."""
    is_first_payment = expr(
        "NOT transaction_pisah <=> 1 OR transaction_no_payment <= 1"
    )
    return col("transaction_tgl_payment").isNotNull() & is_first_payment


def is_countable() -> Column:
    """Return whether a sale counts as a transaction. Refunds and the children of a split bill are excluded."""
    is_split_child = "transaction_pisah = 1 AND transaction_no_nota_parent != ''"
    return expr(
        f"(transaction_refund > 0 OR transaction_refund_reason != '' OR ({is_split_child})) IS NOT TRUE"
    )


def sale_headers(headers: DataFrame, *extra: Column) -> DataFrame:
    """Select the header-derived fact columns for each valid sale."""
    return valid_sales(headers).select(
        TRANSACTION_ID,
        *OWNER_KEYS,
        is_refund().alias("is_refund"),
        col(SOLD_AT).alias("datetime"),
        to_date(SOLD_AT).alias("date"),
        zero_if_null("transaction_total").alias("sales_value"),
        zero_if_null("transaction_refund").alias("refund"),
        coalesce("transaction_type", lit(UNKNOWN_ORDER_TYPE)).alias("order_type"),
        is_countable().cast("int").alias("count_transaction"),
        *extra,
    )


def sales_facts(transactions: Transactions) -> DataFrame:
    """Build one row per valid sale with its line item, add-on, payment and commission totals, defaulting to 0.

    Each child table is pre-aggregated to one row per transaction. This avoids join fan-out, lets all joins
    share one partitioning, and prevents skew from large transactions.
    """
    sales = sale_headers(
        transactions.headers,
        earns_commission().alias("earns"),
        col("transaction_kembalian"),
    )
    for totals in (
        line_totals(transactions),
        payment_totals(transactions.children("transaction_has_payment_method")),
        commission_totals(transactions.children("transaction_commission")),
    ):
        sales = join_totals(sales, totals, TRANSACTION_ID)

    def to_amount(cents_sql: str) -> Column:
        return from_cents(f"coalesce({cents_sql}, 0)")

    # If the first payment is cash, change is subtracted from every payment, and null change gives a payment value of 0.
    paid_sql = f"if(first_method = {CASH_METHOD}, tendered - tenders * {to_cents_sql('transaction_kembalian')}, tendered)"
    return sales.select(
        TRANSACTION_ID,
        *OWNER_KEYS,
        "is_refund",
        "datetime",
        "date",
        "sales_value",
        to_amount(paid_sql).alias("payment_value"),
        to_amount("gross_sales").alias("gross_sales"),
        "refund",
        "order_type",
        zero_if_null("product").alias("product"),
        to_amount("hpp_product").alias("hpp_product"),
        to_amount("hpp_addon").alias("hpp_addon"),
        to_amount("mdr").alias("mdr"),
        to_amount("if(earns, commission, NULL)").alias("commission"),
        "count_transaction",
    )


def measure_aggregates() -> list[Column]:
    """Build the expressions that aggregate fact rows into the eight measures."""
    return [
        expr(
            f"CAST(sum({sql}) AS {'bigint' if name in _COUNTS else TOTAL_TYPE}) AS `{name}`"
        )
        for name, sql in _CONTRIBUTIONS.items()
    ]


def hourly_sales(facts: DataFrame) -> DataFrame:
    return facts.groupBy(
        *OWNER_KEYS, "order_type", hour("datetime").alias("hour"), "date"
    ).agg(*measure_aggregates())


def daily_sales(facts: DataFrame) -> DataFrame:
    return facts.groupBy(*OWNER_KEYS, "order_type", "date").agg(*measure_aggregates())


def monthly_sales(daily: DataFrame) -> DataFrame:
    return aggregate_to_grain(daily, ["order_type", *month_and_year()], MEASURES)


def yearly_sales(monthly: DataFrame) -> DataFrame:
    return aggregate_to_grain(monthly, ["order_type", "year"], MEASURES)


def _control_totals(layer: Layer) -> list[Column]:
    measure_sql = (
        _CONTRIBUTIONS
        if isinstance(layer, Fact)
        else {name: f"`{name}`" for name in MEASURES}
    )
    return [
        expr(f"CAST(sum({measure_sql['sales_value']}) AS {TOTAL_TYPE}) AS sales_value"),
        expr(f"CAST(sum({measure_sql['refund']}) AS {TOTAL_TYPE}) AS refund"),
        expr(f"sum({measure_sql['transaction']}) AS transaction_count"),
    ]


FACT = Fact(
    job="sales_fact",
    table="raw_mart_sales_dashboard",
    prefix="raw_mart_sales_dashboard_",
    day="raw_mart_sales_dashboard_date",
    key="raw_mart_sales_dashboard_id_transaction",
    sold_at="raw_mart_sales_dashboard_datetime",
    child_tables=(
        "transaction_detail",
        "transaction_addon_detail",
        "transaction_has_payment_method",
        "transaction_commission",
    ),
    rule=sales_facts,
    header_rule=sale_headers,
)
HOURLY = Rollup(
    job="sales_hourly",
    table="mart_sales_dashboard_hourly",
    prefix="mart_sales_dashboard_hourly_",
    day="mart_sales_dashboard_hourly_date",
    below=FACT,
    rule=hourly_sales,
)
DAILY = Rollup(
    job="sales_daily",
    table="mart_sales_dashboard_daily",
    prefix="mart_sales_dashboard_daily_",
    day="mart_sales_dashboard_daily_date",
    below=FACT,
    rule=daily_sales,
)
MONTHLY = Rollup(
    job="sales_monthly",
    table="mart_sales_dashboard_monthly",
    prefix="mart_sales_dashboard_monthly_",
    day="make_date(mart_sales_dashboard_monthly_year, mart_sales_dashboard_monthly_month, 1)",
    grain=Grain.MONTH,
    below=DAILY,
    rule=monthly_sales,
)
YEARLY = Rollup(
    job="sales_yearly",
    table="mart_sales_dashboard_yearly",
    prefix="mart_sales_dashboard_yearly_",
    day="make_date(mart_sales_dashboard_yearly_year, 1, 1)",
    grain=Grain.YEAR,
    below=MONTHLY,
    rule=yearly_sales,
)
FAMILY = MartFamily("sales", FACT, (HOURLY, DAILY, MONTHLY, YEARLY), _control_totals)
