"""Tax report marts: one fact row per taxable sale, and three measures by day, month and year."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    greatest,
    lit,
    regexp_extract,
    to_date,
    when,
)

from martforge.functions import strict_json
from martforge.functions.numbers import TOTAL_TYPE, to_cents_sql, from_cents
from martforge.functions.text import flatten
from martforge.marts.layers import (
    OWNER_KEYS,
    Fact,
    Layer,
    MartFamily,
    Rollup,
    month_and_year,
    aggregate_to_grain,
)
from martforge.marts.transactions import LINE_ID, Transactions, is_sale
from martforge.operators.joins import join_totals
from martforge.periods import Grain
from martforge.sources.schemas import SOLD_AT, TRANSACTION_ID

MEASURES = ("transaction_value", "tax_value", "tax_product")

# Predicates that a taxable sale must satisfy. Each one also filters out nulls.
HAS_VALID_TIMESTAMP = f"{SOLD_AT} > TIMESTAMP_NTZ '1970-01-01 00:00:00'"
HAS_NO_REFUND = "transaction_refund = 0"
HAS_RECEIPT = "transaction_no_nota IS NOT NULL"


def taxable_sales(headers: DataFrame) -> DataFrame:
    return headers.where(is_sale()).where(
        f"{HAS_VALID_TIMESTAMP} AND {HAS_NO_REFUND} AND {HAS_RECEIPT}"
    )


def base_type(type_detail: Column) -> Column:
    """Parse the top-level JSON field ``tax_base_type`` as a positive integer, quoted or not, defaulting to 1."""
    raw_value = strict_json.get_field_text(type_detail, "tax_base_type")
    # Prepend a zero so that an empty match still casts; a failed cast costs an exception per row.
    digits = concat(lit("0"), regexp_extract(raw_value, r"\A([0-9]+)\z", 1))
    return greatest(digits.try_cast("bigint"), lit(1))


def line_taxes(transactions: Transactions) -> DataFrame:
    """Aggregate line-level tax flags and amounts, in cents, for each transaction that has line items.

    An extension row flags a line for line-level tax, and the line with the lowest id determines ``by_line`` for
    the whole sale. ``line_tax`` and ``product_tax`` count a line once per extension row, preserving the report's
    historical behaviour; ``line_tax_once`` counts each line once.
    """
    extension_counts = (
        transactions.children("transaction_detail_extend")
        .groupBy(LINE_ID)
        .agg(count("*").alias("marks"))
    )
    line_tax = to_cents_sql("transaction_detail_total_pajak_produk")
    product_tax = to_cents_sql("transaction_detail_pajak_produk")
    return (
        join_totals(
            transactions.children("transaction_detail"), extension_counts, LINE_ID
        )
        .groupBy(TRANSACTION_ID)
        .agg(
            expr(f"min_by(marks IS NOT NULL, {LINE_ID}) AS by_line"),
            expr(f"sum({line_tax} * coalesce(marks, 1)) AS line_tax"),
            expr(f"sum({product_tax} * coalesce(marks, 1)) AS product_tax"),
            expr(f"sum({line_tax}) AS line_tax_once"),
            expr("count(*) AS line_count"),
            expr("count(marks) AS marked_lines"),
        )
    )


def reported_tax() -> Column:
    """Return the line-level tax if ``by_line``, else the header tax. Expects headers joined to ``line_taxes``."""
    return when(col("by_line"), from_cents("line_tax")).otherwise(
        col("transaction_tax_nominal")
    )


def tax_headers(headers: DataFrame, *extra: str) -> DataFrame:
    """Select the header-derived fact columns for each taxable sale."""
    return taxable_sales(headers).select(
        TRANSACTION_ID,
        *OWNER_KEYS,
        col(SOLD_AT).alias("datetime"),
        to_date(SOLD_AT).alias("date"),
        flatten(col("transaction_no_nota")).alias("no_nota"),
        col("transaction_total").alias("transaction_value"),
        base_type(col("transaction_type_detail")).alias("base_type"),
        *extra,
    )


def tax_facts(transactions: Transactions) -> DataFrame:
    """Build one row per taxable sale, with its tax base type and its header or line-level tax."""
    sales = tax_headers(transactions.headers, "transaction_tax_nominal")
    return join_totals(sales, line_taxes(transactions), TRANSACTION_ID).select(
        *sales.columns[:-1],
        reported_tax().alias("tax_value"),
        from_cents("coalesce(product_tax, 0)").alias("tax_product"),
    )


def daily_tax(facts: DataFrame) -> DataFrame:
    return aggregate_to_grain(facts, ["date", "base_type"], MEASURES)


def monthly_tax(daily: DataFrame) -> DataFrame:
    return aggregate_to_grain(daily, [*month_and_year(), "base_type"], MEASURES)


def yearly_tax(monthly: DataFrame) -> DataFrame:
    return aggregate_to_grain(monthly, ["year", "base_type"], MEASURES)


def _control_totals(_: Layer) -> list[Column]:
    return [F.sum(name).cast(TOTAL_TYPE).alias(name) for name in MEASURES]


FACT = Fact(
    job="tax_fact",
    table="raw_mart_tax_report",
    prefix="raw_mart_tax_report_",
    day="raw_mart_tax_report_date",
    key="raw_mart_tax_report_id_transaction",
    sold_at="raw_mart_tax_report_datetime",
    child_tables=("transaction_detail", "transaction_detail_extend"),
    rule=tax_facts,
    header_rule=tax_headers,
)
DAILY = Rollup(
    job="tax_daily",
    table="mart_tax_report_daily",
    prefix="mart_tax_report_",
    day="mart_tax_report_date",
    below=FACT,
    rule=daily_tax,
)
MONTHLY = Rollup(
    job="tax_monthly",
    table="mart_tax_report_monthly",
    prefix="mart_tax_report_",
    day="make_date(mart_tax_report_year, mart_tax_report_month, 1)",
    grain=Grain.MONTH,
    below=DAILY,
    rule=monthly_tax,
)
YEARLY = Rollup(
    job="tax_yearly",
    table="mart_tax_report_yearly",
    prefix="mart_tax_report_",
    day="make_date(mart_tax_report_year, 1, 1)",
    grain=Grain.YEAR,
    below=MONTHLY,
    rule=yearly_tax,
)
FAMILY = MartFamily("tax", FACT, (DAILY, MONTHLY, YEARLY), _control_totals)
