"""The compliment mart: complimentary orders authorised by a manager."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, min_by, to_date

from martforge.functions.encoding import deterministic_uuid
from martforge.functions.numbers import total
from martforge.functions.text import remove_nul_chars
from martforge.functions.times import to_utc
from martforge.marts.layers import OWNER_KEYS, Fact, Layer, MartFamily
from martforge.marts.transactions import VALID_STATUS, Transactions
from martforge.operators.joins import join_totals
from martforge.operators.merge import LoadMode
from martforge.periods import LOCAL_OFFSET_HOURS
from martforge.sources.schemas import SOLD_AT, TRANSACTION_ID

# Codes defined by the point-of-sale system.
COMPLIMENT_PURPOSE = "5"
COMPLIMENT_CATEGORY = 4


def authorised_orders(headers: DataFrame) -> DataFrame:
    """Filter headers to compliment candidates: valid direct sales with a timestamp, a cashier and an authoriser."""
    return (
        headers.where(
            (col("status") == VALID_STATUS)
            & (col("transaction_purpose") == COMPLIMENT_PURPOSE)
        )
        .selectExpr(
            TRANSACTION_ID,
            *OWNER_KEYS,
            SOLD_AT,
            "transaction_no_nota AS no_nota",
            "transaction_id_kasir_bayar AS cashier_id",
            "transaction_jumlah_pesanan AS product_qty",
            "transaction_otoritas AS auth_id",
            "transaction_catatan AS note",
        )
        .where(
            f"{SOLD_AT} IS NOT NULL AND cashier_id IS NOT NULL AND auth_id IS NOT NULL"
        )
    )


def compliment_promos(promos_df: DataFrame) -> DataFrame:
    return promos_df.where(
        col("m_category_promo_id_category_promo") == COMPLIMENT_CATEGORY
    )


def first_promo_value() -> Column:
    """Select the value of the order's compliment with the lowest ``promo_id``, even if that value is null."""
    return min_by("transaction_promo_value", "promo_id").alias("value")


def to_compliment_facts(orders_df: DataFrame) -> DataFrame:
    """Build fact rows from ``authorised_orders`` plus a ``value`` column. ``datetime`` is UTC; ``date`` is local."""
    return orders_df.select(
        deterministic_uuid(col(TRANSACTION_ID)).alias("no"),
        col(TRANSACTION_ID).alias("transaction_id"),
        *OWNER_KEYS,
        remove_nul_chars(col("no_nota")).alias("no_nota"),
        to_utc(col(SOLD_AT)).alias("datetime"),
        to_date(SOLD_AT).alias("date"),
        "cashier_id",
        "product_qty",
        "auth_id",
        "value",
        remove_nul_chars(col("note")).alias("note"),
    )


def compliment_headers(headers: DataFrame) -> DataFrame:
    """Return the header-derived fact columns (all except ``value``) for each authorised order."""
    return to_compliment_facts(
        authorised_orders(headers).withColumn("value", lit(None))
    ).drop("value")


def match_compliments(headers: DataFrame, promos_df: DataFrame) -> DataFrame:
    """Return one fact row per authorised order that has at least one compliment promotion."""
    values_df = (
        compliment_promos(promos_df).groupBy(TRANSACTION_ID).agg(first_promo_value())
    )
    return to_compliment_facts(
        join_totals(authorised_orders(headers), values_df, TRANSACTION_ID, "inner")
    )


def compliment_facts(transactions: Transactions) -> DataFrame:
    return match_compliments(
        transactions.headers, transactions.children("transaction_has_promo")
    )


def _control_totals(_: Layer) -> list[Column]:
    return [total("value").alias("value")]


FACT = Fact(
    job="compliment_fact",
    table="raw_mart_compliment",
    prefix="raw_mart_compliment_",
    day="raw_mart_compliment_date",
    zone="UTC",
    key="raw_mart_compliment_transaction_id",
    sold_at=f"raw_mart_compliment_datetime + INTERVAL '{LOCAL_OFFSET_HOURS}' HOUR",
    mode=LoadMode.UPSERT,
    child_tables=("transaction_has_promo",),
    rule=compliment_facts,
    header_rule=compliment_headers,
)
FAMILY = MartFamily("compliment", FACT, (), _control_totals)
