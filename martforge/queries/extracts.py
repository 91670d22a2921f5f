"""Extract queries that use time windows, key lists and user-supplied SQL."""

import uuid
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, hour, month, to_date, year

from martforge.functions.numbers import total
from martforge.functions.times import format_with_zone_label, to_utc
from martforge.marts.transactions import is_refund, valid_sales
from martforge.operators.joins import exclude_by_key_list, filter_by_key_list
from martforge.operators.projection import union_with_label
from martforge.operators.skew import salted_join
from martforge.operators.windows import rows_per_run
from martforge.periods import DailySchedule, TimeWindow
from martforge.plans.sql_steps import run_script, run_sql, run_window_step
from martforge.sources.schemas import MERCHANT, OUTLET, SOLD_AT, TRANSACTION_ID
from martforge.sources.tables import ParquetSource
from martforge.workspace import materialize, create_scratch_folder

STEPS_DIR = Path(__file__).with_name("steps")

_NOTED_SALES = """
    SELECT m_user_id_user, count(*) AS row_count, sum(transaction_total) AS total_value
    FROM {headers}
    WHERE status = ? AND transaction_total >= ? AND contains(transaction_catatan, ?)
    GROUP BY m_user_id_user"""

_REFUNDS_PER_OUTLET = """
    SELECT m_cabang_id_cabang, count(*) AS outlet_sales, count_if(transaction_refund != 0) AS outlet_refunds
    FROM {sales}
    WHERE m_cabang_id_cabang IS NOT NULL
    GROUP BY m_cabang_id_cabang"""

_LEDGER_SCRIPT = (
    "CREATE TABLE ledger (m_cabang_id_cabang BIGINT, sold_at TIMESTAMP_NTZ, amount DECIMAL(18,2)) USING parquet",
    "INSERT INTO ledger SELECT m_cabang_id_cabang, transaction_tgl, transaction_total FROM {sales}",
    """INSERT INTO ledger
       SELECT m_cabang_id_cabang, transaction_tgl, -transaction_refund FROM {sales} WHERE transaction_refund > 0""",
    """SELECT m_cabang_id_cabang, to_date(sold_at) AS sale_date, count(*) AS entries,
              coalesce(sum(amount), 0) AS net_value,
              unix_seconds(CAST(min(sold_at) AS TIMESTAMP_LTZ)) AS first_epoch_second
       FROM ledger
       GROUP BY m_cabang_id_cabang, to_date(sold_at)""",
)


def _read_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return ParquetSource(spark, data_dir).table("pos_transactions")


def extract_times_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert header timestamps to UTC and add the local sale time as a string with its offset and as date parts."""
    sold_at = col(SOLD_AT)
    return _read_headers(spark, data_dir).select(
        TRANSACTION_ID,
        to_utc(sold_at).alias("sold_utc"),
        to_utc(col("transaction_tgl_payment")).alias("paid_utc"),
        to_utc(col("updatedate")).alias("updated_utc"),
        format_with_zone_label(sold_at, " +07:00").alias("sold_labelled"),
        to_date(sold_at).alias("local_date"),
        hour(sold_at).alias("local_hour"),
        month(sold_at).alias("local_month"),
        year(sold_at).alias("local_year"),
    )


def filter_run_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the headers each run reads under a time-shifted schedule and one with bounds truncated to midnight."""
    schedules = {
        "time": DailySchedule(start_hour=18, shift_hours=6),
        "date": DailySchedule(start_hour=17, shift_hours=-7, cut_to_midnight=True),
    }
    return rows_per_run(_read_headers(spark, data_dir), SOLD_AT, schedules)


def join_key_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction lines for items with an active option, excluding transactions voided by a correction."""
    source = ParquetSource(spark, data_dir)
    active_item_ids = (
        source.table("m_item_attribute").where("is_active = 1").select("m_item_id_item")
    )
    voided_ids = (
        source.table("transaction_updates").where("status = '9'").select(TRANSACTION_ID)
    )
    lines = source.table("transaction_detail").select(
        "id_transaction_detail",
        "transactions_id_transaction",
        "m_item_id_item",
        "transaction_detail_jumlah",
        "transaction_detail_total_price",
    )
    return exclude_by_key_list(
        filter_by_key_list(lines, "m_item_id_item", active_item_ids),
        "transactions_id_transaction",
        voided_ids,
    )


def join_key_tuples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headers whose (outlet, sale date) composite key appears in the corrections."""
    source = ParquetSource(spark, data_dir)
    correction_keys = source.table("transaction_updates").select(
        OUTLET, to_date(SOLD_AT)
    )
    headers = source.table("pos_transactions").select(
        TRANSACTION_ID, OUTLET, SOLD_AT, "status", "transaction_total"
    )
    return filter_by_key_list(
        headers.withColumn("day", to_date(SOLD_AT)), [OUTLET, "day"], correction_keys
    ).drop("day")


def sql_parameterized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales whose note contains a phrase, grouped by merchant.

    Runs once from a SQL file with named parameters and once from a SQL string with positional parameters.
    """
    tables = {"headers": _read_headers(spark, data_dir)}
    named_params = {"status": "1", "minimum_total": 0, "phrase": "cook's choice"}
    results = {
        "named": run_sql(spark, STEPS_DIR / "noted_sales.sql", named_params, tables),
        "positional": run_sql(spark, _NOTED_SALES, ["1", 50000, "50% off"], tables),
    }
    return union_with_label("binding", results)


def sql_result_handler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return refunded sales for outlets with a refund rate above 4%, selected by a SQL result handler."""

    def filter_high_refund_outlets(outlet_stats: DataFrame) -> DataFrame:
        return outlet_stats.where("100 * outlet_refunds > 4 * outlet_sales")

    sales = valid_sales(_read_headers(spark, data_dir))
    outlets = materialize(
        run_sql(
            spark,
            _REFUNDS_PER_OUTLET,
            tables={"sales": sales},
            handler=filter_high_refund_outlets,
        )
    )
    refund_counts = outlets.withColumnRenamed("outlet_refunds", "count")
    refunds = salted_join(
        sales.where(is_refund()), outlets, OUTLET, refund_counts, [TRANSACTION_ID]
    )
    return refunds.select(
        TRANSACTION_ID, OUTLET, "transaction_refund", "outlet_sales", "outlet_refunds"
    )


def sql_file_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a SQL file over a six-month window and aggregate refunds by merchant, month and reason."""

    def aggregate_monthly_refunds(refunds: DataFrame) -> DataFrame:
        by_reason = refunds.groupBy(MERCHANT, "month_start", "reason")
        return by_reason.agg(
            count("*").alias("refunds"),
            total("transaction_refund").alias("refund_value"),
        )

    window = TimeWindow.between_midnights(date(2023, 9, 1), date(2024, 3, 1))
    tables = {"headers": _read_headers(spark, data_dir)}
    return run_window_step(
        spark,
        aggregate_monthly_refunds,
        STEPS_DIR / "refund_reasons.sql",
        window,
        tables,
    )


def sql_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily net value per outlet with a SQL script that builds a ledger in a temporary database at UTC+7."""
    database = f"ledger_{uuid.uuid4().hex}"
    tables = {"sales": valid_sales(_read_headers(spark, data_dir))}
    spark.sql(
        f"CREATE DATABASE {database} LOCATION :folder",
        {"folder": create_scratch_folder(spark, "database").path},
    )
    try:
        return run_script(
            spark,
            _LEDGER_SCRIPT,
            database,
            {"spark.sql.session.timeZone": "+07:00"},
            tables=tables,
        )
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")
