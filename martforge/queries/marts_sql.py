"""DuckDB SQL equivalents of the queries in ``marts``."""

from collections.abc import Collection

from martforge.queries.loads_sql import (
    LOAD_UPSERT,
    replace_control_chars,
    replica_after_upsert,
)

OWNER_KEYS = "m_user_id_user, m_cabang_id_cabang"
IS_SALE = "status = '1' AND transaction_purpose IN ('5', '9')"
IS_VALID_SALE = f"{IS_SALE} AND transaction_tgl IS NOT NULL"
IS_UNREFUNDED_SALE = f"{IS_VALID_SALE} AND coalesce(transaction_refund, 0) = 0"

SALES_MEASURES = {
    "sales_value": "DECIMAL(28,2)",
    "payment_value": "DECIMAL(28,2)",
    "gross_value": "DECIMAL(28,2)",
    "gross_sales": "DECIMAL(28,2)",
    "product_qty": "BIGINT",
    "transaction": "BIGINT",
    "refund": "DECIMAL(28,2)",
    "commission": "DECIMAL(28,2)",
}
SALES_SUMS = ", ".join(
    f'sum("{name}")::{dtype} AS "{name}"' for name, dtype in SALES_MEASURES.items()
)
_TAX_MEASURES = ("transaction_value", "tax_value", "tax_product")
_TAX_SUMS = ", ".join(f"sum({name})::DECIMAL(28,2) AS {name}" for name in _TAX_MEASURES)

SALES_FACT_AGGREGATES = """
    coalesce(sum(sales_value) FILTER (NOT is_refund), 0)::DECIMAL(28,2) AS sales_value,
    coalesce(sum(payment_value) FILTER (NOT is_refund), 0)::DECIMAL(28,2) AS payment_value,
    sum(sales_value + if(is_refund, 1, -1) * (mdr::DECIMAL(24,2) + hpp_product + hpp_addon + commission))::DECIMAL(28,2)
        AS gross_value,
    coalesce(sum(gross_sales) FILTER (NOT is_refund), 0)::DECIMAL(28,2) AS gross_sales,
    coalesce(sum(product) FILTER (NOT is_refund), 0)::BIGINT AS product_qty,
    sum(count_transaction)::BIGINT AS "transaction",
    coalesce(sum(refund) FILTER (is_refund), 0)::DECIMAL(28,2) AS refund,
    (coalesce(sum(commission) FILTER (NOT is_refund), 0)
        - coalesce(sum(commission) FILTER (is_refund), 0))::DECIMAL(28,2) AS commission"""


def json_object_or_null(expr: str) -> str:
    """Build a SQL expression that returns ``expr`` if it is a valid JSON object and null otherwise."""
    return f"CASE WHEN json_valid({expr}) THEN CASE WHEN json_type({expr}) = 'OBJECT' THEN {expr} END END"


def _build_mart_ctes(headers_sql: str) -> str:
    """Build a WITH clause over ``headers_sql`` with one CTE per mart, using unprefixed column names."""
    return f"""
WITH headers AS ({headers_sql}),
sales_fact AS (
    SELECT h.id_transaction, {OWNER_KEYS}, coalesce(transaction_refund, 0) != 0 AS is_refund,
           transaction_tgl AS datetime, transaction_tgl::DATE AS date,
           coalesce(transaction_total, 0) AS sales_value,
           coalesce(paid, 0)::DECIMAL(18,2) AS payment_value,
           coalesce(gross, 0)::DECIMAL(18,2) AS gross_sales,
           coalesce(transaction_refund, 0) AS refund,
           coalesce(transaction_type, 99) AS order_type,
           coalesce(quantity, 0)::BIGINT AS product,
           coalesce(product_cost, 0)::DECIMAL(18,2) AS hpp_product,
           coalesce(addon_cost, 0)::DECIMAL(18,2) AS hpp_addon,
           coalesce(fees, 0)::DECIMAL(18,2) AS mdr,
           CASE WHEN transaction_tgl_payment IS NOT NULL
                     AND (transaction_pisah IS DISTINCT FROM 1 OR transaction_no_payment <= 1)
                THEN coalesce(earned, 0) ELSE 0 END::DECIMAL(18,2) AS commission,
           CASE WHEN transaction_refund > 0 OR transaction_refund_reason != ''
                     OR (transaction_pisah = 1 AND transaction_no_nota_parent != '')
                THEN 0 ELSE 1 END AS count_transaction
    FROM headers h
    LEFT JOIN (
        SELECT transactions_id_transaction AS id, sum(transaction_detail_total_price) AS gross,
               sum(transaction_detail_jumlah) AS quantity,
               sum(transaction_detail_price_modal::DECIMAL(28,2) * transaction_detail_jumlah) AS product_cost
        FROM transaction_detail GROUP BY 1) l ON l.id = h.id_transaction
    LEFT JOIN (
        SELECT transactions_id_transaction AS id,
               sum(transaction_addon_detail_harga_modal::DECIMAL(28,2) * transaction_addon_detail_quantity
                   * transaction_addon_detail_quantity_bahan) AS addon_cost
        FROM transaction_detail
        JOIN transaction_addon_detail ON transaction_detail_id_transaction_detail = id_transaction_detail
        GROUP BY 1) a ON a.id = h.id_transaction
    LEFT JOIN (
        SELECT id_transaction AS id, sum(transaction_has_payment_method_mdr) AS fees,
               CASE WHEN first(payment_method_id_payment_method ORDER BY payment_id) = 1
                    THEN sum(transaction_has_payment_method_value - transaction_kembalian)
                    ELSE sum(transaction_has_payment_method_value) END AS paid
        FROM headers JOIN transaction_has_payment_method ON transaction_id_transaction = id_transaction
        GROUP BY 1) p ON p.id = h.id_transaction
    LEFT JOIN (
        SELECT transactions_id_transaction AS id, sum(commission_total_nominal) AS earned
        FROM transaction_commission GROUP BY 1) c ON c.id = h.id_transaction
    WHERE {IS_VALID_SALE}),
sales_hourly AS (
    SELECT {OWNER_KEYS}, order_type, hour(datetime)::INT AS hour, date, {SALES_FACT_AGGREGATES} FROM sales_fact GROUP BY ALL),
sales_daily AS (SELECT {OWNER_KEYS}, order_type, date, {SALES_FACT_AGGREGATES} FROM sales_fact GROUP BY ALL),
sales_monthly AS (
    SELECT {OWNER_KEYS}, order_type, month(date)::INT AS month, year(date)::INT AS year, {SALES_SUMS}
    FROM sales_daily GROUP BY ALL),
sales_yearly AS (SELECT {OWNER_KEYS}, order_type, year, {SALES_SUMS} FROM sales_monthly GROUP BY ALL),
tax_fact AS (
    SELECT id_transaction, {OWNER_KEYS}, transaction_tgl AS datetime, transaction_tgl::DATE AS date,
           {replace_control_chars("transaction_no_nota")} AS no_nota, transaction_total AS transaction_value,
           CASE WHEN regexp_full_match(stated, '[0-9]+') THEN coalesce(nullif(try_cast(stated AS BIGINT), 0), 1)
                ELSE 1 END AS base_type,
           CASE WHEN first_mark IS NULL THEN transaction_tax_nominal ELSE line_tax END::DECIMAL(18,2) AS tax_value,
           coalesce(product_tax, 0)::DECIMAL(18,2) AS tax_product
    FROM (
        SELECT *, json_extract_string({json_object_or_null("transaction_type_detail")}, '$.tax_base_type') AS stated
        FROM headers)
    LEFT JOIN (
        SELECT transactions_id_transaction AS id,
               first(id_transaction_detail_extend ORDER BY id_transaction_detail) AS first_mark,
               sum(transaction_detail_total_pajak_produk) AS line_tax,
               sum(transaction_detail_pajak_produk) AS product_tax
        FROM transaction_detail
        LEFT JOIN transaction_detail_extend ON transaction_detail_id_transaction_detail = id_transaction_detail
        GROUP BY 1) ON id = id_transaction
    WHERE {IS_SALE} AND transaction_tgl > TIMESTAMP '1970-01-01' AND transaction_refund = 0
      AND transaction_no_nota IS NOT NULL),
tax_daily AS (SELECT {OWNER_KEYS}, date, base_type, {_TAX_SUMS} FROM tax_fact GROUP BY ALL),
tax_monthly AS (
    SELECT {OWNER_KEYS}, month(date)::INT AS month, year(date)::INT AS year, base_type, {_TAX_SUMS}
    FROM tax_daily GROUP BY ALL),
tax_yearly AS (SELECT {OWNER_KEYS}, year, base_type, {_TAX_SUMS} FROM tax_monthly GROUP BY ALL),
compliment_fact AS (
    SELECT concat(digest[1:8], '-', digest[9:12], '-3', digest[14:16], '-8', digest[18:20], '-', digest[21:32]) AS "no",
           id_transaction AS transaction_id, {OWNER_KEYS}, replace(transaction_no_nota, chr(0), '') AS no_nota,
           transaction_tgl - INTERVAL 7 HOUR AS datetime, transaction_tgl::DATE AS date,
           transaction_id_kasir_bayar AS cashier_id, transaction_jumlah_pesanan AS product_qty,
           transaction_otoritas AS auth_id, transaction_promo_value AS value,
           replace(transaction_catatan, chr(0), '') AS note
    FROM (SELECT *, md5(id_transaction::VARCHAR) AS digest FROM headers)
    JOIN transaction_has_promo ON transactions_id_transaction = id_transaction
    WHERE status = '1' AND transaction_purpose = '5' AND m_category_promo_id_category_promo = 4
      AND transaction_tgl IS NOT NULL AND transaction_otoritas IS NOT NULL AND transaction_id_kasir_bayar IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_transaction ORDER BY promo_id) = 1)
"""


WITH_MARTS = _build_mart_ctes("SELECT * FROM pos_transactions")
WITH_CORRECTED_MARTS = _build_mart_ctes(LOAD_UPSERT)


def _stored(
    mart: str,
    prefix: str,
    columns: str,
    condition: str = "true",
    marts: str = WITH_MARTS,
) -> str:
    select_exprs = (
        name if name in OWNER_KEYS.split(", ") else f'"{name}" AS {prefix}{name}'
        for name in columns.split(", ")
    )
    return f"{marts} SELECT {', '.join(select_exprs)} FROM {mart} WHERE {condition}"


def _build_restatement_sql(mart: str, keys: str, measures: Collection[str]) -> str:
    agg_exprs = (
        f'max("{name}") FILTER (side = {side!r}) AS {side}_{name}'
        for side in ("old", "new")
        for name in measures
    )
    return f"""
    SELECT {OWNER_KEYS}, {keys},
           CASE WHEN count(*) = 2 THEN 'changed' WHEN min(side) = 'new' THEN 'added' ELSE 'removed' END AS change_type,
           {", ".join(agg_exprs)}
    FROM (({WITH_MARTS} SELECT 'old' AS side, * FROM {mart})
          UNION ALL ({WITH_CORRECTED_MARTS} SELECT 'new', * FROM {mart}))
    GROUP BY {OWNER_KEYS}, {keys}
    HAVING count(*) = 1 OR {" OR ".join(f"old_{name} IS DISTINCT FROM new_{name}" for name in measures)}"""


def _build_completed_days_sql(job_name: str) -> str:
    return f"""(
        SELECT data_date FROM load_history WHERE job_name = '{job_name}'
        GROUP BY 1 HAVING last(run_state ORDER BY attempt_id) = 'success')"""


_SALES_COLUMNS = ", ".join(SALES_MEASURES)
_TAX_COLUMNS = ", ".join(_TAX_MEASURES)
_SALES_FACT = (
    "sales_fact",
    "raw_mart_sales_dashboard_",
    f"id_transaction, {OWNER_KEYS}, is_refund, datetime, date, sales_value, payment_value, gross_sales, refund, "
    "order_type, product, hpp_product, hpp_addon, mdr, commission, count_transaction",
)
_SALES_DAILY = (
    "sales_daily",
    "mart_sales_dashboard_daily_",
    f"{OWNER_KEYS}, order_type, date, {_SALES_COLUMNS}",
)
_SALES_MONTHLY = (
    "sales_monthly",
    "mart_sales_dashboard_monthly_",
    f"{OWNER_KEYS}, order_type, month, year, {_SALES_COLUMNS}",
)
_TAX_FACT = (
    "tax_fact",
    "raw_mart_tax_report_",
    f"id_transaction, {OWNER_KEYS}, datetime, date, no_nota, transaction_value, base_type, tax_value, tax_product",
)
_COMPLIMENT_FACT = (
    "compliment_fact",
    "raw_mart_compliment_",
    f"no, transaction_id, {OWNER_KEYS}, no_nota, datetime, date, cashier_id, product_qty, auth_id, value, note",
)

SALES_FACT = _stored(*_SALES_FACT)
SALES_HOURLY = _stored(
    "sales_hourly",
    "mart_sales_dashboard_hourly_",
    f"{OWNER_KEYS}, order_type, hour, date, {_SALES_COLUMNS}",
)
SALES_DAILY = _stored(*_SALES_DAILY)
SALES_BY_ARRIVAL = SALES_DAILY
CORRECTED_SALES_DAILY = _stored(*_SALES_DAILY, marts=WITH_CORRECTED_MARTS)
SALES_MONTHLY = _stored(*_SALES_MONTHLY)
SALES_YEARLY = _stored(
    "sales_yearly",
    "mart_sales_dashboard_yearly_",
    f"{OWNER_KEYS}, order_type, year, {_SALES_COLUMNS}",
)
TAX_FACT = _stored(*_TAX_FACT)
TAX_DAILY = _stored(
    "tax_daily", "mart_tax_report_", f"{OWNER_KEYS}, date, base_type, {_TAX_COLUMNS}"
)
TAX_MONTHLY = _stored(
    "tax_monthly",
    "mart_tax_report_",
    f"{OWNER_KEYS}, month, year, base_type, {_TAX_COLUMNS}",
)
TAX_YEARLY = _stored(
    "tax_yearly", "mart_tax_report_", f"{OWNER_KEYS}, year, base_type, {_TAX_COLUMNS}"
)
COMPLIMENT_FACT = _stored(*_COMPLIMENT_FACT)
COMPLIMENT_REFRESH = _stored(*_COMPLIMENT_FACT, marts=WITH_CORRECTED_MARTS)

SALES_FACT_MERCHANT_WINDOW = _stored(
    *_SALES_FACT,
    """datetime BETWEEN TIMESTAMP '2023-10-01' AND TIMESTAMP '2023-11-01' AND m_user_id_user = (
        SELECT m_user_id_user FROM pos_transactions WHERE m_user_id_user IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)""",
)

SALES_READY_MONTHS = _stored(
    *_SALES_MONTHLY,
    f"""last_day(make_date(year, month, 1)) IN (
        SELECT last_day(data_date) FROM {_build_completed_days_sql("sales_fact")}
        GROUP BY 1 HAVING count(*) = day(max(last_day(data_date))))""",
)

TAX_CATCH_UP = _stored(
    *_TAX_FACT,
    f"""EXISTS (
        SELECT 1 FROM (
            SELECT unnest(generate_series(min(data_date), max(data_date), INTERVAL 1 DAY)) AS due
            FROM load_history WHERE job_name = 'tax_fact')
        WHERE due::DATE NOT IN {_build_completed_days_sql("tax_fact")} AND datetime BETWEEN due AND due + INTERVAL 1 DAY)""",
)

SALES_BACKFILL = f"""{WITH_MARTS}
SELECT layer, year::INT AS year, count(*) AS row_count, sum(sales_value)::DECIMAL(28,2) AS sales_value,
       sum(refund)::DECIMAL(28,2) AS refund, sum("transaction")::BIGINT AS transaction_count
FROM (
    SELECT 'yearly' AS layer, year, sales_value, refund, "transaction" FROM sales_yearly
    UNION ALL SELECT 'monthly', year, sales_value, refund, "transaction" FROM sales_monthly
    UNION ALL SELECT 'daily', year(date), sales_value, refund, "transaction" FROM sales_daily
    UNION ALL SELECT 'hourly', year(date), sales_value, refund, "transaction" FROM sales_hourly
    UNION ALL SELECT 'fact', year(date), if(is_refund, 0, sales_value), refund, count_transaction FROM sales_fact)
GROUP BY ALL"""

TAX_BACKFILL = f"""{WITH_MARTS}
SELECT layer, year::INT AS year, count(*) AS row_count, {_TAX_SUMS}
FROM (
    SELECT 'yearly' AS layer, year, {_TAX_COLUMNS} FROM tax_yearly
    UNION ALL SELECT 'monthly', year, {_TAX_COLUMNS} FROM tax_monthly
    UNION ALL SELECT 'daily', year(date), {_TAX_COLUMNS} FROM tax_daily
    UNION ALL SELECT 'fact', year(date), {_TAX_COLUMNS} FROM tax_fact)
GROUP BY ALL"""

SALES_REFRESH = f"""{WITH_CORRECTED_MARTS}
SELECT grain, date_trunc(grain, date)::DATE AS period_start, {OWNER_KEYS}, order_type, {SALES_SUMS}
FROM (SELECT unnest(['day', 'month', 'year']) AS grain, * FROM sales_daily)
GROUP BY ALL"""

SALES_RESTATEMENT = _build_restatement_sql(
    "sales_daily", "order_type, date", SALES_MEASURES
)
TAX_REFRESH = _build_restatement_sql(
    "tax_monthly", "year, month, base_type", _TAX_MEASURES
)

_NIGHTLY_WINDOW = "BETWEEN TIMESTAMP '2023-12-23' AND TIMESTAMP '2023-12-24'"
_NIGHTLY_TARGETS = {
    "sales_fact": ("sales_value", "sales_fact"),
    "sales_hourly": ("sales_value", "sales_hourly WHERE date = DATE '2023-12-23'"),
    "sales_daily": ("sales_value", "sales_daily WHERE date = DATE '2023-12-23'"),
    "tax_fact": ("tax_value", "tax_fact"),
    "tax_daily": ("tax_value", "tax_daily WHERE date = DATE '2023-12-23'"),
    "compliment_fact": ("value", "compliment_fact"),
    "replica_repair": (
        "extra_price",
        f"({replica_after_upsert(f'created_at {_NIGHTLY_WINDOW}')})",
    ),
}

NIGHTLY_RUN = _build_mart_ctes(
    f"SELECT * FROM pos_transactions WHERE transaction_tgl {_NIGHTLY_WINDOW}"
) + " UNION ALL ".join(
    f"SELECT '{job}' AS job, count(*) AS row_count, coalesce(sum({amount_col}), 0)::DECIMAL(28,2) AS amount FROM {source_sql}"
    for job, (amount_col, source_sql) in _NIGHTLY_TARGETS.items()
)
