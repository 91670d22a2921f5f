"""DuckDB SQL equivalents of the queries in ``quality``."""

from martforge.queries.marts_sql import (
    IS_SALE,
    IS_UNREFUNDED_SALE,
    IS_VALID_SALE,
    OWNER_KEYS,
    WITH_MARTS,
    json_object_or_null,
)

_RULES = {
    "no_owner": "m_user_id_user IS NULL OR m_cabang_id_cabang IS NULL",
    "no_time": "transaction_tgl IS NULL OR transaction_tgl <= TIMESTAMP '1970-01-01'",
    "no_total": "transaction_total IS NULL",
    "null_refund": "transaction_refund IS NULL",
    "negative_amount": "transaction_total < 0 OR transaction_refund < 0",
    "no_receipt": "transaction_no_nota IS NULL OR transaction_no_nota = ''",
    "null_change": "transaction_kembalian IS NULL AND transaction_tgl_payment IS NOT NULL",
    "bad_json": f"transaction_type_detail != '' AND {json_object_or_null('transaction_type_detail')} IS NULL",
}
_HEADER_IDS = "SELECT id_transaction FROM pos_transactions"
_LINE_IDS = "SELECT id_transaction_detail FROM transaction_detail"
_FOREIGN_KEYS = {
    "transaction_detail": ("transactions_id_transaction", _HEADER_IDS),
    "transaction_commission": ("transactions_id_transaction", _HEADER_IDS),
    "transaction_has_payment_method": ("transaction_id_transaction", _HEADER_IDS),
    "transaction_has_promo": ("transactions_id_transaction", _HEADER_IDS),
    "transaction_addon_detail": ("transaction_detail_id_transaction_detail", _LINE_IDS),
    "transaction_detail_extend": (
        "transaction_detail_id_transaction_detail",
        _LINE_IDS,
    ),
}

SOURCE_VALIDATION = " UNION ALL ".join(
    f"SELECT id_transaction, '{rule}' AS rule FROM pos_transactions WHERE {IS_SALE} AND ({condition})"
    for rule, condition in _RULES.items()
)

ORPHAN_ROWS = " UNION ALL ".join(
    f"""SELECT '{child_table}' AS child_table, count(*) AS row_count, count(*) - count({fk_col}) AS null_keys,
               count(lost) AS orphans, count(DISTINCT lost) AS missing_parents
        FROM (SELECT {fk_col}, CASE WHEN {fk_col} NOT IN ({parent_ids_sql}) THEN {fk_col} END AS lost FROM {child_table})"""
    for child_table, (fk_col, parent_ids_sql) in _FOREIGN_KEYS.items()
)

DUPLICATE_RECEIPTS = f"""
SELECT m_cabang_id_cabang, transaction_no_nota, count(*) AS copies, min(id_transaction) AS first_id,
       max(id_transaction) AS last_id,
       coalesce(sum(transaction_total) FILTER (place > 1), 0)::DECIMAL(28,2) AS surplus_value
FROM (
    SELECT *, row_number() OVER (PARTITION BY m_cabang_id_cabang, transaction_no_nota ORDER BY id_transaction) AS place
    FROM pos_transactions WHERE {IS_VALID_SALE} AND m_cabang_id_cabang IS NOT NULL AND transaction_no_nota != '')
GROUP BY ALL HAVING copies > 1"""

LATE_ARRIVALS = f"""
SELECT m_user_id_user, sale_date, count(*) AS sale_count, count(*) FILTER (late) AS late_count,
       coalesce(sum(transaction_total) FILTER (late), 0)::DECIMAL(28,2) AS late_value,
       (max(updatedate::DATE - sale_date) FILTER (late))::INT AS max_days_late
FROM (
    SELECT *, transaction_tgl::DATE AS sale_date, updatedate > sale_date + INTERVAL 25 HOUR AS late
    FROM pos_transactions WHERE {IS_VALID_SALE})
GROUP BY ALL HAVING late_count > 0"""

PAYMENT_MISMATCH = f"""
SELECT id_transaction, count(payment_id) AS payment_count,
       coalesce(sum(transaction_has_payment_method_value), 0)::DECIMAL(18,2) AS tendered,
       coalesce(max(transaction_kembalian) FILTER (payment_method_id_payment_method = 1), 0) AS change_given,
       coalesce(max(transaction_total), 0) AS sales_value,
       (tendered - change_given - sales_value)::DECIMAL(18,2) AS difference
FROM pos_transactions LEFT JOIN transaction_has_payment_method ON transaction_id_transaction = id_transaction
WHERE {IS_UNREFUNDED_SALE} AND transaction_tgl_payment IS NOT NULL
GROUP BY id_transaction HAVING difference != 0"""

TAX_HEADER_VS_LINES = f"""{WITH_MARTS}
SELECT f.m_user_id_user, date_trunc('month', date)::DATE AS month_start,
       CASE WHEN every_line THEN 'all' WHEN any_line THEN 'mixed' WHEN NOT any_line THEN 'none' ELSE 'no_lines' END
           AS coverage,
       count(*) AS sale_count,
       count(*) FILTER (coalesce(transaction_tax_nominal, 0) != coalesce(of_lines, 0)) AS mismatches,
       coalesce(sum(transaction_tax_nominal), 0)::DECIMAL(28,2) AS header_tax,
       coalesce(sum(of_lines), 0)::DECIMAL(28,2) AS line_tax, coalesce(sum(tax_value), 0)::DECIMAL(28,2) AS reported_tax
FROM tax_fact f JOIN pos_transactions USING (id_transaction)
LEFT JOIN (
    SELECT transactions_id_transaction AS id, bool_and(marked) AS every_line, bool_or(marked) AS any_line,
           sum(transaction_detail_total_pajak_produk) AS of_lines
    FROM (
        SELECT *, EXISTS (
            SELECT 1 FROM transaction_detail_extend
            WHERE transaction_detail_id_transaction_detail = id_transaction_detail) AS marked
        FROM transaction_detail)
    GROUP BY 1) ON id = id_transaction
GROUP BY ALL"""

SALES_TAX_RECONCILIATION = f"""{WITH_MARTS}
SELECT {OWNER_KEYS}, year(date)::INT AS year, month(date)::INT AS month,
       coalesce(sum(sales_value) FILTER (NOT is_refund), 0)::DECIMAL(28,2) AS sales_value,
       coalesce(sum(transaction_value), 0)::DECIMAL(28,2) AS taxable_value,
       coalesce(sum(sales_value) FILTER (gap = 'epoch'), 0)::DECIMAL(28,2) AS gap_epoch,
       coalesce(sum(sales_value) FILTER (gap = 'refund'), 0)::DECIMAL(28,2) AS gap_null_refund,
       coalesce(sum(sales_value) FILTER (gap = 'receipt'), 0)::DECIMAL(28,2) AS gap_no_receipt
FROM (
    SELECT s.*, t.transaction_value,
           CASE WHEN s.is_refund OR t.id_transaction IS NOT NULL THEN NULL
                WHEN s.datetime <= TIMESTAMP '1970-01-01' THEN 'epoch'
                WHEN h.transaction_refund IS NULL THEN 'refund'
                WHEN h.transaction_no_nota IS NULL THEN 'receipt' END AS gap
    FROM sales_fact s
    JOIN pos_transactions h ON h.id_transaction = s.id_transaction
    LEFT JOIN tax_fact t ON t.id_transaction = s.id_transaction)
GROUP BY ALL"""
