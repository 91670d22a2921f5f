"""DuckDB SQL equivalents of the queries in ``extracts``."""

from martforge.queries.marts_sql import IS_SALE, IS_VALID_SALE

EXTRACT_TIMES_UTC = """
SELECT id_transaction, transaction_tgl - INTERVAL 7 HOUR AS sold_utc,
       transaction_tgl_payment - INTERVAL 7 HOUR AS paid_utc, updatedate - INTERVAL 7 HOUR AS updated_utc,
       strftime(transaction_tgl, '%Y-%m-%d %H:%M:%S +07:00') AS sold_labelled, transaction_tgl::DATE AS local_date,
       hour(transaction_tgl)::INT AS local_hour, month(transaction_tgl)::INT AS local_month,
       year(transaction_tgl)::INT AS local_year
FROM pos_transactions"""

FILTER_RUN_WINDOWS = """
WITH dates AS (
    SELECT DISTINCT transaction_tgl::DATE - unnest([0, 1, 2]) AS run_date FROM pos_transactions),
runs AS (
    SELECT 'time' AS schedule, run_date, run_date + to_hours(18 + 6) AS window_start,
           run_date + to_hours(24 + 18 + 6) AS window_end
    FROM dates
    UNION ALL
    SELECT 'date', run_date, (run_date + to_hours(17 - 7))::DATE::TIMESTAMP,
           (run_date + to_hours(24 + 17 - 7))::DATE::TIMESTAMP
    FROM dates)
SELECT runs.*, count(*) AS rows_read, count(*) FILTER (transaction_tgl = window_end) AS rows_at_end
FROM runs JOIN pos_transactions ON transaction_tgl BETWEEN window_start AND window_end
GROUP BY ALL"""

JOIN_KEY_LIST = """
SELECT id_transaction_detail, transactions_id_transaction, m_item_id_item, transaction_detail_jumlah,
       transaction_detail_total_price
FROM transaction_detail
WHERE m_item_id_item IN (SELECT m_item_id_item FROM m_item_attribute WHERE is_active = 1)
  AND NOT EXISTS (
      SELECT 1 FROM transaction_updates WHERE status = '9' AND id_transaction = transactions_id_transaction)"""

JOIN_KEY_TUPLES = """
SELECT id_transaction, m_cabang_id_cabang, transaction_tgl, status, transaction_total
FROM pos_transactions h
WHERE EXISTS (
    SELECT 1 FROM transaction_updates u
    WHERE u.m_cabang_id_cabang = h.m_cabang_id_cabang AND u.transaction_tgl::DATE = h.transaction_tgl::DATE)"""

SQL_PARAMETERIZED = """
SELECT binding, m_user_id_user, count(*) AS row_count, sum(transaction_total)::DECIMAL(28,2) AS total_value
FROM (
    SELECT 'named' AS binding, * FROM pos_transactions
    WHERE transaction_total >= 0 AND contains(transaction_catatan, 'cook''s choice')
    UNION ALL
    SELECT 'positional', * FROM pos_transactions
    WHERE transaction_total >= 50000 AND contains(transaction_catatan, '50% off'))
WHERE status = '1'
GROUP BY ALL"""

SQL_RESULT_HANDLER = f"""
SELECT id_transaction, m_cabang_id_cabang, transaction_refund, count(*) OVER outlet AS outlet_sales,
       count(nullif(transaction_refund, 0)) OVER outlet AS outlet_refunds
FROM pos_transactions
WHERE {IS_VALID_SALE} AND m_cabang_id_cabang IS NOT NULL
WINDOW outlet AS (PARTITION BY m_cabang_id_cabang)
QUALIFY transaction_refund != 0 AND 100 * outlet_refunds > 4 * outlet_sales"""

SQL_FILE_STEP = rf"""
SELECT m_user_id_user, date_trunc('month', transaction_tgl)::DATE AS month_start,
       coalesce(
           nullif(lower(trim(regexp_replace(transaction_refund_reason, '[ \t\r\n]+', ' ', 'g'), ' ')), ''), 'unknown')
           AS reason,
       count(*) AS refunds, sum(transaction_refund)::DECIMAL(28,2) AS refund_value
FROM pos_transactions
WHERE transaction_tgl BETWEEN TIMESTAMP '2023-09-01' AND TIMESTAMP '2024-03-01'
  AND {IS_SALE} AND transaction_refund != 0
GROUP BY ALL"""

SQL_SCRIPT = f"""
SELECT m_cabang_id_cabang, transaction_tgl::DATE AS sale_date,
       count(*) + count(*) FILTER (transaction_refund > 0) AS entries,
       (coalesce(sum(transaction_total), 0)
           - coalesce(sum(transaction_refund) FILTER (transaction_refund > 0), 0))::DECIMAL(28,2) AS net_value,
       epoch(date_trunc('second', min(transaction_tgl)))::BIGINT - 7 * 3600 AS first_epoch_second
FROM pos_transactions WHERE {IS_VALID_SALE} GROUP BY ALL"""
