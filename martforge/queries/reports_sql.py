"""DuckDB SQL equivalents of the exact queries in ``reports``. Approximate queries are tested against error bounds."""

from martforge.queries.marts_sql import (
    IS_UNREFUNDED_SALE,
    OWNER_KEYS,
    SALES_MEASURES,
    SALES_SUMS,
    WITH_MARTS,
)

_RUNNING_SUMS = ", ".join(
    f'(sum("{name}") OVER so_far)::{dtype} AS "{name}"'
    for name, dtype in SALES_MEASURES.items()
)
_OUTLET_DAY_JOIN_CONDITION = """o.m_user_id_user IS NOT DISTINCT FROM s.m_user_id_user
    AND o.m_cabang_id_cabang IS NOT DISTINCT FROM s.m_cabang_id_cabang AND o.date = s.sale_date"""

SALES_MONTH_TO_DATE = f"""{WITH_MARTS}
SELECT {OWNER_KEYS}, order_type, date AS as_of, {_RUNNING_SUMS}
FROM sales_daily
WINDOW so_far AS (PARTITION BY {OWNER_KEYS}, order_type, year(date), month(date) ORDER BY date)"""

SALES_PERIOD_SUMMARY = f"""{WITH_MARTS}
SELECT period, {OWNER_KEYS}, count(DISTINCT date) AS trading_days, {SALES_SUMS}
FROM (
    SELECT 'day' AS period, * FROM sales_daily WHERE date = DATE '2023-12-23'
    UNION ALL SELECT 'month_to_date', * FROM sales_daily WHERE date BETWEEN DATE '2023-12-01' AND DATE '2023-12-23'
    UNION ALL SELECT 'year', * FROM sales_daily WHERE year(date) = 2023)
GROUP BY ALL"""

OUTLET_DAILY_OVERVIEW = f"""{WITH_MARTS}
SELECT s.*,
       (SELECT coalesce(sum(tax_value), 0) FROM tax_daily o WHERE {_OUTLET_DAY_JOIN_CONDITION})::DECIMAL(28,2) AS tax_value,
       (SELECT count(*) FROM compliment_fact o WHERE {_OUTLET_DAY_JOIN_CONDITION}) AS compliments,
       (SELECT coalesce(sum(value), 0) FROM compliment_fact o WHERE {_OUTLET_DAY_JOIN_CONDITION})::DECIMAL(28,2)
           AS compliment_value
FROM (
    SELECT {OWNER_KEYS}, date AS sale_date, sum(sales_value)::DECIMAL(28,2) AS sales_value,
           sum(gross_value)::DECIMAL(28,2) AS gross_value, sum(refund)::DECIMAL(28,2) AS refund,
           sum("transaction")::BIGINT AS transaction_count
    FROM sales_daily GROUP BY ALL) s"""

COMPLIMENTS_BY_AUTHORISER = f"""{WITH_MARTS}
SELECT *, compliment_value::DOUBLE / nullif(sum(compliment_value) OVER outlet_month, 0)::DOUBLE AS value_share
FROM (
    SELECT m_cabang_id_cabang, date_trunc('month', date)::DATE AS month_start, auth_id, count(*) AS compliments,
           count(DISTINCT cashier_id) AS cashiers, coalesce(sum(product_qty), 0)::BIGINT AS product_qty,
           coalesce(sum(value), 0)::DECIMAL(28,2) AS compliment_value
    FROM compliment_fact GROUP BY ALL)
WINDOW outlet_month AS (PARTITION BY m_cabang_id_cabang, month_start)"""

PAYMENT_METHOD_DAILY = f"""
SELECT {OWNER_KEYS}, transaction_tgl::DATE AS sale_date, payment_method, count(*) AS payment_count,
       count(DISTINCT id_transaction) AS sale_count,
       coalesce(sum(transaction_has_payment_method_value), 0)::DECIMAL(28,2) AS tendered,
       coalesce(sum(transaction_has_payment_method_mdr), 0)::DECIMAL(28,2) AS fees,
       coalesce(sum(transaction_kembalian) FILTER (payment_method = 1 AND place = 1), 0)::DECIMAL(28,2) AS change_given,
       (tendered - change_given - fees)::DECIMAL(28,2) AS net_value
FROM (
    SELECT *, payment_method_id_payment_method AS payment_method,
           row_number() OVER (PARTITION BY id_transaction, payment_method_id_payment_method) AS place
    FROM pos_transactions JOIN transaction_has_payment_method ON transaction_id_transaction = id_transaction
    WHERE {IS_UNREFUNDED_SALE})
GROUP BY 1, 2, 3, 4"""

ITEM_MARGIN_MONTHLY = f"""
SELECT m_item_id_item, date_trunc('month', transaction_tgl)::DATE AS month_start,
       count(DISTINCT id_transaction) AS sale_count, coalesce(sum(transaction_detail_jumlah), 0)::BIGINT AS product_qty,
       coalesce(sum(transaction_detail_total_price), 0)::DECIMAL(28,2) AS gross_sales,
       coalesce(sum(transaction_detail_price_modal::DECIMAL(28,2) * transaction_detail_jumlah), 0)::DECIMAL(28,2)
           AS hpp_product,
       coalesce(sum(addon_cost), 0)::DECIMAL(28,2) AS hpp_addon,
       (gross_sales - hpp_product - hpp_addon)::DECIMAL(28,2) AS margin
FROM pos_transactions
JOIN transaction_detail ON transactions_id_transaction = id_transaction
LEFT JOIN (
    SELECT transaction_detail_id_transaction_detail AS line_id,
           sum(transaction_addon_detail_harga_modal::DECIMAL(28,2) * transaction_addon_detail_quantity
               * transaction_addon_detail_quantity_bahan) AS addon_cost
    FROM transaction_addon_detail GROUP BY 1) ON line_id = id_transaction_detail
WHERE {IS_UNREFUNDED_SALE}
GROUP BY 1, 2"""

SPLIT_BILL_ROOTS = """
WITH RECURSIVE bills AS (SELECT * FROM pos_transactions WHERE transaction_pisah = 1),
links AS (
    SELECT b.id_transaction AS id, (
        SELECT min(p.id_transaction) FROM bills p
        WHERE p.m_cabang_id_cabang = b.m_cabang_id_cabang AND p.transaction_no_nota = b.transaction_no_nota_parent
          AND p.transaction_no_nota != '') AS parent
    FROM bills b),
descendants AS (
    SELECT id, id AS root_id, 0 AS depth FROM links WHERE parent IS NULL OR parent = id
    UNION ALL
    SELECT links.id, root_id, depth + 1 FROM descendants JOIN links ON parent = descendants.id AND links.id != parent)
SELECT id_transaction, root_id, depth, nullif(count(root_id) OVER same_root, 0) AS family_size,
       CASE WHEN root_id IS NOT NULL THEN coalesce(sum(transaction_total) OVER same_root, 0) END::DECIMAL(28,2)
           AS family_total
FROM bills LEFT JOIN descendants ON id = id_transaction
WINDOW same_root AS (PARTITION BY root_id)"""
