"""DuckDB reference queries for the ``exports`` module."""

_MONEY_COLUMNS = (
    "transaction_total",
    "transaction_tax_nominal",
    "transaction_refund",
    "transaction_kembalian",
)
_INTEGER_COLUMNS = (
    "transaction_type",
    "transaction_pisah",
    "transaction_no_payment",
    "transaction_jumlah_pesanan",
)
_TIMESTAMP_COLUMNS = ("transaction_tgl", "transaction_tgl_payment", "updatedate")
_TEXT_COLUMNS = (
    "status",
    "transaction_purpose",
    "transaction_refund_reason",
    "transaction_no_nota",
    "transaction_no_nota_parent",
    "transaction_catatan",
)
_MONEY_AS_FLOATS = ", ".join(
    f"{name}::VARCHAR::DOUBLE AS {name}" for name in _MONEY_COLUMNS
)


def _format_timestamp(column: str) -> str:
    return f"replace(strftime({column}, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '') AS {column}"


EXPORT_JSON = f"""
SELECT id, m_item_id_item, name, description, barcode, sort_order, extra_price::VARCHAR::DOUBLE AS extra_price,
       if(isfinite(stock), stock, NULL) AS stock, if(isfinite(weight), weight, NULL) AS weight,
       if(isfinite(pack_size), pack_size, NULL) AS pack_size,
       is_active::BIGINT AS is_active, try_cast('0x0' || hex(flags) AS BIGINT) AS flags, base64(icon) AS icon,
       if(serve_from BETWEEN 0 AND 86399, (TIME '00:00:00' + to_seconds(serve_from))::VARCHAR, NULL) AS serve_from,
       valid_from::VARCHAR AS valid_from, {_format_timestamp("created_at")}, {_format_timestamp("updated_at")}
FROM m_item_attribute"""

EXPORT_CSV = f"""
SELECT * EXCLUDE (transaction_type_detail) REPLACE (
    {_MONEY_AS_FLOATS}, {", ".join(f"nullif({name}, chr(92) || 'N') AS {name}" for name in _TEXT_COLUMNS)})
FROM pos_transactions"""

EXPORT_PARQUET = f"""
SELECT * EXCLUDE (transaction_catatan) REPLACE (
    {_MONEY_AS_FLOATS},
    {", ".join(f"{name}::BIGINT AS {name}" for name in _INTEGER_COLUMNS)},
    {", ".join(f"date_trunc('second', {name}) AS {name}" for name in _TIMESTAMP_COLUMNS)})
FROM pos_transactions"""

EXPORT_DATED = """
SELECT 'transactions_' || transaction_tgl::DATE || '.csv' AS destination, transaction_tgl::DATE AS run_date,
       count(*) AS row_count, coalesce(sum(transaction_total), 0)::DECIMAL(28,2) AS total_value
FROM pos_transactions WHERE transaction_tgl IS NOT NULL GROUP BY ALL"""
