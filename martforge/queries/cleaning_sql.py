"""DuckDB reference queries for the ``cleaning`` module."""

from martforge.queries.loads_sql import (
    NULL_MARKERS,
    replace_control_chars,
    nullify_markers,
)

_TEXT_COLUMNS = (
    "transaction_no_nota",
    "transaction_refund_reason",
    "transaction_catatan",
)
_TEXT_RULES = {
    "flatten": replace_control_chars("{}"),
    "stage": "replace(replace({}, chr(0), ' '), chr(13), '')",
    "upsert": "replace({}, chr(0), '')",
}


def _nullify_epoch(column: str) -> str:
    return f"CASE WHEN {column} > TIMESTAMP '1970-01-01' THEN {column} END"


def _try_cast_integer(column: str, sql_type: str) -> str:
    return rf"""CASE WHEN regexp_full_match(trim({column}, ' '), '[+-]?[0-9]+(\.0+)?')
                     THEN try_cast(split_part({column}, '.', 1) AS {sql_type}) END"""


CLEAN_TEXT = " UNION ALL ".join(
    f"SELECT id_transaction, '{mode}' AS mode, {', '.join(f'{rule.format(name)} AS {name}' for name in _TEXT_COLUMNS)}"
    " FROM pos_transactions"
    for mode, rule in _TEXT_RULES.items()
)

CLEAN_MISSING_VALUES = f"""
SELECT id, coalesce({nullify_markers("name")}, 'unnamed') AS name, {nullify_markers("description")} AS description,
       {nullify_markers("barcode")} AS barcode, coalesce(extra_price, 0) AS extra_price,
       coalesce(nullif(stock, 'NaN'), 0) AS stock, nullif(weight, 'NaN') AS weight,
       coalesce({_nullify_epoch("valid_from")}, {_nullify_epoch("created_at")}::DATE) AS valid_from,
       {_nullify_epoch("created_at")} AS created_at,
       coalesce({_nullify_epoch("updated_at")}, {_nullify_epoch("created_at")}) AS updated_at
FROM m_item_attribute"""

CLEAN_INT_CASTS = f"""
SELECT id, new_barcode AS barcode, new_order AS sort_order, new_stock AS stock,
       coalesce(is_active, 0) != 0 AS is_active,
       concat_ws(',',
           CASE WHEN a.barcode NOT IN {NULL_MARKERS} AND new_barcode IS NULL THEN 'barcode' END,
           CASE WHEN a.sort_order NOT IN {NULL_MARKERS} AND new_order IS NULL THEN 'sort_order' END,
           CASE WHEN NOT isnan(a.stock) AND new_stock IS NULL THEN 'stock' END) AS rejected
FROM (
    SELECT *, {_try_cast_integer("barcode", "BIGINT")} AS new_barcode, {_try_cast_integer("sort_order", "SMALLINT")} AS new_order,
           CASE WHEN stock = floor(stock) THEN try_cast(stock AS INT) END AS new_stock
    FROM m_item_attribute) a"""

CLEAN_NARROW_FLOATS = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) FILTER ({name} IS NULL OR isnan({name})) AS missing_values,
               count(try_cast({name} AS BIGINT)) FILTER ({name} = floor({name})) AS whole_values,
               count(*) - missing_values - whole_values AS other_values,
               if(missing_values > 0 AND other_values = 0, 'bigint', 'double') AS result_type
        FROM m_item_attribute"""
    for name in ("stock", "weight", "pack_size")
)

CLEAN_STRINGIFY = """
SELECT id, name, weight, created_at, extra_price::VARCHAR AS extra_price, valid_from::VARCHAR AS valid_from,
       base64(flags) AS flags, base64(icon) AS icon
FROM m_item_attribute"""
