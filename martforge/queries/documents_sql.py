"""DuckDB reference queries for the ``documents`` module."""

from martforge.queries.loads_sql import nullify_markers
from martforge.queries.marts_sql import json_object_or_null

_JSON_NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"
_JSON_OBJECTS_SQL = f"(SELECT line_no, ({json_object_or_null('doc')})::JSON AS d FROM product_documents)"


def _extract_if_type(json_expr: str, json_types: str) -> str:
    return f"CASE WHEN json_type({json_expr}) IN {json_types} THEN ({json_expr}) ->> '$' END"


def _extract_string(json_expr: str) -> str:
    return _extract_if_type(json_expr, "('VARCHAR')")


def _extract_timestamp(json_expr: str) -> str:
    pattern = r'^\{"\$date":"(\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d)Z"\}$'
    return (
        f"try_cast(regexp_extract(({json_expr})::VARCHAR, '{pattern}', 1) AS TIMESTAMP)"
    )


def _format_with_offset(timestamp_expr: str) -> str:
    return f"strftime({timestamp_expr}, '%Y-%m-%dT%H:%M:%S +0700')"


def _changed_between(start_date: str, end_date: str) -> str:
    between_clause = f"BETWEEN TIMESTAMP '{start_date}' AND TIMESTAMP '{end_date}'"
    return (
        f"coalesce(created_at {between_clause} OR updated_at {between_clause}, false)"
    )


_ID = _extract_string("d -> '/_id/$oid'")
_NAME = _extract_string("d -> 'name'")
_ACTIVE = _extract_if_type("d -> 'has_active_status'", "('BOOLEAN')")
_QUANTITY = _extract_if_type("d -> 'qty'", _JSON_NUMBER_TYPES)
_CREATED = _extract_timestamp("d -> 'created_at'")
_UPDATED = _extract_timestamp("d -> 'updated_at'")
_ITEM_SKU = _extract_string("e -> 'sku'")
_ITEM_TIME = _extract_timestamp("e -> 'at'")
_ITEM_QUANTITY = _extract_if_type("e -> 'qty'", "('BIGINT', 'UBIGINT')")

SCAN_DOCUMENTS = f"""
SELECT line_no, {_ID} AS _id, {_NAME} AS name, {_ACTIVE}::BOOLEAN AS has_active_status, {_QUANTITY}::DOUBLE AS qty,
       {_CREATED} AS created_at, {_UPDATED} AS updated_at,
       CASE WHEN json_type(d -> 'tags') = 'ARRAY' THEN d ->> '$.tags[*]' END AS tags,
       CASE WHEN json_type(d -> 'items') = 'ARRAY' THEN [
           CASE WHEN json_type(e) = 'OBJECT'
                THEN {{'sku': {_ITEM_SKU}, 'qty': try_cast({_ITEM_QUANTITY} AS INT), 'at': {_ITEM_TIME}}} END
           FOR e IN json_extract(d, '$.items[*]')] END AS items,
       CASE WHEN json_type(d -> 'attrs') = 'OBJECT' THEN [
           {{'key': pair[1], 'value': pair[2]}}
           FOR pair IN list_zip(json_keys(d, '$.attrs'), json_extract_string(d, '$.attrs.*'))] END AS attrs
FROM {_JSON_OBJECTS_SQL}
WHERE _id IS NOT NULL"""

DOCUMENTS_CHANGED = f"""
SELECT DISTINCT run_date, line_no, _id,
       coalesce(created_at BETWEEN run_date AND run_date + INTERVAL 1 DAY, false) AS by_created,
       coalesce(updated_at BETWEEN run_date AND run_date + INTERVAL 1 DAY, false) AS by_updated
FROM (
    SELECT *, unnest([created_at::DATE, created_at::DATE - 1, updated_at::DATE, updated_at::DATE - 1]) AS run_date
    FROM ({SCAN_DOCUMENTS}))
WHERE by_created OR by_updated"""

DOCUMENTS_PROJECT = f"""
WITH documents AS ({SCAN_DOCUMENTS})
SELECT 'include' AS projection, line_no, _id, name, NULL::DOUBLE AS qty, NULL::VARCHAR[] AS tags,
       [if(e IS NULL, NULL, {{'sku': e.sku, 'qty': NULL::INT, 'at': NULL::TIMESTAMP}}) FOR e IN items] AS items
FROM documents
UNION ALL
SELECT 'exclude', line_no, NULL, name, qty, NULL,
       [if(e IS NULL, NULL, {{'sku': e.sku, 'qty': NULL::INT, 'at': e['at']}}) FOR e IN items]
FROM documents"""

DOCUMENTS_OBJECT_KEYS = f"""
SELECT line_no, _id, CASE WHEN attrs IS NOT NULL THEN to_json([pair.key FOR pair IN attrs])::VARCHAR END AS attr_keys,
       len(attrs)::INT AS key_count
FROM ({SCAN_DOCUMENTS})"""

DOCUMENTS_FIELD_PROFILE = f"""
SELECT field_name,
       CASE WHEN kind IN {_JSON_NUMBER_TYPES} THEN 'number' WHEN kind = 'VARCHAR' THEN 'string' ELSE lower(kind) END AS kind,
       count(*) AS line_count, min(line_no) AS first_line_no, max(line_no) AS last_line_no
FROM (
    SELECT line_no, field_name, arg_max(kind, place) AS kind
    FROM (
        SELECT line_no, unnest(json_keys(d)) AS field_name, unnest(json_type(d, '$.*')) AS kind,
               generate_subscripts(json_keys(d), 1) AS place
        FROM {_JSON_OBJECTS_SQL})
    GROUP BY ALL)
GROUP BY 1, 2"""

DOCUMENTS_ITEMS_TABLE = f"""
SELECT _id AS document_id, place::INT AS position, {nullify_markers("item.sku")} AS sku, item.qty AS qty, item['at'] AS item_at
FROM (
    SELECT _id, unnest(items) AS item, generate_subscripts(items, 1) AS place
    FROM (SELECT * FROM ({SCAN_DOCUMENTS}) QUALIFY line_no = max(line_no) OVER (PARTITION BY _id)))"""

DOCUMENTS_UPSERT = f"""
SELECT _id AS id, {nullify_markers("name")} AS product_name, has_active_status AS is_active, qty,
       {_format_with_offset("created_at")} AS created_at, {_format_with_offset("updated_at")} AS updated_at,
       CASE WHEN tags IS NOT NULL THEN to_json([{nullify_markers("tag")} FOR tag IN tags])::VARCHAR END AS tags,
       CASE WHEN items IS NOT NULL THEN to_json([
           if(e IS NULL, NULL, {{'sku': {nullify_markers("e.sku")}, 'qty': e.qty::VARCHAR, 'at': {_format_with_offset("e['at']")}}})
           FOR e IN items])::VARCHAR END AS items,
       CASE WHEN attrs IS NOT NULL
            THEN to_json(map_from_entries([(pair.key, {nullify_markers("pair.value")}) FOR pair IN attrs]))::VARCHAR
       END AS attrs
FROM (
    SELECT * FROM ({SCAN_DOCUMENTS}) WHERE {_changed_between("2023-09-01", "2024-04-01")}
    QUALIFY row_number() OVER (
        PARTITION BY _id ORDER BY {_changed_between("2023-12-01", "2024-04-01")} DESC, line_no DESC) = 1)"""

DOCUMENTS_BULK_LOAD = f"""
SELECT _id AS id, {nullify_markers("name")} AS product_name, has_active_status AS is_active, qty,
       {nullify_markers("list_aggregate(tags, 'string_agg', ', ')")} AS tags,
       CASE WHEN created_at > TIMESTAMP '1970-01-01' THEN created_at END AS created_at,
       CASE WHEN updated_at > TIMESTAMP '1970-01-01' THEN updated_at END AS updated_at
FROM (
    SELECT * FROM ({SCAN_DOCUMENTS}) WHERE {_changed_between("2023-09-01", "2024-04-01")}
    QUALIFY line_no = min(line_no) OVER (PARTITION BY _id))"""
