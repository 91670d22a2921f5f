"""DuckDB SQL equivalents of the queries in ``loads``."""

from martforge.sources.schemas import SCHEMAS

NULL_MARKERS = "('', 'None', 'nan', 'NaT')"

_CORRECTED_COLUMNS = SCHEMAS["transaction_updates"].names[2:]
_ATTRIBUTE_COLUMNS = SCHEMAS["m_item_attribute"].names[1:]
_NUL_STRIPPED_COLUMNS = ", ".join(
    f"replace({name}, chr(0), '') AS {name}"
    for name in ("name", "description", "barcode", "sort_order")
)


def nullify_markers(text: str) -> str:
    return f"CASE WHEN {text} NOT IN {NULL_MARKERS} THEN {text} END"


def replace_control_chars(text: str) -> str:
    return rf"replace(regexp_replace({text}, '[\r\n\t]+', ' ', 'g'), chr(0), ' ')"


def _deduplicate_corrections(sort_direction: str) -> str:
    return f"""(
        SELECT * EXCLUDE (update_id) FROM transaction_updates
        QUALIFY row_number() OVER (PARTITION BY id_transaction ORDER BY update_id {sort_direction}) = 1)"""


LOAD_APPEND = "SELECT * FROM pos_transactions UNION ALL BY NAME SELECT * EXCLUDE (update_id) FROM transaction_updates"

LOAD_UPSERT = f"""
SELECT * FROM pos_transactions ANTI JOIN transaction_updates USING (id_transaction)
UNION ALL BY NAME
SELECT u.*, h.* EXCLUDE (id_transaction, {", ".join(_CORRECTED_COLUMNS)})
FROM {_deduplicate_corrections("DESC")} u LEFT JOIN pos_transactions h ON h.id_transaction = u.id_transaction"""

LOAD_IGNORE = f"""
SELECT * FROM pos_transactions
UNION ALL BY NAME
SELECT * FROM {_deduplicate_corrections("ASC")} u ANTI JOIN pos_transactions USING (id_transaction)"""

LOAD_REPLACE = f"""
SELECT * FROM pos_transactions ANTI JOIN transaction_updates USING (id_transaction)
UNION ALL BY NAME
SELECT * FROM {_deduplicate_corrections("DESC")}"""

LOAD_UPSERT_COMPOSITE = """
SELECT id_transaction, m_cabang_id_cabang, transaction_no_nota, m_user_id_user, transaction_tgl, status,
       transaction_total, updatedate
FROM pos_transactions
QUALIFY m_cabang_id_cabang IS NULL OR transaction_no_nota IS NULL OR row_number() OVER (
    PARTITION BY m_cabang_id_cabang, transaction_no_nota
    ORDER BY coalesce(updatedate < TIMESTAMP '2023-12-01', false), id_transaction DESC) = 1"""

PROJECT_TO_TARGET = """
SELECT id_transaction AS transaction_id, transaction_tgl::DATE AS sale_date, m_cabang_id_cabang AS outlet_id,
       NULL::INT AS transaction_type, status, transaction_total::DECIMAL(22,4) AS total,
       NULL::VARCHAR AS transaction_catatan, update_id
FROM transaction_updates"""

TABLE_TRANSFER_IGNORE = f"""
SELECT id_transaction, m_user_id_user, m_cabang_id_cabang, transaction_tgl,
       {nullify_markers(replace_control_chars("status"))} AS status, transaction_total,
       coalesce(transaction_refund, 0) != 0 AS transaction_refund,
       {nullify_markers(replace_control_chars("transaction_no_nota"))} AS transaction_no_nota,
       {nullify_markers(replace_control_chars("transaction_catatan"))} AS transaction_catatan
FROM ({LOAD_IGNORE})"""

TABLE_TRANSFER_REPLACE = f"""
SELECT id, m_item_id_item, coalesce({nullify_markers("name")}, 'unnamed') AS name, {nullify_markers("description")} AS description,
       coalesce(extra_price, 0) AS extra_price, NULL::DOUBLE AS stock, created_at,
       coalesce(updated_at, created_at) AS updated_at, NULL::TIMESTAMP AS synced_at
FROM m_item_attribute
UNION ALL
SELECT id, m_item_id_item, name, description, extra_price, stock, created_at, updated_at, synced_at
FROM m_item_attribute_replica ANTI JOIN m_item_attribute USING (id)"""


def replica_after_upsert(condition: str) -> str:
    return f"""
    WITH batch AS (SELECT * REPLACE ({_NUL_STRIPPED_COLUMNS}) FROM m_item_attribute WHERE {condition})
    SELECT batch.*, synced_at FROM batch LEFT JOIN m_item_attribute_replica r ON r.id = batch.id
    UNION ALL
    SELECT * FROM m_item_attribute_replica ANTI JOIN batch USING (id)"""


REPLICA_REPAIR = replica_after_upsert("created_at >= TIMESTAMP '2022-01-27'")
REPLICA_REPAIR_CHANGED = replica_after_upsert(
    "greatest(created_at, updated_at) >= TIMESTAMP '2022-01-27'"
)

_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN s.{name} IS DISTINCT FROM r.{name} THEN '{name}' END"
    for name in _ATTRIBUTE_COLUMNS
)

REPLICA_DRIFT = f"""
SELECT coalesce(s.id, r.id) AS id,
       CASE WHEN r.id IS NULL THEN 'missing' WHEN s.id IS NULL THEN 'extra' ELSE 'stale' END AS problem,
       CASE WHEN s.id = r.id THEN concat_ws(',', {_CHANGED_COLUMNS}) END AS changed_columns
FROM (SELECT * REPLACE ({_NUL_STRIPPED_COLUMNS}) FROM m_item_attribute) s
FULL JOIN (SELECT * REPLACE ({_NUL_STRIPPED_COLUMNS}) FROM m_item_attribute_replica) r ON s.id = r.id
WHERE changed_columns IS DISTINCT FROM ''"""

REPLICA_SYNC = f"""
WITH drift AS ({REPLICA_DRIFT})
SELECT * FROM m_item_attribute_replica ANTI JOIN drift USING (id)
UNION ALL
SELECT * REPLACE ({_NUL_STRIPPED_COLUMNS}), TIMESTAMP '2024-03-11' FROM m_item_attribute SEMI JOIN drift USING (id)"""

_CLEANED_TEXT_COLUMNS = ", ".join(
    f"{nullify_markers(replace_control_chars(field.name))} AS {field.name}"
    for field in SCHEMAS["pos_transactions"]
    if field.dataType.simpleString() == "string"
    and field.name != "transaction_type_detail"
)

TABLE_TRANSFER_EXPORT = f"""
SELECT 'transactions_' || transaction_tgl::DATE || '.csv' AS destination,
       * EXCLUDE (transaction_type_detail)
       REPLACE ({_CLEANED_TEXT_COLUMNS}, coalesce(transaction_refund, 0) != 0 AS transaction_refund)
FROM pos_transactions WHERE transaction_tgl IS NOT NULL"""

TRANSACTION_HISTORY = f"""
SELECT id_transaction, (row_number() OVER versions)::INT AS version_no, update_id,
       {", ".join(name for name in _CORRECTED_COLUMNS if name != "updatedate")},
       updatedate AS valid_from, lead(updatedate) OVER versions AS valid_to,
       version_no = count(*) OVER (PARTITION BY id_transaction) AS is_current
FROM (SELECT * FROM pos_transactions UNION ALL BY NAME SELECT DISTINCT * FROM transaction_updates)
WINDOW versions AS (PARTITION BY id_transaction ORDER BY update_id NULLS FIRST)"""


def _build_replica_task_sql(
    task_name: str,
    source_table: str,
    initial_relation: str,
    key: str,
    order: str,
    time: str,
    text: str,
    kept: str,
) -> str:
    return f"""
    SELECT '{task_name}' AS task, row_key,
           CASE WHEN new.row_time IS NULL THEN 'untouched' WHEN old.is_there THEN 'matched' ELSE 'inserted' END outcome,
           coalesce(new.row_time, old.row_time) AS row_time,
           if(new.row_time IS NULL, old.row_text, new.row_text) AS row_text, kept_time
    FROM (SELECT {key} AS row_key, true is_there, {time} row_time, {text} row_text, {kept} kept_time FROM {initial_relation}) old
    FULL JOIN (
        SELECT replace({key}, chr(0), '') AS row_key, {time} AS row_time, replace({text}, chr(0), '') AS row_text
        FROM {source_table} WHERE {time} >= TIMESTAMP '2022-01-27'
        QUALIFY row_number() OVER (PARTITION BY replace({key}, chr(0), '') ORDER BY {order} DESC) = 1
    ) new USING (row_key)"""


REPLICA_TASKS_RUN = " UNION ALL ".join(
    [
        _build_replica_task_sql(
            "attributes",
            "m_item_attribute",
            "m_item_attribute_replica",
            key="id::VARCHAR",
            order="id",
            time="created_at",
            text="name",
            kept="synced_at",
        ),
        _build_replica_task_sql(
            "headers",
            "transaction_updates",
            "pos_transactions",
            key="id_transaction::VARCHAR",
            order="update_id",
            time="updatedate",
            text="transaction_catatan",
            kept="transaction_tgl_payment",
        ),
        _build_replica_task_sql(
            "loads",
            "load_history",
            "load_history WHERE false",
            key="job_name || '|' || data_date",
            order="attempt_id",
            time="actdate",
            text="run_state",
            kept="NULL::TIMESTAMP",
        ),
    ]
)
