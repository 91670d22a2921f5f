"""DuckDB SQL equivalents of the queries in ``streams``. Most match a batch query once all input is processed."""

from martforge.queries import loads_sql, marts_sql
from martforge.queries.documents_sql import SCAN_DOCUMENTS

STREAM_UPSERT = loads_sql.LOAD_UPSERT
STREAM_REPLICA_REPAIR = loads_sql.replica_after_upsert("true")
STREAM_SALES_FACT = marts_sql.SALES_FACT
STREAM_SALES_HOURLY = marts_sql.SALES_HOURLY
STREAM_TAX_DAILY = marts_sql.TAX_DAILY
STREAM_SALES_REFRESH = marts_sql.CORRECTED_SALES_DAILY
STREAM_COMPLIMENTS = marts_sql.COMPLIMENT_FACT

STREAM_SALES_CLOSED_DAYS = f"""{marts_sql.WITH_MARTS}
SELECT CASE WHEN updatedate >= date + INTERVAL 2 DAY THEN 'late'
            WHEN latest_arrival >= date + INTERVAL 2 DAY THEN 'closed' ELSE 'open' END AS state,
       {marts_sql.OWNER_KEYS}, order_type, date, {marts_sql.SALES_FACT_AGGREGATES}
FROM sales_fact
JOIN (SELECT id_transaction, updatedate, max(updatedate) OVER () AS latest_arrival FROM headers) USING (id_transaction)
GROUP BY ALL"""

STREAM_DOCUMENTS_LATEST = f"""
SELECT _id, line_no, name, has_active_status, qty, tags, created_at, updated_at, count(*) OVER same_id AS versions
FROM ({SCAN_DOCUMENTS})
WINDOW same_id AS (PARTITION BY _id)
QUALIFY line_no = max(line_no) OVER same_id"""
