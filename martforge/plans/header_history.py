"""SCD Type 2 history of transaction headers, so that a restated figure can be traced to its corrections."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import lead, lit, row_number

from martforge.functions.names import quoted_col
from martforge.operators.id_scope import IdScope
from martforge.operators.merge import anti_join
from martforge.plans.corrections import SEQUENCE_COLUMN
from martforge.plans.warehouse import Warehouse
from martforge.sinks.loads import replace_keys
from martforge.sinks.table import StoredTable
from martforge.sources.schemas import SCHEMAS, SOLD_AT, TRANSACTION_ID
from martforge.workspace import staged

_ARRIVAL_TIME_COLUMN = "updatedate"
_VALUE_COLUMNS = [
    name
    for name in SCHEMAS["transaction_updates"].names
    if name not in (SEQUENCE_COLUMN, TRANSACTION_ID, _ARRIVAL_TIME_COLUMN)
]


def _to_initial_versions(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        TRANSACTION_ID,
        "1 AS version_no",
        SEQUENCE_COLUMN,
        *_VALUE_COLUMNS,
        f"{_ARRIVAL_TIME_COLUMN} AS valid_from",
        "CAST(NULL AS TIMESTAMP_NTZ) AS valid_to",
        "true AS is_current",
    )


def get_or_create_history(warehouse: Warehouse, headers_df: DataFrame) -> StoredTable:
    """Return the header history table, seeding a new one with each header as version 1."""
    history = warehouse.dated_table("header_history", SOLD_AT)
    if not history.is_loaded():
        history.append(
            _to_initial_versions(
                headers_df.withColumn(SEQUENCE_COLUMN, lit(None).cast("bigint"))
            )
        )
    return history


def record_corrections(history: StoredTable, corrections_df: DataFrame) -> DataFrame:
    """Atomically add the corrections as new versions, and return the stored history.

    Versions are ordered by ``update_id``, so a late-arriving correction is inserted in sequence and later versions
    are renumbered. Each is valid from its arrival time to that of the next. Corrections that are already recorded
    are skipped, and only the days that contain a version of a corrected header are rewritten.
    """
    base_version = history.version()
    version_keys = [TRANSACTION_ID, SEQUENCE_COLUMN]
    existing_df = IdScope(corrections_df, TRANSACTION_ID).keep(
        history.read(version=base_version), TRANSACTION_ID
    )
    with staged(
        anti_join(
            _to_initial_versions(corrections_df).dropDuplicates(version_keys),
            existing_df,
            version_keys,
        )
    ) as new_df:
        ids_df = new_df.select(TRANSACTION_ID).distinct()
        version_window = Window.partitionBy(TRANSACTION_ID).orderBy(
            quoted_col(SEQUENCE_COLUMN).asc_nulls_first()
        )
        scd_columns = {
            "version_no": row_number().over(version_window),
            "valid_to": lead("valid_from").over(version_window),
            "is_current": lead(SEQUENCE_COLUMN).over(version_window).isNull(),
        }
        versions_df = existing_df.join(ids_df, TRANSACTION_ID, "left_semi").unionByName(
            new_df
        )
        replace_keys(
            history, ids_df, versions_df.withColumns(scd_columns), base_version
        )
    return history.read()
