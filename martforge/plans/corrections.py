"""Transaction header corrections that have not yet been applied in the source.

The warehouse stores the latest correction for each header. Jobs apply these to the source headers at read time,
so reprocessing an old day does not restore a voided sale, and the header table itself is never copied.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from martforge.operators.id_scope import IdScope
from martforge.operators.merge import upsert, anti_join
from martforge.plans.warehouse import Warehouse
from martforge.sinks.table import StoredTable
from martforge.sources.schemas import SOLD_AT, TRANSACTION_ID
from martforge.sources.tables import RangeFilters, Source
from martforge.workspace import Stage

SEQUENCE_COLUMN = "update_id"


def corrections_table(warehouse: Warehouse) -> StoredTable:
    return warehouse.dated_table("header_corrections", SOLD_AT)


def corrected_headers(
    source: Source, corrections_df: DataFrame, id_scope: IdScope | None = None
) -> DataFrame:
    """Return a full header row for each correction. Missing columns come from the source, or are null if unmatched.

    Pass ``id_scope`` to reuse an existing scope of the corrections' transaction IDs.
    """
    id_scope = id_scope or IdScope(corrections_df, TRANSACTION_ID)
    headers_df = source.table("pos_transactions", id_scope.spans(TRANSACTION_ID))
    corrected_columns = [
        name for name in corrections_df.columns if name != TRANSACTION_ID
    ]
    source_values_df = id_scope.keep(
        headers_df.drop(*corrected_columns), TRANSACTION_ID
    )
    return corrections_df.join(source_values_df, TRANSACTION_ID, "left").selectExpr(
        *headers_df.columns
    )


def all_current_headers(source: Source, warehouse: Warehouse) -> DataFrame:
    """Return all headers with stored corrections applied, including headers that exist only as corrections."""
    headers_df = source.table("pos_transactions")
    table = corrections_table(warehouse)
    return (
        upsert(headers_df, table.read().drop(SEQUENCE_COLUMN), TRANSACTION_ID)
        if table.is_loaded()
        else headers_df
    )


def current_headers(
    source: Source,
    warehouse: Warehouse,
    condition: Column,
    range_filters: Sequence[RangeFilters],
    stage: Stage,
) -> DataFrame:
    """Return the corrected headers that match a condition on time and merchant.

    ``range_filters`` must cover every row that matches ``condition``. The result is staged, so repeated reads
    do not rescan the source.
    """
    headers_df = stage(
        source.table("pos_transactions", *range_filters).where(condition)
    )
    table = corrections_table(warehouse)
    if not table.is_loaded():
        return headers_df
    superseded_df = IdScope(headers_df, TRANSACTION_ID).keep(
        table.read(), TRANSACTION_ID
    )
    corrected_df = corrected_headers(source, stage(table.read().where(condition)))
    return stage(
        anti_join(headers_df, superseded_df, TRANSACTION_ID).unionByName(corrected_df)
    )


def with_corrections(headers_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Apply stored corrections to the given headers."""
    table = corrections_table(warehouse)
    if not table.is_loaded():
        return headers_df
    corrections_df = IdScope(headers_df, TRANSACTION_ID).keep(
        table.read(), TRANSACTION_ID
    )
    return upsert(headers_df, corrections_df.drop(SEQUENCE_COLUMN), TRANSACTION_ID)
