"""Streaming upserts into keyed tables. All state is kept in the target table."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from martforge.functions.names import quoted_col
from martforge.operators.cleaning import TextRule, clean_text
from martforge.operators.joins import key_columns
from martforge.operators.merge import LoadMode, deduplicate_by_key
from martforge.operators.projection import DOCUMENT_ID
from martforge.plans.documents import read_valid_documents
from martforge.sinks.loads import Key, load_staged, upsert_newer
from martforge.sinks.revised import MergeOnReadTable
from martforge.sinks.table import StoredTable
from martforge.sources.documents import LINE_NO, parse_dump
from martforge.sources.schemas import PRODUCT_DOCUMENT
from martforge.streaming.runner import LAST_BATCH, StreamRun


def stream_corrections(
    corrections: DataFrame,
    target: StoredTable,
    key: Key,
    sequence_col: str,
    run: StreamRun,
) -> StreamingQuery:
    """Upsert corrections, keeping the row with the highest ``sequence_col`` per key regardless of arrival order.

    The sequence column is added to the target to track the latest correction applied to each row.
    """
    key_cols = key_columns(key)
    if target.is_loaded():
        target.add_column(corrections.schema[sequence_col])

    def load_batch(batch_df: DataFrame, _: str) -> None:
        upsert_newer(target, batch_df, key_cols, sequence_col)
        target.compact()

    return run.start(corrections, load_batch)


def stream_replica(
    source_df: DataFrame, replica: StoredTable, key: Key, order_by: Key, run: StreamRun
) -> StreamingQuery:
    """Upsert incoming source rows into ``replica``, using ``order_by`` to deduplicate keys within each batch."""
    key_cols = key_columns(key)

    def load_batch(batch_df: DataFrame, _: str) -> None:
        load_staged(replica, batch_df, LoadMode.UPSERT, key_cols)
        replica.compact()

    return run.start(
        clean_text(source_df, TextRule.UPSERT),
        load_batch,
        partial(deduplicate_by_key, key=key_cols, order_by=order_by),
    )


def get_latest_versions(documents: DataFrame) -> DataFrame:
    """Return the row with the highest line number for each document, with ``versions`` summed over all its rows."""
    latest_row = max_by(
        struct(*map(quoted_col, documents.drop(DOCUMENT_ID, "versions").columns)),
        LINE_NO,
    )
    merged_df = documents.groupBy(DOCUMENT_ID).agg(
        latest_row.alias("latest"), F.sum("versions").alias("versions")
    )
    return merged_df.select(DOCUMENT_ID, "latest.*", "versions")


def stream_latest_documents(
    lines: DataFrame,
    target: MergeOnReadTable,
    quarantine: StoredTable,
    run: StreamRun,
    schema: StructType = PRODUCT_DOCUMENT,
) -> StreamingQuery:
    """Maintain the latest version of each document by line number, with its line count in ``versions``.

    ``target`` must merge rows with ``get_latest_versions``, so batches are appended without reading existing data.
    The batch ID is committed together with the data to avoid double counting on replay.
    """

    def load_batch(batch_df: DataFrame, batch_id: str) -> None:
        if target.notes.get(LAST_BATCH) == batch_id:
            return
        with read_valid_documents(
            parse_dump(batch_df, schema), quarantine
        ) as documents:
            target.add(documents.withColumn("versions", lit(1)), {LAST_BATCH: batch_id})
        quarantine.compact()

    return run.start(lines, load_batch)
