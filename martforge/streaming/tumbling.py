"""Streaming sales aggregation over tumbling windows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, window
from pyspark.sql.streaming import StreamingQuery

from martforge.marts import sales
from martforge.marts.layers import OWNER_KEYS, aggregate_to_grain
from martforge.operators.windows import collect_distinct_dates
from martforge.sinks.table import StoredTable
from martforge.streaming.runner import LAST_BATCH, StreamRun


def stream_tumbling_sales(
    facts: DataFrame, target: StoredTable, run: StreamRun, length: str = "1 hour"
) -> StreamingQuery:
    """Aggregate the eight sales measures over tumbling windows in local time. ``facts`` must have no duplicates.

    This is a lightweight alternative to ``stream_headers`` that stores no facts. The measures are additive, so each
    batch's totals are merged into the stored windows regardless of age. There is no watermark to drop late sales or
    to be advanced by an incorrect timestamp. ``target`` must be partitioned by the period of ``window_start``.
    """

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        grouped = sales.FACT.plain(batch_df).groupBy(
            *OWNER_KEYS, "order_type", window("datetime", length)
        )
        window_start = col("window.start").alias("window_start")
        return grouped.agg(*sales.measure_aggregates()).select(
            *OWNER_KEYS, "order_type", window_start, *sales.MEASURES
        )

    def load_batch(totals_df: DataFrame, batch_id: str) -> None:
        base_version = target.version()
        if base_version.notes.get(LAST_BATCH) == batch_id:
            return
        affected_partitions = (
            base_version.partitions
            & base_version.layout.partitions_of(
                collect_distinct_dates(totals_df, base_version.layout.day)
            )
        )
        if affected_partitions:
            totals_df = aggregate_to_grain(
                totals_df.unionByName(target.read(affected_partitions, base_version)),
                ["order_type", "window_start"],
                sales.MEASURES,
            )
        target.write(
            totals_df, affected_partitions, base_version, {LAST_BATCH: batch_id}
        )

    return run.start(facts, load_batch, aggregate_batch)
