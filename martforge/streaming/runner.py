"""Run streaming queries that load micro-batches into stored tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from martforge.workspace import create_scratch_folder

LAST_BATCH = "last_batch"
"""Table metadata key for the last committed batch ID, used to skip replayed batches."""


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint and trigger settings for a stream. Restarting with the same ``checkpoint`` resumes the query.

    With an ``interval`` such as '1 minute', the query runs until stopped. Otherwise, it processes the available
    data and terminates. All state is kept in stored tables, so no query uses Spark's state store.
    """

    checkpoint: str
    interval: str | None = None

    def start(
        self,
        stream: DataFrame,
        load: Callable[[DataFrame, str], object],
        preprocess: Callable[[DataFrame], DataFrame] | None = None,
    ) -> StreamingQuery:
        """Call ``load(df, batch_id)`` for each micro-batch, applying ``preprocess`` first if provided.

        Each batch is materialized to shared storage, so ``load`` can read it repeatedly with column pruning. After
        a restart, the last batch may be replayed with the same ID, so ``load`` must be idempotent.
        """
        spark = stream.sparkSession

        def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            df = preprocess(batch_df) if preprocess else batch_df
            with create_scratch_folder(spark, "batch") as temp_dir:
                df.write.parquet(temp_dir.path)
                load(
                    spark.read.schema(df.schema).parquet(temp_dir.path),
                    f"{query_id}/{epoch_id}",
                )

        writer = stream.writeStream.option("checkpointLocation", self.checkpoint)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return writer.foreachBatch(process_batch).trigger(**trigger).start()
