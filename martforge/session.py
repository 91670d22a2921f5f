"""Spark session helpers."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Result = TypeVar("Result")

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Tables are partitioned by day. A small partition still costs a file write and does not justify its own listing task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "16",
    # Micro-batches and backfill steps repeat the same plans, which overflow the default codegen cache of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "martforge",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings, which affect performance but not results."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply session settings within a block. On exit, revert them and any config changes made inside the block."""
    original_conf = spark.conf.getAll
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        current_conf = spark.conf.getAll
        for name in current_conf.keys() - original_conf.keys():
            spark.conf.unset(name)
        for name, value in original_conf.items():
            if current_conf.get(name) != value:
                spark.conf.set(name, value)


def scale_shuffle_partitions(
    spark: SparkSession, factor: int
) -> AbstractContextManager[None]:
    """Temporarily multiply the shuffle partition count by ``factor`` to keep task size constant as input grows.

    AQE would coalesce down to one partition per core, so that minimum is scaled too. Tiny partitions are still coalesced.
    """
    defaults = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": spark.conf.get(
            "spark.sql.shuffle.partitions"
        ),
        "spark.sql.adaptive.coalescePartitions.minPartitionNum": spark.sparkContext.defaultParallelism,
    }
    scaled_conf = {
        name: str(factor * int(spark.conf.get(name, None) or default))
        for name, default in defaults.items()
    }
    return temporary_settings(spark, scaled_conf)


def run_concurrently(
    spark: SparkSession, tasks: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark jobs concurrently to make use of idle cores.

    All tasks run to completion before the first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=max(len(tasks), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    return [future.result() for future in futures]


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame of metadata rows, such as history entries, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
