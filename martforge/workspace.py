"""Scratch space on shared storage for intermediate results that must survive executor loss."""

import itertools
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from martforge.files import HadoopFileSystem, TempDirectory

Stage = Callable[[DataFrame], DataFrame]


def get_shared_root(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may do without one."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="martforge-"))
    return spark.sparkContext.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> TempDirectory:
    """Create a temporary directory on shared storage. When used as a context manager, it is deleted on exit."""
    root = get_shared_root(spark)
    return TempDirectory(HadoopFileSystem(spark, root), root, f"martforge-{label}")


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, truncating the lineage and making reads repeatable."""
    path = path or create_scratch_folder(rows.sparkSession, "result").path
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of a ``with`` block, so that repeated reads return the same data."""
    with create_scratch_folder(rows.sparkSession, "staged") as temp_dir:
        yield materialize(rows, temp_dir.path)


@contextmanager
def staging(
    spark: SparkSession, write: Callable[[DataFrame, str], DataFrame] = materialize
) -> Iterator[Stage]:
    """Yield a function that materializes DataFrames, as ``staged`` does. All staged data is deleted on exit."""
    counter = itertools.count()
    with create_scratch_folder(spark, "staged") as temp_dir:
        yield lambda rows: write(rows, f"{temp_dir.path}/{next(counter)}")
