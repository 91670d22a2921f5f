"""Intermediate tables on shared storage, which truncate lineage and survive executor loss."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from martforge.session import temporary_settings
from martforge.workspace import Stage, materialize, staging


def store(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``rows`` to storage and read them back. Upstream shuffle files are cleaned up immediately."""
    with temporary_settings(
        rows.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(rows, path)


def scratch_tables(spark: SparkSession) -> AbstractContextManager[Stage]:
    """Return a context manager that yields a ``store`` function whose tables are deleted on exit."""
    return staging(spark, store)
