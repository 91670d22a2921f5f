"""The warehouse directory containing the tables that the jobs maintain."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from martforge.files import HadoopFileSystem
from martforge.marts.layers import Layer
from martforge.periods import Grain
from martforge.sinks.revised import MergeOnReadTable
from martforge.sinks.table import PartitionLayout, StoredTable


@dataclass(frozen=True)
class Warehouse:
    """A collection of tables stored under ``root``.

    Loads rewrite whole partitions, so keep partitions as small as possible without creating small files. ``grain``
    is the partition granularity for dated tables: daily for a large warehouse, monthly if a day is only megabytes.
    ``buckets`` is the bucket count for tables without a date. Both take effect when a table is first loaded.
    ``table_names`` overrides a job's default target table name.
    """

    spark: SparkSession
    root: str
    grain: Grain = Grain.DAY
    buckets: int = 64
    table_names: Mapping[str, str] = field(default_factory=dict)

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def mart(self, layer: Layer) -> StoredTable:
        grain = max(layer.grain, Grain(self.grain), key=list(Grain).index)
        name = self.table_names.get(layer.job, layer.table)
        return StoredTable(
            self.spark, self.path(name), PartitionLayout.by_period(layer.day, grain)
        )

    def read(self, layer: Layer) -> DataFrame:
        return self.mart(layer).read()

    def dated_table(self, name: str, time_column: str) -> StoredTable:
        """Return a table partitioned by a date or timestamp column at the warehouse's grain."""
        return StoredTable(
            self.spark,
            self.path(name),
            PartitionLayout.by_period(f"to_date({time_column})", self.grain),
        )

    def keyed_table(self, name: str, key: Sequence[str]) -> StoredTable:
        """Return a table hash-partitioned by ``key``."""
        return StoredTable(
            self.spark, self.path(name), PartitionLayout.by_bucket(key, self.buckets)
        )

    def revised_table(
        self,
        name: str,
        key: Sequence[str],
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ) -> MergeOnReadTable:
        """Return a merge-on-read table hash-partitioned by ``key``, suited to small incremental updates."""
        return MergeOnReadTable(self.spark, self.path(name), key, self.buckets, combine)

    def plain_table(self, name: str) -> StoredTable:
        """Return an unpartitioned table, for data that is only appended or fully overwritten."""
        return StoredTable(self.spark, self.path(name))

    def stored_tables(self) -> list[StoredTable]:
        """List all tables that have been loaded."""
        candidates = map(
            self.plain_table, HadoopFileSystem(self.spark, self.root).names(self.root)
        )
        return [table for table in candidates if table.is_loaded()]
