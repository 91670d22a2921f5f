"""Partitioned Parquet tables with atomic loads.

Overwriting Parquet in place exposes partial writes to readers, loses data if the job fails, and cannot truncate a
partition. Instead, each load writes a new directory and then commits a small manifest that lists the directories
in each partition::

    <table>/load-<id>/_partition=2023-10-02/*.parquet
    <table>/_versions/0000000007.json

A failed load commits nothing. Committed files are never modified or deleted, so a DataFrame keeps
reading the snapshot it was created from.
"""

import json
import threading
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructField, StructType

from martforge.files import HadoopFileSystem, TempDirectory
from martforge.functions.names import quote_identifier
from martforge.operators.merge import require_known_columns
from martforge.operators.projection import align_to_schema
from martforge.operators.windows import on_days
from martforge.periods import Grain
from martforge.session import create_small_dataframe

_PARTITION = "_partition"
_DEFAULT_PARTITION = "all"


class TableNotLoadedError(RuntimeError):
    """Raised when the table has no committed version yet."""


class ConcurrentLoadError(RuntimeError):
    """Raised when another load committed after this one read its base version."""


@dataclass(frozen=True)
class PartitionLayout:
    """A table's partitioning scheme. Loads rewrite whole partitions. The default is a single partition."""

    day: str | None = None
    grain: Grain = Grain.DAY
    bucket_key: Sequence[str] = ()
    buckets: int = 1

    @classmethod
    def by_period(cls, date_sql: str, grain: Grain = Grain.DAY) -> Self:
        """Partition by the calendar period of the SQL date expression ``date_sql``."""
        return cls(day=date_sql, grain=Grain(grain))

    @classmethod
    def by_bucket(cls, key: Sequence[str], num_buckets: int) -> Self:
        """Hash-partition by key into a fixed number of buckets, for tables without a date column."""
        return cls(bucket_key=tuple(key), buckets=num_buckets)

    @property
    def is_divided(self) -> bool:
        return self.day is not None or self.buckets > 1

    @property
    def partition_sql(self) -> str:
        """The SQL expression for a row's partition value."""
        if self.day:
            return f"coalesce(CAST({self.grain.first_day_sql(self.day)} AS STRING), 'undated')"
        if self.buckets > 1:
            return f"CAST(pmod(xxhash64({', '.join(map(quote_identifier, self.bucket_key))}), {self.buckets}) AS STRING)"
        return f"'{_DEFAULT_PARTITION}'"

    def partitions_of(self, days: Iterable[date]) -> set[str]:
        if self.day is None:
            raise ValueError("the table is not divided by period")
        return {self.grain.first_day(day).isoformat() for day in days}


@dataclass(frozen=True)
class TableVersion:
    """A snapshot of a table after a commit. Version 0 represents a table that was never loaded.

    ``notes`` holds job-defined metadata, committed atomically with the rows it describes.
    """

    number: int
    layout: PartitionLayout
    schema: StructType | None = None
    loads: Mapping[str, Sequence[str]] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)

    @property
    def partitions(self) -> set[str]:
        return set(self.loads)

    def widened(self, schema: StructType) -> Self:
        """Return this version with any new columns from ``schema``, as the base for a write that evolves the schema."""
        if self.schema is None:
            return self
        new_columns = [
            column for column in schema if column.name not in self.schema.names
        ]
        return replace(
            self, schema=StructType([*self.schema, *new_columns]).toNullable()
        )


class StoredTable:
    """A versioned Parquet table at ``path``. The first load sets its schema and partition ``layout``."""

    def __init__(
        self, spark: SparkSession, path: str, layout: PartitionLayout | None = None
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self._first_layout = layout or PartitionLayout()
        self._files = HadoopFileSystem(spark, self.path)
        self._publishing = threading.Lock()

    def version(self, number: int | None = None) -> TableVersion:
        """Return the given table version, or the latest by default."""
        if number is None:
            number = max(self._version_numbers(), default=0)
        if number == 0:
            return TableVersion(0, self._first_layout)
        manifest = json.loads(self._files.read_text(self._version_path(number)))
        layout = PartitionLayout(
            **manifest["layout"] | {"grain": Grain(manifest["layout"]["grain"])}
        )
        return TableVersion(
            number,
            layout,
            StructType.fromJson(manifest["schema"]),
            manifest["loads"],
            manifest["notes"],
        )

    def is_loaded(self) -> bool:
        return self.version().number > 0

    def create(self, schema: StructType | str) -> None:
        """Create an empty table with the given schema, unless the table already exists."""
        if not self.is_loaded():
            struct_type = (
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
            self._publish(self.version(0), schema=struct_type.toNullable())

    def add_column(self, column: StructField) -> None:
        """Add a column if it does not exist. Existing rows are not rewritten and read it as null."""
        base = self.version()
        if column.name not in base.schema.names:
            self._publish(base, schema=StructType([*base.schema, column]).toNullable())

    def read(
        self,
        partitions: Collection[str] | None = None,
        version: TableVersion | None = None,
    ) -> DataFrame:
        """Read the table. If ``partitions`` is given, all other partitions are pruned before file listing."""
        version = version or self.version()
        if version.schema is None:
            raise TableNotLoadedError(f"no load of {self.path} has finished")
        selected_partitions = (
            version.partitions
            if partitions is None
            else version.partitions.intersection(partitions)
        )
        paths = [
            self._folder(load, name)
            for name in sorted(selected_partitions)
            for load in version.loads[name]
        ]
        return self._scan(paths, version.schema)

    def read_days(
        self, days: Collection[date], version: TableVersion | None = None
    ) -> DataFrame:
        """Read the rows for ``days`` from a date-partitioned table."""
        version = version or self.version()
        return self.read(version.layout.partitions_of(days), version).where(
            on_days(version.layout.day, days)
        )

    def append(self, df: DataFrame) -> None:
        """Append rows, matching columns by name. No existing file is rewritten."""
        self.write(df)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        base = self.version()
        self.write(df, base.partitions, base)

    def replace_days(self, df: DataFrame, days: Collection[date]) -> None:
        """Overwrite the data for ``days`` with ``df``. Days with no rows in ``df`` are left empty."""
        base = self.version()
        partitions = base.layout.partitions_of(days) & base.partitions
        retained_days = set(base.layout.grain.whole_periods(days)).difference(days)
        if partitions and retained_days:
            df = df.unionByName(self.read_days(retained_days, base))
        self.write(df, partitions, base)

    def write(
        self,
        df: DataFrame,
        overwrite_partitions: Collection[str] = (),
        base: TableVersion | None = None,
        notes: Mapping[str, Any] | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Atomically truncate ``overwrite_partitions``, append ``df`` and update ``notes``.

        ``base`` is the version that ``df`` was derived from; the write fails if it is no longer the
        latest. ``check`` validates the written rows before the commit and may raise to abort the load.
        """
        target_version = base or self.version()
        schema = target_version.schema or df.schema.toNullable()
        if df.schema.simpleString() != schema.simpleString():
            require_known_columns(df, schema.names)
            df = align_to_schema(df, schema)
        with TempDirectory(self._files, self.path, "load") as load_dir:
            written_partitions = self._write_files(df, load_dir, target_version.layout)
            if check:
                check(
                    self._scan(
                        [
                            self._folder(load_dir.name, name)
                            for name in written_partitions
                        ],
                        schema,
                    )
                )
            if written_partitions:
                load_dir.keep()
        with self._publishing:
            base = base or self.version()
            loads = {
                name: list(load_names)
                for name, load_names in base.loads.items()
                if name not in overwrite_partitions
            }
            for name in written_partitions:
                loads.setdefault(name, []).append(load_dir.name)
            self._publish(
                base,
                schema=base.schema or schema,
                loads=loads,
                notes={**base.notes, **(notes or {})},
            )

    def annotate(self, notes: Mapping[str, Any], base: TableVersion) -> None:
        """Commit a metadata-only update of ``notes`` on top of ``base``, which must be the latest version."""
        self._publish(base, notes={**base.notes, **notes})

    def compact(self, max_loads: int = 32) -> None:
        """Compact partitions fragmented across more than ``max_loads`` loads. Table contents are unchanged."""
        base = self.version()
        fragmented_partitions = [
            name for name, loads in base.loads.items() if len(loads) > max_loads
        ]
        if fragmented_partitions:
            self.write(
                self.read(fragmented_partitions, base), fragmented_partitions, base
            )

    def unused_paths(self, versions_kept: int = 2) -> list[str]:
        """List paths unreferenced by the last ``versions_kept`` versions, for a retention job to delete between loads."""
        if versions_kept < 1:
            raise ValueError("the latest version must be kept")
        version_numbers = self._version_numbers()
        retained_versions = [
            self.version(number) for number in version_numbers[-versions_kept:]
        ]
        live_paths = {
            self._folder(load, name)
            for version in retained_versions
            for name, loads in version.loads.items()
            for load in loads
        }
        loads = [
            name for name in self._files.names(self.path) if name.startswith("load-")
        ]
        data_paths = [
            self._folder(load, name)
            for load in loads
            for name in self._partitions_in(f"{self.path}/{load}")
        ]
        return sorted(
            {*data_paths, *map(self._version_path, version_numbers[:-versions_kept])}
            - live_paths
        )

    def _write_files(
        self, df: DataFrame, load_dir: TempDirectory, layout: PartitionLayout
    ) -> list[str]:
        if not layout.is_divided:
            path = self._folder(load_dir.name, _DEFAULT_PARTITION)
            df.write.parquet(path)
            return (
                [] if self._scan([path], df.schema).isEmpty() else [_DEFAULT_PARTITION]
            )
        # Rebalancing coalesces a small partition into one file and splits a large one across many tasks.
        rebalanced_df = df.withColumn(_PARTITION, expr(layout.partition_sql)).hint(
            "rebalance", _PARTITION
        )
        rebalanced_df.write.partitionBy(_PARTITION).parquet(load_dir.path)
        return self._partitions_in(load_dir.path)

    def _publish(self, base: TableVersion, **changes: Any) -> None:
        """Commit the manifest for the next version after ``base``, unless nothing changed."""
        version = replace(base, **changes)
        if version == base:
            return
        manifest = {
            "layout": asdict(version.layout),
            "schema": version.schema.jsonValue(),
            "loads": version.loads,
            "notes": version.notes,
        }
        try:
            self._files.create_text(
                self._version_path(base.number + 1), json.dumps(manifest)
            )
        except FileExistsError as error:
            raise ConcurrentLoadError(
                f"{self.path} changed during the load; run it again"
            ) from error

    def _scan(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_small_dataframe(self.spark, [], schema)
        )

    def _partitions_in(self, load_path: str) -> list[str]:
        prefix = f"{_PARTITION}="
        return [
            name.removeprefix(prefix)
            for name in self._files.names(load_path)
            if name.startswith(prefix)
        ]

    def _folder(self, load_name: str, partition: str) -> str:
        return f"{self.path}/{load_name}/{_PARTITION}={partition}"

    def _version_numbers(self) -> list[int]:
        names = self._files.names(f"{self.path}/_versions")
        return [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]

    def _version_path(self, number: int) -> str:
        return f"{self.path}/_versions/{number:010d}.json"
