"""Data sources for the point-of-sale tables."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martforge.files import HadoopFileSystem
from martforge.functions.names import quote_identifier
from martforge.session import run_concurrently
from martforge.sources.schemas import SCHEMAS, require_schema


class RangeFilter(NamedTuple):
    """An inclusive range predicate on ``column``. A bound of None leaves that side unbounded."""

    column: str
    lowest: int | date | str | None
    highest: int | date | str | None


RangeFilters = RangeFilter | list[RangeFilter]
"""A single range filter, or a list of range filters combined with OR."""


class Source(Protocol):
    """Interface for reading tables by name. Tables listed in ``SCHEMAS`` are returned with their declared schema."""

    spark: SparkSession

    def check(self, names: Sequence[str]) -> None:
        """Validate the tables against their declared schemas so that a job can fail fast."""

    def table(
        self, name: str, *filters: RangeFilters, columns: Sequence[str] = ()
    ) -> DataFrame:
        """Return the table's ``columns`` (default: all) as a DataFrame that yields the same rows on every read.

        ``filters`` are pushdown hints: the source may omit rows that fail any of them.
        """


class ParquetSource:
    """Reads tables stored at ``<folder>/<name>.parquet``, each either a single file or a directory.

    ``paths`` overrides the location of individual tables.
    """

    def __init__(
        self, spark: SparkSession, folder: str, paths: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self._folder = folder.rstrip("/")
        self._paths = dict(paths or {})
        self._checked: set[str] = set()

    def path(self, name: str) -> str:
        return self._paths.get(name, f"{self._folder}/{name}.parquet")

    def check(self, names: Sequence[str]) -> None:
        run_concurrently(
            self.spark,
            [partial(self.schema, name) for name in names if name not in self._checked],
        )

    def schema(self, name: str) -> StructType:
        """Return the table's schema. Declared schemas are validated first, as Spark reads missing columns as null."""
        if name not in SCHEMAS:
            return self.spark.read.parquet(self.path(name)).schema
        if name not in self._checked:
            require_schema(
                name, self.spark.read.parquet(self.path(name)).schema, SCHEMAS[name]
            )
            self._checked.add(name)
        return SCHEMAS[name]

    def table(
        self, name: str, *filters: RangeFilters, columns: Sequence[str] = ()
    ) -> DataFrame:
        """Read the table's current files. ``filters`` is ignored because Spark pushes down the caller's predicates."""
        df = self.spark.read.schema(self.schema(name)).parquet(self.path(name))
        return df.selectExpr(*map(quote_identifier, columns)) if columns else df

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a file stream, processing existing files first and then new ones as they arrive."""
        path = self.path(name)
        fs = HadoopFileSystem(self.spark, path)
        reader = self.spark.readStream.schema(
            self.schema(name) if fs.size(path) else SCHEMAS[name]
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # File streams require a directory or a glob, so pass a single file as a glob that matches only that file.
        return reader.parquet(
            path if fs.is_folder(path) else f"{path[:-1]}[{path[-1]}]"
        )
