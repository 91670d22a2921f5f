"""Deployment configuration: sources, targets and keys."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from pathlib import Path
from typing import Any, Self

from pyspark.sql import SparkSession

from martforge.plans.replica_tasks import ITEM_ATTRIBUTES, ReplicaTask
from martforge.plans.warehouse import Warehouse
from martforge.sinks.table import StoredTable
from martforge.sources.database import Database, DatabaseSource
from martforge.sources.tables import ParquetSource, Source


@dataclass(frozen=True)
class Config:
    """Source and target settings for jobs.

    ``keys`` overrides the default key of a job's target, just as the warehouse can override its table name.
    ``serving`` is the optional database that marts are published to. ``replicas`` lists the tables to replicate.
    """

    source: Source
    warehouse: Warehouse
    keys: Mapping[str, Sequence[str]] = field(default_factory=dict)
    serving: Database | None = None
    retries: int = 1
    retry_delay_seconds: float = 30
    replicas: Sequence[ReplicaTask] = (ITEM_ATTRIBUTES,)

    @classmethod
    def from_settings(cls, spark: SparkSession, settings: Mapping[str, Any]) -> Self:
        """Build a config from a mapping in the format described in the README. Unknown settings raise an error."""
        options = dict(settings)
        source_options = dict(options.pop("source"))
        if "url" in source_options:
            tables = source_options.pop("tables", None)
            source = DatabaseSource(spark, Database(**source_options), tables)
        else:
            source = ParquetSource(spark, **source_options)
        if "serving" in options:
            options["serving"] = Database(**options["serving"])
        if "replicas" in options:
            options["replicas"] = list(
                map(ReplicaTask.from_settings, options["replicas"])
            )
        return cls(source, Warehouse(spark, **options.pop("warehouse")), **options)

    @classmethod
    def from_file(cls, spark: SparkSession, path: str | Path, **overrides: Any) -> Self:
        return cls.from_settings(
            spark, json.loads(Path(path).read_text(encoding="utf-8")) | overrides
        )

    @property
    def replica_tasks(self) -> list[ReplicaTask]:
        """The replica tasks with key and table name overrides applied."""
        table_names = self.warehouse.table_names
        return [
            replace(
                task,
                key=self.keys.get(task.name, task.key),
                target=table_names.get(task.name, task.target),
            )
            for task in self.replicas
        ]

    def replica(self, name: str = ITEM_ATTRIBUTES.name) -> StoredTable:
        """Return the target table of the named replica task."""
        return {task.name: task for task in self.replica_tasks}[name].stored_target(
            self.source, self.warehouse
        )
