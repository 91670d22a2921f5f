"""Config-driven table replication. To replicate another table, add a task to the configuration."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import DataFrame

from martforge.operators.cleaning import TextRule, clean_text
from martforge.operators.joins import key_columns
from martforge.operators.merge import LoadMode
from martforge.periods import TimeWindow
from martforge.plans.warehouse import Warehouse
from martforge.sinks.loads import Key, load
from martforge.sinks.table import StoredTable
from martforge.sources.extract import Extract
from martforge.sources.tables import Source


@dataclass(frozen=True)
class ReplicaTask:
    """Upserts an extract into the stored table ``target`` on ``key``.

    ``order_by`` determines the latest extracted row for each key. ``starts_as`` names the source table that seeds a
    new target, which otherwise starts empty. ``amount`` is the column that the nightly report totals, if any.
    """

    name: str
    extract: Extract
    target: str
    key: Key | None = None
    order_by: Key | None = None
    starts_as: str | None = None
    amount: str | None = None

    def __post_init__(self) -> None:
        key_columns(self.key)

    @classmethod
    def from_settings(cls, settings: Mapping[str, Any]) -> Self:
        return cls(**{**settings, "extract": Extract(**settings["extract"])})

    def stored_target(self, source: Source, warehouse: Warehouse) -> StoredTable:
        table = warehouse.dated_table(self.target, self.extract.time_column)
        if self.starts_as and not table.is_loaded():
            table.overwrite(source.table(self.starts_as))
        return table

    def batch(self, source: Source, window: TimeWindow) -> DataFrame:
        """Read the window's rows and strip NUL characters, which a replica cannot store."""
        return clean_text(self.extract.read(source, window), TextRule.UPSERT)

    def run(
        self, source: Source, warehouse: Warehouse, window: TimeWindow
    ) -> DataFrame:
        """Atomically upsert the window's rows and return the stored target."""
        target = self.stored_target(source, warehouse)
        load(
            target, self.batch(source, window), LoadMode.UPSERT, self.key, self.order_by
        )
        return target.read()


ITEM_ATTRIBUTES = ReplicaTask(
    name="replica_repair",
    extract=Extract("m_item_attribute", "created_at"),
    target="m_item_attribute_replica",
    key="id",
    starts_as="m_item_attribute_replica",
    amount="extra_price",
)
