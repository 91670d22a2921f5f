"""Source and scratch warehouse setup for the predefined queries."""

from pyspark.sql import SparkSession

from martforge.plans.config import Config
from martforge.plans.warehouse import Warehouse
from martforge.sinks.table import StoredTable
from martforge.sources.schemas import SOLD_AT
from martforge.sources.tables import ParquetSource
from martforge.workspace import create_scratch_folder


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse on shared storage with the default layout."""
    return Warehouse(spark, create_scratch_folder(spark, "warehouse").path)


def create_source_and_warehouse(
    spark: SparkSession, data_dir: str
) -> tuple[ParquetSource, Warehouse]:
    return ParquetSource(spark, data_dir), create_scratch_warehouse(spark)


def create_headers_table(source: ParquetSource) -> StoredTable:
    """Copy the transaction headers into a scratch table."""
    table = create_scratch_warehouse(source.spark).dated_table(
        "pos_transactions", SOLD_AT
    )
    table.overwrite(source.table("pos_transactions"))
    return table


def create_replica_table(source: ParquetSource) -> StoredTable:
    """Copy the item attribute replica into a scratch table."""
    return Config(source, create_scratch_warehouse(source.spark)).replica()
