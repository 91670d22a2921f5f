"""Queries for key-based loads, table transfers and replica maintenance."""

from datetime import date, datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from martforge.functions.text import LINE_BREAKS_AND_TABS
from martforge.marts.transactions import FOREIGN_KEYS
from martforge.operators.merge import LoadMode
from martforge.operators.projection import align_to_schema, union_with_label
from martforge.periods import TimeWindow
from martforge.plans.config import Config
from martforge.plans.header_history import record_corrections, get_or_create_history
from martforge.plans.nightly import run_replicas
from martforge.plans.replica import find_drift, repair_replica, sync_replica
from martforge.plans.replica_tasks import ReplicaTask
from martforge.plans.transfer import (
    CleaningSteps,
    audited_load,
    transfer,
    transfer_to_files,
)
from martforge.queries.trial import (
    create_headers_table,
    create_replica_table,
    create_source_and_warehouse,
)
from martforge.session import run_concurrently
from martforge.sinks.loads import load
from martforge.sources.extract import Extract
from martforge.sources.schemas import MERCHANT, OUTLET, SOLD_AT, TRANSACTION_ID
from martforge.sources.tables import ParquetSource
from martforge.workspace import create_scratch_folder

REPAIR_START_DATE = date(2022, 1, 27)
REPLICAS_FILE = Path(__file__).with_name("steps") / "replicas.json"

_CLEAN_HEADERS_SCHEMA = """
    id_transaction bigint, m_user_id_user bigint, m_cabang_id_cabang bigint, transaction_tgl timestamp_ntz,
    status string, transaction_total decimal(18,2), transaction_refund boolean, transaction_no_nota string,
    transaction_catatan string"""
_CORRECTION_LOG_SCHEMA = """
    transaction_id bigint, sale_date date, outlet_id bigint, transaction_type int, status string,
    total decimal(22,4), transaction_catatan string, update_id bigint"""


def _load_corrections(spark: SparkSession, data_dir: str, mode: LoadMode) -> DataFrame:
    source = ParquetSource(spark, data_dir)
    headers = create_headers_table(source)
    load(
        headers,
        source.table("transaction_updates"),
        mode,
        TRANSACTION_ID,
        order_by="update_id",
    )
    return headers.read()


def load_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every correction to the headers table as a new row."""
    source = ParquetSource(spark, data_dir)
    headers = create_headers_table(source)
    load(
        headers, source.table("transaction_updates").drop("update_id"), LoadMode.APPEND
    )
    return headers.read()


def load_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest correction per transaction into the headers table, updating only the supplied columns."""
    return _load_corrections(spark, data_dir, LoadMode.UPSERT)


def load_ignore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the earliest correction for each transaction ID that is not already in the headers table."""
    return _load_corrections(spark, data_dir, LoadMode.IGNORE)


def load_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the entire row of each corrected header with its latest correction."""
    return _load_corrections(spark, data_dir, LoadMode.REPLACE)


def load_upsert_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest transaction per (outlet, receipt number) key, in two batches split by arrival time."""
    source, warehouse = create_source_and_warehouse(spark, data_dir)
    key_columns = [OUTLET, "transaction_no_nota"]
    receipts = source.table("pos_transactions").select(
        TRANSACTION_ID,
        *key_columns,
        MERCHANT,
        SOLD_AT,
        "status",
        "transaction_total",
        "updatedate",
    )
    target = warehouse.dated_table("receipt_register", SOLD_AT)
    before_cutoff = "updatedate < TIMESTAMP_NTZ '2023-12-01'"
    for batch in (
        receipts.where(before_cutoff),
        receipts.where(f"NOT {before_cutoff} OR updatedate IS NULL"),
    ):
        load(target, batch, LoadMode.UPSERT, key_columns, order_by=TRANSACTION_ID)
    return target.read()


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the seven transaction tables to the warehouse and return the audit log."""
    source, warehouse = create_source_and_warehouse(spark, data_dir)
    audit_table = warehouse.plain_table("load_audit")

    def copy_table(table_name: str) -> None:
        audited_load(
            table_name,
            source.table(table_name),
            warehouse.plain_table(table_name),
            audit_table,
        )

    run_concurrently(
        spark,
        [
            partial(copy_table, table_name)
            for table_name in ("pos_transactions", *FOREIGN_KEYS)
        ],
    )
    return audit_table.read()


def project_to_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the corrections to the schema of the correction log table."""
    source, warehouse = create_source_and_warehouse(spark, data_dir)
    target = warehouse.plain_table("correction_log")
    target.create(_CORRECTION_LOG_SCHEMA)
    renames = {
        TRANSACTION_ID: "transaction_id",
        OUTLET: "outlet_id",
        SOLD_AT: "sale_date",
        "transaction_total": "total",
    }
    return align_to_schema(
        source.table("transaction_updates"),
        target.version().schema,
        ["transaction_catatan"],
        renames,
    )


def table_transfer_ignore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a cleaned subset of the header columns, then insert corrections whose IDs are not yet in the target."""
    source, warehouse = create_source_and_warehouse(spark, data_dir)
    target = warehouse.dated_table("clean_headers", SOLD_AT)
    target.create(_CLEAN_HEADERS_SCHEMA)
    steps = CleaningSteps(
        drop=["updatedate"],
        text_pattern=LINE_BREAKS_AND_TABS,
        casts={"transaction_refund": "boolean"},
    )
    transfer(
        source.table("pos_transactions"), target, LoadMode.IGNORE, TRANSACTION_ID, steps
    )
    return transfer(
        source.table("transaction_updates"),
        target,
        LoadMode.IGNORE,
        TRANSACTION_ID,
        steps,
        "update_id",
    )


def table_transfer_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace replica rows using a subset of the master table's columns, filling nulls with defaults."""
    source = ParquetSource(spark, data_dir)
    attribute_columns = ["id", "m_item_id_item", "name", "description", "extra_price"]
    time_columns = ["created_at", "updated_at"]
    extract = source.table("m_item_attribute").select(*attribute_columns, *time_columns)
    steps = CleaningSteps(
        defaults={"name": "'unnamed'", "extra_price": "0", "updated_at": "created_at"}
    )
    replica_df = transfer(
        extract, create_replica_table(source), LoadMode.REPLACE, "id", steps
    )
    return replica_df.select(*attribute_columns, "stock", *time_columns, "synced_at")


def table_transfer_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned transaction headers to daily CSV files without a header row, then read them back."""
    steps = CleaningSteps(
        ["transaction_type_detail"],
        LINE_BREAKS_AND_TABS,
        casts={"transaction_refund": "boolean"},
    )
    prefix = f"{create_scratch_folder(spark, 'export').path}/transactions_"
    return transfer_to_files(
        ParquetSource(spark, data_dir),
        Extract("pos_transactions", SOLD_AT),
        prefix,
        steps,
    )


def transaction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record all corrections and return the full version history (SCD Type 2) of every header."""
    source, warehouse = create_source_and_warehouse(spark, data_dir)
    history = get_or_create_history(warehouse, source.table("pos_transactions"))
    return record_corrections(history, source.table("transaction_updates"))


def replica_tasks_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three configured replica tasks and label each row as 'inserted', 'matched' or 'untouched'."""
    root = create_scratch_folder(spark, "warehouse").path
    config = Config.from_file(
        spark, REPLICAS_FILE, source={"folder": data_dir}, warehouse={"root": root}
    )
    targets = run_replicas(config, first=REPAIR_START_DATE)
    report_columns = {
        "attributes": ("name", "synced_at"),
        "headers": ("transaction_catatan", "transaction_tgl_payment"),
        "loads": ("run_state", "CAST(NULL AS TIMESTAMP_NTZ)"),
    }

    def build_report(task: ReplicaTask) -> DataFrame:
        batch = task.batch(
            config.source, TimeWindow.between_midnights(REPAIR_START_DATE, None)
        )
        initial_df = (
            config.source.table(task.starts_as)
            if task.starts_as
            else batch.where("false")
        )
        existing_keys = initial_df.select(*task.key, lit("matched").alias("outcome"))
        outcomes = (
            batch.select(*task.key)
            .distinct()
            .join(existing_keys, task.key, "left")
            .fillna({"outcome": "inserted"})
        )
        text_column, preserved_time_expr = report_columns[task.name]
        return (
            targets[task.name]
            .join(outcomes, task.key, "left")
            .selectExpr(
                f"concat_ws('|', {', '.join(task.key)}) AS row_key",
                "coalesce(outcome, 'untouched') AS outcome",
                f"{task.extract.time_column} AS row_time",
                f"{text_column} AS row_text",
                f"{preserved_time_expr} AS kept_time",
            )
        )

    return union_with_label(
        "task", {task.name: build_report(task) for task in config.replica_tasks}
    )


def replica_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the replica by upserting the master rows created since 2022-01-27."""
    source = ParquetSource(spark, data_dir)
    return repair_replica(
        source.table("m_item_attribute"),
        create_replica_table(source),
        "id",
        first=REPAIR_START_DATE,
    )


def replica_repair_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the replica by upserting the master rows created or updated since 2022-01-27."""
    source = ParquetSource(spark, data_dir)
    master_df = source.table("m_item_attribute")
    change_columns = ("created_at", "updated_at")
    return repair_replica(
        master_df,
        create_replica_table(source),
        "id",
        first=REPAIR_START_DATE,
        change_columns=change_columns,
    )


def replica_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the replica with the master table and report the IDs of missing, extra and stale rows."""
    source = ParquetSource(spark, data_dir)
    return find_drift(
        source.table("m_item_attribute"), source.table("m_item_attribute_replica"), "id"
    )


def replica_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the replica with the master table to resolve all drift, using 2024-03-11 as the run time."""
    source = ParquetSource(spark, data_dir)
    replica = create_replica_table(source)
    sync_replica(
        source.table("m_item_attribute"), replica, "id", run_time=datetime(2024, 3, 11)
    )
    return replica.read()
