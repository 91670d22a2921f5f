"""Queries that read, profile and load the product document dump."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, map_entries, map_keys

from martforge.functions.nested import map_keys_to_json
from martforge.operators.projection import DOCUMENT_ID, project_fields, union_with_label
from martforge.operators.windows import changes_per_run
from martforge.periods import DailySchedule, TimeWindow
from martforge.plans.documents import (
    DocumentExtract,
    bulk_load_documents,
    load_document_items,
    quarantine_unreadable,
    upsert_documents,
)
from martforge.plans.warehouse import Warehouse
from martforge.queries.trial import create_scratch_warehouse
from martforge.sinks.table import StoredTable
from martforge.sources.documents import LINE_NO, ParsedDump, parse_dump, profile_fields
from martforge.sources.schemas import select_product_fields
from martforge.sources.tables import ParquetSource
from martforge.workspace import materialize

_CHANGE_FIELDS = ("created_at", "updated_at")
_COLUMN_RENAMES = {
    DOCUMENT_ID: "id",
    "name": "product_name",
    "has_active_status": "is_active",
}


def _read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ParquetSource(spark, data_dir).table("product_documents")


def _read_documents(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    return parse_dump(
        _read_lines(spark, data_dir), select_product_fields(*fields)
    ).documents()


def create_document_warehouse(spark: SparkSession) -> tuple[Warehouse, StoredTable]:
    """Create an empty warehouse and return it with its quarantine table for malformed lines."""
    warehouse = create_scratch_warehouse(spark)
    return warehouse, warehouse.plain_table("product_documents_quarantine")


def _build_product_extract(*passthrough_fields: str) -> DocumentExtract:
    return DocumentExtract(
        _CHANGE_FIELDS,
        renames=_COLUMN_RENAMES | {name: name for name in passthrough_fields},
    )


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid lines into typed, nested rows and quarantine malformed lines."""
    lines, (_, quarantine) = _read_lines(spark, data_dir), create_document_warehouse(
        spark
    )
    dump = ParsedDump(materialize(parse_dump(lines).rows))
    quarantine_unreadable(dump, quarantine)
    return dump.documents().withColumn("attrs", map_entries("attrs"))


def documents_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents selected by each daily run, flagging which change timestamp matched."""
    documents = _read_documents(spark, data_dir, *_CHANGE_FIELDS)
    flag_columns = {"created_at": "by_created", "updated_at": "by_updated"}
    return changes_per_run(documents, flag_columns, DailySchedule()).drop(
        *_CHANGE_FIELDS
    )


def documents_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply an inclusion projection and an exclusion projection to every document and union the results."""
    documents = _read_documents(spark, data_dir, "name", "qty", "tags", "items")
    projections = {
        "include": {"name": True, "items.sku": True},
        "exclude": {DOCUMENT_ID: False, "tags": False, "items.qty": False},
    }
    nullable_schema = documents.schema.toNullable()
    return union_with_label(
        "projection",
        {
            name: project_fields(documents, fields, keep=[LINE_NO]).to(nullable_schema)
            for name, fields in projections.items()
        },
    )


def documents_object_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys of each document's free-form ``attrs`` map as a JSON array."""
    documents = _read_documents(spark, data_dir, "attrs")
    attrs = col("attrs")
    key_count = array_size(map_keys(attrs))
    return documents.select(
        LINE_NO,
        DOCUMENT_ID,
        map_keys_to_json(attrs).alias("attr_keys"),
        key_count.alias("key_count"),
    )


def documents_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each value type for every top-level field in the collection."""
    return profile_fields(_read_lines(spark, data_dir))


def documents_items_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the items from each document's latest version into a child table and return it."""
    warehouse, quarantine = create_document_warehouse(spark)
    target = warehouse.revised_table("product_items", ["document_id"])
    return load_document_items(_read_lines(spark, data_dir), target, quarantine)


def documents_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two consecutive incremental upserts and return the product table, with nested values as JSON strings."""
    lines, (warehouse, quarantine) = _read_lines(
        spark, data_dir
    ), create_document_warehouse(spark)
    extract = _build_product_extract("qty", *_CHANGE_FIELDS, "tags", "items", "attrs")
    target = warehouse.revised_table("products", ["id"])
    for start_date, end_date in (
        (date(2023, 9, 1), date(2023, 12, 1)),
        (date(2023, 12, 1), date(2024, 4, 1)),
    ):
        upsert_documents(
            lines,
            extract,
            target,
            quarantine,
            "id",
            TimeWindow.between_midnights(start_date, end_date),
        )
    return target.read()


def documents_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk load each document's first version within the change window into a flat product table."""
    lines, (warehouse, quarantine) = _read_lines(
        spark, data_dir
    ), create_document_warehouse(spark)
    extract = _build_product_extract("qty", "tags", *_CHANGE_FIELDS)
    window = TimeWindow.between_midnights(date(2023, 9, 1), date(2024, 4, 1))
    target = warehouse.revised_table("products_flat", ["id"])
    return bulk_load_documents(
        lines, extract, target, quarantine, "id", window, list_columns=["tags"]
    )
