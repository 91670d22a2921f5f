"""File export queries. Each returns the exported data or the export manifest."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, element_at, split, to_date
from pyspark.sql.types import TimestampNTZType

from martforge.files import HadoopFileSystem
from martforge.functions.numbers import total
from martforge.session import create_small_dataframe
from martforge.sinks.export_schema import warehouse_schema, write_schema_file
from martforge.sinks.exports import Export, export_days, export_table
from martforge.sinks.formats import Csv, FileFormat, JsonLines, Parquet
from martforge.sources.schemas import SCHEMAS, SOLD_AT
from martforge.sources.tables import ParquetSource
from martforge.workspace import create_scratch_folder


def _export_headers(
    spark: SparkSession, data_dir: str, file_format: FileFormat, exclude: list[str]
) -> Export:
    headers = ParquetSource(spark, data_dir).table("pos_transactions")
    schema = warehouse_schema(SCHEMAS["pos_transactions"], exclude)
    return export_table(
        headers,
        create_scratch_folder(spark, "export").path,
        file_format,
        exclude=exclude,
        schema=schema,
    )


def export_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export item attributes as JSON Lines, with JSON-safe binary, date and time values, and read them back."""
    attributes = ParquetSource(spark, data_dir).table("m_item_attribute")
    schema = warehouse_schema(SCHEMAS["m_item_attribute"], types={"valid_from": "DATE"})
    return export_table(
        attributes,
        create_scratch_folder(spark, "export").path,
        JsonLines(),
        schema=schema,
    ).read()


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the headers as pipe-delimited CSV with a null marker and read them back."""
    export = _export_headers(
        spark,
        data_dir,
        Csv(delimiter="|", null_marker=r"\N"),
        ["transaction_type_detail"],
    )
    timestamp_fields = [
        field
        for field in SCHEMAS["pos_transactions"]
        if isinstance(field.dataType, TimestampNTZType)
    ]
    return export.read().withColumns(
        {field.name: col(field.name).cast(field.dataType) for field in timestamp_fields}
    )


def export_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the headers as Parquet with widened types and read them back."""
    return _export_headers(spark, data_dir, Parquet(), ["transaction_catatan"]).read()


def export_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export transaction lines as gzipped JSON files of at most 5 MB uncompressed and return the manifest."""
    lines = ParquetSource(spark, data_dir).table("transaction_detail")
    export = export_table(
        lines,
        create_scratch_folder(spark, "export").path,
        JsonLines(),
        schema=warehouse_schema(SCHEMAS["transaction_detail"]),
        name_pattern="transaction_detail_{}.json.gz",
        gzip=True,
        max_file_bytes=5_000_000,
    )
    return export.manifest()


def export_dated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the headers as CSV by day and return the row count and total value of each export."""
    headers = ParquetSource(spark, data_dir).table("pos_transactions")
    destinations = export_days(
        headers,
        SOLD_AT,
        f"{create_scratch_folder(spark, 'export').path}/transactions_",
        format=Csv(),
    )
    if not destinations:
        return create_small_dataframe(
            spark,
            [],
            "destination string, run_date date, row_count bigint, total_value decimal(28,2)",
        )
    folder_name = element_at(split("_metadata.file_path", "/"), -2)
    return (
        Csv()
        .read(spark, list(destinations.values()), headers.schema)
        .groupBy(folder_name.alias("destination"))
        .agg(
            F.min(to_date(SOLD_AT)).alias("run_date"),
            count("*").alias("row_count"),
            total("transaction_total").alias("total_value"),
        )
    )


def export_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write schema files for the headers, transaction lines and item attributes, and return their entries."""
    source = ParquetSource(spark, data_dir)
    folder = create_scratch_folder(spark, "export").path
    entries = []
    for table, exclude in {
        "pos_transactions": [],
        "transaction_detail": [],
        "m_item_attribute": ["icon"],
    }.items():
        path = f"{folder}/{table}.schema.json"
        write_schema_file(spark, path, warehouse_schema(source.schema(table), exclude))
        for position, entry in enumerate(
            json.loads(HadoopFileSystem(spark, path).read_text(path)), start=1
        ):
            entries.append(
                (table, entry["name"], position, entry["type"], entry["mode"])
            )
    return create_small_dataframe(
        spark,
        entries,
        "table_name string, name string, position int, type string, mode string",
    )
