"""Column cleaning queries for transaction headers and item attributes."""

from pyspark.sql import DataFrame, SparkSession

from martforge.operators import cleaning
from martforge.operators.projection import union_with_label
from martforge.queries.trial import create_source_and_warehouse
from martforge.sources.schemas import TRANSACTION_ID
from martforge.sources.tables import ParquetSource


def _read_attributes(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return (
        ParquetSource(spark, data_dir).table("m_item_attribute").select("id", *columns)
    )


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each of the three text rules to every header's receipt number, refund reason and note."""
    text_columns = [
        "transaction_no_nota",
        "transaction_refund_reason",
        "transaction_catatan",
    ]
    headers = (
        ParquetSource(spark, data_dir)
        .table("pos_transactions")
        .select(TRANSACTION_ID, *text_columns)
    )
    cleaned_df = union_with_label(
        "mode",
        {rule.value: cleaning.clean_text(headers, rule) for rule in cleaning.TextRule},
    )
    return cleaned_df.select(TRANSACTION_ID, "mode", *text_columns)


def clean_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert missing-value markers, NaN and epoch dates in the item attributes to null, then fill defaults."""
    value_columns = ["name", "description", "barcode", "extra_price", "stock", "weight"]
    attributes = _read_attributes(
        spark, data_dir, *value_columns, "valid_from", "created_at", "updated_at"
    )
    defaults = {
        "name": "'unnamed'",
        "extra_price": "0",
        "stock": "0",
        "valid_from": "to_date(created_at)",
        "updated_at": "created_at",
    }
    return cleaning.fill_defaults(
        cleaning.nullify_epoch_dates(cleaning.nullify_markers(attributes)), defaults
    )


def clean_int_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast numeric attributes to integers and booleans, listing the columns with rejected values in each row."""
    casts = {
        "barcode": "bigint",
        "sort_order": "tinyint",
        "stock": "int",
        "is_active": "boolean",
    }
    return cleaning.cast_columns(
        _read_attributes(spark, data_dir, *casts), casts, strict=False
    )


def clean_narrow_floats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a profile of the float attributes, and write the table with nullable-integer columns downcast."""
    source, warehouse = create_source_and_warehouse(spark, data_dir)
    attributes = source.table("m_item_attribute")
    profile = cleaning.profile_floats(attributes)
    warehouse.plain_table("m_item_attribute").overwrite(
        cleaning.narrow_floats(attributes, profile)
    )
    return profile


def clean_stringify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the decimal, date and binary columns of the item attributes to strings."""
    columns = [
        "name",
        "weight",
        "created_at",
        "extra_price",
        "valid_from",
        "flags",
        "icon",
    ]
    return cleaning.stringify_unsupported_types(
        _read_attributes(spark, data_dir, *columns)
    )
