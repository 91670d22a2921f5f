"""Read document collection dumps in JSON Lines format as ``(line_no, doc)`` rows.

IDs are encoded as ``{"$oid": "..."}`` and timestamps as ``{"$date": "2023-10-02T09:15:00Z"}``. Despite the Z
suffix, timestamps hold local wall-clock time and are read without time zone conversion.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    lit,
    map_from_entries,
    nullif,
    regexp_extract,
    row_number,
    struct,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from martforge.functions import strict_json
from martforge.functions.nested import NESTED_TYPES
from martforge.operators.projection import DOCUMENT_ID
from martforge.session import create_small_dataframe
from martforge.sources.schemas import PRODUCT_DOCUMENT

LINE_NO = "line_no"
DUMP = "dump"
CELLS = "cells"
MAX_COLUMNS = 10_000

_ANY_TYPE = "any_kind"
_CORRUPT_RECORD = "_unreadable"
_ID_SCHEMA = StructType([StructField("$oid", StringType())])
_ID_FIELD = StructField(DOCUMENT_ID, _ID_SCHEMA)
_LEAP_YEAR = (
    "(?:[0-9]{2}(?!00)(?:[02468][048]|[13579][26])|(?:[02468][048]|[13579][26])00)"
)
_DAY_OF_ANY_YEAR = "(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8]|(?<!02-)(?:29|30))|(?:0[13578]|1[02])-31)"
_TIMESTAMP_PATTERN = f"(?:[0-9]{{4}}-{_DAY_OF_ANY_YEAR}|{_LEAP_YEAR}-02-29)T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
MARKED_TIMESTAMP_PATTERN = rf'\{{"{strict_json.STRING_MARKER}\$date":"{strict_json.STRING_MARKER}({_TIMESTAMP_PATTERN})Z"\}}'
"""Regex matching a valid timestamp in a JSON value whose strings are marked with ``STRING_MARKER``."""


def any_type_field(name: str) -> StructField:
    """Create a field that accepts any JSON type. Strings are read as is, and other values as JSON text."""
    return StructField(name, StringType(), metadata={_ANY_TYPE: True})


def read_dump_files(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines files as ``(line_no, doc, dump)``. Line numbers increase by file name and position, with gaps.

    Each file block is numbered from its byte offset, so tasks can process blocks independently.
    Existing line numbers stay stable as long as new file names sort after the existing ones.
    """
    raw_df = spark.read.text(path)
    files = sorted(raw_df.inputFiles())
    file_offsets = create_small_dataframe(
        spark,
        [(file, rank << 40) for rank, file in enumerate(files)],
        "file string, start long",
    )
    lines = raw_df.selectExpr(
        "value AS doc",
        "input_file_name() AS file",
        "input_file_block_start() AS block",
        "monotonically_increasing_id() AS position",
    )
    block_row_number = row_number().over(
        Window.partitionBy("file", "block").orderBy("position")
    )
    numbered_df = lines.withColumn("offset", col("block") + block_row_number)
    dump_path = lit(path.rstrip("/"))
    return (
        numbered_df.join(file_offsets, "file")
        .selectExpr(f"start + offset AS {LINE_NO}", "doc")
        .withColumn(DUMP, dump_path)
    )


class ParsedDump:
    """The parse result for a dump, holding either a document or a rejection reason for each line.

    Materialize ``rows`` to get both ``documents`` and ``unreadable_lines`` from a single scan of the dump.
    """

    def __init__(self, rows: DataFrame):
        self.rows = rows

    def where(self, condition: Column) -> "ParsedDump":
        """Filter the documents by ``condition``, retaining all malformed lines."""
        return ParsedDump(self.rows.where(col(DOCUMENT_ID).isNull() | condition))

    def documents(self) -> DataFrame:
        """Return ``line_no``, ``_id`` and the declared fields for each line that is a single JSON object with an ID."""
        valid_df = self.rows.where(col(DOCUMENT_ID).isNotNull()).drop(_CORRUPT_RECORD)
        # Make the ID non-nullable so that keyed loads can skip the scan for null keys.
        return valid_df.withColumn(DOCUMENT_ID, coalesce(DOCUMENT_ID, lit("")))

    def unreadable_lines(self) -> DataFrame:
        """Return ``(line_no, doc, reason)`` for each malformed line, plus ``dump`` if the input has that column."""
        return self.rows.where(col(DOCUMENT_ID).isNull()).select(
            LINE_NO, f"{_CORRUPT_RECORD}.*"
        )


def parse_dump(lines: DataFrame, schema: StructType = PRODUCT_DOCUMENT) -> ParsedDump:
    """Parse the fields of ``schema`` from each line.

    A field that is missing, null or of the wrong type becomes null without affecting other fields. In arrays and
    maps of strings, non-string values are converted to JSON text.
    """
    fields = col("fields")
    decoded_cols = [_decode_field(fields, field) for field in schema]
    return _parse(
        lines,
        StructType([_ID_FIELD, *schema]),
        strict_json.field(fields, DOCUMENT_ID),
        decoded_cols,
    )


def parse_any_fields(
    lines: DataFrame, convert: Callable[[Column], Column]
) -> ParsedDump:
    """Parse all top-level fields of each line into the ``cells`` map, applying ``convert`` to each marked value."""
    fields = map_from_entries(strict_json.entries(col("fields"), lambda value: value))
    id_struct = strict_json.bind_once(
        fields[DOCUMENT_ID], lambda value: strict_json.parse_nested(value, _ID_SCHEMA)
    )
    cells = transform_values(fields, lambda _, value: convert(value)).alias(CELLS)
    return _parse(lines, strict_json.ALL_FIELDS_SCHEMA, id_struct, [cells])


def _parse(
    lines: DataFrame, schema: DataType, id_struct: Column, value_cols: Iterable[Column]
) -> ParsedDump:
    """Parse each line with ``schema`` into a ``fields`` column, which ``id_struct`` and ``value_cols`` reference."""
    raw_json = col("doc")
    object_id = col(DOCUMENT_ID)
    reason = (
        when(raw_json.isNull() | raw_json.rlike(r"\A\s*\z"), "empty_line")
        .when(col("fields").isNull(), "not_a_json_object")
        .otherwise("no_id")
    )
    corrupt_record = when(
        object_id.isNull(),
        struct(raw_json, reason.alias("reason"), *{DUMP}.intersection(lines.columns)),
    )
    # Exploding a single-element array stops Spark from inlining the parse into every downstream filter.
    parsed_df = lines.withColumn(
        "fields", explode(array(strict_json.parse_object(raw_json, schema)))
    )
    keyed_df = parsed_df.withColumn(
        DOCUMENT_ID, strict_json.as_string(strict_json.field(id_struct, "$oid"))
    )
    return ParsedDump(
        keyed_df.select(
            LINE_NO, object_id, *value_cols, corrupt_record.alias(_CORRUPT_RECORD)
        )
    )


def profile_fields(lines: DataFrame) -> DataFrame:
    """Count occurrences of each top-level field by JSON type, across all lines that are JSON objects."""
    field_types = strict_json.entries(
        strict_json.parse_object(col("doc"), strict_json.ALL_FIELDS_SCHEMA),
        strict_json.get_json_type,
    )
    return (
        lines.select(LINE_NO, inline(field_types))
        .groupBy(col("key").alias("field_name"), col("value").alias("kind"))
        .agg(
            count("*").alias("line_count"),
            F.min(LINE_NO).alias("first_line_no"),
            F.max(LINE_NO).alias("last_line_no"),
        )
    )


def discover_schema(
    lines: DataFrame, base_schema: StructType = PRODUCT_DOCUMENT
) -> StructType:
    """Extend ``base_schema`` with all other top-level fields found in the data.

    Fields that are always numeric or always boolean are inferred as that type. All others are read as strings.
    """
    known_fields = [LINE_NO, DOCUMENT_ID, *base_schema.names]
    non_null_types = collect_set(nullif("kind", lit("null")))
    undeclared_df = (
        profile_fields(lines)
        .where(~col("field_name").isin(known_fields))
        .groupBy("field_name")
        .agg(non_null_types)
    )
    discovered_fields = sorted(undeclared_df.take(MAX_COLUMNS + 1))
    if len(discovered_fields) > MAX_COLUMNS:
        raise ValueError(
            f"the documents have more than {MAX_COLUMNS} fields; declare the ones to read"
        )
    type_map = {("number",): DoubleType(), ("boolean",): BooleanType()}
    inferred_fields = [
        (
            StructField(name, type_map[tuple(json_types)])
            if tuple(json_types) in type_map
            else any_type_field(name)
        )
        for name, json_types in discovered_fields
    ]
    return StructType([*base_schema, *inferred_fields])


def _decode_field(fields: Column, field: StructField) -> Column:
    value = strict_json.field(fields, field.name)
    if isinstance(field.dataType, StringType) and not field.metadata.get(_ANY_TYPE):
        return strict_json.as_string(value).alias(field.name)
    return _decode(value, field.dataType).alias(field.name)


def _decode(value: Column, data_type: DataType) -> Column:
    """Convert a parsed JSON value to ``data_type``, returning null on a type mismatch."""
    if isinstance(data_type, StringType):
        return strict_json.as_text(value)
    if isinstance(data_type, BooleanType):
        return when(value.isin("true", "false"), value == "true")
    if isinstance(data_type, NumericType):
        return strict_json.as_number_text(value).try_cast(data_type)
    if isinstance(data_type, TimestampNTZType):
        return nullif(
            regexp_extract(value, rf"\A{MARKED_TIMESTAMP_PATTERN}\z", 1), lit("")
        ).try_cast(data_type)
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda element: _decode_element(element, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        return map_from_entries(
            strict_json.entries(
                value, lambda entry: _decode_element(entry, data_type.valueType)
            )
        )
    if isinstance(data_type, StructType):
        return when(
            value.isNotNull(),
            struct(*(_decode_field(value, field) for field in data_type)),
        )
    raise ValueError(f"a document field cannot be declared {data_type.simpleString()}")


def _decode_element(value: Column, data_type: DataType) -> Column:
    if not isinstance(data_type, NESTED_TYPES):
        return _decode(value, data_type)
    return strict_json.bind_once(
        strict_json.parse_nested(value, data_type),
        lambda parsed: _decode(parsed, data_type),
    )
