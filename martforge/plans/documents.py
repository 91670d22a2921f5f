"""Load a document dump into relational tables. Each malformed line is written to a quarantine table once."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, posexplode
from pyspark.sql.types import DataType, StructType, TimestampNTZType

from martforge.functions.missing import null_if_marker, null_if_missing
from martforge.functions.names import quoted_col
from martforge.functions.nested import NESTED_TYPES, convert_leaves, to_json_string
from martforge.functions.text import join_elements
from martforge.functions.times import format_with_zone_label
from martforge.operators.cleaning import (
    nullify_epoch_dates,
    nullify_markers,
    stringify_unsupported_types,
)
from martforge.operators.joins import key_columns
from martforge.operators.merge import LoadMode, deduplicate_by_key
from martforge.operators.projection import (
    DOCUMENT_ID,
    select_and_rename,
    project_fields,
)
from martforge.operators.windows import changed_in
from martforge.periods import ALL_TIME, TimeWindow
from martforge.sinks.loads import Key, load_unique
from martforge.sinks.revised import MergeOnReadTable
from martforge.sinks.table import StoredTable
from martforge.sources.documents import LINE_NO, ParsedDump, any_type_field, parse_dump
from martforge.sources.schemas import PRODUCT_DOCUMENT, select_product_fields
from martforge.workspace import staged

LOCAL_ZONE_LABEL = " +0700"


@dataclass(frozen=True)
class DocumentExtract:
    """Defines which documents a run extracts and how their fields map to columns."""

    change_fields: Sequence[str] = ()
    """A document is extracted if any of these timestamps is in the run's window. Empty means a full load."""
    projection: Mapping[str, bool] = field(default_factory=dict)
    renames: Mapping[str, str] = field(default_factory=dict)
    """Maps the fields to load to column names; empty loads all. A field absent from every document loads as null."""
    schema: StructType = field(default_factory=lambda: PRODUCT_DOCUMENT)

    @property
    def id_column(self) -> str:
        return self.renames.get(DOCUMENT_ID, DOCUMENT_ID)

    def changed(self, lines_df: DataFrame, window: TimeWindow) -> ParsedDump:
        """Parse the documents changed in the window, pruning unused fields and reading undeclared ones as strings."""
        undeclared_names = [
            name
            for name in self.renames
            if name not in (LINE_NO, DOCUMENT_ID, *self.schema.names)
        ]
        required_names = {
            *(self.renames or self.schema.names),
            *(name.partition(".")[0] for name in self.change_fields),
        }
        declared_fields = [
            schema_field
            for schema_field in self.schema
            if schema_field.name in required_names
        ]
        dump = parse_dump(
            lines_df,
            StructType([*declared_fields, *map(any_type_field, undeclared_names)]),
        )
        return dump.where(changed_in(self.change_fields, window))

    def chosen_fields(self, documents_df: DataFrame) -> DataFrame:
        """Project and rename the fields, retaining ``line_no`` to order the versions of a document."""
        projected_df = project_fields(documents_df, self.projection, keep=[LINE_NO])
        return (
            select_and_rename(projected_df, {**self.renames, LINE_NO: LINE_NO})
            if self.renames
            else projected_df
        )


def quarantine_unreadable(dump: ParsedDump, quarantine: StoredTable) -> None:
    """Quarantine each malformed line with its line number and failure reason, skipping those already stored.

    Line numbers can repeat across dumps, so a line is a duplicate only if its text and its dump also match.
    """
    malformed_df = dump.unreadable_lines()
    base_version = quarantine.version().widened(malformed_df.schema)
    existing_df = (
        quarantine.read(version=base_version).select(*malformed_df.columns)
        if base_version.partitions
        else malformed_df.where("false")
    )
    quarantine.write(malformed_df.subtract(existing_df), base=base_version)


@contextmanager
def read_valid_documents(
    dump: ParsedDump, quarantine: StoredTable
) -> Iterator[DataFrame]:
    """Quarantine malformed lines and yield the valid documents, staging the dump so it is parsed only once."""
    with staged(dump.rows) as parsed_df:
        quarantine_unreadable(ParsedDump(parsed_df), quarantine)
        yield ParsedDump(parsed_df).documents()


def upsert_documents(
    lines_df: DataFrame,
    extract: DocumentExtract,
    target: MergeOnReadTable | StoredTable,
    quarantine: StoredTable,
    key: Key | None,
    window: TimeWindow = ALL_TIME,
    zone_label: str = LOCAL_ZONE_LABEL,
    mode: LoadMode = LoadMode.UPSERT,
) -> DataFrame:
    """Upsert each changed document's latest version, serializing nested values as JSON; return the stored table.

    Timestamps become strings with ``zone_label`` appended, without time zone conversion. Every JSON leaf is a
    string or null.
    """

    def stringify(value: Column, data_type: DataType) -> Column:
        if isinstance(data_type, TimestampNTZType):
            return format_with_zone_label(value, zone_label, "T")
        if isinstance(data_type, NESTED_TYPES):
            return to_json_string(convert_leaves(value, data_type, stringify))
        return null_if_missing(value, data_type).cast("string")

    keys = None if mode == LoadMode.APPEND else key_columns(key)
    with read_valid_documents(
        extract.changed(lines_df, window), quarantine
    ) as documents_df:
        df = _deduplicate_versions(
            nullify_markers(
                extract.chosen_fields(documents_df), spare=[extract.id_column]
            ),
            mode,
            keys,
        )
        fields_to_stringify = [
            schema_field
            for schema_field in df.schema
            if isinstance(schema_field.dataType, (TimestampNTZType, *NESTED_TYPES))
        ]
        df = df.withColumns(
            {
                schema_field.name: stringify(
                    quoted_col(schema_field.name), schema_field.dataType
                )
                for schema_field in fields_to_stringify
            }
        )
        _load(target, df, mode, keys)
    return target.read()


def bulk_load_documents(
    lines_df: DataFrame,
    extract: DocumentExtract,
    target: MergeOnReadTable | StoredTable,
    quarantine: StoredTable,
    key: Key,
    window: TimeWindow = ALL_TIME,
    list_columns: Sequence[str] = (),
    mode: LoadMode = LoadMode.IGNORE,
) -> DataFrame:
    """Load changed documents into a flat table and return it.

    Ignore mode keeps the first version of each key; replace mode keeps the last. Elements of ``list_columns`` are
    joined with ', ', other nested values are serialized as JSON, and timestamps at or before the epoch become null.
    """
    keys = None if mode == LoadMode.APPEND else key_columns(key)
    with read_valid_documents(
        extract.changed(lines_df, window), quarantine
    ) as documents_df:
        df = extract.chosen_fields(documents_df)
        df = df.withColumns(
            {name: join_elements(quoted_col(name)) for name in list_columns}
        )
        df = nullify_epoch_dates(
            nullify_markers(stringify_unsupported_types(df), spare=[extract.id_column])
        )
        _load(target, _deduplicate_versions(df, mode, keys), mode, keys)
    return target.read()


def load_document_items(
    lines_df: DataFrame, target: MergeOnReadTable, quarantine: StoredTable
) -> DataFrame:
    """Store one row per item of each document's latest version, and return the stored table.

    All existing items of a loaded document are replaced, so they are deleted if its latest version has none.
    """
    with read_valid_documents(
        parse_dump(lines_df, select_product_fields("items")), quarantine
    ) as documents_df:
        versions_df = documents_df.withColumnRenamed(DOCUMENT_ID, "document_id")
        latest_df = deduplicate_by_key(versions_df, "document_id", LINE_NO)
        items_df = latest_df.select(
            "document_id", posexplode("items").alias("index", "item")
        ).select(
            "document_id",
            (col("index") + 1).alias("position"),
            null_if_marker(col("item.sku")).alias("sku"),
            "item.qty",
            col("item.at").alias("item_at"),
        )
        target.replace_keys(versions_df.select("document_id").distinct(), items_df)
    return target.read()


def _load(
    target: MergeOnReadTable | StoredTable,
    df: DataFrame,
    mode: LoadMode,
    keys: Sequence[str] | None,
) -> None:
    if isinstance(target, StoredTable):
        load_unique(target, df, mode, keys)
    elif keys in (None, target.key):
        target.load(df, mode)
    else:
        raise ValueError(f"the target's key is {target.key}, not {keys}")


def _deduplicate_versions(
    df: DataFrame, mode: LoadMode, keys: Sequence[str] | None
) -> DataFrame:
    """Keep the first version of each key in ignore mode and the last otherwise. Without keys, keep all rows."""
    if keys:
        df = deduplicate_by_key(df, keys, LINE_NO, last=mode != LoadMode.IGNORE)
    return df.drop(LINE_NO)
