"""Load a document collection with no declared schema from successive dump folders."""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    create_map,
    explode,
    lit,
    map_keys,
    regexp_extract,
    regexp_replace,
    when,
)

from martforge.functions import strict_json
from martforge.functions.missing import MISSING_MARKERS
from martforge.operators.merge import LoadMode, deduplicate_by_key
from martforge.operators.projection import DOCUMENT_ID
from martforge.plans.documents import LOCAL_ZONE_LABEL, read_valid_documents
from martforge.sinks.revised import MergeOnReadTable
from martforge.sinks.table import StoredTable
from martforge.sources.documents import (
    CELLS,
    LINE_NO,
    MARKED_TIMESTAMP_PATTERN,
    MAX_COLUMNS,
    parse_any_fields,
    read_dump_files,
)

_FIELD_MAPPING_KEY = "columns_of_fields"


def get_field_mapping(target: MergeOnReadTable) -> dict[str, str]:
    """Return the field-to-column mapping for all fields loaded so far."""
    return target.notes.get(_FIELD_MAPPING_KEY, {DOCUMENT_ID: DOCUMENT_ID})


def _extend_field_mapping(
    field_mapping: Mapping[str, str], fields: Iterable[str]
) -> dict[str, str]:
    """Map new fields to valid column names, appending underscores to resolve case-insensitive collisions."""
    field_mapping = dict(field_mapping)
    used_names = {name.lower() for name in field_mapping.values()}
    for field in sorted(
        set(fields) - field_mapping.keys(), key=lambda name: (not name.islower(), name)
    ):
        name = re.sub(r"\W", "_", field).lstrip("_") or "field"
        while name.lower() in used_names:
            name += "_"
        field_mapping[field] = name
        used_names.add(name.lower())
    return field_mapping


def _stringify_value(value: Column, zone_label: str) -> Column:
    """Convert a field value to a string. Nested values become JSON in which every leaf is stringified or null."""
    string_marker = strict_json.STRING_MARKER
    value_with_zone = regexp_replace(
        value, MARKED_TIMESTAMP_PATTERN, f'"{string_marker}$1{zone_label}"'
    )
    missing_pattern = (
        rf'(?<=[\[,:])"{string_marker}(?:{"|".join(MISSING_MARKERS)})"(?=[,\]}}])'
    )
    return (
        when(value.isin(*(string_marker + marker for marker in MISSING_MARKERS)), None)
        .when(~value.rlike(r"\A[\[{]"), strict_json.as_text(value))
        .when(
            value.rlike(rf"\A{MARKED_TIMESTAMP_PATTERN}\z"),
            concat(regexp_extract(value, MARKED_TIMESTAMP_PATTERN, 1), lit(zone_label)),
        )
        .otherwise(
            strict_json.stringify_leaves(
                regexp_replace(value_with_zone, missing_pattern, "null")
            )
        )
    )


def load_dump_folder(
    folder: str,
    target: MergeOnReadTable,
    quarantine: StoredTable,
    zone_label: str = LOCAL_ZONE_LABEL,
) -> DataFrame:
    """Upsert one dump, keeping the last line per ``target.key``, and return the stored table.

    Each top-level field of any valid line becomes a string column. New columns are committed together with their rows.
    Timestamps get a ``zone_label`` suffix, numbers keep their formatting and missing-value markers become null.
    Malformed lines go to ``quarantine`` with their dump and position. Reloading the latest dump is idempotent.
    """
    lines = read_dump_files(quarantine.spark, folder)
    with read_valid_documents(
        parse_any_fields(lines, lambda value: _stringify_value(value, zone_label)),
        quarantine,
    ) as documents:
        field_rows = (
            documents.select(explode(map_keys(CELLS))).distinct().take(MAX_COLUMNS + 1)
        )
        field_mapping = _extend_field_mapping(
            get_field_mapping(target), (row[0] for row in field_rows)
        )
        if len(field_mapping) > MAX_COLUMNS:
            raise ValueError(
                f"the documents have more than {MAX_COLUMNS} fields; declare the ones to read"
            )
        field_columns = [
            col(CELLS)[field].alias(name)
            for field, name in field_mapping.items()
            if field != DOCUMENT_ID
        ]
        batch_df = documents.select(
            DOCUMENT_ID, *field_columns, col(LINE_NO).alias("_line")
        )
        target.load(
            deduplicate_by_key(batch_df, target.key, "_line").drop("_line"),
            LoadMode.REPLACE,
            {_FIELD_MAPPING_KEY: field_mapping},
        )
    return target.read()


def read_non_null_cells(target: MergeOnReadTable) -> DataFrame:
    """Unpivot the table to ``_id, field_name, value`` rows, dropping nulls."""
    map_args = [
        arg
        for field, name in get_field_mapping(target).items()
        for arg in (lit(field), col(name))
    ]
    return (
        target.read()
        .select(
            DOCUMENT_ID, explode(create_map(*map_args)).alias("field_name", "value")
        )
        .dropna()
    )
