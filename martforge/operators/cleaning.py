"""Whole-table cleaning. Every step but ``profile_floats`` is a projection that needs no shuffle."""

from collections.abc import Callable, Mapping, Sequence
from enum import StrEnum
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    isnan,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    ShortType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from martforge.functions import text
from martforge.functions.encoding import stringify_value
from martforge.functions.missing import MISSING_MARKERS, null_if_epoch, null_if_missing
from martforge.functions.names import quoted_col, require_columns
from martforge.functions.numbers import try_cast_lossless, is_exact_int64, to_boolean
from martforge.session import create_small_dataframe

REJECTED = "rejected"

# Declared database types and the types that hold them; a tinyint may be unsigned, so it takes 16 bits.
CAST_TYPES = {
    "bigint": LongType(),
    "int": IntegerType(),
    "smallint": ShortType(),
    "tinyint": ShortType(),
    "boolean": BooleanType(),
    "bool": BooleanType(),
}

_FLOATS = (FloatType, DoubleType)
_TIMESTAMPS = (TimestampType, TimestampNTZType)
_LOADER_TYPES = (IntegralType, BooleanType, StringType, *_FLOATS, *_TIMESTAMPS)
_FLOAT_PROFILE_SCHEMA = "column_name string, missing_values long, whole_values long, other_values long, result_type string"


class TextRule(StrEnum):
    """How a loader needs line breaks and control characters treated."""

    FLATTEN = "flatten"
    """Each match of a pattern, by default a run of line breaks and tabs, and each NUL become a space."""
    STAGE = "stage"
    """Each NUL becomes a space and carriage returns are removed."""
    UPSERT = "upsert"
    """NUL characters are removed."""


def _convert_columns(
    rows: DataFrame,
    types: tuple[type, ...],
    convert: Callable[[Column, DataType], Column],
    spare: Sequence[str] = (),
) -> DataFrame:
    chosen = [
        field
        for field in rows.schema
        if isinstance(field.dataType, types) and field.name not in spare
    ]
    return rows.withColumns(
        {
            field.name: convert(quoted_col(field.name), field.dataType)
            for field in chosen
        }
    )


def clean_text(
    rows: DataFrame, rule: TextRule, pattern: str = text.LINE_BREAKS_AND_TABS
) -> DataFrame:
    """Apply a text rule to every text column. Nothing is trimmed, and nulls stay null."""
    clean = {
        TextRule.FLATTEN: lambda value: text.flatten(value, pattern),
        TextRule.STAGE: text.sanitize_for_staging,
        TextRule.UPSERT: text.remove_nul_chars,
    }[TextRule(rule)]
    return _convert_columns(rows, (StringType,), lambda value, _: clean(value))


def nullify_markers(
    rows: DataFrame, markers: Sequence[str] = MISSING_MARKERS, spare: Sequence[str] = ()
) -> DataFrame:
    """Turn marker texts and NaN into nulls, in every column but those to ``spare``."""
    return _convert_columns(
        rows, (StringType, *_FLOATS), partial(null_if_missing, markers=markers), spare
    )


def nullify_epoch_dates(rows: DataFrame) -> DataFrame:
    """Turn dates and times at or before 1970-01-01 00:00:00 into nulls. Numbers and text are left alone."""
    return _convert_columns(rows, (DateType, *_TIMESTAMPS), null_if_epoch)


def fill_defaults(rows: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    """Fill nulls from per-column SQL expressions, which see the row as it was before any was filled."""
    require_columns(rows, defaults)
    return rows.withColumns(
        {
            name: coalesce(quoted_col(name), expr(sql).cast(rows.schema[name].dataType))
            for name, sql in defaults.items()
        }
    )


def cast_columns(
    rows: DataFrame, casts: Mapping[str, str], strict: bool = True
) -> DataFrame:
    """Cast columns to the integers and booleans named in ``CAST_TYPES``, never truncating a value.

    A missing value gives null, or false for a boolean. A fraction, a value out of range or unreadable text
    is rejected: in strict mode it fails the job; otherwise it gives null, and a new column ``rejected``
    names the row's rejected columns, joined by commas.
    """
    require_columns(rows, casts)
    unknown = sorted(set(casts.values()) - CAST_TYPES.keys())
    if unknown:
        raise ValueError(
            f"cannot cast to {', '.join(unknown)}; choose from {', '.join(CAST_TYPES)}"
        )
    converted, rejections = {}, []
    for name, declared in casts.items():
        source = rows.schema[name].dataType
        target = CAST_TYPES[declared]
        value = null_if_missing(quoted_col(name), source)
        result = (
            to_boolean(value, source)
            if isinstance(target, BooleanType)
            else try_cast_lossless(value, source, target)
        )
        is_rejected = value.isNotNull() & result.isNull()
        complaint = concat(
            lit(f"{name} does not fit {declared}: "), value.cast("string")
        )
        converted[name] = (
            when(is_rejected, raise_error(complaint)).otherwise(result)
            if strict
            else result
        )
        rejections.append(when(is_rejected, name))
    if not strict:
        converted[REJECTED] = concat_ws(",", *rejections)
    return rows.withColumns(converted)


def stringify_unsupported_types(rows: DataFrame) -> DataFrame:
    """Turn every column that is not an integer, boolean, floating number, timestamp or text into text."""
    others = [
        field for field in rows.schema if not isinstance(field.dataType, _LOADER_TYPES)
    ]
    return rows.withColumns(
        {
            field.name: stringify_value(quoted_col(field.name), field.dataType)
            for field in others
        }
    )


def profile_floats(rows: DataFrame) -> DataFrame:
    """Count each floating column's missing, whole and other values, in one pass over the table.

    Tools without nullable integers turn an integer column with gaps into floats. So a column with missing
    values and otherwise only whole ones gets the ``result_type`` 'bigint'; any other stays 'double'.
    """
    names = [field.name for field in rows.schema if isinstance(field.dataType, _FLOATS)]
    tallies = [
        array(count_if(value.isNull() | isnan(value)), count_if(is_exact_int64(value)))
        for value in map(quoted_col, names)
    ]
    row_count, *counts = rows.agg(count("*"), *tallies).first()
    profile = []
    for name, (missing, whole) in zip(names, counts, strict=True):
        other = row_count - missing - whole
        profile.append(
            (
                name,
                missing,
                whole,
                other,
                "bigint" if missing and not other else "double",
            )
        )
    return create_small_dataframe(rows.sparkSession, profile, _FLOAT_PROFILE_SCHEMA)


def narrow_floats(rows: DataFrame, profile: DataFrame | None = None) -> DataFrame:
    """Store as nullable integers the floating columns that ``profile_floats`` finds to be integers."""
    profile = profile_floats(rows) if profile is None else profile
    names = [
        entry.column_name
        for entry in profile.collect()
        if entry.result_type == "bigint"
    ]
    return cast_columns(rows, dict.fromkeys(names, "bigint"))
