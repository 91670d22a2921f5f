"""Encode binary data, identifiers and other values for text-based formats."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    base64,
    conv,
    length,
    lit,
    lpad,
    ltrim,
    md5,
    regexp_replace,
    replace,
    when,
)
from pyspark.sql.types import BinaryType, DataType

from martforge.functions.nested import NESTED_TYPES, to_json_string


def to_base64(data: Column) -> Column:
    """Encode as standard padded base64, removing the line breaks that Spark inserts in long values."""
    return replace(base64(data), lit("\r\n"))


def bytes_to_unsigned_int(data: Column) -> Column:
    """Decode bytes as an unsigned big-endian integer. Return 0 for empty input and null on bigint overflow."""
    hex_digits = ltrim(F.hex(data), lit("0"))
    return when(
        length(hex_digits) <= 16,
        conv(lpad(hex_digits, 16, "0"), 16, 10).try_cast("bigint"),
    )


def deterministic_uuid(key: Column) -> Column:
    """Generate a name-based UUID from ``key`` that is stable across reruns and task retries."""
    return regexp_replace(
        md5(key.cast("string")), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )


def stringify_value(value: Column, data_type: DataType) -> Column:
    """Convert a value to a string, using base64 for binary and JSON for nested types. Nulls are preserved."""
    if isinstance(data_type, BinaryType):
        return to_base64(value)
    if isinstance(data_type, NESTED_TYPES):
        return to_json_string(value)
    return value.cast("string")
