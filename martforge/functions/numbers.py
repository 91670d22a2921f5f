"""Exact monetary arithmetic and lossless casts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, regexp_extract, rint, when
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
)

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"

_INTEGER_PATTERN = r"\A *([+-]?[0-9]+)(?:\.0+)? *\z"
_DATE_PATTERN = r"\A *[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}(?:[ T]|\z)"
_NON_ZERO_PATTERN = r"\A[^eE]*[1-9]"
_INT64_UPPER_BOUND = float(2**63)


def total(amount: Column | str) -> Column:
    """Sum monetary amounts exactly, ignoring nulls. Return 0 if there are no non-null values."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL_TYPE)


def to_cents_sql(amount: str) -> str:
    """Build SQL that converts an amount to integer cents, which Spark sums about twice as fast as decimals."""
    return f"CAST({amount} * 100 AS BIGINT)"


def multiply_cents_sql(amount: str, *quantities: str) -> str:
    """Build SQL for an amount times quantities, in cents. Uses decimal so an outlier cannot overflow and fail a scan."""
    return " * ".join([f"CAST({amount} * 100 AS DECIMAL(18,0))", *quantities])


def from_cents(cents_sql: str) -> Column:
    """Convert a SQL expression in cents to an exact decimal amount."""
    return expr(f"CAST(({cents_sql}) * 0.01 AS {AMOUNT_TYPE})")


def zero_if_null(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def is_exact_int64(value: Column) -> Column:
    """Check whether a floating-point value is an integer in the int64 range. False for NaN and infinities."""
    return (
        (value == rint(value))
        & (value >= -_INT64_UPPER_BOUND)
        & (value < _INT64_UPPER_BOUND)
    )


def null_unless_finite(value: Column) -> Column:
    return when(F.abs(value) < float("inf"), value)


def _is_lossless_float_cast(
    value: Column, source_type: DataType, converted: Column
) -> Column:
    if isinstance(source_type, StringType):
        int_value = regexp_extract(value, _INTEGER_PATTERN, 1).try_cast("bigint")
        in_range = (converted != 0) & null_unless_finite(
            converted
        ).isNotNull() | ~value.rlike(_NON_ZERO_PATTERN)
        return when(int_value.isNull(), in_range).otherwise(
            is_exact_int64(converted) & (converted.try_cast("bigint") == int_value)
        )
    if isinstance(source_type, IntegralType):
        return is_exact_int64(converted) & (converted.try_cast(source_type) == value)
    # Values like 0.1 have no exact floating-point representation, but still round-trip through a string.
    return (converted.try_cast(source_type) == value) | (
        converted.cast("string").try_cast(source_type) == value
    )


def try_cast_lossless(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    """Cast ``value`` to ``target_type``, returning null if it is malformed, out of range or would lose precision.

    A plain cast silently turns 2.5 into 2 and 1.005 into 1.01. Strings are cast to integers without an
    intermediate float, so '7.0' becomes 7 and values above 2^53 stay exact.
    """
    converted = value.try_cast(target_type)
    if isinstance(target_type, IntegralType) and isinstance(source_type, StringType):
        return regexp_extract(value, _INTEGER_PATTERN, 1).try_cast(target_type)
    if isinstance(target_type, IntegralType) and isinstance(
        source_type, FloatType | DoubleType
    ):
        return when(is_exact_int64(value), converted)
    if isinstance(target_type, IntegralType | DecimalType) and isinstance(
        source_type, NumericType
    ):
        return when(converted.try_cast(source_type) == value, converted)
    if isinstance(target_type, DecimalType) and isinstance(source_type, StringType):
        max_scale_type = DecimalType(38, 38 - target_type.precision + target_type.scale)
        may_lose_precision = value.rlike(rf"\.[0-9]{{{target_type.scale + 1}}}|[eE]")
        return when(
            ~may_lose_precision | (converted == value.try_cast(max_scale_type)), value
        ).try_cast(target_type)
    if isinstance(target_type, FloatType | DoubleType) and isinstance(
        source_type, NumericType | StringType
    ):
        return when(_is_lossless_float_cast(value, source_type, converted), converted)
    if isinstance(target_type, DateType) and isinstance(source_type, StringType):
        return when(
            value.rlike(_DATE_PATTERN) & value.try_cast("timestamp_ntz").isNotNull(),
            converted,
        )
    return converted


def to_boolean(value: Column, source_type: DataType) -> Column:
    """Cast to boolean: non-zero is true, zero or null is false. Non-numeric, non-boolean strings become null."""
    bool_value = value.try_cast("boolean")
    if isinstance(source_type, StringType):
        bool_value = coalesce(value.try_cast("double") != 0, bool_value)
    return when(value.isNull(), False).otherwise(bool_value)
