"""Normalize the missing-value markers used by source systems to null."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import isnan, lit, timestamp_seconds, when
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType, TimestampType

# Strings that represent a missing value when matched exactly.
MISSING_MARKERS = ("", "None", "nan", "NaT")


def null_if_marker(text: Column, markers: Sequence[str] = MISSING_MARKERS) -> Column:
    """Replace markers with null. Matching is exact and case-sensitive, so 'Nonetheless' and ' nan' are unchanged."""
    return when(~text.isin(*markers), text)


def null_if_missing(
    value: Column, data_type: DataType, markers: Sequence[str] = MISSING_MARKERS
) -> Column:
    """Replace marker strings and NaN with null. Values of other types are unchanged."""
    if isinstance(data_type, StringType):
        return null_if_marker(value, markers)
    if isinstance(data_type, FloatType | DoubleType):
        return when(~isnan(value), value)
    return value


def null_if_epoch(moment: Column, data_type: DataType) -> Column:
    """Return null for dates and timestamps at or before the Unix epoch, which sources use to mean "never"."""
    epoch = (
        timestamp_seconds(lit(0))
        if isinstance(data_type, TimestampType)
        else lit("1970-01-01")
    )
    return when(moment > epoch.cast(data_type), moment)
