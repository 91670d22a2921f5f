"""UTC conversion and formatting for wall-clock timestamps (``TIMESTAMP_NTZ``).

``date_format`` and ``date_trunc`` convert through the session time zone, which shifts timestamps that
fall in a daylight-saving gap. This module avoids them, so results are independent of the session time zone.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_part,
    expr,
    lit,
    replace,
    rpad,
    substring_index,
    timestamp_add,
    trunc,
    unix_micros,
    when,
)

from martforge.periods import LOCAL_OFFSET_HOURS

SECONDS_PER_DAY = 86_400

_EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal; ``lit`` would interpret ``timestamp`` in the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(' ')}'")


def add_hours(timestamp: Column, hours: int) -> Column:
    return timestamp + expr(f"INTERVAL '{hours:d}' HOUR")


def to_utc(local_time: Column, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Convert a local wall-clock timestamp to UTC."""
    return add_hours(local_time, -offset_hours)


def instant_to_utc_ntz(instant: Column) -> Column:
    """Convert a time-zone-aware timestamp to a ``TIMESTAMP_NTZ`` in UTC."""
    return timestamp_add(
        "MICROSECOND", unix_micros(instant), timestamp_ntz_literal(_EPOCH)
    )


def month_start(timestamp: Column | str) -> Column:
    return trunc(timestamp, "month")


def _microseconds(timestamp: Column) -> Column:
    return (date_part(lit("SECOND"), timestamp) * 1_000_000).cast("bigint") % 1_000_000


def truncate_to_seconds(timestamp: Column) -> Column:
    """Drop the fractional seconds from ``timestamp``."""
    return timestamp_add("MICROSECOND", -_microseconds(timestamp), timestamp)


def format_timestamp(timestamp: Column) -> Column:
    """Text like '2023-10-02 09:15:00', with six fraction digits only if the fraction is not zero."""
    text = timestamp.cast("string")
    return when(
        text.contains("."), rpad(text, len("2023-10-02 09:15:00.000000"), "0")
    ).otherwise(text)


def format_with_zone_label(
    timestamp: Column, zone_label: str, separator: str = " "
) -> Column:
    """Format ``timestamp`` truncated to seconds and append ``zone_label``, without converting time zones."""
    truncated = substring_index(timestamp.cast("string"), ".", 1)
    return concat(replace(truncated, lit(" "), lit(separator)), lit(zone_label))


def format_time_of_day(seconds: Column) -> Column:
    """Format seconds since midnight like '09:15:00'. Return null for values outside a single day."""
    timestamp = timestamp_add("SECOND", seconds, timestamp_ntz_literal(_EPOCH))
    return when(
        seconds.between(0, SECONDS_PER_DAY - 1),
        substring_index(timestamp.cast("string"), " ", -1),
    )
