"""Sanitize strings for loaders that do not support line breaks or NUL characters."""

from pyspark.sql import Column
from pyspark.sql.functions import array_join, lit, regexp_replace, replace

LINE_BREAKS_AND_TABS = r"[\r\n\t]+"
NUL = "\x00"


def flatten(text: Column, pattern: str = LINE_BREAKS_AND_TABS) -> Column:
    """Replace each match of ``pattern``, then each NUL, with a single space."""
    return replace(regexp_replace(text, pattern, " "), lit(NUL), lit(" "))


def sanitize_for_staging(text: Column) -> Column:
    """Replace NULs with spaces and remove carriage returns. Line feeds and tabs are preserved."""
    return replace(replace(text, lit(NUL), lit(" ")), lit("\r"))


def remove_nul_chars(text: Column) -> Column:
    return replace(text, lit(NUL))


def join_elements(elements: Column, separator: str = ", ") -> Column:
    """Join the non-null elements of an array into a string. Return null for a null array."""
    return array_join(elements.cast("array<string>"), separator)
