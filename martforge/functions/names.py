"""Helpers for column names that may contain dots, spaces or backticks."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quoted_col(name: str) -> Column:
    """Return the top-level column with this literal name."""
    return col(quote_identifier(name))


def make_unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Append underscores to ``name`` until it does not collide with a column in any of the DataFrames."""
    existing_columns = {column.lower() for df in dfs for column in df.columns}
    while name in existing_columns:
        name += "_"
    return name


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``ValueError`` for columns missing from ``df``. Use where Spark would silently skip or add them."""
    existing_columns = set(df.columns)
    missing_columns = [name for name in columns if name not in existing_columns]
    if missing_columns:
        raise ValueError(f"no such columns: {', '.join(missing_columns)}")
