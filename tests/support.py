"""Helpers for comparing DataFrames with rows, other DataFrames or DuckDB results, and for recording source reads."""

import math
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema


class SpySource:
    """Source wrapper that records the arguments of every ``table`` call."""

    def __init__(self, source):
        self.spark = source.spark
        self.check = source.check
        self._table = source.table
        self.requests = []

    def table(self, name, *args):
        self.requests.append((name, *args))
        return self._table(name, *args)


def _to_comparable(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else value
    if isinstance(value, dict):
        return tuple(map(_to_comparable, value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_to_comparable, value))
    return bytes(value) if isinstance(value, bytearray) else value


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Convert rows to a multiset, so that comparisons ignore order but count duplicates."""
    return Counter(
        map(_to_comparable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_rows(actual: DataFrame | Iterable, expected: DataFrame | Iterable) -> None:
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    extra = list((actual_rows - expected_rows).elements())
    missing = list((expected_rows - actual_rows).elements())
    if extra or missing:
        extra.sort(key=repr)
        missing.sort(key=repr)
        raise AssertionError(
            f"{len(extra)} unexpected rows: {extra[:3]}\n{len(missing)} missing rows: {missing[:3]}"
        )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each source table."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result_df`` has the same column names, types and rows as the DuckDB query result."""
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert result_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in expected_schema
    ]
    assert_rows(result_df, expected.to_pylist())
