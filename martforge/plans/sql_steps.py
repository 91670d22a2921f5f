"""Run user-supplied SQL as job steps.

A statement is SQL text or the path of a ``.sql`` file. It can reference catalog tables and views as usual, or
DataFrames passed in ``tables`` as ``{name}``; in that case literal braces must be doubled. Parameters use ``?``
or ``:name`` markers and are bound by Spark, which prevents SQL injection through their values.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from pathlib import Path
from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession

from martforge.files import HadoopFileSystem
from martforge.functions.times import timestamp_ntz_literal
from martforge.periods import TimeWindow
from martforge.session import temporary_settings
from martforge.workspace import materialize

Statement = str | Path
Parameters = Mapping[str, Any] | Sequence[Any]
Tables = Mapping[str, DataFrame]
Output = TypeVar("Output")


def run_sql(
    spark: SparkSession,
    statement: Statement,
    parameters: Parameters | None = None,
    tables: Tables | None = None,
    handler: Callable[[DataFrame], Output] | None = None,
) -> DataFrame | Output:
    """Run one statement and return its uncollected DataFrame, or the result of passing it to ``handler`` if given."""
    if isinstance(parameters, Mapping):
        sql_args = {
            name: _to_sql_parameter(value) for name, value in parameters.items()
        }
    else:
        sql_args = [_to_sql_parameter(value) for value in parameters or ()]
    result_df = spark.sql(
        _resolve_sql_text(spark, statement), sql_args or None, **(tables or {})
    )
    return handler(result_df) if handler else result_df


def run_window_step(
    spark: SparkSession,
    step: Callable[[DataFrame], Output],
    sql_file: Statement,
    window: TimeWindow,
    tables: Tables | None = None,
) -> Output:
    """Run a SQL file with the window bound to ``:window_start`` and ``:window_end``; pass the result to ``step``."""
    bounds = {
        "window_start": window.start or datetime.min,
        "window_end": window.end or datetime.max,
    }
    return run_sql(spark, sql_file, bounds, tables, step)


def run_script(
    spark: SparkSession,
    statements: Sequence[Statement],
    database: str | None = None,
    settings: Mapping[str, str] | None = None,
    parameters: Mapping[str, Any] | None = None,
    tables: Tables | None = None,
) -> DataFrame:
    """Run each statement once, in order, stopping at the first failure; return the last statement's result.

    That result is materialized while the database and settings still apply. Both are restored afterwards.
    """
    if not statements:
        raise ValueError("the script has no statements")
    previous_database = spark.catalog.currentDatabase()
    with temporary_settings(spark, settings or {}):
        try:
            if database:
                spark.catalog.setCurrentDatabase(database)
            for statement in statements[:-1]:
                result_df = run_sql(spark, statement, parameters, tables)
                # Commands run eagerly, but queries are lazy, so force execution with a noop write.
                if not result_df.isLocal():
                    result_df.write.format("noop").mode("append").save()
            result_df = run_sql(spark, statements[-1], parameters, tables)
            return result_df if result_df.isLocal() else materialize(result_df)
        finally:
            spark.catalog.setCurrentDatabase(previous_database)


def _resolve_sql_text(spark: SparkSession, statement: Statement) -> str:
    if isinstance(statement, Path):
        return statement.read_text(encoding="utf-8")
    if statement.endswith(".sql") and "\n" not in statement:
        return (
            HadoopFileSystem(spark, statement).read_text(statement)
            if "://" in statement
            else _resolve_sql_text(spark, Path(statement))
        )
    return statement


def _to_sql_parameter(value: Any) -> Any:
    return (
        timestamp_ntz_literal(value)
        if isinstance(value, datetime) and value.tzinfo is None
        else value
    )
