"""Tests for pipeline steps that run user-supplied SQL."""

import uuid
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from martforge.periods import TimeWindow
from martforge.plans.sql_steps import run_script, run_sql, run_window_step
from tests.support import assert_rows

TIME_ZONE_KEY = "spark.sql.session.timeZone"


@pytest.fixture
def database(spark, tmp_path):
    name = f"scratch_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path}'")
    return name


# Synthetic SQL injection payloads.
@pytest.mark.parametrize(
    "text",
    [
        "x' OR '1'='1",
        "'; DROP TABLE t; --",
        "\\' OR true",
        "? :name {t}",
        "${env:HOME}",
    ],
)
def test_parameters_are_bound_as_literals(spark, text):
    assert_rows(run_sql(spark, "SELECT :name", {"name": text}), [(text,)])
    assert_rows(
        run_sql(spark, "SELECT ? FROM {t}", [text], {"t": spark.range(1)}), [(text,)]
    )


@pytest.mark.parametrize(
    ("statement", "given"),
    [("SELECT :a, :b", {"a": 1}), ("SELECT ?, ?", [1]), ("SELECT :a", None)],
)
def test_unbound_parameter_raises(spark, statement, given):
    with pytest.raises(AnalysisException, match="UNBOUND_SQL_PARAMETER"):
        run_sql(spark, statement, given)


def test_handler_receives_full_result(spark):
    assert run_sql(spark, "SELECT * FROM range(5)", handler=lambda df: df.count()) == 5
    assert isinstance(run_sql(spark, "SELECT * FROM range(5)"), DataFrame)


def test_sql_file_is_reusable_across_time_windows(spark, frame, tmp_path):
    sql_file = tmp_path / "step.sql"
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    sql_file.write_text(
        "SELECT * FROM {times} WHERE at BETWEEN :window_start AND :window_end"
    )
    tables = {
        "times": frame("at timestamp_ntz", (datetime(2024, 3, 1),), (dst_gap_time,))
    }
    for path, window, expected_count in [
        (str(sql_file), TimeWindow(dst_gap_time, dst_gap_time), 1),
        (sql_file.as_uri(), TimeWindow(), 2),
    ]:
        assert (
            run_window_step(spark, lambda df: df.count(), path, window, tables)
            == expected_count
        )


def test_script_runs_each_statement_once_with_conf_overrides(spark, database):
    original_conf = spark.conf.getAll
    script = [
        "CREATE TABLE log (zone STRING) USING parquet",
        "SET spark.sql.ansi.enabled = false",
        "INSERT INTO log SELECT current_timezone()",
        "SELECT zone, CAST(zone AS INT) AS number FROM log",
    ]
    assert_rows(
        run_script(spark, script, database, {TIME_ZONE_KEY: "+07:00"}),
        [("+07:00", None)],
    )
    assert (spark.catalog.currentDatabase(), spark.conf.getAll) == (
        "default",
        original_conf,
    )


def test_script_stops_on_first_failure_and_restores_session(spark, database):
    original_time_zone = spark.conf.get(TIME_ZONE_KEY)
    script = [
        "CREATE TABLE log (n INT) USING parquet",
        "SELECT raise_error('stop here')",
        "INSERT INTO log VALUES (1)",
    ]
    with pytest.raises(Exception, match="stop here"):
        run_script(spark, script, database, {TIME_ZONE_KEY: "+07:00"})
    assert (spark.catalog.currentDatabase(), spark.conf.get(TIME_ZONE_KEY)) == (
        "default",
        original_time_zone,
    )
    assert spark.table(f"{database}.log").isEmpty()
