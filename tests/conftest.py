"""Shared fixtures. ``TEST_DATA_DIR`` points to the directory containing the sample tables for each scale factor."""

import os
from pathlib import Path

import pytest

from martforge.periods import Grain
from martforge.plans.warehouse import Warehouse
from martforge.session import build_session, create_small_dataframe
from martforge.sinks.table import StoredTable
from martforge.sources.tables import ParquetSource
from tests import shop_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a time zone with daylight saving time, to catch results that depend on the zone."""
    # Tests run thousands of small query plans once each, so using only the C1 JIT compiler is fastest.
    java_options = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    derby_log = (
        f"-Dderby.stream.error.file={tmp_path_factory.mktemp('derby') / 'derby.log'}"
    )
    os.environ["SPARK_SUBMIT_OPTS"] = " ".join(
        [java_options, derby_log, os.environ.get("SPARK_SUBMIT_OPTS", "")]
    )
    os.environ.setdefault("SPARK_MEM", "6g")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("martforge tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def shop(spark, tmp_path_factory):
    """Return a source of test transactions for one outlet, whose expected marts were calculated by hand."""
    return ParquetSource(
        spark,
        shop_tables.write_tables(tmp_path_factory.mktemp("shop"), shop_tables.SHOP),
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), Grain.DAY, buckets=4)


@pytest.fixture
def frame(spark):
    """Return a DataFrame factory, called as ``frame(schema, *rows)``."""
    return lambda schema, *rows: create_small_dataframe(spark, rows, schema)


@pytest.fixture
def break_writes(monkeypatch):
    """Simulate crashes: ``break_writes(name, times)`` makes the next ``times`` writes to the named table fail."""
    remaining_failures = {}
    original_write = StoredTable.write

    def flaky_write(table, *args, **kwargs):
        name = table.path.rpartition("/")[2]
        if remaining_failures.get(name):
            remaining_failures[name] -= 1
            raise OSError("the storage went away")
        original_write(table, *args, **kwargs)

    monkeypatch.setattr(StoredTable, "write", flaky_write)
    return lambda name, times=1: remaining_failures.update({name: times})
