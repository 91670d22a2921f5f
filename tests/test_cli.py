"""Tests for the CLI commands, run in the order a new deployment would use them."""

import json
import uuid

import pytest

from martforge import cli
from martforge.marts import compliments, tax
from martforge.marts.transactions import Transactions
from martforge.plans.config import Config
from tests.shop_tables import SHOP, make_correction, write_tables
from tests.support import assert_rows


@pytest.fixture
def config_file(tmp_path):
    tables = SHOP | {
        "transaction_updates": [
            make_correction(1, 1, "2023-10-02 09:15", 100, status="9")
        ]
    }
    settings = {
        "source": {"folder": write_tables(tmp_path / "source", tables)},
        "warehouse": {"root": str(tmp_path / "warehouse"), "grain": "month"},
    }
    (tmp_path / "config.json").write_text(json.dumps(settings))
    return str(tmp_path / "config.json")


def test_commands_share_one_warehouse(spark, config_file, tmp_path, capsys):
    for command in (
        "backfill tax --first 2023-10-01 --last 2023-10-31",
        "catch-up tax",
        "refresh",
        "absorb-late 2023-10-02",
        "release-months tax",
        "load tax_yearly --first 2023-01-01",
        "stream compliment",
        "sync-replica",
        "unused-paths --versions-kept 1",
        f"export tax_yearly {tmp_path}/out --format csv",
    ):
        cli.run(spark, cli.parse_options(["--config", config_file, *command.split()]))

    config = Config.from_file(spark, config_file)
    assert_rows(
        tax.YEARLY.plain(config.warehouse.read(tax.YEARLY)).select("transaction_value"),
        [(90,)],
    )
    assert config.warehouse.read(compliments.FACT).count() == 1
    assert_rows(config.replica().read().select("id"), [(1,), (2,), (3,)])
    stdout = capsys.readouterr().out
    assert (
        "part-0.csv" in stdout
        and "raw_mart_tax_report/_versions/0000000001.json" in stdout
    )


def test_loads_mart_from_jdbc_source_and_publishes_to_serving_database(
    spark, shop, tmp_path
):
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    expected = compliments.FACT.compute(Transactions(shop))
    for name in ("pos_transactions", "transaction_has_promo"):
        shop.table(name).write.jdbc(url, name)
    expected.where("false").write.jdbc(url, "served")
    settings = {
        "source": {"url": url},
        "warehouse": {"root": str(tmp_path / "warehouse")},
        "serving": {"url": url},
    }
    (tmp_path / "config.json").write_text(json.dumps(settings))

    for command in (
        "load compliment_fact --first 2023-10-02",
        "publish compliment_fact --table served",
    ):
        cli.run(
            spark,
            cli.parse_options(
                ["--config", str(tmp_path / "config.json"), *command.split()]
            ),
        )
    assert_rows(
        spark.read.jdbc(url, "served", properties={"preferTimestampNTZ": "true"}),
        expected,
    )


def test_last_option_requires_first_option():
    with pytest.raises(SystemExit):
        cli.parse_options(
            ["--config", "any.json", "backfill", "tax", "--last", "2023-10-31"]
        )


def test_rejects_unknown_config_key(spark):
    with pytest.raises(TypeError, match="retrys"):
        Config.from_settings(
            spark, {"source": {"folder": "a"}, "warehouse": {"root": "b"}, "retrys": 3}
        )
