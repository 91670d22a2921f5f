"""Tests for data cleaning, schema alignment, extract transfers and replica maintenance."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from martforge.functions.numbers import try_cast_lossless
from martforge.operators import cleaning
from martforge.operators.joins import exclude_by_key_list, filter_by_key_list
from martforge.operators.merge import LoadMode
from martforge.operators.projection import align_to_schema
from martforge.periods import local_now
from martforge.plans.config import Config
from martforge.plans.header_history import record_corrections, get_or_create_history
from martforge.plans.nightly import run_replicas
from martforge.plans.replica import SyncCounts, find_drift, repair_replica, sync_replica
from martforge.plans.transfer import (
    CleaningSteps,
    audited_load,
    transfer,
    transfer_to_files,
)
from martforge.queries.loads import load_audit
from martforge.sources.extract import Extract
from martforge.sources.tables import ParquetSource
from tests.shop_tables import DAY, NEXT_DAY, make_correction, write_tables
from tests.support import assert_rows, connect_duckdb


def test_clean_text_applies_pattern_to_all_string_columns_regardless_of_name(frame):
    df = frame("`a.b` string, `c d` string, n int", ("x--y\0", None, 1))
    assert_rows(
        cleaning.clean_text(df, cleaning.TextRule.FLATTEN, "-+"), [("x y ", None, 1)]
    )


@pytest.mark.parametrize(
    ("kind", "value"),
    [("string", "2.5"), ("string", "32768"), ("double", 1.5), ("long", 2**40)],
)
def test_strict_cast_raises_instead_of_truncating(frame, kind, value):
    with pytest.raises(Exception, match="n does not fit tinyint"):
        cleaning.cast_columns(frame(f"n {kind}", (value,)), {"n": "tinyint"}).collect()


def test_narrow_floats_only_casts_integral_columns_with_missing_values(frame):
    df = frame(
        "gaps double, fraction double, full double",
        (1.0, 1.5, 1.0),
        (float("nan"), None, 2.0),
    )
    narrowed_df = cleaning.narrow_floats(df)
    assert narrowed_df.dtypes == [
        ("gaps", "bigint"),
        ("fraction", "double"),
        ("full", "double"),
    ]
    assert_rows(narrowed_df, [(1, 1.5, 1.0), (None, None, 2.0)])


def test_cleaning_steps_apply_in_order(frame):
    df = frame(
        "name string, n string, stock double, day date, junk int",
        ("None", "7.0\t", None, DAY, 1),
    )
    steps = CleaningSteps(
        ["junk"],
        r"\t",
        {"name": "'unnamed'"},
        narrow_floats=True,
        casts={"n": "int"},
        stringify=True,
    )
    assert_rows(steps.apply(df), [("unnamed", 7, None, "2023-10-02")])


def test_cleaning_steps_reject_unknown_columns(frame):
    for steps in (
        CleaningSteps(drop=["typo"]),
        CleaningSteps(defaults={"typo": "0"}),
        CleaningSteps(casts={"typo": "int"}),
    ):
        with pytest.raises(ValueError, match="typo"):
            steps.apply(frame("id long"))


@pytest.mark.parametrize("value", [Decimal("1.005"), Decimal("1000")])
def test_align_to_schema_rejects_decimals_exceeding_precision_or_scale(frame, value):
    with pytest.raises(Exception, match="does not fit"):
        align_to_schema(
            frame("total decimal(9,3)", (value,)),
            StructType.fromDDL("total decimal(5,2)"),
        ).collect()


@pytest.mark.parametrize(
    ("source", "target", "misfits", "fits"),
    [
        ("double", "float", [1e300, 1e-300, 0.123456789], [0.1, 0.5, float("nan")]),
        ("bigint", "double", [2**53 + 1, 2**63 - 1], [2**53, 2**60, -7]),
        (
            "decimal(20,2)",
            "double",
            [Decimal("12345678901234567.25")],
            [Decimal("0.10")],
        ),
        (
            "string",
            "double",
            ["1e400", "1e-400", "9007199254740993"],
            ["0.10000000000000001", "0e9", "7", "Infinity"],
        ),
        (
            "string",
            "date",
            ["2023-10-02 garbage", "2023", "2023-02-30"],
            ["2023-10-02", "2023-10-02 09:15:00"],
        ),
    ],
)
def test_floating_point_and_date_casts_reject_unrepresentable_values(
    frame, source, target, misfits, fits
):
    df = frame(f"v {source}", *zip(misfits + fits))
    target_schema = StructType.fromDDL(f"v {target}")
    cast_col = try_cast_lossless(
        df.v, df.schema["v"].dataType, target_schema["v"].dataType
    )
    assert_rows(df.where(cast_col.isNull()), zip(misfits))
    with pytest.raises(Exception, match="does not fit"):
        align_to_schema(df, target_schema).collect()


def test_key_lists_ignore_duplicates_and_nulls(frame):
    df = frame("n int", (1,), (2,), (None,))
    keys_df = frame("other int", (1,), (1,), (None,))
    assert_rows(filter_by_key_list(df, "n", keys_df), [(1,)])
    assert_rows(exclude_by_key_list(df, "n", keys_df), [(2,), (None,)])
    assert_rows(filter_by_key_list(df, "n", frame("other int")), [])


def test_key_list_requires_one_value_per_key_column(frame):
    with pytest.raises(ValueError, match="values per entry"):
        filter_by_key_list(frame("a int, b int"), ["a", "b"], frame("a int"))


def test_transfer_leaves_target_unchanged_on_cast_failure(frame, warehouse):
    target = warehouse.plain_table("stock")
    steps = CleaningSteps(casts={"units": "int"})
    transfer(
        frame("id long, units string", (1, "3")), target, LoadMode.REPLACE, "id", steps
    )
    with pytest.raises(Exception, match="units does not fit"):
        transfer(
            frame("id long, units string", (1, "4"), (2, "some")),
            target,
            LoadMode.REPLACE,
            "id",
            steps,
        )
    assert_rows(target.read(), [(1, 3)])


def test_audited_load_counts_extracted_rows_and_records_empty_loads(frame, warehouse):
    audit_table = warehouse.plain_table("audit")
    target = warehouse.plain_table("target")
    assert audited_load("nothing", frame("id long, seq int"), target, audit_table) == 0
    assert not target.version().partitions
    audited_load(
        "twice",
        frame("id long, seq int", (1, 1), (1, 2)),
        target,
        audit_table,
        LoadMode.UPSERT,
        "id",
        "seq",
    )
    assert_rows(
        audit_table.read().select("table_name", "num_row"),
        [("nothing", 0), ("twice", 2)],
    )


def test_load_audit_records_row_counts_and_local_times_for_sample_tables(
    spark, sample_dir
):
    audit_rows = load_audit(spark, sample_dir).collect()
    assert len(audit_rows) == 7
    for row in audit_rows:
        assert [(row.num_row,)] == connect_duckdb(sample_dir).sql(
            f"SELECT count(*) FROM {row.table_name}"
        ).fetchall()
        assert (
            timedelta(0)
            <= timedelta(milliseconds=row.duration)
            <= local_now() - row.actdate
            < timedelta(hours=1)
        )


def test_repair_replica_uses_midnight_boundaries_and_requires_key(shop, warehouse):
    master_df = shop.table("m_item_attribute")
    replica = Config(shop, warehouse).replica()
    version = replica.version()
    with pytest.raises(ValueError, match="key is required"):
        repair_replica(master_df, replica, [], DAY, NEXT_DAY)
    repair_replica(master_df, replica, "id", date(2020, 1, 1), DAY)
    assert replica.version() == version
    repaired_df = repair_replica(master_df, replica, "id", DAY, NEXT_DAY).select(
        "id", "name", "synced_at"
    )
    assert_rows(
        repaired_df,
        [(1, "large", datetime(2023, 10, 2, 9)), (2, "iced", None), (9, "gone", None)],
    )


def test_sync_replica_is_atomic_and_leaves_no_drift(shop, warehouse, break_writes):
    master_df = shop.table("m_item_attribute")
    replica = Config(shop, warehouse).replica()
    now = datetime(2024, 3, 11)
    break_writes("m_item_attribute_replica")
    with pytest.raises(OSError):
        sync_replica(master_df, replica, "id", now)
    assert sync_replica(master_df, replica, "id", now) == SyncCounts(
        inserted=2, updated=1, deleted=1
    )
    assert find_drift(master_df, replica.read(), "id").isEmpty()
    version = replica.version()
    assert sync_replica(master_df, replica, "id", now) == SyncCounts(0, 0, 0)
    assert replica.version() == version


def test_transfer_to_files_filters_cleans_and_overwrites(shop, frame, tmp_path):
    def export(txn_ids, replace=False, pattern="N"):
        columns = [
            "id_transaction",
            "transaction_tgl",
            "transaction_no_nota",
            "transaction_refund",
            "status",
        ]
        key_lists = {"id_transaction": frame("id long", *zip(txn_ids))}
        extract = Extract(
            "pos_transactions",
            "transaction_tgl",
            columns,
            {"transaction_purpose": "5"},
            key_lists,
        )
        steps = CleaningSteps(
            ["status"],
            pattern,
            casts={"transaction_refund": "boolean", "transaction_no_nota": "int"},
        )
        return transfer_to_files(
            shop, extract, f"{tmp_path}/t_", steps, [DAY, NEXT_DAY], "csv", ";", replace
        )

    assert_rows(
        export([2, 5, 7]).select("destination"),
        [("t_2023-10-02.csv",), ("t_2023-10-03.csv",)],
    )
    [part_file] = (tmp_path / "t_2023-10-02.csv").glob("part-*")
    with pytest.raises(FileExistsError):
        export([1])
    with pytest.raises(Exception, match="does not fit"):
        export([1], replace=True, pattern="X")
    assert part_file.read_text() == "2;2023-10-02 09:45:00.000000;2;true\n"
    assert_rows(export([1], replace=True).select("id_transaction"), [(1,)])
    assert not (tmp_path / "t_2023-10-03.csv").exists()


def test_run_replicas_loads_configured_tables_and_isolates_task_failures(
    spark, frame, tmp_path, break_writes
):
    prices = [
        ("a\0", 1, datetime(2023, 10, 2)),
        ("a", 2, datetime(2023, 10, 3)),
        ("b", 3, datetime(2023, 10, 4)),
    ]
    frame("code string, price int, changed timestamp_ntz", *prices).write.parquet(
        f"{tmp_path}/prices.parquet"
    )
    base_task = {
        "extract": {"table": "prices", "time_column": "changed"},
        "key": "code",
        "order_by": "changed",
    }
    settings = {
        "source": {"folder": str(tmp_path)},
        "warehouse": {"root": f"{tmp_path}/w"},
        "retry_delay_seconds": 0,
    }
    tasks = [
        base_task | {"name": name, "target": name} for name in ("failing", "sound")
    ]
    config = Config.from_settings(spark, settings | {"replicas": tasks})

    break_writes("failing", times=2)
    with pytest.raises(OSError):
        run_replicas(config, DAY, NEXT_DAY)
    assert (
        config.replica("sound").is_loaded()
        and not config.replica("failing").is_loaded()
    )
    break_writes("failing")
    for replica_df in run_replicas(config, DAY, NEXT_DAY).values():
        assert_rows(replica_df, [prices[1]])
    with pytest.raises(ValueError, match="key is required"):
        Config.from_settings(spark, settings | {"replicas": [tasks[0] | {"key": None}]})


def test_late_correction_is_inserted_into_history_in_order(
    spark, shop, warehouse, tmp_path
):
    updates = 2 * [
        make_correction(9, 1, "2023-11-09", 90),
        make_correction(4, 1, "2023-10-04", 40),
    ]
    updates.append(make_correction(5, 99, "2023-10-05", 50))
    updates_df = ParquetSource(
        spark, write_tables(tmp_path, {"transaction_updates": updates})
    ).table("transaction_updates")
    history = get_or_create_history(
        warehouse, shop.table("pos_transactions").where("id_transaction = 1")
    )
    record_corrections(history, updates_df.where("update_id = 9"))
    versions_df = record_corrections(history, updates_df).select(
        "version_no", "transaction_total", "valid_to", "is_current"
    )
    expired_versions = [
        (1, 100, datetime(2023, 10, 4), False),
        (2, 40, datetime(2023, 11, 9), False),
    ]
    assert_rows(
        versions_df, [*expired_versions, (3, 90, None, True), (1, 50, None, True)]
    )
    version = history.version()
    record_corrections(history, updates_df)
    assert history.version() == version
