"""Tests for stored tables and keyed loads: the resulting rows, and which partitions and files stay unchanged."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error, when

from martforge.operators.merge import LoadMode, DuplicateKeyError
from martforge.periods import Grain
from martforge.sinks.loads import load, upsert_newer
from martforge.sinks.revised import MergeOnReadTable
from martforge.sinks.table import (
    ConcurrentLoadError,
    PartitionLayout,
    StoredTable,
    TableNotLoadedError,
)
from tests.support import assert_rows

SCHEMA = "id long, a string, day date"
FIRST = date(2023, 10, 1)
SECOND = date(2023, 10, 2)
LATER = date(2023, 11, 1)
INITIAL_ROWS = [(1, "x", FIRST), (2, "y", SECOND)]
KEYED_MODES = [LoadMode.UPSERT, LoadMode.IGNORE, LoadMode.REPLACE]


@pytest.fixture
def table(spark, frame, tmp_path):
    stored_table = StoredTable(
        spark, str(tmp_path / "a table, oddly named"), PartitionLayout.by_period("day")
    )
    stored_table.append(frame(SCHEMA, *INITIAL_ROWS))
    return stored_table


def list_data_files(table):
    return set(Path(table.path).rglob("*.parquet"))


@pytest.mark.parametrize(
    ("mode", "rows_of_the_shared_key"),
    [
        (LoadMode.APPEND, [(2, "y", SECOND), (2, None, None)]),
        (LoadMode.UPSERT, [(2, None, SECOND)]),
        (LoadMode.IGNORE, [(2, "y", SECOND)]),
        (LoadMode.REPLACE, [(2, None, None)]),
    ],
)
def test_load_modes_differ_only_on_key_conflict(
    table, frame, mode, rows_of_the_shared_key
):
    load(table, frame("a string, id int", (None, 2), ("z", 3)), mode, "id")
    assert_rows(
        table.read(), [(1, "x", FIRST), (3, "z", None), *rows_of_the_shared_key]
    )


@pytest.mark.parametrize(
    "layout",
    [
        PartitionLayout(),
        PartitionLayout.by_bucket(["id"], 3),
        PartitionLayout.by_period("day", Grain.MONTH),
    ],
)
def test_upsert_is_idempotent_for_every_partition_layout(
    spark, frame, tmp_path, layout
):
    stored_table = StoredTable(spark, str(tmp_path), layout)
    for rows in (
        INITIAL_ROWS,
        [(2, "moved", LATER), (3, "new", None)],
        [(2, "moved", LATER), (3, "new", None)],
    ):
        load(stored_table, frame(SCHEMA, *rows), LoadMode.UPSERT, "id")
    assert_rows(
        StoredTable(spark, str(tmp_path)).read(),
        [(1, "x", FIRST), (2, "moved", LATER), (3, "new", None)],
    )


def test_load_rewrites_only_partitions_containing_batch_keys(table, frame):
    version_before = table.version()
    load(table, frame(SCHEMA, (2, "moved", LATER)), LoadMode.UPSERT, "id")
    version_after = table.version()
    assert version_after.partitions == {"2023-10-01", "2023-11-01"}
    assert version_after.loads["2023-10-01"] == version_before.loads["2023-10-01"]


@pytest.mark.parametrize("mode", KEYED_MODES)
def test_unchanged_rows_do_not_trigger_rewrite(table, frame, mode):
    version = table.version()
    files = list_data_files(table)
    load(table, frame(SCHEMA, *INITIAL_ROWS), mode, "id")
    assert (table.version(), list_data_files(table)) == (version, files)
    load(table, frame(SCHEMA, INITIAL_ROWS[0], (2, None, SECOND)), mode, "id")
    assert (
        table.version().loads["2023-10-01"] == version.loads["2023-10-01"]
        and table.read().count() == 2
    )


@pytest.mark.parametrize("mode", LoadMode)
def test_empty_batch_is_noop(table, frame, mode):
    version = table.version()
    files = list_data_files(table)
    load(table, frame(SCHEMA), mode, "id")
    assert (table.version(), list_data_files(table)) == (version, files)


def test_failed_write_leaves_rows_and_files_unchanged(table, spark):
    files = list_data_files(table)
    failing_expr = when(col("id") == 99, raise_error("bad row")).otherwise("fine")
    with pytest.raises(Exception, match="bad row"):
        table.overwrite(spark.range(100, numPartitions=4).withColumn("a", failing_expr))
    assert_rows(table.read(), INITIAL_ROWS)
    assert list_data_files(table) == files


@pytest.mark.parametrize("mode", KEYED_MODES)
def test_keyed_load_requires_key(table, frame, mode):
    with pytest.raises(ValueError, match="key is required"):
        load(table, frame(SCHEMA), mode)


@pytest.mark.parametrize("mode", [LoadMode.APPEND, LoadMode.UPSERT])
def test_column_not_in_target_schema_raises(table, frame, mode):
    with pytest.raises(ValueError, match="no columns named extra"):
        load(table, frame("id long, extra int", (1, 1)), mode, "id")


def test_lossy_cast_raises(table, frame):
    with pytest.raises(Exception, match="id does not fit bigint: 2.5"):
        load(table, frame("id double", (2.5,)), LoadMode.APPEND)


def test_duplicate_key_without_order_by_raises(table, frame, spark, tmp_path):
    duplicates_df = frame("id long", (5,), (5,))
    new_table = StoredTable(spark, str(tmp_path / "new"))
    for target in (table, new_table):
        with pytest.raises(DuplicateKeyError):
            load(target, duplicates_df, LoadMode.UPSERT, "id")
    assert_rows(table.read(), INITIAL_ROWS)
    assert not new_table.is_loaded()


@pytest.mark.parametrize(
    ("mode", "winner"), [(LoadMode.IGNORE, "first"), (LoadMode.REPLACE, "last")]
)
def test_order_by_column_resolves_duplicate_keys_and_is_dropped(
    table, frame, mode, winner
):
    load(
        table,
        frame("id long, a string, seq int", (5, "last", 9), (5, "first", 1)),
        mode,
        "id",
        order_by="seq",
    )
    assert_rows(table.read(), [*INITIAL_ROWS, (5, winner, None)])


@pytest.mark.parametrize("mode", KEYED_MODES)
def test_composite_keys_containing_nulls_never_conflict(table, frame, mode):
    batch_df = frame(SCHEMA, (1, None, FIRST), (1, None, FIRST))
    for _ in range(2):
        load(table, batch_df, mode, ["id", "a"])
    assert_rows(table.read(), [*INITIAL_ROWS, *[(1, None, FIRST)] * 4])


def test_upsert_newer_overwrites_only_with_higher_sequence(spark, frame, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path))
    for rows in ([(1, "five", 5)], [(1, "seven", 7), (1, "six", 6)]):
        upsert_newer(
            stored_table, frame("id long, a string, seq long", *rows), "id", "seq"
        )
    version = stored_table.version()
    upsert_newer(
        stored_table,
        frame("id long, a string, seq long", (1, "straggler", 2), (1, "seven", 7)),
        "id",
        "seq",
    )
    assert_rows(stored_table.read(), [(1, "seven", 7)])
    assert stored_table.version() == version


@pytest.mark.parametrize("grain", Grain)
def test_replace_days_overwrites_only_target_days(spark, frame, tmp_path, grain):
    stored_table = StoredTable(
        spark, str(tmp_path), PartitionLayout.by_period("day", grain)
    )
    stored_table.append(frame(SCHEMA, *INITIAL_ROWS, (3, "z", LATER)))
    stored_table.replace_days(frame(SCHEMA, (4, "new", SECOND)), [SECOND, LATER])
    assert_rows(stored_table.read(), [(1, "x", FIRST), (4, "new", SECOND)])
    assert_rows(stored_table.read_days([FIRST]), [(1, "x", FIRST)])


def test_read_days_prunes_other_partitions(table):
    assert all("2023-10-02" in path for path in table.read_days([SECOND]).inputFiles())


def test_reads_have_snapshot_isolation(table, frame):
    snapshot_df = table.read()
    table.overwrite(frame(SCHEMA))
    assert_rows(snapshot_df, INITIAL_ROWS)
    assert table.read().isEmpty()


def test_write_based_on_stale_version_raises(table, frame):
    stale_version = table.version()
    table.append(frame(SCHEMA, (3, "z", FIRST)))
    with pytest.raises(ConcurrentLoadError):
        table.write(frame(SCHEMA), stale_version.partitions, stale_version)
    assert table.read().count() == 3


def test_read_before_first_completed_load_raises(spark, tmp_path):
    with pytest.raises(TableNotLoadedError):
        StoredTable(spark, str(tmp_path)).read()


def test_compaction_preserves_rows_and_leaves_old_directories_unreferenced(
    table, frame
):
    table.append(frame(SCHEMA, (3, "z", FIRST)))
    table.compact(max_loads=1)
    assert_rows(table.read(), [*INITIAL_ROWS, (3, "z", FIRST)])
    assert [Path(path).name for path in table.unused_paths(versions_kept=2)] == [
        "0000000001.json"
    ]
    unused_names = [Path(path).name for path in table.unused_paths(versions_kept=1)]
    assert unused_names == [
        "0000000001.json",
        "0000000002.json",
        *["_partition=2023-10-01"] * 2,
    ]


def test_merge_on_read_loads_small_batches_without_rewriting_base_table(
    spark, frame, tmp_path
):
    mor_table = MergeOnReadTable(spark, str(tmp_path / "revised"), ["id"], buckets=4)
    mor_table.load(frame(SCHEMA, *INITIAL_ROWS), LoadMode.UPSERT)
    mor_table.load(frame(SCHEMA, *INITIAL_ROWS), LoadMode.REPLACE)
    assert not list_data_files(mor_table.revisions)
    mor_table.load(
        frame("id int, a string", (1, None), (None, "keyless")), LoadMode.UPSERT
    )
    mor_table.load(frame("id long, a string", (2, "new")), LoadMode.REPLACE)
    mor_table.load(
        frame("id long, a string", (2, "ignored"), (3, "z")), LoadMode.IGNORE
    )
    assert_rows(
        mor_table.read(),
        [(1, None, FIRST), (2, "new", None), (3, "z", None), (None, "keyless", None)],
    )
    assert mor_table.folded.version().number == 1


def test_interrupted_merge_on_read_compaction_preserves_rows(
    spark, frame, tmp_path, break_writes
):
    mor_table = MergeOnReadTable(
        spark, str(tmp_path / "revised"), ["id"], buckets=4, fold_after=2
    )
    mor_table.load(frame(SCHEMA, *INITIAL_ROWS), LoadMode.UPSERT)
    rows = [(2, "twice", None), (2, "twice", None), (None, "keyless", None)]
    mor_table.replace_keys(frame("id long", (1,), (2,)), frame(SCHEMA, *rows))
    break_writes("revised_revisions")
    with pytest.raises(OSError):
        mor_table.fold()
    assert_rows(mor_table.read(), rows)
    mor_table.load(frame(SCHEMA, INITIAL_ROWS[0]), LoadMode.APPEND)
    assert not mor_table.revisions.version().partitions
    assert_rows(mor_table.read(), [INITIAL_ROWS[0], *rows])
