"""Tests for the query plan properties that determine whether jobs scale on a large cluster."""

import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, input_file_name, lit, nullif

from martforge.marts import compliments, sales, tax
from martforge.marts.transactions import LINE_ID, Transactions
from martforge.operators import joins
from martforge.operators.ancestry import find_roots
from martforge.operators.id_scope import IdScope
from martforge.operators.merge import deduplicate_by_key
from martforge.operators.windows import in_window
from martforge.periods import TimeWindow
from martforge.sinks import loads
from martforge.sources.tables import ParquetSource
from martforge.workspace import create_scratch_folder, get_shared_root, staged
from tests.shop_tables import DAY, make_header, write_tables
from tests.support import assert_rows


@pytest.fixture
def plan_of(capsys):
    """Provide ``plan_of(df)``, which returns a DataFrame's physical plan as text."""

    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def broadcasts_of_load(plan_of, monkeypatch):
    """Provide a function that loads a batch keyed on ``id`` and returns the join types planned as broadcast joins."""

    def load_and_capture_broadcasts(table, batch_df, mode):
        plans = []

        def with_plan_capture(write):
            return lambda df, *args, **kwargs: plans.append(
                plan_of(df, "simple")
            ) or write(df, *args, **kwargs)

        monkeypatch.setattr(loads, "staged", with_plan_capture(staged))
        monkeypatch.setattr(table, "write", with_plan_capture(table.write))
        loads.load_unique(table, batch_df, mode, "id")
        return set(re.findall(r"BroadcastHashJoin .*, (\w+), Build", "".join(plans)))

    return load_and_capture_broadcasts


@pytest.fixture
def hot_rows(spark):
    """Return a DataFrame with a third of its rows on one key, in a session with kilobyte-scale AQE skew thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    return session.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) key", "md5(string(id)) payload"
    )


@pytest.mark.parametrize(
    "fact", [sales.FACT, tax.FACT, compliments.FACT], ids=lambda fact: fact.job
)
def test_windowed_fact_pushes_down_range_filter_to_every_scan(shop, plan_of, fact):
    headers_df = shop.table("pos_transactions").where(
        in_window("transaction_tgl", TimeWindow.of_days(DAY))
    )
    plan = plan_of(fact.compute(Transactions(shop, headers_df)))
    pushed_filters = re.findall(r"PushedFilters: .*", plan)
    assert len(pushed_filters) == plan.count("ReadSchema: ") and all(
        "GreaterThanOrEqual" in filters for filters in pushed_filters
    )
    assert not re.search("Python|CartesianProduct|NestedLoop|updatedate", plan)


def test_only_bloom_filter_is_broadcast_when_ids_exceed_limit(
    hot_rows, plan_of, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ID_LIMIT", 10)
    filtered_df = IdScope(hot_rows.sparkSession.range(0, 100, 2), "id").keep(
        hot_rows, "key"
    )
    broadcast_subplans = re.findall(
        r"BroadcastExchange.*\n((?:.*\n){1,2})", plan_of(filtered_df, "simple")
    )
    assert len(broadcast_subplans) == 1 and "bit_or" in broadcast_subplans[0]
    assert filtered_df.count() == hot_rows.where("key < 100 AND key % 2 = 0").count()


def test_ids_over_limit_use_sort_merge_join_despite_small_size_estimate(
    spark, plan_of, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ID_LIMIT", 10)
    ids_df = spark.range(100).selectExpr("nullif(id % 50 * 2, 0) AS id")
    df = spark.range(300).selectExpr("id AS payload", "int(nullif(id % 150, 4)) AS key")
    filtered_df = IdScope(ids_df, "id").keep(df, "key")
    assert_rows(filtered_df, df.where("key BETWEEN 2 AND 98 AND key % 2 = 0"))
    assert re.search(
        "SortMergeJoin.*LeftSemi",
        plan_of(filtered_df, "simple").partition("Initial Plan")[0],
    )


def test_nothing_is_broadcast_for_millions_of_ids(spark, plan_of):
    filtered_df = IdScope(spark.range(0, 4_400_000, 2), "id").keep(
        spark.range(-3, 8), "id"
    )
    assert_rows(filtered_df, zip([0, 2, 4, 6]))
    assert "Broadcast" not in plan_of(filtered_df, "simple")


def test_windowed_tax_fact_broadcasts_fewer_rows_than_line_count(
    spark, tmp_path, monkeypatch
):
    tables = {
        "pos_transactions": [make_header(1, "2023-10-02", 1)],
        "transaction_detail": [(1, 1)],
    }
    source_dir = write_tables(tmp_path, tables)
    lines_path = str(tmp_path / "many_lines")
    line_template_df = (
        ParquetSource(spark, source_dir).table("transaction_detail").drop(LINE_ID)
    )
    spark.range(300_000).toDF(LINE_ID).crossJoin(line_template_df).write.parquet(
        lines_path
    )
    source = ParquetSource(spark, source_dir, {"transaction_detail": lines_path})
    broadcast_row_counts = []
    original_broadcast = broadcast
    monkeypatch.setattr(
        F,
        "broadcast",
        lambda df: broadcast_row_counts.append(df.count()) or original_broadcast(df),
    )
    transactions = Transactions(source, source.table("pos_transactions"))
    assert_rows(
        tax.line_taxes(transactions).select("id_transaction", "line_count"),
        [(1, 300_000)],
    )
    assert max(broadcast_row_counts) <= 131_072


@pytest.mark.parametrize("size, is_broadcast", [(100, True), (150_000, False)])
def test_change_detection_broadcasts_only_small_batches(
    spark, warehouse, broadcasts_of_load, size, is_broadcast
):
    table = warehouse.plain_table("facts")
    table.append(spark.range(-5, 5).selectExpr("id", "'old' AS state"))
    batch_df = spark.range(size).selectExpr("id", "'new' AS state")
    assert ("Inner" in broadcasts_of_load(table, batch_df, "replace")) == is_broadcast
    assert_rows(table.read().groupBy("state").count(), [("old", 5), ("new", size)])


@pytest.mark.parametrize(
    "mode, winner", [("replace", "new"), ("upsert", "new"), ("ignore", "old")]
)
def test_load_broadcasts_only_key_filter_when_keys_exceed_limit(
    frame, warehouse, broadcasts_of_load, monkeypatch, mode, winner
):
    monkeypatch.setattr(joins, "BROADCAST_ID_LIMIT", 2)
    table = warehouse.plain_table("facts")
    schema = "id long, state string"
    table.append(frame(schema, (1, "old"), (2, "same"), (3, "old"), (None, "old")))
    batch_df = frame(schema, (2, "same"), (3, "new"), (4, "new"), (None, "new"))
    assert broadcasts_of_load(table, batch_df, mode) == {"LeftSemi"}
    assert_rows(
        table.read(),
        [
            (1, "old"),
            (2, "same"),
            (3, winner),
            (4, "new"),
            (None, "old"),
            (None, "new"),
        ],
    )


def test_outlier_id_does_not_widen_child_table_scan(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ID_LIMIT", 0)
    window_ids = [*range(1, 200, 2), 4999]
    headers = [
        make_header(txn_id, "2023-10-02" if txn_id in window_ids else "2023-11-02", 1)
        for txn_id in range(5000)
    ]
    lines = [(txn_id, txn_id) for txn_id in range(5000)]
    source = ParquetSource(
        spark,
        write_tables(
            tmp_path, {"pos_transactions": headers, "transaction_detail": lines}
        ),
    )
    window_headers_df = source.table("pos_transactions").where(
        in_window("transaction_tgl", TimeWindow.of_days(DAY))
    )
    transactions = Transactions(source, window_headers_df)
    assert (
        sum(max_id - min_id + 1 for min_id, max_id in transactions.header_ids.ranges)
        <= 200
    )
    assert_rows(
        transactions.children("transaction_detail").select("id_transaction"),
        zip(window_ids),
    )


def test_key_list_over_broadcast_limit_uses_salted_join(hot_rows, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ID_LIMIT", 10)
    df = hot_rows.withColumn("key", nullif("key", lit(1)))
    keys_df = hot_rows.sparkSession.range(50).selectExpr("int(nullif(id, 1))")
    assert (
        joins.filter_by_key_list(df, "key", keys_df).count()
        == df.where("key < 50").count()
    )
    assert (
        joins.exclude_by_key_list(df, "key", keys_df).count()
        == df.where("key >= 50 OR key IS NULL").count()
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_splits_skewed_key_across_tasks(hot_rows, plan_of, how):
    joined_df = joins.join_lookup(
        hot_rows, hot_rows.where("key % 2 = 0").groupBy("key").count(), "key", how
    )
    joined_df.collect()
    assert "skew=true" in plan_of(joined_df, "simple")


def test_deduplication_uses_partial_aggregation_before_shuffle(hot_rows, plan_of):
    plan = plan_of(deduplicate_by_key(hot_rows, "key", "payload"))
    assert "partial_max_by" in plan and "Window" not in plan


def test_skewed_partition_is_written_by_multiple_tasks(hot_rows, warehouse):
    table = warehouse.keyed_table("hot", ["key"])
    table.append(hot_rows)
    assert (
        table.read().where("key = 0").select(input_file_name()).distinct().count() > 1
    )


def test_find_roots_matches_reference_traversal(frame):
    rng = random.Random(3)
    parents = {
        node: rng.choice([None, *rng.sample(range(400), 19)]) for node in range(400)
    }
    parents |= {1000: None} | {node: node - 1 for node in range(1001, 1300)}
    parents |= {2000: 2001, 2001: 2002, 2002: 2000, 2003: 2002, 2004: 2004}

    def walk_to_root(node):
        for depth in range(len(parents)):
            if parents[node] is None:
                return node, depth
            node = parents[node]

    expected = [
        (node, *root_and_depth)
        for node in parents
        if (root_and_depth := walk_to_root(node))
    ]
    assert_rows(
        find_roots(frame("id long, parent_id long", *parents.items())), expected
    )


def test_staged_data_uses_shared_session_directory_and_is_cleaned_up(spark):
    assert create_scratch_folder(spark, "any").path.startswith(
        spark.conf.get("spark.checkpoint.dir", get_shared_root(spark))
    )
    with staged(spark.range(3)) as staged_df:
        assert staged_df.count() == 3
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        staged_df.collect()
