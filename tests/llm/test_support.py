"""Tests for spans, salted joins, tiling, sampling and connected components."""

import random
from collections import Counter
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    lit,
    nullif,
    spark_partition_id,
    when,
)

from martforge.llm.dedup.components import connected_components
from martforge.llm.support.columns import iter_slices
from martforge.llm.support.scratch import scratch_tables
from martforge.llm.support.skew import assign_tiles, with_global_index
from martforge.llm.support.spans import merge_spans, running_totals
from martforge.llm.support.training_rows import (
    sample_distinct_rows,
    get_consistent_labels,
)
from martforge.operators.skew import salted_join
from martforge.session import temporary_settings
from tests.support import assert_rows

NO_BROADCAST_OR_AQE = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def test_iter_slices_bounds_size_and_preserves_values():
    texts = pa.array(["x" * size for size in (10, 500, 10, 10, 0, 90)])
    chunks = list(iter_slices(texts, 100))
    assert pa.concat_arrays(chunks) == texts
    assert all(len(chunk) == 1 or chunk.nbytes <= 100 for chunk in chunks)


def test_running_totals_handles_varying_array_lengths(frame):
    arrays = [list(range(3, 3 + size)) for size in (1, 2, 3, 4, 5, 16, 17, 1000)]
    result_df = frame("values array<int>", *zip(arrays)).select(
        running_totals(col("values"))
    )
    assert_rows(result_df, [(list(accumulate(values)),) for values in arrays])


def test_merges_overlapping_and_adjacent_spans(frame):
    spans = frame(
        "spans array<struct<start int, end int>>",
        ([(7, 9), (0, 5), (1, 2), (5, 6), (7, 9)],),
        ([],),
    )
    assert_rows(spans.select(merge_spans(col("spans"))), [([(0, 6), (7, 9)],), ([],)])


def test_salted_join_spreads_hot_key_and_matches_plain_join(spark):
    left = spark.range(0, 9000, 1, 4).select(
        "id", when(col("id") % 3 == 0, -1).otherwise(col("id")).alias("key")
    )
    right = spark.range(-1, 6000).select(
        col("id").alias("key"), (2 * col("id")).alias("value")
    )
    with temporary_settings(spark, NO_BROADCAST_OR_AQE):
        joined = salted_join(
            left, right, "key", left.groupBy("key").count(), ["id"], "left"
        )
        assert_rows(joined, left.join(right, "key", "left"))
        hot_key_counts = Counter(
            pid
            for key, pid in joined.select("key", spark_partition_id()).collect()
            if key == -1
        )
    assert len(hot_key_counts) >= 4 and max(hot_key_counts.values()) < 1500


def test_global_index_is_contiguous_across_partitions(spark):
    df = spark.range(1000).select(nullif("id", lit(0)).alias("part"))
    with temporary_settings(spark, NO_BROADCAST_OR_AQE):
        indexed_df = with_global_index(df, desc_nulls_last("part"), "place")
        assert_rows(indexed_df, [(999 - index or None, index) for index in range(1000)])
        assert (
            len(
                {
                    pid
                    for _, pid in indexed_df.select(
                        "place", spark_partition_id()
                    ).collect()
                }
            )
            > 2
        )


def test_each_member_probe_pair_shares_exactly_one_bounded_tile(spark, frame):
    nodes = [(0, node, node < 100, 1) for node in range(170)] + [
        (1, 500, True, 1),
        (1, 501, False, 1),
    ]
    with scratch_tables(spark) as stage:
        tiled = assign_tiles(
            frame("group int, node long, is_member boolean, weight int", *nodes),
            20,
            stage,
        ).collect()
    members = [row for row in tiled if row.is_member]
    probes = [row for row in tiled if not row.is_member]
    pair_counts = Counter(
        (m.node, p.node)
        for m in members
        for p in probes
        if (m.group, m.tile) == (p.group, p.tile)
    )
    assert len(pair_counts) == 100 * 70 + 1 and set(pair_counts.values()) == {1}
    assert (
        max(Counter((row.group, row.tile, row.is_member) for row in tiled).values())
        <= 40
    )


def test_sample_is_bounded_and_independent_of_partitioning_and_duplicates(spark):
    df = spark.range(5000)
    sample = sample_distinct_rows(df, 100).collect()
    assert len(sample) == 100 and 1500 < sum(row.id for row in sample) / 100 < 3500
    assert sample_distinct_rows(df.union(df).repartition(7), 100).collect() == sample


def test_drops_null_and_conflicting_labels(frame):
    labels = frame(
        "doc_id long, toxic int",
        (1, 1),
        (1, 1),
        (1, None),
        (2, 0),
        (3, 0),
        (3, 1),
        (4, None),
        (None, 1),
    )
    assert_rows(get_consistent_labels(labels, "toxic"), [(1, True), (2, False)])


def test_connected_components_resolves_path_and_star_across_partitions(spark, frame):
    path = random.Random(1).sample(range(300), 300)
    edges = [
        *pairwise(path),
        *((2000, leaf) for leaf in range(1000, 1400)),
        (5000, 5000),
    ]
    with scratch_tables(spark) as stage:
        result_df = connected_components(
            frame("node long, parent long", *edges).repartition(8), stage
        )
        assert_rows(
            result_df,
            [(node, 0) for node in path]
            + [(node, 1000) for node in [*range(1000, 1400), 2000]],
        )
