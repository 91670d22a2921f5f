"""Tests for source mixing: hand-computed targets, exponentially tilted sampling rates, and rounding."""

import math
import random
from collections import defaultdict

import pytest

from martforge.llm import queries
from martforge.llm.support import skew
from martforge.llm.training.mixing import (
    balance_sources,
    assign_round_robin_weights,
    mix_sources,
)
from tests.llm.support import read_sample_rows, with_conflicting_columns, split_words
from tests.support import assert_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def group_by_source(rows: list) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[row["source"]].append(row)
    return groups


def test_assigns_source_weights_in_code_point_order(frame):
    docs_df = frame("source string", *zip(["é", None, "a", "Z", "a", "😀", "\uffff"]))
    assert_rows(
        assign_round_robin_weights(docs_df, (3, 1, 2)),
        [("Z", 3), ("a", 1), ("é", 2), ("\uffff", 3), ("😀", 1), (None, 2)],
    )


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_computes_targets_sampling_rates_and_copy_counts(
    frame, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "_BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(6)
    sizes = {
        "full": [100],
        "refilled": [40] * 50,
        "thinned": [*range(1, 201)],
        None: [*range(100)],
        "unwanted": [50],
    }
    texts = [
        (source, "w " * size)
        for source, doc_sizes in sizes.items()
        for size in doc_sizes
    ] + [("blank", None), ("blank", "")]
    rows = [
        (rng.choice([None, i]) if source is None else i, text, source)
        for i, (source, text) in enumerate(texts)
    ]
    weights_df = frame(
        "source string, weight int",
        ("full", 4),
        ("refilled", 2),
        ("thinned", 1),
        (None, 3),
        ("blank", 9),
    )
    docs_df = with_conflicting_columns(frame(DOCUMENTS_SCHEMA, *rows))
    results_by_source = group_by_source(
        balance_sources(docs_df, weights_df, budget=0.5).collect()
    )

    # The budget is half of 27,200 words. "full" is capped at 200, and its excess pushes "refilled" past its cap
    # of 4,000. The remainder is split 1:3.
    targets = {
        "full": 200,
        "refilled": 4000,
        "thinned": 2350,
        None: 7050,
        "unwanted": 0,
        "blank": 0,
    }
    assert {
        source: group[0].target for source, group in results_by_source.items()
    } == pytest.approx(targets)
    for source, group in results_by_source.items():
        assert sum(row.rate * row.size for row in group) == pytest.approx(
            targets[source], rel=1e-5
        )
        assert (
            abs(sum(row.copies * row.size for row in group) - targets[source])
            <= max(row.size for row in group) / 2
        )
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 2
            and row.key == "mine"
            for row in group
        )
        tilts = [math.log(row.rate) / row.size for row in group if 0 < row.rate < 2]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))

    mixed_df = mix_sources(docs_df.repartition(5), weights_df, budget=0.5)
    assert mixed_df.dtypes == docs_df.dtypes
    expected = [
        (row.doc_id, row.text, "mine")
        for group in results_by_source.values()
        for row in group
        for _ in range(row.copies)
    ]
    assert_rows(mixed_df.select("doc_id", "text", "copies"), expected)


def test_meets_target_with_skewed_sizes_and_duplicate_documents(frame):
    rows = [(0, "w " * 500_000, "a"), *((i // 2, "w w", "a") for i in range(2, 2002))]
    docs_df = frame(DOCUMENTS_SCHEMA, *rows)
    results = (
        balance_sources(docs_df, assign_round_robin_weights(docs_df, [1]), budget=1.998)
        .drop("text")
        .orderBy("doc_id")
        .collect()
    )
    assert [row.copies for row in results[1::2]] == [
        row.copies for row in results[2::2]
    ]
    assert sum(row.copies * row.size for row in results) == pytest.approx(
        1.998 * 504_000, abs=4
    )


def test_sample_corpus_meets_weighted_targets(spark, sample_dir):
    results_by_id = {
        row.doc_id: row for row in queries.source_mix(spark, sample_dir).collect()
    }
    sources = sorted(group_by_source(read_sample_rows(sample_dir, "documents")).items())
    targets_per_weight, total_target = [], 0
    for index, (_, docs) in enumerate(sources):
        group, sizes = [results_by_id[doc["doc_id"]] for doc in docs], [
            len(split_words(doc["text"])) for doc in docs
        ]
        assert [(row.size, row.source_size) for row in group] == [
            (size, sum(sizes)) for size in sizes
        ]
        assert abs(sum(row.taken for row in group) - group[0].target) <= max(sizes) / 2
        targets_per_weight.append(
            (group[0].target / (3, 1, 2)[index % 3], group[0].target == 2 * sum(sizes))
        )
        total_target += group[0].target
    assert total_target == pytest.approx(
        1.5 * sum(row.size for row in results_by_id.values())
    )
    assert all(
        is_capped or ratio == pytest.approx(max(targets_per_weight)[0])
        for ratio, is_capped in targets_per_weight
    )


def test_empty_input_returns_no_rows(frame):
    docs_df = frame(DOCUMENTS_SCHEMA)
    assert (
        mix_sources(docs_df, assign_round_robin_weights(docs_df, [1])).collect() == []
    )
