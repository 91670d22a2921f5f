"""Tests for embedding near-duplicate detection against a brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from martforge.llm import queries, queries_sql
from martforge.llm.dedup.embeddings import IndexSettings, find_embedding_duplicates
from martforge.llm.dedup.quantizer import Quantizer
from tests.llm.support import brute_force_components, with_conflicting_columns
from tests.support import assert_matches_sql, assert_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def generate_clustered_vectors(count: int, dim: int) -> np.ndarray:
    """Generate loose clusters of unit vectors with many cosine similarities near 0.98. A third share one cluster."""
    rng = np.random.default_rng(dim)
    centres = rng.normal(size=(count // 4, dim))[
        np.arange(count) % (count // 4) * (np.arange(count) % 3 > 0)
    ]
    vectors = centres + rng.normal(size=centres.shape) * 0.14
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def expected_links(vectors: np.ndarray, labels: np.ndarray) -> list[tuple[int, int]]:
    adjacency = (vectors @ vectors.T >= 0.98) & (labels[:, None] == labels)
    return brute_force_components(range(len(vectors)), adjacency.item)


def test_full_reach_matches_brute_force_with_small_tiles(frame):
    vectors = generate_clustered_vectors(1000, 12)
    labels = np.arange(1000) % 2
    vectors_df = frame(
        VECTORS_SCHEMA, *zip(range(1000), (vectors * 3).tolist(), labels.tolist())
    )
    result_df = find_embedding_duplicates(
        vectors_df, settings=IndexSettings(sample_size=400, reach=1, tile_size=40)
    )
    expected = [
        (i, n_links, min_id, i == min_id)
        for i, (n_links, min_id) in enumerate(expected_links(vectors, labels))
    ]
    assert sum(row[1] for row in expected) > 5000
    assert_rows(result_df.select("vec_id", "n_links", "component_id", "kept"), expected)


def test_default_index_has_full_recall_on_high_dimensional_vectors(
    spark, frame, tmp_path
):
    vectors = generate_clustered_vectors(1200, 64)
    rows = zip(range(1200), vectors.tolist(), [0, 1, 1, None] * 300)
    frame("vec_id long, embedding array<float>, label int", *rows).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    result_df = queries.embedding_near_duplicates(spark, str(tmp_path))
    assert result_df.where("NOT kept").count() > 400
    assert_matches_sql(result_df, queries_sql.EMBEDDING_NEAR_DUPLICATES, str(tmp_path))


def test_half_reach_has_high_recall_and_no_false_positives(frame):
    vectors = generate_clustered_vectors(900, 64)
    vectors_df = frame(VECTORS_SCHEMA, *zip(range(900), vectors.tolist(), [0] * 900))
    result_df = find_embedding_duplicates(
        vectors_df, settings=IndexSettings(reach=0.5)
    ).select("vec_id", "n_links")
    n_links = np.array(sorted(result_df.collect()))[:, 1]
    expected = np.array(expected_links(vectors, np.zeros(900)))[:, 0]
    assert (n_links <= expected).all() and n_links.sum() > 0.98 * expected.sum()


def test_quantizer_prunes_most_distant_pairs_without_false_negatives():
    vectors = generate_clustered_vectors(3000, 64).astype(np.float32)
    quantizer = Quantizer.fit(vectors[::2], lists=1, subspaces=8)
    _, codes, errors = quantizer.encode(vectors)
    candidates = quantizer.may_be_within(0.2, vectors, 0, codes, errors)
    is_similar = vectors @ vectors.T >= 0.98
    assert (
        candidates[is_similar].all()
        and candidates[vectors @ vectors.T < 0.5].mean() < 0.01
    )


def test_handles_edge_case_rows(frame):
    rows = [
        (1, [1.0, 0.0], 0, 4, 1),
        (1, [1.0, 0.0], 0, 4, 1),
        (2, [1e300, 1e298], 0, 4, 1),
        (3, [1e-310, 0.0], 0, 4, 1),
        (None, [2.0, 0.1], 0, 4, 1),
        (4, [1.0, 0.0], 1, 0, 4),
        (5, [1.0, 0.0], None, 0, 5),
        (6, [1.0, 0.0], None, 0, 6),
        (7, [1.0] + [0.0] * 20, 0, 1, 7),
        (8, [1.0] + [0.0] * 19 + [0.1], 0, 1, 7),
        (9, [1.0] + [0.0] * 19 + [0.9], 0, 0, 9),
        (None, [-1.0, 0.0], 0, 0, None),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    rows += [
        (10 + i, vector, 0, 0, 10 + i) for i, vector in enumerate(invalid_vectors * 2)
    ]
    result_df = find_embedding_duplicates(
        with_conflicting_columns(frame(VECTORS_SCHEMA, *(row[:3] for row in rows)))
    )
    expected = [
        (vec_id, n_links, min_id, vec_id == min_id, "mine")
        for vec_id, _, _, n_links, min_id in rows
    ]
    assert_rows(
        result_df.select("vec_id", "n_links", "component_id", "kept", "key"), expected
    )


def test_empty_input_returns_no_rows(frame):
    assert find_embedding_duplicates(frame(VECTORS_SCHEMA)).collect() == []


def test_rejects_out_of_range_min_cosine(frame):
    with pytest.raises(ValueError, match="min_cosine"):
        find_embedding_duplicates(frame(VECTORS_SCHEMA), 1.5)
