"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from fractions import Fraction

import pyarrow as pa
import pytest

from martforge.llm import queries, queries_sql
from martforge.llm.dedup import jaccard
from martforge.llm.dedup.crowds import between_crowds
from martforge.llm.dedup.jaccard import drop_similar_documents, find_similar_documents
from martforge.llm.dedup.shingles import JaccardSimilarity, build_shingle_sets
from tests.llm.support import (
    brute_force_components,
    generate_random_words,
    build_shingles,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "ONE",
    "one two",
    "one  two\n",
    "É",
    "é",
    "a b",
    "a b",
    "x x x x",
    "x x x",
]


def generate_near_duplicates(seed: int) -> list[str]:
    """Generate chains of edited texts of varying length, one dense cluster, and short texts from a tiny vocabulary."""
    rng, texts = random.Random(seed), []
    for size in [*range(1, 60), 86, 87, 129, 130, 131, 400]:
        words = generate_random_words(rng, size)
        for _ in range(6):
            texts.append(" ".join(words))
            position = rng.choice([0, len(words), rng.randint(0, len(words))])
            words[position : position + rng.randint(0, 1 + size // 20)] = (
                generate_random_words(rng, rng.randint(0, 2))
            )
    base_words = generate_random_words(rng, 70)
    for position in rng.choices(range(70), k=200):
        texts.append(
            " ".join(
                base_words[:position]
                + generate_random_words(rng, 1)
                + base_words[position + 1 :]
            )
        )
    return texts + [
        " ".join(rng.choices("abcdefghijkl", k=rng.randint(1, 14))) for _ in range(120)
    ]


def brute_force_jaccard(
    rows: list[tuple], similarity: JaccardSimilarity
) -> list[tuple]:
    shingle_sets = [build_shingles(text, similarity.width) for _, text in rows]
    threshold = Fraction(str(similarity.threshold))

    def is_similar(i: int, j: int) -> bool:
        overlap = len(shingle_sets[i] & shingle_sets[j])
        return overlap > 0 and overlap >= threshold * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        )

    components = brute_force_components([doc_id for doc_id, _ in rows], is_similar)
    return [
        (doc_id, len(shingles), *result)
        for (doc_id, _), shingles, result in zip(rows, shingle_sets, components)
    ]


@pytest.mark.parametrize(
    "similarity",
    [JaccardSimilarity(3, 0.9), JaccardSimilarity(5, 0.8), JaccardSimilarity(1, 0.6)],
    ids=str,
)
def test_counts_each_similar_pair_exactly_once(documents, similarity):
    texts = generate_near_duplicates(similarity.width) + EDGE_CASE_TEXTS * 2
    rows = list(zip(random.Random(0).sample(range(-50, 5000), len(texts)), texts))
    rows += [
        *rows[200:205],
        (None, texts[300]),
        (None, "nobody else says this"),
        (rows[0][0], texts[350]),
    ]
    result_df = find_similar_documents(
        with_conflicting_columns(documents(*rows)), similarity, tile_shingles=20_000
    )
    assert_rows(
        result_df.select("doc_id", "n_shingles", "n_links", "component_id"),
        brute_force_jaccard(rows, similarity),
    )


def generate_edited_copies(
    rng: random.Random, words: list[str], edit_counts: list[int]
) -> list[str]:
    """Return one text per entry in ``edit_counts``, with that many of ``words`` replaced at random."""
    edit_positions = [rng.sample(range(len(words)), count) for count in edit_counts]
    return [
        " ".join(
            f"{rng.random()}" if i in positions else word
            for i, word in enumerate(words)
        )
        for positions in edit_positions
    ]


@pytest.mark.parametrize(
    "similarity", [JaccardSimilarity(3, 0.9), JaccardSimilarity(5, 0.8)], ids=str
)
def test_overlapping_clusters_and_outliers_match_brute_force(documents, similarity):
    rng = random.Random(4)
    words = generate_random_words(rng, 200)
    originals = [words, words[:-12], words[30:], generate_random_words(rng, 130)]
    texts = [
        text
        for original in originals
        for text in generate_edited_copies(
            rng, original, [0, *[1, 1, 1, 2, 3, 4, 5, 9] * 15]
        )
    ]
    rows = list(enumerate(rng.sample(texts, len(texts)) + texts[::7]))
    docs_df = documents(*rows)
    expected = brute_force_jaccard(rows, similarity)
    result_df = find_similar_documents(docs_df, similarity, tile_shingles=5000)
    assert_rows(
        result_df.select("doc_id", "n_shingles", "n_links", "component_id"), expected
    )
    deduplicated_df = drop_similar_documents(docs_df, similarity, tile_shingles=5000)
    assert_rows(
        deduplicated_df.select("doc_id"),
        [(min_id,) for min_id in {row[-1] for row in expected}],
    )


def test_counts_links_within_dense_cluster_without_pairwise_comparison(
    documents, monkeypatch
):
    probe_counts = []

    def count_probe_rows(*args):
        candidates_df = between_crowds(*args)
        probe_counts.append(candidates_df.where("NOT is_member").count())
        return candidates_df

    monkeypatch.setattr(jaccard, "between_crowds", count_probe_rows)
    rng = random.Random(5)
    texts = generate_edited_copies(
        rng, generate_random_words(rng, 150), [1] * 999 + [0]
    )
    result_df = find_similar_documents(
        documents(*enumerate(texts)), JaccardSimilarity(3, 0.9), tile_shingles=20_000
    )
    assert_rows(result_df.select("n_links", "component_id"), [(999, 0)] * 1000)
    assert probe_counts == [0]


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    result_df = queries.near_duplicate_documents(spark, sample_dir)
    assert_matches_sql(result_df, queries_sql.NEAR_DUPLICATE_DOCUMENTS, sample_dir)


def test_keeps_one_row_per_component_regardless_of_text_length(frame):
    words = generate_random_words(random.Random(2), 300_000)
    threshold_pair = [" ".join(words[:14]), " ".join(words[:12])]
    texts = [
        " ".join(words),
        " ".join(words[:250_000]),
        " ".join(words[:150_000]),
        *threshold_pair,
        None,
        None,
        "",
    ]
    rows = [(i, text, "b") for i, text in enumerate(texts)] + [
        (3, texts[3], "a"),
        (None, "a lone text", "c"),
    ]
    docs_df = with_conflicting_columns(
        frame("doc_id long, text string, source string", *rows)
    )
    deduplicated_df = drop_similar_documents(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [(0, "b"), (2, "b"), (3, "a"), (5, "b"), (6, "b"), (7, "b"), (None, "c")]
    assert_rows(deduplicated_df.select("doc_id", "source"), expected)


def test_empty_input_returns_no_rows(documents):
    assert find_similar_documents(documents()).collect() == []


def test_signatures_are_independent_of_batching():
    texts = generate_near_duplicates(7)[::9]
    similarity = JaccardSimilarity(3, 0.8)
    unbatched_entries = [
        similarity.entries(pa.array([text]))[0].as_py() for text in texts
    ]
    assert similarity.entries(pa.array(texts)).to_pylist() == unbatched_entries
    assert build_shingle_sets(pa.array(texts), 3).sizes.tolist() == [
        len(build_shingles(text, 3)) for text in texts
    ]


@pytest.mark.parametrize("settings", [(0, 0.8), (3, 0), (3, 1.1)])
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError, match="threshold"):
        JaccardSimilarity(*settings)
