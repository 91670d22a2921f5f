"""Tests for column-wise suffix array construction and passage deduplication against brute-force references."""

import os
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from martforge.llm import queries
from martforge.llm.dedup.collection_bwt import build_suffix_array
from martforge.llm.dedup.passages import remove_repeated_passages
from tests.llm.support import (
    generate_random_words,
    read_sample_rows,
    sha256,
    with_conflicting_columns,
)
from tests.support import assert_rows


def brute_force_passage_dedup(rows: list[tuple], window: int) -> list[tuple]:
    """Return the document ID, removed byte spans and remaining bytes for each row."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_id_by_window = {}
    results = []
    for doc_id, data in sorted(
        (row for row in encoded if row[0] is not None), reverse=True
    ):
        min_id_by_window.update(
            dict.fromkeys(
                (data[i : i + window] for i in range(len(data) - window + 1)), doc_id
            )
        )
    for doc_id, data in encoded:
        is_removed = np.zeros(len(data), bool)
        for i in range(len(data) - window + 1 if doc_id is not None else 0):
            if min_id_by_window[data[i : i + window]] < doc_id:
                is_removed[i : i + window] = True
        spans = np.flatnonzero(
            np.diff(is_removed, prepend=False, append=False)
        ).reshape(-1, 2)
        results.append(
            (
                doc_id,
                spans.tolist(),
                np.frombuffer(data, np.uint8)[~is_removed].tobytes(),
            )
        )
    return results


@given(st.lists(st.text("ab\0é", max_size=9).map(str.encode), max_size=12))
def test_suffix_array_matches_sorted_suffixes(strings):
    index = build_suffix_array(
        np.frombuffer(b"".join(strings), np.uint8),
        np.array([len(s) for s in strings], int),
    )
    suffixes = sorted(
        (s[start:], i, start)
        for i, s in enumerate(strings)
        for start in range(len(s) + 1)
    )
    texts = [text for text, _, _ in suffixes]
    assert list(zip(index.strings, index.starts)) == [
        (i, start) for _, i, start in suffixes
    ]
    assert index.lcp.tolist() == [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *texts], texts)
    ]
    assert index.bwt.tolist() == [
        strings[i][start - 1] + 1 if start else 0 for _, i, start in suffixes
    ]


@pytest.mark.parametrize(("window", "collection_size"), [(50, 2048), (50, 8), (3, 64)])
def test_passage_deduplication_matches_brute_force(documents, window, collection_size):
    rng = random.Random(window)

    def generate_text(n_words: int) -> str:
        return " ".join(generate_random_words(rng, n_words, "abcdeé漢😀"))

    passages = [generate_text(size) for size in (3, 5, 8, 30, 200)]
    boundary_text = "".join(generate_random_words(rng, 30))
    texts = [
        generate_text(5)
        + rng.choice(passages)[rng.randint(0, 9) :]
        + generate_text(rng.randint(0, 9))
        for _ in range(150)
    ]
    texts += [
        None,
        "",
        "ab",
        "ab",
        boundary_text[:49],
        boundary_text[:49],
        boundary_text[60:110],
        boundary_text[60:110],
        boundary_text[:25],
        boundary_text[25:50],
        boundary_text,
    ]
    texts += [
        "z" * 400,
        "z" * 60 + "!",
        "xy" * 90,
        "yx" * 40,
        passages[3] + "é",
        passages[3] + "è",
        2 * generate_text(20),
        *passages,
    ]
    rows = list(zip(rng.sample(range(-20, 900), len(texts)), texts))
    rows += [
        rows[3],
        (rows[4][0], texts[4] + "more"),
        (None, passages[4]),
        (None, generate_text(30)),
    ]
    result_df = remove_repeated_passages(
        with_conflicting_columns(documents(*rows)), window, collection_size
    )
    assert_rows(
        result_df.select("doc_id", "removed", "kept_bytes"),
        brute_force_passage_dedup(rows, window),
    )


def test_finds_duplicates_throughout_long_text(documents):
    long_text = " ".join(generate_random_words(random.Random(3), 500_000))
    result_df = remove_repeated_passages(
        documents(
            (1, long_text[-60:]),
            (2, long_text),
            (3, f"#{long_text[2_000_000:2_000_050]}#"),
        )
    )
    assert_rows(
        result_df.select("doc_id", "removed"),
        [(1, []), (2, [(len(long_text) - 60, len(long_text))]), (3, [(1, 51)])],
    )


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_sample_rows(sample_dir, "documents")
    ]
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes),
        )
        for (_, text), (doc_id, spans, kept_bytes) in zip(
            rows, brute_force_passage_dedup(rows, 50)
        )
    ]
    assert_rows(queries.repeated_passages(spark, sample_dir), expected)


def test_empty_input_returns_no_rows(documents):
    assert remove_repeated_passages(documents()).collect() == []
