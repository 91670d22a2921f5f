"""Tests for rule statistics against a pure-Python reference, and for the isolation forest against held-out labels."""

import random
from collections import Counter

import numpy as np
from pyspark.sql.functions import col

from martforge.llm import queries
from martforge.llm.filters.isolation_forest import IsolationForest
from martforge.llm.filters.quality import drop_low_quality_documents
from martforge.llm.filters.rule_statistics import add_rule_statistics
from tests.llm.support import (
    generate_random_words,
    read_sample_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def compute_text_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def fails_base_rules(text: str) -> bool:
    n_words, *_, n_repeat_words = compute_text_counts(text)
    return n_words < 50 or 100 * n_repeat_words > 50 * n_words


def test_statistics_match_reference_for_edge_case_and_long_texts(documents):
    rng = random.Random(8)
    fragments = [
        "a",
        "b",
        "A",
        " ",
        " ",
        "\n",
        "\r\n",
        "\x0b",
        "\x1c",
        "\xa0",
        "😀",
        "#",
        "<|",
        "\0",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(400)]
    texts += [
        None,
        "",
        " \n \n",
        "a a a a",
        "a b",
        "c a b c",
        " ".join(generate_random_words(rng, 300_000, "abc")),
    ]
    rows = [*enumerate(texts), (5, texts[5]), (None, "x")]
    result_df = add_rule_statistics(with_conflicting_columns(documents(*rows))).select(
        "doc_id", *COUNT_COLUMNS, "record"
    )
    assert_rows(
        result_df,
        [(doc_id, *compute_text_counts(text), "mine") for doc_id, text in rows],
    )


def test_isolation_forest_scores_outliers_highest():
    points = np.r_[
        np.random.default_rng(0).normal(size=(2000, 3)), [[6, 6, 0], [0, -7, 5]]
    ]
    scores = IsolationForest.fit(points, trees=100, seed=0).anomaly(points)
    assert set(scores.argsort()[-2:]) == {2000, 2001} and np.median(scores) < 0.5


def test_sample_corpus_statistics_match_reference(spark, sample_dir):
    result_df = queries.document_quality(spark, sample_dir)
    docs = read_sample_rows(sample_dir, "documents")
    expected = [
        (
            doc["doc_id"],
            *compute_text_counts(doc["text"]),
            fails_base_rules(doc["text"]),
        )
        for doc in docs
    ]
    assert_rows(result_df.select("doc_id", *COUNT_COLUMNS, "base_failed"), expected)
    assert result_df.where("base_failed AND kept").isEmpty()


def test_drops_low_quality_and_keeps_clean_held_out_documents(spark, sample_dir):
    docs_df = with_conflicting_columns(
        queries.read_table(spark, sample_dir, "documents")
    )
    filtered_df = drop_low_quality_documents(
        docs_df,
        queries.read_table(spark, sample_dir, "labels").where(col("doc_id") % 2 == 0),
    )
    assert filtered_df.dtypes == docs_df.dtypes
    kept_ids = {row.doc_id for row in filtered_df.select("doc_id").collect()}
    eligible_ids = {
        doc["doc_id"]
        for doc in read_sample_rows(sample_dir, "documents")
        if not fails_base_rules(doc["text"])
    }
    held_out = [
        row
        for row in read_sample_rows(sample_dir, "labels")
        if row["doc_id"] % 2 and row["doc_id"] in eligible_ids
    ]
    low_quality_kept, clean_kept = (
        [row["doc_id"] in kept_ids for row in held_out if row["quality"] == label]
        for label in (0, 1)
    )
    assert (
        len(low_quality_kept) > 10
        and np.mean(low_quality_kept) < 0.1
        and np.mean(clean_kept) > 0.97
    )


def test_drops_only_clear_outliers_without_labels(frame, documents):
    rng = random.Random(9)
    empty_labels_df = frame("doc_id long, quality int")
    rows = [(i, " ".join(generate_random_words(rng, 300))) for i in range(60)]
    rows += [
        rows[0],
        (None, rows[1][1]),
        (70, "### $$$ ".join(generate_random_words(rng, 99)).upper()),
    ]
    rows += [(71, None), (72, "")]
    assert_rows(
        drop_low_quality_documents(documents(*rows), empty_labels_df), rows[:62]
    )
    assert_rows(
        drop_low_quality_documents(documents(rows[0]), empty_labels_df), rows[:1]
    )
    assert drop_low_quality_documents(documents(), empty_labels_df).collect() == []
