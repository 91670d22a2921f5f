"""Tests for language identification. The toy languages here are synthetic, each with its own alphabet."""

import random
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from martforge.llm import queries
from martforge.llm.filters.language import fit_language_model, identify_languages
from martforge.llm.filters.scripts import ScriptRanges
from martforge.llm.filters.viterbi import viterbi_decode
from martforge.session import create_small_dataframe
from tests.llm.support import (
    generate_random_words,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows

LETTERS = {"soft": "aeilmnou", "hard": "aekprstz", "cyrillic": "абвгдеио"}
TRAINING_SCHEMA = "text string, lang string"


def generate_text(lang: str, n_words: int, seed: int = 0) -> str:
    return " ".join(generate_random_words(random.Random(seed), n_words, LETTERS[lang]))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(generate_text(lang, 3000, seed=1), lang) for lang in LETTERS] * 2
    return fit_language_model(
        create_small_dataframe(
            spark,
            [*rows, ("abc", None), (None, "mute"), ("123", "mute")],
            TRAINING_SCHEMA,
        )
    )


@given(
    st.lists(
        st.lists(st.tuples(*[st.integers(-6, 0)] * 3), min_size=1, max_size=6),
        min_size=1,
        max_size=3,
    )
)
def test_viterbi_finds_optimal_path(sequences):
    def score_path(steps: list, labels: tuple) -> float:
        return sum(step[label] for step, label in zip(steps, labels)) - 2 * sum(
            a != b for a, b in pairwise(labels)
        )

    sequence_ids = np.repeat(range(len(sequences)), [len(steps) for steps in sequences])
    labels = viterbi_decode(np.concatenate(sequences).astype(float), sequence_ids, 2)
    for i, steps in enumerate(sequences):
        best_score = max(
            score_path(steps, path) for path in product(range(3), repeat=len(steps))
        )
        assert score_path(steps, labels[sequence_ids == i]) == best_score


def test_words_split_at_script_boundaries_and_keep_combining_marks():
    texts = ["\u0301 Cafe\u0301, abcабв", "", "😀 हिन्दी 12"]
    words = ScriptRanges.from_unicode().words(pa.array(texts))
    actual = [
        texts[i][start : start + size]
        for i, start, size in zip(words.owners, words.starts, words.lengths)
    ]
    assert actual == ["Cafe\u0301", "abc", "абв", "हिन्दी"]


def test_labels_each_span_of_mixed_language_text(documents, model):
    parts = [
        generate_text("soft", 30) + " zap " + generate_text("soft", 30),
        generate_text("cyrillic", 1),
        generate_text("hard", 20).upper(),
    ]
    text = "😀 " + ". ".join(parts)
    prediction = identify_languages(documents((1, text)), model).first()
    labelled_spans = [
        (text[start:end], lang) for start, end, lang in prediction.lang_spans
    ]
    assert labelled_spans == list(zip(parts, ["soft", "cyrillic", "hard"]))
    assert prediction.lang_pred == "soft" and 0.65 < prediction.score < 0.8


def test_handles_edge_case_rows(documents, model):
    long_text = generate_text("soft", 100_000) + " " + generate_text("hard", 150_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "12 😀 \u0301"),
        (None, generate_text("hard", 9)),
        (None, generate_text("hard", 9)),
        (5, long_text),
    ]
    predictions = identify_languages(
        with_conflicting_columns(documents(*rows, (6, "漢字"))), model
    ).collect()
    assert (
        model.languages == ["cyrillic", "hard", "soft"]
        and predictions[-1].lang_pred in LETTERS
    )
    expected = [("und", 0, 0)] * 3 + [("hard", 1, 1)] * 2 + [("hard", 0.6, 2)]
    assert [
        (row.lang_pred, round(row.score, 2), len(row.lang_spans))
        for row in predictions[:-1]
    ] == expected


def test_handles_empty_input_and_empty_training_set(frame, documents, model):
    assert identify_languages(documents(), model).collect() == []
    result_df = identify_languages(
        documents((1, "abc")), fit_language_model(frame(TRAINING_SCHEMA))
    )
    assert_rows(result_df, [(1, "abc", "und", 0.0, [])])


def test_rejects_too_many_languages(frame):
    with pytest.raises(ValueError, match="more than 2"):
        fit_language_model(frame(TRAINING_SCHEMA, *zip("abc", "xyz")), max_languages=2)


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    ground_truth = {
        row["doc_id"]: row["lang"] for row in read_sample_rows(sample_dir, "documents")
    }
    predictions = queries.document_languages(spark, sample_dir).collect()
    is_correct = [
        row.lang_pred == ground_truth[row.doc_id] for row in predictions if row.held_out
    ]
    assert (
        len(predictions) == len(ground_truth)
        and len(is_correct) > 250
        and np.mean(is_correct) > 0.97
    )
    assert all(0 <= row.score <= 1 for row in predictions)
