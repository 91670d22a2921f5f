"""Tests for the label model on simulated votes and toxicity scoring on held-out labels. Abusive text is synthetic."""

import random

import numpy as np
import pytest

from martforge.llm import queries
from martforge.llm.filters.label_model import LabelModel
from martforge.llm.filters.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.support import (
    generate_random_words,
    read_sample_rows,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def generate_text_with_abuse(
    rng: random.Random, num_words: int, abusive_words: list[str]
) -> str:
    words = generate_random_words(rng, num_words) + abusive_words
    return " ".join(rng.sample(words, len(words)))


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(40_000) < 0.3
    rates = np.array([[0.05, 0.1, 0.02, 0.3, 0.08], [0.8, 0.7, 0.6, 0.5, 0.9]])
    votes = rng.random((len(y_true), 5)) < rates[y_true.astype(int)]
    votes = np.c_[votes, votes[:, 3] ^ (rng.random(len(y_true)) < 0.02)]
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(
        patterns, counts, np.full(len(counts), np.nan), patterns.mean(1)
    )
    assert model.accuracies == pytest.approx(
        [y_true[vote_mask].mean() for vote_mask in votes.T], abs=0.03
    )
    assert model.correlations[3, 5] > 0.9 and abs(model.correlations[0, 1]) < 0.05
    assert np.mean((model.posterior(votes) > 0.5) == y_true) > 0.95


def test_learns_out_of_lexicon_abuse_from_labels_and_scores_edge_cases(
    frame, documents
):
    rng = random.Random(10)

    def generate_abuse(count: int) -> list[str]:
        return [f"zqwyx{suffix}" for suffix in generate_random_words(rng, count)]

    rows = [
        (i, generate_text_with_abuse(rng, 150, generate_abuse(4 * (i % 5 == 0))))
        for i in range(400)
    ]
    rows += [
        rows[395],
        (None, rows[390][1]),
        (500, None),
        (501, ""),
        (502, generate_text_with_abuse(rng, 200_000, [])),
    ]
    rows += [
        (
            505,
            generate_text_with_abuse(rng, 100_000, [])
            + " "
            + generate_text_with_abuse(rng, 0, generate_abuse(2700)),
        )
    ]
    labels = frame(
        LABELS_SCHEMA,
        *((i, int(i % 5 == 0)) for i in range(100)),
        (5, 0),
        (300, None),
        (None, 1),
        (999, 1),
    )
    docs = with_conflicting_columns(documents(*rows))
    scored = (
        score_toxicity(docs, fit_toxicity_model(docs, labels))
        .select("doc_id", "score")
        .collect()
    )
    assert [score >= 0.7 for _, score in scored] == [
        i is None or i % 5 == 0 and i != 500 for i, _ in rows
    ]


def test_builtin_lexicons_detect_toxicity_without_labels(frame, documents):
    rng = random.Random(11)
    abusive_words = ["Idiots!", "scum,", "pathetic", "moron", "shitty", "stupid"]
    rows = [
        (
            i,
            generate_text_with_abuse(
                rng, 80, rng.sample(abusive_words, 3 * (i % 6 == 0))
            ),
        )
        for i in range(300)
    ]
    scored = score_toxicity(
        documents(*rows), fit_toxicity_model(documents(*rows), frame(LABELS_SCHEMA))
    ).collect()
    assert all((row.score >= 0.7) == (row.doc_id % 6 == 0) for row in scored)


def test_handles_empty_tables(frame, documents):
    model = fit_toxicity_model(documents(), frame(LABELS_SCHEMA))
    assert score_toxicity(documents(), model).collect() == []
    unseen_df = documents(
        (1, "good day"), (2, "shut up, you stupid worthless idiot scum")
    )
    clean, toxic = score_toxicity(unseen_df, model).collect()
    assert clean.score < 0.1 and toxic.score > clean.score


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_rows(sample_dir, "labels")
    }
    scored = queries.document_toxicity(spark, sample_dir).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in scored
    )
    clean, toxic = (
        [
            row.predicted
            for row in scored
            if row.held_out and labels.get(row.doc_id) == y
        ]
        for y in (0, 1)
    )
    assert np.mean(clean) < 0.02 and np.mean(toxic) > 0.7
