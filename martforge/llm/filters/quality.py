"""Quality filtering with two fixed base rules, followed by anomaly detection on the corpus's rule statistics."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, struct

from martforge.llm.filters.isolation_forest import ROWS_PER_TREE, IsolationForest
from martforge.llm.filters.rule_statistics import (
    compute_text_statistics,
    add_rule_statistics,
)
from martforge.llm.support.arrays import lengths_to_offsets, to_struct_array, to_numpy
from martforge.llm.support.columns import map_slices, text_or_empty, expand_struct
from martforge.llm.support.scratch import scratch_tables
from martforge.llm.support.training_rows import (
    sample_distinct_rows,
    get_consistent_labels,
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Isolation forest features, as (numerator, denominator) pairs. Duplicate lines already count towards repeated words,
# and counting them twice would reject short documents for one line of boilerplate.
_RATIO_FEATURES = [
    ("word_chars", "n_words"),
    ("n_symbols", "word_chars"),
    ("n_punctuation", "word_chars"),
    ("n_repeat_words", "n_words"),
    ("n_plain_words", "n_words"),
    ("n_short_words", "n_words"),
    ("n_capital_words", "n_words"),
]
_RESULT_SCHEMA = "base_failed boolean, anomaly double, kept boolean"
_SCORE_BINS = 1000
# Even a clean corpus has tails that score nearly this high.
_UNCALIBRATED_THRESHOLD = 0.75


def _counts_struct() -> Column:
    return struct(*sorted({name for ratio in _RATIO_FEATURES for name in ratio})).alias(
        "counts"
    )


def _fails_base_rules(
    n_words: Column | np.ndarray, n_repeat_words: Column | np.ndarray
) -> Column | np.ndarray:
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def _to_feature_matrix(counts: pa.StructArray) -> np.ndarray:
    numerators, denominators = (
        np.stack([to_numpy(counts.field(name)) for name in names], axis=1)
        for names in zip(*_RATIO_FEATURES)
    )
    return numerators / np.maximum(denominators, 1)


@dataclass(frozen=True)
class QualityModel:
    """A document is anomalous if the forest scores it at or above the threshold."""

    forest: IsolationForest
    threshold: float

    def verdicts(self, counts: pa.StructArray) -> pa.StructArray:
        base_failed = _fails_base_rules(
            to_numpy(counts.field("n_words")), to_numpy(counts.field("n_repeat_words"))
        )
        anomaly_scores = self.forest.anomaly(_to_feature_matrix(counts))
        return to_struct_array(
            base_failed=base_failed,
            anomaly=anomaly_scores,
            kept=~base_failed & (anomaly_scores < self.threshold),
        )


def _calibrate_threshold(labelled_stats: DataFrame, forest: IsolationForest) -> float:
    """Return the threshold that misclassifies the fewest labelled documents, taking the middle one in a tie."""
    anomaly_score = map_slices(
        _counts_struct(),
        lambda counts: pa.array(forest.anomaly(_to_feature_matrix(counts))),
        "double",
    )
    binned_scores = labelled_stats.select(
        "label", floor(anomaly_score * _SCORE_BINS).alias("bin")
    )
    histogram = np.zeros((2, _SCORE_BINS + 1), np.int64)
    for is_good, bin_index, count in (
        binned_scores.groupBy("label", "bin").count().collect()
    ):
        histogram[int(is_good), bin_index] = count
    bad_counts, good_counts = histogram
    if not bad_counts.any() or not good_counts.any():
        return _UNCALIBRATED_THRESHOLD
    error_counts = (
        lengths_to_offsets(bad_counts)
        + good_counts.sum()
        - lengths_to_offsets(good_counts)
    )
    best_bins = np.flatnonzero(error_counts == error_counts.min())
    return float(best_bins[len(best_bins) // 2] / _SCORE_BINS)


def fit_quality_model(
    doc_stats: DataFrame, labels: DataFrame, n_trees: int = 500, seed: int = 0
) -> QualityModel:
    """Fit a quality model on ``doc_id`` and the columns from ``add_rule_statistics``.

    ``doc_stats`` is read several times, so it is best materialised first.

    Each tree is trained on 128 documents sampled from those that pass the base rules. The threshold is calibrated on
    all passing documents that have a ``quality`` in ``labels`` (1 is good). Null and conflicting labels are ignored,
    and the threshold defaults to 0.75 unless there are both good and bad examples.
    """
    passing_docs = doc_stats.where(
        ~_fails_base_rules(col("n_words"), col("n_repeat_words"))
    )
    sample = sample_distinct_rows(
        passing_docs.select("doc_id", _counts_struct()), n_trees * ROWS_PER_TREE
    ).toArrow()
    forest = IsolationForest.fit(
        _to_feature_matrix(sample["counts"].combine_chunks()), n_trees, seed
    )
    return QualityModel(
        forest,
        _calibrate_threshold(
            passing_docs.join(get_consistent_labels(labels, "quality"), "doc_id"),
            forest,
        ),
    )


def score_quality(doc_stats: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``base_failed``, ``anomaly`` and ``kept`` to the output of ``add_rule_statistics``.

    A document fails the base rules if it has fewer than 50 words (including null or empty text) or if over half of its
    words are repeats. It is kept if it passes and its anomaly score is below the threshold. Identical texts get the
    same result, and empty input gives empty output. Other columns pass through unless they share a name with an added
    column.
    """
    return expand_struct(
        doc_stats, map_slices(_counts_struct(), model.verdicts, _RESULT_SCHEMA)
    )


def drop_low_quality_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a model on ``docs`` and return the rows it keeps, with no added columns. Empty input gives empty output."""
    with scratch_tables(docs.sparkSession) as stage:
        model = fit_quality_model(
            stage(add_rule_statistics(docs.select("doc_id", "text")).drop("text")),
            labels,
        )
    return docs.where(
        map_slices(
            text_or_empty(),
            lambda texts: model.verdicts(compute_text_statistics(texts)),
            _RESULT_SCHEMA,
        )["kept"]
    )
