"""Toxicity scoring with weak supervision (Ratner et al., 2016).

Lexicon and pattern labeling functions vote on every document. A label model estimates their accuracies and
correlations, and assigns each document a soft label. A logistic regression over finer-grained features is then trained
on those labels, so unlabeled documents also contribute to training.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, coalesce, col, posexplode

from martforge.llm.filters.label_model import LabelModel
from martforge.llm.filters.toxic_evidence import ToxicityFeaturizer
from martforge.llm.filters.toxic_lexicons import SEED_LEXICONS, mine_lexicons
from martforge.llm.support.arrays import lengths_to_row_indices, to_numpy
from martforge.llm.support.columns import map_slices, text_or_empty
from martforge.llm.support.scratch import scratch_tables
from martforge.llm.support.training_rows import get_consistent_labels, join_labels
from martforge.session import create_small_dataframe

_CONFIDENT_VOTE_COUNT = 4
_MIN_TOXIC_LABELS = 10
_REGULARISATION = 1e-4
_MAX_ITERATIONS = 40


@dataclass(frozen=True)
class ToxicityModel:
    """A featurizer and its weights. ``label_model`` describes ``evidence.voters`` and is not needed for scoring."""

    evidence: ToxicityFeaturizer
    label_model: LabelModel
    weights: dict[str, float]
    intercept: float

    def scores(self, texts: pa.Array) -> pa.Array:
        features = self.evidence.cues(texts)
        feature_indices = pc.index_in(
            features.flatten(), pa.array(list(self.weights), pa.string())
        ).fill_null(-1)
        weights = np.array([*self.weights.values(), 0.0])[to_numpy(feature_indices)]
        log_odds = self.intercept + np.bincount(
            lengths_to_row_indices(to_numpy(features.value_lengths())),
            weights,
            len(texts),
        )
        return pa.array(np.exp(-np.logaddexp(0, -log_odds)))


def _votes(labeler_names: Sequence[str]) -> Column:
    return array(*[array_contains("cues", name) for name in labeler_names]).alias(
        "votes"
    )


def _to_vote_matrix(votes: pa.ListArray) -> np.ndarray:
    return to_numpy(votes.flatten()).reshape(len(votes), -1)


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, featurizer: ToxicityFeaturizer
) -> DataFrame:
    """Aggregate all documents into ``cues, label, count`` rows.

    Two synthetic rows ensure both classes exist: a non-toxic one with no features, and a toxic one with every vote.
    """
    features_df = docs.select(
        "doc_id",
        map_slices(text_or_empty(), featurizer.cues, "array<string>").alias("cues"),
    )
    counts_df = (
        join_labels(features_df, labels, "left").groupBy("cues", "label").count()
    )
    synthetic_rows = [([], False, 1), (featurizer.voters, True, 1)]
    return counts_df.union(
        create_small_dataframe(
            docs.sparkSession,
            synthetic_rows,
            "cues array<string>, label boolean, count long",
        )
    )


def _fit_label_model(
    examples_df: DataFrame, labeler_names: Sequence[str]
) -> LabelModel:
    """Fit the label model. Only per-pattern vote counts are collected, so the labeler count bounds the result size."""
    patterns_df = examples_df.groupBy(_votes(labeler_names), "label").agg(
        F.sum("count").alias("count")
    )
    table = patterns_df.orderBy("votes", "label").toArrow()
    votes = _to_vote_matrix(table["votes"].combine_chunks())
    labels = to_numpy(table["label"].cast(pa.float64()))
    counts = to_numpy(table["count"])
    pseudo_labels = votes.sum(1) >= _CONFIDENT_VOTE_COUNT
    if counts[labels == 1].sum() < _MIN_TOXIC_LABELS:
        # Correlations alone can explain any agreement, so pseudo-label the high-confidence examples.
        labels = np.where(
            np.isnan(labels) & (pseudo_labels | ~votes.any(1)), pseudo_labels, labels
        )
    return LabelModel.fit(votes, counts, labels, pseudo_labels)


def _posterior(model: LabelModel, labeler_names: Sequence[str]) -> Column:
    inferred = map_slices(
        _votes(labeler_names),
        lambda votes: pa.array(model.posterior(_to_vote_matrix(votes))),
        "double",
    )
    return coalesce(col("label").cast("double"), inferred)


def _fit_classifier(examples_df: DataFrame) -> tuple[dict[str, float], float]:
    """Fit a logistic regression on soft labels: each example appears in both classes, weighted by its ``posterior``."""
    class_probs = posexplode(array(1 - col("posterior"), "posterior")).alias(
        "label", "share"
    )
    weighted_df = examples_df.select("cues", "count", class_probs).withColumn(
        "weight", col("count") * col("share")
    )
    vectorizer = CountVectorizer(inputCol="cues", outputCol="features").fit(examples_df)
    regression = LogisticRegression(
        weightCol="weight",
        regParam=_REGULARISATION,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
    )
    model = regression.fit(vectorizer.transform(weighted_df))
    return (
        dict(zip(vectorizer.vocabulary, model.coefficients.toArray().tolist())),
        model.intercept,
    )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    lexicons: Mapping[str, Sequence[str]] = SEED_LEXICONS,
    max_terms: int = 5000,
) -> ToxicityModel:
    """Fit a toxicity model on all ``docs``, using the ``toxic`` flags in ``labels`` where available.

    Up to ``max_terms`` words and stems are mined from the labeled documents and added to ``lexicons``, which extends
    the labeling functions to other languages. Null and conflicting labels are ignored. With no labels or no documents,
    the model falls back on the supplied lexicons and patterns.
    """
    with scratch_tables(docs.sparkSession) as stage:
        texts_df = docs.select("doc_id", "text")
        valid_labels_df = stage(get_consistent_labels(labels, "toxic"))
        seed_lexicons = {
            **lexicons,
            "all_given": [term for terms in lexicons.values() for term in terms],
        }
        featurizer = ToxicityFeaturizer(
            seed_lexicons
            | mine_lexicons(join_labels(texts_df, valid_labels_df), max_terms, stage)
        )
        examples_df = stage(
            _build_training_examples(texts_df, valid_labels_df, featurizer)
        )
        label_model = _fit_label_model(examples_df, featurizer.voters)
        labeled_df = stage(
            examples_df.withColumn(
                "posterior", _posterior(label_model, featurizer.voters)
            )
        )
        return ToxicityModel(featurizer, label_model, *_fit_classifier(labeled_df))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that a document is toxic, based only on its full ``text``.

    Null or empty text scores like any text with no features. Scoring is row-wise with no shuffle: duplicates are kept
    and score equally, and empty input gives empty output. Other columns pass through; an existing ``score`` is replaced.
    """
    return docs.withColumn("score", map_slices(text_or_empty(), model.scores, "double"))
