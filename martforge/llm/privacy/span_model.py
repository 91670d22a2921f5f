"""Train a classifier for candidate PII spans, supervised only by labeling function votes.

Expectation-maximisation (Dawid and Skene, 1979) estimates each labeler's vote rate on PII and non-PII spans. This gives
each proposal a soft label, which is used to train a logistic regression over PII types, votes and shape features.
Both steps need only the count of each feature combination, so a single aggregation covers the corpus.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import getbit, inline, lit

from martforge.llm.privacy.kinds import PII_TYPES
from martforge.llm.privacy.labelers import LABELERS, SHAPE_FEATURES

_EM_STEPS = 50
_NEWTON_STEPS = 100
# Prior vote rates for spans where a labeler's vote would be correct and incorrect, respectively.
_RIGHT_RATE, _WRONG_RATE = 0.5, 0.02
# Prior strength: a fixed pseudo-count plus a fraction of the observed spans, so the prior matters at any corpus size.
_BELIEF_SPANS, _BELIEF_SHARE = 20, 0.1
# Bias each span's prior toward its majority vote; otherwise EM could mistake two PII subtypes for the two classes.
_MAJORITY_LOG_ODDS = 3.0

_LABELER_APPLIES = np.array(
    [[pii_type.name in labeler.kinds for labeler in LABELERS] for pii_type in PII_TYPES]
)
_IS_POSITIVE_LABELER = np.array([labeler.personal for labeler in LABELERS])
_HAS_VALIDATOR = np.array([pii_type.proof is not None for pii_type in PII_TYPES])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _weighted_bit_sum(bitmask: Column, weights: np.ndarray) -> Column:
    return sum(
        getbit(bitmask, lit(bit)) * weight
        for bit, weight in enumerate(weights.tolist())
    )


@dataclass(frozen=True)
class SpanModel:
    """A span classifier. ``rates[label, labeler]`` holds vote rates; ``weights`` covers types, labelers, then shapes."""

    rates: np.ndarray
    weights: np.ndarray

    @property
    def reliabilities(self) -> dict[str, float]:
        """Return each labeler's precision, assuming balanced classes."""
        precisions = np.where(
            _IS_POSITIVE_LABELER, self.rates[1], self.rates[0]
        ) / self.rates.sum(0)
        return {
            labeler.name: float(precision)
            for labeler, precision in zip(LABELERS, precisions)
        }

    def accepts(self, proposal: Column) -> Column:
        """Return whether a proposal has a validated type or is more likely than not to be PII."""
        type_weights, vote_weights, shape_weights = np.split(
            self.weights, [len(PII_TYPES), len(PII_TYPES) + len(LABELERS)]
        )
        feature_log_odds = _weighted_bit_sum(
            proposal["votes"], vote_weights
        ) + _weighted_bit_sum(proposal["shapes"], shape_weights)
        return (
            lit(np.where(_HAS_VALIDATOR, np.inf, type_weights).tolist())[
                proposal["rank"]
            ]
            + feature_log_odds
            > 0
        )


def _smooth_with_prior(
    successes: np.ndarray, trials: np.ndarray, prior_rate: np.ndarray | float
) -> np.ndarray:
    prior_strength = _BELIEF_SPANS + _BELIEF_SHARE * trials
    return (successes + prior_strength * prior_rate) / (trials + prior_strength)


def _expectation_maximisation(
    type_one_hot: np.ndarray, votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Estimate labeler vote rates, posterior labels, and the log-odds weights of PII types and votes.

    Validated spans are always labeled PII. Other spans with no positive vote are always labeled non-PII.
    """
    is_correct = np.stack([~_IS_POSITIVE_LABELER, _IS_POSITIVE_LABELER])
    is_validated = type_one_hot @ _HAS_VALIDATOR > 0
    has_positive_vote = votes @ _IS_POSITIVE_LABELER > 0
    majority_bias = np.where(
        votes @ np.where(_IS_POSITIVE_LABELER, 1, -1) > 0,
        _MAJORITY_LOG_ODDS,
        -_MAJORITY_LOG_ODDS,
    )
    posterior = (is_validated | (majority_bias > 0)).astype(float)
    for _ in range(_EM_STEPS):
        class_counts = np.stack([1 - posterior, posterior]) * counts
        rates = _smooth_with_prior(
            class_counts @ votes,
            class_counts @ type_one_hot @ _LABELER_APPLIES,
            np.where(is_correct, _RIGHT_RATE, _WRONG_RATE),
        )
        # Clamp the rates so a labeler can become uninformative but never flip polarity.
        rates = np.minimum(rates, (rates * is_correct).sum(0))
        class_priors = _smooth_with_prior(
            class_counts[1] @ type_one_hot, counts @ type_one_hot, 0.5
        )
        vote_log_ratio = np.log(rates[1] / rates[0])
        abstain_log_ratio = np.log((1 - rates[1]) / (1 - rates[0]))
        weights = np.r_[
            np.log(class_priors / (1 - class_priors))
            + _LABELER_APPLIES @ abstain_log_ratio,
            vote_log_ratio - abstain_log_ratio,
        ]
        posterior = np.where(
            is_validated,
            1,
            has_positive_vote
            * _sigmoid(np.c_[type_one_hot, votes] @ weights + majority_bias),
        )
    return rates, posterior, weights


def _logistic_regression(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit weights using damped Newton steps, with an L2 penalty that keeps rare features near their ``prior``."""
    weights = prior.copy()
    for _ in range(_NEWTON_STEPS):
        predicted = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - targets)) + weights - prior
        hessian = (
            features.T * (counts * predicted * (1 - predicted))
        ) @ features + np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1, np.abs(step).max())
    return weights


def fit_span_model(proposals_df: DataFrame) -> SpanModel:
    """Fit a span model on the ``proposals`` of all rows, falling back to the priors where there are none."""
    combinations = (
        proposals_df.select(inline("proposals"))
        .groupBy("rank", "votes", "shapes")
        .count()
        .collect()
    )
    ranks, vote_bits, shape_bits, counts = (
        np.array(sorted(combinations), np.int64).reshape(-1, 4).T
    )
    type_one_hot = np.eye(len(PII_TYPES))[ranks]
    votes = vote_bits[:, None] >> np.arange(len(LABELERS)) & 1
    shapes = shape_bits[:, None] >> np.arange(len(SHAPE_FEATURES)) & 1
    rates, posterior, weights = _expectation_maximisation(type_one_hot, votes, counts)
    prior = np.r_[weights, np.zeros(len(SHAPE_FEATURES))]
    return SpanModel(
        rates,
        _logistic_regression(
            np.c_[type_one_hot, votes, shapes], posterior, counts, prior
        ),
    )
