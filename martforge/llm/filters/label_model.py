"""A generative label model for noisy, correlated voters (labelling functions), fitted by expectation-maximisation.

Given the latent label, each voter depends on at most one other. The dependencies form the spanning tree that maximises
conditional mutual information (Chow and Liu, 1968), so redundant voters are not double-counted.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

_EM_STEPS = 50
_PSEUDO_COUNT = 0.5
_MIN_PROBABILITY = 1e-30


def _build_max_spanning_tree(mutual_info: np.ndarray) -> np.ndarray:
    """Return each voter's parent in the maximum spanning tree. The first voter is the root and its own parent."""
    parents = np.zeros(len(mutual_info), int)
    in_tree = np.arange(len(mutual_info)) == 0
    while not in_tree.all():
        edge_weights = np.where(in_tree[:, None] & ~in_tree, mutual_info, -np.inf)
        parent, child = np.unravel_index(edge_weights.argmax(), edge_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents


@dataclass(frozen=True)
class LabelModel:
    """``pairs[label, j, a, k, b]`` is P(voter ``j`` votes ``a``, voter ``k`` votes ``b`` | ``label``)."""

    prior: np.ndarray
    pairs: np.ndarray
    parents: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        known_labels: np.ndarray,
        estimated_probs: np.ndarray,
    ) -> Self:
        """Fit the model to boolean ``votes``, one row per vote pattern, weighted by the document ``counts``.

        ``known_labels`` holds each row's label, or NaN if unlabelled. EM initialises those from ``estimated_probs``.
        """
        one_hot_votes = (
            np.stack([~votes, votes], axis=2).reshape(len(votes), -1).astype(float)
        )
        for _ in range(_EM_STEPS):
            soft_labels = np.where(
                np.isnan(known_labels), estimated_probs, known_labels
            )
            model = cls._most_likely(
                one_hot_votes, np.stack([1 - soft_labels, soft_labels]) * counts
            )
            estimated_probs = model.posterior(votes)
        return model

    @classmethod
    def _most_likely(cls, one_hot_votes: np.ndarray, weights: np.ndarray) -> Self:
        n_voters = one_hot_votes.shape[1] // 2
        # Smooth towards the pooled votes so that a voter that never fires does not favour the majority class.
        weights = weights + _PSEUDO_COUNT * weights.sum(0) / weights.sum()
        cooccurrence = np.stack(
            [
                (one_hot_votes.T * label_weights) @ one_hot_votes / label_weights.sum()
                for label_weights in weights
            ]
        )
        joint_probs = np.maximum(
            cooccurrence.reshape(2, n_voters, 2, n_voters, 2), _MIN_PROBABILITY
        )
        prior = weights.sum(1) / weights.sum()
        marginals = joint_probs[:, :, :, 0].sum(3)
        pointwise_mutual_info = np.log(
            joint_probs / marginals[:, :, :, None, None] / marginals[:, None, None]
        )
        return cls(
            prior,
            joint_probs,
            _build_max_spanning_tree(
                np.einsum("y,yjakb->jk", prior, joint_probs * pointwise_mutual_info)
            ),
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        vote_values = votes.astype(int)
        voter_indices = np.arange(len(self.parents))
        conditional_probs = self.pairs / self.pairs.sum(2, keepdims=True)
        likelihoods = conditional_probs[
            :, voter_indices, vote_values, self.parents, vote_values[:, self.parents]
        ]
        likelihoods[:, :, 0] = self.pairs[:, 0, vote_values[:, 0], 0, vote_values[:, 0]]
        log_joint = np.log(self.prior)[:, None] + np.log(likelihoods).sum(2)
        return np.exp(log_joint[1] - np.logaddexp(*log_joint))

    @property
    def rates(self) -> np.ndarray:
        """The positive vote rate of each voter given each label, with shape (labels, voters)."""
        return np.einsum("yjj->yj", self.pairs[:, :, 1, :, 1])

    @property
    def accuracies(self) -> np.ndarray:
        """The precision of each voter's votes for label 1."""
        return self.prior[1] * self.rates[1] / (self.prior @ self.rates)

    @property
    def correlations(self) -> np.ndarray:
        """The correlation between voters after controlling for the label, with shape (voters, voters)."""
        covariance_by_label = (
            self.pairs[:, :, 1, :, 1] - self.rates[:, :, None] * self.rates[:, None]
        )
        covariance = np.einsum("y,yjk->jk", self.prior, covariance_by_label)
        stddev = np.sqrt(np.maximum(np.diag(covariance), 1e-9))
        return covariance / stddev / stddev[:, None]
