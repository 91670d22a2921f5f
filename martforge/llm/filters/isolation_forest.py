"""Isolation forest (Liu, Ting and Zhou, 2008): points isolated by fewer random splits are more anomalous."""

from dataclasses import dataclass
from typing import Self

import numpy as np

# Low-quality documents form clusters, which large samples and deep trees mask; smaller ones miss isolated outliers.
ROWS_PER_TREE = 128
_DEPTH = 5
_POINTS_PER_BATCH = 128


def _expected_path_length(n_points: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``n_points`` points."""
    return 2 * (np.sum(1 / np.arange(1, n_points + 1)) - 1) if n_points > 1 else 0.0


@dataclass(frozen=True)
class IsolationForest:
    """An ensemble of complete binary trees in which node ``n`` has children ``2n`` and ``2n + 1``.

    An unsplit node has an infinite split threshold, which routes every point to the same leaf.
    """

    features: np.ndarray
    cuts: np.ndarray
    path_lengths: np.ndarray
    usual_path: float

    @classmethod
    def fit(cls, sample: np.ndarray, trees: int, seed: int) -> Self:
        rng = np.random.default_rng(seed)
        subsample_size = min(ROWS_PER_TREE, len(sample))
        features = np.zeros((trees, 1 << _DEPTH), int)
        thresholds = np.full((trees, 1 << _DEPTH), np.inf)
        path_lengths = np.zeros((trees, 2 << _DEPTH))

        def build_subtree(tree: int, node: int, depth: int, points: np.ndarray) -> None:
            varying_features = np.flatnonzero((points != points[:1]).any(0))
            if depth == _DEPTH or not len(varying_features):
                path_lengths[tree, node << (_DEPTH - depth)] = (
                    depth + _expected_path_length(len(points))
                )
                return
            features[tree, node] = rng.choice(varying_features)
            values = points[:, features[tree, node]]
            thresholds[tree, node] = rng.uniform(values.min(), values.max())
            build_subtree(
                tree, 2 * node, depth + 1, points[values <= thresholds[tree, node]]
            )
            build_subtree(
                tree, 2 * node + 1, depth + 1, points[values > thresholds[tree, node]]
            )

        for tree in range(trees):
            build_subtree(
                tree, 1, 0, sample[rng.permutation(len(sample))[:subsample_size]]
            )
        return cls(
            features, thresholds, path_lengths, _expected_path_length(subsample_size)
        )

    def anomaly(self, points: np.ndarray) -> np.ndarray:
        """Return an anomaly score between 0 and 1 for each point.

        A point with the expected path length scores 0.5, as does every point if the forest was fitted on a single row.
        """
        batches = np.split(
            points, range(_POINTS_PER_BATCH, len(points), _POINTS_PER_BATCH)
        )
        mean_path_lengths = np.concatenate(
            [self._mean_paths(batch) for batch in batches]
        )
        return (
            2 ** -(mean_path_lengths / self.usual_path)
            if self.usual_path
            else np.full(len(points), 0.5)
        )

    def _mean_paths(self, points: np.ndarray) -> np.ndarray:
        tree_indices = np.arange(len(self.cuts))
        nodes = np.ones((len(points), len(self.cuts)), int)
        for _ in range(_DEPTH):
            values = np.take_along_axis(
                points, self.features[tree_indices, nodes], axis=1
            )
            nodes = 2 * nodes + (values > self.cuts[tree_indices, nodes])
        return self.path_lengths[tree_indices, nodes].mean(1)
