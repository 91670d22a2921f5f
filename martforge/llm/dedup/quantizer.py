"""A product quantiser over inverted lists (IVF-PQ; Jégou, Douze and Schmid, 2011) for radius search."""

from dataclasses import dataclass
from typing import Self

import numpy as np

_CODES_PER_SUBSPACE = 256
_CODEBOOK_ROWS = 32 * _CODES_PER_SUBSPACE
_K_MEANS_STEPS = 8
_BLOCK_ROWS = 512
# Upper bound on the float32 rounding error in a squared distance between unit vectors.
_ROUNDING_TOLERANCE = 1e-4


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        np.square(points).sum(1)[:, None]
        - 2 * points @ centroids.T
        + np.square(centroids).sum(1)
    )


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    blocks = np.split(points, range(_BLOCK_ROWS, len(points), _BLOCK_ROWS))
    return np.concatenate(
        [_squared_distances(block, centroids).argmin(1) for block in blocks]
    )


def _fit_k_means(points: np.ndarray, n_clusters: int) -> np.ndarray:
    """Fit up to ``n_clusters`` centroids, initialised from the first points. ``points`` must be in random order."""
    centroids = points[:n_clusters].copy()
    for _ in range(_K_MEANS_STEPS):
        cluster_ids = _find_nearest_centroids(points, centroids)
        sizes = np.bincount(cluster_ids, minlength=len(centroids))
        sums = np.stack(
            [np.bincount(cluster_ids, values, len(centroids)) for values in points.T],
            axis=1,
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


@dataclass(frozen=True)
class Quantizer:
    """An IVF-PQ quantiser with one centroid per inverted list and one residual codebook per subspace."""

    centres: np.ndarray
    codebooks: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, subspaces: int) -> Self:
        """Train on ``sample``, which must be in random order and have a width divisible by ``subspaces``."""
        centroids = _fit_k_means(sample, lists)
        points = sample[-_CODEBOOK_ROWS:]
        subvectors = np.hsplit(
            points - centroids[_find_nearest_centroids(points, centroids)], subspaces
        )
        return cls(
            centroids,
            np.stack(
                [
                    _fit_k_means(subvector, _CODES_PER_SUBSPACE)
                    for subvector in subvectors
                ]
            ),
        )

    @property
    def width(self) -> int:
        return self.centres.shape[1]

    def encode(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each point's inverted list id, one-byte code per subspace, and L2 reconstruction error."""
        list_ids = _find_nearest_centroids(points, self.centres)
        residuals = points - self.centres[list_ids]
        subvectors = np.hsplit(residuals, len(self.codebooks))
        codes = np.stack(
            [
                _find_nearest_centroids(subvector, codebook)
                for subvector, codebook in zip(subvectors, self.codebooks)
            ],
            axis=1,
        )
        reconstructed = self.codebooks[np.arange(len(self.codebooks)), codes].reshape(
            residuals.shape
        )
        return (
            list_ids,
            codes.astype(np.uint8),
            np.linalg.norm(residuals - reconstructed, axis=1),
        )

    def probes(
        self, points: np.ndarray, list_ids: np.ndarray, margin: float
    ) -> np.ndarray:
        """Return a points-by-lists mask of each point's own list and any whose boundary with it is within ``margin``."""
        distances = _squared_distances(points, self.centres)
        excess_distances = distances - distances[np.arange(len(points)), list_ids, None]
        centroid_distances = np.sqrt(
            np.maximum(_squared_distances(self.centres[list_ids], self.centres), 0)
            + _ROUNDING_TOLERANCE
        )
        return excess_distances <= 2 * margin * centroid_distances + _ROUNDING_TOLERANCE

    def may_be_within(
        self,
        radius: float,
        queries: np.ndarray,
        list_id: int,
        codes: np.ndarray,
        errors: np.ndarray,
    ) -> np.ndarray:
        """Return a queries-by-members candidate mask for one list, using distance table lookups on the members' codes.

        The radius is widened by each member's reconstruction error, so there are no false negatives.
        """
        distances = np.zeros((len(queries), len(codes)), np.float32)
        subvectors = np.hsplit(queries - self.centres[list_id], len(self.codebooks))
        for subvector, codebook, subspace_codes in zip(
            subvectors, self.codebooks, codes.T
        ):
            distances += _squared_distances(subvector, codebook).take(
                subspace_codes, axis=1
            )
        return distances <= np.square(radius + errors) + _ROUNDING_TOLERANCE
