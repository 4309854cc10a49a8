"""Nearest-centroid search for integer vectors, using pairwise bisector tests.

A point x is closer to centroid j than to centroid i iff `x . 2(cj - ci) > |cj|^2 - |ci|^2`.
Both sides are integers, so the comparison has no rounding error.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

Centroids = Sequence[Sequence[int]]


class _Planes(NamedTuple):
    """Entry `[j][i]` of `normals` and `thresholds` defines the bisector of centroids i < j."""

    centroids: np.ndarray
    normals: list[np.ndarray]
    thresholds: list[np.ndarray]

    @classmethod
    def between(cls, centroids: np.ndarray) -> "_Planes":
        squared_norms = (centroids * centroids).sum(axis=1)
        indices = range(len(centroids))
        normals = [2 * (centroids[j] - centroids[:j]) for j in indices]
        return cls(
            centroids, normals, [squared_norms[j] - squared_norms[:j] for j in indices]
        )


class CentroidBisectors:
    """Bisecting hyperplanes for all pairs of k centroids, stored as k(k-1)/2 vectors."""

    def __init__(self, centroids: Centroids):
        self._centroids = np.array(centroids, np.int64)
        self._planes: dict[np.dtype, _Planes] = {}

    def exact(self, points: np.ndarray) -> np.ndarray:
        """Return the points, converted to arbitrary-precision integers if int64 could overflow."""
        limit = math.isqrt(np.iinfo(np.int64).max // (4 * points.shape[1]))
        fits_int64 = all(
            -limit <= arr.min() and arr.max() <= limit
            for arr in (points, self._centroids)
        )
        return points if fits_int64 else points.astype(object)

    def winners(self, points: np.ndarray) -> np.ndarray:
        """Return the index of each point's nearest centroid, using k - 1 comparisons.

        `points` must come from `exact`. Candidates are tested in index order and must be strictly
        closer than the current best, so ties resolve to the lowest index.
        """
        _, normals, thresholds = self._planes_for(points)
        labels = np.zeros(len(points), np.int32)
        for candidate in range(1, len(normals)):
            dot_products = np.einsum("nd,nd->n", points, normals[candidate][labels])
            labels[dot_products > thresholds[candidate][labels]] = candidate
        return labels

    def distances(self, points: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return each point's squared distance to its centroid. `points` must come from `exact`."""
        diffs = points - self._planes_for(points).centroids[labels]
        return np.einsum("nd,nd->n", diffs, diffs)

    def _planes_for(self, points: np.ndarray) -> _Planes:
        if points.dtype not in self._planes:
            self._planes[points.dtype] = _Planes.between(
                self._centroids.astype(points.dtype)
            )
        return self._planes[points.dtype]
