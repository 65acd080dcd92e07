"""Centroids of a bounded sample of vectors, fitted on the driver."""

from __future__ import annotations

import numpy as np


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared Euclidean distance of every point (row) to every centroid (column)."""
    return np.maximum(0, (points ** 2).sum(1)[:, None] - 2 * points @ centroids.T + (centroids ** 2).sum(1))


def fit_centroids(points: np.ndarray, k: int, rounds: int = 8, seed: int = 7) -> np.ndarray:
    """At most ``k`` centroids of ``points`` by Lloyd's method.

    Starts from points drawn with a fixed seed, so the same points give the same
    centroids.  A centroid that loses all its points stays where it was.
    """
    points = np.unique(points, axis=0)
    k = min(k, len(points))
    if not k:
        return points
    centroids = points[np.random.default_rng(seed).permutation(len(points))[:k]].copy()
    for _ in range(rounds):
        nearest = squared_distances(points, centroids).argmin(1)
        order = np.argsort(nearest, kind="stable")
        used, first = np.unique(nearest[order], return_index=True)
        size = np.diff(np.append(first, len(points)))
        centroids[used] = np.add.reduceat(points[order], first) / size[:, None]
    return centroids
