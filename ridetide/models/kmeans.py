"""Weighted k-means for small, pre-aggregated datasets."""

from typing import NamedTuple

import numpy as np


class KMeansResult(NamedTuple):
    """Cluster centres, each point's cluster label, and the weighted sum of squared distances."""

    centres: np.ndarray
    labels: np.ndarray
    cost: float


def init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, num_clusters: int, seed: int
) -> np.ndarray:
    """Sample ``num_clusters`` initial centres from distinct points using k-means++ (Arthur and Vassilvitskii, 2007)."""
    rng = np.random.default_rng(seed)
    centre_indices = []
    sampling_weights = weights
    min_sq_distances = np.full(len(points), np.inf)
    for _ in range(num_clusters):
        centre_indices.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        min_sq_distances = np.minimum(
            min_sq_distances, ((points - points[centre_indices[-1]]) ** 2).sum(axis=1)
        )
        sampling_weights = weights * min_sq_distances
    return points[centre_indices]


def fit_kmeans(
    points: np.ndarray,
    weights: np.ndarray,
    init_centres: np.ndarray,
    tolerance: float = 0.0,
) -> KMeansResult:
    """Run Lloyd's algorithm until an iteration's relative cost improvement is at most ``tolerance``.

    Points must be distinct and at least as numerous as the initial centres. The centre of an empty cluster is
    moved to the highest-cost point, so the result has no empty clusters.
    """
    centres, previous_cost = init_centres.copy(), np.inf
    while True:
        sq_distances = sum(
            (coords[:, None] - centre_coords) ** 2
            for coords, centre_coords in zip(points.T, centres.T)
        )
        labels = sq_distances.argmin(axis=1)
        costs = weights * sq_distances[np.arange(len(points)), labels]
        cluster_weights = np.bincount(labels, weights, len(centres))
        if not cluster_weights.all():
            centres[cluster_weights.argmin()] = points[costs.argmax()]
        elif previous_cost - costs.sum() <= tolerance * costs.sum():
            return KMeansResult(centres, labels, costs.sum())
        else:
            centres = np.column_stack(
                [
                    np.bincount(labels, weights * coords) / cluster_weights
                    for coords in points.T
                ]
            )
            previous_cost = costs.sum()
