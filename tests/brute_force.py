"""Brute-force reference implementations of clustering metrics, suitable only for small datasets."""

import numpy as np


def silhouettes(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute each point's silhouette coefficient from all pairwise distances."""
    scores = np.zeros(len(points))
    for index, point in enumerate(points):
        distances = np.linalg.norm(points - point, axis=1)
        in_same_cluster = labels == labels[index]
        if in_same_cluster.sum() > 1:
            intra_dist = distances[in_same_cluster].sum() / (in_same_cluster.sum() - 1)
            inter_dist = min(
                distances[labels == c].mean() for c in set(labels) - {labels[index]}
            )
            scores[index] = (inter_dist - intra_dist) / (
                max(intra_dist, inter_dist) or 1
            )
    return scores


def distances_to_centroids(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute the Euclidean distance from each point to each cluster centroid."""
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return np.linalg.norm(points[:, None] - centroids, axis=2)


def best_kmeans_cost(points: np.ndarray, k: int, n_init: int = 100) -> float:
    """Return the lowest k-means cost across ``n_init`` random initializations."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(n_init):
        distances = np.linalg.norm(
            points[:, None] - rng.choice(points, k, replace=False), axis=2
        )
        for _ in range(30):
            distances = distances_to_centroids(points, distances.argmin(axis=1))
        costs.append((distances.min(axis=1) ** 2).sum())
    return min(costs)
