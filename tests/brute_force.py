"""Naive single-machine reference implementations for testing Spark jobs that have no SQL equivalent."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Collect a small Spark DataFrame into pandas."""
    return df.toArrow().to_pandas()


def basket_sharpe(returns: pd.DataFrame) -> float:
    """Compute the equal-weighted Sharpe ratio of months-by-securities returns using the full covariance matrix."""
    with np.errstate(invalid="ignore", divide="ignore"):
        return returns.mean().mean() / (
            np.sqrt(returns.cov().to_numpy().sum()) / returns.shape[1]
        )


def momentum_ranks(returns: pd.DataFrame, groups: pd.Series) -> pd.Series:
    """Rank securities within each group by descending momentum, breaking ties by ID."""
    momentum = (1 + returns[groups.index]).prod().round(12).sort_index()
    return momentum.groupby(groups).rank(ascending=False, method="first")


def select_greedy_basket(
    returns: pd.DataFrame, groups: pd.Series
) -> tuple[int, list[int]]:
    """Add securities by rank until the Sharpe ratio stops improving; return the rank cutoff and members."""
    ranks = momentum_ranks(returns, groups)
    baskets = [
        list(ranks.index[ranks <= depth]) for depth in range(1, int(ranks.max()) + 1)
    ]
    sharpe_ratios = np.round(
        [basket_sharpe(returns[members]) for members in baskets] + [np.nan], 12
    )
    stop_index = int(np.argmin(sharpe_ratios[1:] > sharpe_ratios[:-1]))
    return stop_index + 1, baskets[stop_index]


def compute_pca_scores(
    features: np.ndarray, variance_threshold: float
) -> tuple[np.ndarray, float]:
    """Compute PCA scores and their cumulative explained variance ratio using SVD."""
    u, singular_values, _ = np.linalg.svd(
        features - features.mean(axis=0), full_matrices=False
    )
    explained_variance = np.cumsum(singular_values**2) / np.sum(singular_values**2)
    n_components = int(np.argmax(explained_variance > variance_threshold)) + 1
    return (
        u[:, :n_components] * singular_values[:n_components],
        explained_variance[n_components - 1],
    )


def squared_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances."""
    return ((points[:, None] - other_points[None]) ** 2).sum(axis=2)


def clustering_error(points: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the inertia and the fraction of points that are closer to another cluster's centroid."""
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(labels.max() + 1)]
    )
    distances = squared_distances(points, centroids)
    assigned_distances = distances[np.arange(len(points)), labels]
    return assigned_distances.sum(), np.mean(
        assigned_distances > distances.min(axis=1) + 1e-12
    )


def best_kmeans_inertia(points: np.ndarray, n_clusters: int) -> float:
    """Return the lowest inertia across ten standard k-means++ runs."""
    rng, inertias = np.random.default_rng(1), []
    for _ in range(10):
        centroids = points[[rng.integers(len(points))]]
        while (
            len(centroids) < n_clusters
            and (distances := squared_distances(points, centroids).min(1)).any()
        ):
            centroids = np.vstack(
                [centroids, rng.choice(points, p=distances / distances.sum())]
            )
        for _ in range(30):
            labels = squared_distances(points, centroids).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        inertias.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(inertias)
