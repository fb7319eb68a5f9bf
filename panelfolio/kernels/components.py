"""Principal component analysis (PCA) from a covariance matrix."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

# Row count, mean vector and centred Gram matrix (summed products of deviations from the mean).
GramStats = tuple[int, np.ndarray, np.ndarray]
# Rows per block, sized to stay in the CPU cache while iterating over features.
CACHE_BLOCK_ROWS = 4096


def validate_variance(variance: float) -> None:
    """Raise ``ValueError`` unless the explained variance ratio is strictly between 0 and 1."""
    if not 0 < variance < 1:
        raise ValueError(f"The share of variance must lie between 0 and 1: {variance}")


class Projection(NamedTuple):
    """A PCA projection: the mean, the retained components (rows of ``axes``) and explained variance ratio."""

    mean: np.ndarray
    axes: np.ndarray
    explained: float | None

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Project each row onto the axes.

        Accumulating one feature at a time gives identical rows identical scores in any batch, which
        matrix multiplication does not guarantee.
        """
        scores = np.zeros((len(self.axes), len(features)))
        for start in range(0, len(features), CACHE_BLOCK_ROWS):
            rows = slice(start, start + CACHE_BLOCK_ROWS)
            for values, mean, loadings in zip(
                features[rows].T, self.mean, self.axes.T, strict=True
            ):
                scores[:, rows] += loadings[:, None] * (values - mean)
        return np.ascontiguousarray(scores.T)


class ProjectionScoreCache:
    """Caches a feature matrix's scores per axis, so axes shared across projections are computed once."""

    def __init__(self, features: np.ndarray):
        self._features = features
        self._by_axis = {}

    def under(self, projection: Projection) -> np.ndarray:
        """Return the same values as :meth:`Projection.scores`, in column-major order."""
        keys = [(projection.mean.tobytes(), axis.tobytes()) for axis in projection.axes]
        if uncached := [i for i, key in enumerate(keys) if key not in self._by_axis]:
            scores = projection._replace(axes=projection.axes[uncached]).scores(
                self._features
            )
            self._by_axis |= {
                keys[i]: column.copy()
                for i, column in zip(uncached, scores.T, strict=True)
            }
        return np.reshape(
            [self._by_axis[key] for key in keys], (len(keys), len(self._features))
        ).T


def centred_gram(features: np.ndarray) -> GramStats:
    """Compute the row count, mean and centred Gram matrix.

    Values are shifted by the first row, so a constant column gets an exact mean and products of exactly 0.
    """
    centred = np.subtract(features, features[0], dtype=float)
    offset = centred.mean(axis=0)
    centred -= offset
    return len(features), features[0] + offset, centred.T @ centred


def merge_grams(partials: Sequence[GramStats]) -> GramStats:
    """Merge partial Gram matrices by summing them and adding the scatter of the means (Chan et al., 1983)."""
    counts, means, grams = zip(*partials, strict=True)
    weights = np.array(counts)[:, None]
    shifted = np.array(means) - means[0]
    offset = (weights * shifted).sum(axis=0) / sum(counts)
    deviations = np.sqrt(weights) * (shifted - offset)
    return sum(counts), means[0] + offset, sum(grams) + deviations.T @ deviations


@dataclass(frozen=True)
class Spread:
    """The mean and covariance matrix of a set of vectors."""

    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(cls, features: np.ndarray) -> "Spread":
        """Compute the mean and covariance of the rows. Identical rows have a covariance of exactly 0."""
        return cls.of_gram(centred_gram(features))

    @classmethod
    def of_gram(cls, stats: GramStats) -> "Spread":
        """Derive the mean and covariance from Gram statistics."""
        n_rows, mean, gram = stats
        return cls(mean, gram / n_rows)

    def projection(self, variance: float | None) -> Projection:
        """Select the fewest components whose cumulative explained variance ratio exceeds ``variance``.

        ``None`` returns the identity projection. Each component's sign is chosen so that its
        largest-magnitude loading is positive.
        """
        n_features = len(self.mean)
        if variance is None:
            return Projection(np.zeros(n_features), np.eye(n_features), 1.0)
        if np.trace(self.covariance) <= 0:
            return Projection(self.mean, np.empty((0, n_features)), None)
        eigenvalues, eigenvectors = self._decomposition
        cumulative_variance = np.maximum(eigenvalues[::-1], 0).cumsum()
        cumulative_ratios = cumulative_variance / cumulative_variance[-1]
        n_components = min(
            int(cumulative_ratios.searchsorted(variance, side="right")) + 1, n_features
        )
        axes = eigenvectors.T[::-1][:n_components]
        signs = np.sign(axes[np.arange(n_components), np.abs(axes).argmax(axis=1)])
        return Projection(
            self.mean, axes * signs[:, None], float(cumulative_ratios[n_components - 1])
        )

    @cached_property
    def _decomposition(self) -> tuple[np.ndarray, np.ndarray]:
        return np.linalg.eigh(self.covariance)
