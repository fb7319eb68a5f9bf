"""Nearest-centre assignment using cached labels and the triangle inequality (based on Hamerly, 2010).

Each point stores its label and a lower bound on its distance to every other centre (``clearances``). When
centres move, the bound decreases by at most the largest shift. A point whose assigned centre is still closer
than the bound keeps its label after one distance computation. Only the rest are compared with all centres.
"""

from typing import NamedTuple

import numpy as np

from panelfolio.kernels.kmeans import (
    BLOCK_POINTS,
    Points,
    nearest,
    squared_distances,
    squared_norms,
)

# Per point: a centre label, the distance to that centre, and a lower bound on the distance to any other.
InitialAssignment = tuple[np.ndarray, np.ndarray, np.ndarray]


class Labelling(NamedTuple):
    """Each point's nearest centre in ``centres``, and a lower bound on its distance to any other."""

    centres: np.ndarray
    labels: np.ndarray
    clearances: np.ndarray

    def narrowed(self) -> "Labelling":
        """Downcast for storage. Bounds are rounded down, which at worst adds distance computations."""
        labels = self.labels.astype(np.min_scalar_type(len(self.centres)))
        lower_bounds = self.clearances.clip(0, np.finfo(np.float16).max).astype(
            np.float16
        )
        return Labelling(
            self.centres, labels, np.nextafter(lower_bounds, np.float16(0))
        )

    def widened(self) -> "Labelling":
        """Upcast to the dtypes used for computation."""
        return Labelling(
            self.centres, self.labels.astype(np.int32), self.clearances.astype(float)
        )


class BoundedPoints(Points):
    """Points that warm-start from a ``known`` labelling, cache the latest one, and count ``n_distances``."""

    def __init__(
        self, values: np.ndarray, ids: np.ndarray, known: Labelling | None = None
    ):
        super().__init__(values, ids)
        self.known, self.n_distances = known, 0

    def labels(self, centres: np.ndarray) -> np.ndarray:
        """Return the same labels as :func:`nearest`, falling back to it for ties within rounding error."""
        if self.known is None or not np.array_equal(centres, self.known.centres):
            labels, distances, lower_bounds = self._carry_over(centres)
            rows = _in_doubt(distances, lower_bounds, centres)
            labels[rows], distances[rows], lower_bounds[rows] = self._measure(
                rows, centres
            )
            if len(
                tied := rows[_in_doubt(distances[rows], lower_bounds[rows], centres)]
            ):
                self.n_distances += len(tied) * len(centres)
                labels[tied], lower_bounds[tied] = (
                    nearest(self.values[tied], centres),
                    0,
                )
            self.known = Labelling(centres, labels, lower_bounds)
        return self.known.labels

    def _carry_over(self, centres: np.ndarray) -> InitialAssignment:
        """Update the cached labels and bounds for centres that have moved or been appended."""
        cached, n_points = self.known, len(self.values)
        if cached is None or len(cached.centres) > len(centres):
            return np.zeros(n_points, np.int32), np.zeros(n_points), np.zeros(n_points)
        moved, added = np.split(centres, [len(cached.centres)])
        shifts = np.sqrt(squared_norms(moved - cached.centres))
        max_other_shift = np.where(np.eye(len(shifts), dtype=bool), 0, shifts).max(
            axis=1
        )
        labels = cached.labels.copy()
        lower_bounds = cached.clearances - max_other_shift[cached.labels]
        distances = np.sqrt(squared_norms(self.values - moved.take(labels, axis=0)))
        self.n_distances += n_points
        if not len(added):
            return labels, distances, lower_bounds

        added_bounds = (
            np.sqrt(squared_distances(moved, added).min(axis=1))[labels] - distances
        )
        rows = _in_doubt(distances, added_bounds, centres)
        added_labels, min_dist, second_dist = self._measure(rows, added)
        closer = min_dist < distances[rows]
        added_bounds[rows] = np.where(
            closer, np.minimum(distances[rows], second_dist), min_dist
        )
        labels[rows[closer]], distances[rows[closer]] = (
            len(moved) + added_labels[closer],
            min_dist[closer],
        )
        return labels, distances, np.minimum(lower_bounds, added_bounds)

    def _measure(self, rows: np.ndarray, centres: np.ndarray) -> InitialAssignment:
        self.n_distances += len(rows) * len(centres)
        weights = -2 * centres.T
        centre_sq_norms = squared_norms(centres)
        labels = np.empty(len(rows), np.int32)
        top_two = np.empty((2, len(rows)))
        for start in range(0, len(rows), BLOCK_POINTS):
            span = slice(start, start + BLOCK_POINTS)
            block = self.values.take(rows[span], axis=0)
            sq_dists = block @ weights + centre_sq_norms
            row_idx = np.arange(len(block))
            labels[span] = sq_dists.argmin(axis=1)
            top_two[0, span], sq_dists[row_idx, labels[span]] = (
                sq_dists[row_idx, labels[span]],
                np.inf,
            )
            top_two[1, span] = sq_dists[row_idx, sq_dists.argmin(axis=1)]
            top_two[:, span] += squared_norms(block)
        return labels, *np.sqrt(np.maximum(top_two, 0))


def _in_doubt(
    distances: np.ndarray, lower_bounds: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Return the indices of points whose distance is not below their bound by more than rounding error."""
    tolerance = 8 * np.sqrt((centres.shape[1] + 2) * np.finfo(np.float64).eps)
    max_norm = np.sqrt(squared_norms(centres).max())
    return np.flatnonzero(
        ~(distances + tolerance * (distances + max_norm) < lower_bounds)
    )
