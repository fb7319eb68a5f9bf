"""Incremental k-means passes for points held in one task, each reusing the previous pass's results.

During seeding, distances are computed only to newly added centres. Once centres move, a single-precision
check confirms most labels, and only reassigned points are aggregated again. Every point is still
assigned to its nearest centre in double precision.
"""

from collections.abc import Callable
from functools import cached_property

import numpy as np

from panelfolio.kernels.kmeans import (
    CACHED_GAPS,
    PassResult,
    Points,
    has_close_centres,
    argmin_rows,
    min_id_by_label,
    nearest,
    squared_norms,
    sum_offsets_by_cluster,
)


class TrackedPoints(Points):
    """All points of one fit. ``variates_fn`` supplies their :meth:`Points.waits`, which fits can share.

    One-dimensional points are sorted, so each cluster is a contiguous range.
    """

    def __init__(
        self,
        values: np.ndarray,
        ids: np.ndarray,
        variates_fn: Callable[[int], np.ndarray],
    ):
        self._order = values[:, 0].argsort() if values.shape[1] == 1 else slice(None)
        self._with_ones = np.ones((values.shape[1] + 1, len(ids)))
        self._with_ones[:-1] = values[self._order].T
        super().__init__(self._with_ones[:-1].T, ids[self._order])
        self._waits = variates_fn
        self._least = self._tallied = self._totals = None

    def waits(self, salt: int) -> np.ndarray:
        """Return the shared log-exponential variates, reordered to match these points."""
        return self._waits(salt)[self._order]

    def labels(self, centres: np.ndarray) -> np.ndarray:
        """Return the same labels as :func:`nearest`, computed incrementally."""
        if centres is not self._centres:
            self._centres, self._labels = centres, self._relabel(centres)
        return self._labels

    def tally(self, centres: np.ndarray, before: np.ndarray) -> PassResult:
        """Update the aggregates cached for ``before`` to reflect moved centres and reassigned points."""
        if before is not self._tallied or len(before) != len(centres):
            totals = super().tally(centres, before)
        else:
            prev_labels = self.labels(before)
            labels = self.labels(centres)
            n_clusters = len(centres)
            rows = np.flatnonzero(labels != prev_labels)
            values = self.values[rows]
            sources = prev_labels[rows]
            targets = labels[rows]
            sizes, _, offsets, _ = self._totals
            offsets = offsets - sizes[:, None] * (centres - before)
            offsets += sum_offsets_by_cluster(
                values, targets, centres
            ) - sum_offsets_by_cluster(values, sources, centres)
            n_reassigned = np.bincount(targets, minlength=n_clusters)
            sizes = sizes + n_reassigned - np.bincount(sources, minlength=n_clusters)
            totals = (
                sizes,
                n_reassigned,
                offsets,
                min_id_by_label(self.ids, labels, n_clusters),
            )
        self._tallied, self._totals = centres, totals
        return totals

    def _relabel(self, centres: np.ndarray) -> np.ndarray:
        prev_centres = self._centres
        min_distances = self._least
        n_points = len(self.ids)
        self._least = None
        if len(centres) == 1:
            return np.zeros(n_points, np.intp)
        if has_close_centres(centres):
            return nearest(self.values, centres)
        if centres.shape[1] == 1:
            order = centres[:, 0].argsort()
            sorted_centres = centres[order, 0]
            ends = self._with_ones[0].searchsorted(
                (sorted_centres[1:] + sorted_centres[:-1]) / 2, side="right"
            )
            return order.repeat(np.diff(ends, prepend=0, append=n_points))
        if prev_centres is not None and len(prev_centres) == len(centres):
            labels = self._labels.copy()
            rows = self._in_doubt(centres)
            labels[rows] = nearest(self.values[rows], centres)
            return labels
        if min_distances is not None and np.array_equal(
            prev_centres, centres[: len(prev_centres)]
        ):
            return self._challenge(
                centres, len(prev_centres), self._labels, min_distances
            )
        return self._challenge(
            centres, 0, np.zeros(n_points, np.intp), np.full(n_points, np.inf)
        )

    def _challenge(
        self,
        centres: np.ndarray,
        first_new: int,
        prev_labels: np.ndarray,
        min_distances: np.ndarray,
    ) -> np.ndarray:
        """Reassign the points that are closer to one of ``centres[first_new:]`` than to any earlier centre."""
        weights = _distance_weights(centres[first_new:])
        labels = np.empty_like(prev_labels)
        block_size = max(1, CACHED_GAPS // len(weights))
        for start in range(0, len(labels), block_size):
            block = slice(start, start + block_size)
            distances = weights @ self._with_ones[:, block]
            block_minima = distances.min(axis=0)
            labels[block] = argmin_rows(distances, block_minima)
            labels[block] = (labels[block] + first_new) * (
                block_minima < min_distances[block]
            )
            np.minimum(min_distances[block], block_minima, out=min_distances[block])
        self._least = min_distances
        # New centres have higher indices and unchanged points have 0 here, so the maximum is the right label.
        return np.maximum(labels, prev_labels, out=labels)

    def _in_doubt(self, centres: np.ndarray) -> np.ndarray:
        """Return the indices of points whose current centre is not nearest by more than the rounding error."""
        max_norm, scaled_points = self._rough
        weights = _distance_weights(centres / max_norm).astype(np.float32)
        block_size = max(1, 2 * CACHED_GAPS // len(centres))
        margins = np.empty(len(self.ids), np.float32)
        col_indices = np.arange(block_size)
        for start in range(0, len(margins), block_size):
            block = slice(start, start + block_size)
            distances = weights @ scaled_points[:, block]
            flat_indices = (
                self._labels[block] * distances.shape[1]
                + col_indices[: distances.shape[1]]
            )
            assigned_distances = distances.take(flat_indices)
            distances.ravel()[flat_indices] = np.inf
            margins[block] = distances.min(axis=0) - assigned_distances
        return np.flatnonzero(
            ~(margins > 4 * (len(scaled_points) + 2) * np.finfo(np.float32).eps)
        )

    @cached_property
    def _rough(self) -> tuple[float, np.ndarray]:
        """The maximum norm and the points divided by it, in single precision.

        No scaled point or mean has a norm above 1, so one rounding error bound applies to all of them.
        """
        max_norm = np.sqrt(squared_norms(self.values).max())
        scaled_points = np.ones(self._with_ones.shape, np.float32)
        np.divide(
            self._with_ones[:-1], max_norm, out=scaled_points[:-1], casting="same_kind"
        )
        return max_norm, scaled_points


def _distance_weights(centres: np.ndarray) -> np.ndarray:
    """Return the matrix that maps ``[x, 1]`` to the squared distances from ``x``, minus its squared norm."""
    return np.column_stack([-2 * centres, squared_norms(centres)])
