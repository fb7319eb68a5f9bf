"""k-means as a sequence of passes over the points, with results that merge across any partitioning.

Initialisation oversamples candidate centres with probability proportional to squared distance
(k-means||, Bahmani et al., 2012). Their clusters are merged down to the requested number by Ward's
criterion, then refined by Lloyd's algorithm. Every fit uses this single initialisation.

:func:`plan_passes` implements the whole algorithm, regardless of whether its passes run in one task or
are distributed, so the size of the data only determines where they run.
"""

from collections.abc import Generator, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np

SEED_ROUNDS = 4
# Each seeding round samples this many candidates on top of the number of clusters.
SPARE_SEEDS = 4
MAX_PASSES = 1000
BLOCK_POINTS = 2048
# Distances per block, sized to stay in the CPU cache while the minima are computed.
CACHED_GAPS = 1 << 16

PassResult = tuple[np.ndarray, ...]


class Points:
    """A partition of a fit's points. The latest labels are cached because the next pass reuses them."""

    def __init__(self, values: np.ndarray, ids: np.ndarray):
        self.values = values
        self.ids = ids
        self._centres = self._labels = None

    def labels(self, centres: np.ndarray) -> np.ndarray:
        """Return the index of each point's nearest centre."""
        if centres is not self._centres:
            self._centres, self._labels = centres, nearest(self.values, centres)
        return self._labels

    def gaps(self, centres: np.ndarray) -> np.ndarray:
        """Return each point's squared distance to its nearest centre."""
        labels = self.labels(centres)
        sq_distances = np.zeros(len(self.ids))
        for values, centre_coords in zip(self.values.T, centres.T, strict=True):
            offsets = centre_coords.take(labels)
            offsets -= values
            sq_distances += np.square(offsets, out=offsets)
        return sq_distances

    def waits(self, salt: int) -> np.ndarray:
        """Return the log of an exponential variate per point, determined by its id and ``salt``."""
        return np.log(-np.log(_hash_uniform(self.ids, salt)))

    def tally(self, centres: np.ndarray, before: np.ndarray) -> PassResult:
        """Compute the per-cluster aggregates for an :class:`AggregationPass`."""
        prev_labels = self.labels(before)
        labels = self.labels(centres)
        size = len(centres)
        n_reassigned = np.bincount(labels[labels != prev_labels], minlength=size)
        offsets = sum_offsets_by_cluster(self.values, labels, centres)
        return (
            np.bincount(labels, minlength=size),
            n_reassigned,
            offsets,
            min_id_by_label(self.ids, labels, size),
        )


class SamplingPass(NamedTuple):
    """A pass that samples ``size`` points, weighted by squared distance to the nearest of ``centres``.

    Each point's sampling key is an exponential variate determined by its id, divided by that distance.
    The smallest keys are selected, so the sample does not depend on how the points are partitioned.
    """

    centres: np.ndarray
    size: int
    salt: int

    def run(self, points: Points) -> PassResult:
        """Return the smallest sampling keys in this partition and the corresponding points."""
        weights = (
            points.gaps(self.centres) if len(self.centres) else np.ones(len(points.ids))
        )
        with np.errstate(divide="ignore"):
            keys = points.waits(self.salt) - np.log(weights)
        threshold = (
            np.partition(keys, self.size)[self.size]
            if len(keys) > self.size
            else np.inf
        )
        selected = np.flatnonzero(~(keys > threshold) & (weights != 0))
        selected = selected[keys[selected].argsort()[: self.size]]
        return keys[selected], points.values[selected]

    def combine(self, answers: Sequence[PassResult]) -> PassResult:
        """Merge the results of several partitions."""
        keys, values = map(np.concatenate, zip(*answers, strict=True))
        selected = keys.argsort()[: self.size]
        return keys[selected], values[selected]


class AggregationPass(NamedTuple):
    """A pass that aggregates the points by their nearest centre."""

    centres: np.ndarray
    before: np.ndarray

    def run(self, points: Points) -> PassResult:
        """Return each cluster's size, count reassigned since ``before``, offset sum and minimum id."""
        return points.tally(self.centres, self.before)

    def combine(self, answers: Sequence[PassResult]) -> PassResult:
        """Merge the results of several partitions."""
        *partial_sums, min_ids = zip(*answers, strict=True)
        return *(np.sum(partials, axis=0) for partials in partial_sums), np.min(
            min_ids, axis=0
        )


PassGenerator = Generator[
    SamplingPass | AggregationPass, PassResult, tuple[np.ndarray, np.ndarray]
]


def plan_passes(
    n_clusters: int, n_features: int, seed: int, tolerance: float
) -> PassGenerator:
    """Yield the passes of a fit, then return the centres and each cluster's minimum id.

    At most a fraction ``tolerance`` of the points ends up closer to another cluster's mean. No cluster is
    empty, and there are fewer than ``n_clusters`` only if there are fewer distinct points.
    """
    salts = count(seed << 32)
    centres = np.empty((0, n_features))
    for n_rounds in count(1):
        _, sampled = yield SamplingPass(centres, n_clusters + SPARE_SEEDS, next(salts))
        centres = _append_distinct_centres(centres, sampled)
        if (
            len(sampled) < n_clusters + SPARE_SEEDS
            or n_rounds >= SEED_ROUNDS
            and len(centres) >= n_clusters
        ):
            break
    sizes, _, offsets, _ = yield AggregationPass(centres, centres)
    centres = ward_merge(
        centres + offsets / np.maximum(sizes, 1)[:, None], sizes, n_clusters
    )

    prev_centres, prev_min_ids = centres, None
    for _ in range(MAX_PASSES):
        sizes, n_reassigned, offsets, min_ids = yield AggregationPass(
            centres, prev_centres
        )
        if (
            prev_centres is not centres
            and n_reassigned.sum() <= tolerance * sizes.sum()
        ):
            return prev_centres, prev_min_ids
        prev_centres, prev_min_ids = centres, min_ids
        centres = (centres + offsets / np.maximum(sizes, 1)[:, None])[sizes > 0]
        for _ in range(len(sizes) - len(centres)):
            _, sampled = yield SamplingPass(centres, 1, next(salts))
            prev_centres = centres = np.vstack([centres, sampled])
    raise ArithmeticError(f"A clustering was still moving after {MAX_PASSES} passes")


def answer_here(passes: PassGenerator, points: Points) -> tuple[np.ndarray, np.ndarray]:
    """Run all passes locally on in-memory points."""
    result = None
    try:
        while True:
            result = passes.send(result).run(points)
    except StopIteration as stop:
        return stop.value


def ward_merge(means: np.ndarray, sizes: np.ndarray, n_clusters: int) -> np.ndarray:
    """Merge clusters until ``n_clusters`` remain, choosing the pairs that add the least squared error.

    Reciprocal nearest neighbours are unaffected by other merges, so many pairs can merge per step.
    """
    means = means[sizes > 0]
    sizes = sizes[sizes > 0].astype(float)
    while (excess := len(means) - n_clusters) > 0:
        costs = squared_distances(means, means) / np.add.outer(1 / sizes, 1 / sizes)
        np.fill_diagonal(costs, np.inf)
        neighbours = costs.argmin(axis=1)
        targets = costs.min(axis=1).argsort(kind="stable")[:excess]
        targets = targets[
            (neighbours[neighbours[targets]] == targets)
            & (targets < neighbours[targets])
        ]
        sources = neighbours[targets]
        sizes[targets] += sizes[sources]
        means[targets] += (means[sources] - means[targets]) * (
            sizes[sources] / sizes[targets]
        )[:, None]
        sizes[sources] = 0
        means, sizes = means[sizes > 0], sizes[sizes > 0]
    return means


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centre."""
    needs_exact_distances = has_close_centres(centres)
    if points.shape[1] == 1 and not needs_exact_distances:
        order = centres[:, 0].argsort()
        sorted_centres = centres[order, 0]
        return order.take(
            _count_below((sorted_centres[1:] + sorted_centres[:-1]) / 2, points[:, 0])
        )
    weights = np.column_stack([-2 * centres, squared_norms(centres)])
    labels = np.empty(len(points), dtype=np.intp)
    block_size = max(1, CACHED_GAPS // len(centres))
    for start in range(0, len(points), block_size):
        block = points[start : start + block_size]
        if needs_exact_distances:
            distances = squared_distances(centres, block)
        else:
            augmented = np.ones((block.shape[1] + 1, len(block)))
            augmented[:-1] = block.T
            distances = weights @ augmented
        labels[start : start + block_size] = argmin_rows(
            distances, distances.min(axis=0)
        )
    return labels


def has_close_centres(centres: np.ndarray) -> bool:
    """Check whether two centres are so close that only :func:`squared_distances` can distinguish them."""
    projections = np.sort(centres.sum(axis=1))
    may_be_close = (projections[1:] - projections[:-1]).min(initial=1.0) < 1e-6
    return may_be_close and np.count_nonzero(
        squared_distances(centres, centres) < 1e-12
    ) > len(centres)


def argmin_rows(distances: np.ndarray, minima: np.ndarray) -> np.ndarray:
    """Return the first row holding each column's minimum. Faster than ``argmin`` on short, wide arrays."""
    ranks = np.arange(len(distances), 0, -1, dtype=np.min_scalar_type(len(distances)))
    match_ranks = ((distances == minima).view(np.uint8) * ranks[:, None]).max(axis=0)
    return (
        len(distances) - match_ranks if match_ranks.all() else distances.argmin(axis=0)
    )


def sum_offsets_by_cluster(
    values: np.ndarray, labels: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Sum the offsets of each cluster's points from its centre."""
    offsets = np.empty_like(centres)
    for axis, (column, centre_coords) in enumerate(
        zip(values.T, centres.T, strict=True)
    ):
        offsets[:, axis] = np.bincount(
            labels, column - centre_coords.take(labels), len(centres)
        )
    return offsets


def min_id_by_label(ids: np.ndarray, labels: np.ndarray, size: int) -> np.ndarray:
    """Return the minimum id for each of the ``size`` labels."""
    min_ids = np.full(size, np.iinfo(np.int64).max)
    np.minimum.at(min_ids, labels, ids)
    return min_ids


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean norm of each row."""
    return np.einsum("ij,ij->i", vectors, vectors)


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances, avoiding the cancellation error of a matrix product."""
    distances = np.zeros((len(points), len(others)))
    for point_coords, other_coords in zip(points.T, others.T, strict=True):
        distances += np.subtract.outer(point_coords, other_coords) ** 2
    return distances


def _count_below(cuts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Compute ``cuts.searchsorted(values)``. With few cuts, a linear scan is faster than binary search."""
    if len(cuts) > np.iinfo(np.int8).max or len(values) < BLOCK_POINTS:
        return cuts.searchsorted(values)
    counts = np.full(len(values), len(cuts), np.int8)
    for cut in cuts:
        counts -= (values <= cut).view(np.int8)
    return counts


def _append_distinct_centres(centres: np.ndarray, sampled: np.ndarray) -> np.ndarray:
    return np.vstack(
        [centres, list(dict.fromkeys(map(tuple, sampled.tolist()))) or centres[:0]]
    )


def _hash_uniform(ids: np.ndarray, salt: int) -> np.ndarray:
    """Hash each id to a uniform value in (0, 1). The constants come from the SplitMix64 generator."""
    bits = ids.astype(np.uint64) + np.uint64((salt + 1) * 0x9E3779B97F4A7C15 % 2**64)
    bits = (bits ^ bits >> 30) * 0xBF58476D1CE4E5B9
    bits = (bits ^ bits >> 27) * 0x94D049BB133111EB
    return (((bits ^ bits >> 31) >> 12) + 0.5) / 2**52
