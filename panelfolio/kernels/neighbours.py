"""Nearest-neighbour search within a single task, using a k-d tree with median splits."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from panelfolio.kernels.arrays import group_indices_by_key, to_lists, to_matrix

LEAF_POINTS = 192


class Points(NamedTuple):
    """Vectors with their ids. A tiny per-point ``jitter`` lets a split separate identical vectors."""

    ids: np.ndarray
    vectors: np.ndarray
    jitter: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "Points":
        """Build points from the ``permno``, ``features`` and ``jitter`` columns."""
        ids = table["permno"].to_numpy()
        jitter = table["jitter"].to_numpy()
        return cls(ids, to_matrix(table["features"]), jitter)


class Tree(NamedTuple):
    """A k-d tree. Node ``i`` (1-based) routes points above its split to ``2i + 1`` and the rest to ``2i``."""

    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def grow(cls, points: Points, depth: int) -> "Tree":
        """Build a tree of the given ``depth``, splitting each node at the median of its highest-variance axis."""
        axes = np.zeros(2**depth, dtype=np.int32)
        cuts = np.zeros(2**depth)
        blocks = {1: points.vectors + points.jitter[:, None]}
        for node in range(1, 2**depth):
            block = blocks.pop(node)
            if len(block):
                axes[node] = block.var(axis=0).argmax()
                cuts[node] = np.median(block[:, axes[node]])
            above = block[:, axes[node]] > cuts[node]
            blocks[2 * node], blocks[2 * node + 1] = block[~above], block[above]
        return cls(axes, cuts)

    def leaves_within(
        self, points: Points, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (row, leaf) pairs for each point's own leaf and those across splits within its radius."""
        rows = np.arange(len(points.ids))
        nodes = np.ones_like(rows)
        for _ in range(len(self.cuts).bit_length() - 1):
            offsets = (
                points.vectors[rows, self.axes[nodes]]
                + points.jitter[rows]
                - self.cuts[nodes]
            )
            children = 2 * nodes + (offsets > 0)
            straddles = np.abs(offsets) < radius[rows]
            rows = np.concatenate([rows, rows[straddles]])
            nodes = np.concatenate([children, children[straddles] ^ 1])
        return rows, nodes


def search(
    queries: Points, candidates: Points, count: int, reach: float
) -> pa.ListArray:
    """Return the ``distance`` and ``peer_permno`` of each query's nearest neighbours, closest first.

    A query never matches its own id. It searches its own leaf, then the leaves within ``reach`` times the
    distance to its farthest neighbour so far. With ``reach=1`` the result is exact.
    """
    tree = Tree.grow(
        candidates, ((len(candidates.ids) - 1) // LEAF_POINTS).bit_length()
    )
    rows_by_leaf = dict(
        group_indices_by_key(
            tree.leaves_within(candidates, np.zeros(len(candidates.ids)))[1]
        )
    )
    sq_distances = np.full((len(queries.ids), count), np.inf)
    neighbours = np.zeros(sq_distances.shape, dtype=np.intp)

    def search_leaves(rows: np.ndarray, leaves: np.ndarray) -> None:
        for leaf, indices in group_indices_by_key(leaves):
            if leaf not in rows_by_leaf:
                continue
            query_rows = rows[indices]
            leaf_rows = rows_by_leaf[leaf]
            leaf_distances = _squared_distances(
                queries.vectors[query_rows], candidates.vectors[leaf_rows]
            )
            leaf_distances[
                queries.ids[query_rows, None] == candidates.ids[leaf_rows]
            ] = np.inf
            combined = np.hstack([sq_distances[query_rows], leaf_distances])
            top_k = combined.argpartition(count - 1, axis=1)[:, :count]
            existing = np.take_along_axis(
                neighbours[query_rows], np.minimum(top_k, count - 1), axis=1
            )
            neighbours[query_rows] = np.where(
                top_k < count, existing, leaf_rows[np.maximum(top_k - count, 0)]
            )
            sq_distances[query_rows] = np.take_along_axis(combined, top_k, axis=1)

    rows, own_leaves = tree.leaves_within(queries, np.zeros(len(queries.ids)))
    search_leaves(rows, own_leaves)
    rows, leaves = tree.leaves_within(
        queries, reach * np.sqrt(np.maximum(sq_distances.max(axis=1), 0))
    )
    unvisited = leaves != own_leaves[rows]
    search_leaves(rows[unvisited], leaves[unvisited])

    distances = np.linalg.norm(
        candidates.vectors[neighbours] - queries.vectors[:, None], axis=2
    )
    distances[np.isinf(sq_distances)] = np.inf
    order = np.lexsort((candidates.ids[neighbours], distances))
    neighbours, distances = (
        np.take_along_axis(values, order, axis=1) for values in (neighbours, distances)
    )
    found = np.isfinite(distances)
    columns = {
        "distance": distances[found],
        "peer_permno": candidates.ids[neighbours[found]],
    }
    return to_lists(pa.record_batch(columns).to_struct_array(), found.sum(axis=1))


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances, centring on ``right[0]`` so that small ones keep their precision."""
    left, right = left - right[0], right - right[0]
    distances = left @ (-2 * right.T)
    distances += (right**2).sum(axis=1)
    distances += (left**2).sum(axis=1, keepdims=True)
    return distances
