"""Contract a task's edges into a star forest with the same connected components."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

MAX_BUFFERED_LINKS = 1 << 19
LINK_SCHEMA = "node bigint, parent bigint"


def to_star_forest(edges: np.ndarray) -> np.ndarray:
    """Connect each node directly to the minimum node of its component. ``edges`` has shape (2, n_edges)."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes, nodes[roots]])[:, roots != np.arange(len(nodes))]


def contract_links(
    batches: Iterable[np.ndarray], limit: int = MAX_BUFFERED_LINKS
) -> Iterator[pa.RecordBatch]:
    """Contract a stream of edges into star forests, buffering about ``limit`` edges at a time.

    The last node read stays in the buffer on each flush, so if the stream is sorted by node, all
    parents of a node are merged.
    """
    buffer = [np.empty((2, 0), np.int64)]
    n_buffered = 0
    for edges in batches:
        if not edges.size:
            continue
        buffer.append(edges)
        n_buffered += edges.shape[1]
        if n_buffered > limit:
            contracted = to_star_forest(np.hstack(buffer))
            if contracted.shape[1] > limit // 2:
                is_last_node = contracted[0] == edges[0, -1]
                yield _to_record_batch(contracted[:, ~is_last_node])
                contracted = contracted[:, is_last_node]
            buffer = [contracted]
            n_buffered = contracted.shape[1]
    yield _to_record_batch(to_star_forest(np.hstack(buffer)))


def _to_record_batch(edges: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"node": edges[0], "parent": edges[1]})
