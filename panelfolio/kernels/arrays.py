"""Conversion and grouping helpers for Arrow columns and NumPy arrays."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists to the rows of a matrix. Null elements become NaN."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    values = lists.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(lists), len(values) // max(len(lists), 1))


def to_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def group_indices_by_key(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct integer key with its row indices, in their original order."""
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return zip(unique_keys.tolist(), np.split(order, starts[1:]), strict=False)


def rank_within_key(
    keys: np.ndarray, scores: np.ndarray, ids: np.ndarray
) -> np.ndarray:
    """Return each row's 1-based rank within its key, by score descending and then id ascending."""
    order = np.lexsort((ids, -scores, keys))
    ranks = np.empty(len(keys), dtype=np.int32)
    ranks[order] = np.arange(1, len(keys) + 1) - keys[order].searchsorted(keys[order])
    return ranks


def first_n_per_label(labels: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of the first ``count`` rows for each label. Labels are 0-based."""
    sizes = np.bincount(labels)
    order = labels.astype(np.min_scalar_type(len(sizes))).argsort(kind="stable")
    return order[
        np.arange(len(labels)) < np.repeat(sizes.cumsum() - sizes + count, sizes)
    ]


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate batches so that all but the last have at least ``min_rows`` rows."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= min_rows:
            chunk, buffer = pa.concat_batches(buffer), []
            yield chunk
    if buffer:
        yield pa.concat_batches(buffer)


def scatter_rows(chunks: list[tuple[np.ndarray, np.ndarray]]) -> pa.ListArray:
    """Reassemble ``(indices, matrix)`` chunks in index order, as one list per row."""
    indices = np.concatenate([rows for rows, _ in chunks])
    lengths = np.concatenate([np.full(*matrix.shape) for _, matrix in chunks])
    values = np.concatenate([matrix.ravel() for _, matrix in chunks])
    return to_lists(values, lengths).take(np.argsort(indices))


def stack_by_length(
    lists: pa.ListArray, flat_values: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group lists by length, yielding each group's row indices and its stacked ``flat_values``."""
    lengths = lists.value_lengths().to_numpy()
    starts = np.cumsum(lengths) - lengths
    for length, rows in group_indices_by_key(lengths):
        yield rows, flat_values[starts[rows, None] + np.arange(length)]
