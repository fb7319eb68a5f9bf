"""Convert Arrow batches of texts and vectors to NumPy arrays, and slice them to bound task memory."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Group items into contiguous slices with a total size of about ``limit``. Items are never split."""
    offsets = np.cumsum(sizes) - sizes
    boundaries = np.flatnonzero(np.diff(offsets // max(limit, 1), prepend=-1))
    return (
        slice(start, stop)
        for start, stop in pairwise([*boundaries.tolist(), len(sizes)])
    )


def slice_texts_by_bytes(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Group whole texts into contiguous slices of about ``limit`` bytes each."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def to_utf8_bytes(texts: pa.Array) -> pa.LargeBinaryArray:
    """Cast texts to binary, replacing nulls with empty byte strings."""
    return texts.cast(pa.large_binary()).fill_null(b"")


def flatten_bytes(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values, and their start offsets plus the final end offset."""
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array from bytes and offsets. Inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges given by ``starts`` and ``lengths``."""
    indices = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    indices += np.arange(len(indices))
    return indices


def to_padded_matrix(
    lists: pa.Array | pa.ChunkedArray, min_width: int = 0
) -> np.ndarray:
    """Stack lists into a matrix, zero-padding rows to the longest list and to at least ``min_width``."""
    lengths = pc.list_value_length(lists).to_numpy()
    values = pc.list_flatten(lists).to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=min_width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix
