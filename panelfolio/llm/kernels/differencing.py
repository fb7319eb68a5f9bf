"""Sequence packing into fixed-capacity windows using multiway differencing (Karmarkar and Karp, 1982)."""

import heapq
from bisect import insort
from typing import NamedTuple

import numpy as np


class PackingLayout(NamedTuple):
    """Segments of a token sequence and their assigned windows. Window ids are contiguous from 0."""

    starts: np.ndarray
    lengths: np.ndarray
    windows: np.ndarray


def plan_packing(
    doc_lengths: np.ndarray, capacity: int, max_padding: float
) -> PackingLayout:
    """Split concatenated, non-empty documents into segments and pack them into balanced windows.

    Each document yields as many full windows as possible, plus one segment for the remainder. A window is
    added whenever differencing leaves one over capacity. If the fraction of extra windows would exceed
    ``max_padding``, each window's overflow is split into a new segment and the window count is reset.
    """
    doc_starts = np.cumsum(doc_lengths) - doc_lengths
    n_full, remainders = np.divmod(doc_lengths, capacity)
    full_starts = np.repeat(
        doc_starts - capacity * (np.cumsum(n_full) - n_full), n_full
    )
    full_starts += capacity * np.arange(len(full_starts))
    starts = (doc_starts + capacity * n_full)[remainders > 0]
    lengths = remainders[remainders > 0]

    n_windows = min_windows = -(-int(lengths.sum()) // capacity)
    while True:
        windows = difference(lengths, n_windows)
        overflow = np.bincount(windows, lengths).astype(np.int64) - capacity
        if not (overflow > 0).any():
            break
        n_windows += 1
        if n_windows > min_windows * (1 + max_padding):
            starts, lengths = _trim_overflow(starts, lengths, windows, overflow)
            n_windows = min_windows
    return PackingLayout(
        np.concatenate([full_starts, starts]),
        np.concatenate([np.full(len(full_starts), capacity), lengths]),
        np.concatenate([np.arange(len(full_starts)), len(full_starts) + windows]),
    )


def difference(lengths: np.ndarray, n_windows: int) -> np.ndarray:
    """Assign each segment to a window, balancing loads with the largest differencing method.

    Each segment starts as its own partial partition. The two with the largest load spread are merged, pairing
    the heaviest window of one with the lightest of the other, until one remains. A partition stores only
    its non-empty windows, in ascending load order, as (load, representative segment) pairs.
    """
    parents = np.arange(len(lengths))
    heap = [
        (-length, segment, [(length, segment)])
        for segment, length in enumerate(lengths.tolist())
    ]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, tiebreaker, first), (_, _, second) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        smaller, larger = sorted([first, second], key=len)
        # The heaviest windows of each partition pair with the other's empty ones, so only the rest are merged.
        n_overlap = max(len(smaller) + len(larger) - n_windows, 0)
        for i, (load, segment) in enumerate(reversed(larger[:n_overlap])):
            other_load, other_segment = smaller[i]
            smaller[i], parents[other_segment] = (load + other_load, segment), segment
        del larger[:n_overlap]
        for window in smaller:
            insort(larger, window)
        min_load = larger[0][0] if len(larger) == n_windows else 0
        heapq.heappush(heap, (min_load - larger[-1][0], tiebreaker, larger))
    while not np.array_equal(parents, grandparents := parents[parents]):
        parents = grandparents
    return np.unique(parents, return_inverse=True)[1]


def _trim_overflow(
    starts: np.ndarray, lengths: np.ndarray, windows: np.ndarray, overflow: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split each window's overflow off the end of its longest segment, leaving at least one token."""
    order = np.lexsort((-lengths, windows))
    longest = order[windows[order].searchsorted(np.flatnonzero(overflow > 0))]
    tails = np.minimum(overflow[overflow > 0], lengths[longest] - 1)
    longest = longest[tails > 0]
    tails = tails[tails > 0]
    lengths = lengths.copy()
    lengths[longest] -= tails
    return np.concatenate([starts, starts[longest] + lengths[longest]]), np.concatenate(
        [lengths, tails]
    )
