"""SimHash text fingerprints, and Hamming distance search between two tiles of fingerprints."""

from itertools import islice, repeat

import numpy as np
from xxhash import xxh64_intdigest

SHINGLE_SEED = 42
# The maximum value of a uint16 counter.
MAX_VOTES_PER_BATCH = 65_535
# Sized so that a block of pairwise XORs fits in the CPU cache.
BLOCK_ROWS = 128


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the text's SimHash as a signed integer: the bits set in more than half of its shingle hashes."""
    words = text.lower().split()
    length = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(*(islice(words, offset, None) for offset in range(length)), strict=False),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, MAX_VOTES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles), "little", signed=True
    )


def find_close_pairs(
    left: np.ndarray, right: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right indices of fingerprint pairs with a Hamming distance of at most ``radius``."""
    left = left.view(np.uint64)
    right = right.view(np.uint64)
    pair_indices = []
    for start in range(0, len(left), BLOCK_ROWS):
        distances = np.bitwise_count(left[start : start + BLOCK_ROWS, None] ^ right)
        pair_indices.append(np.flatnonzero(distances <= radius) + start * len(right))
    return np.divmod(np.concatenate(pair_indices), len(right))
