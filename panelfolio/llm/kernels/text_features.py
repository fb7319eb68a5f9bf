"""Sparse text features: hashed words, structural statistics and hashed metadata."""

import math
import string
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa

from panelfolio.llm.kernels.batches import concat_ranges, to_utf8_bytes

# Byte classes whose relative frequencies are used as statistics.
BYTE_CLASSES = [
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\n",
    b".",
    b",;:",
    b"!?",
    b"\"'()-",
    b"#$%&*^|~",
    b"+/<=>@[\\]_`{}",
    bytes(range(128, 256)),
]
BYTE_CLASS_TABLE = np.array(
    [[byte in kind for kind in BYTE_CLASSES] for byte in range(256)], np.float64
)
N_STATISTICS = len(BYTE_CLASSES) + 10
# Knots per statistic. Each value is interpolated between its two nearest knots to allow non-linear effects.
KNOTS = 12
METADATA_BUCKETS = 1024


@dataclass(frozen=True)
class SparseRows:
    """Sparse rows stored as concatenated feature indices and values. Every row is non-empty."""

    features: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        """The start offset of each row."""
        return np.cumsum(self.lengths) - self.lengths

    def take(self, rows: np.ndarray) -> "SparseRows":
        """Return the rows at the given indices."""
        entries = concat_ranges(self.starts[rows], self.lengths[rows])
        return SparseRows(
            self.features[entries], self.values[entries], self.lengths[rows]
        )


def feature_count(word_buckets: int) -> int:
    """Return the total number of features."""
    return N_STATISTICS * KNOTS + METADATA_BUCKETS + word_buckets


def featurise(texts: pa.Array, metadata: pa.ListArray, word_buckets: int) -> SparseRows:
    """Extract features from a non-empty batch of whole texts. ``metadata`` has a list of hashes per text."""
    extracted = [
        _extract_words_and_statistics(text.as_py(), word_buckets)
        for text in to_utf8_bytes(texts)
    ]
    scaled = np.sqrt(np.clip([statistics for _, _, statistics in extracted], 0, 1)) * (
        KNOTS - 1
    )
    lower_knots = np.minimum(scaled.astype(np.int32), KNOTS - 2)
    knot_features = lower_knots + KNOTS * np.arange(N_STATISTICS)
    meta_buckets = (
        metadata.flatten().to_numpy().reshape(len(texts), len(metadata[0]))
        % METADATA_BUCKETS
    )
    fixed_features = np.hstack(
        [knot_features, knot_features + 1, N_STATISTICS * KNOTS + meta_buckets]
    )
    fixed_values = np.hstack(
        [1 - (scaled - lower_knots), scaled - lower_knots, np.ones(meta_buckets.shape)]
    )

    features, values = [], []
    for row, (buckets, weights, _) in enumerate(extracted):
        features += fixed_features[row], buckets + feature_count(0)
        values += fixed_values[row], weights
    lengths = (
        np.array([len(buckets) for buckets, _, _ in extracted])
        + fixed_features.shape[1]
    )
    return SparseRows(
        np.concatenate(features, dtype=np.int32),
        np.concatenate(values, dtype="f4"),
        lengths,
    )


def _extract_words_and_statistics(
    text: bytes, word_buckets: int
) -> tuple[np.ndarray, np.ndarray, list[float]]:
    """Return word buckets, the square roots of their relative frequencies, and statistics on a 0-1 scale."""
    hashes = np.fromiter(map(crc32, text.lower().split()), np.int64)
    buckets, counts = np.unique(hashes % word_buckets, return_counts=True)
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    n_bytes = max(len(text), 1)
    n_words = max(len(hashes), 1)
    n_lines = max(len(lines), 1)
    bigrams = hashes[:-1] * 1_000_003 + hashes[1:]
    statistics = [
        *np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        @ BYTE_CLASS_TABLE
        / n_bytes,
        math.log2(n_words) / 12,
        len(text) / n_words / 24,
        len(lines) / n_words,
        counts.max(initial=0) / n_words,
        np.sort(counts)[-10:].sum() / n_words,
        _count_duplicates(hashes) / n_words,
        _count_duplicates(bigrams) / n_words,
        _count_duplicates(bigrams[:-2] * 31 + bigrams[2:]) / n_words,
        (len(lines) - len(set(lines))) / n_lines,
        sum(line.endswith((b".", b"?", b'"')) for line in lines) / n_lines,
    ]
    return buckets, np.sqrt(counts / n_words), statistics


def _count_duplicates(values: np.ndarray) -> int:
    sorted_values = np.sort(values)
    return np.count_nonzero(sorted_values[1:] == sorted_values[:-1])
