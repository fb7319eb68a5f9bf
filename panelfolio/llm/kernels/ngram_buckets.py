"""Hash the word n-grams of a batch of texts into CRC-32 buckets without materialising the n-grams.

CRC is linear: the CRC of a concatenation is the first string's CRC, advanced by the second string's byte
length, XORed with the second string's CRC. Only distinct words are hashed, and the rest is table lookups.
"""

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa

from panelfolio.llm.kernels.batches import unflatten_bytes, flatten_bytes, to_utf8_bytes

# Lowercases each byte and maps word delimiters (ASCII punctuation, control characters and whitespace) to 0.
BYTE_FOLD_TABLE = np.frombuffer(
    re.sub(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]", b"\0", bytes(range(256)).lower()),
    np.uint8,
)
SPACE_CRC = np.uint32(crc32(b" "))
DIGIT_BITS = 5


class NgramHasher:
    """Hashes n-grams of 1 to ``max_words`` words, joined by single spaces, into ``n_buckets`` buckets."""

    def __init__(self, n_buckets: int, max_words: int):
        self._n_buckets = np.uint32(n_buckets)
        self._max_words = max_words
        self._tables = _build_crc_advance_tables()

    def __call__(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram size, yield the buckets of all n-grams in order and the n-gram count per text."""
        words, n_words = _split_words(texts)
        crcs = np.fromiter(map(crc32, words.dictionary.to_pylist()), np.uint32)
        lengths = np.diff(flatten_bytes(words.dictionary)[1]).astype(np.uint32)
        prefixed_crcs = self._advance(np.full(len(crcs), SPACE_CRC), lengths) ^ crcs
        ngram_crcs, prefixed_crcs, lengths = (
            arr[words.indices.to_numpy()] for arr in (crcs, prefixed_crcs, lengths + 1)
        )
        text_ids = np.repeat(np.arange(len(texts), dtype=np.int32), n_words)
        for offset in range(self._max_words):
            if offset:
                ngram_crcs = (
                    self._advance(ngram_crcs[:-1], lengths[offset:])
                    ^ prefixed_crcs[offset:]
                )
            in_same_text = text_ids[: len(ngram_crcs)] == text_ids[offset:]
            yield ngram_crcs[in_same_text] % self._n_buckets, np.maximum(
                n_words - offset, 0
            )

    def _advance(
        self, crcs: np.ndarray, lengths: np.ndarray, digit_index: int = 0
    ) -> np.ndarray:
        """Advance each CRC by its byte length, processing ``DIGIT_BITS`` bits of the length at a time."""
        crcs = _apply_crc_table(
            self._tables[digit_index], crcs, (lengths & (1 << DIGIT_BITS) - 1) << 10
        )
        if len(pending := np.flatnonzero(lengths >> DIGIT_BITS)):
            crcs[pending] = self._advance(
                crcs[pending], lengths[pending] >> DIGIT_BITS, digit_index + 1
            )
        return crcs


def _split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    data, offsets = flatten_bytes(to_utf8_bytes(texts))
    folded = BYTE_FOLD_TABLE.take(data)
    in_word = folded != 0
    is_boundary = np.concatenate([[True], ~in_word])
    is_boundary[offsets] = True
    starts = np.flatnonzero(in_word & is_boundary[:-1])
    is_word_end = in_word.copy()
    is_word_end[:-1] &= is_boundary[1:-1] | ~in_word[1:]
    ends = np.cumsum(np.flatnonzero(is_word_end) + 1 - starts)
    words = unflatten_bytes(folded[in_word], np.concatenate([[0], ends]))
    return words.dictionary_encode(), np.diff(starts.searchsorted(offsets))


def _apply_crc_table(
    table: np.ndarray, crcs: np.ndarray, offset: np.ndarray | int = 0
) -> np.ndarray:
    """Apply the linear map stored at ``offset`` in ``table``, which has 256 entries per CRC byte."""
    mapped = table.take(offset + (crcs & 255))
    for byte in (1, 2, 3):
        mapped ^= table[256 * byte :].take(offset + (crcs >> 8 * byte & 255))
    return mapped


def _build_crc_advance_tables() -> list[np.ndarray]:
    """Build one table per digit position of a length, holding the CRC advance map for each digit value."""
    identity = np.concatenate(
        [np.arange(256, dtype=np.uint32) << 8 * byte for byte in range(4)]
    )
    step = np.array(
        [crc32(b"\0", crc) ^ crc32(b"\0") for crc in identity.tolist()], np.uint32
    )
    tables = []
    for _ in range(0, 32, DIGIT_BITS):
        maps = [identity]
        for _ in range(1 << DIGIT_BITS):
            maps.append(_apply_crc_table(step, maps[-1]))
        step = maps.pop()
        tables.append(np.concatenate(maps))
    return tables
