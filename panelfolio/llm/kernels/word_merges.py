"""Vectorised byte-pair encoding of short words, for a vocabulary with an end-of-word suffix."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from panelfolio.kernels.arrays import group_indices_by_key, scatter_rows
from panelfolio.llm.kernels.batches import flatten_bytes
from panelfolio.llm.kernels.merges import PairTable

POSITION_BITS = 7
MAX_WORD_BYTES = 1 << POSITION_BITS
NO_RULE = (1 << 31 - POSITION_BITS) - 1
# Small enough for a batch's matrices to fit in the CPU cache.
MERGE_BATCH_WORDS = 16_384


class WordMergeRules:
    """BPE merge rules, given as ``(left, right, merged)`` token ids in rank order.

    ``byte_tokens`` lists the word-internal token id of each byte, followed by the word-final id of each.
    """

    def __init__(
        self, byte_tokens: Sequence[int], rules: Sequence[tuple[int, int, int]]
    ):
        self._byte_tokens = np.array(byte_tokens, np.int32)
        self._merged = np.array([merged for _, _, merged in rules], np.int32)
        self._table = PairTable.of(
            {(left, right): rank for rank, (left, right, _) in enumerate(rules)}
        )
        self._byte_ranks = self._ranks(
            np.repeat(byte_tokens[:256], 512), np.tile(byte_tokens, 256)
        )

    def encode(self, words: pa.LargeBinaryArray) -> pa.ListArray:
        """Return the token ids of words of up to ``MAX_WORD_BYTES``. An empty word yields an empty list."""
        starts = range(0, len(words) + 1, MERGE_BATCH_WORDS)
        return pa.concat_arrays(
            [self._encode_in_step(words[i : i + MERGE_BATCH_WORDS]) for i in starts]
        )

    def _encode_in_step(self, words: pa.LargeBinaryArray) -> pa.ListArray:
        """Encode a batch using a matrix with one column per active word. Each merge round removes a row.

        A word is added once the matrix height equals its length, and removed when no merge rule applies.
        """
        data, offsets = flatten_bytes(words)
        by_length = dict(group_indices_by_key(np.diff(offsets).astype(np.uint8)))
        max_length = max(by_length, default=0)
        active = np.empty(0, np.int64)
        tokens, ranks = (
            np.empty((max(height, 0), 0), np.int32)
            for height in (max_length, max_length - 1)
        )
        empty_indices = by_length.get(0, active)
        finished = [(empty_indices, np.empty((len(empty_indices), 0), np.int32))]
        for height in range(max_length, 0, -1):
            positions = np.arange(height, dtype=np.int32)[:, None]
            if height in by_length:
                symbols = data.take(offsets[by_length[height]] + positions).astype(
                    np.int32
                )
                symbols[-1] += 256
                tokens = np.hstack([tokens, self._byte_tokens.take(symbols)])
                ranks = np.hstack(
                    [ranks, self._byte_ranks.take(symbols[:-1] << 9 | symbols[1:])]
                )
                active = np.concatenate([active, by_length[height]])
            best = (ranks << POSITION_BITS | positions[:-1]).min(
                axis=0, initial=NO_RULE << POSITION_BITS
            )
            is_done = best >> POSITION_BITS == NO_RULE
            finished.append((active[is_done], tokens.T[is_done]))
            pending = np.flatnonzero(~is_done)
            active = active[pending]
            tokens, ranks = self._merge(
                tokens.take(pending, axis=1), ranks.take(pending, axis=1), best[pending]
            )
        return scatter_rows(finished)

    def _merge(
        self, tokens: np.ndarray, ranks: np.ndarray, best: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Merge each column's ``best`` pair (bit-packed rank and position), then rank the two new pairs."""
        merge_pos = best & MAX_WORD_BYTES - 1
        merged = self._merged.take(best >> POSITION_BITS)
        is_before = np.arange(len(ranks), dtype=np.int32)[:, None] < merge_pos
        tokens = tokens[1:] + is_before * (tokens[:-1] - tokens[1:])
        ranks = ranks[1:] + is_before[:-1] * (ranks[:-1] - ranks[1:])
        tokens[merge_pos, np.arange(len(merge_pos))] = merged
        for pair_pos in (merge_pos - 1, merge_pos):
            columns = np.flatnonzero((pair_pos >= 0) & (pair_pos < len(ranks)))
            flat_idx = pair_pos[columns] * len(merge_pos) + columns
            ranks.put(
                flat_idx,
                self._ranks(
                    tokens.take(flat_idx), tokens.take(flat_idx + len(merge_pos))
                ),
            )
        return tokens, ranks

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.minimum(self._table.get(left, right), NO_RULE)
