"""Vectorised byte-pair encoding (BPE): tokenise greedily, verify, and re-encode only the words that fail.

A token sequence is a word's BPE encoding if and only if every token and every adjacent pair encodes to
itself (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Any candidate can therefore be
verified pair by pair, and greedy longest-match tokenisation gives a good candidate.
"""

import heapq
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from panelfolio.kernels.arrays import to_lists
from panelfolio.llm.kernels.batches import flatten_bytes, concat_ranges

MISSING = np.iinfo(np.int32).max
# Words up to this length are encoded together, one merge per iteration. Longer words use a per-word heap.
SHORT_WORD_BYTES = 64


@dataclass(frozen=True)
class PairTable:
    """A hash table that maps pairs of small integers to an integer, with vectorised lookups."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, entries: Mapping[tuple[int, int], int]) -> "PairTable":
        """Build an open-addressing table with a load factor of at most 0.25."""
        size = 4 << len(entries).bit_length()
        table = cls(np.full(size, -1, np.int64), np.full(size, MISSING, np.int32))
        keys, slots = table._place(*np.array(list(entries), np.int64).reshape(-1, 2).T)
        values = np.array(list(entries.values()), np.int32)
        while len(keys):
            is_empty = table.keys[slots] < 0
            table.keys[slots[is_empty]] = keys[is_empty]
            inserted = table.keys[slots] == keys
            table.values[slots[inserted]] = values[inserted]
            keys = keys[~inserted]
            values = values[~inserted]
            slots = (slots[~inserted] + 1) % size
        return table

    def get(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the value for each pair, or ``MISSING`` if the pair is not in the table."""
        keys, slots = self._place(left, right)
        slot_keys = self.keys.take(slots)
        collisions = np.flatnonzero((slot_keys != keys) & (slot_keys >= 0))
        while len(collisions):
            slots[collisions] = (slots[collisions] + 1) % len(self.keys)
            slot_keys = self.keys[slots[collisions]]
            collisions = collisions[(slot_keys != keys[collisions]) & (slot_keys >= 0)]
        return self.values.take(slots)

    def _place(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.int64) << 31 | right
        return keys, (keys * 0x2545F4914F6CDD1D >> 36) & (len(self.keys) - 1)


class MergeRules:
    """A vocabulary's BPE merge rules, stored as (left, right, merged) token rows in rank order."""

    def __init__(
        self, vocab: Mapping[bytes, int], rules: Sequence[tuple[int, int, int]]
    ):
        self.byte_tokens = np.array(
            [vocab[bytes([byte])] for byte in range(256)], np.int32
        )
        self.rules = np.array(rules, np.int32).reshape(-1, 3)
        self.ranks = PairTable.of(
            {(left, right): rank for rank, (left, right, _) in enumerate(rules)}
        )
        self.made_by = np.full(max(vocab.values()) + 1, -1, np.int32)
        self.made_by[self.rules[:, 2]] = np.arange(len(rules))
        is_valid = self._sound_tokens()
        self.trie, self.token_at = _build_trie(
            {text: token for text, token in vocab.items() if is_valid[token]}
        )

    def encode(self, words: pa.LargeBinaryArray) -> pa.ListArray:
        """Return the token ids of each word. Words must be non-empty."""
        data, offsets = flatten_bytes(words)
        tokens, positions = self.propose(data, offsets)
        counts = np.diff(positions.searchsorted(offsets))
        word_ids = np.repeat(np.arange(len(words)), counts)
        pairs = np.flatnonzero(word_ids[:-1] == word_ids[1:])
        failed = np.unique(
            word_ids[pairs[~self.compatible(tokens[pairs], tokens[pairs + 1])]]
        )

        lengths = np.diff(offsets)
        short, long = (
            failed[(lengths[failed] > SHORT_WORD_BYTES) == is_long]
            for is_long in (False, True)
        )
        reencoded = [
            self.merge_side_by_side(
                data[concat_ranges(offsets[short], lengths[short])], lengths[short]
            ),
            self.merge_with_heaps(words.take(long).to_pylist()),
        ]
        take_indices = np.arange(len(words))
        take_indices[np.concatenate([short, long])] = len(words) + np.arange(
            len(failed)
        )
        return pa.concat_arrays([to_lists(tokens, counts), *reencoded]).take(
            take_indices
        )

    def propose(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenise words by left-to-right longest match, returning the tokens and their start offsets."""
        starts = np.arange(len(data))
        word_ends = np.repeat(offsets[1:], np.diff(offsets))
        longest_match = self.byte_tokens[data]
        ends = starts + 1
        nodes = data
        depth = 1
        while len(starts):
            in_bounds = starts + depth < word_ends[starts]
            starts = starts[in_bounds]
            nodes = self.trie.get(nodes[in_bounds], data[starts + depth])
            starts = starts[nodes != MISSING]
            nodes = nodes[nodes != MISSING]
            depth = depth + 1
            tokens = self.token_at[nodes]
            longest_match[starts[tokens >= 0]] = tokens[tokens >= 0]
            ends[starts[tokens >= 0]] = starts[tokens >= 0] + depth
        is_token_start = np.zeros(len(data), bool)
        positions = offsets[:-1]
        while len(positions):
            is_token_start[positions] = True
            positions = ends[positions[ends[positions] < word_ends[positions]]]
        return longest_match[is_token_start], np.flatnonzero(is_token_start)

    def compatible(
        self, left: np.ndarray, right: np.ndarray, until: np.ndarray | int = MISSING
    ) -> np.ndarray:
        """Return a mask of the token pairs whose boundary no merge with a rank below ``until`` would cross.

        The merges that produced both tokens are undone in reverse order. At each step, the two tokens
        adjacent to the boundary must not have a rule that takes precedence over the merge just undone.
        """
        is_compatible = np.ones(len(left), bool)
        rows = np.arange(len(left))
        while len(rows):
            crosses_boundary = self.ranks.get(left, right) < until
            is_compatible[rows[crosses_boundary]] = False
            active = ~crosses_boundary & (
                np.maximum(self.made_by[left], self.made_by[right]) >= 0
            )
            rows = rows[active]
            left = left[active]
            right = right[active]
            left_rank = self.made_by[left]
            right_rank = self.made_by[right]
            undo_left = left_rank > right_rank
            until = np.where(undo_left, left_rank, right_rank + 1)
            left = np.where(undo_left, self.rules[left_rank, 1], left)
            right = np.where(undo_left, right, self.rules[right_rank, 0])
        return is_compatible

    def merge_side_by_side(self, data: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
        """Run exact BPE on all words at once, merging each one's leftmost lowest-rank pair per iteration."""
        tokens = self.byte_tokens[data]
        word_ids = np.repeat(np.arange(len(lengths)), lengths)
        ranks = np.full(len(data), MISSING, np.int32)
        stale = np.arange(len(data) - 1)
        done_tokens = [tokens[:0]]
        done_word_ids = [word_ids[:0]]
        while len(tokens):
            stale = stale[(stale >= 0) & (stale < len(tokens) - 1)]
            stale = stale[word_ids[stale] == word_ids[stale + 1]]
            ranks[stale] = self.ranks.get(tokens[stale], tokens[stale + 1])
            starts = np.flatnonzero(np.diff(word_ids, prepend=-1))
            best = np.minimum.reduceat(
                ranks.astype(np.int64) << 32 | np.arange(len(ranks)), starts
            )
            has_merge = best >> 32 != MISSING
            active = np.repeat(has_merge, np.diff(starts, append=len(tokens)))
            done_tokens.append(tokens[~active])
            done_word_ids.append(word_ids[~active])
            pos = best[has_merge] & 0xFFFFFFFF
            tokens[pos], ranks[pos], active[pos + 1] = (
                self.rules[ranks[pos], 2],
                MISSING,
                False,
            )
            keep = np.flatnonzero(active)
            pos = keep.searchsorted(pos)
            tokens = tokens[keep]
            word_ids = word_ids[keep]
            ranks = ranks[keep]
            stale = np.concatenate([pos - 1, pos])
        tokens = np.concatenate(done_tokens)
        word_ids = np.concatenate(done_word_ids)
        return to_lists(
            tokens[np.argsort(word_ids, kind="stable")],
            np.bincount(word_ids, minlength=len(lengths)),
        )

    def merge_with_heaps(self, words: Sequence[bytes]) -> pa.ListArray:
        """Run exact BPE with a heap, in ``O(n log n)`` time per word."""
        ranked_rules = enumerate(self.rules.tolist() if words else [])
        rules_by_pair = {
            (left, right): (rank, token) for rank, (left, right, token) in ranked_rules
        }
        encoded = [
            _merge(self.byte_tokens[list(word)].tolist(), rules_by_pair)
            for word in words
        ]
        return pa.array(encoded, pa.list_(pa.int32()))

    def _sound_tokens(self) -> np.ndarray:
        """Return a mask of the tokens that are valid longest-match candidates.

        A token is valid if its own bytes encode to it and no more than one rule produces it.
        """
        left, right, merged = self.rules.T
        ranks = np.arange(len(self.rules))
        eligible = (np.bincount(merged)[merged] == 1) & (
            self.made_by[self.rules[:, :2]].max(axis=1) < ranks
        )
        is_valid = np.zeros(len(self.made_by), bool)
        is_valid[self.byte_tokens] = True
        while len(ready := np.flatnonzero(eligible & is_valid[left] & is_valid[right])):
            is_valid[merged[ready]] = self.compatible(
                left[ready], right[ready], until=ready
            )
            eligible[ready] = False
        return is_valid


def _build_trie(vocab: Mapping[bytes, int]) -> tuple[PairTable, np.ndarray]:
    """Return the trie's (node, byte) transition table and each node's token. Node ``b`` is byte ``b``."""
    transitions, terminals = {}, {}
    for text, token in vocab.items():
        node = text[0]
        for byte in text[1:]:
            node = transitions.setdefault((node, byte), 256 + len(transitions))
        terminals[node] = token
    node_tokens = np.full(256 + len(transitions), -1, np.int32)
    node_tokens[list(terminals)] = list(terminals.values())
    return PairTable.of(transitions), node_tokens


def _merge(tokens: list, rules: Mapping[tuple[int, int], tuple[int, int]]) -> list[int]:
    tokens = [None, *tokens, None]
    prev_pos = list(range(-1, len(tokens)))
    next_pos = list(range(1, len(tokens) + 1))
    heap = []

    def push_candidate(pos: int) -> None:
        if rule := rules.get((tokens[pos], tokens[next_pos[pos]])):
            heapq.heappush(heap, (rule, pos))

    for pos in range(1, len(tokens) - 1):
        push_candidate(pos)
    while heap:
        rule, pos = heapq.heappop(heap)
        right_pos = next_pos[pos]
        if rules.get((tokens[pos], tokens[right_pos])) == rule:
            tokens[pos], tokens[right_pos] = rule[1], None
            next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
            push_candidate(prev_pos[pos])
            push_candidate(pos)
    return [token for token in tokens if token is not None]
