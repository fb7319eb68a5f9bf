"""Batch encoding and decoding between texts and token ids for a byte-level BPE vocabulary."""

import re
from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa

from panelfolio.llm.kernels.batches import (
    unflatten_bytes,
    flatten_bytes,
    slice_texts_by_bytes,
    to_utf8_bytes,
)
from panelfolio.llm.kernels.merges import MergeRules
from panelfolio.llm.kernels.pretokens import find_word_starts

# Bytes that map to their own code point in a vocabulary file. The rest map, in order, to U+0100 onwards.
PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]


def byte_alphabet() -> dict[str, int]:
    """Return the mapping from vocabulary file characters to byte values."""
    unprintable = sorted(set(range(256)) - set(PRINTABLE_BYTES))
    return {chr(byte): byte for byte in PRINTABLE_BYTES} | {
        chr(256 + n): b for n, b in enumerate(unprintable)
    }


def encode_batches(
    batches: Iterator[pa.Array], merges: MergeRules, added_tokens: Mapping[bytes, int]
) -> Iterator[pa.ListArray]:
    """Apply :func:`encode` to batches of any size, one bounded slice at a time."""
    return (
        encode(texts[s], merges, added_tokens)
        for texts in batches
        for s in slice_texts_by_bytes(texts)
    )


def encode(
    texts: pa.Array, merges: MergeRules, added_tokens: Mapping[bytes, int]
) -> pa.ListArray:
    """Encode each text as token ids. Each distinct word in the batch is encoded only once."""
    data, offsets = flatten_bytes(to_utf8_bytes(texts))
    added_spans = _find_added_tokens(data, offsets, added_tokens)
    is_word_start = find_word_starts(
        data, np.concatenate([offsets, added_spans[:, 0], added_spans[:, 1]])
    )
    for start, end, _ in added_spans:
        is_word_start[start + 1 : end] = False
    word_offsets = np.flatnonzero(is_word_start)
    words = unflatten_bytes(data, word_offsets).dictionary_encode()

    added_ids = pa.array(
        [[token_id] for token_id in added_tokens.values()], pa.list_(pa.int32())
    )
    word_indices = words.indices.to_numpy().copy()
    word_indices[word_offsets.searchsorted(added_spans[:, 0])] = (
        len(words.dictionary) + added_spans[:, 2]
    )
    by_word = pa.concat_arrays([merges.encode(words.dictionary), added_ids]).take(
        word_indices
    )
    return pa.ListArray.from_arrays(
        by_word.offsets.take(word_offsets.searchsorted(offsets)), by_word.values
    )


def decode(ids: pa.ListArray, vocab: pa.LargeBinaryArray) -> pa.StringArray:
    """Decode each list of token ids to text. ``vocab`` must end with an empty entry for null and unknown ids."""
    tokens = ids.flatten().fill_null(-1).to_numpy()
    unknown_id = len(vocab) - 1
    data, offsets = flatten_bytes(
        vocab.take(np.where((tokens < 0) | (tokens > unknown_id), unknown_id, tokens))
    )
    ends = np.cumsum(ids.value_lengths().fill_null(0).to_numpy())
    texts = unflatten_bytes(data, offsets[np.concatenate([[0], ends])])
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )


def pack_token_ids(ids: pa.ListArray) -> pa.BinaryArray:
    """Serialize each list of token ids as little-endian unsigned 32-bit integers."""
    ends = np.cumsum(ids.value_lengths().fill_null(0).to_numpy())
    data = ids.flatten().to_numpy().astype("<u4").view(np.uint8)
    return unflatten_bytes(data, 4 * np.concatenate([[0], ends])).cast(pa.binary())


def _find_added_tokens(
    data: np.ndarray, offsets: np.ndarray, added_tokens: Mapping[bytes, int]
) -> np.ndarray:
    """Return (start, end, index in ``added_tokens``) for the leftmost-longest matches within each text."""
    pattern = re.compile(
        b"|".join(map(re.escape, sorted(added_tokens, key=len, reverse=True)))
    )
    token_index = {token: i for i, token in enumerate(added_tokens)}
    content = data.tobytes()
    text_spans = pairwise(offsets.tolist() if added_tokens else [])
    matches = [
        (*m.span(), token_index[m[0]])
        for span in text_spans
        for m in pattern.finditer(content, *span)
    ]
    return np.array(matches, np.int64).reshape(-1, 3)
