"""Batch tokenization for a BPE vocabulary that uses an end-of-word suffix and discards whitespace.

Tokens in such a vocabulary never span whitespace, so each distinct word in a batch is encoded only once.
Most words are "simple": a short run of letters, optionally followed by punctuation. These take a vectorised
fast path. All other words fall back to the tokenizers library, which also handles Unicode normalisation.
"""

import json
import re
from collections.abc import Mapping
from functools import cached_property
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from panelfolio.llm.kernels.batches import unflatten_bytes, flatten_bytes, to_utf8_bytes
from panelfolio.llm.kernels.byte_codec import byte_alphabet
from panelfolio.llm.kernels.word_merges import MAX_WORD_BYTES, WordMergeRules

# Normaliser and pre-tokenizer settings that a supported tokenizer file must declare.
NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

PUNCTUATION = '!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~'
SIMPLE_WORD_PATTERN = rf"^\pL*[{re.escape(PUNCTUATION)}]*$"
# Lowercase ASCII and Latin-1 letters are already normalised.
NORMALISED_WORD_PATTERN = rf"^[a-zß-öø-ÿ]*[{re.escape(PUNCTUATION)}]*$"
WORDS_PER_BATCH = 4096


class WordEncoder:
    """Encode texts to the same token ids as the tokenizers library. A null text yields an empty list."""

    def __init__(self, description: str):
        config = json.loads(description)
        _validate_word_level_bpe(config)
        self._description = description
        model, alphabet = config["model"], byte_alphabet()
        vocab = model["vocab"]
        byte_chars = sorted(alphabet, key=alphabet.get)
        merge_pairs = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        )
        self._merges = WordMergeRules(
            [
                vocab[char + suffix]
                for suffix in ("", model["end_of_word_suffix"])
                for char in byte_chars
            ],
            [
                (vocab[left], vocab[right], vocab[left + right])
                for left, right in merge_pairs
            ],
        )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        words = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
        dict_encoded = words.values.dictionary_encode()
        word_tokens = self._encode_words(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        return pa.ListArray.from_arrays(
            word_tokens.offsets.take(words.offsets), word_tokens.values
        )

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._description)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        normalised, is_simple = self._normalise_simple(words)
        simple_words = normalised.filter(is_simple)
        data, offsets = flatten_bytes(to_utf8_bytes(simple_words))
        part_offsets = np.repeat(offsets, 2)[:-1]
        part_offsets[1::2] += pc.binary_length(
            pc.ascii_rtrim(simple_words, PUNCTUATION)
        ).to_numpy()
        parts = unflatten_bytes(data, part_offsets).dictionary_encode()
        part_tokens = self._merges.encode(parts.dictionary).take(parts.indices)
        encoded = [
            pa.ListArray.from_arrays(part_tokens.offsets[::2], part_tokens.values)
        ]

        for fallback_words in batched(
            words.filter(pc.invert(is_simple)).to_pylist(), WORDS_PER_BATCH
        ):
            encodings = self._library.encode_batch_fast(
                list(fallback_words), add_special_tokens=False
            )
            encoded.append(
                pa.array([encoding.ids for encoding in encodings], part_tokens.type)
            )
        simple_first_order = np.argsort(
            ~is_simple.to_numpy(zero_copy_only=False), kind="stable"
        )
        return pa.concat_arrays(encoded).take(np.argsort(simple_first_order))

    def _normalise_simple(
        self, words: pa.StringArray
    ) -> tuple[pa.StringArray, pa.BooleanArray]:
        """Return all words with the simple ones normalised, and a mask of those that remain simple."""
        lowercased = pc.ascii_lower(words)
        is_simple = pc.match_substring_regex(lowercased, SIMPLE_WORD_PATTERN)
        may_change = pc.and_not(
            is_simple, pc.match_substring_regex(lowercased, NORMALISED_WORD_PATTERN)
        )
        replacements = self._library.normalizer.normalize_str(
            " ".join(words.filter(may_change).to_pylist())
        )
        replacements = pa.array(replacements.split(), words.type)
        is_still_simple = pc.match_substring_regex(replacements, SIMPLE_WORD_PATTERN)
        is_simple = pc.replace_with_mask(is_simple, may_change, is_still_simple)
        normalised = pc.replace_with_mask(lowercased, may_change, replacements)
        return normalised, pc.and_(
            is_simple, pc.less_equal(pc.binary_length(normalised), MAX_WORD_BYTES)
        )


def _validate_word_level_bpe(description: Mapping) -> None:
    model = description["model"]
    added_tokens = description.get("added_tokens", [])
    added_contents = pa.array([token["content"] for token in added_tokens], pa.string())
    conditions = [
        (description.get("normalizer") or {}).get("normalizers") == NORMALISERS,
        (description.get("pre_tokenizer") or {}).get("pretokenizers") == PRE_TOKENIZERS,
        model.get("type") == "BPE" and model.get("end_of_word_suffix"),
        not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ),
        not pc.match_substring_regex(
            added_contents, rf"\s|{SIMPLE_WORD_PATTERN}"
        ).true_count,
    ]
    if not all(conditions):
        raise ValueError(
            "Only lower-case BPE with word ends is supported, without prefixes or dropout"
        )
