"""Byte-level BPE encoding and decoding of whole texts, as column expressions.

All words in a batch are first tokenized by longest match, and adjacent token pairs are validated in bulk.
Only words that fail fall back to rule-by-rule merging. The ids match those of the tokenizers library.
"""

import json
import os
from collections.abc import Iterator, Mapping
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column

from panelfolio.llm.batching import text_udf
from panelfolio.llm.kernels.batches import SLICE_BYTES, slice_by_size
from panelfolio.llm.kernels.byte_codec import (
    byte_alphabet,
    decode,
    encode_batches,
    pack_token_ids,
)
from panelfolio.llm.kernels.merges import MergeRules

DEFAULT_VOCABULARY = "byte_bpe_50k.json"


class ByteBpe:
    """A tokenizer built from a parsed ``tokenizer.json``. Truncation and padding settings are ignored.

    It is applied row by row: duplicate rows give identical results, empty input gives empty output,
    and other columns are preserved.
    """

    def __init__(self, description: Mapping):
        _validate_byte_level_bpe(description)
        alphabet = byte_alphabet()
        model = description["model"]
        vocab = model["vocab"]
        added_tokens = {
            token["content"]: token["id"]
            for token in description.get("added_tokens", [])
        }

        def token_to_bytes(token: str) -> bytes:
            return (
                bytes(map(alphabet.get, token))
                if alphabet.keys() >= set(token)
                else token.encode()
            )

        pairs = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        )
        rules = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        bytes_by_id = {
            token_id: token_to_bytes(token)
            for token, token_id in (vocab | added_tokens).items()
        }
        self.merges = MergeRules(
            {bytes_by_id[token_id]: token_id for token_id in vocab.values()}, rules
        )
        self.added = {
            token.encode(): token_id for token, token_id in added_tokens.items()
        }
        token_bytes = [
            bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 2)
        ]
        self.spellings = pa.array(token_bytes, pa.large_binary())

    @classmethod
    def load(cls, path: str | None = None) -> "ByteBpe":
        """Read a local file; by default ``byte_bpe_50k.json`` in the folder ``$TOKENIZER_DIR``."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        return cls(json.loads(file.read_text(encoding="utf-8")))

    def encode(self, text: Column | str, packed: bool = False) -> Column:
        """Encode a text of any length as token ids. Null or empty text gives no ids.

        No special tokens are added, but any that appear literally in the text map to their ids. ``packed``
        ids are little-endian unsigned 32-bit integers, the format that training jobs memory-map.
        """
        merges, added_tokens = self.merges, self.added

        @text_udf("binary" if packed else "array<int>")
        def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                pack_token_ids(ids) if packed else ids
                for ids in encode_batches(batches, merges, added_tokens)
            )

        return encode_udf(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode a list of token ids to text, including special tokens. A null list gives an empty string.

        Null and unknown ids are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
        """
        token_bytes = self.spellings

        @text_udf("string")
        def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for id_lists in batches:
                for chunk in slice_by_size(
                    4 * id_lists.value_lengths().fill_null(0).to_numpy(), SLICE_BYTES
                ):
                    yield decode(id_lists[chunk], token_bytes)

        return decode_udf(ids)

    def round_trip(self, text: Column | str, packed: bool = False) -> Column:
        """Encode and decode a text in one Python worker, returning a struct of ``ids`` and ``decoded``."""
        merges = self.merges
        added_tokens = self.added
        token_bytes = self.spellings

        @text_udf(f"struct<ids {'binary' if packed else 'array<int>'}, decoded string>")
        def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids in encode_batches(batches, merges, added_tokens):
                fields = pack_token_ids(ids) if packed else ids, decode(
                    ids, token_bytes
                )
                yield pa.StructArray.from_arrays(fields, ["ids", "decoded"])

        return round_trip_udf(text)


def _validate_byte_level_bpe(description: Mapping) -> None:
    model = description["model"]
    pre_tokenizer = description.get("pre_tokenizer") or {}
    unsupported_options = [
        description.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token.get(option)
            for token in description.get("added_tokens", [])
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported_options
    ):
        raise ValueError(
            "Only plain byte-level BPE is supported: no normaliser, affixes or dropout"
        )
