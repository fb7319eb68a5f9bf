"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

import hashlib
import json
import os
import random
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from panelfolio.llm import queries
from panelfolio.llm.bpe import DEFAULT_VOCABULARY, ByteBpe
from panelfolio.llm.kernels.batches import flatten_bytes
from panelfolio.llm.kernels.byte_codec import decode, encode
from panelfolio.llm.kernels.merges import MergeRules
from tests.llm.corpus import documents, prose, load_sample_rows, with_clashing_columns
from tests.support import sample_dir, to_sorted_tuples

TEXT_FRAGMENTS = [
    "'",
    "s",
    "t",
    "re",
    "ll",
    "'ve",
    " ",
    "  ",
    "\n",
    "\xa0",
    "\u3000",
    "\x1c",
    "\x85",
    "\0",
    "a",
    "É",
]
TEXT_FRAGMENTS += [
    "7",
    "½",
    "!",
    "=",
    "😀",
    "中",
    "\u0301",
    "<|endoftext|>",
    "<|endof",
    "text|>",
    "ing",
    "the",
]


@pytest.fixture(scope="module")
def ours() -> ByteBpe:
    return ByteBpe.load()


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_VOCABULARY}")


def assert_same_token_ids(bpe: ByteBpe, reference: Tokenizer, texts: list[str]) -> None:
    ids = encode(pa.array(texts, pa.string()), bpe.merges, bpe.added)
    assert ids.to_pylist() == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert decode(ids, bpe.spellings).to_pylist() == texts


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join),
        max_size=8,
    )
)
def test_encode_matches_reference_for_arbitrary_text(ours, library, texts):
    assert_same_token_ids(ours, library, texts)


def test_encode_matches_reference_across_unicode_ranges(ours, library):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 7),
        *range(0xE000, 0x32000, 7),
    ]
    assert_same_token_ids(
        ours, library, [f"a{chr(code)}'s 1{chr(code)}1" for code in code_points]
    )


def test_encode_matches_reference_for_long_words(ours, library):
    letters = "".join(random.Random(0).choices("abcdefgh", k=20_000))
    assert_same_token_ids(
        ours,
        library,
        [letters, "=" * 5001, " " * 3000 + "x", "é" * 999, "1234567" * 300],
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 300) | st.integers(50_200, 50_300), max_size=8),
        max_size=4,
    )
)
def test_decode_matches_reference_for_arbitrary_ids(ours, library, id_lists):
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert (
        decode(pa.array(id_lists, pa.list_(pa.int32())), ours.spellings).to_pylist()
        == expected
    )


def test_token_pair_is_compatible_iff_it_round_trips(ours):
    pairs = np.random.default_rng(0).integers(0, 3000, (20_000, 2))
    token_bytes = ours.spellings.to_pylist()
    merged = ours.merges.merge_with_heaps(
        [token_bytes[left] + token_bytes[right] for left, right in pairs]
    )
    expected = [
        ids == pair
        for ids, pair in zip(merged.to_pylist(), pairs.tolist(), strict=True)
    ]
    assert ours.merges.compatible(*pairs.T).tolist() == expected and not all(expected)


def test_falls_back_to_exact_merge_only_for_incorrect_proposals(monkeypatch):
    vocab = {bytes([byte]): byte for byte in range(256)} | {
        b"bc": 256,
        b"ab": 257,
        b"abc": 258,
    }
    merges = MergeRules(vocab, [(98, 99, 256), (97, 98, 257), (257, 99, 258)])
    words = pa.array([b"abd", b"abc"], pa.large_binary())
    calls = []
    exact_merge = merges.merge_side_by_side
    monkeypatch.setattr(
        merges,
        "merge_side_by_side",
        lambda *args: calls.append(args[0]) or exact_merge(*args),
    )
    assert merges.propose(*flatten_bytes(words))[0].tolist() == [257, 100, 257, 99]
    assert merges.encode(words).to_pylist() == [[257, 100], [97, 256]]
    assert [bytes(data) for data in calls] == [b"abc"]


def test_round_trip_matches_reference_on_sample_documents(spark, library):
    expected = []
    for row in load_sample_rows("documents"):
        ids = library.encode(row["text"], add_special_tokens=False).ids
        payloads = struct.pack(f"<{len(ids)}I", *ids), row["text"].encode()
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(data).hexdigest() for data in payloads),
            )
        )
    assert to_sorted_tuples(
        queries.token_round_trip(spark, sample_dir("sf0.01"))
    ) == sorted(expected)


def test_handles_edge_case_rows_and_empty_input(spark, ours, library):
    texts = [None, "", "twice", "twice", prose(0, 500_000), "after a long one"]
    docs = with_clashing_columns(
        documents(spark, [(None, text, None) for text in texts])
    ).coalesce(1)
    round_trip = ours.decode(ours.encode("text"))
    assert [row[0] for row in docs.select(round_trip).collect()] == ["", *texts[1:]]
    packed = np.array(library.encode("twice").ids, "<u4").tobytes()
    assert docs.filter("text = 'twice'").select(
        ours.encode("text", packed=True)
    ).first() == (packed,)
    assert docs.limit(0).select(round_trip).collect() == []
    edge_case_ids = pa.array([None, [None, -4, 64]], pa.list_(pa.int32()))
    assert decode(edge_case_ids, ours.spellings).to_pylist() == ["", "a"]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe(
            json.loads(
                Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
            )
        )
