"""Tests for sequence packing against reference Karmarkar-Karp differencing and the tokenizers library."""

import os
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from panelfolio.llm import queries
from panelfolio.llm.kernels.differencing import difference, plan_packing
from panelfolio.llm.packing import (
    DEFAULT_VOCABULARY,
    pack_documents,
    explode_pieces,
    load_word_encoder,
)
from tests.llm.corpus import documents, prose, load_sample_rows, with_clashing_columns
from tests.support import get_physical_plan, sample_dir, to_sorted_tuples

# Contractions, special tokens, unusual whitespace, and characters that normalisation merges, splits or replaces.
EDGE_CASE_CHARS = [
    *"aAsStdé'.,!<|>/ \n\t\x1c\x85\xa0\u2003İΣẞ1²\u0301\u1100\u1161\u212a\0"
]
EDGE_CASE_CHARS += ["'ll", "</w>", "<|endoftext|>", "ab" * 32, "!" * 63]


@cache
def library() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    )


@pytest.fixture(scope="module")
def encode():
    return load_word_encoder()


def ids_of(text: str | None) -> list[int]:
    return library().encode(text or "", add_special_tokens=False).ids


def reference_window_loads(lengths: list[int], n_windows: int) -> list[int]:
    partitions = [[0] * (n_windows - 1) + [length] for length in lengths]
    while len(partitions) > 1:
        first, second = sorted(
            range(len(partitions)), key=lambda i: -np.ptp(partitions[i])
        )[:2]
        partitions[first] = sorted(np.add(partitions[first], partitions[second][::-1]))
        del partitions[second]
    return partitions[0]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(EDGE_CASE_CHARS)).map("".join),
        max_size=6,
    )
)
def test_token_ids_match_tokenizers_library(encode, texts):
    assert encode(pa.array(["skipped", *texts])[1:]).to_pylist() == list(
        map(ids_of, texts)
    )


def test_rejects_unsupported_vocabulary_type():
    with pytest.raises(ValueError, match="word ends"):
        load_word_encoder(str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))


def test_differencing_matches_hand_computed_result():
    # Differencing steps: 8 - 7 = 1, 6 - 5 = 1, 4 - 1 = 3, then 3 - 1 = 2.
    lengths = np.array([8, 7, 6, 5, 4])
    windows = difference(lengths, 2)
    assert sorted(lengths[windows == window].tolist() for window in (0, 1)) == [
        [7, 5, 4],
        [8, 6],
    ]
    assert len(set(plan_packing(lengths, 16, max_padding=1).windows)) == 2
    padded_plan = plan_packing(lengths, 15, max_padding=1)
    split_plan = plan_packing(lengths, 15, max_padding=0)
    assert (
        sorted(np.bincount(padded_plan.windows, padded_plan.lengths)) == [8, 11, 11]
        and len(padded_plan.lengths) == 5
    )
    assert np.bincount(split_plan.windows, split_plan.lengths).tolist() == [15, 15]


@given(st.lists(st.integers(1, 50), min_size=1, max_size=30), st.integers(1, 8))
def test_window_loads_match_reference_implementation(lengths, n_windows):
    loads = np.bincount(difference(np.array(lengths), n_windows), lengths, n_windows)
    assert sorted(loads) == reference_window_loads(lengths, n_windows)


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 99), min_size=1),
    st.integers(1, 40),
    st.sampled_from([0, 0.1, 9]),
)
def test_plan_covers_each_token_once_within_capacity_and_padding_limits(
    lengths, capacity, max_padding
):
    starts, sizes, windows = plan_packing(np.array(lengths), capacity, max_padding)
    assert [*sorted(starts), sum(lengths)] == [
        0,
        *sorted(starts + sizes),
    ] and sizes.min() > 0
    assert set(accumulate(lengths)) <= set(starts + sizes)
    loads = np.bincount(windows, sizes)
    assert 0 < loads.min() <= loads.max() <= capacity
    assert len(loads) <= -(-sum(lengths) // capacity) * (1 + max_padding)


def test_packs_sample_documents_losslessly_with_low_padding(spark):
    expected_ids = {
        row["doc_id"]: [*ids_of(row["text"]), 2]
        for row in load_sample_rows("documents")
    }
    pieces_df = queries.packed_pieces(spark, sample_dir("sf0.01"))
    spans_by_doc = defaultdict(list)
    spans_by_sequence = defaultdict(list)
    for row in pieces_df.collect():
        ids = np.array(
            expected_ids[row.doc_id][row.start : row.start + row.length], "<u4"
        )
        assert (row.ids_crc32, row.doc_tokens) == (
            zlib.crc32(ids),
            len(expected_ids[row.doc_id]),
        )
        spans_by_doc[row.doc_id].append((row.start, row.length))
        spans_by_sequence[row.sequence_id].append((row.offset, row.length))

    def sum_contiguous_spans(spans: list[tuple]) -> int:
        starts, lengths = zip(*sorted(spans), strict=True)
        assert starts == (0, *accumulate(lengths[:-1]))
        return sum(lengths)

    assert {
        doc_id: sum_contiguous_spans(spans) for doc_id, spans in spans_by_doc.items()
    } == {k: len(expected_ids[k]) for k in expected_ids}
    loads = list(map(sum_contiguous_spans, spans_by_sequence.values()))
    assert max(loads) <= 4096 and np.mean(loads) > 0.98 * 4096
    assert "Exchange" not in get_physical_plan(pieces_df)


def test_edge_case_rows_round_trip_through_packing(spark):
    rows = [
        (None, "No id."),
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, prose(4, 60_000)),
        (5, "é" * 9000),
    ]
    rows += [
        (6, "twice"),
        (6, "twice"),
        *((doc_id, prose(7, 14)) for doc_id in range(7, 300)),
    ]
    docs_df = with_clashing_columns(documents(spark, [(*row, None) for row in rows]))
    sequences_df = pack_documents(
        docs_df, load_word_encoder(), end_id=2, capacity=64, pad_id=9, pool_bytes=30_000
    )
    for row in sequences_df.collect():
        assert np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist() == [9] * (
            64 - row.n_tokens
        )
        assert row.n_tokens == sum(piece.length for piece in row.pieces)
    actual_tokens = Counter(
        (row.doc_id, position, token)
        for row in explode_pieces(sequences_df).collect()
        for position, token in enumerate(
            np.frombuffer(row.ids, "<u4").tolist(), row.start
        )
    )
    assert actual_tokens == Counter(
        (doc_id, *token)
        for doc_id, text in rows
        for token in enumerate([*ids_of(text), 2])
    )
    assert sequences_df.groupBy("sequence_id").count().filter("count > 1").isEmpty()


def test_packing_ignores_row_order_and_handles_empty_input(spark):
    rows = [(i // 2, prose(i, 5 + i % 3), None) for i in range(60)]
    encoder = load_word_encoder()
    forward, backward, empty = (
        to_sorted_tuples(
            pack_documents(documents(spark, input_rows), encoder, 2, 50),
            "sequence_id",
            "ids",
        )
        for input_rows in (rows, rows[::-1], [])
    )
    assert forward == backward != empty == []
