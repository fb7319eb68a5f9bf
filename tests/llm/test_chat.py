"""Tests for chat formatting and round-trip parsing. All conversation turns are synthetic."""

import hashlib
import random
from itertools import groupby

import pytest
from pyspark.sql.functions import size

from panelfolio.llm.chat import (
    DEFAULT_TEMPLATE,
    ChatTemplate,
    digest_chats,
    format_chats,
    parse_turns,
)
from panelfolio.sources.tables import read_table, create_small_table
from tests.llm.corpus import load_sample_rows, with_clashing_columns
from tests.support import get_physical_plan, sample_dir, to_sorted_tuples

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
DIGEST_COLUMNS = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"]


def reference_digests(rows: list[tuple]) -> list[tuple]:
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    digests = []
    for conv_id, (*turns,) in groupby(sorted(rows), lambda row: row[0]):
        loss_text = "".join(text for _, _, role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for _, _, role, text in turns)
        digests.append(
            (conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text))
        )
    return digests


def test_merges_consecutive_turns_with_same_role(spark):
    rows = [(1, 3, "assistant", "😀!"), (1, 0, "user", "a</s>")]
    rows += [(1, 2, "assistant", "Yes"), (1, 1, "user", "b")]
    (row,) = format_chats(create_small_table(spark, rows, TURN_SCHEMA)).collect()
    assert row.text == (
        "<|start|>user<|message|>a<\\/s><|more|>b</s><|start|>assistant<|message|>Yes<|more|>😀!</s>"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == ["Yes", "😀!"]


def test_sample_conversations_round_trip_without_python_udfs(spark):
    digests_df = digest_chats(
        format_chats(read_table(spark, sample_dir("sf0.01"), "conversations"))
    )
    rows = [tuple(row.values()) for row in load_sample_rows("conversations")]
    assert to_sorted_tuples(digests_df, *DIGEST_COLUMNS) == reference_digests(rows)
    assert not any(
        node in get_physical_plan(digests_df)
        for node in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )


def test_adversarial_text_round_trips_regardless_of_part_size(spark):
    rng = random.Random(0)
    fragments = [
        *DEFAULT_TEMPLATE.controls,
        "<",
        "[",
        "\\",
        "\\\\",
        "/s>",
        "|more|>",
        "INST]",
        "\n",
        "$1",
        "😀",
    ]
    roles = ["user", "assistant", "assistant", "", "<|message|>"]
    rows = [
        (
            i % 40,
            i // 40,
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randint(0, 6))),
        )
        for i in range(800)
    ]
    texts = []
    for turns_per_part in (512, 3):
        formatted_df = format_chats(
            create_small_table(spark, rows, TURN_SCHEMA), turns_per_part=turns_per_part
        )
        assert to_sorted_tuples(
            digest_chats(formatted_df), *DIGEST_COLUMNS
        ) == reference_digests(rows)
        texts.append(
            "".join(
                row[2]
                for row in to_sorted_tuples(formatted_df, "conv_id", "part", "text")
            )
        )
    assert texts[0] == texts[1] and "[INST]" not in texts[0]


def test_splits_long_conversation_into_bounded_parts(spark):
    rows = [
        (1, turn, "assistant" if turn % 3 else "user", f"turn {turn}")
        for turn in range(20_000)
    ]
    formatted_df = format_chats(create_small_table(spark, rows, TURN_SCHEMA))
    assert formatted_df.count() == 40
    assert to_sorted_tuples(
        digest_chats(formatted_df), *DIGEST_COLUMNS
    ) == reference_digests(rows)


def test_part_size_is_bounded_with_duplicate_null_or_sparse_turn_numbers(spark):
    rows = [(1, 7, "assistant", "again")] * 250 + [
        (2, None, "user", f"{i:03d}") for i in range(101)
    ]
    rows += [(3, i * 10**9, "user", "far apart") for i in range(-50, 50)]
    formatted_df = format_chats(
        create_small_table(spark, rows, TURN_SCHEMA), turns_per_part=100
    )
    part_sizes = to_sorted_tuples(
        formatted_df.select("conv_id", "part", "n_parts", size(parse_turns()))
    )
    assert part_sizes[:3] == [(1, 0, 3, 100), (1, 1, 3, 100), (1, 2, 3, 50)]
    assert part_sizes[3:] == [(2, 0, 2, 100), (2, 1, 2, 1), (3, 0, 1, 100)]
    assert to_sorted_tuples(
        digest_chats(formatted_df), *DIGEST_COLUMNS
    ) == reference_digests(rows)


def test_distributes_long_turns_across_parts_by_byte_size(spark):
    rng = random.Random(1)
    lengths = [rng.choice([0, 3, 90, 400, 2600]) for _ in range(60)]
    rows = [
        (1, i, rng.choice(["user", "assistant"]), "é" * length)
        for i, length in enumerate(lengths)
    ]
    turns_df = create_small_table(spark, rows, TURN_SCHEMA)
    formatted_df = format_chats(turns_df, part_bytes=1000)
    parts = formatted_df.withColumn("turns", parse_turns()).orderBy("part").collect()
    assert [(row.part, row.n_parts) for row in parts] == [
        (i, len(parts)) for i in range(len(parts))
    ]
    assert all(
        sum(len((role + text).encode()) for role, text in row.turns[1:]) < 1000
        for row in parts
    )
    assert 1 < len(parts) < len(rows)
    assert "".join(row.text for row in parts) == format_chats(turns_df).first().text
    assert to_sorted_tuples(
        digest_chats(formatted_df), *DIGEST_COLUMNS
    ) == reference_digests(rows)


def test_handles_nulls_ties_duplicates_and_column_name_collisions(spark):
    long_text = "x" * 1_000_000
    rows = [(None, None, "user", "last"), (None, 0, None, None), (None, 1, "user", "b")]
    rows += [
        (None, 1, "user", "a"),
        (None, 2, "assistant", long_text),
        (None, 2, "assistant", long_text),
    ]
    expected_turns = [
        ("", ""),
        ("user", "a"),
        ("user", "b"),
        *[("assistant", long_text)] * 2,
        ("user", "last"),
    ]
    digests_df = digest_chats(
        format_chats(
            with_clashing_columns(create_small_table(spark, rows, TURN_SCHEMA))
        )
    )
    assert to_sorted_tuples(digests_df, *DIGEST_COLUMNS) == reference_digests(
        [(None, i, *turn) for i, turn in enumerate(expected_turns)]
    )


def test_handles_empty_input(spark):
    assert (
        digest_chats(format_chats(create_small_table(spark, [], TURN_SCHEMA))).count()
        == 0
    )


@pytest.mark.parametrize("closing", ["", "<|start|>x", "<a<b", "<\\s>"])
def test_rejects_markers_that_make_escaping_ambiguous(closing):
    with pytest.raises(ValueError):
        ChatTemplate(closing=closing)
