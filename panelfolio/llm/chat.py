"""Chat formatting with a loss mask, and parsing of the result, using only native Spark expressions.

A conversation's turns are collected and sorted, consecutive turns with the same role are merged into one
message, and the messages are concatenated with the template's markers.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    ceil,
    coalesce,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    flatten,
    length,
    lit,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)

from panelfolio.operators.joins import join_lookup
from panelfolio.operators.ranking import with_preceding_count
from panelfolio.sources.scratch import materialize, materialize_with_metrics

TURNS_PER_PART = 512
PART_BYTES = 8 << 20


@dataclass(frozen=True)
class ChatTemplate:
    """Markers that render a message as ``opening`` role ``body`` text ``closing``.

    Merged turns are separated by ``joint``. Inside a text or role, these markers and the ``reserved``
    strings are escaped with a backslash after their first character. Already escaped forms are escaped
    again, which makes escaping reversible.
    """

    opening: str = "<|start|>"
    body: str = "<|message|>"
    joint: str = "<|more|>"
    closing: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]", "<|endoftext|>")
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.controls}
        for control in self.controls:
            if len(control) < 2 or "\\" in control or first_chars & set(control[1:]):
                raise ValueError(
                    f"{control!r} is too short, or holds a backslash or a marker's start"
                )
            if sum(other.startswith(control) for other in self.controls) > 1:
                raise ValueError(
                    f"{control!r} is the beginning of another control string"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings that must be escaped in a text."""
        return self.opening, self.body, self.joint, self.closing, *self.reserved

    def escape(self, text: Column) -> Column:
        """Escape every control string in ``text``."""
        return regexp_replace(text, self._leads(""), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`."""
        return regexp_replace(text, "(" + self._leads(r"\\") + r")\\", "$1")

    def header(self, role: Column) -> Column:
        """Render the header that precedes a message's first text."""
        return concat(lit(self.opening), self.escape(role), lit(self.body))

    def _leads(self, infix: str) -> str:
        return "|".join(
            rf"{re.escape(control[0])}(?={infix}\\*{re.escape(control[1:])})"
            for control in self.controls
        )


DEFAULT_TEMPLATE = ChatTemplate()


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    turns_per_part: int = TURNS_PER_PART,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training texts.

    Returns ``conv_id``, ``part``, ``n_parts``, ``text``, ``loss_spans`` and ``continued_role``. Each span
    gives the ``start`` and exclusive ``end``, in code points, of one turn's text for the trained role.

    An output row holds at most ``turns_per_part`` turns, regardless of their numbering, and the turns after
    its first total less than ``part_bytes``. No task therefore collects a very long conversation in full.
    Parts are numbered from 0 and concatenate to the same text for any part size. ``continued_role`` is set
    when a part starts mid-message.

    Null texts and roles are treated as empty. Null turn numbers sort last, and ties are broken by role, then
    text. Duplicate rows are kept as separate turns, and rows with a null ``conv_id`` form one conversation.
    Other columns are ignored, and empty input gives empty output. Texts are never split, so each turn must
    fit in one row.
    """
    if min(turns_per_part, part_bytes) < 1:
        raise ValueError("A part needs room for at least one turn and one byte")
    turn_number = coalesce(F.col("turn").cast("bigint"), lit(2**63 - 1))
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    df = turns_df.select(
        struct("conv_id").alias("chat"), turn_number.alias("turn"), role, text
    )
    return (
        _group_into_parts(
            df.withColumn("seats", _turn_slot_count(turns_per_part, part_bytes)),
            turns_per_part,
        )
        .withColumn("messages", _merge_consecutive_turns(F.col("turns")))
        .withColumn("pieces", _render_segments(template))
        .select(
            "chat.conv_id",
            "part",
            "n_parts",
            array_join("pieces.text", "").alias("text"),
            _loss_spans(F.col("pieces")).alias("loss_spans"),
            "continued_role",
        )
    )


def parse_turns(template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """Parse a formatted row's text back into the ``role`` and ``text`` of each turn."""
    continued_text = concat(
        template.header(F.col("continued_role")),
        substr("text", lit(len(template.joint) + 1)),
    )
    stripped_text = replace(coalesce(continued_text, "text"), lit(template.closing))
    messages = array_remove(split(stripped_text, re.escape(template.opening)), "")

    def parse_message(role_and_body: Column) -> Column:
        role = template.unescape(role_and_body[0]).alias("role")
        texts = split(role_and_body[1], re.escape(template.joint))
        return transform(
            texts, lambda text: struct(role, template.unescape(text).alias("text"))
        )

    split_messages = transform(
        messages, lambda message: split(message, re.escape(template.body))
    )
    return flatten(transform(split_messages, parse_message))


def extract_loss_text(template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """Concatenate the unescaped text of a formatted row's loss spans, without a separator."""

    def extract_span(span: Column) -> Column:
        return template.unescape(
            substr("text", span["start"] + 1, span["end"] - span["start"])
        )

    return array_join(transform("loss_spans", extract_span), "")


def digest_chats(
    formatted_df: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Compute per-conversation counts and SHA-256 digests of the content parsed from formatted rows.

    Partial digests can't be merged, so unlike formatting, this check collects each multi-part conversation
    into one row. Single-part conversations are hashed before the aggregation.
    """
    lines = transform(
        parse_turns(template),
        lambda turn: concat_ws("\n", turn.role, turn.text, lit("")),
    )
    parsed_df = formatted_df.withColumns(
        {"lines": lines, "loss": extract_loss_text(template)}
    )
    texts = {"turns": array_join("lines", ""), "loss": F.col("loss")}
    counts = {
        "n_turns": F.size("lines"),
        "loss_chars": length("loss"),
        "formatted_chars": length("text"),
    }
    is_single_part = F.col("n_parts") == 1
    payloads = [
        when(is_single_part, sha2(col, 256)).otherwise(col).alias(name)
        for name, col in texts.items()
    ]

    def digest(name: str) -> Column:
        joined = array_join(f"parts.{name}", "")
        return (
            when(is_single_part, joined)
            .otherwise(sha2(joined, 256))
            .alias(f"{name}_sha256")
        )

    return (
        parsed_df.withColumns({**counts, "part": struct("part", *payloads)})
        .groupBy("conv_id", "n_parts")
        .agg(
            sort_array(collect_list("part")).alias("parts"),
            *(F.sum(name).alias(name) for name in counts),
        )
        .select(
            "conv_id",
            "n_turns",
            digest("turns"),
            "loss_chars",
            digest("loss"),
            "formatted_chars",
        )
    )


def _turn_slot_count(size: int, part_bytes: int) -> Column:
    """Return how many of a part's ``size`` slots a turn uses: its share of the bytes, clamped to [1, size]."""
    n_bytes = "bigint(octet_length(role)) + octet_length(text)"
    return expr(
        f"least(greatest(ceil(({n_bytes}) * {size:d} / {part_bytes:d}), 1), {size:d})"
    )


def _group_into_parts(df: DataFrame, size: int) -> DataFrame:
    """Collect the sorted ``turns`` of each part. Turns of single-part conversations are shuffled only once."""
    long_chats_df = (
        df.groupBy("chat")
        .agg(F.sum("seats").alias("count"))
        .filter(F.col("count") > size)
    )
    long_chats_df, (n_long_chats,) = materialize_with_metrics(
        long_chats_df, "long-chats", count("*")
    )
    if not n_long_chats:
        return _group_single_part_chats(df)
    # The input partition id spreads duplicate rows across tasks and, unlike a row number, is stable on retry.
    df = df.withColumn("origin", spark_partition_id())
    df = join_lookup(df, long_chats_df, ["chat"], n_long_chats, "origin", "left")
    return _group_single_part_chats(df.filter("count IS NULL")).unionByName(
        _split_multi_part_chats(df.filter("count > 0"), size)
    )


def _group_single_part_chats(df: DataFrame) -> DataFrame:
    single_part_exprs = (
        "0L AS part",
        "1L AS n_parts",
        "string(NULL) AS continued_role",
        "false AS goes_on",
    )
    return (
        df.groupBy("chat")
        .agg(_collect_sorted_turns())
        .selectExpr("*", *single_part_exprs)
    )


def _split_multi_part_chats(df: DataFrame, size: int) -> DataFrame:
    """Split conversations into parts of ``size`` slots, flagging messages that cross a part boundary.

    A turn is assigned to the part that contains its last slot.
    """
    offsets_df = with_preceding_count(
        df, ["chat"], ["turn", "role", "text", "origin"], "seats"
    )
    grouped = offsets_df.groupBy(
        "chat", expr(f"(ahead + seats - 1) DIV {size:d}").alias("part")
    )
    parts_df = grouped.agg(
        _collect_sorted_turns(), ceil(F.max("group_size") / size).alias("n_parts")
    )
    parts_df = materialize(parts_df, "chat-parts")
    prev_role_df = parts_df.selectExpr(
        "chat", "part + 1 AS part", "element_at(turns.role, -1) AS before"
    )
    next_role_df = parts_df.selectExpr(
        "chat", "part - 1 AS part", "element_at(turns.role, 1) AS after"
    )
    return (
        parts_df.join(prev_role_df, ["chat", "part"], "left")
        .join(next_role_df, ["chat", "part"], "left")
        .withColumn("continued_role", expr("IF(before = turns[0].role, before, NULL)"))
        .withColumn("goes_on", expr("after = element_at(turns, -1).role"))
        .drop("before", "after")
    )


def _collect_sorted_turns() -> Column:
    return sort_array(collect_list(struct("turn", "role", "text"))).alias("turns")


def _merge_consecutive_turns(turns: Column) -> Column:
    def append_turn(messages: Column, turn: Column) -> Column:
        last_message = try_element_at(messages, lit(-1))
        extended_message = last_message.withField(
            "texts", array_append(last_message.texts, turn.text)
        )
        new_message = struct(turn.role.alias("role"), array(turn.text).alias("texts"))
        merged = array_append(
            F.slice(messages, 1, F.size(messages) - 1), extended_message
        )
        return when(last_message.role == turn.role, merged).otherwise(
            array_append(messages, new_message)
        )

    return aggregate(
        turns,
        array().cast("array<struct<role string, texts array<string>>>"),
        append_turn,
    )


def _render_segments(template: ChatTemplate) -> Column:
    """Render a part as alternating marker and escaped text segments, each with a ``trained`` flag."""

    def make_segment(text: Column, trained: Column) -> Column:
        return struct(text.alias("text"), trained.alias("trained"))

    def render_message(message: Column, message_index: Column) -> Column:
        prefix = (
            when(
                message_index > 0,
                concat(lit(template.closing), template.header(message.role)),
            )
            .when(F.col("continued_role").isNull(), template.header(message.role))
            .otherwise(template.joint)
        )

        def render_text(text: Column, text_index: Column) -> Column:
            marker = make_segment(
                when(text_index == 0, prefix).otherwise(template.joint), lit(False)
            )
            return array(
                marker,
                make_segment(
                    template.escape(text), message.role == template.trained_role
                ),
            )

        return flatten(transform(message.texts, render_text))

    suffix = make_segment(
        when(F.col("goes_on"), "").otherwise(template.closing), lit(False)
    )
    return array_append(flatten(transform("messages", render_message)), suffix)


def _loss_spans(segments: Column) -> Column:
    def accumulate_spans(acc: Column, segment: Column) -> Column:
        end = acc["end"] + length(segment.text)
        span = struct(acc["end"].alias("start"), end.alias("end"))
        spans = when(segment.trained, array_append(acc.spans, span)).otherwise(
            acc.spans
        )
        return struct(end.alias("end"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start int, end int>>")
    return aggregate(
        segments,
        struct(lit(0).alias("end"), empty_spans.alias("spans")),
        accumulate_spans,
    ).spans
