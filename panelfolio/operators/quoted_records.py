"""Reassemble multiline records, whose quoted fields contain line breaks, from numbered file lines.

Whether a line starts inside quotes depends on all preceding lines. However, each line's state transition
fits in two bits: its end state if it starts outside quotes, and its end state if it starts inside.
Transitions compose, so a prefix scan runs within blocks of lines and then across the blocks of a file, and
no task needs a whole file. Only lines that can change the state are scanned, without their text.

Some lines end in the same state regardless of their start state, as the last line of a quoted field usually
does. Records after such a line are merged within their Arrow batch, so only the remaining lines need the scan.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, ifnull, lit, struct

from panelfolio.kernels.arrays import to_lists
from panelfolio.operators.update_files import LINE_KEY, QUOTED_TEXT_PATTERN
from panelfolio.sources.scratch import materialize, materialize_text

# A quote only opens a quoted field at the start of the field; a stray quote later on is literal text.
CLOSED_FIELD = rf'{QUOTED_TEXT_PATTERN}*+(?!")[^\t]*+'
ENDS_OUTSIDE = rf"^{CLOSED_FIELD}(?:\t{CLOSED_FIELD})*+\z"
CLOSES_ITS_FIELD = rf"^{QUOTED_TEXT_PATTERN}++(?:\t|\r?\z)"

BLOCK_LINES = 1_000_000
# An unclosed quote consumes the rest of its file, so that span is processed in chunks of this many lines.
PART_LINES = 1000


@dataclass(frozen=True)
class Records:
    """Valid (``whole``) and malformed (``broken``, with a ``reason``) records, keyed by first line number."""

    whole: DataFrame
    broken: DataFrame

    @classmethod
    def of_single_lines(cls, lines: DataFrame) -> "Records":
        """Treat every line as a valid record."""
        return cls(lines, lines.limit(0).withColumn("reason", lit(None).cast("string")))


def join_quoted_lines(lines: DataFrame, block_lines: int = BLOCK_LINES) -> Records:
    """Concatenate the lines of each record with line feeds, leaving their text otherwise unchanged.

    A record is malformed if it has an ``unclosed_quote`` or a ``bad_quote``: one that closes mid-field on a
    later line, as when a stray quote pairs with the next valid one. Malformed records are returned in chunks
    of ``PART_LINES`` lines. ``block_lines`` does not affect the result.
    """
    text = col("line_text")
    has_quote = ifnull(text.contains('"'), lit(False))
    quote_prefixed = concat(lit('"'), text)
    transitions = {
        "opens": has_quote & ~text.rlike(ENDS_OUTSIDE),
        "stays": ~(has_quote & quote_prefixed.rlike(ENDS_OUTSIDE)),
        "is_clean": has_quote & quote_prefixed.rlike(CLOSES_ITS_FIELD),
    }
    if lines.filter(transitions["opens"]).isEmpty():
        return Records.of_single_lines(lines)

    flagged = lines.withColumns({**transitions, "is_record": lit(False)})
    merged = materialize_text(
        flagged.mapInArrow(_join_in_batches, flagged.schema), "records"
    )
    pending = merged.filter("NOT is_record")
    cross_batch = _join_across_batches(
        pending.select(lines.columns),
        pending.select(*LINE_KEY, *transitions),
        block_lines,
    )
    in_batch = merged.filter("is_record").select(lines.columns)
    return Records(
        in_batch.unionByName(cross_batch.filter("reason IS NULL").drop("reason")),
        cross_batch.filter("reason IS NOT NULL"),
    )


def _join_in_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge valid records whose boundaries can be determined within one batch, and flag them ``is_record``.

    They start and end outside quotes, so removing them does not change the quote state of the other lines.
    """
    for batch in filter(len, batches):
        file_ids, line_numbers, opens, stays, is_clean = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in [*LINE_KEY, "opens", "stays", "is_clean"]
        )
        indices = np.arange(len(batch))
        is_consecutive = np.append(
            False, (np.diff(file_ids) == 0) & (np.diff(line_numbers) == 1)
        )
        toggle_parity = np.logical_xor.accumulate(opens & ~stays)
        last_set_idx = np.maximum.accumulate(np.where(opens == stays, indices, -1))
        is_state_known = last_set_idx >= np.maximum.accumulate(
            np.where(is_consecutive, 0, indices)
        )
        is_record_end = is_state_known & (
            (opens != toggle_parity)[last_set_idx] == toggle_parity
        )
        is_record_start = is_consecutive & np.roll(is_record_end, 1)

        start_idx = np.flatnonzero(is_record_start | ~is_consecutive)
        end_idx = np.append(start_idx[1:], len(batch)) - 1
        is_valid = (
            is_record_start[start_idx]
            & is_record_end[end_idx]
            & ((start_idx == end_idx) | is_clean[end_idx])
        )
        in_record = np.repeat(is_valid, end_idx + 1 - start_idx)
        output_idx = np.flatnonzero(is_record_start | ~in_record)
        texts = to_lists(batch["line_text"], np.diff(output_idx, append=len(batch)))
        columns = dict(
            zip(batch.schema.names, batch.take(output_idx).columns, strict=True)
        )
        columns["line_text"] = pc.binary_join(
            texts, pa.scalar("\n", texts.type.value_type)
        )
        yield pa.record_batch(columns | {"is_record": in_record[output_idx]})


def _join_across_batches(
    lines: DataFrame, transitions: DataFrame, block_lines: int
) -> DataFrame:
    """Merge lines into records regardless of batch boundaries. ``reason`` is null unless a record is malformed."""
    transitions = transitions.filter("opens OR NOT stays").withColumn(
        "block", expr(f"line_no DIV {block_lines}")
    )
    line_counts = lines.groupBy("file_id").agg(F.max("line_no").alias("n_lines"))
    span_lines = materialize(
        _explode_spans(_multiline_record_spans(transitions), line_counts), "members"
    )
    concat_expr = "array_join(sort_array(collect_list(struct(line_no, line_text))).line_text, chr(10))"
    file_cols = lines.drop("line_no", "line_text").columns
    multiline = (
        lines.join(span_lines, LINE_KEY)
        .groupBy(*file_cols, "first", "reason")
        .agg(expr(f"{concat_expr} AS line_text"))
        .withColumnRenamed("first", "line_no")
    )
    single_line = lines.join(span_lines, LINE_KEY, "left_anti").select(lines.columns)
    return materialize(
        single_line.unionByName(multiline, allowMissingColumns=True), "records"
    )


def _multiline_record_spans(transitions: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` line of each multiline record; ``last`` is null if it never closes."""
    block_window = "PARTITION BY file_id, block ORDER BY line_no"
    file_window = "PARTITION BY file_id ORDER BY block"
    lines = _accumulate_quote_state(transitions, block_window).withColumn(
        "last", struct("line_no", "is_clean")
    )
    blocks = lines.groupBy("file_id", "block").agg(
        expr("max_by(opens, line_no) AS opens"),
        expr("max_by(stays, line_no) AS stays"),
        expr("min(IF(stays, NULL, last)) AS last"),
    )
    blocks = _accumulate_quote_state(blocks, file_window).selectExpr(
        "file_id",
        "block",
        f"lag(opens, 1, false) OVER ({file_window}) AS starts_inside",
        f"min(last) OVER ({file_window} DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS later_last",
    )
    return (
        lines.join(blocks, ["file_id", "block"])
        .withColumn("inside", expr("IF(starts_inside, stays, opens)"))
        .selectExpr(
            "file_id",
            "line_no AS first",
            f"inside AND NOT coalesce(lag(inside) OVER ({block_window}), starts_inside) AS starts_span",
            f"coalesce(min(IF(inside, NULL, last)) OVER ({block_window} DESC), later_last) AS last",
        )
        .filter("starts_span")
    )


def _accumulate_quote_state(transitions: DataFrame, window: str) -> DataFrame:
    """Replace each row's state transition with the composition of all transitions up to and including it.

    A transition sets, toggles or preserves the state. The current state is therefore the last value set,
    inverted if it has been toggled an odd number of times since.
    """
    last_set_expr = (
        f"last(IF(opens = stays, opens != flipped, NULL), true) OVER ({window})"
    )
    return (
        transitions.withColumn(
            "flipped", expr(f"count_if(opens AND NOT stays) OVER ({window}) % 2 = 1")
        )
        .withColumn("last_set", expr(last_set_expr))
        .withColumn("opens", expr("coalesce(last_set, false) != flipped"))
        .withColumn("stays", expr("coalesce(last_set, true) != flipped"))
    )


def _explode_spans(spans: DataFrame, line_counts: DataFrame) -> DataFrame:
    """Explode spans to one row per line, with the ``first`` line number of the record or chunk it belongs to."""
    closed = spans.filter("last IS NOT NULL").selectExpr(
        "file_id",
        "first",
        "last.line_no AS last",
        "IF(last.is_clean, NULL, 'bad_quote') AS reason",
    )
    unclosed = spans.filter("last IS NULL").join(line_counts, "file_id")
    return (
        closed.union(
            unclosed.selectExpr("file_id", "first", "n_lines", "'unclosed_quote'")
        )
        .withColumn("part", expr(f"explode(sequence(first, last, {PART_LINES}L))"))
        .repartition("file_id", "part")
        .selectExpr(
            "file_id",
            f"explode(sequence(part, least(part + {PART_LINES - 1}, last))) AS line_no",
            "IF(reason IS NULL, first, part) AS first",
            "reason",
        )
    )
