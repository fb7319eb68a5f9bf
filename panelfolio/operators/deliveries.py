"""Validate and deduplicate a delivery of vendor files, and infer its schema.

For each security and month, the line with the highest ``record_id`` is kept, if the files have that column.
Otherwise the later file takes precedence, regardless of size, and then the later line. Every non-empty line
is either a deduplication candidate or rejected with a reason. In files that are not ``plain``, lines spanned
by a quoted field are treated as one record.
"""

import re
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exists,
    expr,
    get,
    isnull,
    lit,
    regexp_count,
    struct,
    transform,
    when,
)

from panelfolio.functions.parsing import (
    coerce_number,
    is_missing,
    legacy_number,
    parse_digits,
)
from panelfolio.operators.cleaning import PANEL_KEY
from panelfolio.operators.joins import join_lookup
from panelfolio.operators.quoted_records import Records, join_quoted_lines
from panelfolio.operators.update_files import (
    LINE_KEY,
    validate_lines,
    field,
    headers,
    split_fields,
)
from panelfolio.sources.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_text,
)
from panelfolio.sources.tables import PRICE_FEED_COLUMNS
from panelfolio.study import MAX_MISSING

FISCAL_DATES = ("adate", "qdate")
# Export metadata columns, which contain no data about the security.
BOOKKEEPING = ("record_id", "loaded_at")
# Column names reserved by panels and snapshots.
RESERVED = {
    *PANEL_KEY,
    *"ret sic2 buy_date calendar_no n_prices n_ratios run_start history ratio_history".split(),
    *"returns momentum features norm n_lines panel".split(),
}
FIRST_SEEN = "min(struct(file_id, place)) AS first_seen"
# Number of bits in a Spark bitmap. Up to 64 MB of bitmaps are broadcast.
BITMAP_LINES = 32_768
BROADCAST_BITMAPS = 16_384


@dataclass(frozen=True)
class Delivery:
    """Deduplicated lines (``winners``) with their ``fields``, the valid ``headers``, and ``rejected`` lines."""

    winners: DataFrame
    n_winners: int
    headers: DataFrame
    rejected: DataFrame
    key_names: Sequence[str]
    plain: bool

    @classmethod
    def of_prices(cls, lines: DataFrame, plain: bool) -> "Delivery":
        """Validate and deduplicate the lines of monthly return files."""
        return cls._of(lines, "date", ["ret"], plain)

    @classmethod
    def of_ratios(cls, lines: DataFrame, plain: bool) -> "Delivery":
        """Validate and deduplicate the lines of financial ratio files, keyed by publication date."""
        return cls._of(lines, "public_date", [], plain)

    def profile(
        self, max_missing: int = MAX_MISSING, numbers: Collection[str] = ()
    ) -> DataFrame:
        """Count numeric, text and missing values per ``column_name`` after deduplication, and infer its ``kind``.

        A single text value makes the kind ``text``, unless the column is listed in ``numbers``, in which case
        text counts as missing. The data is processed in long format, so any number of columns is supported.
        """
        counts_df = (
            self.winners.selectExpr(
                "file_id", "posexplode_outer(fields) AS (place, text)"
            )
            .groupBy("file_id", "place")
            .agg(
                count(coerce_number("text")).alias("n_numbers"),
                count_if(~is_missing("text")).alias("n_given"),
            )
        )
        n_texts = when(
            ~col("column_name").isin(list(numbers)), expr("n_given - n_numbers")
        )
        return (
            self._columns()
            .join(counts_df, ["file_id", "place"], "left")
            .groupBy("column_name")
            .agg(
                expr(FIRST_SEEN),
                expr("count(*) AS n_files"),
                expr("coalesce(sum(n_numbers), 0) AS n_numbers"),
                coalesce(F.sum(n_texts), lit(0)).alias("n_texts"),
            )
            .withColumn("n_missing", self.n_winners - col("n_numbers") - col("n_texts"))
            .withColumn("kind", expr("IF(n_texts > 0, 'text', 'number')"))
            .withColumn("is_sparse", col("n_missing") > max_missing)
        )

    def prices(
        self,
        legacy_decimal: bool = False,
        texts: Collection[str] = (),
        traced: bool = False,
    ) -> DataFrame:
        """Return the deduplicated ``ret`` and ``sic2``, plus any extra columns typed by :meth:`profile`.

        In plain files, text is trimmed and missing-value markers become null. In exports, text is kept
        verbatim and the standard feed columns use their declared types. Columns in ``texts`` remain strings
        even if every value looks numeric. ``traced`` adds an export's ``record_id`` and ``n_lines``.
        """

        def parse_text(place: Column) -> Column:
            return when(~is_missing(field(place)), field(place))

        def make_cast_parser(dtype: str) -> Callable[[Column], Column]:
            return lambda place: get("fields", place).try_cast(dtype)

        declared_types = ({} if self.plain else PRICE_FEED_COLUMNS) | dict.fromkeys(
            texts, "text"
        )
        extra_columns = _collect_ordered_columns(
            self.profile(), leaving_out=["year", "month", "ret", "sic2"]
        )
        column_types = {
            row.column_name: declared_types.get(row.column_name, row.kind)
            for row in extra_columns
        }
        parsers = {dtype: make_cast_parser(dtype) for dtype in column_types.values()}
        parsers |= {
            "number": _numeric_field,
            "text": parse_text if self.plain else make_cast_parser("string"),
        }
        parsed_df, columns = self._read(column_types, parsers, standard=["ret", "sic2"])
        ret, sector = (field(col("standard")[idx]) for idx in (0, 1))
        return parsed_df.select(
            *PANEL_KEY,
            (legacy_number if legacy_decimal else coerce_number)(ret).alias("ret"),
            (parse_digits(sector, 9) if self.plain else sector)
            .try_cast("int")
            .alias("sic2"),
            *columns,
            *(["record_id", "n_lines"] if traced and not self.plain else []),
        )

    def ratios(
        self,
        max_missing: int = MAX_MISSING,
        discarded: Collection[str] = FISCAL_DATES,
        numbers: Collection[str] = (),
    ) -> DataFrame:
        """Drop sparse and discarded columns, type the rest using :meth:`profile`, and keep only complete rows."""
        dense_columns = _collect_ordered_columns(
            self.profile(max_missing, numbers).filter("NOT is_sparse"),
            leaving_out=discarded,
        )
        column_types = {row.column_name: row.kind for row in dense_columns}
        parsed_df, columns = self._read(
            column_types, {"number": _numeric_field, "text": field}
        )
        is_complete = ~exists("number", isnull) & ~exists("text", is_missing)
        return parsed_df.filter(is_complete).select(*PANEL_KEY, *columns)

    @classmethod
    def _of(
        cls, lines: DataFrame, date_col: str, required: Sequence[str], plain: bool
    ) -> "Delivery":
        """Build a delivery, deduplicating on keys only so that lines are split once and never sorted."""
        records = Records.of_single_lines(lines) if plain else join_quoted_lines(lines)
        lines = records.whole
        valid_headers = materialize(
            headers(lines, ["permno", date_col, *required], plain), "headers"
        )
        reject_struct = struct(*lines.columns, col("status").alias("reason"))
        validated_df = validate_lines(lines, valid_headers, date_col, plain).select(
            *PANEL_KEY,
            *LINE_KEY,
            "record_id",
            "fields",
            (regexp_count("line_text", lit("\n")) + 1).cast("bigint").alias("n_lines"),
            when(col("status") != "ok", reject_struct).alias("reject"),
        )
        validated_df = materialize_text(validated_df, "verdicts")
        valid_df = validated_df.filter("reject IS NULL").drop("reject")
        latest_keys_df = valid_df.groupBy(PANEL_KEY).agg(
            F.max(struct("record_id", *LINE_KEY)).alias("line")
        )
        latest_df = _filter_selected_lines(
            valid_df, latest_keys_df.select("line.*")
        ).drop("line_no")
        rejected_df = (
            validated_df.filter("reject IS NOT NULL")
            .select("reject.*")
            .unionByName(records.broken)
        )
        key_names = ["permno", date_col, *([] if plain else BOOKKEEPING)]
        return cls(
            latest_df, latest_df.count(), valid_headers, rejected_df, key_names, plain
        )

    def _columns(self) -> DataFrame:
        columns_df = self.headers.selectExpr(
            "file_id", "explode(places) AS (column_name, place)"
        )
        return columns_df.filter(~col("column_name").isin(self.key_names))

    def _read(
        self,
        column_types: Mapping[str, str],
        parsers: Mapping[str, Callable[[Column], Column]],
        **extra_names: Sequence[str],
    ) -> tuple[DataFrame, list[Column]]:
        """Return the deduplicated rows with one value array per type, and expressions to extract each column.

        Header names are never interpolated into SQL, where Spark would substitute any ``${...}`` in them.
        """
        names_by_type = {dtype: [] for dtype in parsers}
        columns = []
        for (name, dtype), column in zip(
            column_types.items(), column_names(list(column_types)), strict=True
        ):
            columns.append(
                expr(f"`{dtype}`[{len(names_by_type[dtype])}]").alias(column)
            )
            names_by_type[dtype].append(name)
        value_arrays = {
            dtype: transform(dtype, parser) for dtype, parser in parsers.items()
        }
        return (
            self._with_places(**names_by_type, **extra_names).withColumns(value_arrays),
            columns,
        )

    def _with_places(self, **name_lists: Sequence[str]) -> DataFrame:
        """Add one array per list of header names, holding their field positions in each row's source file."""
        positions = {
            array_name: transform(
                lit(names).cast("array<string>"), lambda name: col("places")[name]
            )
            for array_name, names in name_lists.items()
        }
        layouts_df = self.headers.select(
            "file_id",
            *(value.alias(array_name) for array_name, value in positions.items()),
        )
        lookup_size = self.headers.count() * (1 + sum(map(len, name_lists.values())))
        return join_lookup(
            self.winners, layouts_df, ["file_id"], lookup_size, spread_by="permno"
        )


def column_names(names: Sequence[str]) -> list[str]:
    """Convert header names to column names, escaping name collisions and characters special to Spark.

    Spark is case-insensitive, and names with a leading underscore are reserved for the operators.
    """

    def fold_case(name: str) -> str:
        return "".join(char.upper()[0].casefold()[0] for char in name)

    name_counts = Counter(map(fold_case, [*names, *RESERVED]))

    def escape_name(name: str) -> str:
        unsafe_pattern = (
            "^."
            if name in RESERVED
            else "^_|[%$]" if name_counts[fold_case(name)] == 1 else "^_|[^a-z0-9_]"
        )
        return re.sub(unsafe_pattern, lambda match: f"%{ord(match[0]):x}%", name)

    return [escape_name(name) for name in names]


def header_name(column: str) -> str:
    """Unescape a column name produced by :func:`column_names`."""
    return re.sub("%([0-9a-f]+)%", lambda match: chr(int(match[1], 16)), column)


def _filter_selected_lines(lines: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Filter materialized lines to ``selected_keys`` using bitmaps, broadcast when small to avoid shuffling text."""
    page = expr(f"line_no DIV {BITMAP_LINES}")
    bit_position = f"int(line_no % {BITMAP_LINES})"
    bitmaps = selected_keys.groupBy("file_id", page.alias("page"))
    bitmaps = bitmaps.agg(expr(f"bitmap_construct_agg(bigint({bit_position})) AS bits"))
    bitmaps, (n_bitmaps,) = materialize_with_metrics(bitmaps, "bitmaps", count("*"))
    can_broadcast = n_bitmaps <= BROADCAST_BITMAPS
    byte_value = (
        f"int(conv(hex(substring(bits, shiftright({bit_position}, 3) + 1, 1)), 16, 10))"
    )
    selected_df = (
        lines.withColumn("page", page)
        .join(
            bitmaps.hint("broadcast" if can_broadcast else "shuffle_hash"),
            ["file_id", "page"],
        )
        .filter(f"getbit({byte_value}, {bit_position} % 8) = 1")
        .select(lines.columns)
    )
    return selected_df if can_broadcast else materialize_text(selected_df, "winners")


def _numeric_field(place: Column) -> Column:
    return coerce_number(field(place))


def _collect_ordered_columns(columns: DataFrame, leaving_out: Collection[str]) -> list:
    """Collect column profiles in first-seen order. Safe to collect, as there is one row per schema column."""
    selected_df = columns.filter(~col("column_name").isin(list(leaving_out)))
    return sorted(selected_df.collect(), key=lambda row: row.first_seen)
