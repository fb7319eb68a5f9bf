"""Parse the vendor's tab-separated files, each of which has its own header.

The input is a table of lines: ``file_id``, ``line_no`` (1-based) and ``line_text``. Each header is
joined to its file's lines, so one huge file parallelizes as well as many small ones.

A *plain* file is split on every tab. Other files are table exports: fields may be double-quoted,
unquoted empty fields are null, ids may be signed, and a ``record_id`` column numbers the
records.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    concat,
    count,
    expr,
    get,
    ifnull,
    length,
    lit,
    map_filter,
    map_from_entries,
    map_keys,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    transform_values,
    trim,
    when,
)

from panelfolio.functions.parsing import coerce_number, parse_month_end, parse_digits
from panelfolio.operators.joins import join_lookup

LINE_KEY = ["file_id", "line_no"]
# Header columns that are not ratios.
NON_RATIO_COLUMNS = ("permno", "adate", "qdate", "public_date")
# Matches one quoted segment. An escaped (doubled) quote ends one segment and starts the next.
QUOTED_TEXT_PATTERN = '(?:"[^"]*+")'


def parse_price_lines(lines: DataFrame) -> DataFrame:
    """Return each data line with its ``status``, populating ``permno, date, ret, sic2`` for valid lines."""
    layouts = headers(lines, ["permno", "date", "ret"])
    layouts = layouts.withColumns(
        {f"{name}_at": col("places")[name] for name in ("ret", "sic2")}
    )
    is_valid = col("status") == "ok"
    return validate_lines(lines, layouts, "date").select(
        *LINE_KEY,
        "line_text",
        "status",
        when(is_valid, col("permno")).alias("permno"),
        when(is_valid, col("date")).alias("date"),
        when(is_valid, coerce_number(field("ret_at"))).alias("ret"),
        when(is_valid, parse_digits(field("sic2_at"), 9)).cast("int").alias("sic2"),
    )


def parse_ratio_lines(lines: DataFrame) -> DataFrame:
    """Return each data line with its ``status``, populating ``permno, date, ratios`` for valid lines.

    ``ratios`` maps each ratio in the file's header to its value, which may be null.
    """
    ratio_indices = map_filter("places", lambda name, _: ~name.isin(*NON_RATIO_COLUMNS))
    layouts = headers(lines, ["permno", "public_date"]).withColumn(
        "ratios_at", ratio_indices
    )
    ratio_values = transform_values(
        "ratios_at", lambda _, index: coerce_number(field(index))
    )
    is_valid = col("status") == "ok"
    return validate_lines(lines, layouts, "public_date").select(
        *LINE_KEY,
        "line_text",
        "status",
        when(is_valid, col("permno")).alias("permno"),
        when(is_valid, col("date")).alias("date"),
        when(is_valid, ratio_values).alias("ratios"),
    )


def rejected_files(lines: DataFrame, required: Sequence[str]) -> DataFrame:
    """Return the files whose header line is absent or is missing required columns."""
    missing_columns = array_except(lit(list(required)), map_keys("places"))
    return (
        lines.groupBy("file_id")
        .agg(count("*").alias("n_lines"))
        .join(headers(lines, []), "file_id", "left")
        .withColumn("missing_columns", coalesce(missing_columns, lit(list(required))))
        .filter("size(missing_columns) > 0")
        .select(
            "file_id", "n_lines", lit("bad_header").alias("status"), "missing_columns"
        )
    )


def headers(lines: DataFrame, required: Sequence[str], plain: bool = True) -> DataFrame:
    """Parse the headers that contain all required columns.

    ``n_names`` is the column count, and ``places`` maps each name to the index of its first occurrence.
    """

    def deduplicate_keys(sorted_entries: Column) -> Column:
        """Keep the first entry per key. Empty names sort first and are all dropped."""
        return F.filter(
            sorted_entries,
            lambda x, i: x.key != ifnull(get(sorted_entries, i - 1).key, lit("")),
        )

    names = transform(split_fields(plain), lambda name: ifnull(trim(name), lit("")))
    entries = transform(
        "names", lambda name, i: struct(name.alias("key"), i.alias("value"))
    )
    return (
        lines.filter("line_no = 1")
        .select("file_id", names.alias("names"))
        .filter(size(array_except(lit(list(required)), "names")) == 0)
        .select(
            "file_id",
            size("names").alias("n_names"),
            sort_array(entries).alias("places"),
        )
        .withColumn("places", map_from_entries(deduplicate_keys(col("places"))))
    )


def validate_lines(
    lines: DataFrame, layouts: DataFrame, date_col: str, plain: bool = True
) -> DataFrame:
    """Join each data line to its header layout and add ``fields``, the key, ``record_id`` and ``status``."""
    index_cols = {
        "permno_at": "permno",
        "date_at": date_col,
        "id_at": None if plain else "record_id",
    }
    layouts = layouts.withColumns(
        {alias: col("places")[lit(name)] for alias, name in index_cols.items()}
    )
    n_names = layouts.agg(F.sum("n_names")).first()[0] or 0
    data_lines = lines.filter((col("line_no") > 1) & ~col("line_text").isin("", "\r"))
    permno = (
        parse_digits(field("permno_at"), 18)
        if plain
        else field("permno_at").try_cast("bigint")
    )
    status = expr("""CASE WHEN n_names IS NULL THEN 'bad_header'
                WHEN size(fields) > n_names THEN 'too_many_fields'
                WHEN permno IS NULL THEN 'bad_permno'
                WHEN date IS NULL THEN 'bad_date'
                WHEN record_id IS NULL AND id_at IS NOT NULL THEN 'bad_record_id'
                ELSE 'ok' END""")
    return (
        join_lookup(
            data_lines,
            layouts.drop("places"),
            ["file_id"],
            n_names,
            spread_by="line_no",
            how="left",
        )
        .withColumn("fields", split_fields(plain))
        .withColumns({"permno": permno, "date": parse_month_end(field("date_at"))})
        .withColumn("record_id", field("id_at").try_cast("bigint"))
        .withColumn("status", status)
    )


def split_fields(plain: bool = True) -> Column:
    """Split ``line_text`` into an array of untrimmed fields."""
    line = regexp_replace("line_text", r"\r\z", "")
    if plain:
        return split(line, "\t")

    def unquote(text: Column) -> Column:
        unescaped = replace(substr(text, lit(2), length(text) - 2), lit('""'), lit('"'))
        is_quoted = text.startswith('"') & text.rlike(rf"^{QUOTED_TEXT_PATTERN}++\z")
        return when(is_quoted, unescaped).when(text != "", text)

    fields = regexp_extract_all(
        concat(line, lit("\t")), lit(rf"({QUOTED_TEXT_PATTERN}*+[^\t]*+)\t")
    )
    return transform(
        when(col("line_text").contains('"'), fields).otherwise(split_fields()), unquote
    )


def field(place: Column | str) -> Column:
    """Return the trimmed element of ``fields`` at index ``place``; null if that is out of range or null."""
    return trim(get("fields", place))
