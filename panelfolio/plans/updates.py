"""Ingest the vendor's update files and upsert them into the history tables.

Each merged value records its source file and line, and only a later line overwrites it. Merges are therefore
idempotent and order-independent, whether files are merged together or one at a time.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    expr,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from panelfolio.functions.numeric import quoted
from panelfolio.functions.vectors import pack_columns
from panelfolio.operators.cleaning import PANEL_KEY, ratio_names
from panelfolio.operators.update_files import (
    LINE_KEY,
    parse_price_lines,
    parse_ratio_lines,
    rejected_files,
)
from panelfolio.sources.scratch import materialize, scratch_scope
from panelfolio.sources.storage import write_table, write_tables
from panelfolio.sources.upserts import UpsertTable, quarter_partition

SOURCE_TYPE = "struct<file_id: bigint, line_no: bigint>"
UPDATES_TYPE = f"map<string, struct<source: {SOURCE_TYPE}, value: double>>"
HISTORY_KEY_SCHEMA = "permno bigint, date date, in_original boolean"


def ingest_prices(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write ``accepted`` and ``rejected_lines``, and return each line's status from the stored tables."""
    with scratch_scope(lines.sparkSession):
        parsed = _materialize_parsed_lines(parse_price_lines(lines))
        accepted = parsed.filter("status = 'ok'").drop("line_text", "status")
        stored = write_tables(
            {"accepted": accepted, "rejected_lines": _rejected(parsed)}, output_dir
        )
    valid_lines = stored["accepted"].selectExpr(
        *LINE_KEY, "'ok' AS status", *PANEL_KEY, "ret", "sic2"
    )
    return valid_lines.unionByName(
        stored["rejected_lines"].drop("line_text"), allowMissingColumns=True
    )


def ingest_ratios(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write ``accepted``, with a typed map of each line's ratios, along with the rejected files and lines.

    Returns one row per accepted line and ratio column in that line's file.
    """
    with scratch_scope(lines.sparkSession):
        accepted = write_table(
            _accept_ratio_lines(lines, output_dir), f"{output_dir}/accepted"
        )
    exploded = accepted.selectExpr("*", "explode(ratios) AS (ratio, ratio_value)")
    return exploded.select(*LINE_KEY, "ratio", *PANEL_KEY, "ratio_value")


class PriceHistory:
    """A table of returns that tracks how update files have changed each row."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            f"{HISTORY_KEY_SCHEMA}, ret double, old_ret double, source {SOURCE_TYPE}"
        )
        self._table = UpsertTable(spark, path, quarter_partition(), schema)

    def create(self, prices: DataFrame) -> None:
        """Initialize the history from a price panel, overwriting any existing data."""
        self._table.overwrite(
            prices.selectExpr(
                *PANEL_KEY,
                "ret",
                "ret AS old_ret",
                "true AS in_original",
                f"CAST(NULL AS {SOURCE_TYPE}) AS source",
            )
        )

    def merge(self, lines: DataFrame, quarantine_dir: str) -> None:
        """Upsert the accepted lines. A null return also overwrites the stored value."""

        def apply_updates(existing: DataFrame, changes: DataFrame) -> DataFrame:
            return existing.join(changes, PANEL_KEY, "full").selectExpr(
                *PANEL_KEY,
                "IF(line = greatest(line, source), new_ret, ret) AS ret",
                "old_ret",
                "coalesce(in_original, false) AS in_original",
                "greatest(line, source) AS source",
            )

        with scratch_scope(lines.sparkSession):
            parsed = _materialize_parsed_lines(parse_price_lines(lines))
            write_table(_rejected(parsed), f"{quarantine_dir}/rejected_lines")
            updates = (
                parsed.filter("status = 'ok'")
                .withColumn("line", struct(LINE_KEY))
                .groupBy(PANEL_KEY)
                .agg(
                    F.max("line").alias("line"), max_by("ret", "line").alias("new_ret")
                )
            )
            self._table.upsert(updates, apply_updates)

    def read(self) -> DataFrame:
        """Return each row's current ``ret``, original ``old_ret`` and change type (``action``)."""
        action = """CASE WHEN NOT in_original THEN 'inserted'
                         WHEN source IS NULL THEN 'untouched'
                         WHEN ret <=> old_ret THEN 'confirmed'
                         ELSE 'updated' END AS action"""
        return self._table.read().selectExpr(*PANEL_KEY, "ret", "old_ret", action)


class RatioHistory:
    """A table of ratios that stores each row's original names and values as arrays, overlaid with updates.

    The ``ratios`` column maps each updated name to its value and source, so new ratios need no schema change.
    It is null for rows without updates, which keeps them cheap to write and read.
    """

    def __init__(self, spark: SparkSession, path: str):
        original_fields = "original_names array<string>, original_values array<double>"
        schema = f"{HISTORY_KEY_SCHEMA}, {original_fields}, ratios {UPDATES_TYPE}"
        self._table = UpsertTable(spark, path, quarter_partition(), schema)

    def create(self, ratios: DataFrame) -> None:
        """Initialize the history from cleaned ratios, overwriting any existing data."""
        names = sorted(ratio_names(ratios))
        present_names = array(
            [when(isnotnull(quoted(name)), name) for name in names]
        ).cast("array<string>")
        self._table.overwrite(
            ratios.select(
                *PANEL_KEY,
                lit(True).alias("in_original"),
                array_compact(present_names).alias("original_names"),
                array_compact(pack_columns(names)).alias("original_values"),
                lit(None).cast(UPDATES_TYPE).alias("ratios"),
            )
        )

    def merge(self, lines: DataFrame, quarantine_dir: str) -> None:
        """Upsert the accepted lines. Ratios absent from a line's file keep their stored value."""

        def apply_updates(existing: DataFrame, changes: DataFrame) -> DataFrame:
            latest = (
                "map_zip_with(ratios, offers, (name, old, new) -> greatest(old, new))"
            )
            return existing.join(changes, PANEL_KEY, "full").selectExpr(
                *PANEL_KEY,
                "coalesce(in_original, false) AS in_original",
                "original_names",
                "original_values",
                f"coalesce({latest}, ratios, offers) AS ratios",
            )

        with scratch_scope(lines.sparkSession):
            updates = (
                _accept_ratio_lines(lines, quarantine_dir)
                .selectExpr(
                    *PANEL_KEY, "struct(file_id, line_no) AS source", "explode(ratios)"
                )
                .groupBy(*PANEL_KEY, "key")
                .agg(F.max(struct("source", "value")).alias("offer"))
                .groupBy(PANEL_KEY)
                .agg(
                    expr("map_from_entries(collect_list(struct(key, offer))) AS offers")
                )
            )
            self._table.upsert(updates, apply_updates)

    def read(self) -> DataFrame:
        """Return each row's non-null ratios as name and value arrays sorted by name, with its ``action``."""
        original_map = "map_from_arrays(ifnull(original_names, array()), ifnull(original_values, array()))"
        current_map = f"map_zip_with({original_map}, ratios, (name, old, new) -> IF(new IS NULL, old, new.value))"
        sorted_entries = f"sort_array(filter(map_entries({current_map}), ratio -> ratio.value IS NOT NULL))"
        merged_entries = f"IF(ratios IS NULL, NULL, {sorted_entries})"
        action = """CASE WHEN NOT in_original THEN 'inserted'
                         WHEN exists(map_values(ratios), ratio -> ratio.source IS NOT NULL) THEN 'updated'
                         ELSE 'untouched' END AS action"""
        df = self._table.read().selectExpr("*", f"{merged_entries} AS known", action)
        return df.selectExpr(
            *PANEL_KEY,
            "coalesce(known.key, original_names) AS ratio_names",
            "coalesce(known.value, original_values) AS ratio_values",
            "action",
        )


def _materialize_parsed_lines(parsed: DataFrame) -> DataFrame:
    """Materialize the parsed lines to avoid re-parsing. Only rejected lines keep their raw text."""
    return materialize(
        parsed.withColumn("line_text", expr("IF(status = 'ok', NULL, line_text)")),
        "lines",
    )


def _rejected(parsed: DataFrame) -> DataFrame:
    return parsed.filter("status != 'ok'").select(*LINE_KEY, "line_text", "status")


def _accept_ratio_lines(lines: DataFrame, quarantine_dir: str) -> DataFrame:
    """Quarantine invalid lines and files, and return the accepted lines."""
    parsed = _materialize_parsed_lines(parse_ratio_lines(lines))
    quarantine_tables = {
        "rejected_lines": _rejected(parsed),
        "rejected_files": rejected_files(lines, ["permno", "public_date"]),
    }
    write_tables(quarantine_tables, quarantine_dir)
    return parsed.filter("status = 'ok'").select(*LINE_KEY, *PANEL_KEY, "ratios")
