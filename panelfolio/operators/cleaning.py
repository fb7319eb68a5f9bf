"""Clean the vendor's raw feeds into the price panel and the ratio panel.

Each raw row is one delivered record. A panel has one row per security (``permno``) and month end
(``date``), deduplicated by keeping the record with the highest ``record_id``.
"""

import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    expr,
    isnull,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import BooleanType, DateType, NumericType

from panelfolio.functions.gaps import NullBitmask
from panelfolio.functions.numeric import finite, quoted
from panelfolio.functions.parsing import coerce_number, legacy_number, parse_month_end
from panelfolio.operators.calendar import Calendar
from panelfolio.session import run_concurrently
from panelfolio.sources.buckets import repartition_by_bucket
from panelfolio.sources.scratch import materialize, materialize_with_metrics
from panelfolio.sources.tables import ratio_columns, require_columns
from panelfolio.study import FULL_CUTOFF, MAX_MISSING

log = logging.getLogger(__name__)

PANEL_KEY = ["permno", "date"]
HAS_KEY = "permno IS NOT NULL AND date IS NOT NULL"
# Types supported in a hash aggregation buffer. Any other type makes Spark fall back to a sort aggregate.
FIXED_SIZE_TYPES = BooleanType, DateType, NumericType


def parse_price_records(
    raw_prices: DataFrame, legacy_decimal: bool = False
) -> DataFrame:
    """Parse ``date`` to a month end and ``ret`` to a number. Unparseable values become null."""
    require_columns(
        raw_prices, ["record_id", "permno", "date", "ret"], "the raw prices"
    )
    parse_number = legacy_number if legacy_decimal else coerce_number
    parsed_df = raw_prices.withColumns(
        {"date": parse_month_end("date"), "ret": parse_number("ret")}
    )
    return parsed_df.drop("year", "month")


def parse_ratio_records(raw_ratios: DataFrame, *extra_cols: Column) -> DataFrame:
    """Parse raw ratio records, dating each by its publication month, when it first became available."""
    require_columns(
        raw_ratios, ["record_id", "permno", "public_date"], "the raw ratios"
    )
    ratio_cols = [finite(name).alias(name) for name in ratio_columns(raw_ratios)]
    return raw_ratios.select(
        "record_id",
        "permno",
        parse_month_end("public_date").alias("date"),
        *ratio_cols,
        *extra_cols,
    )


def rejection_reason() -> Column:
    """Return a record's rejection reason: ``no_permno``, ``bad_date``, or null if its key is valid."""
    return when(isnull("permno"), "no_permno").when(isnull("date"), "bad_date")


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Keep the records with a non-null ``permno`` and ``date``."""
    return records.filter(HAS_KEY)


def latest_records(records: DataFrame) -> DataFrame:
    """Return the latest record for each security and month, even if its values are null.

    Partial aggregation collapses duplicates and restatements before the shuffle. Records with a null
    key are filtered out afterwards, because filtering first would parse every date twice.
    """
    value_cols = [
        quoted(name)
        for name in records.columns
        if name not in ["record_id", *PANEL_KEY]
    ]
    latest_id = expr(f"max(IF({HAS_KEY}, record_id, NULL)) AS record_id")
    latest_values = [
        expr(f"max_by({name}, record_id) AS {name}") for name in value_cols
    ]
    return (
        records.groupBy(PANEL_KEY)
        .agg(latest_id, *latest_values)
        .filter("record_id IS NOT NULL")
    )


def partition_by_panel_key(df: DataFrame, *extra_sort_cols: Column) -> DataFrame:
    """Range-partition and sort by date and security, so files cover few dates and large months are split."""
    return df.repartitionByRange("date", "permno").sortWithinPartitions(
        "date", "permno", *extra_sort_cols
    )


@dataclass(frozen=True)
class ParsedFeed:
    """The result of one pass over a raw feed: candidates per key (``contenders``) and ``rejected`` rows.

    Duplicates and restatements are collapsed before the shuffle, without a sort. Only records that differ
    in a text column stay separate, so a feed without text columns has one candidate per key. Each distinct
    rejected row includes its ``reason`` and its number of ``copies``.
    """

    contenders: DataFrame
    rejected: DataFrame
    figure: object

    @classmethod
    def of(cls, records: DataFrame, metric: Column) -> "ParsedFeed":
        """Pre-aggregate and materialize records with a ``_raw`` column, computing ``metric`` in the same pass."""
        is_valid = f"{HAS_KEY} AND record_id IS NOT NULL"
        records = records.withColumn("_raw", expr(f"IF({is_valid}, NULL, _raw)"))
        value_types = {
            quoted(field.name): field.dataType
            for field in records.drop("record_id", *PANEL_KEY).schema
        }
        fixed_size_cols = [
            name
            for name, dtype in value_types.items()
            if isinstance(dtype, FIXED_SIZE_TYPES)
        ]
        aggregated_df = records.groupBy(
            *PANEL_KEY, *(name for name in value_types if name not in fixed_size_cols)
        ).agg(
            expr("count(*) AS _copies"),
            expr("max(record_id) AS record_id"),
            *(expr(f"max_by({name}, record_id) AS {name}") for name in fixed_size_cols),
        )
        materialized_df, (metric_value,) = materialize_with_metrics(
            aggregated_df, "contenders", metric
        )
        reason = rejection_reason().otherwise("no_record_id").alias("reason")
        return cls(
            materialized_df.filter(is_valid)
            .select(*PANEL_KEY, "record_id", *value_types)
            .drop("_raw"),
            materialized_df.filter(f"NOT ({is_valid})").select(
                "_raw.*", reason, col("_copies").alias("copies")
            ),
            metric_value,
        )

    @classmethod
    def of_prices(
        cls, raw_prices: DataFrame, cutoff: date | None, legacy_decimal: bool
    ) -> "ParsedFeed":
        """Parse the price feed. Only sectors are needed after the cutoff, so other values are nulled pre-shuffle."""
        records = parse_price_records(
            raw_prices.select("*", _raw_row_struct()), legacy_decimal
        ).drop("loaded_at")
        value_cols = records.drop("record_id", *PANEL_KEY, "sic2", "_raw").columns
        return cls.of(
            records.withColumns(
                {name: _null_after_cutoff(cutoff, name) for name in value_cols}
            ),
            F.count("*"),
        )

    def price_panel(
        self, cutoff: date | None, n_buckets: int | None = None
    ) -> DataFrame:
        """Bucket the candidates, or range-partition them by panel key, and deduplicate in the same shuffle."""
        candidates_df = price_panel(self.contenders, cutoff)
        if n_buckets:
            partitioned_df = repartition_by_bucket(candidates_df, n_buckets)
        else:
            partitioned_df = partition_by_panel_key(candidates_df, desc("record_id"))
        newer_record_id = expr(
            "lag(record_id) OVER (PARTITION BY date, permno ORDER BY record_id DESC)"
        )
        ranked_df = partitioned_df.withColumn("_beaten_by", newer_record_id)
        return ranked_df.filter("_beaten_by IS NULL").drop("_beaten_by", "record_id")

    def sectors(self, n_buckets: int) -> DataFrame:
        """Compute :func:`first_sector` in ``n_buckets`` buckets, with a single shuffle of four columns."""
        candidates_df = self.contenders.select("record_id", *PANEL_KEY, "sic2")
        return first_sector(
            latest_records(repartition_by_bucket(candidates_df, n_buckets))
        )


def _null_after_cutoff(cutoff: date | None, name: str) -> Column:
    """Return the named column with values after the cutoff set to null."""
    name = quoted(name)
    return expr(
        f"IF(date <= DATE '{cutoff}', {name}, NULL) AS {name}" if cutoff else name
    )


def _raw_row_struct() -> Column:
    return struct("*").alias("_raw")


def latest_prices(raw_prices: DataFrame, legacy_decimal: bool = False) -> DataFrame:
    """Parse and deduplicate the return records, keeping the sector and any extra columns."""
    records = parse_price_records(raw_prices, legacy_decimal).drop("loaded_at")
    return latest_records(records).drop("record_id")


def latest_ratios(raw_ratios: DataFrame) -> DataFrame:
    """Parse and deduplicate the ratio records, keeping all ratio columns."""
    return latest_records(parse_ratio_records(raw_ratios)).drop("record_id")


def apply_cutoff(panel: DataFrame, cutoff: date | None) -> DataFrame:
    """Keep the months ending on or before the cutoff, or all months if it is ``None``."""
    return panel if cutoff is None else panel.filter(col("date") <= cutoff)


def price_panel(prices: DataFrame, cutoff: date | None = FULL_CUTOFF) -> DataFrame:
    """Build the price panel from the output of :func:`latest_prices`. Rows with a null return are kept."""
    return apply_cutoff(prices.drop("sic2"), cutoff)


def first_sector(prices: DataFrame) -> DataFrame:
    """Return the earliest non-null ``sic2`` for each security, or null if it has none."""
    earliest_sector = expr(
        "min_by(sic2, CASE WHEN sic2 IS NOT NULL THEN date END) AS sic2"
    )
    return prices.groupBy("permno").agg(earliest_sector)


def dense_columns(
    null_counts: Mapping[str, int], max_missing: int = MAX_MISSING
) -> list[str]:
    """Return the ratio columns with at most ``max_missing`` nulls."""
    sparse_counts = {
        name: count for name, count in null_counts.items() if count > max_missing
    }
    if sparse_counts:
        log.info(
            "Dropping the ratios that over %d rows lack: %s", max_missing, sparse_counts
        )
    return [name for name in null_counts if name not in sparse_counts]


@dataclass(frozen=True)
class Panels:
    """The two cleaned panels used by every backtest. When stored, both are bucketed identically by security."""

    prices: DataFrame
    ratios: DataFrame
    price_dates: Calendar
    calendar: Calendar
    share_buckets: bool = False

    @cached_property
    def ratio_names(self) -> list[str]:
        """The names of the retained ratio columns, in schema order."""
        return ratio_names(self.ratios)

    @cached_property
    def text_names(self) -> list[str]:
        """The ratio panel's string columns, which are available to strategies but not used as features."""
        return [name for name, dtype in self.ratios.dtypes if dtype == "string"]

    @cached_property
    def calendar_prices(self) -> DataFrame:
        """The price rows on calendar dates, which are the only ones included in lookback windows."""
        return self.prices.filter(self.calendar.holds("date"))

    def digest(self) -> str:
        """Compute a checksum of all returns, ratios and sectors, independent of row order and storage layout."""
        price_hashes = self.prices.select(xxhash64(*PANEL_KEY, "ret").alias("hash"))
        ratio_hashes = self.ratios.select(
            xxhash64("sic2", *PANEL_KEY, *map(quoted, self.ratio_names))
        )
        count, checksum = (
            price_hashes.union(ratio_hashes)
            .selectExpr("count(*)", "hex(bit_xor(hash))")
            .first()
        )
        return f"{count}_{checksum}"


def ratio_names(ratios: DataFrame) -> list[str]:
    """Return the ratio column names of a cleaned table, in schema order."""
    return [
        name
        for name, dtype in ratios.dtypes
        if name not in [*PANEL_KEY, "sic2"] and dtype != "string"
    ]


@dataclass(frozen=True)
class MarkedRatios:
    """Deduplicated ratio records with their null bitmask (``mask``) and per-ratio null counts (``missing``)."""

    rows: DataFrame
    mask: NullBitmask
    missing: Mapping[str, int]
    rejected: DataFrame | None = None

    @classmethod
    def of(
        cls,
        raw_ratios: DataFrame,
        values: Collection[str] | None = None,
        values_until: date | None = None,
        keep_rejected: bool = False,
    ) -> "MarkedRatios":
        """Deduplicate and materialize the ratio records, counting nulls in the same pass.

        Row completeness is always based on all ratios and months. If given, ``values`` limits which ratio
        columns are retained, and ``values_until`` sets their values to null after that date.
        """
        mask = NullBitmask(ratio_columns(raw_ratios))
        selected_ratios = [
            name for name in mask.names if values is None or name in values
        ]
        columns = [
            "record_id",
            *PANEL_KEY,
            *mask.marks(),
            *(_null_after_cutoff(values_until, name) for name in selected_ratios),
        ]
        records = parse_ratio_records(raw_ratios, _raw_row_struct())
        if keep_rejected:
            feed = ParsedFeed.of(
                records.select(*columns, "_raw"), mask.missing_counts("_raw IS NULL")
            )
            ratios_df = feed.contenders.drop("record_id")
            null_counts = feed.figure
            rejected_df = feed.rejected
        else:
            latest_df = latest_records(records.select(columns)).drop("record_id")
            rejected_df = None
            ratios_df, (null_counts,) = materialize_with_metrics(
                latest_df, "ratios", mask.missing_counts()
            )
        return cls(
            ratios_df,
            mask,
            dict(zip(mask.names, null_counts, strict=True)),
            rejected_df,
        )

    def up_to(self, cutoff: date) -> "MarkedRatios":
        """Filter to the months up to the cutoff and recompute the null counts."""
        ratios_df = apply_cutoff(self.rows, cutoff)
        (null_counts,) = ratios_df.agg(self.mask.missing_counts()).first()
        return MarkedRatios(
            ratios_df, self.mask, dict(zip(self.mask.names, null_counts, strict=True))
        )

    def complete_rows(self, max_missing: int = MAX_MISSING) -> DataFrame:
        """Drop the sparse columns, then drop rows with a null in any remaining ratio."""
        dense_cols = dense_columns(self.missing, max_missing)
        available_cols = set(self.rows.columns)
        value_cols = [quoted(name) for name in dense_cols if name in available_cols]
        return self.rows.filter(self.mask.has_all(dense_cols)).selectExpr(
            *PANEL_KEY, *value_cols
        )


@dataclass(frozen=True)
class Winners:
    """The deduplicated price and ratio feeds, from which panels can be built for any cutoff.

    Sectors and null counts cover all months, including those after the cutoff a panel is built for.
    """

    prices: DataFrame
    price_dates: Calendar
    sectors: DataFrame
    ratios: MarkedRatios

    def ratio_panel(
        self, cutoff: date | None = FULL_CUTOFF, max_missing: int = MAX_MISSING
    ) -> DataFrame:
        """Return the complete ratio rows for securities that have prices, joined to their nullable ``sic2``."""
        return apply_cutoff(self.ratios.complete_rows(max_missing), cutoff).join(
            self.sectors, "permno"
        )

    def panels(
        self, cutoff: date | None = FULL_CUTOFF, max_missing: int = MAX_MISSING
    ) -> Panels:
        """Build both panels and their calendars."""
        ratios = self.ratio_panel(cutoff, max_missing)
        prices = price_panel(self.prices, cutoff)
        return Panels(
            prices, ratios, self.price_dates.up_to(cutoff), Calendar.of(ratios)
        )

    def known_by(self, cutoff: date) -> "Winners":
        """Return the feeds as of the cutoff, so later months cannot affect column selection or sectors."""
        prices = apply_cutoff(self.prices, cutoff)
        price_dates = self.price_dates.up_to(cutoff)
        return Winners(
            prices, price_dates, first_sector(prices), self.ratios.up_to(cutoff)
        )


def materialize_prices(prices: DataFrame) -> tuple[DataFrame, Calendar]:
    """Materialize the cleaned prices for reuse, collecting their distinct dates in the same pass."""
    materialized_df, (dates,) = materialize_with_metrics(
        prices, "prices", collect_set("date")
    )
    return materialized_df, Calendar(dates)


def deduplicate_feeds(
    raw_prices: DataFrame,
    raw_ratios: DataFrame,
    legacy_decimal: bool = False,
    ratio_values: Collection[str] | None = None,
    values_until: date | None = None,
) -> Winners:
    """Parse and deduplicate each raw feed with one shuffle. Downstream steps read the materialized result.

    Jobs that need few or no ratios can skip most of the work by listing them in ``ratio_values``. Jobs
    that need no ratio values after a given date can pass it as ``values_until``.
    """
    require_columns(raw_prices, ["sic2"], "the raw prices")

    def process_prices() -> tuple[DataFrame, Calendar, DataFrame]:
        prices, calendar = materialize_prices(latest_prices(raw_prices, legacy_decimal))
        return prices, calendar, materialize(first_sector(prices), "sectors")

    price_results, ratios = run_concurrently(
        raw_prices.sparkSession,
        process_prices,
        lambda: MarkedRatios.of(raw_ratios, ratio_values, values_until),
    )
    return Winners(*price_results, ratios)


def clean_panels(
    raw_prices: DataFrame,
    raw_ratios: DataFrame,
    cutoff: date | None = FULL_CUTOFF,
    max_missing: int = MAX_MISSING,
    legacy_decimal: bool = False,
) -> Panels:
    """Clean both raw feeds into panels that remain valid for the lifetime of the Spark application."""
    deduplicated_feeds = deduplicate_feeds(
        raw_prices, raw_ratios, legacy_decimal, values_until=cutoff
    )
    return deduplicated_feeds.panels(cutoff, max_missing)
