"""Shared helpers for loading job inputs and resolving output directories."""

from collections.abc import Collection, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from panelfolio.operators.cleaning import (
    Panels,
    Winners,
    deduplicate_feeds,
    latest_prices,
    price_panel,
)
from panelfolio.session import run_concurrently
from panelfolio.sources.scratch import scratch_path
from panelfolio.sources.tables import read_table
from panelfolio.study import FULL_CUTOFF


def read_raw_feeds(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the raw price and ratio tables with all their columns."""
    readers = [
        partial(read_table, spark, data_dir, name)
        for name in ("raw_prices", "raw_ratios")
    ]
    return run_concurrently(spark, *readers)


def select_returns_and_sectors(raw_prices: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the key, return and sector columns of the raw prices, plus any extra columns."""
    return raw_prices.select(
        "record_id", "permno", "date", "ret", "sic2", *extra_columns
    )


def winners(
    spark: SparkSession,
    data_dir: str,
    extra_price_columns: Sequence[str] = (),
    ratio_values: Collection[str] | None = None,
    values_until: date | None = None,
) -> Winners:
    """Load and deduplicate both feeds, keeping the requested extra price columns and ratio values."""
    raw_prices, raw_ratios = read_raw_feeds(spark, data_dir)
    raw_prices = select_returns_and_sectors(raw_prices, *extra_price_columns)
    return deduplicate_feeds(
        raw_prices, raw_ratios, ratio_values=ratio_values, values_until=values_until
    )


def panels(spark: SparkSession, data_dir: str, cutoff: date = FULL_CUTOFF) -> Panels:
    """Load the cleaned price and ratio panels."""
    return winners(spark, data_dir, values_until=cutoff).panels(cutoff)


def load_panels_without_ratio_values(
    spark: SparkSession, data_dir: str, cutoff: date = FULL_CUTOFF
) -> Panels:
    """Load both cleaned panels without ratio values, for jobs that need only eligibility and sectors."""
    return winners(spark, data_dir, ratio_values=[]).panels(cutoff)


def prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned returns lazily, without materializing them."""
    panel = price_panel(latest_prices(read_table(spark, data_dir, "raw_prices")))
    return panel.select("permno", "date", "ret")


def ratios(spark: SparkSession, data_dir: str, cutoff: date = FULL_CUTOFF) -> DataFrame:
    """Load the cleaned ratio panel. Prices only supply sectors, so returns are not parsed or shuffled."""
    raw_prices, raw_ratios = read_raw_feeds(spark, data_dir)
    sector_feed = select_returns_and_sectors(raw_prices).withColumn(
        "ret", lit(None).cast("string")
    )
    return deduplicate_feeds(sector_feed, raw_ratios, values_until=cutoff).ratio_panel(
        cutoff
    )


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new path in the shared scratch directory."""
    return output_dir or scratch_path(spark, "output")
