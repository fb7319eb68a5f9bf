"""Streaming job backfills: each replays the stored feeds in micro-batches and returns its output table.

When called again with the same ``output_dir``, a job resumes from its checkpoint.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from panelfolio.operators.allocations import Book
from panelfolio.queries import inputs
from panelfolio.session import run_concurrently
from panelfolio.sources.tables import (
    PRICE_FEED_COLUMNS,
    RATIO_FEED_COLUMNS,
    SERIES_FEED_COLUMNS,
    ratio_columns,
    read_table,
    table_path,
)
from panelfolio.streaming import prices, ratios, series
from panelfolio.streaming.feeds import replay

# The subset of price feed columns that most jobs read.
RETURN_FEED = {
    name: PRICE_FEED_COLUMNS[name]
    for name in ("record_id", "permno", "date", "ret", "loaded_at")
}


def stream_price_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the price panel, handling late, duplicate and restated records."""
    folder = inputs.resolve_output_dir(spark, output_dir)
    feed = _replay_feed(spark, data_dir, folder, "raw_prices", PRICE_FEED_COLUMNS)
    return prices.PricePanelJob(spark, folder).catch_up(feed)


def stream_market_returns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the market benchmark and report the impact of restatements."""
    folder = inputs.resolve_output_dir(spark, output_dir)
    return prices.MarketReturnsJob(spark, folder).catch_up(
        _replay_return_feed(spark, data_dir, folder)
    )


def stream_latest_momentum(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each security's latest nine-month momentum for the next rebalance."""
    folder = inputs.resolve_output_dir(spark, output_dir)
    return prices.LatestMomentumJob(spark, folder).catch_up(
        _replay_return_feed(spark, data_dir, folder)
    )


def stream_portfolio_returns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the monthly returns of all submitted portfolios as new and restated returns arrive."""
    folder = inputs.resolve_output_dir(spark, output_dir)
    book, feed = run_concurrently(
        spark,
        lambda: Book.of(read_table(spark, data_dir, "allocations")),
        lambda: _replay_return_feed(spark, data_dir, folder),
    )
    return prices.PortfolioReturnsJob(spark, folder, book).catch_up(feed)


def stream_ratio_cleaning(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate incoming ratio records, enrich them with the sector, and emit each exactly once."""
    folder = inputs.resolve_output_dir(spark, output_dir)
    raw_prices, raw_ratios = inputs.read_raw_feeds(spark, data_dir)
    raw_prices = inputs.select_returns_and_sectors(raw_prices)
    columns = {
        **RATIO_FEED_COLUMNS,
        **dict.fromkeys(ratio_columns(raw_ratios), "double"),
    }
    feed, _ = run_concurrently(
        spark,
        lambda: _replay_feed(spark, data_dir, folder, "raw_ratios", columns),
        lambda: ratios.RatioCleaningJob.set_up(raw_prices, raw_ratios, folder),
    )
    return ratios.RatioCleaningJob(spark, folder).catch_up(feed)


def stream_panel_match(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the price and ratio streams to find when each security-month became available in both."""
    folder = inputs.resolve_output_dir(spark, output_dir)
    feeds = run_concurrently(
        spark,
        lambda: _replay_return_feed(spark, data_dir, folder),
        lambda: _replay_feed(spark, data_dir, folder, "raw_ratios", RATIO_FEED_COLUMNS),
    )
    return ratios.PanelMatchJob(spark, folder).catch_up(*feeds)


def stream_series_risk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track growth, drawdown and Sharpe ratio per series. Monthly returns may arrive out of order."""
    folder = inputs.resolve_output_dir(spark, output_dir)
    feed = _replay_feed(spark, data_dir, folder, "return_series", SERIES_FEED_COLUMNS)
    return series.SeriesRiskJob(spark, folder).catch_up(feed)


def _replay_feed(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    name: str,
    columns: Mapping[str, str],
) -> DataFrame:
    return replay(
        spark, table_path(data_dir, name), columns, inbox=f"{folder}/inbox/{name}"
    )


def _replay_return_feed(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    return _replay_feed(spark, data_dir, folder, "raw_prices", RETURN_FEED)
