"""Jobs that analyse user-supplied return series and the returns of individual securities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfolio.operators import curves, screening
from panelfolio.operators.metrics import return_metrics
from panelfolio.operators.portfolio import market_returns
from panelfolio.queries import inputs
from panelfolio.sources.scratch import materialize
from panelfolio.sources.tables import read_table

SERIES = ["series_id"]


def series_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean, standard deviation, annualised Sharpe ratio, skew, kurtosis and beta per series."""
    market = market_returns(inputs.prices(spark, data_dir))
    return return_metrics(_load_series(spark, data_dir), market, SERIES)


def series_growth_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative growth, running peak and drawdown of each series."""
    return curves.drawdown(_load_series(spark, data_dir), SERIES)


def series_rolling_sharpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling 12-month mean, standard deviation and Sharpe ratio of each series."""
    return curves.rolling_sharpe(_load_series(spark, data_dir), SERIES).drop("ret")


def drawdown_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' drawdown episodes with their maximum drawdown, trough and recovery dates."""
    return curves.drawdown_episodes(_load_series(spark, data_dir), SERIES)


def walk_forward_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each year's top ten series by trailing Sharpe ratio and report their out-of-sample growth."""
    return screening.walk_forward(_load_series(spark, data_dir))


def sharpe_correlation_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the series on the Pareto frontier of high Sharpe ratio and low market correlation."""
    market = market_returns(inputs.prices(spark, data_dir))
    return screening.sharpe_correlation_frontier(
        _load_series(spark, data_dir), market, SERIES
    )


def bootstrap_sharpe_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a 90% bootstrap confidence interval for the Sharpe ratio of each series."""
    return screening.sharpe_intervals(_load_series(spark, data_dir), SERIES)


def security_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute performance metrics for each security, for screening the whole market."""
    prices = materialize(inputs.prices(spark, data_dir), "prices")
    extra_aggs = [
        curves.latest_value("growth").alias("growth"),
        F.min("drawdown").alias("max_drawdown"),
    ]
    return return_metrics(
        curves.drawdown(prices, ["permno"]),
        market_returns(prices),
        ["permno"],
        extra_aggs,
    )


def _load_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.clean_series(read_table(spark, data_dir, "return_series"))
