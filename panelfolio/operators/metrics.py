"""Performance metrics for any number of return series."""

from collections.abc import Sequence
from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, avg, count, explode, expr, lit, var_samp

from panelfolio.functions.dates import segment
from panelfolio.functions.numeric import round_metric
from panelfolio.functions.statistics import (
    annual_sharpe,
    return_kurtosis,
    return_skew,
    return_std,
)
from panelfolio.operators.joins import broadcast_join_by_month
from panelfolio.sources.tables import create_small_table

STRATEGY_BETA = "IF(series = 'market', NULL, beta)"


def metric_columns(*names: str) -> list[Column]:
    """Return aggregate expressions for the named metrics of ``ret``, rounded for reporting."""
    agg_functions = {
        "mean": avg,
        "std": return_std,
        "sharpe": annual_sharpe,
        "skew": return_skew,
        "kurtosis": return_kurtosis,
    }
    return [round_metric(agg_functions[name]("ret")).alias(name) for name in names]


def return_metrics(
    returns: DataFrame,
    market: DataFrame,
    keys: Sequence[str],
    extra_aggs: Sequence[Column] = (),
    spans: Sequence[str] = (),
) -> DataFrame:
    """Compute ``n_months``, mean, standard deviation, Sharpe ratio, skew, kurtosis and beta per series.

    Beta uses the covariance over the dates common to the series and the market, but the market variance
    over all market dates. ``extra_aggs`` are computed in the same pass. ``spans`` is the subset of ``keys``
    that also partitions the market into time periods.
    """
    variance = var_samp("market_ret").over(Window.partitionBy(*spans))
    benchmark = market.select(
        "date", *spans, "market_ret", variance.alias("market_variance")
    )
    beta = expr("try_divide(covar_samp(ret, market_ret), max(market_variance))")
    return (
        broadcast_join_by_month(
            returns.drop("market_ret"), benchmark, ["date", *spans], "left"
        )
        .groupBy(*keys)
        .agg(
            count("ret").alias("n_months"),
            *metric_columns("mean", "std", "sharpe", "skew", "kurtosis"),
            round_metric(beta).alias("beta"),
            *extra_aggs,
        )
    )


def stack_series(
    returns: DataFrame, market: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Union strategy and market returns, labelled by ``series``. The ``keys`` are null on market rows."""
    strategy = returns.selectExpr("'strategy' AS series", *keys, "date", "ret")
    benchmark = market.selectExpr("'market' AS series", "date", "market_ret AS ret")
    return strategy.unionByName(benchmark, allowMissingColumns=True)


def metrics_table(
    returns: DataFrame, market: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute :func:`return_metrics` for each strategy series and for the full market, whose beta is null.

    The market always gets a row, even with no returns. So does the strategy when ``keys`` is empty.
    """
    labels = "'market'" if keys else "'strategy', 'market'"
    placeholders = returns.sparkSession.sql(
        f"SELECT explode(array({labels})) AS series"
    )
    stacked = stack_series(returns, market, keys).unionByName(
        placeholders, allowMissingColumns=True
    )
    metrics = return_metrics(stacked, market, ["series", *keys])
    return metrics.withColumn("beta", expr(STRATEGY_BETA))


def segment_metrics(returns: DataFrame, market: DataFrame, cutoff: date) -> DataFrame:
    """Compute :func:`metrics_table` for each ``segment`` (train, test and all) in a single aggregation."""
    labels = explode(array(segment("date", cutoff), lit("all")))
    keys = ["segment", "series"]
    placeholders = product(["train", "test", "all"], ["strategy", "market"])
    placeholders = create_small_table(
        returns.sparkSession, placeholders, "segment string, series string"
    )
    stacked = stack_series(returns, market).withColumn("segment", labels)
    stacked = stacked.unionByName(placeholders, allowMissingColumns=True)
    metrics = return_metrics(
        stacked, market.withColumn("segment", labels), keys, spans=["segment"]
    )
    return metrics.withColumn("beta", expr(STRATEGY_BETA))
