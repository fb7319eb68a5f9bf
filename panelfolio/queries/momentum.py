"""Jobs that analyse the momentum signal, grouping securities by sector."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from panelfolio import strategies
from panelfolio.functions.statistics import compound_growth
from panelfolio.operators import selection
from panelfolio.operators.baskets import covariance_matrix
from panelfolio.operators.calendar import Schedule
from panelfolio.operators.cleaning import dense_columns
from panelfolio.operators.curves import drawdown
from panelfolio.operators.hindsight import hindsight_gains, point_in_time_scores
from panelfolio.operators.joins import broadcast_join_by_month
from panelfolio.operators.metrics import metric_columns, return_metrics
from panelfolio.operators.portfolio import align_benchmark, market_returns
from panelfolio.operators.snapshots import Snapshots, rebalance_snapshots
from panelfolio.plans.backtest import (
    backtest,
    backtest_schedules,
    compute_holdings,
    get_holding_periods,
    sleeve_returns,
)
from panelfolio.plans.factors import decile_returns
from panelfolio.queries import inputs
from panelfolio.queries.market import TUNED_SCHEDULE
from panelfolio.sources.scratch import materialize
from panelfolio.study import INITIAL, SEARCH_RANGES, TRAINING_CUTOFF, TUNED

INITIAL_SCHEDULE = Schedule(n_prices=INITIAL.n, frequency=INITIAL.f)


def momentum_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every eligible security at every rebalance by its compounded three-month return."""
    scored = strategies.momentum_scores(
        _load_snapshots(spark, data_dir, INITIAL_SCHEDULE)
    )
    n_returns_expr = "bigint(size(array_compact(returns))) AS n_returns"
    return scored.selectExpr("buy_date", "permno", n_returns_expr, "momentum")


def sector_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top three securities by momentum per sector at each rebalance, equally weighted."""
    leaders = strategies.sector_leaders(
        _load_snapshots(spark, data_dir, INITIAL_SCHEDULE)
    )
    return leaders.select("buy_date", "permno", "sic2", "place", "momentum", "weight")


def lookahead_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure look-ahead bias by reselecting sector leaders from the records known at each rebalance."""
    deduplicated = inputs.winners(spark, data_dir, ratio_values=[])
    panels = deduplicated.panels()
    dense_ratios = dense_columns(deduplicated.ratios.missing)
    as_of_scores = point_in_time_scores(
        *inputs.read_raw_feeds(spark, data_dir),
        panels.calendar,
        dense_ratios,
        INITIAL.n
    )
    final_scores = strategies.momentum_scores(
        rebalance_snapshots(panels, [INITIAL_SCHEDULE])
    )
    return hindsight_gains(
        as_of_scores,
        final_scores,
        get_holding_periods(panels, INITIAL_SCHEDULE),
        panels,
    )


def leader_covariances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the covariance matrix of the sector leaders' lookback returns at each rebalance."""
    snapshots = _load_snapshots(spark, data_dir, TUNED_SCHEDULE)
    leaders = selection.leaders(
        strategies.momentum_scores(snapshots), snapshots.keys, "sic2", depth=3
    )
    return covariance_matrix(leaders, snapshots.keys, snapshots.n_prices)


def greedy_depth_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily add one leader per sector while the basket's trailing Sharpe ratio improves."""
    return strategies.sector_momentum(
        _load_snapshots(spark, data_dir, INITIAL_SCHEDULE)
    )


def depth_sharpe_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the basket's trailing Sharpe ratio at every depth, to show the cost of early stopping."""
    snapshots = _load_snapshots(spark, data_dir, TUNED_SCHEDULE)
    scored = strategies.momentum_scores(snapshots)
    return selection.depth_curve(scored, snapshots.keys, "sic2", snapshots.n_prices)


def sector_momentum_backtest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest the main strategy's baseline, which uses sectors instead of learned clusters."""
    panels = inputs.load_panels_without_ratio_values(spark, data_dir)
    result = backtest(panels, strategies.sector_momentum, TUNED_SCHEDULE, output_dir)
    depths = result.holdings.groupBy("buy_date").agg(F.max("depth").alias("depth"))
    return drawdown(
        broadcast_join_by_month(result.returns, depths, "buy_date", "left")
    ).select(
        "date",
        "buy_date",
        "depth",
        "n_positions",
        "ret",
        "market_ret",
        "growth",
        "drawdown",
    )


def lookback_frequency_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search the sector strategy's lookback and rebalance frequency, ranking by Sharpe ratio."""
    panels = inputs.load_panels_without_ratio_values(spark, data_dir, TRAINING_CUTOFF)
    lookbacks, frequencies = (
        range(low, high + 1) for low, high in map(SEARCH_RANGES.get, "nf")
    )
    schedules = [Schedule(n, frequency=f) for n, f in product(lookbacks, frequencies)]
    rank_expr = (
        "row_number() OVER (ORDER BY sharpe DESC NULLS LAST, n_prices, frequency)"
    )
    return (
        backtest_schedules(panels, strategies.sector_momentum, schedules)
        .groupBy("n_prices", "frequency", "n_periods")
        .agg(count("ret").alias("n_months"), *metric_columns("mean", "std", "sharpe"))
        .withColumn("place", expr(rank_expr))
    )


def rebalance_phase_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the seven-month schedule at every start offset, to measure sensitivity to rebalance timing."""
    panels = inputs.load_panels_without_ratio_values(spark, data_dir)
    schedules = [
        Schedule(TUNED.n, frequency=TUNED.f, phase=phase) for phase in range(TUNED.f)
    ]
    returns = backtest_schedules(panels, strategies.sector_momentum, schedules)
    group_keys = ["phase", "first_buy_date", "n_periods"]
    growth = compound_growth().alias("growth")
    metrics = return_metrics(
        returns, market_returns(panels.prices), group_keys, [growth]
    )
    return metrics.drop("skew", "kurtosis")


def long_short_momentum_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest buying each sector's leaders and shorting its laggards to reduce market exposure."""
    panels = inputs.load_panels_without_ratio_values(spark, data_dir)
    holdings = compute_holdings(
        panels, strategies.long_short_momentum, INITIAL_SCHEDULE
    )
    returns_by_side = sleeve_returns(
        panels, materialize(holdings, "holdings"), INITIAL_SCHEDULE, "side"
    )
    returns = returns_by_side.groupBy("date", "buy_date").agg(
        expr("sum(IF(side > 0, n_positions, 0)) AS n_long"),
        expr("sum(IF(side > 0, ret, 0D)) AS long_ret"),
        expr("sum(IF(side < 0, -ret, 0D)) AS short_ret"),
        expr("sum(ret) AS ret"),
    )
    return align_benchmark(returns, market_returns(panels.prices))


def momentum_decile_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort securities into momentum deciles each month and compute each decile's returns."""
    return decile_returns(
        inputs.load_panels_without_ratio_values(spark, data_dir), TUNED.n
    )


def _load_snapshots(
    spark: SparkSession, data_dir: str, schedule: Schedule
) -> Snapshots:
    return rebalance_snapshots(
        inputs.load_panels_without_ratio_values(spark, data_dir), [schedule]
    )
