"""Market-wide jobs: the benchmark, point-in-time snapshots and whole-market backtests."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size

from panelfolio import strategies
from panelfolio.functions.vectors import pack_columns
from panelfolio.operators import attrition, audits, exploration, portfolio
from panelfolio.operators.calendar import Schedule, holding_periods
from panelfolio.operators.cleaning import (
    deduplicate_feeds,
    latest_prices,
    price_panel,
    materialize_prices,
)
from panelfolio.operators.curves import cumulative_returns
from panelfolio.operators.joins import broadcast_join_by_month
from panelfolio.operators.metrics import metrics_table
from panelfolio.operators.snapshots import (
    combine_panel_rows,
    requested_snapshots,
    with_rejection_reason,
)
from panelfolio.plans.backtest import (
    Backtest,
    StoredBacktest,
    backtest,
    backtest_from_raw,
    compute_holdings,
)
from panelfolio.plans.reports import performance_report
from panelfolio.queries import inputs
from panelfolio.session import run_concurrently
from panelfolio.sources.storage import write_table
from panelfolio.sources.tables import read_table
from panelfolio.sql_strategies import scored_profit_tilt
from panelfolio.study import FULL_CUTOFF, TRAINING_CUTOFF, TUNED

TUNED_SCHEDULE = Schedule(n_prices=TUNED.n, frequency=TUNED.f)


def market_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The equal-weight market benchmark and its growth."""
    market = portfolio.market_returns(inputs.prices(spark, data_dir))
    return cumulative_returns(market, ret="market_ret")


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's cross-sectional return quantiles, including the tails."""
    return exploration.return_quantiles(
        inputs.prices(spark, data_dir), [1, 5, 25, 50, 75, 95, 99]
    )


def returns_matrix_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the returns as a security-by-month matrix, and return it with the months packed into an array."""
    prices, price_dates = materialize_prices(inputs.prices(spark, data_dir))
    path = f"{inputs.resolve_output_dir(spark, output_dir)}/returns_matrix"
    matrix = write_table(exploration.returns_matrix(prices, price_dates), path)
    month_columns = [day.isoformat() for day in price_dates.dates]
    return matrix.withColumn("monthly_returns", pack_columns(month_columns)).drop(
        *month_columns
    )


def trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each panel's rows per month, to show which months the trading calendar excludes."""
    return audits.calendar_coverage(
        inputs.load_panels_without_ratio_values(spark, data_dir)
    )


def rebalance_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each trial's holding periods and lookback windows on the trading calendar."""
    panels = inputs.load_panels_without_ratio_values(spark, data_dir)
    schedules = (
        read_table(spark, data_dir, "trials")
        .filter("n >= 1 AND f >= 1")
        .selectExpr(
            "run_id", "n AS n_prices", "1 AS n_ratios", "f AS frequency", "0 AS phase"
        )
    )
    return holding_periods(schedules, panels.calendar).select(
        "run_id",
        "buy_date",
        "calendar_no",
        "sell_date",
        panels.calendar.date_at("calendar_no - n_prices").alias("lookback_start"),
        panels.calendar.date_at("calendar_no - 1").alias("lookback_end"),
        size(panels.price_dates.between("buy_date", "sell_date"))
        .cast("long")
        .alias("n_months"),
    )


def point_in_time_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the returns and ratios known before each as-of date, and write out the rejected requests."""
    requests = read_table(spark, data_dir, "snapshot_requests")
    rejected_requests = with_rejection_reason(requests).filter("refusal IS NOT NULL")
    write_table(
        rejected_requests,
        f"{inputs.resolve_output_dir(spark, output_dir)}/refused_requests",
    )
    panels = inputs.panels(spark, data_dir)
    snapshots = requested_snapshots(panels, requests)
    return combine_panel_rows(
        snapshots.prices, snapshots.ratios, panels.ratio_names, snapshots.keys
    )


def universe_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report completeness-rule exclusions and universe turnover at each rebalance."""
    return attrition.universe_attrition(
        inputs.load_panels_without_ratio_values(spark, data_dir), TUNED.n
    )


def whole_market_holdings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule = TUNED_SCHEDULE,
) -> DataFrame:
    """Compute and write equal-weight holdings of all eligible securities at each rebalance."""
    panels = inputs.load_panels_without_ratio_values(spark, data_dir)
    holdings = compute_holdings(panels, strategies.entire_market, schedule)
    return write_table(
        holdings, f"{inputs.resolve_output_dir(spark, output_dir)}/holdings"
    )


def whole_market_backtest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest holding all eligible securities, as a sanity check that should roughly match the market."""
    result = backtest_from_raw(
        *inputs.read_raw_feeds(spark, data_dir),
        strategies.entire_market,
        Schedule(),
        inputs.resolve_output_dir(spark, output_dir),
        TRAINING_CUTOFF,
    )
    return result.returns.select("date", "buy_date", "n_positions", "ret", "market_ret")


def whole_market_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute and write performance metrics for the whole-market backtest and its benchmark."""
    output_path = inputs.resolve_output_dir(spark, output_dir)
    panels = inputs.load_panels_without_ratio_values(spark, data_dir, TRAINING_CUTOFF)
    result = backtest(panels, strategies.entire_market, output_dir=output_path)
    return write_table(
        metrics_table(result.returns, result.market), f"{output_path}/metrics"
    )


def whole_market_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report growth, drawdown and rolling Sharpe ratio for the whole-market backtest and its benchmark."""
    output_path = inputs.resolve_output_dir(spark, output_dir)
    panels = inputs.load_panels_without_ratio_values(spark, data_dir, TRAINING_CUTOFF)
    report = performance_report(
        backtest(panels, strategies.entire_market, output_dir=output_path), output_path
    )
    return report.curves.select(
        "series", "date", "n_positions", "ret", "growth", "drawdown", "rolling_sharpe"
    )


def legacy_decimal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare whole-market metrics with and without legacy decimal parsing, to quantify its error."""
    raw_prices, raw_ratios = inputs.read_raw_feeds(spark, data_dir)
    raw_prices = inputs.select_returns_and_sectors(raw_prices)
    legacy_records = latest_prices(raw_prices, legacy_decimal=True)
    panels, (legacy_prices, _) = run_concurrently(
        spark,
        lambda: deduplicate_feeds(raw_prices, raw_ratios, ratio_values=[]).panels(
            TRAINING_CUTOFF
        ),
        lambda: materialize_prices(price_panel(legacy_records, TRAINING_CUTOFF)),
    )

    def compute_metrics(parse_mode: str, prices: DataFrame) -> DataFrame:
        result = backtest(replace(panels, prices=prices), strategies.entire_market)
        return metrics_table(result.returns, result.market).select(
            lit(parse_mode).alias("reading"), "*"
        )

    exact_metrics, legacy_metrics = run_concurrently(
        spark,
        lambda: compute_metrics("exact", panels.prices),
        lambda: compute_metrics("legacy", legacy_prices),
    )
    return exact_metrics.union(legacy_metrics)


def market_gap_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the monthly return difference between the whole-market backtest and its benchmark."""
    result = backtest(
        inputs.load_panels_without_ratio_values(spark, data_dir, TRAINING_CUTOFF),
        strategies.entire_market,
    )
    return portfolio.market_gap(result.returns, result.market)


def cap_weighted_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a market-cap-weighted portfolio and compare its returns with equal weighting."""
    panels = inputs.winners(
        spark, data_dir, ["prc", "shrout"], ratio_values=[]
    ).panels()
    cap_weighted, equal_weighted = run_concurrently(
        spark,
        lambda: backtest(panels, strategies.cap_weighted),
        lambda: backtest(panels, strategies.entire_market),
    )
    joined = broadcast_join_by_month(
        _with_max_weight(cap_weighted),
        equal_weighted.returns.selectExpr("date", "ret AS equal_ret"),
    )
    return joined.select(
        "date", "buy_date", "n_positions", "max_weight", "ret", "equal_ret"
    )


def custom_strategy_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strategy: strategies.Strategy = strategies.profit_tilt,
) -> DataFrame:
    """Backtest a custom strategy, rebalancing quarterly on six months of returns and three of ratios."""
    schedule = Schedule(n_prices=6, n_ratios=3, frequency=3)
    output_path = inputs.resolve_output_dir(spark, output_dir)
    result = backtest_from_raw(
        *inputs.read_raw_feeds(spark, data_dir), strategy, schedule, output_path
    )
    columns = ["date", "buy_date", "n_positions", "max_weight", "ret", "market_ret"]
    return _with_max_weight(result).select(columns)


def table_function_backtest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the custom strategy backtest, scoring each security's lookbacks with a Python UDTF from SQL."""
    return custom_strategy_backtest(spark, data_dir, output_dir, scored_profit_tilt)


def extend_backtest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store a backtest of the training period, then extend it incrementally with the later months."""
    output_path = inputs.resolve_output_dir(spark, output_dir)
    deduplicated = inputs.winners(spark, data_dir, ratio_values=[])
    stored_backtest = StoredBacktest(
        spark, output_path, strategies.entire_market, TUNED_SCHEDULE
    )
    for cutoff in (TRAINING_CUTOFF, FULL_CUTOFF):
        stored_backtest.extend(deduplicated.panels(cutoff))
    columns = [
        "date",
        "buy_date",
        "sell_date",
        "n_positions",
        "ret",
        "growth",
        "run_no",
    ]
    return cumulative_returns(stored_backtest.returns()).select(columns)


def _with_max_weight(result: Backtest) -> DataFrame:
    max_weights = result.holdings.groupBy("buy_date").agg(
        F.max("weight").alias("max_weight")
    )
    return broadcast_join_by_month(result.returns, max_weights, "buy_date", "left")
