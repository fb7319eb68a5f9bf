"""Jobs that run, tune and validate the cluster momentum strategy."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, collect_list, expr, sort_array

from panelfolio.functions.dates import segment
from panelfolio.functions.numeric import round_metric
from panelfolio.functions.statistics import annual_sharpe
from panelfolio.operators.cleaning import Panels
from panelfolio.operators.joins import broadcast_join_by_month
from panelfolio.operators.metrics import metrics_table
from panelfolio.operators.portfolio import align_benchmark, holding_returns
from panelfolio.plans import tuning
from panelfolio.plans.backtest import cluster_backtest
from panelfolio.plans.panels import rebuild_panels
from panelfolio.plans.reports import holdout_report, performance_report
from panelfolio.plans.research import ResearchRun
from panelfolio.queries import inputs
from panelfolio.sources.storage import write_table
from panelfolio.sources.tables import read_table
from panelfolio.study import FULL_CUTOFF, INITIAL, TRAINING_CUTOFF, TUNED, Parameters


def clustered_momentum_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    parameters: Parameters = INITIAL,
) -> DataFrame:
    """Backtest on the training period; return each eligible security's cluster, weight and contribution."""
    folder = inputs.resolve_output_dir(spark, output_dir)
    panels = _build_panels(spark, data_dir, folder, TRAINING_CUTOFF)
    backtest, clusters = cluster_backtest(panels, parameters, folder)
    write_table(metrics_table(backtest.returns, backtest.market), f"{folder}/metrics")

    position_keys = ["buy_date", "permno"]
    position_returns = holding_returns(
        backtest.holdings, panels.prices, panels.price_dates
    )
    contributions = (
        position_returns.unionByName(backtest.holdings, allowMissingColumns=True)
        .groupBy(position_keys)
        .agg(F.max("weight").alias("weight"), expr("sum(weight * ret) AS earned"))
    )
    depths = backtest.holdings.groupBy("buy_date").agg(F.max("depth").alias("depth"))
    periods = backtest.periods.join(depths, "buy_date", "left")
    return (
        broadcast_join_by_month(
            clusters.join(contributions, position_keys, "left"), periods, "buy_date"
        )
        .fillna(0.0, ["weight", "earned"])
        .select(
            "buy_date",
            "sell_date",
            "permno",
            "cluster",
            "momentum",
            "depth",
            "weight",
            "earned",
        )
    )


def tuned_strategy_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    parameters: Parameters = TUNED,
) -> DataFrame:
    """Backtest the tuned strategy on the training period and report its curves and positions."""
    folder = inputs.resolve_output_dir(spark, output_dir)
    backtest, _ = cluster_backtest(
        inputs.panels(spark, data_dir, TRAINING_CUTOFF), parameters, folder
    )
    curves = performance_report(backtest, folder).curves.filter("series = 'strategy'")
    return align_benchmark(
        _with_basket(curves, backtest.holdings), backtest.market
    ).select(
        "date",
        "buy_date",
        "held",
        "n_positions",
        "ret",
        "market_ret",
        "growth",
        "drawdown",
        "rolling_sharpe",
    )


def holdout_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    parameters: Parameters = TUNED,
) -> DataFrame:
    """Backtest the tuned strategy on the full history and compare the training and holdout periods."""
    folder = inputs.resolve_output_dir(spark, output_dir)
    panels = _build_panels(spark, data_dir, folder, FULL_CUTOFF)
    backtest, _ = cluster_backtest(panels, parameters, folder)
    holdout_report(backtest, TRAINING_CUTOFF, folder)

    monthly_returns = backtest.returns.withColumn(
        "segment", segment("date", TRAINING_CUTOFF)
    )
    segment_sharpes = monthly_returns.groupBy("segment").agg(
        round_metric(annual_sharpe("ret")).alias("segment_sharpe"),
        round_metric(annual_sharpe("market_ret")).alias("segment_market_sharpe"),
    )
    overall_sharpe = (
        monthly_returns.agg(round_metric(annual_sharpe("ret")))
        .scalar()
        .alias("overall_sharpe")
    )
    return (
        _with_basket(monthly_returns, backtest.holdings)
        .join(segment_sharpes, "segment")
        .select(
            "date",
            "buy_date",
            "segment",
            "held",
            "ret",
            "market_ret",
            *segment_sharpes.columns[1:],
            overall_sharpe,
        )
    )


def parameter_sweep(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest each parameter set in the ``trials`` table on the training period and flag the best."""
    results = tuning.parameter_sweep(
        inputs.panels(spark, data_dir, TRAINING_CUTOFF),
        read_table(spark, data_dir, "trials"),
        inputs.resolve_output_dir(spark, output_dir),
    )
    return results.select(
        "run_id", "is_valid", "n_periods", "n_months", "sharpe", "is_best"
    )


def adaptive_parameter_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a 500-trial parameter search, proposing each batch from the best previous trials."""
    panels = inputs.panels(spark, data_dir, TRAINING_CUTOFF)
    return tuning.adaptive_search(panels, inputs.resolve_output_dir(spark, output_dir))


def full_research_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the resumable pipeline from raw feeds to validation and return each backtest's metrics."""
    folder = inputs.resolve_output_dir(spark, output_dir)
    return ResearchRun.of_feeds(*inputs.read_raw_feeds(spark, data_dir), folder).run()


def _build_panels(
    spark: SparkSession, data_dir: str, folder: str, cutoff: date
) -> Panels:
    return rebuild_panels(
        *inputs.read_raw_feeds(spark, data_dir), f"{folder}/panels", cutoff
    )


def _with_basket(monthly_df: DataFrame, holdings: DataFrame) -> DataFrame:
    """Add a ``held`` column with the sorted array of securities held in each period.

    The array stays small because a basket contains only the top few securities per cluster.
    """
    baskets = holdings.groupBy("buy_date").agg(
        sort_array(collect_list("permno")).alias("held")
    )
    joined_df = monthly_df.join(baskets, "buy_date", "left")
    return joined_df.withColumn("held", coalesce("held", array()))
