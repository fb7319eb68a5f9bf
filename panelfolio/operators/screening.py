"""Screen many return series with out-of-sample validation, Pareto frontiers and bootstrap intervals."""

from collections.abc import Sequence
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    sort_array,
    when,
    year,
)

from panelfolio.functions.numeric import round_metric
from panelfolio.functions.statistics import (
    MONTHS_PER_YEAR,
    annual_sharpe,
    correlation,
    compound_growth,
)
from panelfolio.kernels.arrays import scatter_rows, stack_by_length
from panelfolio.kernels.returns import bootstrap_sharpe_ratios, row_quantiles
from panelfolio.operators.joins import broadcast_join_by_month
from panelfolio.operators.portfolio import align_benchmark
from panelfolio.operators.ranking import with_preceding_count, top_rows
from panelfolio.sources.scratch import materialize

SEGMENTS = ("train", "test")


def holdout_ranks(returns: DataFrame, keys: Sequence[str], cutoff: date) -> DataFrame:
    """Compute each series' month count, Sharpe ratio and rank up to the cutoff (train) and after it (test).

    Only series with a Sharpe ratio in both segments are ranked, and ties share a rank.
    """
    in_training = col("date") <= cutoff
    ret = col("ret")
    segmented = returns.withColumns(
        {"train": when(in_training, ret), "test": when(~in_training, ret)}
    )
    metrics = segmented.groupBy(*keys).agg(
        *[count(segment).alias(f"{segment}_months") for segment in SEGMENTS],
        *[
            round_metric(annual_sharpe(segment)).alias(f"{segment}_sharpe")
            for segment in SEGMENTS
        ],
    )
    metrics = materialize(metrics, "sharpe_ratios")
    sharpe_counts = (
        metrics.dropna()
        .selectExpr(
            "stack(2, 'train', train_sharpe, 'test', test_sharpe) AS (side, sharpe)"
        )
        .groupBy("side", "sharpe")
        .count()
    )
    ranks = with_preceding_count(sharpe_counts, ["side"], [desc("sharpe")], "count")
    ranked = metrics
    for segment in SEGMENTS:
        segment_ranks = ranks.filter(col("side") == segment).selectExpr(
            f"sharpe AS {segment}_sharpe", f"ahead + 1 AS {segment}_rank"
        )
        ranked = ranked.join(segment_ranks, f"{segment}_sharpe", "left")
    has_both = "train_sharpe IS NOT NULL AND test_sharpe IS NOT NULL"
    return ranked.selectExpr(
        *metrics.columns,
        *[
            f"IF({has_both}, {segment}_rank, NULL) AS {segment}_rank"
            for segment in SEGMENTS
        ],
    )


def walk_forward(
    series: DataFrame, picks: int = 10, train_years: int = 3, min_months: int = 24
) -> DataFrame:
    """For each year, select the top series by trailing Sharpe ratio and report their growth in that year."""
    windowed_returns = series.selectExpr(
        "series_id",
        "ret",
        f"posexplode(sequence(year(date), year(date) + {train_years})) AS (age, year)",
    ).selectExpr(
        "series_id",
        "year",
        "IF(age > 0, ret, NULL) AS past",
        "IF(age = 0, ret, NULL) AS ret",
    )
    metrics = windowed_returns.groupBy("series_id", "year").agg(
        count("past").alias("train_months"),
        round_metric(annual_sharpe("past")).alias("train_sharpe"),
        count("ret").alias("test_months"),
        compound_growth().alias("test_growth"),
    )
    years = series.select(year("date").alias("year")).distinct()
    candidates = metrics.filter(
        f"train_months >= {min_months} AND train_sharpe IS NOT NULL"
    )
    selected = top_rows(
        candidates, ["year"], [desc("train_sharpe"), "series_id"], picks
    )
    return broadcast_join_by_month(selected, years, "year", "semi").select(
        "year",
        "place",
        "series_id",
        "train_months",
        "train_sharpe",
        "test_months",
        "test_growth",
    )


def sharpe_correlation_frontier(
    returns: DataFrame, market: DataFrame, keys: Sequence[str], min_months: int = 12
) -> DataFrame:
    """Flag the series on the Pareto frontier of high Sharpe ratio and low market correlation.

    A rounded correlation has at most 2001 distinct values. To avoid a self-join, each series is compared with
    a lookup table of that size, which holds the best Sharpe ratio at each correlation and below it.
    """
    metrics = (
        align_benchmark(returns, market)
        .filter("ret IS NOT NULL AND market_ret IS NOT NULL")
        .groupBy(*keys)
        .agg(
            count("*").alias("n_months"),
            round_metric(annual_sharpe()).alias("sharpe"),
            round_metric(correlation("ret", "market_ret")).alias("correlation"),
        )
        .filter(f"n_months >= {min_months} AND correlation IS NOT NULL")
    )
    metrics = materialize(metrics, "figures")
    best_by_correlation = (
        metrics.groupBy("correlation")
        .agg(F.max("sharpe").alias("best"))
        .selectExpr(
            "*",
            """max(best) OVER (ORDER BY correlation ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS best_below""",
        )
    )
    return metrics.join(broadcast(best_by_correlation), "correlation").selectExpr(
        *metrics.columns,
        "sharpe = best AND coalesce(sharpe > best_below, true) AS on_frontier",
    )


def sharpe_intervals(
    returns: DataFrame,
    keys: Sequence[str],
    confidence: float = 0.9,
    draws: int = 2000,
    min_months: int = 12,
    seed: int = 0,
) -> DataFrame:
    """Compute each non-constant series' annualized Sharpe ratio and its bootstrap percentile interval."""
    quantile_levels = [(1 - confidence) / 2, (1 + confidence) / 2]
    annualization_factor = MONTHS_PER_YEAR**0.5

    @arrow_udf("array<double>")
    def bootstrap_interval(histories: pa.Array) -> pa.Array:
        results = []
        for row_indices, matrix in stack_by_length(
            histories, histories.flatten().to_numpy()
        ):
            for chunk in np.array_split(
                np.arange(len(row_indices)), 1 + len(row_indices) // 1000
            ):
                ratios = bootstrap_sharpe_ratios(matrix[chunk], draws, seed)
                results.append(
                    (
                        row_indices[chunk],
                        row_quantiles(ratios, quantile_levels) * annualization_factor,
                    )
                )
        return scatter_rows(results)

    return (
        returns.filter("ret IS NOT NULL")
        .groupBy(*keys)
        .agg(
            count("*").alias("n_months"),
            annual_sharpe().alias("sharpe"),
            sort_array(collect_list("ret")).alias("history"),
        )
        .filter(f"n_months >= {min_months} AND sharpe IS NOT NULL")
        .sortWithinPartitions("n_months")
        .withColumn("bounds", bootstrap_interval("history"))
        .selectExpr(
            *keys,
            "n_months",
            "sharpe",
            "bounds[0] AS sharpe_low",
            "bounds[1] AS sharpe_high",
        )
    )
