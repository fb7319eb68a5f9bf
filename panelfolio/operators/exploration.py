"""Exploratory analysis of the panels: distributions, correlations and the predictive power of ratios."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    expr,
    get,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    lit,
    map_from_arrays,
    year,
)

from panelfolio.functions.dates import year_and_all_spans
from panelfolio.functions.numeric import quoted
from panelfolio.functions.vectors import pack_columns
from panelfolio.kernels.arrays import to_matrix
from panelfolio.kernels.least_squares import solve_least_squares, triangular_factor
from panelfolio.operators.calendar import Calendar, Schedule
from panelfolio.operators.cleaning import Panels
from panelfolio.operators.features import covariance_rows
from panelfolio.operators.joins import join_hot
from panelfolio.operators.ranking import with_preceding_count
from panelfolio.operators.reduction import reduce_batches
from panelfolio.operators.snapshots import rebalance_snapshots

# KLL sketch size. At this size, 99% of estimates are within 0.04% of their true rank.
SKETCH_SIZE = 8192


def return_quantiles(prices: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Estimate return percentiles per date using KLL sketches merged across tasks."""
    sketches = prices.groupBy("date").agg(
        kll_sketch_agg_double("ret", SKETCH_SIZE).alias("sketch")
    )
    return _extract_quantiles(sketches, ["date"], percentiles, "n_returns")


def ratio_quantiles(
    ratios: DataFrame, ratio_names: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Estimate each ratio's percentiles per year, and overall (``span`` all) by merging the yearly sketches."""
    sketch_exprs = ", ".join(
        f"kll_sketch_agg_double({quoted(name)}, {SKETCH_SIZE})" for name in ratio_names
    )
    sketches_by_ratio = map_from_arrays(
        lit(list(ratio_names)), expr(f"array({sketch_exprs})")
    )
    span_sketches = (
        ratios.groupBy(year("date").alias("year"))
        .agg(sketches_by_ratio.alias("sketches"))
        .withColumn("span", explode(year_and_all_spans("year")))
        .selectExpr("span", "explode(sketches) AS (ratio, sketch)")
        .groupBy("ratio", "span")
        .agg(kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    )
    return _extract_quantiles(span_sketches, ["ratio", "span"], percentiles, "n_values")


def returns_matrix(prices: DataFrame, calendar: Calendar) -> DataFrame:
    """Pivot returns to one row per security, with coverage statistics and one column per ISO date.

    Securities are the rows because their number grows with the data, while the number of dates is bounded.
    """
    coverage_aggs = {
        "first_date": "min(date)",
        "last_date": "max(date)",
        "n_rows": "count(*)",
        "n_returns": "count(ret)",
    }
    window_exprs = [
        f"{agg} OVER (PARTITION BY permno) AS {name}"
        for name, agg in coverage_aggs.items()
    ]
    return (
        prices.selectExpr("permno", "string(date) AS day", "ret", *window_exprs)
        .groupBy("permno", *coverage_aggs)
        .pivot("day", [day.isoformat() for day in calendar.dates])
        .agg(F.max("ret"))
    )


def yearly_correlations(ratios: DataFrame, ratio_names: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each pair of ratios per year; null if either ratio is constant."""
    ratio_names = sorted(ratio_names)
    labels = lit(ratio_names).cast("array<string>")
    vectors = ratios.select(
        year("date").alias("year"), pack_columns(ratio_names).alias("features")
    )
    year_window = """PARTITION BY year ORDER BY position
                    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"""
    return (
        covariance_rows(vectors, ["year"], len(ratio_names))
        .withColumn("std", expr("IF(varies, sqrt(covariances[position]), 0D)"))
        .withColumn("stds", expr(f"collect_list(std) OVER ({year_window})"))
        .selectExpr("*", "posexplode(covariances) AS (other, covariance)")
        .filter("position < other")
        .select(
            "year",
            get(labels, "position").alias("ratio_a"),
            get(labels, "other").alias("ratio_b"),
            "n_rows",
            expr("try_divide(covariance, std * stds[other]) AS correlation"),
        )
    )


def forecast_examples(panels: Panels) -> DataFrame:
    """Pair each eligible security's ``ratios`` known at a monthly rebalance with its ``actual`` return.

    ``actual`` is the return on the period's ``sell_date``. Securities without that return are dropped.
    """
    known_ratios = rebalance_snapshots(panels, [Schedule()]).securities.select(
        "buy_date",
        panels.calendar.date_at("calendar_no + 1").alias("sell_date"),
        "permno",
        pack_columns(panels.ratio_names).alias("ratios"),
    )
    actual_returns = panels.prices.selectExpr(
        "permno", "date AS sell_date", "ret AS actual"
    )
    return known_ratios.join(
        actual_returns.filter("actual IS NOT NULL"), ["permno", "sell_date"]
    )


def rank_correlations(examples: DataFrame, ratio_names: Sequence[str]) -> DataFrame:
    """Compute the Spearman correlation between each ratio and the forward return, per rebalance.

    Only distinct values are ranked, so a value shared by many securities does not cause data skew.
    """
    return_counts = examples.groupBy("buy_date", "actual").agg(count("*").alias("n"))
    return_ranks = _with_centred_ranks(return_counts, ["buy_date"], "actual").select(
        "buy_date", "actual", "rank"
    )
    value_stats = (
        join_hot(examples, return_ranks, ["buy_date", "actual"], spread_by="permno")
        .selectExpr("buy_date", "rank", "posexplode(ratios) AS (position, value)")
        .groupBy("buy_date", "position", "value")
        .agg(
            expr("count(*) AS n"),
            expr("sum(rank) AS return_ranks"),
            expr("sum(rank * rank) AS return_squares"),
        )
    )
    spearman = "try_divide(sum(rank * return_ranks), sqrt(sum(n * rank * rank) * sum(return_squares)))"
    return (
        _with_centred_ranks(value_stats, ["buy_date", "position"], "value")
        .groupBy("buy_date", "position")
        .agg(
            get(lit(list(ratio_names)).cast("array<string>"), "position").alias(
                "ratio"
            ),
            expr("sum(n) AS n_securities"),
            expr(f"{spearman} AS rank_correlation"),
        )
        .drop("position")
    )


class LinearModel(NamedTuple):
    """A linear model that predicts ``actual`` from the ``ratios`` array column."""

    intercept: float
    coefficients: list[float]

    def prediction(self) -> Column:
        """Return a column expression for each row's predicted value."""
        terms = [
            f"{weight!r}D * ratios[{i}]" for i, weight in enumerate(self.coefficients)
        ]
        return expr(" + ".join([f"{self.intercept!r}D", *terms]))


def fit_linear_model(examples: DataFrame) -> LinearModel | None:
    """Fit least squares by tree-reducing small per-batch QR factors; return ``None`` for empty input.

    If ratios are collinear, the minimum-norm coefficients are used.
    """
    qr_factors = reduce_batches(
        examples.selectExpr("concat(array(1D), ratios, array(actual)) AS terms"),
        lambda batch: [(0, triangular_factor(to_matrix(batch["terms"])))],
        lambda _, partials: triangular_factor(np.vstack(partials)),
    )
    if not qr_factors:
        return None
    intercept, weights = solve_least_squares(qr_factors[0])
    return LinearModel(intercept, weights.tolist())


def _extract_quantiles(
    sketches: DataFrame, keys: Sequence[str], percentiles: Sequence[int], count_col: str
) -> DataFrame:
    """Explode each non-empty ``sketch`` into one row per percentile, with ``pct``, the count and ``estimate``."""
    fractions = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    estimates = f"kll_sketch_get_quantile_double(sketch, array({fractions}))"
    estimates_by_pct = (
        f"map_from_arrays(array({', '.join(map(str, percentiles))}), {estimates})"
    )
    return (
        sketches.withColumn(count_col, kll_sketch_get_n_double("sketch"))
        .selectExpr(
            "*",
            f"explode(IF({count_col} > 0, {estimates_by_pct}, NULL)) AS (pct, estimate)",
        )
        .select(*keys, "pct", count_col, "estimate")
    )


def _with_centred_ranks(
    counts: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add each distinct value's average ``rank``, centred on zero within its group."""
    ranked = with_preceding_count(counts, keys, [value_col], "n")
    return ranked.withColumn("rank", expr("ahead + (n - group_size) / 2"))
