"""Cumulative growth, drawdown and rolling Sharpe ratio for return series.

A returns table has ``keys`` that identify each series, ``date`` and ``ret``, with one row per series
and date. Window partitions are therefore bounded by the number of dates, and all curves for a table
share one shuffle and one sort.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    isnotnull,
    lead,
    lit,
    max_by,
    product,
    stddev_samp,
    try_divide,
    when,
)

from panelfolio.functions.numeric import EPSILON, finite
from panelfolio.functions.statistics import MONTHS_PER_YEAR


def clean_series(series: DataFrame) -> DataFrame:
    """Deduplicate user-supplied returns by ``series_id`` and ``date``, setting non-finite values to null."""
    cleaned_df = series.withColumn("ret", finite("ret"))
    return cleaned_df.groupBy("series_id", "date").agg(F.max("ret").alias("ret"))


def _date_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("date")


def _cumulative_window(keys: Sequence[str]) -> WindowSpec:
    return _date_window(keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def cumulative_returns(
    returns: DataFrame, keys: Sequence[str] = (), ret: str = "ret"
) -> DataFrame:
    """Add ``growth``, the cumulative product of ``1 + ret``.

    A null return has null growth and is skipped when compounding later rows. The product is computed
    directly, since summing logarithms would fail on a total loss.
    """
    growth = product(col(ret) + 1).over(_cumulative_window(keys))
    return returns.withColumn("growth", when(isnotnull(ret), growth))


def drawdown(
    returns: DataFrame,
    keys: Sequence[str] = (),
    start: tuple[Column, Column] | None = None,
) -> DataFrame:
    """Add ``growth``, its running ``peak``, and ``drawdown`` as a fraction of that peak.

    The initial value of 1 does not count as a peak, so a first-month loss shows no drawdown. To extend
    existing curves, pass their last growth and peak as ``start``; both are null for a new series.
    """
    curves_df = cumulative_returns(returns, keys)
    peak = F.max("growth").over(_cumulative_window(keys))
    if start:
        curves_df = curves_df.withColumn(
            "growth", coalesce(start[0], lit(1.0)) * col("growth")
        )
        peak = greatest(peak, start[1])
    with_peak_df = curves_df.withColumn("peak", when(isnotnull("growth"), peak))
    return with_peak_df.withColumn("drawdown", expr("try_divide(growth - peak, peak)"))


def rolling_sharpe(
    returns: DataFrame, keys: Sequence[str] = (), window: int = MONTHS_PER_YEAR
) -> DataFrame:
    """Add ``rolling_mean``, ``rolling_std`` and ``rolling_sharpe`` over the last ``window`` rows.

    All three are null unless the window has ``window`` non-null returns. The ratio is scaled by ``sqrt(window)``.
    """
    window_spec = _date_window(keys).rowsBetween(1 - window, Window.currentRow)
    is_full_window = count("ret").over(window_spec) == window
    return returns.withColumns(
        {
            "rolling_mean": when(is_full_window, avg("ret").over(window_spec)),
            "rolling_std": when(is_full_window, stddev_samp("ret").over(window_spec)),
        }
    ).withColumn(
        "rolling_sharpe", try_divide("rolling_mean", "rolling_std") * window**0.5
    )


def performance_curves(returns: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add the columns of both :func:`drawdown` and :func:`rolling_sharpe`."""
    return rolling_sharpe(drawdown(returns, keys), keys)


def latest_value(name: str) -> Column:
    """Return an aggregate expression for a column's value on the last date with a non-null return."""
    return expr(f"max_by({name}, CASE WHEN ret IS NOT NULL THEN date END)")


def drawdown_episodes(returns: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per drawdown episode. Months with a null drawdown are skipped and do not end an episode."""
    in_drawdown = col("drawdown") < -EPSILON
    episodes_df = (
        drawdown(returns, keys)
        .filter("drawdown IS NOT NULL")
        .withColumns(
            {
                "spell": count_if(~in_drawdown).over(_cumulative_window(keys)),
                "next_date": lead("date").over(_date_window(keys)),
            }
        )
        .filter(in_drawdown)
        .withColumn(
            "lowest", F.min("drawdown").over(Window.partitionBy(*keys, "spell"))
        )
    )
    at_trough = col("drawdown") - col("lowest") <= EPSILON
    return (
        episodes_df.groupBy(*keys, "spell")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").alias("n_months"),
            F.min("drawdown").alias("max_drawdown"),
            F.min(when(at_trough, col("date"))).alias("trough_date"),
            max_by("next_date", "date").alias("recovery_date"),
        )
        .drop("spell")
    )
