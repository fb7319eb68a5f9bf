"""Backtest reports, written as tables that any charting tool can plot."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from panelfolio.operators.curves import performance_curves
from panelfolio.operators.metrics import metrics_table, segment_metrics, stack_series
from panelfolio.operators.portfolio import position_counts
from panelfolio.plans.backtest import Backtest
from panelfolio.sources.storage import write_table, write_tables


@dataclass(frozen=True)
class Report:
    """Persisted report tables. In ``curves`` and ``metrics``, the ``series`` column is strategy or market."""

    curves: DataFrame
    positions: DataFrame
    metrics: DataFrame


def performance_report(
    result: Backtest, output_dir: str, keys: Sequence[str] = ()
) -> Report:
    """Write the growth, drawdown and rolling Sharpe ratio curves, position counts per period, and metrics.

    ``keys`` are the columns that identify a portfolio if the backtest has several. Market statistics cover
    all market dates, including those before the first purchase.
    """
    stacked = stack_series(
        result.returns, result.market, [*keys, "buy_date", "n_positions"]
    )
    tables = {
        "curves": performance_curves(stacked, ["series", *keys]),
        "positions": position_counts(result.periods, result.holdings, keys),
        "metrics": metrics_table(result.returns, result.market, keys),
    }
    return Report(**write_tables(tables, output_dir))


def holdout_report(result: Backtest, cutoff: date, output_dir: str) -> DataFrame:
    """Write ``holdout_metrics``: strategy and market metrics for each ``segment`` (train, test and all)."""
    metrics = segment_metrics(result.returns, result.market, cutoff)
    return write_table(metrics, f"{output_dir}/holdout_metrics")
