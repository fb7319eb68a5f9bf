"""Equity research on monthly panels with PySpark: cleaning, backtests, tuning and reports."""

from panelfolio.operators.asof import asof_join, lookback_rows
from panelfolio.operators.calendar import Schedule
from panelfolio.operators.cleaning import Panels, clean_panels
from panelfolio.operators.snapshots import Snapshots
from panelfolio.plans.backtest import (
    Backtest,
    StoredBacktest,
    backtest,
    backtest_schedules,
)
from panelfolio.plans.panels import (
    adopt_panels,
    load_panels,
    republish_panels,
    store_panels,
    store_panels_from_files,
)
from panelfolio.plans.reports import holdout_report, performance_report
from panelfolio.plans.research import ResearchRun
from panelfolio.plans.tuning import adaptive_search, parameter_sweep
from panelfolio.session import cluster_session, local_session
from panelfolio.sql_strategies import register_scorer, sql_strategy
from panelfolio.strategies import (
    ClusterMomentum,
    entire_market,
    pandas_strategy,
    sector_momentum,
)
from panelfolio.study import Parameters

__all__ = [
    "Backtest",
    "ClusterMomentum",
    "Panels",
    "Parameters",
    "ResearchRun",
    "Schedule",
    "Snapshots",
    "StoredBacktest",
    "adaptive_search",
    "adopt_panels",
    "asof_join",
    "backtest",
    "backtest_schedules",
    "clean_panels",
    "cluster_session",
    "entire_market",
    "holdout_report",
    "load_panels",
    "local_session",
    "lookback_rows",
    "pandas_strategy",
    "parameter_sweep",
    "performance_report",
    "register_scorer",
    "republish_panels",
    "sector_momentum",
    "sql_strategy",
    "store_panels",
    "store_panels_from_files",
]
