"""Backtests that compute all of a strategy's rebalances in one set of Spark jobs.

A strategy depends only on its snapshot, never on cash or earlier holdings. Rebalances are therefore
independent, and ``buy_date`` is a key column rather than a loop variable.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, lit

from panelfolio.functions.numeric import finite
from panelfolio.operators import joins
from panelfolio.operators.calendar import Schedule, holding_periods, schedule_table
from panelfolio.operators.cleaning import Panels
from panelfolio.operators.joins import broadcast_join_by_month, join_lookup
from panelfolio.operators.portfolio import (
    align_benchmark,
    prefilter_held_prices,
    market_returns,
    portfolio_returns,
)
from panelfolio.operators.snapshots import rebalance_snapshots
from panelfolio.plans.panels import check_panel_keys, rebuild_panels
from panelfolio.session import run_concurrently
from panelfolio.sources.instalments import IncrementalStore
from panelfolio.sources.scratch import materialize, scratch_path, scratch_scope
from panelfolio.sources.storage import write_with_metrics, write_table
from panelfolio.sources.tables import require_columns
from panelfolio.strategies import ClusterMomentum, Strategy
from panelfolio.study import FULL_CUTOFF, Parameters

SCHEDULE_KEY = ["n_prices", "n_ratios", "frequency", "phase"]


@dataclass(frozen=True)
class Backtest:
    """The result tables of a backtest.

    ``periods`` has ``buy_date`` and ``sell_date``, and ``holdings`` adds ``permno``, ``weight`` and
    any strategy-specific columns. ``returns`` has one row per holding month, with ``n_positions``,
    ``n_priced``, ``ret`` and ``market_ret``. ``market`` is the benchmark on all price dates.
    """

    periods: DataFrame
    holdings: DataFrame
    returns: DataFrame
    market: DataFrame


def get_holding_periods(panels: Panels, schedule: Schedule) -> DataFrame:
    """Return a schedule's holding periods on the panels' calendar."""
    schedules = schedule_table(panels.prices.sparkSession, [schedule])
    return holding_periods(schedules, panels.calendar).select("buy_date", "sell_date")


def compute_holdings(
    panels: Panels, strategy: Strategy, schedule: Schedule
) -> DataFrame:
    """Compute the strategy's weights for every period, along with the period's buy and sell dates."""
    weights = strategy(rebalance_snapshots(panels, [schedule]))
    require_columns(weights, ["buy_date", "permno", "weight"], "the strategy's result")
    other_cols = [name for name in weights.columns if name != "buy_date"]
    holdings = broadcast_join_by_month(
        weights, get_holding_periods(panels, schedule), "buy_date"
    )
    return holdings.withColumn("weight", finite("weight")).select(
        "buy_date", "sell_date", *other_cols
    )


def backtest(
    panels: Panels,
    strategy: Strategy,
    schedule: Schedule = Schedule(),
    output_dir: str | None = None,
) -> Backtest:
    """Run a strategy and write the ``holdings``, ``returns`` and ``market`` tables.

    Without an ``output_dir``, they are written to scratch storage for the lifetime of the application.
    """
    spark = panels.prices.sparkSession
    output_dir = output_dir or scratch_path(spark, "backtest")

    def write_holdings() -> tuple[DataFrame, list]:
        with scratch_scope(spark):
            positions = compute_holdings(panels, strategy, schedule)
            return write_with_metrics(positions, f"{output_dir}/holdings", count("*"))

    write_market = partial(
        write_table, market_returns(panels.prices), f"{output_dir}/market"
    )
    (holdings, (n_holdings,)), market = run_concurrently(
        spark, write_holdings, write_market
    )
    periods = get_holding_periods(panels, schedule)
    prices = panels.prices
    # Below this threshold Spark broadcasts the holdings, so prices are not shuffled and need no prefilter.
    if n_holdings * schedule.frequency > joins.BROADCAST_ROWS:
        prices = prefilter_held_prices(prices, holdings, panels.price_dates)
    monthly_returns = portfolio_returns(periods, holdings, prices, panels.price_dates)
    returns = write_table(
        align_benchmark(monthly_returns, market), f"{output_dir}/returns"
    )
    return Backtest(periods, holdings, returns, market)


def backtest_from_raw(
    raw_prices: DataFrame,
    raw_ratios: DataFrame,
    strategy: Strategy,
    schedule: Schedule,
    output_dir: str,
    cutoff: date | None = FULL_CUTOFF,
) -> Backtest:
    """Clean, write and load both panels, then run :func:`backtest` concurrently with key validation."""
    panels = rebuild_panels(raw_prices, raw_ratios, f"{output_dir}/panels", cutoff)
    run_backtest = partial(backtest, panels, strategy, schedule, output_dir)
    return run_concurrently(
        raw_prices.sparkSession, partial(check_panel_keys, panels), run_backtest
    )[1]


def cluster_backtest(
    panels: Panels, parameters: Parameters, output_dir: str, n_ratios: int = 1
) -> tuple[Backtest, DataFrame]:
    """Backtest :class:`ClusterMomentum`, and also write and return the per-security ``clusters`` table."""
    strategy = ClusterMomentum(parameters.k, parameters.v)
    schedule = Schedule(parameters.n, n_ratios, parameters.f)
    with scratch_scope(panels.prices.sparkSession):
        scored = strategy.score(rebalance_snapshots(panels, [schedule]))
        scored = write_table(scored, f"{output_dir}/clusters")
    return (
        backtest(panels, partial(strategy.select, scored=scored), schedule, output_dir),
        scored,
    )


def sleeve_returns(
    panels: Panels, holdings: DataFrame, schedule: Schedule, sleeve_col: str
) -> DataFrame:
    """Compute monthly returns for each portfolio sleeve, as identified by ``sleeve_col``.

    Every return date also has a row with a null sleeve, so periods without holdings still appear.
    """
    periods = holdings.limit(0).unionByName(
        get_holding_periods(panels, schedule), allowMissingColumns=True
    )
    return portfolio_returns(
        periods, holdings, panels.prices, panels.price_dates, [sleeve_col]
    )


def backtest_schedules(
    panels: Panels, strategy: Strategy, schedules: Sequence[Schedule]
) -> DataFrame:
    """Compute one strategy's monthly returns under multiple schedules, keyed by ``SCHEDULE_KEY``.

    The strategy runs once per distinct snapshot, however many schedules share it. Rows include their
    schedule's ``n_periods`` and ``first_buy_date``. A schedule with no returns has one row with a null date.
    """
    schedules = list(dict.fromkeys(schedules))
    keys = ["n_prices", "n_ratios", "buy_date"]
    snapshots = rebalance_snapshots(panels, schedules, keys)
    weights = strategy(snapshots).select(
        *keys, "permno", finite("weight").alias("weight")
    )
    schedules_df = schedule_table(panels.prices.sparkSession, schedules)
    periods = holding_periods(schedules_df, panels.calendar)
    holdings = join_lookup(
        weights, periods, keys, snapshots.n_windows, spread_by="permno"
    )
    holdings = materialize(holdings, "holdings")
    monthly_returns = portfolio_returns(
        periods, holdings, panels.prices, panels.price_dates, SCHEDULE_KEY
    )
    schedule_stats = (
        periods.unionByName(schedules_df, allowMissingColumns=True)
        .groupBy(SCHEDULE_KEY)
        .agg(
            count("buy_date").alias("n_periods"),
            F.min("buy_date").alias("first_buy_date"),
        )
    )
    return schedule_stats.join(monthly_returns, SCHEDULE_KEY, "left")


class StoredBacktest:
    """A backtest that is extended incrementally as new months arrive, without recomputing finished periods.

    Each extension is committed atomically, so an interrupted one leaves nothing visible and can be rerun.
    """

    def __init__(
        self, spark: SparkSession, path: str, strategy: Strategy, schedule: Schedule
    ):
        self._store = IncrementalStore(spark, path)
        self._strategy = strategy
        self._schedule = schedule

    def extend(self, panels: Panels) -> None:
        """Append the periods available in ``panels`` after the last stored one."""
        schedule = self._remaining_schedule(panels)
        if self._store.n_finished and not schedule.buy_numbers(panels.calendar):
            return
        periods = get_holding_periods(panels, schedule)
        schedule_cols = {
            name: lit(value) for name, value in asdict(self._schedule).items()
        }
        with scratch_scope(periods.sparkSession):
            holdings = self._store.write(
                "holdings", compute_holdings(panels, self._strategy, schedule)
            )
        monthly_returns = portfolio_returns(
            periods, holdings, panels.prices, panels.price_dates
        )
        run_concurrently(
            periods.sparkSession,
            partial(self._store.write, "returns", monthly_returns),
            partial(self._store.write, "periods", periods.withColumns(schedule_cols)),
        )
        self._store.finish()

    def holdings(self) -> DataFrame:
        """Return all stored holdings. ``run_no`` is the 1-based number of the run that added them."""
        return self._store.read("holdings").withColumnRenamed("instalment", "run_no")

    def returns(self) -> DataFrame:
        """Return all stored monthly returns, with ``run_no``."""
        return self._store.read("returns").withColumnRenamed("instalment", "run_no")

    def _remaining_schedule(self, panels: Panels) -> Schedule:
        """Return the schedule with its phase shifted to start on the last stored sell date."""
        if not self._store.n_finished:
            return self._schedule
        last_period = self._store.read("periods").orderBy(desc("sell_date")).first()
        if last_period is None:
            return self._schedule
        stored_schedule = Schedule(*(last_period[name] for name in SCHEDULE_KEY))
        if stored_schedule != self._schedule:
            raise ValueError(
                f"The stored backtest follows {stored_schedule}, not {self._schedule}"
            )
        dates = panels.calendar.dates
        calendar_no = sum(day < last_period.sell_date for day in dates)
        if calendar_no < len(dates) and dates[calendar_no] != last_period.sell_date:
            raise ValueError(
                f"The calendar no longer has the last stored rebalance, {last_period.sell_date}"
            )
        return replace(
            stored_schedule,
            phase=max(
                calendar_no - max(stored_schedule.n_prices, stored_schedule.n_ratios), 0
            ),
        )
