"""Market, momentum and size factors, built from the panels as monthly rebalanced portfolios."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from panelfolio import strategies
from panelfolio.operators.calendar import Schedule
from panelfolio.operators.cleaning import Panels
from panelfolio.operators.joins import broadcast_join_by_month
from panelfolio.operators.portfolio import holding_returns
from panelfolio.operators.selection import momentum_deciles
from panelfolio.operators.snapshots import rebalance_snapshots
from panelfolio.plans.backtest import backtest
from panelfolio.plans.panels import co_bucket_panels
from panelfolio.session import run_concurrently
from panelfolio.sources.scratch import materialize, scratch_scope
from panelfolio.sources.storage import write_table


def decile_returns(panels: Panels, n_prices: int) -> DataFrame:
    """Compute monthly returns of equal-weight decile portfolios sorted on ``n_prices``-month momentum."""
    scored = strategies.momentum_scores(
        rebalance_snapshots(panels, [Schedule(n_prices)])
    )
    sell_date = panels.calendar.date_at("calendar_no + 1").alias("sell_date")
    holdings = momentum_deciles(
        scored.select("buy_date", sell_date, "permno", "momentum"), ["buy_date"]
    )
    return (
        holding_returns(holdings, panels.prices, panels.price_dates, keep_unpriced=True)
        .groupBy("date", "decile", "buy_date")
        .agg(
            expr("count(*) AS n_positions"),
            expr("avg(momentum) AS mean_momentum"),
            expr("avg(coalesce(ret, 0D)) AS ret"),
        )
    )


def store_factors(panels: Panels, n_prices: int, path: str) -> DataFrame:
    """Write factor returns per price date, null where unavailable. Panels must include prices and shares.

    ``market`` is the benchmark return, ``momentum`` is the top decile minus the bottom decile, and ``size``
    is the equal-weighted minus the cap-weighted return.
    """
    spark = panels.prices.sparkSession

    def compute_momentum_factor() -> DataFrame:
        spread = expr("max_by(ret, decile) - min_by(ret, decile) AS momentum")
        return materialize(
            decile_returns(panels, n_prices).groupBy("date").agg(spread), "momentum"
        )

    with scratch_scope(spark):
        panels = co_bucket_panels(panels)
        momentum_factor, equal_weighted, cap_weighted = run_concurrently(
            spark,
            compute_momentum_factor,
            partial(backtest, panels, strategies.entire_market),
            partial(backtest, panels, strategies.cap_weighted),
        )
        joined = broadcast_join_by_month(
            equal_weighted.returns,
            cap_weighted.returns.selectExpr("date", "ret AS by_value"),
        )
        factors = equal_weighted.market.selectExpr("date", "market_ret AS market")
        for factor in (
            momentum_factor,
            joined.selectExpr("date", "ret - by_value AS size"),
        ):
            factors = broadcast_join_by_month(factors, factor, how="left")
        return write_table(factors, path)
