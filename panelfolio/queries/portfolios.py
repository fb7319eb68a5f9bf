"""Jobs that analyse portfolios defined by user-supplied weights."""

from pyspark.sql import DataFrame, SparkSession

from panelfolio.operators import allocations, exposures, screening
from panelfolio.operators.allocations import PORTFOLIO, Book
from panelfolio.operators.calendar import Calendar
from panelfolio.operators.cleaning import (
    first_sector,
    latest_prices,
    materialize_prices,
)
from panelfolio.operators.joins import broadcast_join_by_month
from panelfolio.operators.portfolio import market_returns
from panelfolio.plans.backtest import Backtest
from panelfolio.plans.factors import store_factors
from panelfolio.plans.reports import performance_report
from panelfolio.queries import inputs
from panelfolio.session import run_concurrently
from panelfolio.sources.storage import write_table, write_tables
from panelfolio.sources.tables import read_table
from panelfolio.study import FULL_CUTOFF, TRADING_COST, TRAINING_CUTOFF, TUNED

CURVES = ["growth", "drawdown", "rolling_sharpe"]


def allocation_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert user-supplied weights into holding periods with position counts and exposure."""
    return allocations.period_exposures(read_table(spark, data_dir, "allocations"))


def allocation_backtest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute and write the monthly returns of each portfolio."""
    book, prices, calendar = _load_book_and_prices(
        spark, data_dir, inputs.prices(spark, data_dir)
    )
    returns = book.returns(prices, calendar).selectExpr(
        *PORTFOLIO,
        "date",
        "buy_date",
        "n_positions",
        "n_positions - n_priced AS n_unpriced",
        "ret",
    )
    return write_table(
        returns, f"{inputs.resolve_output_dir(spark, output_dir)}/returns"
    )


def portfolio_performance_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each portfolio's curves, positions and metrics; return its curves joined to the market's."""
    folder = inputs.resolve_output_dir(spark, output_dir)
    book, prices, calendar = _load_book_and_prices(
        spark, data_dir, inputs.prices(spark, data_dir)
    )
    tables = {
        "returns": book.returns(prices, calendar),
        "market": market_returns(prices),
    }
    backtest = Backtest(book.periods, book.holdings, **write_tables(tables, folder))
    curves = performance_report(backtest, folder, PORTFOLIO).curves
    strategy = curves.filter("series = 'strategy'").select(
        *PORTFOLIO, "date", "ret", "n_positions", *CURVES
    )
    market = curves.filter("series = 'market'").selectExpr(
        "date", *[f"{name} AS market_{name}" for name in CURVES]
    )
    return broadcast_join_by_month(strategy, market).select(
        *strategy.columns, *market.columns[1:]
    )


def portfolio_holdout_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank portfolios by training and holdout Sharpe ratio to check whether performance persists."""
    book, prices, calendar = _load_book_and_prices(
        spark, data_dir, inputs.prices(spark, data_dir)
    )
    return screening.holdout_ranks(
        book.returns(prices, calendar), PORTFOLIO, TRAINING_CUTOFF
    )


def portfolio_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's turnover per rebalance, which a zero-cost backtest does not reflect."""
    return allocations.turnover(Book.of(read_table(spark, data_dir, "allocations")))


def trading_cost_backtest(
    spark: SparkSession, data_dir: str, cost: float = TRADING_COST
) -> DataFrame:
    """Backtest each portfolio with weight drift between rebalances and transaction costs."""
    book, prices, calendar = _load_book_and_prices(
        spark, data_dir, inputs.prices(spark, data_dir)
    )
    return allocations.drift_and_costs(book, prices, calendar, cost)


def sector_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each portfolio's yearly return into sector contributions."""
    raw_prices = inputs.select_returns_and_sectors(
        read_table(spark, data_dir, "raw_prices")
    )
    book, prices, calendar = _load_book_and_prices(
        spark, data_dir, latest_prices(raw_prices)
    )
    return allocations.sector_attribution(
        book, prices, calendar.up_to(FULL_CUTOFF), first_sector(prices)
    )


def basket_sharpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each basket's equal-weight mean, volatility and Sharpe ratio before its buy date."""
    weights = read_table(spark, data_dir, "allocations")
    return allocations.historical_sharpe(
        weights, inputs.load_panels_without_ratio_values(spark, data_dir), TUNED.n
    )


def approx_distinct_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct securities each portfolio has held, per year and overall."""
    return allocations.distinct_holdings(read_table(spark, data_dir, "allocations"))


def approx_crowded_securities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each year's most crowded securities: those with at least 0.5% of all positions."""
    return allocations.crowded_securities(read_table(spark, data_dir, "allocations"))


def portfolio_factor_alpha(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write market, momentum and size factors; return each portfolio's factor loadings and alpha."""
    book, panels = run_concurrently(
        spark,
        lambda: Book.of(read_table(spark, data_dir, "allocations")),
        lambda: inputs.winners(
            spark, data_dir, ["prc", "shrout"], ratio_values=[]
        ).panels(),
    )
    factors = store_factors(
        panels, TUNED.n, f"{inputs.resolve_output_dir(spark, output_dir)}/factors"
    )
    return exposures.factor_loadings(
        book.returns(panels.prices, panels.price_dates), factors, PORTFOLIO
    )


def portfolio_ratio_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's fundamental exposures per rebalance, using the latest prior ratios."""
    book, ratios = run_concurrently(
        spark,
        lambda: Book.of(read_table(spark, data_dir, "allocations")),
        lambda: inputs.ratios(spark, data_dir),
    )
    return exposures.ratio_exposures(book, ratios)


def concentrated_position_returns(
    spark: SparkSession, data_dir: str, max_positions: int = 10
) -> DataFrame:
    """Compute position-level returns for holding periods with at most ``max_positions`` positions."""
    book, prices, calendar = _load_book_and_prices(
        spark, data_dir, inputs.prices(spark, data_dir)
    )
    return allocations.position_outcomes(
        book.concentrated(max_positions), prices, calendar
    )


def rebalance_feed_age(
    spark: SparkSession, data_dir: str, n_days: int = 5
) -> DataFrame:
    """Measure price feed staleness at each rebalance from the last ``n_days`` load dates before it."""
    tables = (
        read_table(spark, data_dir, name) for name in ("allocations", "raw_prices")
    )
    return allocations.feed_staleness(*tables, n_days)


def _load_book_and_prices(
    spark: SparkSession, data_dir: str, prices: DataFrame
) -> tuple[Book, DataFrame, Calendar]:
    book, (materialized_prices, calendar) = run_concurrently(
        spark,
        lambda: Book.of(read_table(spark, data_dir, "allocations")),
        lambda: materialize_prices(prices),
    )
    return book, materialized_prices, calendar
