"""Analytics for user-supplied portfolio weights: ``portfolio_id, buy_date, permno, weight``.

A row with a null ``permno`` only marks a rebalance, such as a move to cash. The table may be heavily
skewed toward one portfolio or security, so positions are only grouped or joined using partial
aggregates and skew-aware joins, or are first counted and salted into buckets (lanes) of bounded size.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    product,
    to_date,
    year,
)

from panelfolio.functions.dates import year_and_all_spans
from panelfolio.functions.numeric import finite
from panelfolio.operators.asof import lookback_rows
from panelfolio.operators.baskets import basket_sharpe
from panelfolio.operators.calendar import Calendar
from panelfolio.operators.cleaning import Panels
from panelfolio.operators.joins import broadcast_join_by_month, join_hot, join_lookup
from panelfolio.operators.portfolio import (
    prefilter_held_prices,
    holding_growth,
    holding_returns,
    portfolio_returns,
)
from panelfolio.operators.snapshots import price_histories
from panelfolio.sources.scratch import materialize, materialize_with_metrics

PORTFOLIO = ["portfolio_id"]
REBALANCE = ["portfolio_id", "buy_date"]
# Zero tolerance: below this, a portfolio is treated as worthless and a traded amount as rounding error.
DUST = 1e-9
# Row count up to which a rebalance or portfolio is kept in a single partition.
LANE_ROWS = 20_000


def positions(allocations: DataFrame) -> DataFrame:
    """Deduplicate positions, setting null or non-finite weights to 0, with no other checks or rescaling."""
    return _deduplicate_allocations(allocations.filter("permno IS NOT NULL"))


@dataclass(frozen=True)
class Book:
    """The holding ``periods`` of all portfolios, and their ``holdings`` with buy and sell dates."""

    periods: DataFrame
    holdings: DataFrame

    @classmethod
    def of(cls, allocations: DataFrame) -> "Book":
        """Build the periods and holdings, and materialize them because every analysis reuses them."""
        is_large = col("count") > LANE_ROWS
        counts = (
            allocations.groupBy(REBALANCE)
            .count()
            .withColumn("sell_date", _next_rebalance_date())
        )
        counts, (n_large,) = materialize_with_metrics(
            counts, "periods", count_if(is_large)
        )
        periods = counts.filter("sell_date IS NOT NULL").drop("count")
        df = allocations.select(*REBALANCE, "permno", "weight")
        large = counts.filter(is_large)
        df = join_lookup(
            df,
            large.drop("sell_date"),
            REBALANCE,
            n_large,
            spread_by="permno",
            how="left",
        )
        # For small rebalances, one shuffle covers both the deduplication and the join to periods.
        small = positions(df.filter("count IS NULL").repartition(*REBALANCE)).join(
            periods, REBALANCE
        )
        holdings = (
            small.union(positions(df.filter(is_large)).join(periods, REBALANCE))
            if n_large
            else small
        )
        return cls(periods, materialize(holdings, "holdings"))

    def during(self, calendar: Calendar) -> "Book":
        """Filter to the periods that overlap the calendar's date range."""
        first = min(calendar.dates, default=None)
        last = max(calendar.dates, default=None)
        overlaps = (col("sell_date") >= first) & (col("buy_date") < last)
        return Book(self.periods.filter(overlaps), self.holdings.filter(overlaps))

    def concentrated(self, max_positions: int) -> "Book":
        """Filter to the non-empty periods with at most ``max_positions`` positions."""
        counts = self.holdings.groupBy(*REBALANCE, "sell_date").count()
        periods = counts.filter(col("count") <= max_positions).drop("count")
        return Book(
            periods,
            materialize(
                self.holdings.join(periods, REBALANCE, "left_semi"), "holdings"
            ),
        )

    def returns(self, prices: DataFrame, price_dates: Calendar) -> DataFrame:
        """Compute the monthly returns of each portfolio."""
        return portfolio_returns(
            self.periods, self.holdings, prices, price_dates, PORTFOLIO
        )


def position_outcomes(
    book: Book, prices: DataFrame, price_dates: Calendar
) -> DataFrame:
    """Compute the performance of each position whose holding period includes a price date.

    ``growth`` is the security's compounded return factor, and ``contribution`` is the sum of its weighted
    returns. Months without a return count toward ``n_months`` only. Intended for books that hold a small
    part of the panel: prices are prefiltered, so few rows beyond those held are shuffled.
    """
    held_prices = prefilter_held_prices(prices, book.holdings, price_dates)
    return (
        holding_returns(book.holdings, held_prices, price_dates, keep_unpriced=True)
        .groupBy(*REBALANCE, "permno", "weight")
        .agg(
            expr("count(*) AS n_months"),
            expr("count(ret) AS n_priced"),
            coalesce(product(1 + col("ret")), lit(1.0)).alias("growth"),
            expr("min(ret) AS worst_ret"),
            expr("coalesce(sum(weight * ret), 0D) AS contribution"),
        )
    )


def feed_staleness(allocations: DataFrame, feed: DataFrame, n_days: int) -> DataFrame:
    """Summarize the feed's last ``n_days`` load dates before each rebalance.

    Returns the first and last of those dates, the age of the last one (``age_days``), and the number of
    records loaded on them. Rebalances before the first load are excluded.
    """
    loads = feed.groupBy(to_date("loaded_at").alias("day")).agg(
        count_distinct("record_id").alias("n")
    )
    rebalances = materialize(allocations.select(REBALANCE).distinct(), "rebalances")
    return (
        lookback_rows(
            rebalances, loads, "buy_date", "day", str(n_days), spread_by="portfolio_id"
        )
        .groupBy(REBALANCE)
        .agg(
            expr("min(day) AS first_day"),
            expr("max(day) AS last_day"),
            expr("datediff(buy_date, max(day)) AS age_days"),
            expr("sum(n) AS n_records"),
        )
    )


def period_exposures(allocations: DataFrame) -> DataFrame:
    """Compute the position count and the total long and short weights for each period."""
    exposures = (
        _deduplicate_allocations(allocations)
        .groupBy(REBALANCE)
        .agg(
            expr("count(permno) AS n_positions"),
            expr(
                "sum(IF(permno IS NOT NULL AND weight > 0, weight, 0D)) AS long_weight"
            ),
            expr(
                "sum(IF(permno IS NOT NULL AND weight < 0, weight, 0D)) AS short_weight"
            ),
        )
    )
    metric_cols = ["n_positions", "long_weight", "short_weight"]
    return _with_sell_dates(exposures).select(*REBALANCE, "sell_date", *metric_cols)


def turnover(book: Book) -> DataFrame:
    """Compute the weight ``bought`` and ``sold`` and the number of positions opened and closed per period."""
    trades = (
        book.holdings.selectExpr(
            "portfolio_id",
            "permno",
            "stack(2, buy_date, weight, 0D, sell_date, 0D, weight) AS (buy_date, now, before)",
        )
        .groupBy(*REBALANCE, "permno")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
        .groupBy(REBALANCE)
        .agg(
            expr("sum(greatest(now - before, 0D)) AS bought"),
            expr("sum(greatest(before - now, 0D)) AS sold"),
            expr("count_if(before = 0 AND now != 0) AS n_opened"),
            expr("count_if(before != 0 AND now = 0) AS n_closed"),
        )
    )
    return book.periods.select(REBALANCE).join(trades, REBALANCE, "left").fillna(0)


def drift_and_costs(
    book: Book, prices: DataFrame, price_dates: Calendar, cost_rate: float
) -> DataFrame:
    """Compute buy-and-hold growth and transaction costs for each period.

    ``gross_factor`` is the portfolio's growth over the period. ``traded`` is the total absolute difference
    between its weights and the previous period's drifted weights. ``net_factor`` deducts ``cost_rate`` per
    unit traded, and ``net_growth`` is its cumulative product. The last period's positions are not sold.
    """
    period_keys = [*REBALANCE, "sell_date"]
    outcomes = materialize(_bucket_outcomes(book, prices, price_dates), "outcomes")
    gross = (
        outcomes.unionByName(book.periods, allowMissingColumns=True)
        .groupBy(period_keys)
        .agg(expr("1 + coalesce(sum(gain), 0D) AS gross_factor"))
    )
    gross = materialize(gross, "gross")
    to_weight = f"IF(gross_factor < {DUST}, 0D, {{}} / gross_factor)".format
    weight_change = f"abs(one.next_weight - {to_weight('one.value')})"
    end_trade = f"aggregate(kept, {to_weight('dropped')}, (total, one) -> total + {weight_change})"
    trades = (
        join_hot(outcomes, gross, period_keys, spread_by="lane")
        .selectExpr(
            *PORTFOLIO,
            f"stack(2, buy_date, opened, sell_date, {end_trade}) AS (buy_date, trade)",
        )
        .groupBy(REBALANCE)
        .agg(F.sum("trade").alias("traded"))
    )
    cumulative_window = Window.partitionBy(PORTFOLIO).orderBy("buy_date")
    return (
        gross.join(trades, REBALANCE, "left")
        .withColumn("traded", expr(f"IF(traded >= {DUST}, traded, 0D)"))
        .withColumn("net_factor", col("gross_factor") - cost_rate * col("traded"))
        .withColumn("net_growth", product("net_factor").over(cumulative_window))
    )


def sector_attribution(
    book: Book, prices: DataFrame, price_dates: Calendar, sectors: DataFrame
) -> DataFrame:
    """Sum each sector's contribution to monthly returns by portfolio and year, without compounding."""
    by_security = (
        holding_returns(book.holdings, prices, price_dates, keep_unpriced=True)
        .groupBy("portfolio_id", year("date").alias("year"), "permno")
        .agg(expr("count(*) AS months"), expr("sum(weight * ret) AS earned"))
    )
    # Spark only splits a skewed key if both sides are shuffled for the join, as a materialized table is.
    return (
        by_security.join(materialize(sectors, "sectors"), "permno", "left")
        .groupBy(
            "portfolio_id",
            "year",
            expr("coalesce(string(sic2), 'unknown')").alias("sector"),
        )
        .agg(
            expr("sum(months) AS position_months"),
            expr("count(*) AS n_securities"),
            expr("coalesce(sum(earned), 0D) AS contribution"),
        )
    )


def historical_sharpe(
    allocations: DataFrame, panels: Panels, n_months: int
) -> DataFrame:
    """Compute the trailing equal-weight Sharpe statistics of each period's basket as of its buy date.

    Members are the positions with a price row on each of the last ``n_months`` calendar dates, or on
    all earlier dates if there are fewer.
    """
    holdings = positions(allocations).withColumn(
        "calendar_no", panels.calendar.count_before("buy_date")
    )
    full_histories = (
        price_histories(panels.calendar_prices, panels.calendar, n_months)
        .filter(f"history >= least({n_months}, calendar_no)")
        .select("permno", "calendar_no", "returns")
    )
    baskets = basket_sharpe(
        holdings.join(full_histories, ["permno", "calendar_no"]), REBALANCE, n_months
    )
    periods = _holding_periods(allocations).select(REBALANCE)
    return periods.join(baskets, REBALANCE, "left").fillna(0, ["n_members"])


def distinct_holdings(allocations: DataFrame) -> DataFrame:
    """Estimate each portfolio's distinct security count, per year and overall (``span`` is ``all``).

    The yearly HyperLogLog sketches are merged for the overall count. The relative error is about 1%.
    """
    yearly_sketches = (
        allocations.filter("permno IS NOT NULL")
        .groupBy("portfolio_id", year("buy_date").alias("year"))
        .agg(
            F.min("buy_date").alias("first_buy_date"),
            F.max("buy_date").alias("last_buy_date"),
            hll_sketch_agg("permno", 13).alias("sketch"),
        )
    )
    return (
        yearly_sketches.withColumn("span", explode(year_and_all_spans("year")))
        .groupBy("portfolio_id", "span")
        .agg(
            F.min("first_buy_date").alias("first_buy_date"),
            F.max("last_buy_date").alias("last_buy_date"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("n_securities"),
        )
    )


def crowded_securities(
    allocations: DataFrame, share_denominator: int = 200
) -> DataFrame:
    """Find the securities that account for at least ``1 / share_denominator`` of a year's positions.

    Counts are exact: the rows must be deduplicated anyway, and after that a sketch saves nothing.
    """
    counts = (
        positions(allocations)
        .groupBy(year("buy_date").alias("year"), "permno")
        .agg(count("*").alias("n_positions"))
    )
    counts = materialize(counts, "position_counts")
    totals = counts.groupBy("year").agg(F.sum("n_positions").alias("year_positions"))
    return (
        broadcast_join_by_month(counts, totals, "year")
        .filter(col("n_positions") * share_denominator >= col("year_positions"))
        .select("year", "permno", "year_positions", "n_positions")
    )


def _deduplicate_allocations(allocations: DataFrame) -> DataFrame:
    weight = coalesce(F.max(finite("weight")), lit(0.0))
    return allocations.groupBy(*REBALANCE, "permno").agg(weight.alias("weight"))


def _holding_periods(allocations: DataFrame) -> DataFrame:
    return _with_sell_dates(allocations.select(REBALANCE).distinct())


def _with_sell_dates(rebalances: DataFrame) -> DataFrame:
    """Add the portfolio's next rebalance date as ``sell_date``, dropping its last rebalance."""
    return rebalances.withColumn("sell_date", _next_rebalance_date()).filter(
        "sell_date IS NOT NULL"
    )


def _next_rebalance_date() -> Column:
    return expr("lead(buy_date) OVER (PARTITION BY portfolio_id ORDER BY buy_date)")


def _bucket_outcomes(book: Book, prices: DataFrame, price_dates: Calendar) -> DataFrame:
    """Aggregate the ``gain`` and turnover inputs per period and hash bucket (``lane``) of securities.

    ``opened`` is the absolute weight of new positions, ``dropped`` is the absolute closing value of exited
    positions, and ``kept`` lists the closing value and next weight of each position carried forward.
    """
    buckets = book.holdings.groupBy(PORTFOLIO).agg(
        ceil(count("*") / LANE_ROWS).alias("n_lanes")
    )
    buckets, (n_large,) = materialize_with_metrics(
        buckets.filter("n_lanes > 1"), "lanes", count("*")
    )
    growth = holding_growth(book.holdings, prices, price_dates)
    window = "OVER (PARTITION BY portfolio_id, lane, permno ORDER BY buy_date)"
    return (
        join_lookup(growth, buckets, PORTFOLIO, n_large, spread_by="permno", how="left")
        .withColumn("lane", expr("pmod(xxhash64(permno), coalesce(n_lanes, 1))"))
        .repartition(*PORTFOLIO, "lane")
        .selectExpr(
            "*",
            "weight * factor AS value",
            f"lag(sell_date) {window} <=> buy_date AS was_held",
            f"IF(lead(buy_date) {window} = sell_date, lead(weight) {window}, NULL) AS next_weight",
        )
        .groupBy(*REBALANCE, "sell_date", "lane")
        .agg(
            expr("sum(weight * (factor - 1)) AS gain"),
            expr("sum(IF(was_held, 0D, abs(weight))) AS opened"),
            expr("sum(IF(next_weight IS NULL, abs(value), 0D)) AS dropped"),
            expr(
                "collect_list(IF(next_weight IS NULL, NULL, struct(value, next_weight))) AS kept"
            ),
        )
    )
