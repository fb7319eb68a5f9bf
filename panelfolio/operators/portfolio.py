"""Compute monthly portfolio returns from holdings, and the market benchmark to compare them with.

``keys`` lists the columns that identify a portfolio or run; it is empty for a single backtest. Weights
are constant across all months of a holding period, with no drift, transaction costs or rescaling.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    array_size,
    coalesce,
    col,
    collect_list,
    expr,
    greatest,
    isnotnull,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from panelfolio.functions.numeric import difference
from panelfolio.operators import bloom, joins
from panelfolio.operators.calendar import Calendar, expand_to_return_dates
from panelfolio.operators.cleaning import PANEL_KEY
from panelfolio.operators.joins import broadcast_join_by_month, join_within_months
from panelfolio.sources.scratch import materialize


def market_returns(prices: DataFrame) -> DataFrame:
    """Compute the benchmark: the equal-weighted mean of all returns in the price panel for each date."""
    return prices.groupBy("date").agg(
        expr("count(*) AS n_securities"),
        expr("count(ret) AS n_returns"),
        expr("avg(ret) AS market_ret"),
    )


def align_benchmark(returns: DataFrame, market: DataFrame) -> DataFrame:
    """Left-join ``market_ret`` onto the returns by date."""
    return broadcast_join_by_month(
        returns, market.select("date", "market_ret"), how="left"
    )


def holding_returns(
    holdings: DataFrame,
    prices: DataFrame,
    price_dates: Calendar,
    keep_unpriced: bool = False,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return one row per position and month held, with the security's ``ret``.

    Months without a return are dropped unless ``keep_unpriced`` is set. The inner join lets Spark
    broadcast a selective strategy's small holdings table instead of shuffling the price panel.
    """
    valid_returns = prices.filter("ret IS NOT NULL").select(*PANEL_KEY, "ret")
    if keep_unpriced:
        return expand_to_return_dates(holdings, price_dates).join(
            valid_returns, PANEL_KEY, "left"
        )
    return join_months_held(holdings, valid_returns, price_dates, keys)


def join_months_held(
    holdings: DataFrame, panel: DataFrame, dates: Calendar, keys: Sequence[str] = ()
) -> DataFrame:
    """Join each materialized position to its security's panel row for every date it is held.

    Spark estimates the size of holdings from their files, which are tiny when weights repeat, and ignores
    the expansion to months. So count the expanded rows, and only allow a broadcast join if the count is small.
    """
    monthly_holdings = expand_to_return_dates(holdings, dates)
    n_rows = (
        holdings.agg(F.sum(array_size(dates.between("buy_date", "sell_date")))).first()[
            0
        ]
        or 0
    )
    if n_rows <= joins.BROADCAST_ROWS:
        return monthly_holdings.join(panel, PANEL_KEY)
    return join_within_months(monthly_holdings, panel, [*keys, "buy_date"])


def holding_growth(
    holdings: DataFrame, prices: DataFrame, price_dates: Calendar
) -> DataFrame:
    """Add each position's ``factor``: the product of ``1 + ret`` over the months held, or 1 if it has no returns.

    Each security's returns are collected into one array, bounded by the calendar length, so positions are
    never exploded by month.
    """
    month = struct(price_dates.count_before("date").alias("number"), "ret")
    gap_months = "coalesce(month.number - get(months, at - 1).number - 1, 0)"
    factors = f"transform(months, (month, at) -> array_append(array_repeat(1D, {gap_months}), 1 + month.ret))"
    histories = (
        prices.filter(isnotnull("ret") & price_dates.holds("date"))
        .repartition("permno")
        .groupBy("permno")
        .agg(sort_array(collect_list(month)).alias("months"))
        .selectExpr(
            "permno", "months[0].number AS _first", f"flatten({factors}) AS _factors"
        )
    )
    start, end = (
        greatest(
            price_dates.count_before(f"date_add({date_col}, 1)") - col("_first"), lit(0)
        )
        for date_col in ("buy_date", "sell_date")
    )
    product = aggregate(
        F.slice("_factors", start + 1, end - start), lit(1.0), lambda acc, x: acc * x
    )
    # Spark only splits a skewed key if both sides are shuffled for the join, which materializing ensures.
    joined = holdings.join(
        materialize(histories, "histories").hint("merge"), "permno", "left"
    )
    return joined.withColumn("factor", coalesce(product, lit(1.0))).drop(
        "_first", "_factors"
    )


def prefilter_held_prices(
    prices: DataFrame, holdings: DataFrame, price_dates: Calendar
) -> DataFrame:
    """Filter prices to the rows that may match the materialized holdings, to reduce the join's shuffle.

    Uses a Bloom filter on the security-months held. If those exceed its capacity, falls back to a filter on
    the securities held, and if those exceed it too, returns all rows.
    """
    held = expand_to_return_dates(holdings, price_dates).selectExpr(
        "try_cast(permno AS BIGINT) AS permno", "date"
    )
    candidate_keys = [PANEL_KEY, ["permno"]]
    counts = held.agg(
        *(approx_count_distinct(xxhash64(*key)) for key in candidate_keys)
    ).first()
    for key, count in zip(candidate_keys, counts, strict=True):
        if count <= bloom.CAPACITY:
            return bloom.BloomFilter.of(held.select(key), count).admit(prices)
    return prices


def position_counts(
    periods: DataFrame, holdings: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Count ``n_positions`` per period, including zero-weight positions; 0 for an all-cash period."""
    period_keys = [*keys, "buy_date", "sell_date"]
    positions = holdings.select(*period_keys, "permno")
    positions = positions.unionByName(
        periods.select(*period_keys), allowMissingColumns=True
    )
    return positions.groupBy(*period_keys).agg(F.count("permno").alias("n_positions"))


def portfolio_returns(
    periods: DataFrame,
    holdings: DataFrame,
    prices: DataFrame,
    price_dates: Calendar,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return one row per period and return date, with ``n_positions``, ``n_priced`` and ``ret``.

    A position with a missing return contributes 0, and a period with no positions returns 0.
    """
    month_keys = [*keys, "date", "buy_date", "sell_date"]
    monthly_counts = expand_to_return_dates(
        position_counts(periods, holdings, keys), price_dates
    )
    position_returns = holding_returns(holdings, prices, price_dates, keys=keys).select(
        *month_keys, "weight", "ret"
    )
    return (
        monthly_counts.unionByName(position_returns, allowMissingColumns=True)
        .groupBy(*month_keys)
        .agg(
            expr("max(n_positions) AS n_positions"),
            expr("count(ret) AS n_priced"),
            expr("coalesce(sum(weight * ret), 0D) AS ret"),
        )
    )


def market_gap(returns: DataFrame, market: DataFrame) -> DataFrame:
    """Decompose an equal-weight portfolio's return difference from the market into two effects.

    ``missing_effect`` comes from holdings with a missing return, which contribute 0. ``universe_effect``
    comes from the ``n_outside`` securities that are in the market but not in the portfolio.
    """
    return (
        broadcast_join_by_month(returns, market.select("date", "n_returns"))
        .withColumn("priced_ret", expr("try_divide(ret * n_positions, n_priced)"))
        .select(
            "date",
            "n_positions",
            "n_priced",
            expr("n_returns - n_priced AS n_outside"),
            "priced_ret",
            difference("ret", "market_ret").alias("gap"),
            difference("ret", "priced_ret").alias("missing_effect"),
            difference("priced_ret", "market_ret").alias("universe_effect"),
        )
    )
