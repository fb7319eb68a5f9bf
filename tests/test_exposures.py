"""Tests for factor regressions, ratio exposures and returns of sparse portfolios against known values."""

from datetime import date

import numpy as np
import pytest

from panelfolio import Panels, backtest, sql_strategy
from panelfolio.operators import bloom, joins
from panelfolio.operators.allocations import Book, position_outcomes
from panelfolio.operators.calendar import Calendar
from panelfolio.operators.exposures import factor_loadings, ratio_exposures
from panelfolio.operators.portfolio import prefilter_held_prices
from panelfolio.sources.tables import create_small_table
from tests.support import month, get_physical_plan, records, settings, to_sorted_tuples

ALLOCATION_SCHEMA = "portfolio_id bigint, buy_date date, permno bigint, weight double"
ONE_YEAR_CALENDAR = Calendar(map(month, range(1, 13)))


@pytest.fixture(scope="module")
def prices(spark):
    """Return 12 months of data for 5,000 securities, each with a monthly return of (permno % 10) / 100."""
    date_expr = "last_day(add_months(DATE '2020-01-31', int(id % 12)))"
    return spark.range(60_000).selectExpr(
        "id DIV 12 AS permno", f"{date_expr} AS date", "permno % 10 / 100 AS ret"
    )


def test_factor_loadings_match_known_values_and_are_null_for_collinear_factors(spark):
    rng = np.random.default_rng(0)
    factors = rng.normal(0, 0.05, (60, 2))
    noise = rng.normal(0, 0.01, 60)
    factors[24:36, 1] = 2 * factors[24:36, 0]
    factors[36:48, 1] = 0.01
    factors[48:, 1] = factors[48:, 0] + 1e-3 * noise[48:]
    signal = 0.01 + factors @ [1.5, -0.5]
    series = {
        1: (signal + noise, 0, 24),
        2: (0 * signal + 0.1, 0, 24),
        3: (signal, 0, 12),
    }
    series |= {key: (signal, 12 * key - 24, 12 * key - 12) for key in (4, 5, 6)}
    return_rows = [
        (key, month(i + 1), ret[i])
        for key, (ret, *span) in series.items()
        for i in range(*span)
    ]
    factor_rows = [
        (month(i + 1), a, b if i else None) for i, (a, b) in enumerate(factors)
    ]
    returns = create_small_table(spark, return_rows, "id int, date date, ret double")
    loadings_df = factor_loadings(
        returns,
        create_small_table(spark, factor_rows, "date date, a double, b double"),
        ["id"],
    )
    assert loadings_df.columns == [
        "id",
        "n_months",
        "alpha",
        "a_beta",
        "b_beta",
        "r_squared",
    ]

    target = (signal + noise)[1:24]
    coefficients, (residual_ss,), *_ = np.linalg.lstsq(
        np.column_stack([np.ones(23), factors[1:24]]), target
    )
    assert {key: row[1:] for key, row in records(loadings_df, "id").items()} == {
        1: pytest.approx((23, *coefficients, 1 - residual_ss / 23 / target.var())),
        2: pytest.approx((23, 0.1, 0, 0, None)),
        4: (12, None, None, None, None),
        5: (12, None, None, None, None),
        6: pytest.approx((12, 0.01, 1.5, -0.5, 1), abs=1e-10),
    }


def test_ratio_exposures_match_hand_computed_values(spark):
    ratio_rows = [
        (1, month(1), 1, 5),
        (2, month(1), 3, 5),
        (1, month(2), 9, 5),
        (3, month(2), 1, 7),
    ]
    ratios = create_small_table(
        spark, ratio_rows, "permno bigint, date date, bm double, pe double"
    )
    positions = [
        (month(2), 1, 0.5),
        (month(2), 3, 0.5),
        (date(2020, 3, 10), 1, 2),
        (date(2020, 3, 10), 2, -0.5),
    ]
    positions += [
        (date(2020, 3, 10), 3, None),
        (month(4), None, None),
        (month(5), 1, 1),
    ]
    book = Book.of(
        create_small_table(
            spark, [(9, *row) for row in positions * 2], ALLOCATION_SCHEMA
        )
    )
    assert to_sorted_tuples(ratio_exposures(book, ratios)) == [
        (9, month(2), 2, 1, 29, [-0.5, 0.0]),
        (9, date(2020, 3, 10), 3, 3, 39, [1.5, -2.0]),
        (9, month(4), 0, 0, None, [0.0, 0.0]),
    ]


@pytest.mark.parametrize(
    ("n_held", "capacity", "n_rows"), [(50, 900, 100), (900, 9000, 1800), (50, 70, 600)]
)
def test_prices_are_prefiltered_to_holdings_before_shuffle(
    spark, prices, monkeypatch, n_held, capacity, n_rows
):
    monkeypatch.setattr(bloom, "CAPACITY", capacity)
    positions = [(1, month(3), permno, 2.0, month(5)) for permno in range(n_held)]
    holdings = create_small_table(
        spark, positions, f"{ALLOCATION_SCHEMA}, sell_date date"
    )
    assert (
        n_rows
        <= prefilter_held_prices(prices, holdings, ONE_YEAR_CALENDAR).count()
        < n_rows + 0.015 * 60_000
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        outcomes = position_outcomes(
            Book(holdings, holdings), prices, ONE_YEAR_CALENDAR
        )
        plan = get_physical_plan(outcomes)
        assert (
            plan.rindex("Exchange hashpartitioning(permno")
            < plan.index("LeftSemi")
            < plan.index("Range")
        )
        actual = to_sorted_tuples(outcomes, "permno", "n_priced", "contribution")
    assert actual == [
        (permno, 2, pytest.approx(permno % 10 * 0.04)) for permno in range(n_held)
    ]


def test_backtest_returns_are_unchanged_when_holdings_exceed_broadcast_threshold(
    prices, monkeypatch
):
    panels = Panels(
        prices,
        prices.selectExpr("permno", "date", "1 AS sic2"),
        ONE_YEAR_CALENDAR,
        ONE_YEAR_CALENDAR,
    )
    strategy = sql_strategy(
        "SELECT buy_date, int(permno), 0.1D AS weight FROM {universe} WHERE permno < 10"
    )
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 50)
    actual = to_sorted_tuples(backtest(panels, strategy).returns, "n_priced", "ret")
    assert actual == [(10, pytest.approx(0.045))] * 10
