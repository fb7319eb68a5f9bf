"""Tests for drawdown and rolling Sharpe curves against hand-computed values."""

import pytest

from panelfolio.operators.curves import drawdown, drawdown_episodes, rolling_sharpe
from panelfolio.sources.tables import create_small_table
from tests.support import month, to_sorted_tuples


def make_returns_df(spark, *returns):
    rows = [(1, month(month_no), ret) for month_no, ret in enumerate(returns, start=1)]
    return create_small_table(spark, reversed(rows), "id int, date date, ret double")


def collect_by_date(df, column) -> list:
    return [value for _, value in to_sorted_tuples(df, "date", column)]


def test_drawdown_ignores_initial_loss_and_skips_nulls(spark):
    curve = drawdown(make_returns_df(spark, -0.1, 0.2, None, -0.5, -1.0, 0.1), ["id"])
    assert collect_by_date(curve, "growth") == pytest.approx(
        [0.9, 1.08, None, 0.54, 0, 0]
    )
    assert collect_by_date(curve, "drawdown") == pytest.approx(
        [0, 0, None, -0.5, -1, -1]
    )


def test_drawdown_is_null_when_peak_is_zero(spark):
    assert collect_by_date(
        drawdown(make_returns_df(spark, -1.0, 0.5), ["id"]), "drawdown"
    ) == [None, None]


def test_rolling_sharpe_requires_full_window_and_nonzero_variance(spark):
    curve = rolling_sharpe(
        make_returns_df(spark, 0.3, 0.2, 0.1, 0.1, 0.1, None, 0.2), ["id"], window=3
    )
    assert collect_by_date(curve, "rolling_sharpe") == pytest.approx(
        [None, None, 2 * 3**0.5, 4, None, None, None]
    )
    assert collect_by_date(curve, "rolling_std")[4] == 0


def test_drawdown_episode_spans_first_decline_to_recovery(spark):
    episodes = drawdown_episodes(
        make_returns_df(spark, 1.0, -0.5, None, 0.0, 1.0, -0.25), ["id"]
    )
    assert to_sorted_tuples(episodes) == [
        (1, month(2), month(4), 2, -0.5, month(2), month(5)),
        (1, month(6), month(6), 1, -0.25, month(6), None),
    ]
