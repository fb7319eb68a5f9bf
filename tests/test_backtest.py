"""Test snapshots, holdings and returns on a panel small enough to verify by hand."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, sort_array

from panelfolio import (
    Panels,
    Schedule,
    StoredBacktest,
    adopt_panels,
    backtest,
    backtest_schedules,
    entire_market,
    holdout_report,
    pandas_strategy,
    performance_report,
)
from panelfolio.operators.cleaning import apply_cutoff
from panelfolio.operators.snapshots import rebalance_snapshots
from panelfolio.sources.instalments import IncrementalStore
from panelfolio.sources.tables import create_small_table
from tests.support import assert_same_rows, month, records, to_sorted_tuples

MISSING_ROW = "no row"
RETURNS = {
    1: [0.10, 0.02, -0.04, 0.06, 0.01, 0.03, 0.05],
    2: [-0.05, 0.04, 0.08, None, -0.02, 0.01, 0.02],
    3: [0.02, -0.01, MISSING_ROW, 0.05, 0.04, -0.03, 0.01],
    4: [MISSING_ROW, 0.06, 0.02, -0.10, MISSING_ROW, MISSING_ROW, MISSING_ROW],
    5: [0.01] * 7,
}


@pytest.fixture(scope="module")
def panels(spark) -> Panels:
    """Build panels in which every price row has a matching ratios row, except for security 5, which has none."""
    rows = [
        (permno, month(month_number), ret, f"firm {permno}")
        for permno, history in RETURNS.items()
        for month_number, ret in enumerate(history, start=1)
        if ret != MISSING_ROW
    ]
    prices_df = create_small_table(
        spark, rows, "permno long, date date, ret double, comnam string"
    )
    ratios_df = prices_df.where("permno < 5").selectExpr(
        "permno", "date", "permno / 10 AS roa", "10 AS sic2"
    )
    return adopt_panels(prices_df, ratios_df)


@pytest.fixture(scope="module")
def monthly(panels):
    return backtest(panels, entire_market)


def collect_baskets(holdings_df) -> dict[int, list[int]]:
    baskets_df = holdings_df.groupBy(F.month("buy_date")).agg(
        sort_array(collect_list("permno"))
    )
    return dict(to_sorted_tuples(baskets_df))


def earned(returns_df, column="ret") -> dict[int, float]:
    return {
        day.month: value for day, value in to_sorted_tuples(returns_df, "date", column)
    }


def up_to(panels: Panels, cutoff_month: int) -> Panels:
    return adopt_panels(
        *(
            apply_cutoff(panel, month(cutoff_month))
            for panel in (panels.prices, panels.ratios)
        )
    )


def test_rebalance_month_is_excluded_from_lookback_and_holding_period(monthly):
    assert collect_baskets(monthly.holdings) == {
        2: [1, 2, 3],
        3: [1, 2, 3, 4],
        4: [1, 2, 4],
        5: [1, 2, 3, 4],
        6: [1, 2, 3],
    }
    expected = {3: 0.04 / 3, 4: 0.0025, 5: -0.01 / 3, 6: 0.0025, 7: 0.08 / 3}
    assert earned(monthly.returns) == pytest.approx(expected)


def test_market_returns_include_warm_up_months_and_securities_without_ratios(monthly):
    expected = [0.02, 0.024, 0.0175, 0.005, 0.01, 0.005, 0.0225]
    assert list(earned(monthly.market, "market_ret").values()) == pytest.approx(
        expected
    )


def test_null_return_counts_as_history_but_missing_row_does_not(panels):
    result = backtest(panels, entire_market, Schedule(n_prices=2, frequency=2))
    assert collect_baskets(result.holdings) == {3: [1, 2, 3], 5: [1, 2, 4]}
    assert earned(result.returns) == pytest.approx(
        {4: 0.11 / 3, 5: 0.01, 6: 0.04 / 3, 7: 0.07 / 3}
    )


def test_beta_uses_market_variance_over_all_dates(monthly, tmp_path):
    report = performance_report(monthly, str(tmp_path))
    metrics = records(report.metrics, "series")
    assert (metrics["strategy"].sharpe, metrics["strategy"].beta) == (2.428, 1.239)
    assert (metrics["market"].n_months, metrics["market"].beta) == (7, None)
    assert [
        count
        for _, count in to_sorted_tuples(report.positions, "buy_date", "n_positions")
    ] == [3, 4, 3, 4, 3]


def test_holdout_report_splits_both_series_at_cutoff(monthly, tmp_path):
    assert to_sorted_tuples(
        holdout_report(monthly, month(4), str(tmp_path)),
        "segment",
        "series",
        "n_months",
    ) == [
        ("all", "market", 7),
        ("all", "strategy", 5),
        ("test", "market", 3),
        ("test", "strategy", 3),
        ("train", "market", 4),
        ("train", "strategy", 2),
    ]


def test_entire_market_strategy_matches_market_return_on_balanced_panel(panels):
    prices_df = panels.prices.where("permno IN (1, 5)")
    balanced_panels = adopt_panels(
        prices_df, prices_df.selectExpr("permno", "date", "10 AS sic2")
    )
    returns_df = backtest(balanced_panels, entire_market).returns
    assert earned(returns_df) == pytest.approx(earned(returns_df, "market_ret"))


def test_snapshots_contain_each_lookback_window_with_all_columns(panels):
    snapshots = rebalance_snapshots(
        panels, [Schedule(n_prices=3, n_ratios=2, frequency=3)]
    )
    assert to_sorted_tuples(
        snapshots.prices, "buy_date", "permno", "date", "comnam"
    ) == [
        (month(4), permno, month(month_number), f"firm {permno}")
        for permno in (1, 2)
        for month_number in (1, 2, 3)
    ]
    assert to_sorted_tuples(snapshots.ratios, "permno", "date", "roa") == [
        (permno, month(month_number), permno / 10)
        for permno in (1, 2)
        for month_number in (2, 3)
    ]


def test_short_and_leveraged_weights_are_allowed_and_empty_periods_return_zero(panels):
    def pair_trade_in_march(snapshots):
        pair_df = snapshots.universe.where("month(buy_date) = 3 AND permno IN (1, 4)")
        return pair_df.withColumn("weight", expr("IF(permno = 1, 3, -2)"))

    returns_df = backtest(panels, pair_trade_in_march).returns
    assert earned(returns_df) == pytest.approx({3: 0, 4: 0.38, 5: 0, 6: 0, 7: 0})
    assert earned(returns_df, "n_positions") == {3: 0, 4: 2, 5: 0, 6: 0, 7: 0}


def test_rejects_strategy_without_weight_column(panels):
    with pytest.raises(ValueError, match="strategy's result: weight"):
        backtest(panels, lambda snapshots: snapshots.securities)


def test_pandas_strategy_converts_scores_to_weights(panels):
    def score_by_summed_return(securities: pd.DataFrame) -> pd.Series:
        return securities["returns"].map(np.nansum)

    def score_by_signed_roa(securities: pd.DataFrame) -> pd.Series:
        return securities["roa"] * securities["permno"].map({1: 2, 2: -3})

    schedule = Schedule(n_prices=2, frequency=2)
    top_holdings_df = backtest(
        panels, pandas_strategy(score_by_summed_return, top=1), schedule
    ).holdings
    assert to_sorted_tuples(top_holdings_df, "buy_date", "permno", "weight") == [
        (month(3), 1, 1),
        (month(5), 2, 1),
    ]
    long_short_df = backtest(
        panels, pandas_strategy(score_by_signed_roa), schedule
    ).holdings
    weights = [
        weight
        for *_, weight in to_sorted_tuples(
            long_short_df, "buy_date", "permno", "weight"
        )
    ]
    assert weights == pytest.approx([0.25, -0.75] * 2)


def test_multi_schedule_backtest_matches_individual_runs(panels, monthly):
    returns_df = backtest_schedules(
        panels, entire_market, [Schedule(), Schedule(2, 1, 2), Schedule(9)]
    )
    assert earned(returns_df.where("n_prices = 1")) == pytest.approx(
        earned(monthly.returns)
    )
    assert earned(returns_df.where("n_prices = 2"))[4] == pytest.approx(0.11 / 3)
    assert to_sorted_tuples(returns_df.where("n_prices = 9"), "n_periods", "date") == [
        (0, None)
    ]


def test_extend_is_idempotent_and_resumes_after_interruption(
    spark, panels, monthly, tmp_path, monkeypatch
):
    def open_backtest(schedule=Schedule()) -> StoredBacktest:
        return StoredBacktest(spark, str(tmp_path), entire_market, schedule)

    def raise_interrupted(_):
        raise InterruptedError

    open_backtest().extend(up_to(panels, 4))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(IncrementalStore, "finish", raise_interrupted)
        open_backtest().extend(up_to(panels, 6))
    assert earned(open_backtest().returns(), "run_no") == {3: 1, 4: 1}

    restated_prices_df = panels.prices.withColumn(
        "ret", expr("IF(month(date) <= 4, 9D, ret)")
    )
    open_backtest().extend(replace(panels, prices=restated_prices_df))
    open_backtest().extend(panels)
    open_backtest().extend(up_to(panels, 3))
    assert_same_rows(
        open_backtest().returns().drop("run_no"), monthly.returns.drop("market_ret")
    )
    assert_same_rows(open_backtest().holdings().drop("run_no"), monthly.holdings)
    assert earned(open_backtest().returns(), "run_no") == {3: 1, 4: 1, 5: 2, 6: 2, 7: 2}
    with pytest.raises(ValueError, match="stored backtest follows"):
        open_backtest(Schedule(frequency=2)).extend(panels)
