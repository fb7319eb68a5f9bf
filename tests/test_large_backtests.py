"""Backtest scalability: data that grows with the security count is not broadcast or concentrated in a few tasks."""

import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from panelfolio import Schedule, entire_market, register_scorer, sql_strategy
from panelfolio.kernels.arrays import to_lists
from panelfolio.operators import joins, snapshots
from panelfolio.operators.baskets import summed_within
from panelfolio.operators.portfolio import holding_returns
from panelfolio.operators.snapshots import rebalance_snapshots
from panelfolio.plans.backtest import compute_holdings
from panelfolio.sources.scratch import materialize
from tests.support import assert_same_rows, get_physical_plan


@pytest.mark.parametrize("table", ["prices", "ratios"])
def test_lookback_join_does_not_broadcast_securities(training_panels, table):
    plan = get_physical_plan(
        getattr(rebalance_snapshots(training_panels, [Schedule(6, 3, 3)]), table)
    )
    assert re.findall(r"(\w+Join) \[permno#\w+, date#", plan) == ["SortMergeJoin"]


def test_scores_match_when_partitioned_by_lane_or_by_security(
    spark, training_panels, monkeypatch
):
    def score_by_order(prices, ratios) -> float:
        values = prices["ret"].to_pylist() + ratios["bm"].to_pylist()
        return sum(
            position * (value or 0.0) for position, value in enumerate(values, 1)
        )

    monkeypatch.setattr(snapshots, "LANE_SIZE", 20)
    register_scorer(spark, "by_order", score_by_order)
    snapshot_set = rebalance_snapshots(training_panels, [Schedule(4, 2, 20)])
    per_lane = sql_strategy(
        "SELECT * FROM by_order(TABLE({lanes}) PARTITION BY (buy_date, _lane))"
    )
    per_security = sql_strategy(
        "SELECT * FROM by_order(TABLE({lookbacks}) PARTITION BY (buy_date, permno))"
    )
    assert_same_rows(per_lane(snapshot_set), per_security(snapshot_set))
    sizes = (
        snapshot_set.lanes.select("buy_date", "_lane", "permno")
        .distinct()
        .groupBy("buy_date", "_lane")
        .count()
    )
    assert 10 < max(row["count"] for row in sizes.collect()) < 40


def test_summing_large_baskets_uses_less_memory_than_input_batch():
    series = np.random.default_rng(0).normal(size=(40_000, 16, 9))
    baskets = to_lists(
        to_lists(series.ravel(), np.full(40_000 * 16, 9)), np.full(40_000, 16)
    )
    tracemalloc.start()
    try:
        sums = summed_within(baskets)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    np.testing.assert_allclose(sums, series.sum(axis=1).var(axis=1, ddof=1))
    assert peak_bytes < series.nbytes / 2


def test_small_holdings_spanning_many_months_are_not_broadcast(
    training_panels, monkeypatch
):
    holdings = materialize(
        compute_holdings(training_panels, entire_market, Schedule(9, 1, 7)), "holdings"
    )
    expected = holding_returns(
        holdings, training_panels.prices, training_panels.price_dates
    )
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 2 * holdings.count())
    actual = holding_returns(
        holdings, training_panels.prices, training_panels.price_dates
    )
    assert "BroadcastHashJoin [permno" not in get_physical_plan(actual)
    assert_same_rows(actual.select(expected.columns), expected)


def test_snapshots_with_many_lookbacks_have_bounded_partition_sizes(
    training_panels, monkeypatch
):
    monkeypatch.setattr(snapshots, "TASK_ROWS", 2000)
    schedules = [Schedule(n_prices) for n_prices in range(2, 13)]
    securities = rebalance_snapshots(
        training_panels, schedules, ["n_prices", "buy_date"]
    ).securities
    partition_sizes = [
        row["count"]
        for row in securities.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) > 20 and max(partition_sizes) < 4000
    expected = rebalance_snapshots(training_panels, [Schedule(5)]).securities
    assert_same_rows(securities.filter("n_prices = 5"), expected)
