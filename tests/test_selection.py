"""Tests for basket statistics and the depth search against hand-computed values and full covariance matrices."""

import numpy as np
import pandas as pd
import pytest

from panelfolio.operators.baskets import basket_sharpe
from panelfolio.operators.selection import (
    DEPTH_BLOCK,
    depth_curve,
    select_by_sharpe,
    with_momentum,
)
from panelfolio.sources.tables import create_small_table
from tests import brute_force
from tests.support import records, to_sorted_tuples

SCHEMA = "snapshot string, permno long, cluster int, returns array<double>"


def make_scored_df(spark, snapshots: dict[str, list[tuple]], n_months: int):
    """Build a momentum-scored DataFrame from (cluster, returns) tuples, numbering permnos from 1 per snapshot."""
    rows = [
        (
            name,
            permno,
            cluster,
            [None if ret is None or np.isnan(ret) else ret for ret in returns],
        )
        for name, securities in snapshots.items()
        for permno, (cluster, returns) in enumerate(securities, start=1)
    ]
    return with_momentum(create_small_table(spark, rows, SCHEMA), n_months)


def make_random_snapshot(
    seed: int, size: int, n_clusters: int
) -> tuple[pd.DataFrame, pd.Series]:
    rng = np.random.default_rng(seed)
    returns = pd.DataFrame(rng.normal(0.03, 0.1, (6, size)), columns=range(1, size + 1))
    returns += rng.normal(0, 0.03, (6, 1))
    returns.iloc[:3] = returns.iloc[:3].mask(rng.random((3, size)) < 0.1)
    return returns, pd.Series(
        rng.integers(n_clusters, size=size), index=returns.columns
    )


def to_security_rows(returns: pd.DataFrame, clusters: pd.Series) -> list[tuple]:
    return [(cluster, returns[permno].tolist()) for permno, cluster in clusters.items()]


def test_covariances_use_pairwise_complete_months(spark):
    baskets = {
        "gap": [
            [0.10, 0.00, 0.05, 0.01],
            [0.02, None, 0.08, -0.04],
            [-0.01, 0.03, 0.02, 0.04],
        ],
        "one shared month": [[0.1, 0.2, None, None], [None, 0.1, 0.3, 0.2]],
        "no returns": [[None] * 4, [0.1, 0.2, 0.3, 0.4]],
        "constant": [[0.1] * 4, [0.7, None, 0.7, 0.7]],
        "negative sum": [[1.0, -1.0, 0.0, 0.0], [-1.0, 1.0, None, None]],
    }
    members_df = make_scored_df(
        spark,
        {name: [(0, rets) for rets in basket] for name, basket in baskets.items()},
        4,
    )
    stats = records(basket_sharpe(members_df, ["snapshot"], 4), "snapshot")
    assert (stats["gap"].mean_ret, stats["gap"].sharpe) == pytest.approx(
        (0.08 / 3, 1.082004)
    )
    assert stats["no returns"].mean_ret == pytest.approx(0.25)
    assert (stats["constant"].volatility, stats["constant"].sharpe) == (0, None)
    for name in ("one shared month", "no returns", "negative sum"):
        assert (stats[name].n_members, stats[name].volatility, stats[name].sharpe) == (
            2,
            None,
            None,
        )


def test_search_stops_at_first_local_maximum(spark):
    snapshots = {
        "best lies deeper": [
            (0, [-0.01, 0.08, 0.03]),
            (0, [0.06, -0.01, 0.02]),
            (0, [0.07, -0.04, 0.04]),
            (0, [0.03, 0.04, -0.01]),
            (1, [-0.01, 0.08, 0.03]),
            (1, [0.01, -0.01, 0.06]),
            (1, [0.00, -0.04, 0.02]),
            (None, [0.5, 0.5, 0.6]),
        ],
        "a twin adds nothing": [(0, [0.1, 0.3, 0.2]), (0, [0.1, 0.3, 0.2])],
        "a hedge is riskless": [
            (0, [0.5, 0.25, 0.5]),
            (0, [0.0, 0.25, 0.0]),
            (0, [0.01, 0.02, 0.01]),
        ],
        "undefined first": [(0, [0.9, None, None]), (0, [0.1, 0.2, 0.1])],
        "undefined next": [(0, [-0.1, 0.2, 0.1]), (0, [None, None, None])],
        "no cluster": [(None, [0.1, 0.2, 0.3])],
    }
    selected_df = select_by_sharpe(
        make_scored_df(spark, snapshots, 3), ["snapshot"], "cluster", 3
    )
    assert to_sorted_tuples(selected_df, "snapshot", "permno", "depth", "weight") == [
        *[("a hedge is riskless", permno, 2, 0.5) for permno in (1, 2)],
        ("a twin adds nothing", 1, 1, 1.0),
        *[("best lies deeper", permno, 2, 0.25) for permno in (1, 2, 5, 6)],
        ("undefined first", 1, 1, 1.0),
        ("undefined next", 1, 1, 1.0),
    ]
    sharpe_ratios = dict(to_sorted_tuples(selected_df, "snapshot", "sharpe"))
    assert (
        sharpe_ratios["best lies deeper"],
        sharpe_ratios["a hedge is riskless"],
    ) == pytest.approx((2.116951, None))


@pytest.mark.parametrize(
    "best_place",
    [
        "1",
        "rank() OVER (PARTITION BY snapshot, cluster, permno % 2 ORDER BY momentum DESC)",
    ],
    ids=["unknown", "known from half of each cluster"],
)
def test_search_continues_beyond_initial_depth(spark, best_place):
    cases = {
        str(seed): make_random_snapshot(seed, size=40, n_clusters=2)
        for seed in range(40)
    }
    scored_df = make_scored_df(
        spark, {name: to_security_rows(*case) for name, case in cases.items()}, 6
    )
    selected = brute_force.to_pandas(
        select_by_sharpe(
            scored_df, ["snapshot"], "cluster", 6, first_depth=2, best_place=best_place
        )
    )
    assert selected.depth.max() > 2
    for name, case in cases.items():
        basket = selected[selected.snapshot == name]
        assert (
            basket.depth.max(),
            sorted(basket.permno),
        ) == brute_force.select_greedy_basket(*case)


def test_depth_curve_matches_brute_force_across_multiple_blocks(spark):
    returns, clusters = make_random_snapshot(
        seed=1, size=3 * DEPTH_BLOCK + 5, n_clusters=1
    )
    returns[1] = [0.9, 0.8, 0.7, 0.9, 0.6, np.nan]
    scored_df = make_scored_df(spark, {"wide": to_security_rows(returns, clusters)}, 6)
    curve = records(depth_curve(scored_df, ["snapshot"], "cluster", 6), "depth")
    ranks = brute_force.momentum_ranks(returns, clusters)
    assert sorted(curve) == list(returns.columns)
    for depth in (1, 2, DEPTH_BLOCK, DEPTH_BLOCK + 1, 2 * DEPTH_BLOCK + 9, len(ranks)):
        expected = brute_force.basket_sharpe(returns[ranks.index[ranks <= depth]])
        assert (curve[depth].n_members, curve[depth].sharpe) == pytest.approx(
            (depth, expected)
        )
