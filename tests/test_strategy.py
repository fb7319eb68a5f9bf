"""End-to-end tests of the cluster momentum strategy against a reference that loops over rebalances."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, rand, when

from panelfolio import ClusterMomentum, Schedule, adopt_panels, backtest
from panelfolio.queries import shared_sql, strategy
from panelfolio.session import run_concurrently
from panelfolio.study import TRAINING_CUTOFF, TUNED
from tests import brute_force
from tests.support import assert_same_rows, run_sql, sample_dir, to_sorted_tuples


def sample(*query_parts: str) -> pd.DataFrame:
    return run_sql(
        sample_dir("sf0.01"), shared_sql.build_query(*query_parts)
    ).to_pandas()


def sharpe(returns: pd.Series) -> float:
    return round(returns.mean() / returns.std() * 12**0.5, 3)


@pytest.fixture(scope="module")
def output_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("strategy")


@pytest.fixture(scope="module")
def runs(spark, output_dir) -> dict[str, pd.DataFrame]:
    def run_job(job, name: str, *sort_cols: str):
        df = job(spark, sample_dir("sf0.01"), str(output_dir / name))
        return name, brute_force.to_pandas(df).sort_values(
            list(sort_cols), ignore_index=True
        )

    return dict(
        run_concurrently(
            spark,
            lambda: run_job(
                strategy.clustered_momentum_backtest, "initial", "buy_date", "permno"
            ),
            lambda: run_job(strategy.tuned_strategy_report, "tuned", "date"),
            lambda: run_job(strategy.holdout_validation, "holdout", "date"),
        )
    )


@pytest.fixture(scope="module")
def returns() -> pd.DataFrame:
    prices = sample(shared_sql.prices(), "FROM prices")
    return prices.pivot(index="date", columns="permno", values="ret")


def test_each_period_clusters_eligible_securities_and_holds_top_ranked(runs, returns):
    schedule_sql = shared_sql.schedule(3, 1, 1)
    snapshot_ctes = shared_sql.panels(
        shared_sql.TRAINING_CUTOFF_SQL
    ), shared_sql.snapshots(schedule_sql)
    calendar = sample(*snapshot_ctes, "SELECT date FROM calendar ORDER BY date").date
    eligible = sample(
        *snapshot_ctes,
        """SELECT buy_date, permno, momentum, known.sic2, list_append(known.ratios, known.sic2) AS raw
           FROM eligible JOIN ratio_lookback known USING (buy_date, permno) ORDER BY buy_date, permno""",
    )
    actual = runs["initial"].assign(raw=eligible.raw)
    assert actual[["buy_date", "permno"]].equals(eligible[["buy_date", "permno"]])
    assert actual.cluster.isna().equals(eligible.sic2.isna())
    np.testing.assert_allclose(actual.momentum, eligible.momentum)

    for (buy_date, sell_date), period in actual.set_index("permno").groupby(
        ["buy_date", "sell_date"]
    ):
        clusters = period.cluster.dropna().astype(int)
        features = np.stack(period.raw[clusters.index])
        scores, _ = brute_force.compute_pca_scores(
            features / np.linalg.norm(features, axis=1, keepdims=True), 0.9
        )
        assert pd.unique(clusters).tolist() == list(range(15))
        assert brute_force.clustering_error(scores, clusters.to_numpy())[1] <= 0.01

        lookback = returns.loc[calendar[calendar < buy_date][-3:]]
        depth, members = brute_force.select_greedy_basket(lookback, clusters)
        weights = period.index.isin(members) / len(members)
        holding_returns = returns[
            (returns.index > buy_date) & (returns.index <= sell_date)
        ]
        assert set(period.depth) == {depth}
        np.testing.assert_allclose(period.weight, weights)
        np.testing.assert_allclose(
            period.earned, weights * holding_returns[period.index].sum(), atol=1e-12
        )


def test_tuned_report_matches_metrics_recomputed_from_holdings(runs, returns):
    report = runs["tuned"]
    expected_returns = [
        returns.loc[row.date, row.held].sum() / len(row.held)
        for row in report.itertuples()
    ]
    growth = (1 + report.ret).cumprod()
    rolling_12m = report.ret.rolling(12)
    np.testing.assert_allclose(report.ret, expected_returns)
    np.testing.assert_allclose(report.market_ret, returns.mean(axis=1)[report.date])
    np.testing.assert_allclose(report.growth, growth)
    np.testing.assert_allclose(
        report.drawdown, growth / growth.cummax() - 1, atol=1e-12
    )
    np.testing.assert_allclose(
        report.rolling_sharpe, rolling_12m.mean() / rolling_12m.std() * 12**0.5
    )
    assert report.n_positions.tolist() == report.held.map(len).tolist()
    assert report.n_positions.min() >= TUNED.k


def test_later_cutoff_does_not_change_earlier_holdings(runs):
    tuned, holdout = runs["tuned"], runs["holdout"]
    assert (
        holdout.held[: len(tuned)].map(list).tolist() == tuned.held.map(list).tolist()
    )
    assert ((holdout.segment == "train") == (holdout.date <= TRAINING_CUTOFF)).all()
    assert set(holdout.overall_sharpe) == {sharpe(holdout.ret)}
    for _, segment in holdout.groupby("segment"):
        assert set(segment.segment_sharpe) == {sharpe(segment.ret)}
        assert set(segment.segment_market_sharpe) == {sharpe(segment.market_ret)}


def test_each_run_writes_expected_tables(runs, output_dir):
    tables_by_run = {
        name: {path.name for path in (output_dir / name).iterdir()} for name in runs
    }
    common_tables = {"clusters", "holdings", "returns", "market"}
    assert tables_by_run["initial"] == common_tables | {"panels", "metrics"}
    assert tables_by_run["tuned"] == common_tables | {"curves", "positions", "metrics"}
    assert tables_by_run["holdout"] == common_tables | {"panels", "holdout_metrics"}


def test_holdings_have_no_lookahead_bias(spark, training_panels, runs, output_dir):
    buy_date = runs["tuned"].buy_date.unique()[2]

    def randomize_from_buy_date(panel, column):
        noise = when(col("date") >= buy_date, rand(1))
        return panel.withColumn(column, noise.otherwise(col(column)))

    panels = adopt_panels(
        randomize_from_buy_date(training_panels.prices, "ret"),
        randomize_from_buy_date(training_panels.ratios, "pe"),
    )
    perturbed_df = backtest(
        panels, ClusterMomentum(TUNED.k, TUNED.v), Schedule(TUNED.n, 1, TUNED.f)
    ).holdings
    original_df = spark.read.parquet(str(output_dir / "tuned" / "holdings"))
    assert_same_rows(
        *(df.where(col("buy_date") <= buy_date) for df in (perturbed_df, original_df))
    )
    assert not perturbed_df.join(original_df, ["buy_date", "permno"], "anti").isEmpty()


def test_supports_five_year_lookback_and_seventy_ratios(spark):
    keys_df = spark.range(12 * 63).selectExpr(
        "id % 12 AS permno",
        "last_day(add_months(DATE '2000-01-01', int(id / 12))) AS date",
    )
    noise_sql = "hash(permno, date, {}) / 1e10"
    prices = keys_df.selectExpr(
        "*", f"IF(permno = month(date), NULL, {noise_sql.format(0)}) AS ret", "0 AS r1"
    )
    ratios = keys_df.selectExpr(
        "*", *[f"{noise_sql.format(i)} AS r{i}" for i in range(1, 71)], "1 AS sic2"
    )
    panels = adopt_panels(prices, ratios)
    holdings = backtest(panels, ClusterMomentum(1, 0.9), Schedule(n_prices=60)).holdings

    lookback = brute_force.to_pandas(prices).pivot(
        index="date", columns="permno", values="ret"
    )[:60]
    depth, members = brute_force.select_greedy_basket(
        lookback, pd.Series(0, lookback.columns)
    )
    first_holdings = holdings.where("buy_date = DATE '2005-01-31'")
    assert to_sorted_tuples(first_holdings, "depth", "permno") == [
        (depth, permno) for permno in members
    ]
    assert backtest(
        panels, ClusterMomentum(1, 0.9), Schedule(n_prices=2400)
    ).returns.isEmpty()


def test_rejects_ratio_lookback_longer_than_one(training_panels):
    with pytest.raises(ValueError, match="n_ratios must be 1"):
        backtest(
            training_panels, ClusterMomentum(3, 0.5), Schedule(n_prices=3, n_ratios=2)
        )
