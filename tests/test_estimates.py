"""Tests that sketch and bootstrap estimates stay within their error bounds."""

from datetime import date

import numpy as np
import pytest

from panelfolio.operators.allocations import distinct_holdings
from panelfolio.operators.exploration import ratio_quantiles, return_quantiles
from panelfolio.queries import fundamentals, market, portfolios, series, shared_sql
from tests.brute_force import to_pandas
from tests.support import assert_same_rows, run_sql, sample_dir, to_sorted_tuples


def assert_near_percentile(
    values: np.ndarray, percent: int, count: int, estimate: float
) -> None:
    assert count == len(values)
    assert estimate in values
    assert (values < estimate).sum() <= (percent / 100 + 0.001) * count + 1
    assert (values <= estimate).sum() >= (percent / 100 - 0.001) * count - 1


def test_return_quantiles_cover_every_month_with_returns(spark, awkward_dir):
    reference = run_sql(
        awkward_dir, shared_sql.build_query(shared_sql.prices(), "FROM prices")
    )
    by_date = reference.to_pandas().dropna(subset="ret").groupby("date").ret
    actual = to_sorted_tuples(market.approx_return_quantiles(spark, awkward_dir))
    assert len(actual) == 7 * by_date.ngroups
    for day, *estimate in actual:
        assert_near_percentile(by_date.get_group(day).to_numpy(), *estimate)


def test_ratio_quantiles_cover_each_year_and_overall_rollup(spark, awkward_dir):
    unpivot_sql = """SELECT ratio, unnest([year(date)::VARCHAR, 'all']) AS span, all_ratios[entry] AS x
               FROM ratio_winners, ratio_names WHERE x IS NOT NULL"""
    reference = run_sql(
        awkward_dir, shared_sql.build_query(shared_sql.LATEST_RATIOS, unpivot_sql)
    )
    by_span = reference.to_pandas().groupby(["ratio", "span"]).x
    actual = to_sorted_tuples(fundamentals.approx_ratio_quantiles(spark, awkward_dir))
    assert len(actual) == 5 * by_span.ngroups
    for ratio, span, *estimate in actual:
        assert_near_percentile(by_span.get_group((ratio, span)).to_numpy(), *estimate)


def test_quantiles_stay_within_error_bounds_after_sketch_compression(spark):
    n_rows = 600_000
    panel = spark.range(n_rows).selectExpr(
        "make_date(2010 + int(id % 3), 1, 31) AS date",
        f"double(id * 7919 % {n_rows}) AS ret",
        "double(NULL) AS empty",
    )
    values = np.arange(n_rows) * 7919 % n_rows
    for day, *estimate in to_sorted_tuples(return_quantiles(panel, [1, 50, 99])):
        assert_near_percentile(values[day.year - 2010 :: 3], *estimate)
    overall = to_sorted_tuples(
        ratio_quantiles(panel, ["ret", "empty"], [1, 50, 99]).where("span = 'all'")
    )
    assert [ratio for ratio, *_ in overall] == ["ret"] * 3
    for _, _, *estimate in overall:
        assert_near_percentile(values, *estimate)


def test_approx_distinct_holdings_are_close_to_exact_counts(spark):
    expected = run_sql(
        sample_dir("sf0.01"),
        """SELECT portfolio_id, coalesce(year(buy_date)::VARCHAR, 'all') AS span,
                  min(buy_date) AS first_buy_date, max(buy_date) AS last_buy_date,
                  count(DISTINCT permno) AS n_securities
           FROM allocations WHERE permno IS NOT NULL
           GROUP BY portfolio_id, ROLLUP (year(buy_date)) ORDER BY ALL""",
    )
    actual = portfolios.approx_distinct_holdings(spark, sample_dir("sf0.01"))
    actual = actual.orderBy("portfolio_id", "span").toArrow()
    assert_same_rows(
        actual.drop_columns("n_securities"), expected.drop_columns("n_securities")
    )
    np.testing.assert_allclose(
        actual["n_securities"], expected["n_securities"], rtol=0.05
    )


def test_distinct_holdings_of_high_cardinality_portfolio(spark):
    allocations_df = spark.range(400_000).selectExpr(
        "1 AS portfolio_id",
        "make_date(2010 + int(id / 200000), 6, 1) AS buy_date",
        "id % 300000 AS permno",
    )
    actual = to_sorted_tuples(
        distinct_holdings(allocations_df), "span", "last_buy_date", "n_securities"
    )
    assert actual == [
        ("2010", date(2010, 6, 1), pytest.approx(200_000, rel=0.05)),
        ("2011", date(2011, 6, 1), pytest.approx(200_000, rel=0.05)),
        ("all", date(2011, 6, 1), pytest.approx(300_000, rel=0.05)),
    ]


def test_sharpe_intervals_match_reference_bootstrap_percentiles(spark, awkward_dir):
    reference = run_sql(
        awkward_dir, shared_sql.build_query(shared_sql.SERIES, "FROM series")
    ).to_pandas()
    returns_by_series = {
        series_id: ret.to_numpy()
        for series_id, ret in reference.dropna().groupby("series_id").ret
    }
    intervals = series.bootstrap_sharpe_interval(spark, awkward_dir)
    actual = to_pandas(intervals)
    assert set(actual.series_id) == {
        key for key, ret in returns_by_series.items() if len(ret) >= 12 and np.ptp(ret)
    }
    for row in actual.itertuples():
        returns = returns_by_series[row.series_id]
        resamples = np.random.default_rng(9).choice(returns, (20_000, len(returns)))
        resamples = resamples[np.ptp(resamples, axis=1) > 0]
        sharpe_ratios = resamples.mean(axis=1) / resamples.std(axis=1, ddof=1) * 12**0.5
        bounds = np.percentile(sharpe_ratios, [2, 8, 92, 98]) + [
            -1e-9,
            1e-9,
            -1e-9,
            1e-9,
        ]
        assert bounds[0] <= row.sharpe_low <= bounds[1]
        assert bounds[2] <= row.sharpe_high <= bounds[3]
        assert row.sharpe == pytest.approx(
            returns.mean() / returns.std(ddof=1) * 12**0.5
        )
    assert_same_rows(intervals, series.bootstrap_sharpe_interval(spark, awkward_dir))
