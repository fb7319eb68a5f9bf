"""Test the built-in jobs against hand-calculated results on a small synthetic dataset.

Month 1 is October 2016, so months 1 to 3 are the training period. Each security has a constant monthly
return, except for the overrides in ``RETURNS``. Security 4 has null ratios in month 10 and is the only
one with returns after month 12, security 5 is listed from month 2 to 11, and security 6 has no prices.
"""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from panelfolio.cli import get_builtin_jobs
from panelfolio.sources.tables import create_small_table
from tests import support
from tests.support import to_sorted_tuples

JOB_NAMES = """
    allocation_periods portfolio_turnover sector_attribution portfolio_holdout_ranks trading_cost_backtest
    leader_covariances returns_matrix_export universe_attrition cleaning_audit momentum_decile_returns
    long_short_momentum_backtest ratio_return_correlation walk_forward_selection
    sharpe_correlation_frontier lookahead_audit
""".split()

RETURNS = {
    1: dict.fromkeys(range(1, 13), 0.04) | {2: 0.13, 5: 0.10},
    2: dict.fromkeys(range(1, 13), 0.02) | {2: -0.06, 5: None},
    3: dict.fromkeys(range(1, 13), -0.03) | {11: 0.02},
    4: dict.fromkeys(range(1, 18), 0.0),
    5: dict.fromkeys(range(2, 12), 0.03),
}
SECTORS = {1: 10, 2: 10, 3: 10, 4: None, 5: 20}


def month(month_num: int) -> date:
    return support.month(month_num + 9, first_year=2016)


def make_record(
    permno: int | None, month_num: int, *values: object, loaded_in: int | None = None
) -> tuple:
    loaded_at = datetime.combine(month(loaded_in or month_num), datetime.min.time())
    return permno, f"{month(month_num):%d%b%Y}", loaded_at, *values


def make_feed_rows() -> tuple[list, list]:
    prices = [make_record(1, 3, "-0.9", 10)]
    for permno, returns in RETURNS.items():
        for month_num, ret in returns.items():
            late_load_month = 5 if (permno, month_num) in [(1, 3), (2, 3)] else None
            prices.append(
                make_record(
                    permno,
                    month_num,
                    str(ret),
                    SECTORS[permno],
                    loaded_in=late_load_month,
                )
            )
    prices += [
        make_record(None, 1, "0", 10),
        (1, "31feb2017", None, "0", 10),
        make_record(3, 80, "0", 10),
    ]
    ratio_keys = [
        (permno, month_num)
        for permno, returns in RETURNS.items()
        for month_num in returns
    ] + [(6, 1)]
    ratios = [
        make_record(*key, None if key == (4, 10) else float(key[0]))
        for key in ratio_keys
    ]
    prices, ratios = (
        [(record_id, *row) for record_id, row in enumerate(rows)]
        for rows in (prices, ratios)
    )
    return prices + prices[1:2] * 2, ratios


def make_allocation_rows() -> list[tuple]:
    positions = [
        (1, 1, 0.5),
        (1, 1, 0.5),
        (1, 3, -0.25),
        (1, 4, math.nan),
        (3, 1, 0.25),
        (3, 5, 1.0),
    ]
    rows = [(1, *row) for row in [*positions, (4, None, None), (5, 2, 1.0)]]
    for portfolio_id, permno, weight in [
        (2, 1, 1.0),
        (3, 1, 2.0),
        (4, 1, -1.0),
        (5, 4, 1.0),
    ]:
        rows += [(portfolio_id, 1, permno, weight), (portfolio_id, 5, None, None)]
    return [
        (portfolio_id, month(month_num), *position)
        for portfolio_id, month_num, *position in rows
    ]


def make_return_series_rows() -> list[tuple]:
    market = [
        [ret for returns in RETURNS.values() if (ret := returns.get(m)) is not None]
        for m in range(13)
    ]
    rows = [
        (series_id, m, beta * sum(market[m]) / len(market[m]) + alpha)
        for series_id, beta, alpha in [(1, 1, 0.2), (2, 1, 0), (3, -1, 0.1), (4, -1, 0)]
        for m in range(1, 13)
    ]
    for series_id, base_return, start_month in [
        (5, 0.0, -44),
        (6, 0.01, -44),
        (7, 0.02, -43),
    ]:
        rows += [
            (series_id, m, base_return + 0.02 * (m % 2))
            for m in range(start_month, -20)
        ]
    return [
        (series_id, month(m), ret)
        for series_id, m, ret in [*rows, (5, -20, 0.1), (5, -19, 0.2), (5, -19, 0.2)]
    ]


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory) -> dict[str, list[tuple]]:
    data_dir = tmp_path_factory.mktemp("worked")
    prices, ratios = make_feed_rows()
    base_schema = "record_id long, permno long, {} string, loaded_at timestamp_ntz"
    tables = {
        "raw_prices": (prices, f"{base_schema.format('date')}, ret string, sic2 int"),
        "raw_ratios": (ratios, f"{base_schema.format('public_date')}, bm double"),
        "allocations": (
            make_allocation_rows(),
            "portfolio_id long, buy_date date, permno long, weight double",
        ),
        "return_series": (
            make_return_series_rows(),
            "series_id long, date date, ret double",
        ),
    }
    for name, rows_and_schema in tables.items():
        create_small_table(spark, *rows_and_schema).coalesce(1).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    with ThreadPoolExecutor(5) as pool:
        outputs = pool.map(
            lambda name: to_sorted_tuples(
                get_builtin_jobs()[name](spark, str(data_dir))
            ),
            JOB_NAMES,
        )
        return dict(zip(JOB_NAMES, outputs, strict=True))


def approx_rows(*rows: tuple) -> list[tuple]:
    return [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in rows
    ]


def filter_by_key(rows: list[tuple], key: object) -> list[tuple]:
    return [row[1:] for row in rows if row[0] == key]


def test_allocation_periods(result):
    assert filter_by_key(result["allocation_periods"], 1) == [
        (month(1), month(3), 3, 0.5, -0.25),
        (month(3), month(4), 2, 1.25, 0),
        (month(4), month(5), 0, 0, 0),
    ]


def test_turnover(result):
    assert filter_by_key(result["portfolio_turnover"], 1) == [
        (month(1), 0.5, 0.25, 2, 0),
        (month(3), 1.25, 0.25, 1, 1),
        (month(4), 0, 1.25, 0, 2),
    ]


def test_trading_costs_use_drifted_weights(result):
    gross = 1 + 0.5 * 0.1752 + 0.25 * 0.0591
    turnover = (0.5 * 1.1752 / gross - 0.25) + 0.25 * 0.9409 / gross + 1
    net = [gross - 0.00075, 1.04 - turnover / 1000, 1 - 1.29 / 1.04 / 1000]
    assert filter_by_key(result["trading_cost_backtest"], 1) == approx_rows(
        (month(1), month(3), gross, 0.75, net[0], net[0]),
        (month(3), month(4), 1.04, turnover, net[1], net[0] * net[1]),
        (month(4), month(5), 1.0, 1.29 / 1.04, net[2], math.prod(net)),
    )


def test_sector_attribution(result):
    assert filter_by_key(result["sector_attribution"], 1) == approx_rows(
        (2016, "10", 4, 2, 0.085 + 0.015),
        (2016, "unknown", 2, 1, 0.0),
        (2017, "10", 1, 1, 0.01),
        (2017, "20", 1, 1, 0.03),
    )


def test_holdout_ranks_are_equal_for_ties_and_null_for_constant_returns(result):
    assert result["portfolio_holdout_ranks"] == [
        (1, 2, 2, 5.443, 2.449, 1, 3),
        (2, 2, 2, 4.627, 5.715, 2, 1),
        (3, 2, 2, 4.627, 5.715, 2, 1),
        (4, 2, 2, -4.627, -5.715, 4, 4),
        (5, 2, 2, None, None, None, None),
    ]


def test_leader_covariances_use_pairwise_complete_months(result):
    assert filter_by_key(result["leader_covariances"], month(10)) == approx_rows(
        (1, 1, 9, (0.09**2 + 0.06**2 - 0.15**2 / 9) / 8),
        (1, 2, 8, -0.09 * 0.08 / 8),
        (1, 3, 9, 0.0),
        (2, 2, 8, 0.08**2 / 8),
        (2, 3, 8, 0.0),
        (3, 3, 9, 0.0),
    )


def test_returns_matrix_has_nulls_for_missing_months_and_null_returns(result):
    rows = result["returns_matrix_export"]
    assert rows[1] == (
        2,
        month(1),
        month(12),
        12,
        11,
        [*RETURNS[2].values(), *[None] * 5],
    )
    assert rows[4] == (
        5,
        month(2),
        month(11),
        10,
        10,
        [None, *[0.03] * 10, *[None] * 6],
    )


def test_universe_attrition(result):
    first, second, *_ = result["universe_attrition"]
    assert (first, second) == (
        (month(10), 5, 1, 0, 4, 4, 0, 0),
        (month(11), 5, 0, 1, 4, 1, 1, 1),
    )


def test_cleaning_audit_accounts_for_every_row(result):
    assert result["cleaning_audit"] == [
        ("prices", "after_cutoff", 1, 1),
        ("prices", "bad_date", 1, 1),
        ("prices", "kept", 62, 5),
        ("prices", "kept_null_ret", 1, 1),
        ("prices", "no_permno", 1, 0),
        ("prices", "repeat", 2, 1),
        ("prices", "superseded", 1, 1),
        ("ratios", "incomplete", 1, 1),
        ("ratios", "kept", 62, 5),
        ("ratios", "no_prices", 1, 1),
    ]


def test_momentum_assigns_four_securities_to_distinct_deciles(result):
    assert filter_by_key(result["momentum_decile_returns"], month(11)) == approx_rows(
        (1, month(10), 1, 0.97**9, 0.02),
        (3, month(10), 1, 1.0, 0.0),
        (6, month(10), 1, 0.94 * 1.02**7, 0.02),
        (8, month(10), 1, 1.13 * 1.1 * 1.04**7, 0.04),
    )


def test_three_security_sector_has_one_long_and_one_short_position(result):
    actual = filter_by_key(result["long_short_momentum_backtest"], month(5))
    assert actual == approx_rows((month(4), 1, 0.1, -0.03, 0.13, 0.025))


def test_rank_correlation_uses_average_rank_for_tied_returns(result):
    assert filter_by_key(result["ratio_return_correlation"], month(2)) == approx_rows(
        ("bm", 4, 1 - 6 * 18 / 60)
    )
    assert filter_by_key(result["ratio_return_correlation"], month(10)) == approx_rows(
        ("bm", 5, -3.5 / 95**0.5)
    )


def test_walk_forward_selection_requires_two_years_of_returns(result):
    actual = filter_by_key(result["walk_forward_selection"], 2015)
    assert actual == approx_rows((1, 6, 24, 6.782, 0, 1.0), (2, 5, 24, 3.391, 2, 1.32))
    assert {row[0] for row in result["walk_forward_selection"]} == {2015, 2016}


def test_frontier_flags_highest_sharpe_ratio_per_correlation(result):
    actual = [
        (series_id, n_months, *rest)
        for series_id, n_months, _, *rest in result["sharpe_correlation_frontier"]
    ]
    assert actual == [
        (1, 12, 1, True),
        (2, 12, 1, False),
        (3, 12, -1, True),
        (4, 12, -1, False),
    ]


def test_point_in_time_replay_excludes_late_arriving_records_and_restatements(result):
    assert filter_by_key(result["lookahead_audit"], month(4)) == approx_rows(
        (1, 1.04 * 1.13 * 0.1, 1.04 * 1.13 * 1.04, 0.5, 1 / 3, -0.1 / 6),
        (2, None, 1.02 * 0.94 * 1.02, 0.0, 1 / 3, 0.0),
        (3, 0.97**3, 0.97**3, 0.5, 1 / 3, 0.03 / 6),
        (4, 1.0, 1.0, 0.0, 0.0, 0.0),
    )
    assert all(
        row[1] == row[2] and row[5] == 0
        for row in filter_by_key(result["lookahead_audit"], month(5))
    )
