"""Tests for calendar lookups and rebalance schedules."""

import re
from datetime import date, timedelta
from itertools import product

import pytest

from panelfolio.operators.calendar import (
    Calendar,
    Schedule,
    holding_periods,
    schedule_table,
)
from panelfolio.sources.storage import write_table
from panelfolio.sources.tables import create_small_table
from tests.support import month, to_sorted_tuples

MONTHS_WITH_GAPS = [month(number) for number in (1, 2, 3, 5, 6, 12, 13, 14)]
CONSECUTIVE_MONTHS = [month(number) for number in range(2, 15)]
SPARSE_MONTHS = [month(number) for number in (1, 8, 15)]


@pytest.mark.parametrize(
    "dates",
    [MONTHS_WITH_GAPS, CONSECUTIVE_MONTHS, SPARSE_MONTHS, MONTHS_WITH_GAPS[:1], []],
)
def test_lookups_match_linear_scan(spark, dates):
    days = [date(2019, 11, 1) + timedelta(days=offset) for offset in range(550)]
    date_ranges = [
        (day, day + timedelta(days=length))
        for day, length in product(days, (0, 16, 95))
    ]
    calendar = Calendar(reversed(dates))
    result_df = create_small_table(
        spark, date_ranges, "after date, through date"
    ).select(
        "*",
        calendar.count_before("after"),
        calendar.between("after", "through"),
        calendar.holds("after"),
    )
    for after, through, count, between, in_calendar in result_df.collect():
        assert in_calendar == (after in dates)
        assert count == sum(day < after for day in dates)
        assert between == [day for day in dates if after < day <= through]


def test_sparse_calendar_pushes_down_date_filter(spark, tmp_path, capsys):
    dates_df = create_small_table(
        spark, [(day,) for day in CONSECUTIVE_MONTHS], "d date"
    )
    filtered_df = write_table(dates_df, str(tmp_path / "days")).filter(
        Calendar(SPARSE_MONTHS).holds("d")
    )
    filtered_df.explain("formatted")
    assert re.search(r"PushedFilters: .*In\(d, ", capsys.readouterr().out)
    assert to_sorted_tuples(filtered_df) == [(month(8),)]


def test_holding_periods_count_calendar_dates_and_end_at_last_rebalance(spark):
    schedules = schedule_table(spark, [Schedule(n_prices=1, n_ratios=2, frequency=2)])
    periods = holding_periods(schedules, Calendar(MONTHS_WITH_GAPS))
    assert to_sorted_tuples(periods, "buy_date", "sell_date") == [
        (month(3), month(6)),
        (month(6), month(13)),
    ]


def test_schedule_buy_numbers_match_holding_periods(spark):
    calendar = Calendar(MONTHS_WITH_GAPS)
    param_grid = list(product((1, 3, 9), (1, 4), (1, 2, 6, 7), (0, 2)))
    periods = holding_periods(
        schedule_table(spark, [Schedule(*params) for params in param_grid]), calendar
    )
    expected = [
        (*params, number)
        for params in param_grid
        for number in Schedule(*params).buy_numbers(calendar)
    ]
    assert to_sorted_tuples(periods.drop("buy_date", "sell_date")) == expected


@pytest.mark.parametrize(
    "setting", [{"n_prices": 0}, {"n_ratios": -1}, {"frequency": 0}, {"phase": -1}]
)
def test_invalid_schedule_raises(setting):
    with pytest.raises(ValueError):
        Schedule(**setting)
