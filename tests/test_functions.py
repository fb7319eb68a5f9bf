"""Tests for parsing and other column expressions. The malformed inputs are synthetic."""

from datetime import date, datetime
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import array, col

from panelfolio.functions import statistics
from panelfolio.functions.numeric import round_for_comparison, finite, round_metric
from panelfolio.functions.parsing import (
    coerce_number,
    legacy_number,
    parse_month_end,
    parse_date,
    parse_digits,
)
from panelfolio.functions.vectors import compound_array_returns
from panelfolio.sources.tables import create_small_table
from tests.support import records


def evaluate(spark, expression, values, data_type="string") -> list:
    df = create_small_table(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def test_parse_month_end_returns_last_day_of_month(spark):
    expected = {
        "30dec2016": date(2016, 12, 31),
        "1DEC2016": date(2016, 12, 31),
        "  29Feb2020 ": date(2020, 2, 29),
        "01feb2019": date(2019, 2, 28),
    }
    assert evaluate(spark, parse_month_end("x"), expected) == list(expected.values())


def test_parse_month_end_returns_null_for_invalid_dates(spark):
    inputs = [
        "31feb2015",
        "00jan2014",
        "2016-03-31",
        "31mar16",
        "30june2020",
        "1jan0000",
        "1jan2020\n",
    ]
    assert set(evaluate(spark, parse_month_end("x"), [*inputs, "", None])) == {None}


def test_parse_date_matches_strptime(spark):
    def parse_with_strptime(text: str) -> date | None:
        try:
            return datetime.strptime(text, "%d%b%Y").date()
        except ValueError:
            return None

    days = [*map(str, range(33)), "00", "01", "09", "99"]
    months = "jan FEB Mar apr mAy jun jul aug sep oct nov dec anf xyz".split()
    years = ["0001", "0999", "1900", "2000", "2015", "2016", "9999"]
    inputs = list(map("".join, product(days, months, years)))
    assert evaluate(spark, parse_date("x"), inputs) == list(
        map(parse_with_strptime, inputs)
    )


def test_coerce_number_accepts_missing_leading_zero(spark):
    expected = {
        ".05": 0.05,
        "-.02": -0.02,
        "1.25": 1.25,
        "5.": 5,
        " +0.5 ": 0.5,
        "9.5E-06": 9.5e-6,
    }
    assert evaluate(spark, coerce_number("x"), expected) == list(expected.values())


def test_coerce_number_returns_null_for_invalid_input(spark):
    inputs = [
        "C",
        "NaN",
        "inf",
        "1d",
        ".04f",
        "0x1p-3",
        "0,05",
        "−.02",
        "０.５",
        ".",
        "1e999",
        "1\n",
        None,
    ]
    assert set(evaluate(spark, coerce_number("x"), inputs)) == {None}


def test_legacy_number_reproduces_legacy_decimal_parsing(spark):
    expected = {
        ".05": 0.05,
        "1.25": 10.25,
        "-1.0": -10,
        "9.5e-06": 9.05e-5,
        ".": 0,
        "C": None,
    }
    assert evaluate(spark, legacy_number("x"), expected) == list(expected.values())


def test_parse_digits_accepts_only_digits_up_to_max_length(spark):
    expected = {"007": 7, "999": 999, "1000": None, "+1": None, "1.0": None, "": None}
    assert evaluate(spark, parse_digits(col("x"), 3), expected) == list(
        expected.values()
    )


def test_nan_and_infinity_become_null(spark):
    values = [1.5, float("nan"), float("inf"), -float("inf"), None]
    assert evaluate(spark, finite("x"), values, "double") == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_round_metric_rounds_half_to_even(spark):
    assert evaluate(spark, round_metric("x"), [0.0625, 0.1875], "double") == [
        0.062,
        0.188,
    ]


def test_round_for_comparison_ignores_floating_point_error(spark):
    noisy, exact, larger = evaluate(
        spark, round_for_comparison("x"), [0.1 + 0.2, 0.3, 0.3 + 1e-11], "double"
    )
    assert noisy == exact < larger


def test_compounding_skips_nulls_and_does_not_clip_losses(spark):
    lookbacks = [[0.1, None, 0.5], [None, None, None], [-1.5, 1.0]]
    growth = evaluate(spark, compound_array_returns("x", 3), lookbacks, "array<double>")
    assert growth == pytest.approx([1.65, 1, -1])


def test_moments_match_pandas_including_short_and_constant_series(spark):
    noise = np.random.default_rng(0).normal(0.01, 0.1, 30).tolist()
    return_series = [
        noise,
        noise[:1],
        noise[:2],
        noise[:3],
        [*noise[:4], None],
        [0.5] * 7,
        [None],
    ]
    rows = [
        (series_id, ret)
        for series_id, returns in enumerate(return_series)
        for ret in returns
    ]
    moments = array(
        statistics.return_std(), statistics.return_skew(), statistics.return_kurtosis()
    )
    actual = records(
        create_small_table(spark, rows, "id int, ret double")
        .groupBy("id")
        .agg(moments),
        "id",
    )
    for series_id, returns in enumerate(return_series):
        expected = pd.Series(returns, dtype=float).agg(["std", "skew", "kurt"])
        np.testing.assert_allclose(
            np.array(actual[series_id][1], dtype=float), expected
        )


def test_sharpe_is_null_for_constant_series_across_partitions(spark):
    constant_df = spark.range(0, 1000, numPartitions=7).selectExpr("0.1D AS ret")
    assert tuple(
        constant_df.agg(statistics.return_std(), statistics.annual_sharpe()).first()
    ) == (0, None)
