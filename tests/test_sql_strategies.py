"""Tests for SQL strategies and the table functions that score a security's lookback windows."""

import pytest

from panelfolio import Schedule, adopt_panels, register_scorer, sql_strategy
from panelfolio.plans.backtest import compute_holdings
from panelfolio.sources.tables import create_small_table
from tests.support import month, settings, to_sorted_tuples


def test_scorer_receives_both_lookbacks_per_security_in_date_order(spark):
    rows = [
        (permno, month(i), i + permno, 10) for permno in (0, 3) for i in range(6, 0, -1)
    ]
    prices = create_small_table(
        spark, rows, "permno bigint, date date, ret double, sic2 int"
    )
    panels = adopt_panels(prices.drop("sic2"), prices.withColumnRenamed("ret", "bm"))

    def as_digits(prices, ratios) -> float:
        values = prices["ret"].to_pylist() + ratios["bm"].to_pylist()
        return float("".join(f"{value:.0f}" for value in values))

    register_scorer(spark, "as_digits", as_digits)
    sql_template = "SELECT buy_date, permno, score AS weight FROM as_digits(TABLE({lookbacks}) PARTITION BY %s)"
    valid, invalid = (
        sql_strategy(sql_template % keys) for keys in ("(buy_date, permno)", "permno")
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert to_sorted_tuples(
            compute_holdings(panels, valid, Schedule(3, 2)),
            "buy_date",
            "permno",
            "weight",
        ) == [
            (month(4), 0, 123_23),
            (month(4), 3, 456_56),
            (month(5), 0, 234_34),
            (month(5), 3, 567_67),
        ]
    with pytest.raises(Exception, match="must be partitioned by buy_date and permno"):
        compute_holdings(panels, invalid, Schedule(3, 2)).collect()


def test_unknown_table_error_includes_table_name():
    with pytest.raises(ValueError, match="but not future"):
        sql_strategy("SELECT * FROM {future}")
