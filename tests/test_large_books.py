"""Portfolios with many positions need few shuffles and give the same results under any partitioning."""

import pytest
from pyspark.sql.functions import explode, expr, lit, spark_partition_id

from panelfolio import asof_join
from panelfolio.operators import allocations, joins, portfolio, snapshots
from panelfolio.queries import portfolios, portfolios_sql, streams, streams_sql
from panelfolio.sources.scratch import materialize
from tests.support import (
    assert_same_rows,
    month,
    get_physical_plan,
    run_sql,
    to_sorted_tuples,
)


@pytest.mark.parametrize(
    ("n_securities", "n_rows", "most_tasks"), [(1000, 100_000, 1), (100, 500, 3)]
)
def test_join_within_months_colocates_portfolios_and_splits_skewed_security(
    spark, monkeypatch, n_securities, n_rows, most_tasks
):
    monkeypatch.setattr(joins, "PART_SECURITIES", n_securities)
    monkeypatch.setattr(joins, "PART_ROWS", n_rows)
    dates = explode(lit([month(1), month(2), None])).alias("date")
    permno = expr("int(nullif(IF(id % 3 = 0, 0, id % 301), 5)) AS permno")
    positions = spark.range(6000).select("id", expr("id % 50 AS owner"), permno, dates)
    panel = spark.range(250).select(
        expr("nullif(id, 5) AS permno"), dates, expr("nullif(id, 7) AS v")
    )
    joined = joins.join_within_months(positions, panel, ["owner"])
    assert_same_rows(
        joined, positions.join(panel, ["permno", "date"]).select(joined.columns)
    )
    with_partition_id = joined.withColumn("task", spark_partition_id()).toPandas()
    assert (
        with_partition_id.groupby(["owner", "date"]).task.nunique().max() == most_tasks
    )
    assert with_partition_id.task.value_counts().max() < 2 * n_rows


def test_asof_join_without_value_columns_does_not_shuffle_after_sort(spark):
    left_df = spark.range(100).selectExpr("id", "id % 2 AS key", "id AS asked")
    joined = asof_join(
        left_df,
        spark.sql("SELECT 1L AS key, 95L AS dated"),
        ["key"],
        "asked",
        "dated",
        "id",
    )
    assert "hashpartitioning(key" not in get_physical_plan(joined)
    assert to_sorted_tuples(joined.dropna(), "id", "dated") == [(97, 95), (99, 95)]


@pytest.mark.parametrize("lane_rows", [3, 10_000])
def test_trading_cost_backtest_materializes_positions_once(
    spark, awkward_dir, monkeypatch, lane_rows
):
    position_table_labels = []

    def spy_materialize(df, label):
        position_table_labels.extend([label] if "permno" in df.columns else [])
        return materialize(df, label)

    monkeypatch.setattr(allocations, "materialize", spy_materialize)
    monkeypatch.setattr(allocations, "LANE_ROWS", lane_rows)
    expected = run_sql(awkward_dir, portfolios_sql.TRADING_COST_BACKTEST)
    assert_same_rows(portfolios.trading_cost_backtest(spark, awkward_dir), expected)
    assert position_table_labels == ["holdings"]


def test_streaming_returns_use_join_within_months_for_large_portfolios(
    spark, awkward_dir, monkeypatch
):
    partition_keys = []

    def spy_join(df, panel, spread_by):
        partition_keys.append(spread_by[0])
        return joins.join_within_months(df, panel, spread_by)

    monkeypatch.setattr(portfolio, "join_within_months", spy_join)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    expected = run_sql(awkward_dir, streams_sql.STREAM_PORTFOLIO_RETURNS)
    assert_same_rows(streams.stream_portfolio_returns(spark, awkward_dir), expected)
    assert set(partition_keys) == {"portfolio_id"}


def test_factor_portfolios_share_one_panel_shuffle(spark, awkward_dir, monkeypatch):
    has_shuffle = []

    def spy_matched_histories(*args, original=snapshots.matched_histories):
        has_shuffle.append("Exchange" in get_physical_plan(original(*args)))
        return original(*args)

    monkeypatch.setattr(snapshots, "matched_histories", spy_matched_histories)
    portfolios.portfolio_factor_alpha(spark, awkward_dir)
    assert has_shuffle == [False] * 3
