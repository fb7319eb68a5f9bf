"""Scalability tests for large and skewed data: physical plan shapes and hot key handling."""

import re
from functools import partial
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    rank,
    row_number,
    spark_partition_id,
)

from panelfolio import Panels, Schedule, backtest, entire_market
from panelfolio.operators import allocations
from panelfolio.operators.allocations import Book
from panelfolio.operators.baskets import basket_statistics, basket_totals, block_pairs
from panelfolio.operators.calendar import Calendar
from panelfolio.operators.cleaning import first_sector
from panelfolio.operators.joins import BROADCAST_ROWS, join_hot, join_lookup
from panelfolio.operators.ranking import (
    WINDOW_TOP_N_LIMIT,
    with_preceding_count,
    number_rows,
    top_rows,
)
from panelfolio.operators.screening import holdout_ranks
from panelfolio.operators.snapshots import rebalance_snapshots
from panelfolio.plans import panels as panel_jobs
from panelfolio.plans.backtest import backtest_from_raw
from panelfolio.queries import market
from panelfolio.queries.inputs import read_raw_feeds
from panelfolio.sources import scratch, storage
from panelfolio.sources.scratch import materialize, get_shared_folder
from panelfolio.sources.tables import create_small_table
from tests import brute_force
from tests.support import (
    assert_same_rows,
    month,
    get_physical_plan,
    sample_dir,
    settings,
    to_sorted_tuples,
)


@pytest.fixture(scope="module")
def skewed(spark):
    """Skewed data: key 0 holds a third of the rows, and a third of all values are tied."""
    return spark.range(6000).selectExpr(
        "id",
        "IF(id % 3 = 0, 0, id % 7) AS key",
        "IF(id % 9 < 3, 0, pmod(hash(id), 500)) AS value",
    )


@pytest.fixture
def many_tasks(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def test_row_numbers_are_exact_across_partitions(skewed, many_tasks):
    order_by = [desc("value"), "id"]
    window = Window.partitionBy("key")
    expected = skewed.select(
        "id",
        row_number().over(window.orderBy(*order_by)).alias("place"),
        count("*").over(window).alias("group_size"),
    )
    assert_same_rows(
        number_rows(skewed, ["key"], order_by).select(expected.columns), expected
    )
    top_n_df = top_rows(skewed, ["key"], order_by, WINDOW_TOP_N_LIMIT + 1).select(
        "id", "place"
    )
    assert_same_rows(
        top_n_df,
        expected.where(col("place") <= WINDOW_TOP_N_LIMIT + 1).drop("group_size"),
    )


def test_tied_ranks_are_exact_across_partitions(skewed, many_tasks):
    preceding_count = rank().over(Window.partitionBy("key").orderBy("value")) - 1
    expected = skewed.select("key", "value", preceding_count.alias("ahead")).distinct()
    actual = with_preceding_count(
        skewed.groupBy("key", "value").count(), ["key"], ["value"], "count"
    )
    assert_same_rows(actual.select(expected.columns), expected)


def test_small_top_n_limit_is_applied_before_shuffle(skewed):
    plan = get_physical_plan(
        top_rows(skewed, ["key"], ["value", "id"], WINDOW_TOP_N_LIMIT - 1)
    )
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize(
    "join", [partial(join_lookup, size=BROADCAST_ROWS + 1), join_hot]
)
def test_join_is_salted_when_lookup_is_too_large_to_broadcast(
    spark, skewed, as_if_large, join
):
    lookup_df = spark.range(5).selectExpr("id AS key", "id * 10 AS label")
    joined_df = join(skewed, lookup_df, ["key"], spread_by="id", how="left")
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", "left"))
    hot_key_partitions = (
        joined_df.withColumn("task", spark_partition_id())
        .where("key = 0")
        .select("task")
    )
    assert hot_key_partitions.distinct().count() > 4


@pytest.fixture
def as_if_large(spark):
    """Use Spark's default AQE skew handling, with thresholds low enough for small tables to trigger it."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.shuffle.partitions": "40",
    }
    with settings(spark, conf):
        yield


@pytest.fixture(scope="module")
def crowded(spark):
    """Skewed allocations and their panels: portfolio 0 and security 0 each have a third of all positions."""
    allocations_df = spark.range(90_000).select(
        expr("IF(id % 3 = 1, 0, id + 1) AS portfolio_id"),
        explode(lit([month(2), month(3)])).alias("buy_date"),
        expr("IF(id % 3 = 0, 0, id) AS permno"),
        lit(2.0).alias("weight"),
    )
    calendar = Calendar([month(1), month(3)])
    prices = spark.range(90_000).select(
        col("id").alias("permno"), explode(lit(list(calendar.dates))).alias("date")
    )
    prices = prices.withColumns({"ret": lit(0.25), "sic2": lit(1)})
    return allocations_df, Panels(prices, prices.drop("ret"), calendar, calendar)


def get_skew_join_keys(df) -> list[str]:
    """Execute the DataFrame and return the first join key of each join where AQE split a skewed partition."""
    df.toArrow()
    return re.findall(r"Join\(skew=true\) \[(?:\w+\()*(\w+)#", get_physical_plan(df))


def test_hot_portfolio_key_triggers_skew_join(crowded, as_if_large, monkeypatch):
    def materialize_except_holdings(df, label):
        return df if label == "holdings" else materialize(df, label)

    monkeypatch.setattr(allocations, "materialize", materialize_except_holdings)
    assert get_skew_join_keys(Book.of(crowded[0]).holdings) == ["portfolio_id"]


def test_hot_security_key_triggers_skew_join(crowded, as_if_large):
    book, panels = Book.of(crowded[0]), crowded[1]
    return_counts = (
        book.returns(panels.prices, panels.price_dates).groupBy("ret").count()
    )
    assert get_skew_join_keys(return_counts) == ["permno"]
    assert to_sorted_tuples(return_counts) == [(0.5, 60_000), (15_000, 1)]
    sectors = first_sector(panels.prices)
    attribution_df = allocations.sector_attribution(
        book, panels.prices, panels.calendar, sectors
    )
    assert get_skew_join_keys(attribution_df) == ["permno", "permno"]
    assert get_skew_join_keys(allocations.historical_sharpe(crowded[0], panels, 2)) == [
        "permno"
    ]


def test_null_sharpe_ratio_hot_key_triggers_skew_join(spark, as_if_large):
    portfolios = spark.range(60_000).selectExpr(
        "id", "IF(id % 3 = 0, 0D, id / 7) AS actual"
    )
    returns = portfolios.select(
        "*", explode(lit([month(i) for i in range(1, 5)])).alias("date")
    )
    returns = returns.withColumn("ret", expr("actual * (1 + month(date) * sin(id))"))
    assert {"train_sharpe", "test_sharpe"} <= set(
        get_skew_join_keys(holdout_ranks(returns, ["id"], month(2)))
    )


def test_large_basket_with_long_lookback_is_aggregated_across_partitions(
    spark, many_tasks
):
    rng = np.random.default_rng(0)
    returns = np.where(
        rng.random((401, 60)) < 0.1, np.nan, rng.normal(0.01, 0.05, (401, 60))
    )
    returns[400, 1:] = np.nan
    rows = [
        (i // 399, np.where(np.isnan(row), None, row)) for i, row in enumerate(returns)
    ]
    totals = basket_totals(
        create_small_table(spark, rows, "basket int, returns array<double>"),
        ["basket"],
        60,
    )
    totals = materialize(totals, "totals")
    actual = to_sorted_tuples(
        basket_statistics(totals, ["basket"], 60, block_patterns=50),
        "n_members",
        "sharpe",
    )
    expected = brute_force.basket_sharpe(pd.DataFrame(returns[:399].T))
    assert actual == [(2, None), (399, pytest.approx(expected))]
    pairs = block_pairs(
        totals.where("basket = 0"), ["basket"], count("*").alias("series"), 50
    )
    sizes, partition_ids = zip(
        *pairs.select("series", spark_partition_id()).collect(), strict=True
    )
    assert len(sizes) == 64 and max(sizes) < 80 and len(set(partition_ids)) == 8


def test_price_panel_is_parsed_and_sorted_once_into_date_clustered_files(
    spark, tmp_path, monkeypatch
):
    plans, write_table = [], storage.write_table

    def capture_plan_and_write(df, path):
        plans.append(get_physical_plan(df))
        return write_table(df, path)

    for module in (scratch, panel_jobs):
        monkeypatch.setattr(module, "write_table", capture_plan_and_write)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        panel_jobs.store_price_panel(
            read_raw_feeds(spark, sample_dir("sf0.01"))[0], str(tmp_path / "prices")
        )
    plan_text = "\n".join(plans)
    assert (plan_text.count("raw_prices.parquet"), plan_text.count("Sort")) == (1, 1)
    files = tmp_path.glob("prices/*.parquet")
    date_stats = [
        pq.read_metadata(file).row_group(0).column(1).statistics for file in files
    ]
    assert (
        len(date_stats) == 8
        and sum(stats.min <= month(6) <= stats.max for stats in date_stats) <= 2
    )


def test_market_returns_prunes_columns_and_aggregates_before_shuffle(spark):
    plan = get_physical_plan(market.market_returns(spark, sample_dir("sf0.001")))
    assert (
        "ReadSchema: struct<record_id:bigint,permno:bigint,date:string,ret:string>"
        in plan
    )
    assert "partial_max_by" in plan
    assert "SortAggregate" not in plan


def test_snapshots_avoid_python_udfs_range_joins_and_windows_partitioned_by_month(
    training_panels,
):
    plan = get_physical_plan(
        rebalance_snapshots(training_panels, [Schedule(9, 3, 2)]).securities
    )
    assert not re.search("Python|Arrow|NestedLoop|Cartesian", plan)
    assert set(re.findall(r"windowspecdefinition\((\w+)#", plan)) == {"permno"}


def test_spark_job_count_does_not_grow_with_rebalances(spark, training_panels):
    sc = spark.sparkContext

    def count_jobs(frequency: int) -> int:
        sc.setLocalProperty("spark.jobGroup.id", f"every {frequency}")
        try:
            backtest(training_panels, entire_market, Schedule(frequency=frequency))
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(f"every {frequency}"))

    assert 0 < count_jobs(1) <= count_jobs(20)


@pytest.fixture
def shared(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path / "shared")}):
            yield tmp_path / "shared"


def test_intermediate_tables_are_written_to_checkpoint_dir(spark, shared):
    materialized_df = materialize(spark.range(3), "numbers")
    assert materialized_df.count() == 3
    assert all(str(shared) in path for path in materialized_df.inputFiles())


def test_completed_job_cleans_up_only_its_own_intermediate_tables(
    spark, shared, tmp_path
):
    materialize(spark.range(3), "numbers")
    paths_before = set(shared.rglob("*"))
    feeds = read_raw_feeds(spark, sample_dir("sf0.001"))
    result = backtest_from_raw(*feeds, entire_market, Schedule(), str(tmp_path / "run"))
    assert set(shared.rglob("*")) == paths_before
    assert not result.returns.isEmpty()


def test_cluster_without_checkpoint_dir_raises():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=sc, conf={}))
