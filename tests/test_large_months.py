"""Clustering, ranking and peer search scale to months with many securities without copying data per pass or fit."""

from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, expr, lit, sin

from panelfolio import ClusterMomentum, Panels, Schedule
from panelfolio.kernels.bounds import BoundedPoints
from panelfolio.kernels.cluster_model import FitConfig
from panelfolio.kernels.kmeans import nearest, squared_distances
from panelfolio.operators import clustering, peers, selection, trials
from panelfolio.operators.calendar import Calendar
from panelfolio.operators.cluster_quality import cluster_count_curve, cluster_stability
from panelfolio.operators.features import feature_vectors
from panelfolio.operators.snapshots import rebalance_snapshots
from panelfolio.plans.backtest import compute_holdings
from panelfolio.sources.scratch import materialize
from panelfolio.sources.tables import create_small_table
from panelfolio.study import Parameters
from tests.support import assert_same_rows, month, to_sorted_tuples


def test_trial_batch_keeps_top_k_per_cluster_and_increases_depth_when_needed(
    training_panels, monkeypatch
):
    sizes_and_depths = []

    def spy_leaders(scored, keys, group, depth, original=selection.leaders):
        sizes_and_depths.append(
            (
                scored.groupBy(*keys, group).count().agg({"count": "max"}).first()[0],
                depth,
            )
        )
        return original(scored, keys, group, depth)

    expected = compute_holdings(
        training_panels, ClusterMomentum(3, 0.8), Schedule(6, 1, 4)
    )
    monkeypatch.setattr(selection, "leaders", spy_leaders)
    monkeypatch.setattr(
        trials, "select_among", partial(selection.select_among, first_depth=2)
    )
    _, holdings = trials.TrialRunner(training_panels).periods_and_holdings(
        {1: Parameters(6, 4, 0.8, 3)}
    )
    assert sizes_and_depths[:2] == [(2, 2), (16, 16)]
    assert_same_rows(holdings.drop("run_id"), expected.select(holdings.columns[1:]))


@pytest.mark.parametrize(
    ("width", "n_centres"), [(1, 1), (1, 40), (1, 300), (3, 40), (3, 300)]
)
def test_nearest_breaks_ties_by_lowest_centre_index_on_large_input(width, n_centres):
    rng = np.random.default_rng(0)
    points = rng.integers(-200, 200, (5000, width)).astype(float)
    centres = np.unique(points[:n_centres], axis=0)
    np.testing.assert_array_equal(
        nearest(points, centres), squared_distances(points, centres).argmin(axis=1)
    )


@pytest.fixture
def large_panels(spark, monkeypatch):
    """Build six months of 101,000 securities in three clusters, and make passes over materialized labels fail."""
    monkeypatch.setattr(clustering, "PointBlocks", None)
    months = Calendar(map(month, range(1, 7)))
    base_df = spark.range(101_000).select(
        col("id").alias("permno"), explode(lit(list(months.dates))).alias("date")
    )
    ratios = base_df.selectExpr("*", "permno % 3 * 5D AS bm", "10 AS sic2")
    return Panels(base_df.withColumn("ret", sin("permno")), ratios, months, months)


def test_strategy_clusters_large_months_without_a_job_per_pass(large_panels):
    scored = ClusterMomentum(3, 0.9).score(
        rebalance_snapshots(large_panels, [Schedule()])
    )
    assert to_sorted_tuples(scored.groupBy(expr("cluster = permno % 3")).count()) == [
        (True, 4 * 101_000)
    ]


@pytest.fixture
def large_points(large_panels):
    return clustering.points_by_date(feature_vectors(large_panels.ratios, ["bm"]))


def test_point_replication_does_not_grow_with_number_of_fits(large_points, monkeypatch):
    task_counts = []
    monkeypatch.setattr(
        clustering,
        "_fit_in_tasks",
        lambda _, tasks: task_counts.append(len(tasks)) or [],
    )
    for n_fits in (64, 640):
        clustering.fit_clusters(
            large_points,
            lambda _, n=n_fits: [FitConfig(2, seed=seed) for seed in range(n)],
        )
    assert task_counts[0] == task_counts[1] < 64


@pytest.mark.parametrize("scale", [1e-9, 1.0, 1e9])
def test_compressed_labels_use_three_bytes_per_point_and_keep_bounds_conservative(
    scale,
):
    values = np.random.default_rng(0).normal(size=(1000, 3)) * scale
    points = BoundedPoints(values, np.arange(1000))
    points.labels(values[:50])
    compressed = points.known.narrowed()
    assert compressed.labels.nbytes + compressed.clearances.nbytes == 3000
    np.testing.assert_array_equal(compressed.widened().labels, points.known.labels)
    assert (compressed.widened().clearances <= points.known.clearances).all()


def test_cluster_count_curve_does_not_materialize_labels_per_pass(large_points):
    curve = cluster_count_curve(large_points, 2, [2, 5], 0.9)
    actual = to_sorted_tuples(
        curve.selectExpr("k", "n_securities", "n_clusters", "within_ss > 0")
    )
    assert actual == [(2, 101_000, 2, True)] * 6 + [(5, 101_000, 3, False)] * 6


def test_peer_search_materializes_features_only_for_points_probing_other_cells(
    spark, monkeypatch
):
    materialized = []

    def spy_materialize(df, label):
        materialized.append(materialize(df, label))
        return materialized[-1]

    monkeypatch.setattr(peers, "materialize", spy_materialize)
    features = np.random.default_rng(0).normal(size=(2000, 2))
    rows = [
        (month(1), *id_and_vector) for id_and_vector in enumerate(features.tolist())
    ]
    vectors = create_small_table(
        spark, rows, "date date, permno bigint, features array<double>"
    )
    actual = peers.nearest_peers(vectors, reach=1, cell_points=700)
    expected = squared_distances(features, features).argsort(axis=1)[:, 1:6]
    assert [
        row[2] for row in to_sorted_tuples(actual, "permno", "place", "peer_permno")
    ] == expected.ravel().tolist()
    vector_counts = [
        df.filter("features IS NOT NULL").count()
        for df in materialized
        if "features" in df.columns
    ]
    assert 0 < sum(vector_counts) < 500


def test_cluster_stability_does_not_materialize_labels_per_pass(
    large_panels, large_points
):
    clusters = clustering.assign_clusters(large_points, FitConfig(15, 0.9))
    stability = cluster_stability(clusters, large_panels.calendar)
    assert to_sorted_tuples(stability, "n_common", "agreement") == [(101_000, 1.0)] * 5
