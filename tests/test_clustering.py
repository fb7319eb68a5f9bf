"""Tests for feature vectors, PCA and clustering, in both single-task and distributed modes."""

import numpy as np
import pandas as pd
import pytest

from panelfolio.kernels.arrays import to_matrix
from panelfolio.kernels.cluster_model import FitConfig
from panelfolio.operators.clustering import (
    TASK_POINTS,
    cluster_labels,
    fit_clusters,
    plan_fit_tasks,
)
from panelfolio.operators.features import (
    feature_vectors,
    compute_covariance_stats,
    reduce_features,
)
from panelfolio.sources.scratch import materialize
from panelfolio.sources.tables import create_small_table
from tests import brute_force
from tests.support import month, records, settings

POINT_SCHEMA = "group int, point_id long, history int, features array<double>"
FIT_CONFIGS = [
    FitConfig(6, 0.9),
    FitConfig(4, 0.3, min_history=1),
    FitConfig(2, 0.5, min_history=99),
    FitConfig(3),
]
BLOBS, HOT_VECTOR, RARE_POINTS, ALL_EQUAL, SINGLE = range(5)


@pytest.fixture(scope="module")
def points(spark):
    rng = np.random.default_rng(3)
    blobs = rng.normal(size=(8, 4))[rng.integers(8, size=3000)] + rng.normal(
        0, 0.5, (3000, 4)
    )
    groups = {
        BLOBS: blobs,
        HOT_VECTOR: np.vstack([blobs[:1000], np.tile(blobs[0], (1000, 1))]),
        RARE_POINTS: np.vstack([np.full((2000, 4), 0.1), blobs[:4]]),
        ALL_EQUAL: np.full((700, 4), 0.1),
        SINGLE: blobs[:1],
    }
    rows = [
        (group, point_id, (point_id + 1) % 2, vector.tolist())
        for group, vectors in groups.items()
        for point_id, vector in enumerate(vectors)
    ]
    return create_small_table(spark, rows, POINT_SCHEMA)


def labelled(points, configs, task_points) -> pd.DataFrame:
    models = fit_clusters(points, lambda _: configs, task_points)
    labelled_pdf = brute_force.to_pandas(
        points.withColumn("labels", cluster_labels(models))
    )
    return labelled_pdf.sort_values(["group", "point_id"], ignore_index=True)


@pytest.fixture(
    scope="module", params=[TASK_POINTS, 200], ids=["in one task", "over many tasks"]
)
def clustered(request, points) -> tuple[pd.DataFrame, int]:
    return labelled(points, FIT_CONFIGS, request.param), request.param


def test_feature_vectors_are_l2_normalized(spark):
    rows = [(1, 3.0, 4), (2, 0.0, 0), (3, 1e200, 5), (4, 1.0, None)]
    df = create_small_table(spark, rows, "permno long, pe double, sic2 int")
    actual = records(feature_vectors(df, ["pe"]), "permno")
    assert sorted(actual) == [1, 2, 3]
    assert (actual[1].norm, actual[1].features) == (5, [0.6, 0.8])
    assert (actual[2].norm, actual[2].features) == (0, [0, 0])
    assert actual[3].features == pytest.approx([1, 0])


def test_pca_scores_are_centred_per_date(spark):
    first_month_vectors = [[13.0, 10.0], [7.0, 10.0], [10.0, 11.0], [10.0, 9.0]]
    rows = [
        (permno, month(1), vector) for permno, vector in enumerate(first_month_vectors)
    ]
    rows += [(permno, month(2), [0.1, 0.7]) for permno in range(4, 40)]
    vectors = create_small_table(
        spark, rows, "permno long, date date, features array<double>"
    )
    reduced = records(reduce_features(vectors, variance=0.5), "permno")
    scores = [reduced[permno].scores for permno in range(4)]
    np.testing.assert_allclose(scores, [[3], [-3], [0], [0]], atol=1e-12)
    assert reduced[0].explained == pytest.approx(0.9)
    assert (reduced[4].n_components, reduced[4].scores, reduced[4].explained) == (
        0,
        [],
        None,
    )
    assert (
        records(reduce_features(vectors, variance=0.95), "permno")[0].n_components == 2
    )


@pytest.mark.parametrize("group", [BLOBS, HOT_VECTOR, RARE_POINTS])
@pytest.mark.parametrize("slot", [0, 1, 3])
def test_clusters_converge_with_low_inertia_and_are_numbered_by_min_point_id(
    clustered, group, slot
):
    labelled_pdf = clustered[0]
    config = FIT_CONFIGS[slot]
    members = labelled_pdf[
        (labelled_pdf.group == group) & (labelled_pdf.history >= config.min_history)
    ]
    features = np.stack(members.features)
    labels = np.stack(members.labels)[:, slot]
    scores = (
        brute_force.compute_pca_scores(features, config.variance)[0]
        if config.variance
        else features
    )

    n_distinct = len(np.unique(features, axis=0))
    assert pd.unique(labels).tolist() == list(range(min(config.n_clusters, n_distinct)))
    assert len(np.unique(np.column_stack([features, labels]), axis=0)) == n_distinct
    inertia, misassigned_fraction = brute_force.clustering_error(scores, labels)
    assert misassigned_fraction <= 0.01
    assert (
        inertia
        <= 1.5 * brute_force.best_kmeans_inertia(scores, config.n_clusters) + 1e-12
    )


def test_identical_points_form_one_cluster_and_short_histories_are_unassigned(
    clustered,
):
    labelled_pdf = clustered[0]
    labels = np.stack(labelled_pdf.labels)
    assert (labels[labelled_pdf.group.isin([ALL_EQUAL, SINGLE])][:, [0, 3]] == 0).all()
    assert ((labels[:, 1] == -1) == (labelled_pdf.history < 1)).all()
    assert (labels[:, 2] == -1).all()


def test_labels_are_independent_of_row_order_and_other_fits(points, clustered):
    labelled_pdf, task_points = clustered
    shuffled_df = points.repartition(5).sortWithinPartitions(
        "features", ascending=False
    )
    single_fit_pdf = labelled(shuffled_df, FIT_CONFIGS[:1], task_points)
    assert (
        np.stack(single_fit_pdf.labels)[:, 0].tolist()
        == np.stack(labelled_pdf.labels)[:, 0].tolist()
    )


def test_labels_are_independent_of_task_size(points, clustered):
    single_task_pdf = labelled(points, FIT_CONFIGS, TASK_POINTS)
    np.testing.assert_array_equal(
        np.stack(clustered[0].labels), np.stack(single_task_pdf.labels)
    )


@pytest.mark.parametrize("size", [12_500, 200_000])
def test_rare_outliers_in_large_month_get_separate_clusters(spark, size):
    ratio_names = [f"r{i}" for i in range(8)]
    ratio_exprs = [
        f"IF(id = {1001 * i + 7}, 1e6, 1 + randn({i}) / 10) AS r{i}" for i in range(8)
    ]
    base_exprs = [
        "0 AS group",
        "id AS point_id",
        "0 AS history",
        "int(20 + id % 70) AS sic2",
    ]
    points = materialize(
        feature_vectors(
            spark.range(size).selectExpr(*base_exprs, *ratio_exprs), ratio_names
        ),
        "points",
    )
    models = fit_clusters(points, lambda _: [FitConfig(15, 0.9)])
    table = points.select("features", cluster_labels(models).alias("labels")).toArrow()
    scores = brute_force.compute_pca_scores(to_matrix(table["features"]), 0.9)[0]
    labels = table["labels"]
    inertia, misassigned_fraction = brute_force.clustering_error(
        scores, to_matrix(labels)[:, 0]
    )
    assert misassigned_fraction <= 0.01
    # All outliers are in the first 12,500 rows; the remaining rows increase the best inertia proportionally.
    assert (
        inertia
        <= 1.5 * brute_force.best_kmeans_inertia(scores[:12_500], 15) * size / 12_500
    )


def test_fits_for_large_month_are_partitioned_into_tasks_by_lookback():
    configs = [
        FitConfig(1 + slot % 50, 0.5, min_history=2 + slot % 11) for slot in range(125)
    ]
    tasks = plan_fit_tasks(0, configs, {5: 10_000, 12: 90_000}, TASK_POINTS)
    assert sorted(slot for task in tasks for slot in task.fits) == list(range(125))
    assert max(len(task.fits) for task in tasks) <= 6
    assert all(
        len({config.min_history for config in task.fits.values()}) <= 2
        for task in tasks
    )
    assert len(plan_fit_tasks(0, configs, {12: 1000}, TASK_POINTS)) == 1


@pytest.mark.parametrize("settings", [(0, 0.5), (3, 0.0), (3, 1.0), (3, float("nan"))])
def test_invalid_fit_config_raises(settings):
    with pytest.raises(ValueError):
        FitConfig(*settings)


def test_batched_pca_on_200_features_matches_svd_and_constant_feature_has_zero_covariance(
    spark,
):
    rng = np.random.default_rng(0)
    matrix = 1e4 + (rng.normal(size=(1500, 200)) * 0.97 ** np.arange(200)) @ rng.normal(
        size=(200, 200)
    )
    matrix[:, 7] = 0.1
    rows = [(permno, month(1), 0, features) for permno, features in enumerate(matrix)]
    vectors = create_small_table(
        spark, rows, "permno long, date date, group int, features array<double>"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "70"}):
        covariance = compute_covariance_stats(vectors, "group")[0].covariance
        reduced = (
            reduce_features(vectors, 0.9)
            .select("permno", "scores")
            .toArrow()
            .sort_by("permno")
        )
    assert not covariance[7].any() and not covariance[:, 7].any()

    left_vectors, singular_values, _ = np.linalg.svd(
        matrix - matrix.mean(axis=0), full_matrices=False
    )
    n_components = (
        np.argmax(np.cumsum(singular_values**2) / np.sum(singular_values**2) > 0.9) + 1
    )
    scores = to_matrix(reduced["scores"])
    expected = (left_vectors * singular_values)[:, :n_components]
    np.testing.assert_allclose(
        scores * np.sign(scores[0] * expected[0]), expected, atol=1e-8
    )
