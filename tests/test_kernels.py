"""Properties of the routines that run inside tasks, on generated input."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from panelfolio.kernels import kmeans, neighbours
from panelfolio.kernels.arrays import (
    rank_within_key,
    scatter_rows,
    stack_by_length,
    to_matrix,
)
from panelfolio.kernels.components import Spread
from panelfolio.kernels.returns import summed_covariance
from tests import brute_force

deterministic_settings = settings(deadline=None, derandomize=True, database=None)
shapes = st.tuples(st.integers(1, 60), st.integers(1, 4))
# Few distinct values, so that equal points and exact ties are common.
lattice_arrays = arrays(
    float, shapes, elements=st.integers(-4, 4).map(lambda step: step / 7)
)


def cluster(points: np.ndarray, n_clusters: int) -> tuple[np.ndarray, np.ndarray]:
    held = kmeans.Points(points, np.arange(len(points)))
    centres, _ = kmeans.answer_here(
        kmeans.plan_passes(n_clusters, points.shape[1], 0, 0.0), held
    )
    return centres, held.labels(centres)


@deterministic_settings
@given(
    arrays(
        float, (5, 7), elements=st.floats(-1, 3) | st.just(np.nan), fill=st.nothing()
    )
)
def test_summed_covariance_is_the_sum_of_the_pairwise_matrix(basket):
    expected = pd.DataFrame(basket.T).cov().to_numpy().sum()
    np.testing.assert_allclose(summed_covariance(basket[None]), [expected], atol=1e-10)


@deterministic_settings
@given(lattice_arrays, st.integers(1, 12))
def test_kmeans_settles_without_empty_clusters(points, n_clusters):
    centres, labels = cluster(points, n_clusters)
    assert (
        len(centres)
        == len(set(labels))
        == min(n_clusters, len(np.unique(points, axis=0)))
    )
    assert (kmeans.nearest(points, centres) == labels).all()
    assert brute_force.clustering_error(points, labels)[1] == 0


@deterministic_settings
@given(lattice_arrays, st.integers(1, 12))
def test_a_point_gets_the_same_cluster_in_any_batch(points, n_clusters):
    centres, labels = cluster(points, n_clusters)
    assert [
        kmeans.nearest(point[None], centres)[0] for point in points
    ] == labels.tolist()


def test_kmeans_tells_nearly_equal_points_apart():
    points = np.array([[0.5, 0.5], [0.5, 0.5 + 1e-12], [-0.3, 0.1]])
    assert len(set(cluster(points, 3)[1])) == 3


def test_kmeans_finds_two_rare_points_among_many_equal_ones():
    points = np.zeros((9000, 2))
    points[1], points[2] = (1, 0), (0, 1)
    assert len(set(cluster(points, 3)[1])) == 3


@pytest.mark.parametrize("size", [16, 18, 25, 60])
def test_kmeans_is_near_the_best_of_ten_with_hardly_more_points_than_clusters(size):
    for seed in range(5):
        points = np.random.default_rng(seed).lognormal(size=(size, 3))
        error, _ = brute_force.clustering_error(points, cluster(points, 15)[1])
        assert error <= 1.15 * brute_force.best_kmeans_inertia(points, 15)


def test_kmeans_that_does_not_settle_is_an_error(monkeypatch):
    monkeypatch.setattr(kmeans, "MAX_PASSES", 2)
    with pytest.raises(ArithmeticError, match="still moving"):
        cluster(np.random.default_rng(0).random((3000, 2)), 7)


def test_the_kept_share_must_strictly_exceed_the_wanted_one():
    spread = Spread(np.zeros(2), np.diag([1.0, 3.0]))
    assert spread.projection(0.74).axes.tolist() == [[0, 1]]
    assert len(spread.projection(0.75).axes) == 2


@deterministic_settings
@given(st.integers(1, 900), st.integers(1, 6), st.sampled_from([0, 1, 8]))
def test_a_full_reach_finds_the_exact_neighbours(size, width, decimals):
    random = np.random.default_rng(size)
    vectors = random.normal(size=(size, width)).round(decimals)
    points = neighbours.Points(np.arange(size), vectors, random.random(size) * 1e-9)
    found = neighbours.search(points, points, count=5, reach=1.0)
    expected = np.sqrt(np.sort(brute_force.squared_distances(vectors, vectors))[:, 1:6])
    distances, peers = found.flatten().flatten()
    np.testing.assert_allclose(distances, expected.ravel(), atol=1e-8)
    assert np.not_equal(found.value_parent_indices(), peers).all()


@deterministic_settings
@given(st.lists(st.lists(st.floats(-9, 9), max_size=3), min_size=2))
def test_lists_survive_stacking_and_scattering_also_in_a_sliced_batch(rows):
    lists = pa.array(rows, pa.list_(pa.float64()))[1:]
    pieces = list(stack_by_length(lists, lists.flatten().to_numpy()))
    assert scatter_rows(pieces).to_pylist() == rows[1:]


def test_places_go_by_merit_and_then_by_id_within_each_key():
    keys, merits, ids = np.array([[1, 0, 1, 1, -1], [5, 9, 7, 5, 0], [8, 1, 9, 2, 3]])
    assert rank_within_key(keys, merits, ids).tolist() == [3, 1, 1, 2, 1]


def test_null_entries_become_nan():
    matrix = to_matrix(pa.chunked_array([[[1.0, None]], [[3.0, 4.0]]]))
    np.testing.assert_array_equal(matrix, [[1, np.nan], [3, 4]])
