"""Tests that cached labels with distance bounds match brute force using far fewer distance computations."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelfolio.kernels.bounds import BoundedPoints
from panelfolio.kernels.cluster_model import FitConfig
from panelfolio.kernels.components import Spread
from panelfolio.kernels.kmeans import Points, answer_here, nearest, plan_passes
from panelfolio.operators.point_blocks import PointBlocks, PointSet
from panelfolio.sources.tables import create_small_table
from tests.support import get_physical_plan


class BruteForcePoints(Points):
    """Baseline that computes and counts every point-to-centre distance, once per set of centres."""

    n_distances = 0

    def labels(self, centres: np.ndarray) -> np.ndarray:
        self.n_distances += (
            (centres is not self._centres) * len(centres) * len(self.values)
        )
        return super().labels(centres)


def make_overlapping_blobs(size: int, n_features: int) -> np.ndarray:
    rng = np.random.default_rng(n_features)
    return rng.normal(size=(20, n_features))[rng.integers(20, size=size)] + rng.normal(
        size=(size, n_features)
    )


@settings(max_examples=200, deadline=None)
@given(
    st.integers(0, 1000),
    st.integers(0, 4),
    st.sampled_from([2.0**-30, 1.0, 2.0**40]),
    st.sampled_from([0, 2**20]),
    st.lists(st.sampled_from(["move", "jump", "add", "drop"]), max_size=8),
)
def test_labels_match_nearest_centre_after_updates_including_ties(
    seed, n_features, scale, shift, updates
):
    rng = np.random.default_rng(seed)

    def sample_grid_points(size: int) -> np.ndarray:
        return (rng.integers(-6, 7, (size, n_features)) + shift) * scale

    points = BoundedPoints(sample_grid_points(200), np.arange(200))
    centres = sample_grid_points(3)
    for update in ["move", *updates]:
        centres = {
            "move": centres + rng.integers(-1, 2, centres.shape) * scale / 4,
            "jump": np.vstack([sample_grid_points(1), centres[1:]]),
            "add": np.vstack([centres, sample_grid_points(2), centres[:1]]),
            "drop": centres[len(centres) // 2 :],
        }[update]
        np.testing.assert_array_equal(
            points.labels(centres), nearest(points.values, centres)
        )


@pytest.mark.parametrize(
    ("width", "n_clusters"), [(1, 25), (4, 15), (14, 15), (14, 50)]
)
def test_bounded_fit_matches_brute_force_with_under_half_the_distances(
    width, n_clusters
):
    values = make_overlapping_blobs(120_000, width)
    ids = np.arange(120_000)
    baseline = BruteForcePoints(values, ids)
    bounded = BoundedPoints(values, ids)
    expected, actual = (
        answer_here(plan_passes(n_clusters, width, 0, 0.005), points)
        for points in (baseline, bounded)
    )
    np.testing.assert_equal(actual, expected)
    assert bounded.n_distances < baseline.n_distances / 2


def test_point_blocks_share_scores_reuse_labels_and_avoid_shuffle(spark):
    features = make_overlapping_blobs(42_000, 5)
    configs = [FitConfig(15, 0.9, tolerance=0.01), FitConfig(20, 0.5, tolerance=0.02)]
    projections = [
        Spread.of(features).projection(config.variance) for config in configs
    ]
    point_set = PointSet(len(features), dict(enumerate(projections)))
    assert (
        len(point_set.shared_axes()[0])
        == len(projections[0].axes)
        > len(projections[1].axes)
    )

    rows = [(0, point_id, vector) for point_id, vector in enumerate(features.tolist())]
    points_df = create_small_table(
        spark, rows, "task int, point_id long, features array<double>"
    )
    blocks = PointBlocks(points_df, [point_set])
    results = blocks.run(
        [
            config.passes(projection)
            for config, projection in zip(configs, projections, strict=True)
        ]
    )
    n_baseline_distances = 0
    for config, projection, (centres, _) in zip(
        configs, projections, results, strict=True
    ):
        baseline = BruteForcePoints(
            projection.scores(features), np.arange(len(features))
        )
        expected, _ = answer_here(config.passes(projection), baseline)
        np.testing.assert_array_equal(
            nearest(baseline.values, centres), nearest(baseline.values, expected)
        )
        n_baseline_distances += baseline.n_distances
    assert blocks.n_distances < n_baseline_distances / 2
    assert "Join" in get_physical_plan(
        blocks.labelled()
    ) and "Exchange" not in get_physical_plan(blocks.labelled())
