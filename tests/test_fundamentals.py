"""Check the ratio jobs that have no SQL equivalent against brute-force results on the sample tables."""

from collections import Counter
from fractions import Fraction
from functools import partial
from math import comb

import numpy as np
import pandas as pd
import pytest

from panelfolio.operators.exploration import fit_linear_model
from panelfolio.operators.peers import REACH, nearest_peers
from panelfolio.queries import fundamentals, shared_sql
from panelfolio.queries.fundamentals_sql import FEATURE_VECTORS
from panelfolio.session import run_concurrently
from panelfolio.sources.tables import create_small_table
from panelfolio.study import TRAINING_CUTOFF
from tests import brute_force
from tests.support import month, run_sql, sample_dir, to_sorted_tuples


def sort_by_key(table: pd.DataFrame) -> pd.DataFrame:
    keys = [
        name for name in ("date", "buy_date", "permno", "place", "k") if name in table
    ]
    return table.sort_values(keys, ignore_index=True)


@pytest.fixture(scope="module")
def output_dir(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("models"))


@pytest.fixture(scope="module")
def results(spark, output_dir) -> dict[str, pd.DataFrame]:
    jobs = {
        "components": fundamentals.monthly_components,
        "clusters": fundamentals.fundamental_clusters,
        "curve": fundamentals.cluster_count_curve,
        "stability": fundamentals.cluster_stability,
        "separation": fundamentals.cluster_separation,
        "peers": fundamentals.approx_fundamental_peers,
        "pooled": partial(fundamentals.pooled_cluster_model, output_dir=output_dir),
        "forecasts": partial(fundamentals.ratio_return_model, output_dir=output_dir),
    }

    def run_job(job) -> pd.DataFrame:
        return sort_by_key(brute_force.to_pandas(job(spark, sample_dir("sf0.01"))))

    tables = run_concurrently(spark, *[partial(run_job, job) for job in jobs.values()])
    return dict(zip(jobs, tables, strict=True))


@pytest.fixture(scope="module")
def vectors() -> pd.DataFrame:
    return sort_by_key(run_sql(sample_dir("sf0.01"), FEATURE_VECTORS).to_pandas())


@pytest.fixture(scope="module")
def components(vectors) -> dict:
    by_date = vectors.groupby("date").features
    return {
        day: brute_force.compute_pca_scores(np.stack(features), 0.9)
        for day, features in by_date
    }


def compute_min_recall(peers: pd.DataFrame, vectors: pd.DataFrame) -> float:
    """Validate the peer rows and return the minimum nearest-neighbour recall across dates."""
    recalls = []
    for day, day_vectors in vectors.groupby("date"):
        day_peers = peers[peers.date == day]
        n_peers = min(5, len(day_vectors) - 1)
        assert day_peers.place.tolist() == list(range(1, n_peers + 1)) * len(
            day_vectors
        )
        assert day_peers.equals(
            day_peers.sort_values(["permno", "distance", "peer_permno"])
        )
        assert not day_peers.duplicated(["permno", "peer_permno"]).any()
        assert (day_peers.permno != day_peers.peer_permno).all()
        if n_peers:
            features = np.stack(day_vectors.features)
            ids = pd.Index(day_vectors.permno)
            distances = np.sqrt(brute_force.squared_distances(features, features))
            query_idx = ids.get_indexer(day_peers.permno)
            peer_idx = ids.get_indexer(day_peers.peer_permno)
            np.testing.assert_allclose(
                day_peers.distance, distances[query_idx, peer_idx], atol=1e-12
            )
            recalls.append(
                np.mean(
                    day_peers.distance <= np.sort(distances)[query_idx, n_peers] + 1e-8
                )
            )
    return min(recalls)


def test_monthly_components_match_svd(results, components):
    assert set(results["components"].date) == set(components)
    for day, actual in results["components"].groupby("date"):
        expected, explained = components[day]
        scores = np.stack(actual.scores)
        signs = np.sign((scores * expected).sum(axis=0))
        np.testing.assert_allclose(scores * signs, expected, atol=1e-9)
        np.testing.assert_allclose(actual.score_norm, np.linalg.norm(expected, axis=1))
        np.testing.assert_allclose(actual.explained, explained)
        assert set(actual.n_components) == {expected.shape[1]}


def test_monthly_clusters_converge_in_every_month(results, components):
    for day, actual in results["clusters"].groupby("date"):
        assert pd.unique(actual.cluster).tolist() == list(range(15))
        assert set(actual.n_clusters) == {15}
        assert (
            brute_force.clustering_error(components[day][0], actual.cluster.to_numpy())[
                1
            ]
            <= 0.01
        )


def test_cluster_count_curve_is_consistent_with_monthly_clusters(results, components):
    clusters = results["clusters"].groupby("date").cluster
    assert set(results["curve"].date) == {
        day for day in components if day <= TRAINING_CUTOFF
    }
    for day, actual in results["curve"].groupby("date"):
        scores = components[day][0]
        within_ss = actual.set_index("k").within_ss
        expected_inertia, _ = brute_force.clustering_error(
            scores, clusters.get_group(day).to_numpy()
        )
        np.testing.assert_allclose([*actual.total_ss, within_ss[1]], (scores**2).sum())
        assert within_ss[15] == pytest.approx(expected_inertia)
        assert (
            actual.k.tolist() == actual.n_clusters.tolist() == [1, 2, 5, 10, 15, 25, 50]
        )
        assert set(actual.n_securities) == {len(scores)}


@pytest.mark.parametrize("k", [2, 5, 15, 50])
def test_monthly_cluster_inertia_is_near_best_of_ten_runs(results, components, k):
    first_year = results["curve"].query("k == @k").head(12)
    best_inertia = sum(
        brute_force.best_kmeans_inertia(components[day][0], k)
        for day in first_year.date
    )
    assert first_year.within_ss.sum() <= 1.5 * best_inertia


def test_stability_pair_counts_match_monthly_clusters(results):
    labels = results["clusters"].pivot(index="permno", columns="date", values="cluster")
    assert results["stability"].previous_date.tolist() == labels.columns[:-1].tolist()
    for row in results["stability"].itertuples():
        previous, current = labels[[row.previous_date, row.date]].dropna().to_numpy().T
        groupings = previous, current, zip(previous, current, strict=True)
        pairs = [
            sum(comb(size, 2) for size in Counter(grouping).values())
            for grouping in groupings
        ]
        assert [row.n_common, row.pairs_before, row.pairs_now, row.pairs_both] == [
            len(current),
            *pairs,
        ]
        assert row.agreement == pytest.approx(
            pairs[2] / (pairs[0] + pairs[1] - pairs[2])
        )


def test_silhouettes_match_pairwise_computation(results, vectors):
    for day, actual in results["separation"].groupby("date"):
        features = np.stack(vectors.features[vectors.date == day])
        labels = actual.cluster.to_numpy()
        membership = labels[:, None] == np.arange(25)
        distance_sums = brute_force.squared_distances(features, features) @ membership
        with np.errstate(invalid="ignore"):
            intra = distance_sums[membership] / (membership.sum(axis=0)[labels] - 1)
        inter = np.where(
            membership, np.inf, distance_sums / membership.sum(axis=0)
        ).min(axis=1)
        expected = np.column_stack(
            [intra, inter, np.nan_to_num((inter - intra) / np.maximum(intra, inter))]
        )
        np.testing.assert_allclose(
            actual[["own_distance", "other_distance", "silhouette"]], expected
        )


def test_pooled_model_assigns_later_months_to_training_centroids(
    spark, results, vectors, output_dir
):
    actual = results["pooled"]
    features = np.stack(vectors.features)
    is_train = actual.segment == "train"
    assert (is_train == (actual.date <= TRAINING_CUTOFF)).all()
    centroids = np.array(
        [
            features[is_train & (actual.cluster == label)].mean(axis=0)
            for label in range(15)
        ]
    )
    is_nearest = (
        brute_force.squared_distances(features, centroids).argmin(axis=1)
        == actual.cluster
    )
    assert is_nearest.groupby(actual.segment).mean().min() >= 0.99
    saved_model = spark.read.parquet(f"{output_dir}/cluster_model").first()
    assert saved_model.feature_names == [*shared_sql.RATIO_NAMES, "sic2"]


def test_approximate_peers_have_high_recall_in_every_month(results, vectors):
    assert compute_min_recall(results["peers"], vectors) >= 0.9


@pytest.mark.parametrize(("reach", "least_recall"), [(1.0, 1.0), (REACH, 0.95)])
def test_peers_are_found_across_cells_and_among_duplicate_vectors(
    spark, reach, least_recall
):
    points = np.random.default_rng(5).normal(size=(1500, 4))
    points_by_month = {
        1: points,
        2: np.vstack([points[:200], np.ones((200, 4))]),
        3: points[:3],
        4: points[:1],
    }
    rows = [
        (month(month_number), permno, vector.tolist())
        for month_number, points in points_by_month.items()
        for permno, vector in enumerate(points)
    ]
    vectors_df = create_small_table(
        spark, rows, "date date, permno long, features array<double>"
    )
    peers = sort_by_key(
        brute_force.to_pandas(nearest_peers(vectors_df, reach=reach, cell_points=20))
    )
    assert compute_min_recall(peers, brute_force.to_pandas(vectors_df)) >= least_recall


def test_forecasts_match_least_squares_fit_on_training_rows(spark, results, output_dir):
    query = shared_sql.build_query(
        shared_sql.panels(),
        shared_sql.snapshots(shared_sql.schedule(1, 1, 1)),
        """SELECT buy_date, sell_date, eligible.permno, known.ratios, ret
           FROM eligible JOIN ratio_lookback known USING (buy_date, permno) JOIN periods USING (buy_date)
           JOIN prices ON prices.permno = eligible.permno AND prices.date = sell_date
           WHERE ret IS NOT NULL""",
    )
    examples = sort_by_key(run_sql(sample_dir("sf0.01"), query).to_pandas())
    design = np.column_stack([np.ones(len(examples)), np.stack(examples.ratios)])
    is_train = examples.sell_date <= TRAINING_CUTOFF
    coefficients = np.linalg.lstsq(design[is_train], examples.ret[is_train])[0]

    np.testing.assert_allclose(
        results["forecasts"].predicted, design @ coefficients, atol=1e-9
    )
    assert ((results["forecasts"].segment == "train") == is_train).all()
    saved_coefficients = dict(
        to_sorted_tuples(spark.read.parquet(f"{output_dir}/coefficients"))
    )
    assert [
        saved_coefficients[name] for name in shared_sql.RATIO_NAMES
    ] == pytest.approx(coefficients[1:])
    rmse_by_segment = dict(
        to_sorted_tuples(spark.read.parquet(f"{output_dir}/errors"), "segment", "rmse")
    )
    holdout_residuals = (design @ coefficients - examples.ret)[~is_train]
    assert rmse_by_segment["test"] == pytest.approx(
        np.sqrt(np.mean(holdout_residuals**2))
    )


def test_rank_deficient_linear_model_uses_minimum_norm_solution(spark):
    rows = [([x, 2 * x, 0.1], 1 + 5 * x) for x in (0.3, 1.0, 2.5, 4.0)]
    examples = create_small_table(spark, rows, "ratios array<double>, actual double")
    model = fit_linear_model(examples)
    assert [model.intercept, *model.coefficients] == pytest.approx([1, 1, 2, 0])
    assert fit_linear_model(examples.limit(0)) is None


@pytest.mark.parametrize("extreme", [1e9, 1e12])
def test_linear_model_stays_accurate_with_outlier_in_two_ratios(spark, extreme):
    rng = np.random.default_rng(2)
    design = np.column_stack([np.ones(400), rng.normal(15, 5, (400, 3))])
    targets = design @ [0.01, 0.002, -0.003, 0.001] + rng.normal(0, 0.05, 400)
    design[123, 1:3] = extreme
    exact_data = np.vectorize(Fraction)(np.column_stack([design, targets]))
    normal_equations = exact_data[:, :-1].T @ exact_data
    for pivot in range(4):
        pivot_row = normal_equations[pivot] / normal_equations[pivot, pivot]
        normal_equations -= np.outer(normal_equations[:, pivot], pivot_row)
        normal_equations[pivot] = pivot_row
    rows = zip(range(400), design[:, 1:].tolist(), targets, strict=True)
    examples = create_small_table(
        spark, rows, "id int, ratios array<double>, actual double"
    )
    predicted = to_sorted_tuples(
        examples.select("id", fit_linear_model(examples).prediction())
    )
    expected = (exact_data[:, :-1] @ normal_equations[:, -1]).astype(float)
    # The outlier's forecast is a difference of two huge terms, so cancellation limits its accuracy to their ULP.
    ulp_tolerance = 4 * np.spacing(
        design @ np.abs(normal_equations[:, -1]).astype(float)
    )
    assert (
        np.abs([value for _, value in predicted] - expected)
        <= np.maximum(1e-6, ulp_tolerance)
    ).all()
