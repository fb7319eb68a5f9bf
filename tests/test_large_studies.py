"""A study avoids redundant work: reparsing feeds, refitting clusterings and recomputing distances for stable points."""

import numpy as np
import pytest
from pyspark.sql.functions import explode, lit

from panelfolio import ClusterMomentum, ResearchRun, Schedule
from panelfolio.kernels import cluster_model, kmeans, tracking
from panelfolio.kernels.cluster_model import FitConfig
from panelfolio.kernels.components import Spread
from panelfolio.kernels.kmeans import Points, answer_here, nearest
from panelfolio.operators import selection
from panelfolio.operators.cleaning import ParsedFeed, clean_panels
from panelfolio.operators.trials import TrialRunner
from panelfolio.plans.backtest import compute_holdings
from panelfolio.plans.panels import PanelBuilder, panel_paths
from panelfolio.sources.scratch import scratch_scope
from panelfolio.study import Parameters
from tests.support import assert_same_rows, month, to_sorted_tuples


@pytest.fixture
def feeds(spark):
    """Build eight months of 20 securities. `pe` is null only in the last month, and one record has a null permno."""
    base_df = spark.range(161, numPartitions=2).selectExpr(
        "id AS record_id",
        "IF(id < 160, id % 20, NULL) AS permno",
        "date_format(make_date(2020, int(1 + id DIV 20), 5), 'dMMMyyyy') AS date",
    )
    prices = base_df.selectExpr(
        "*", "string(round(sin(record_id) / 9, 2)) AS ret", "10 AS sic2"
    )
    ratios = base_df.selectExpr(
        "*", "sqrt(permno) AS bm", "IF(record_id < 140, 1D, NULL) AS pe"
    )
    return prices, ratios.withColumnRenamed("date", "public_date")


@pytest.mark.parametrize("width", [1, 2, 6])
@pytest.mark.parametrize(
    "shape", ["even", "outliers", "hot", "five values", "equal", "tiny", "huge", "far"]
)
def test_tracked_fits_match_standard_kmeans_labels(shape, width):
    rng = np.random.default_rng(width)
    gaussian = rng.normal(size=(9000, width))
    ids = rng.permutation(9000)
    features = {
        "even": gaussian,
        "outliers": gaussian / rng.normal(size=(9000, 1)),
        "hot": gaussian[np.maximum(ids, 6000)],
        "five values": gaussian[ids % 5],
        "equal": gaussian[ids * 0],
        "tiny": gaussian * 1e-9,
        "huge": gaussian * 1e30,
        "far": gaussian + 1e3,
    }[shape]
    spread = Spread.of(features)
    fits = [FitConfig(k, variance) for k in (1, 3, 40) for variance in (None, 0.6)]
    for fit, actual in zip(
        fits, cluster_model.run_fits(fits, features, ids, spread), strict=True
    ):
        projection = spread.projection(fit.variance)
        baseline = answer_here(
            fit.passes(projection), Points(projection.scores(features), ids)
        )
        np.testing.assert_array_equal(
            actual.label(features), fit.model(projection, *baseline).label(features)
        )


def test_kmeans_searches_all_centres_only_for_points_that_may_change_cluster(
    monkeypatch,
):
    search_sizes = []
    for module in (kmeans, tracking):
        monkeypatch.setattr(
            module,
            "nearest",
            lambda *args: search_sizes.append(len(args[0])) or nearest(*args),
        )
    features = np.random.default_rng(0).normal(size=(20_000, 3))
    FitConfig(20).run(features, np.arange(20_000), Spread.of(features))
    assert len(search_sizes) > 5 and sum(search_sizes) < 20_000


def test_variance_thresholds_with_same_components_share_one_fit(monkeypatch):
    fit_calls = []
    monkeypatch.setattr(
        cluster_model,
        "answer_here",
        lambda *args: fit_calls.append(1) or answer_here(*args),
    )
    features = np.random.default_rng(0).normal(size=(500, 2)) * [3, 1]
    fits = [
        FitConfig(4, 0.2),
        FitConfig(4, 0.7),
        FitConfig(4, 0.99),
        FitConfig(5, 0.2),
        FitConfig(4, 0.2, seed=1),
        FitConfig(4),
    ]
    models = list(
        cluster_model.run_fits(fits, features, np.arange(500), Spread.of(features))
    )
    assert [model.centres.shape for model in models] == [
        (4, 1),
        (4, 1),
        (4, 2),
        (5, 1),
        (4, 1),
        (4, 2),
    ]
    assert len(fit_calls) == 5


def test_trials_with_identical_clusters_share_one_basket_search(feeds, monkeypatch):
    slots, panels = [], clean_panels(*feeds)

    def spy_leaders(scored, keys, group, depth, original=selection.leaders):
        slots.append(to_sorted_tuples(scored.select("slot").distinct()))
        return original(scored, keys, group, depth)

    standalone_holdings = compute_holdings(
        panels, ClusterMomentum(3, 0.4), Schedule(3, 1, 1)
    )
    monkeypatch.setattr(selection, "leaders", spy_leaders)
    params_by_run = {
        1: Parameters(3, 1, 0.2, 3),
        2: Parameters(3, 1, 0.4, 3),
        3: Parameters(3, 1, 0.4, 4),
    }
    _, holdings = TrialRunner(panels).periods_and_holdings(params_by_run)
    assert slots[0] == [(0,), (2,)]
    expected = standalone_holdings.withColumn("run_id", explode(lit([1, 2]))).select(
        holdings.columns
    )
    assert_same_rows(holdings.filter("run_id < 3"), expected)


def test_study_parses_each_feed_once_for_training_and_full_panels(
    feeds, tmp_path, monkeypatch
):
    parse_calls, original_parse = [], ParsedFeed.of
    monkeypatch.setattr(
        ParsedFeed, "of", lambda *args: parse_calls.append(1) or original_parse(*args)
    )
    cutoffs = {"training_cutoff": month(4), "full_cutoff": month(7)}
    study = ResearchRun.of_feeds(*feeds, str(tmp_path), max_missing=5, **cutoffs)
    for stage, cutoff in cutoffs.items():
        study._clean(cutoff, f"{tmp_path}/{stage}")
        actual = study._load(stage)
        expected = clean_panels(*feeds, cutoff, max_missing=5)
        assert_same_rows(actual.prices, expected.prices)
        assert_same_rows(actual.ratios, expected.ratios)
    assert len(parse_calls) == 2


def test_panel_builder_is_reusable_after_scratch_cleanup_and_rejects_later_cutoffs(
    spark, feeds, tmp_path
):
    builder = PanelBuilder(*feeds, month(6))
    paths = panel_paths(str(tmp_path))
    for n_months in (2, 6):
        with scratch_scope(spark):
            assert (
                builder.stage(*paths, month(n_months), 5).panels().prices.count()
                == 20 * n_months
            )
    with pytest.raises(ValueError, match="no cutoff can be later"):
        builder.stage(*paths, None, 5)
