"""Tests for parameter sweeps, adaptive search and the end-to-end research run."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, median

from panelfolio import (
    ClusterMomentum,
    ResearchRun,
    Schedule,
    adaptive_search,
    backtest,
    parameter_sweep,
)
from panelfolio.operators.metrics import metric_columns
from panelfolio.operators.trials import (
    TRIAL,
    TRIAL_SCHEMA,
    is_valid_trial,
    propose_trials,
)
from panelfolio.plans import research
from panelfolio.queries import inputs
from panelfolio.sources.instalments import IncrementalStore
from panelfolio.sources.tables import create_small_table
from tests.support import assert_same_rows, records, sample_dir, to_sorted_tuples

VALID_TRIALS = [
    (1, 4, 3, 0.8, 6),
    (2, 9, 2, 0.2, 1),
    (3, 4, 3, 0.8, 6),
    (4, 12, 12, 0.99, 50),
]
INVALID_TRIALS = [
    (5, 13, 1, 0.5, 3),
    (6, 3, None, 0.5, 3),
    (7, 3, 1, float("nan"), 3),
    (8, 3, 1, 0.5, 0),
]


def list_parquet_files(directory) -> set:
    return set(directory.rglob("*.parquet"))


@pytest.fixture(scope="module")
def sweep(spark, training_panels, tmp_path_factory):
    """Run a sweep in waves of three trials, interrupt it just before the second wave commits, then resume it."""
    sweep_dir = tmp_path_factory.mktemp("sweep")
    trials = create_small_table(spark, VALID_TRIALS + INVALID_TRIALS, TRIAL_SCHEMA)
    original_finish = IncrementalStore.finish

    def fail_on_second_wave(store):
        if store.n_finished:
            raise InterruptedError
        original_finish(store)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(IncrementalStore, "finish", fail_on_second_wave)
        parameter_sweep(training_panels, trials, str(sweep_dir), wave_trials=3)
    first_wave_files = list_parquet_files(sweep_dir / "holdings" / "instalment=1")
    results = records(
        parameter_sweep(training_panels, trials, str(sweep_dir), wave_trials=3),
        "run_id",
    )
    return results, sweep_dir, first_wave_files


def test_resumed_sweep_does_not_rerun_or_duplicate_trials(spark, sweep):
    results, sweep_dir, first_wave_files = sweep
    assert first_wave_files and first_wave_files == list_parquet_files(
        sweep_dir / "holdings" / "instalment=1"
    )
    month_counts = (
        spark.read.parquet(str(sweep_dir / "returns")).groupBy("run_id").count()
    )
    assert to_sorted_tuples(month_counts) == [
        (run_id, results[run_id].n_months) for run_id, *_ in VALID_TRIALS
    ]


def test_changed_trial_or_panels_are_rejected_without_modifying_store(
    spark, training_panels, sweep
):
    sweep_dir = str(sweep[1])
    files_before = list_parquet_files(sweep[1])
    with pytest.raises(ValueError, match=r"run ids \[1\] are taken"):
        parameter_sweep(
            training_panels,
            create_small_table(spark, [(1, 4, 3, 0.8, 7)], TRIAL_SCHEMA),
            sweep_dir,
        )
    restated_panels = replace(
        training_panels, prices=training_panels.prices.fillna(0, "ret")
    )
    with pytest.raises(ValueError, match="ran on other panels"):
        parameter_sweep(
            restated_panels,
            create_small_table(spark, VALID_TRIALS, TRIAL_SCHEMA),
            sweep_dir,
        )
    assert list_parquet_files(sweep[1]) == files_before


def test_sweep_reports_invalid_trials_and_saves_best_trial(spark, sweep):
    results, sweep_dir, _ = sweep
    for run_id, *_ in INVALID_TRIALS:
        assert results[run_id][-5:] == (False, None, None, None, False)
    assert results[1][1:-1] == results[3][1:-1]
    best_id = min(
        (run_id for run_id, *_ in VALID_TRIALS),
        key=lambda run_id: -results[run_id].sharpe,
    )
    assert [run_id for run_id, row in results.items() if row.is_best] == [best_id]
    assert to_sorted_tuples(
        spark.read.parquet(str(sweep_dir / "best_parameters")), *TRIAL
    ) == [VALID_TRIALS[best_id - 1]]


@pytest.mark.parametrize("trial", [VALID_TRIALS[0], VALID_TRIALS[1], VALID_TRIALS[3]])
def test_sweep_trial_matches_standalone_backtest(spark, training_panels, sweep, trial):
    (results, sweep_dir, _), (run_id, n, f, v, k) = sweep, trial
    standalone = backtest(training_panels, ClusterMomentum(k, v), Schedule(n, 1, f))
    columns = ["buy_date", "sell_date", "permno", "weight"]
    sweep_holdings = spark.read.parquet(str(sweep_dir / "holdings")).filter(
        col("run_id") == run_id
    )
    assert_same_rows(
        sweep_holdings.select(columns), standalone.holdings.select(columns)
    )
    metrics = standalone.returns.agg(
        count_distinct("buy_date"), count("*"), *metric_columns("sharpe")
    )
    assert results[run_id][-4:-1] == tuple(metrics.first())


def test_proposals_cover_search_space_then_concentrate_near_best_trials(spark):
    run_ids = spark.range(2000).toDF("run_id")
    empty_history = create_small_table(spark, [], f"{TRIAL_SCHEMA}, sharpe double")
    first_wave = propose_trials(run_ids, empty_history, n_waves=0, seed=0)
    bounds = first_wave.selectExpr(
        "min(n)", "max(n)", "min(f)", "max(f)", "min(k)", "max(k)"
    )
    assert tuple(bounds.first()) == (2, 12, 1, 12, 1, 50)

    objective = expr(
        "-abs(n - 12) / 11 - abs(f - 4) / 12 - abs(v - 0.02) - abs(k - 30) / 50"
    )
    second_wave = propose_trials(
        run_ids, first_wave.withColumn("sharpe", objective), n_waves=1, seed=0
    )
    assert second_wave.filter(~is_valid_trial()).isEmpty()
    first_median, second_median = (
        trials.agg(median(objective)).first()[0] for trials in (first_wave, second_wave)
    )
    assert second_median > first_median / 2


def test_adaptive_search_resumes_from_stored_history(spark, training_panels, tmp_path):
    first_wave = adaptive_search(
        training_panels, str(tmp_path), n_trials=4, wave_trials=4
    )
    expected_trials = to_sorted_tuples(
        propose_trials(spark.range(4, 7).toDF("run_id"), first_wave, n_waves=1, seed=0)
    )
    history = adaptive_search(training_panels, str(tmp_path), n_trials=7, wave_trials=4)
    assert to_sorted_tuples(
        history.filter("wave = 1").drop("is_best")
    ) == to_sorted_tuples(first_wave.drop("is_best"))
    assert to_sorted_tuples(history.filter("wave = 2"), *TRIAL) == expected_trials
    assert to_sorted_tuples(history.filter("is_best"), "sharpe") == to_sorted_tuples(
        history.agg(F.max("sharpe"))
    )


def test_interrupted_research_run_resumes_after_completed_stages(
    spark, tmp_path, monkeypatch
):
    def make_research_run():
        feeds = inputs.read_raw_feeds(spark, sample_dir("sf0.001"))
        return ResearchRun.of_feeds(*feeds, str(tmp_path), n_trials=6)

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(research, "holdout_report", interrupt)
        make_research_run().run()
    completed_files = list_parquet_files(tmp_path) - list_parquet_files(
        tmp_path / "validation"
    )

    summary = make_research_run().run().filter("series = 'strategy'")
    assert completed_files <= list_parquet_files(tmp_path)
    assert to_sorted_tuples(summary, "stage", "segment") == [
        ("initial", "train"),
        ("market_check", "train"),
        ("tuned", "train"),
        *[("validation", segment) for segment in ("all", "test", "train")],
    ]
    best_params = spark.read.parquet(str(tmp_path / "search" / "best_parameters")).drop(
        "run_id"
    )
    assert to_sorted_tuples(
        summary.filter("stage = 'tuned'"), *best_params.columns
    ) == to_sorted_tuples(best_params)
