"""Parameter tuning for the cluster momentum strategy: sweeps over given trials, and adaptive search.

Trials run in batches called waves. Each wave is one set of Spark jobs, regardless of its number of trials
and rebalances, and is committed as one increment, so an interrupted run resumes after its last completed wave.
"""

import logging
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from panelfolio.operators.cleaning import Panels
from panelfolio.operators.metrics import metric_columns
from panelfolio.operators.portfolio import portfolio_returns
from panelfolio.operators.trials import (
    TRIAL,
    TRIAL_SCHEMA,
    TrialRunner,
    rank_trials,
    is_valid_trial,
    propose_trials,
)
from panelfolio.sources.instalments import IncrementalStore
from panelfolio.sources.scratch import scratch_scope
from panelfolio.sources.storage import Folder, write_table
from panelfolio.sources.tables import require_columns, create_small_table
from panelfolio.study import SEARCH_TRIALS, Parameters

log = logging.getLogger(__name__)

RESULT_SCHEMA = (
    f"{TRIAL_SCHEMA}, n_periods bigint, n_months bigint, sharpe double, wave int"
)
TRIALS_PER_WAVE = 125


class TrialStore:
    """Runs trials on one pair of panels and persists their ``holdings``, ``returns`` and ``results``.

    Stored trials are treated as complete, so the store records a digest of its panels and rejects other panels.
    """

    def __init__(self, panels: Panels, path: str):
        self._spark = panels.prices.sparkSession
        self._panels = panels
        self._runner: TrialRunner | None = None
        self._path = path
        self._waves = IncrementalStore(self._spark, path)
        self._stamp = f"_panels_{panels.digest()}"
        if self.n_waves and not self._wave_folder(self.n_waves).has(self._stamp):
            raise ValueError(
                f"The trials in {path} ran on other panels; name a new folder for these"
            )

    @property
    def n_waves(self) -> int:
        """The number of completed waves."""
        return self._waves.n_finished

    def results(self) -> DataFrame:
        """Return each completed trial with its ``n_periods``, ``n_months``, ``sharpe`` and ``wave``."""
        if not self.n_waves:
            return create_small_table(self._spark, [], RESULT_SCHEMA)
        return self._waves.read("results").withColumnRenamed("instalment", "wave")

    def run_wave(self, trials: Sequence[Row]) -> None:
        """Backtest a batch of valid trials and commit them together. Each ``run_id`` must be new and unique."""
        panels = self._panels
        params_by_id = {run_id: Parameters(*values) for run_id, *values in trials}
        existing = (
            self.results().filter(col("run_id").isin(list(params_by_id))).collect()
            if self.n_waves
            else []
        )
        id_counts = Counter(trial.run_id for trial in [*trials, *existing])
        if duplicate_ids := sorted(
            run_id for run_id, count in id_counts.items() if count > 1
        ):
            raise ValueError(
                f"The run ids {duplicate_ids} are taken by other trials; give the changed ones new ids"
            )
        self._runner = self._runner or TrialRunner(panels)
        with scratch_scope(self._spark):
            periods, holdings = self._runner.periods_and_holdings(params_by_id)
            holdings = self._waves.write("holdings", holdings)
        returns = portfolio_returns(
            periods, holdings, panels.prices, panels.price_dates, ["run_id"]
        )
        returns_by_run = self._waves.write("returns", returns).groupBy("run_id")
        metrics = returns_by_run.agg(
            F.count("*").alias("n_months"), *metric_columns("sharpe")
        )
        results = (
            create_small_table(self._spark, trials, TRIAL_SCHEMA)
            .join(
                periods.groupBy("run_id").agg(F.count("*").alias("n_periods")),
                "run_id",
                "left",
            )
            .join(metrics, "run_id", "left")
            .fillna(0, ["n_periods", "n_months"])
        )
        self._waves.write("results", results.repartition(1))
        self._wave_folder(self.n_waves + 1).mark(self._stamp)
        self._waves.finish()
        log.info("Finished wave %d with %d trials", self.n_waves, len(trials))

    def mark_best(self, results: DataFrame) -> DataFrame:
        """Write the top-ranked trial to ``best_parameters`` and return ``results`` with an ``is_best`` flag."""
        top_trial = rank_trials(results).limit(1).select(*TRIAL, "sharpe")
        best = write_table(top_trial, f"{self._path}/best_parameters").first()
        is_best = col("run_id").eqNullSafe(best.run_id) if best else lit(False)
        return results.withColumn("is_best", is_best)

    def _wave_folder(self, wave: int) -> Folder:
        return Folder(self._spark, f"{self._path}/results/instalment={wave}")


def parameter_sweep(
    panels: Panels,
    trials: DataFrame,
    output_dir: str,
    wave_trials: int = TRIALS_PER_WAVE,
) -> DataFrame:
    """Backtest each valid trial not yet stored in ``output_dir``, and select the best.

    Returns every trial with ``is_valid``, ``n_periods``, ``n_months``, ``sharpe`` and ``is_best``.
    """
    require_columns(trials, TRIAL, "the trials")
    trials = trials.to(StructType.fromDDL(TRIAL_SCHEMA)).withColumn(
        "is_valid", is_valid_trial()
    )
    store = TrialStore(panels, output_dir)
    while True:
        pending = trials.filter("is_valid").join(store.results(), TRIAL, "anti")
        wave = pending.orderBy("run_id").select(TRIAL).take(wave_trials)
        if wave:
            store.run_wave(wave)
        if len(wave) < wave_trials:
            return store.mark_best(
                trials.join(store.results().drop("wave"), TRIAL, "left")
            )


def adaptive_search(
    panels: Panels,
    output_dir: str,
    n_trials: int = SEARCH_TRIALS,
    wave_trials: int = TRIALS_PER_WAVE,
    seed: int = 0,
) -> DataFrame:
    """Search the parameter space until ``output_dir`` contains ``n_trials`` trials, and return the history.

    Proposals depend only on the seed and the stored history, so a resumed search produces the same
    trials as an uninterrupted one.
    """
    store = TrialStore(panels, output_dir)
    for first_id in range(store.results().count(), n_trials, wave_trials):
        run_ids = panels.prices.sparkSession.range(
            first_id, min(first_id + wave_trials, n_trials)
        )
        wave = propose_trials(
            run_ids.toDF("run_id"), store.results(), store.n_waves, seed
        ).collect()
        store.run_wave(wave)
    return store.mark_best(store.results())
