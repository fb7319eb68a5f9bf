"""Run the study end to end as a resumable pipeline."""

import logging
from collections.abc import Callable
from datetime import date
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from panelfolio.operators.cleaning import Panels
from panelfolio.operators.portfolio import market_gap
from panelfolio.plans.backtest import backtest, cluster_backtest
from panelfolio.plans.panels import PanelBuilder, load_panels, panel_paths
from panelfolio.plans.reports import holdout_report, performance_report
from panelfolio.plans.tuning import adaptive_search
from panelfolio.session import run_concurrently
from panelfolio.sources.storage import Folder, write_table
from panelfolio.strategies import entire_market
from panelfolio.study import (
    FULL_CUTOFF,
    INITIAL,
    MAX_MISSING,
    SEARCH_TRIALS,
    TRAINING_CUTOFF,
    Parameters,
)

log = logging.getLogger(__name__)


class ResearchRun:
    """Build the training set, check the whole-market backtest, tune, and validate on the full history.

    Each stage writes to a directory named after it and creates a completion marker. Rerunning with
    the same ``output_dir`` skips completed stages, as well as completed waves of the search.

    ``clean`` is a callback that stores both panels, given their two paths, a cutoff and the missing-value limit.
    """

    def __init__(
        self,
        spark: SparkSession,
        clean: Callable[[str, str, date, int], object],
        output_dir: str,
        training_cutoff: date = TRAINING_CUTOFF,
        full_cutoff: date = FULL_CUTOFF,
        n_trials: int = SEARCH_TRIALS,
        max_missing: int = MAX_MISSING,
    ):
        self._spark = spark
        self._store_panels = clean
        self._dir = output_dir
        self._training_cutoff = training_cutoff
        self._full_cutoff = full_cutoff
        self._n_trials = n_trials
        self._max_missing = max_missing

    @classmethod
    def of_feeds(
        cls, prices: DataFrame, ratios: DataFrame, output_dir: str, **kwargs
    ) -> "ResearchRun":
        """Create a run from the two raw feeds, which are parsed once for both the training and full panels."""
        cutoffs = kwargs.get("training_cutoff", TRAINING_CUTOFF), kwargs.get(
            "full_cutoff", FULL_CUTOFF
        )
        builder = PanelBuilder(prices, ratios, max(cutoffs) if all(cutoffs) else None)
        return cls(prices.sparkSession, builder.store, output_dir, **kwargs)

    def run(self) -> DataFrame:
        """Run the remaining stages and return the ``summary`` of each backtest's metrics and parameters."""
        self._stages(training_panels=partial(self._clean, self._training_cutoff))
        training_panels = self._load("training_panels")
        self._stages(
            market_check=partial(self._check_market, training_panels),
            initial=partial(self._report, training_panels, INITIAL),
            search=partial(adaptive_search, training_panels, n_trials=self._n_trials),
            full_panels=partial(self._clean, self._full_cutoff),
        )
        self._stages(
            tuned=partial(self._report, training_panels, self._tuned),
            validation=partial(self._validate, self._load("full_panels")),
        )
        return write_table(self._summary(), f"{self._dir}/summary")

    def _stages(self, **stages: Callable[[str], object]) -> None:
        """Run independent stages concurrently, passing each its output directory."""
        markers = Folder(self._spark, self._dir)

        def run_stage(name: str) -> None:
            if not markers.has(f"_finished_{name}"):
                log.info("Starting stage %s", name)
                stages[name](f"{self._dir}/{name}")
                markers.mark(f"_finished_{name}")

        run_concurrently(self._spark, *[partial(run_stage, name) for name in stages])

    def _clean(self, cutoff: date, stage_dir: str) -> None:
        self._store_panels(*panel_paths(stage_dir), cutoff, self._max_missing)

    def _load(self, stage: str) -> Panels:
        return load_panels(self._spark, *panel_paths(f"{self._dir}/{stage}"))

    def _check_market(self, panels: Panels, stage_dir: str) -> None:
        result = backtest(panels, entire_market, output_dir=stage_dir)
        performance_report(result, stage_dir)
        write_table(market_gap(result.returns, result.market), f"{stage_dir}/gaps")

    def _report(self, panels: Panels, parameters: Parameters, stage_dir: str) -> None:
        result, _ = cluster_backtest(panels, parameters, stage_dir)
        performance_report(result, stage_dir)

    def _validate(self, panels: Panels, stage_dir: str) -> None:
        result, _ = cluster_backtest(panels, self._tuned, stage_dir)
        performance_report(result, stage_dir)
        holdout_report(result, self._training_cutoff, stage_dir)

    @cached_property
    def _tuned(self) -> Parameters:
        best = self._spark.read.parquet(f"{self._dir}/search/best_parameters").first()
        if best is None:
            log.warning(
                "No trial has a Sharpe ratio, so the initial parameters are validated"
            )
            return INITIAL
        return Parameters(best.n, best.f, best.v, best.k)

    def _summary(self) -> DataFrame:
        def read_metrics(
            stage: str, table: str, parameters: Parameters | None
        ) -> DataFrame:
            df = self._spark.read.parquet(f"{self._dir}/{stage}/{table}")
            if "segment" not in df.columns:
                df = df.select(lit("train").alias("segment"), "*")
            param_values = parameters._asdict() if parameters else {}
            param_columns = [
                lit(value).alias(name) for name, value in param_values.items()
            ]
            return df.select(lit(stage).alias("stage"), "*", *param_columns)

        stage_metrics = [
            read_metrics("market_check", "metrics", None),
            read_metrics("initial", "metrics", INITIAL),
            read_metrics("tuned", "metrics", self._tuned),
            read_metrics("validation", "holdout_metrics", self._tuned),
        ]
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), stage_metrics
        )
