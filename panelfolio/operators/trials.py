"""Validate, propose and batch-run hyperparameter trials of the cluster momentum strategy."""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    cos,
    desc,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    ln,
    pi,
    size,
    sort_array,
    sqrt,
    struct,
    when,
)

from panelfolio.functions.numeric import round_for_comparison, uniform_hash_sql
from panelfolio.functions.vectors import compound_array_returns
from panelfolio.kernels.arrays import (
    first_n_per_label,
    coalesce_batches,
    group_indices_by_key,
    to_matrix,
)
from panelfolio.kernels.cluster_model import FitConfig
from panelfolio.kernels.components import ProjectionScoreCache
from panelfolio.operators.calendar import Schedule
from panelfolio.operators.cleaning import Panels
from panelfolio.operators.clustering import Models, fit_clusters
from panelfolio.operators.features import feature_vectors
from panelfolio.operators.joins import join_lookup
from panelfolio.operators.selection import select_among, with_momentum
from panelfolio.operators.snapshots import matched_histories
from panelfolio.sources.scratch import materialize
from panelfolio.sources.tables import create_small_table
from panelfolio.study import SEARCH_RANGES, Parameters

TRIAL = ["run_id", *Parameters._fields]
TRIAL_SCHEMA = "run_id bigint, n int, f int, v double, k int"
LONGEST_LOOKBACK = SEARCH_RANGES["n"][1]

# A fit is keyed by its calendar number (group) and its index among that date's fits (slot).
FIT = ["group", "slot"]
CONTENDER_SCHEMA = (
    "group int, slot int, cluster int, permno bigint, returns array<double>"
)
# Number of points a task ranks per chunk.
CHUNK_POINTS = 100_000

# Each search wave after the first mutates the best trials so far and samples a fraction at random.
N_PARENTS = 15
FRESH_SHARE = 0.2
FIRST_STEP = 0.15


def is_valid_trial() -> Column:
    """Check that a trial has an id and ``n, f, v, k`` are in the search space. Null and NaN are invalid."""
    range_checks = [
        f"{name} BETWEEN {low} AND {high}"
        for name, (low, high) in SEARCH_RANGES.items()
    ]
    return expr(
        f"({' AND '.join(range_checks)} AND v > 0 AND v < 1 AND run_id IS NOT NULL) IS TRUE"
    )


def rank_trials(results: DataFrame) -> DataFrame:
    """Sort trials by descending Sharpe ratio, dropping nulls and breaking ties by lowest ``run_id``."""
    return results.filter("sharpe IS NOT NULL").orderBy(desc("sharpe"), "run_id")


def propose_trials(
    ids: DataFrame, history: DataFrame, n_waves: int, seed: int
) -> DataFrame:
    """Propose parameters for each ``run_id`` by adding Gaussian noise to one of the best trials so far.

    The step size decays with each wave, and values are reflected at the range bounds. With no history,
    and for a fraction of later trials, parameters are sampled uniformly from the whole search space.
    """

    def uniform(salt: str) -> Column:
        return expr(uniform_hash_sql(seed, "run_id", repr(salt)))

    def sample_parameter(name: str, low: float, high: float) -> Column:
        noise = sqrt(-2 * ln(uniform(f"{name} size"))) * cos(2 * pi() * uniform(name))
        perturbed = (col("parent")[name] - low) / (
            high - low
        ) + noise * FIRST_STEP / max(n_waves, 1)
        fraction = coalesce(1 - F.abs(1 - F.abs(perturbed) % 2), uniform(name))
        return low + (high - low) * least(greatest(fraction, lit(1e-9)), lit(1 - 1e-9))

    sorted_trials = sort_array(collect_list(struct(-col("sharpe"), *TRIAL)))
    parents = rank_trials(history).limit(N_PARENTS).agg(sorted_trials).scalar()
    # Squaring the uniform sample biases selection toward higher-ranked parents.
    parent = get("parents", (uniform("parent") ** 2 * size("parents")).cast("int"))
    integer_params = {
        name: floor(sample_parameter(name, low - 0.5, high + 0.5) + 0.5).cast("int")
        for name, (low, high) in SEARCH_RANGES.items()
    }
    return (
        ids.withColumn("parents", parents)
        .withColumn("parent", when(uniform("fresh") >= FRESH_SHARE, parent))
        .withColumns({**integer_params, "v": sample_parameter("v", 0.0, 1.0)})
        .select(TRIAL)
    )


class TrialRunner:
    """Selects holdings for a batch of trials, equivalent to running ``ClusterMomentum`` on each.

    All trials share one table with a row per security and date, built with the longest lookback in
    the search space. Shorter lookbacks are derived by filtering and slicing it.
    """

    def __init__(self, panels: Panels):
        self._spark = panels.prices.sparkSession
        self._panels = panels
        self._points = materialize(_build_trial_points(panels), "points")

    def periods_and_holdings(
        self, trials: Mapping[int, Parameters]
    ) -> tuple[DataFrame, DataFrame]:
        """Return the periods and holdings of valid trials, keyed by ``run_id``. Identical fits run once."""
        calendar = self._panels.calendar
        rows, slots = [], defaultdict(dict)
        for run_id, (n, f, v, k) in trials.items():
            config = FitConfig(k, v, min_history=n)
            for number in Schedule(n, frequency=f).buy_numbers(calendar):
                slot = slots[number].setdefault(config, len(slots[number]))
                rows.append(
                    (
                        run_id,
                        calendar.dates[number],
                        calendar.dates[number + f],
                        number,
                        slot,
                    )
                )

        models, canonical_slots = _deduplicate_models(
            fit_clusters(self._points, lambda number: list(slots.get(number, [])))
        )
        rows = [
            (*period, group, canonical_slots.get((group, slot), slot))
            for *period, group, slot in rows
        ]
        schema = "run_id bigint, buy_date date, sell_date date, group int, slot int"
        periods = create_small_table(self._spark, rows, schema)
        baskets = select_among(
            partial(self._contenders, models), FIT, "cluster", LONGEST_LOOKBACK
        )
        holdings = join_lookup(baskets, periods, FIT, len(rows), spread_by="permno")
        return periods.drop(*FIT), holdings.select(
            "run_id", "buy_date", "sell_date", "permno", "weight"
        )

    def _contenders(
        self, models: Models, limit: int, pending_fits: DataFrame | None
    ) -> DataFrame:
        """Return, for each fit, the candidates for the top ``limit`` securities of each cluster.

        A point's rank in its whole cluster can be no better than its rank within its chunk. Most rows of a
        wave are therefore pruned before the shuffle, and chunk boundaries do not affect the final result.
        """
        pending_models = models
        if pending_fits is not None:
            pending_models = {}
            for group, slot in pending_fits.collect():
                pending_models.setdefault(group, {})[slot] = models[group][slot]

        def select_candidates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in coalesce_batches(batches, CHUNK_POINTS):
                yield from _top_points_per_cluster(chunk, pending_models, limit)

        momenta = array(
            [
                round_for_comparison(compound_array_returns("returns", n + 1))
                for n in range(LONGEST_LOOKBACK)
            ]
        )
        points = self._points.filter(col("group").isin(list(pending_models)))
        points = points.withColumns(
            {"permno": expr("bigint(point_id)"), "momenta": momenta}
        )
        return with_momentum(
            points.mapInArrow(select_candidates, CONTENDER_SCHEMA), LONGEST_LOOKBACK
        )


def _build_trial_points(panels: Panels) -> DataFrame:
    histories = matched_histories(
        panels, range(len(panels.calendar)), LONGEST_LOOKBACK, n_ratios=1
    )
    points = feature_vectors(histories, panels.ratio_names).selectExpr(
        "calendar_no AS group", "permno AS point_id", "history", "returns", "features"
    )
    # Labelling loops over every date and fit in a batch, so keep the number of dates per batch small.
    return points.hint("rebalance", "group").sortWithinPartitions("group")


def _deduplicate_models(models: Models) -> tuple[Models, dict[tuple[int, int], int]]:
    """Return each group's distinct models and a mapping from ``(group, slot)`` to its canonical slot."""
    distinct_models = {group: {} for group in models}
    canonical_slots = {}
    for group, slots in models.items():
        slot_by_fingerprint = {}
        for slot, model in sorted(slots.items()):
            first_slot = canonical_slots[group, slot] = slot_by_fingerprint.setdefault(
                model.fingerprint(), slot
            )
            distinct_models[group].setdefault(first_slot, model)
    return distinct_models, canonical_slots


def _top_points_per_cluster(
    points: pa.RecordBatch, models: Models, limit: int
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``limit`` points per cluster for each model, by descending momentum and then by id."""
    features = to_matrix(points["features"])
    momenta = to_matrix(points["momenta"])
    ids = points["permno"].to_numpy()
    history = points["history"].to_numpy()
    for group, indices in group_indices_by_key(points["group"].to_numpy()):
        sorted_by_id = indices[ids[indices].argsort()]
        lookback = None
        for slot, model in sorted(
            models[group].items(), key=lambda item: item[1].min_history
        ):
            if model.min_history != lookback:
                lookback = model.min_history
                eligible = sorted_by_id[history[sorted_by_id] >= model.min_history]
                # Match Spark, which sorts NaN above every number.
                sort_keys = np.nan_to_num(momenta[eligible, lookback - 1], nan=np.inf)
                eligible = eligible[np.argsort(-sort_keys, kind="stable")]
                score_cache = ProjectionScoreCache(features.take(eligible, axis=0))
            clusters = model.label_scores(score_cache.under(model.projection))
            if len(top_indices := first_n_per_label(clusters, limit)):
                yield pa.record_batch(
                    {
                        "group": np.full(len(top_indices), group, np.int32),
                        "slot": np.full(len(top_indices), slot, np.int32),
                        "cluster": clusters[top_indices].astype(np.int32),
                        "permno": ids[eligible[top_indices]],
                        "returns": pc.list_slice(
                            points["returns"].take(eligible[top_indices]), 0, lookback
                        ),
                    }
                )
