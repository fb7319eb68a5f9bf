"""Fit thousands of k-means models in parallel, over groups of any size.

A points table has ``group`` (an int, such as a month index), ``point_id`` (a long, unique within its
group), ``history`` (an int) and ``features``. Each ``FitConfig`` clusters only the points in a group
that have enough history, so trials with different lookbacks share one copy of the points.

A fit runs the same sequence of passes over its points at any scale. The points are counted first.
Fits small enough for a single task run locally within one, all in one Spark job. Larger fits share
distributed passes over materialized point blocks, using stored labels to skip most distance computations.
Only models are collected to the driver: a few kilobytes per month and fit, for any number of securities.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, get, lit, size, unix_date

from panelfolio.kernels.arrays import group_indices_by_key, scatter_rows, to_matrix
from panelfolio.kernels.cluster_model import (
    MODEL_SCHEMA,
    ClusterModel,
    FitConfig,
    run_fits,
)
from panelfolio.kernels.components import Spread
from panelfolio.operators.features import compute_covariance_stats
from panelfolio.operators.joins import join_lookup
from panelfolio.operators.point_blocks import PointBlocks, PointSet
from panelfolio.sources.scratch import scratch_scope
from panelfolio.sources.tables import arrow_schema, create_small_table

TASK_POINTS = 100_000
# This many groups provide enough parallelism on their own. A group is then split across tasks only if
# its feature matrix is too large for one task's memory.
MANY_GROUPS = 4
TASK_NUMBERS = 12 << 20
# Approximate minimum workload per task, measured as points multiplied by fits.
TASK_WORK = 500_000
# Each task gets its own copy of a group's points, so extra fits lengthen tasks instead of adding tasks.
TASKS_PER_CORE = 4

# Keyed by group, then by slot (the fit's index in the group's list). Fits with no points have no model.
Models = dict[int, dict[int, ClusterModel]]


def as_points(vectors: DataFrame, group: Column, point_id: Column) -> DataFrame:
    """Convert feature vectors to a points table, for fits with no minimum history."""
    return vectors.withColumns(
        {"group": group, "point_id": point_id, "history": lit(0)}
    )


def points_by_date(vectors: DataFrame, date: str = "date") -> DataFrame:
    """Convert feature vectors to a points table with one group per date."""
    return as_points(vectors, unix_date(date), col("permno"))


def fit_clusters(
    points: DataFrame,
    get_fits: Callable[[int], Sequence[FitConfig]],
    max_task_points: int | None = None,
) -> Models:
    """Fit a model for each config that ``get_fits`` returns for a group. ``points`` is read several times.

    Clusters are numbered from 0 in order of their lowest ``point_id``. A model depends only on its own
    points and config, so results are reproducible and unaffected by other fits. No task receives more than
    ``max_task_points`` points of a group; the default is derived from the number of groups and features.
    """
    sizes = defaultdict(dict)
    for group, history, count in sorted(
        points.groupBy("group", "history").count().collect()
    ):
        sizes[group][history] = count
    if max_task_points is None:
        max_task_points = (
            _max_points_per_task(points) if len(sizes) >= MANY_GROUPS else TASK_POINTS
        )
    fits = {group_id: get_fits(group_id) for group_id in sizes}
    total_work = sum(
        len(fits[group_id]) * sum(sizes[group_id].values()) for group_id in sizes
    )
    target_work = max(
        TASK_WORK,
        total_work
        // (TASKS_PER_CORE * points.sparkSession.sparkContext.defaultParallelism),
    )
    tasks = [
        task
        for group_id in sizes
        for task in plan_fit_tasks(
            group_id, fits[group_id], sizes[group_id], max_task_points, target_work
        )
    ]
    tasks.sort(key=lambda task: -task.work)
    small_tasks = [task for task in tasks if task.n_points <= max_task_points]
    large_tasks = [task for task in tasks if task.n_points > max_task_points]

    models = defaultdict(dict)
    for group, slot, model in [
        *_fit_in_tasks(points, small_tasks),
        *_fit_distributed(points, large_tasks),
    ]:
        models[group][slot] = model
    return dict(models)


def cluster_labels(models: Models) -> Column:
    """Return an array column with each point's cluster label per slot, or -1 where the fit excludes it."""

    @arrow_udf("array<int>")
    def nearest_clusters(
        groups: pa.Array, histories: pa.Array, features: pa.Array
    ) -> pa.Array:
        matrix = to_matrix(features)
        history = histories.to_numpy()
        label_chunks = []
        for group, rows in group_indices_by_key(groups.to_numpy()):
            models_by_slot = models.get(group, {})
            labels = np.full(
                (len(rows), max(models_by_slot, default=-1) + 1), -1, dtype=np.int32
            )
            for slot, model in models_by_slot.items():
                is_eligible = history[rows] >= model.min_history
                labels[is_eligible, slot] = model.label(matrix[rows[is_eligible]])
            label_chunks.append((rows, labels))
        return scatter_rows(label_chunks)

    return nearest_clusters("group", "history", "features")


def assign_clusters(points: DataFrame, fit: FitConfig) -> DataFrame:
    """Fit every group with the same config and add each point's ``cluster``.

    The ``n_clusters`` column is lower than requested for groups with too few distinct points.
    """
    models = fit_clusters(points, lambda _: [fit])
    cluster_counts = [
        (group, len(models_by_slot[0].centres))
        for group, models_by_slot in models.items()
    ]
    counts_df = create_small_table(
        points.sparkSession, cluster_counts, "group int, n_clusters int"
    )
    joined_df = join_lookup(
        points, counts_df, ["group"], len(cluster_counts), spread_by="point_id"
    )
    return joined_df.withColumn("cluster", get(cluster_labels(models), 0))


@dataclass(frozen=True)
class FitTask:
    """A batch of fits for one group, keyed by slot, that share one copy of its ``n_points`` points."""

    group: int
    fits: dict[int, FitConfig]
    n_points: int

    @property
    def min_history(self) -> int:
        """The minimum history a point needs to be included in at least one fit."""
        return min(fit.min_history for fit in self.fits.values())

    @property
    def work(self) -> int:
        """The estimated workload: the number of points times the number of fits."""
        return self.n_points * len(self.fits)


def plan_fit_tasks(
    group: int,
    fits: Sequence[FitConfig],
    sizes: Mapping[int, int],
    limit: int,
    target_work: int = TASK_WORK,
) -> list[FitTask]:
    """Batch a group's fits, ordered by lookback, into tasks of roughly ``target_work`` each.

    ``sizes`` maps history to point count. Fits over ``limit`` points are batched if they use the same points.
    """
    tasks = []
    for slot, fit in sorted(enumerate(fits), key=lambda item: item[1].min_history):
        n_points = sum(
            count for history, count in sizes.items() if history >= fit.min_history
        )
        last_task = tasks[-1] if tasks else None
        if not n_points:
            break
        if last_task and (
            n_points == last_task.n_points
            if last_task.n_points > limit
            else last_task.work < target_work
        ):
            last_task.fits[slot] = fit
        else:
            tasks.append(FitTask(group, {slot: fit}, n_points))
    return tasks


def _max_points_per_task(points: DataFrame) -> int:
    return TASK_NUMBERS // (points.select(size("features")).first()[0] + 1)


def _points_by_task(points: DataFrame, tasks: Sequence[FitTask]) -> DataFrame:
    tasks_df = create_small_table(
        points.sparkSession,
        [(task_id, task.group, task.min_history) for task_id, task in enumerate(tasks)],
        "task int, group int, min_history int",
    )
    joined_df = join_lookup(
        points, tasks_df, ["group"], len(tasks), spread_by="point_id"
    )
    return joined_df.filter("history >= min_history")


def _fit_in_tasks(
    points: DataFrame, tasks: Sequence[FitTask]
) -> Iterator[tuple[int, int, ClusterModel]]:
    """Partition the points by task and fit locally. Fits with the same lookback share one decomposition."""
    if not tasks:
        return
    fits_by_task = [task.fits for task in tasks]
    schema = f"task int, slot int, {MODEL_SCHEMA}"
    result_schema = arrow_schema(schema)

    def fit_task(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        task_id = key[0].as_py()
        point_ids = table["point_id"].to_numpy()
        matrix = to_matrix(table["features"])
        history = table["history"].to_numpy()
        sort_order = point_ids.argsort()
        records = []
        for lookback, fit_items in groupby(
            fits_by_task[task_id].items(), lambda item: item[1].min_history
        ):
            fits_by_slot = dict(fit_items)
            eligible_rows = sort_order[history[sort_order] >= lookback]
            vectors = matrix.take(eligible_rows, axis=0)
            models = run_fits(
                fits_by_slot.values(),
                vectors,
                point_ids[eligible_rows],
                Spread.of(vectors),
            )
            for slot, model in zip(fits_by_slot, models, strict=True):
                records.append({"task": task_id, "slot": slot, **model.to_record()})
        return pa.Table.from_pylist(records, result_schema)

    n_cores = points.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(n_cores, sum(task.work for task in tasks) // TASK_WORK)
    models_df = (
        _points_by_task(points, tasks)
        .selectExpr("task", "bigint(point_id) AS point_id", "history", "features")
        .repartitionById(min(n_partitions, len(tasks)), "task")
        .groupBy("task")
        .applyInArrow(fit_task, schema)
    )
    for record in models_df.toArrow().to_pylist():
        yield tasks[record["task"]].group, record["slot"], ClusterModel.from_record(
            record
        )


def _fit_distributed(
    points: DataFrame, tasks: Sequence[FitTask]
) -> Iterator[tuple[int, int, ClusterModel]]:
    """Project the points once per lookback, then run all fits in shared passes over the materialized scores."""
    if not tasks:
        return
    task_points_df = _points_by_task(points, tasks)
    covariance_stats = compute_covariance_stats(task_points_df, "task")
    fits = []
    point_sets = [PointSet(task.n_points, {}) for task in tasks]
    for task_id, task in enumerate(tasks):
        for slot, fit in task.fits.items():
            projection = point_sets[task_id].projections[len(fits)] = covariance_stats[
                task_id
            ].projection(fit.variance)
            fits.append((task.group, slot, fit, projection))
    with scratch_scope(points.sparkSession):
        results = PointBlocks(task_points_df, point_sets).run(
            [fit.passes(projection) for _, _, fit, projection in fits]
        )
    for (group, slot, fit, projection), result in zip(fits, results, strict=True):
        yield group, slot, fit.model(projection, *result)
