"""Distributed k-means passes for groups too large for one task, using persisted scores and labels.

Points are projected once and stored in blocks of bounded size. Each pass reads the blocks with the previous
pass's labels and writes only the new labels, 3 bytes per point and fit. Both tables are bucketed identically,
so no pass shuffles points, and losing an executor only reruns its tasks from the current pass.
"""

import logging
import math
import pickle
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from panelfolio.kernels.arrays import to_matrix
from panelfolio.kernels.bounds import BoundedPoints
from panelfolio.kernels.components import Projection
from panelfolio.kernels.kmeans import (
    PassResult,
    SamplingPass,
    PassGenerator,
    AggregationPass,
)
from panelfolio.operators.joins import join_lookup
from panelfolio.operators.reduction import reduce_batches
from panelfolio.sources.buckets import (
    Bucketing,
    bucket_count,
    repartition_by_bucket,
    read_bucketed_table,
    write_buckets,
)
from panelfolio.sources.scratch import scratch_path
from panelfolio.sources.storage import Folder
from panelfolio.sources.tables import create_small_table

# Approximate limit on the number of feature values or labels in a block.
VALUES_PER_BLOCK = 1 << 19
# Blocks are hashed to buckets, which only balances well with several blocks per bucket.
BLOCKS_PER_BUCKET = 4
BLOCK_BUCKETING = Bucketing("block", ("block",))

log = logging.getLogger(__name__)


class PointSet(NamedTuple):
    """The size of a point set and the projection of each fit that runs on it, keyed by fit ID."""

    n_points: int
    projections: Mapping[int, Projection]

    def shared_axes(self) -> tuple[list[Projection], dict[int, list[int]]]:
        """Deduplicate axes across fits; return one projection per distinct axis and each fit's axis indices."""
        axis_index, columns = {}, {}
        for fit_id, (mean, axes, _) in self.projections.items():
            columns[fit_id] = [
                axis_index.setdefault((tuple(mean), tuple(axis)), len(axis_index))
                for axis in axes
            ]
        return [
            Projection(np.array(mean), np.array([axis]), None)
            for mean, axis in axis_index
        ], columns


class PointBlocks:
    """Bucketed block storage for ``points``, whose ``task`` column is an index into ``point_sets``.

    ``n_distances`` counts the point-to-centroid distances computed across all passes.
    """

    def __init__(self, points: DataFrame, point_sets: Sequence[PointSet]):
        self._spark = points.sparkSession
        self._folder = Folder(
            self._spark, scratch_path(self._spark, "point-blocks")
        ).location
        self._n_buckets = bucket_count(
            self._spark, sum(ps.n_points * len(ps.projections) for ps in point_sets)
        )
        axes_by_task, self._columns = zip(
            *(ps.shared_axes() for ps in point_sets), strict=True
        )

        def project_block(members: pa.Table) -> pa.Table:
            members = members.sort_by("point_id")
            axes = axes_by_task[members["task"][0].as_py()]
            features = to_matrix(members["features"])
            scores = np.hstack(
                [features[:, :0], *(axis.scores(features) for axis in axes)]
            )
            payload = pickle.dumps((scores, members["point_id"].to_numpy()))
            return members.select(["block", "task"])[:1].append_column(
                "points", [[payload]]
            )

        bucketed = repartition_by_bucket(
            self._with_blocks(points, point_sets), self._n_buckets, BLOCK_BUCKETING
        )
        blocks = bucketed.groupBy("block").applyInArrow(
            project_block, "block bigint, task int, points binary"
        )
        self._blocks = self._store(blocks, "points")
        self._labels = None
        self.n_passes = self.n_distances = 0

    def run(
        self, generators: Sequence[PassGenerator]
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Advance all unfinished fits one pass at a time until they complete, and return their final results."""
        pass_results = dict.fromkeys(range(len(generators)))
        final_results = [None] * len(generators)
        while pass_results:
            passes = {}
            for fit_id, result in pass_results.items():
                try:
                    passes[fit_id] = generators[fit_id].send(result)
                except StopIteration as stop:
                    final_results[fit_id] = stop.value
            pass_results = self.answer(passes) if passes else {}
        log.info(
            "%d fits took %d passes and %d distances",
            len(generators),
            self.n_passes,
            self.n_distances,
        )
        return final_results

    def labelled(self) -> DataFrame:
        """Return each block's ``points`` with their latest ``labellings``, which are null before the first pass."""
        if self._labels is None:
            return self._blocks.withColumn("labellings", lit(None).cast("binary"))
        return self._blocks.join(
            self._labels.select("block", "labellings").hint("shuffle_hash"), "block"
        )

    def answer(
        self, passes: Mapping[int, SamplingPass | AggregationPass]
    ) -> dict[int, PassResult]:
        """Run one pass for each fit in ``passes``. An omitted fit loses its labels and cannot be resumed."""
        active_fits = [
            {fit_id: cols[fit_id] for fit_id in cols if fit_id in passes}
            for cols in self._columns
        ]

        def run_passes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in (
                batch[i : i + 1].to_pylist()[0]
                for batch in batches
                for i in range(len(batch))
            ):
                yield _run_block_passes(row, passes, active_fits[row["task"]])

        def deserialize(
            batch: pa.RecordBatch,
        ) -> Iterator[tuple[int, tuple[PassResult, int]]]:
            return (
                item
                for payload in batch["answers"]
                for item in pickle.loads(payload.as_py()).items()
            )

        def combine(
            fit_id: int, partials: Sequence[tuple[PassResult, int]]
        ) -> tuple[PassResult, int]:
            results, counts = zip(*partials, strict=True)
            return passes[fit_id].combine(results), sum(counts)

        blocks = self.labelled().filter(
            col("task").isin([task for task, fits in enumerate(active_fits) if fits])
        )
        block_results = blocks.mapInArrow(
            run_passes, "block bigint, labellings binary, answers binary"
        )
        self.n_passes += 1
        self._labels = self._store(block_results, f"labels_{self.n_passes % 2}")
        totals = reduce_batches(self._labels.select("answers"), deserialize, combine)
        self.n_distances += sum(count for _, count in totals.values())
        return {fit_id: result for fit_id, (result, _) in totals.items()}

    def _with_blocks(
        self, points: DataFrame, point_sets: Sequence[PointSet]
    ) -> DataFrame:
        max_block_points = sum(ps.n_points for ps in point_sets) / (
            BLOCKS_PER_BUCKET * self._n_buckets
        )

        def count_blocks(point_set: PointSet) -> int:
            width = max(
                len(point_set.projections),
                *(len(proj.mean) for proj in point_set.projections.values()),
            )
            return math.ceil(
                point_set.n_points / min(VALUES_PER_BLOCK / width, max_block_points)
            )

        counts = create_small_table(
            self._spark,
            list(enumerate(map(count_blocks, point_sets))),
            "task int, n_blocks bigint",
        )
        block_expr = (
            "shiftleft(bigint(task), 32) + pmod(xxhash64(point_id), n_blocks) AS block"
        )
        joined = join_lookup(
            points, counts, ["task"], len(point_sets), spread_by="point_id"
        )
        return joined.selectExpr(
            block_expr, "task", "bigint(point_id) AS point_id", "features"
        )

    def _store(self, df: DataFrame, name: str) -> DataFrame:
        write_buckets(df, f"{self._folder}/{name}", self._n_buckets, BLOCK_BUCKETING)
        return read_bucketed_table(
            self._spark,
            f"{self._folder}/{name}",
            df.schema,
            self._n_buckets,
            BLOCK_BUCKETING,
        )


def _run_block_passes(
    block: Mapping,
    passes: Mapping[int, SamplingPass | AggregationPass],
    columns_by_fit: Mapping[int, list[int]],
) -> pa.RecordBatch:
    scores, ids = pickle.loads(block["points"])
    previous_labellings = (
        pickle.loads(block["labellings"]) if block["labellings"] else {}
    )
    labellings, results = {}, {}
    for fit_id, columns in columns_by_fit.items():
        previous = (
            previous_labellings[fit_id].widened()
            if fit_id in previous_labellings
            else None
        )
        points = BoundedPoints(scores.take(columns, axis=1), ids, previous)
        results[fit_id] = passes[fit_id].run(points), points.n_distances
        if points.known:
            labellings[fit_id] = points.known.narrowed()
    serialized = {
        "labellings": [pickle.dumps(labellings)],
        "answers": [pickle.dumps(results)],
    }
    return pa.record_batch({"block": [block["block"]], **serialized})
