"""Tree aggregation of per-batch summaries computed with NumPy."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

TREE_FAN_IN = 256


def reduce_batches[Summary](
    df: DataFrame,
    summarise: Callable[[pa.RecordBatch], Iterable[tuple[int, Summary]]],
    combine: Callable[[int, Sequence[Summary]], Summary],
) -> dict[int, Summary]:
    """Reduce ``df`` to one summary per key without shuffling the input rows.

    Keys must have low cardinality, and a summary (tuples and arrays) must not grow with the row count. Each
    task merges its own batches, a second level merges groups of tasks, and a third merges those results.
    """

    def serialize_summaries(
        summaries: Iterable[tuple[int, Summary]], task_id: int
    ) -> pa.Table:
        arrow_schema = pa.schema(
            {"key": pa.int64(), "task": pa.int64(), "summary": pa.binary()}
        )
        records = [
            {"key": key, "task": task_id, "summary": pickle.dumps(summary)}
            for key, summary in summaries
        ]
        return pa.Table.from_pylist(records, arrow_schema)

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc = {}
        for key, summary in (pair for batch in batches for pair in summarise(batch)):
            acc[key] = combine(key, [acc[key], summary]) if key in acc else summary
        yield from serialize_summaries(
            acc.items(), TaskContext.get().partitionId()
        ).to_batches()

    def merge_partials(partials: pa.Table) -> pa.Table:
        partials = partials.sort_by("task").to_pydict()
        key = partials["key"][0]
        summaries = list(map(pickle.loads, partials["summary"]))
        return serialize_summaries(
            [(key, combine(key, summaries))], partials["task"][0]
        )

    schema = "key bigint, task bigint, summary binary"
    merged = (
        df.mapInArrow(reduce_partition, schema)
        .selectExpr("*", f"task % {TREE_FAN_IN} AS branch")
        .groupBy("key", "branch")
        .applyInArrow(merge_partials, schema)
        .groupBy("key")
        .applyInArrow(merge_partials, schema)
    )
    return {row.key: pickle.loads(row.summary) for row in merged.collect()}
