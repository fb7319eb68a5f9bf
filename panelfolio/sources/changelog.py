"""A keyed merge-on-read table that a stream updates by appending each micro-batch's changes."""

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by

from panelfolio.sources.storage import Folder, write_table

COMPACT_EVERY = 8

MergeFunction = Callable[[DataFrame], DataFrame]


def merge_by_latest_batch(key: Sequence[str]) -> MergeFunction:
    """Return a merge function that keeps the whole row with the highest ``batch_id`` for each key."""

    def merge(df: DataFrame) -> DataFrame:
        latest_values = [
            max_by(name, "batch_id").alias(name)
            for name in df.columns
            if name not in key
        ]
        return df.groupBy(*key).agg(*latest_values)

    return merge


class ChangeLog:
    """A log of Parquet segments, one per batch, with a ``merge`` that reduces any rows to one per key.

    A batch normally writes only its own changes. Every 8th batch also compacts the previous 7 segments,
    every 64th compacts the last 64 batches, and so on. Both the number of live segments and the write
    amplification therefore grow logarithmically with the number of batches.

    A segment is committed by its marker file and depends only on earlier segments. A batch that is replayed
    after a restart just overwrites its own segment, so appends are idempotent. Only one writer is supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: MergeFunction,
        sorted_by: str,
    ):
        self._spark = spark
        self._path = path
        self._folder = Folder(spark, path)
        self._schema = schema
        self._merge = merge
        self._sorted_by = sorted_by

    def append(
        self, changes: DataFrame, batch_id: int, is_merged: bool = False
    ) -> None:
        """Write a batch's changes. Batch IDs must be consecutive, starting from 0."""
        to_compact = list(
            _covering_segments(
                batch_id - 1, since=batch_id + 1 - _segment_span(batch_id)
            )
        )
        if to_compact:
            changes = changes.unionByName(self._read_segments(to_compact))
        merged = changes if is_merged and not to_compact else self._merge(changes)
        write_table(
            merged.sortWithinPartitions(self._sorted_by),
            f"{self._path}/segment={batch_id}",
        )
        self._folder.mark(f"segment={batch_id}/_finished")

    def changes(self, through_batch: int) -> DataFrame:
        """Return the unmerged rows as of a batch, so callers can filter them before paying for the merge."""
        return self._read_segments(list(_covering_segments(through_batch)))

    def read(self) -> DataFrame:
        """Return the merged table as of the last committed batch."""
        batch_ids = sorted(
            int(name.partition("=")[2]) for name in self._folder.names("segment=*")
        )
        committed = (
            batch
            for batch in reversed(batch_ids)
            if self._folder.has(f"segment={batch}/_finished")
        )
        return self._merge(self.changes(next(committed, -1)))

    def _read_segments(self, batch_ids: list[int]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            *[f"{self._path}/segment={n}" for n in batch_ids]
        )


def _segment_span(batch_id: int) -> int:
    """Return the number of batches covered by this batch's segment."""
    span = 1
    while (batch_id + 1) % (span * COMPACT_EVERY) == 0:
        span *= COMPACT_EVERY
    return span


def _covering_segments(batch_id: int, since: int = 0) -> Iterator[int]:
    """Yield the IDs of the segments that cover batches ``since`` through ``batch_id``, newest first."""
    while batch_id >= since:
        yield batch_id
        batch_id -= _segment_span(batch_id)
