"""Exact ranking within groups of any size.

A window partitioned by month or sector would sort each whole group in one task. Instead, the rows are
range-partitioned evenly, each partition is counted independently, and the partition totals are
accumulated in a table with one row per partition and group.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from panelfolio.sources.scratch import materialize

# Up to this rank, Spark applies the limit to each group before the shuffle, so a plain window is safe.
WINDOW_TOP_N_LIMIT = 1000


def number_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add ``place``, the 1-based row number within each group, and ``group_size``.

    ``order`` must not produce ties.
    """
    numbered = (
        _range_partition(df, keys, order)
        .sortWithinPartitions(*keys, *order)
        .withColumn("_row", monotonically_increasing_id())
    )
    numbered = materialize(numbered, "numbered")
    partition_stats = numbered.groupBy("_slice", *keys).agg(
        count("*").alias("_size"), F.min("_row").alias("_first_row")
    )
    return (
        numbered.join(_with_offsets(partition_stats, keys), ["_slice", *keys])
        .withColumn("place", expr("_offset + _row - _first_row + 1"))
        .drop("_slice", "_row", "_first_row", "_offset")
    )


def with_preceding_count(
    counts: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    count_col: str,
) -> DataFrame:
    """Add ``ahead``: the sum of ``count_col`` over the preceding rows in the group.

    Given one row per distinct value, this ranks values regardless of how many rows are tied.
    """
    partitioned = materialize(_range_partition(counts, keys, order), "sliced")
    partition_stats = partitioned.groupBy("_slice", *keys).agg(
        F.sum(count_col).alias("_size")
    )
    window = Window.partitionBy("_slice", *keys).orderBy(*order)
    local_offset = F.sum(count_col).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - col(count_col)
    return (
        partitioned.join(_with_offsets(partition_stats, keys), ["_slice", *keys])
        .withColumn("ahead", col("_offset") + local_offset)
        .drop("_slice", "_offset")
    )


def running_max(
    df: DataFrame, order: Sequence[Column | str], value: Column
) -> DataFrame:
    """Add ``so_far``: the running maximum of ``value``, or null before the first non-null value.

    Non-null values must increase with ``order``. Each sorted partition then only needs a forward fill,
    and the rows are shuffled once.
    """

    def forward_fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = None
        for batch in filter(len, batches):
            current = batch["so_far"]
            indices = np.arange(1, len(batch) + 1)
            values = pa.concat_arrays(
                [pa.nulls(1, current.type) if filled is None else filled[-1:], current]
            )
            filled = values.take(
                np.maximum.accumulate(
                    indices * current.is_valid().to_numpy(zero_copy_only=False)
                )
            )
            batch = batch.drop_columns("so_far").append_column("so_far", filled)
            yield batch.append_column("_ends_batch", pa.array(indices == len(batch)))

    ordered = (
        _range_partition(df, [], order)
        .sortWithinPartitions(*order)
        .withColumn("so_far", value)
    )
    schema = ordered.withColumn("_ends_batch", lit(True)).schema.toNullable()
    partitioned = materialize(ordered.mapInArrow(forward_fill, schema), "sliced")
    preceding = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    partition_max = (
        partitioned.filter("_ends_batch")
        .groupBy("_slice")
        .agg(F.max("so_far").alias("_carried"))
    )
    return (
        partitioned.join(
            broadcast(
                partition_max.withColumn("_carried", F.max("_carried").over(preceding))
            ),
            "_slice",
        )
        .withColumn("so_far", coalesce("so_far", "_carried"))
        .drop("_slice", "_carried", "_ends_batch")
    )


def top_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their row number as ``place``."""
    if limit < WINDOW_TOP_N_LIMIT:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        numbered = df.withColumn("place", row_number)
    else:
        numbered = number_rows(df, keys, order).drop("group_size")
    return numbered.filter(col("place") <= limit)


def _range_partition(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Range-partition the rows. Bounds are sampled, so materialize the result before reading it twice."""
    return df.repartitionByRange(*keys, *order).withColumn(
        "_slice", spark_partition_id()
    )


def _with_offsets(partition_stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    running_window = Window.partitionBy(*keys).orderBy("_slice")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return partition_stats.withColumns(
        {
            "_offset": F.sum("_size").over(running_window) - col("_size"),
            "group_size": F.sum("_size").over(full_window),
        }
    ).drop("_size")
