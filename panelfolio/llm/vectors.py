"""Helpers shared by both vector searches: input filtering and cogrouping index shards with query blocks."""

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from panelfolio.operators.ranking import top_rows

QUERIES_PER_BLOCK = 8192


def filter_finite_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Return ``id`` and ``vector`` for rows where both are non-null and every component is finite."""
    vectors = df.select(
        col(id_column).cast("bigint").alias("id"), col(vector_column).alias("vector")
    )
    is_finite = forall("vector", lambda value: F.abs(value.cast("double")) < math.inf)
    return vectors.filter(col("id").isNotNull() & is_finite)


def deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    """Keep the lexicographically smallest ``vector`` for each ``id``.

    Map-side aggregation prevents skew from duplicate ids. If all ids are unique, no vectors are shuffled.
    """
    if vectors.groupBy("id").count().filter("count > 1").isEmpty():
        return vectors
    return vectors.groupBy("id").agg(F.min("vector").alias("vector"))


def explode_range(count: Column | int) -> Column:
    """Explode a row into one row per integer from 0 to ``count - 1``."""
    return explode(sequence(lit(0).cast("bigint"), lit(count - 1)))


def hash_bucket(n_buckets: Column | int) -> Column:
    """Hash the row's ``id`` to a bucket from 0 to ``n_buckets - 1``."""
    return pmod(xxhash64("id"), lit(n_buckets))


def search_in_blocks(
    index: DataFrame,
    queries: DataFrame,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    score_type: str,
) -> DataFrame:
    """Apply ``search_fn`` to each index ``shard`` paired with each block of the queries routed to it.

    Both inputs carry their shard's query block count in ``blocks``. Shards and blocks are bounded in size,
    so neither side is broadcast or fully loaded by a single task.
    """
    # Both sides may derive from the same DataFrame, so re-alias to avoid ambiguous columns in cogroup.
    index, queries = (df.toDF(*df.columns) for df in (index, queries))
    index_groups = index.withColumn("block", explode_range(col("blocks"))).groupBy(
        "shard", "block"
    )
    query_groups = queries.withColumn("block", hash_bucket(col("blocks"))).groupBy(
        "shard", "block"
    )
    return index_groups.cogroup(query_groups).applyInArrow(
        search_fn, f"query_id bigint, vec_id bigint, score {score_type}"
    )


def merge_top_k(matches: DataFrame, k: int) -> DataFrame:
    """Merge per-shard matches into the top ``k`` for each query. Ties go to the smaller id."""
    if k < 1:
        raise ValueError("k must be at least 1")
    top_matches = top_rows(matches, ["query_id"], [desc("score"), "vec_id"], k)
    return top_matches.select(
        "query_id", col("place").cast("int").alias("rank"), "vec_id", "score"
    )


def partition_count(n_rows: int, rows_per_partition: int) -> int:
    """Return the number of partitions needed for ``n_rows`` rows, at least 1."""
    return max(1, math.ceil(n_rows / rows_per_partition))
