"""Exact top-k search by integer inner product, using an impact-ordered inverted index.

Rows are hash-partitioned into shards by id, so frequent vectors and dense dimensions do not cause
skew. Each shard scans its posting segments in descending impact order until its score bounds leave
only a few top-k candidates, then rescores those exactly.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, greatest, length, lit, size, transform, when

from panelfolio.llm.kernels.matches import build_match_table
from panelfolio.llm.kernels.postings import SHARD_SCHEMA, Shard
from panelfolio.llm.vectors import (
    QUERIES_PER_BLOCK,
    merge_top_k,
    explode_range,
    filter_finite_vectors,
    hash_bucket,
    deduplicate_by_id,
    partition_count,
    search_in_blocks,
)
from panelfolio.sources.scratch import materialize


@dataclass(frozen=True)
class ImpactIndex:
    """A materialized index with one row per shard, and the scale used to quantise its vectors."""

    shards: DataFrame
    n_shards: int
    scale: float

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        block_queries: int = QUERIES_PER_BLOCK,
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` inner products.

        Self-matches are excluded, and ties are broken by the smaller id. If there are fewer than ``k``
        other rows, all are returned. Queries are preprocessed as in :func:`build_impact_index`, so
        invalid ones are dropped and the rest are deduplicated by id.
        """

        def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
            if not len(shard) or not len(query_block):
                return build_match_table([], [], np.int64)
            return Shard.from_row(shard).search(query_block, k)

        query_vectors = _quantise_vectors(queries, id_column, vector_column, self.scale)
        n_blocks = lit(partition_count(query_vectors.count(), block_queries)).alias(
            "blocks"
        )
        shard_queries = query_vectors.select(
            "*", n_blocks, explode_range(self.n_shards).alias("shard")
        )
        matches = search_in_blocks(
            self.shards.select("*", n_blocks), shard_queries, search_shard, "bigint"
        )
        return merge_top_k(matches, k)


def build_impact_index(
    df: DataFrame,
    scale: float = 1024,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    shard_components: int = 1 << 19,
) -> ImpactIndex:
    """Build an index over the vectors, quantising each component ``x`` to ``floor(scale * x)``.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter vectors
    are treated as zero-padded, so empty and all-zero vectors score 0. Components and scores saturate
    at the 64-bit integer limits. Rows are deduplicated by id, keeping the minimum vector. Other
    columns are ignored, and an empty index returns no matches.

    Vector lengths within a shard differ by less than a factor of two, which limits padding from outliers.
    """

    def build_shard(shard_rows: pa.Table) -> pa.Table:
        return (
            Shard.build(shard_rows)
            .to_row()
            .append_column("shard", shard_rows["shard"][:1])
        )

    vectors = _quantise_vectors(df, id_column, vector_column, scale)
    shard_id, n_shards = _plan_shards(vectors, shard_components)
    grouped = vectors.withColumn("shard", shard_id).groupBy("shard")
    shards = grouped.applyInArrow(build_shard, f"{SHARD_SCHEMA}, shard bigint")
    return ImpactIndex(materialize(shards, "impact-index"), n_shards, scale)


def _plan_shards(vectors: DataFrame, shard_components: int) -> tuple[Column, int]:
    """Return the shard id column and shard count. The 31 power-of-two length buckets are sharded separately."""
    width = greatest(size("vector"), lit(1))
    length_bucket = length(F.bin(width))
    bucket_stats = (
        vectors.groupBy(length_bucket).agg(F.count("*"), F.max(width)).collect()
    )
    shard_id, n_shards = lit(0).cast("bigint"), 0
    for bucket, count, max_width in sorted(bucket_stats):
        n_bucket_shards = min(
            partition_count(count * max_width, shard_components), count
        )
        shard_id = when(
            length_bucket == bucket, n_shards + hash_bucket(n_bucket_shards)
        ).otherwise(shard_id)
        n_shards += n_bucket_shards
    return shard_id, max(n_shards, 1)


def _quantise_vectors(
    df: DataFrame, id_column: str, vector_column: str, scale: float
) -> DataFrame:
    scaled = transform("vector", lambda value: floor(value.cast("double") * scale))
    return deduplicate_by_id(
        filter_finite_vectors(df, id_column, vector_column)
    ).withColumn("vector", scaled)
