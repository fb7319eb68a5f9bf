"""Approximate nearest neighbour search by cosine similarity, using an inverted multi-index.

The two halves of each unit vector are quantised separately, and the pair of centroids identifies its cell.
A query traverses cells in order of summed distance until it reaches its candidate budget. It is then routed
to the shards holding those cells, along with only the distance at which it stopped. Each shard selects its
cells using that threshold and reranks their entries on the original vectors.

The required budget depends on the data, so it is calibrated at build time: a sample of indexed rows is
searched by brute force, and their exact neighbours give the recall for any budget.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    exists,
    percentile_approx,
    size,
    xxhash64,
)

from panelfolio.llm.kernels.cells import (
    ShardLayout,
    Quantiser,
    rerank,
    summed_distances,
)
from panelfolio.llm.vectors import (
    QUERIES_PER_BLOCK,
    merge_top_k,
    filter_finite_vectors,
    deduplicate_by_id,
    partition_count,
    search_in_blocks,
)
from panelfolio.operators.joins import join_lookup
from panelfolio.sources.scratch import materialize

ENTRIES_PER_CELL = 16
# Limit per vector half. The cell size table is sent to every task and has up to MAX_CENTROIDS ** 2 entries.
MAX_CENTROIDS = 1024

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MultiIndex:
    """Valid vectors with their cells, and the search depths of the probe queries' exact neighbours."""

    entries: DataFrame
    quantiser: Quantiser
    layout: ShardLayout
    neighbour_depths: np.ndarray

    def budget_for(self, recall: float) -> int:
        """Return the minimum number of candidates per query at which the probe queries reach ``recall``."""
        if not len(self.neighbour_depths):
            return 1
        return int(np.quantile(self.neighbour_depths, recall, method="higher")) + 1

    def search(
        self,
        queries: DataFrame,
        k: int = 5,
        recall: float = 0.99,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        block_queries: int = QUERIES_PER_BLOCK,
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and exact cosine ``score`` for the top ``k`` matches.

        A query never matches its own id, and ties go to the smaller id. If there are fewer than ``k``
        other entries, all are returned. Queries are validated as in :func:`build_multi_index`, so invalid
        queries return no rows and duplicates are searched once.
        """
        quantiser, layout = self.quantiser, self.layout
        budget = max(self.budget_for(recall), k + 1)
        log.info(
            "A recall of %s takes %d of %d entries per query",
            recall,
            budget,
            layout.sizes.sum(),
        )

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                routes = layout.visits(quantiser.walks(batch["vector"]), budget)
                distances = quantiser.distances(batch["vector"])
                for row, (shards, last_cell) in enumerate(routes):
                    max_distance = np.full(
                        len(shards), summed_distances(*next(distances), last_cell)
                    )
                    replicas = batch.take(np.full(len(shards), row)).append_column(
                        "shard", pa.array(shards)
                    )
                    yield replicas.append_column("reach", pa.array(max_distance))

        @arrow_udf("bigint")
        def assign_shard(cells: pa.Array, hashes: pa.Array) -> pa.Array:
            return pa.array(layout.shards(cells.to_numpy(), hashes.to_numpy()))

        valid_queries = _nonzero_vectors(queries, id_column, vector_column)
        routed = valid_queries.mapInArrow(
            route_queries, f"{valid_queries.schema.toDDL()}, shard bigint, reach double"
        )
        routed = materialize(routed, "routed-queries")
        # Replicate each shard only once per block of queries routed to it.
        block_counts = routed.groupBy("shard").agg(
            ceil(count("*") / block_queries).alias("blocks")
        )
        join_inputs = (
            join_lookup(
                df,
                block_counts,
                ["shard"],
                partition_count(layout.sizes.sum(), layout.shard_rows),
                "id",
            )
            for df in (
                self.entries.withColumn("shard", assign_shard("cell", F.hash("id"))),
                routed,
            )
        )
        matches = search_in_blocks(
            *join_inputs,
            lambda entries, block: rerank(entries, block, k, quantiser),
            "double",
        )
        return merge_top_k(matches, k)


def build_multi_index(
    df: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    sample_rows: int = 32_768,
    probes: int = 256,
    probe_neighbours: int = 5,
    shard_rows: int = 16_384,
) -> MultiIndex:
    """Index all rows, training the codebooks on a hash-based sample of ``sample_rows`` rows.

    Up to ``probes`` sampled rows are held out from training and searched against all rows to measure the
    recall of their ``probe_neighbours`` nearest neighbours.

    Rows with a null id are dropped, as are vectors that are null, empty or zero, or contain a null or
    non-finite component. Vectors shorter than the median length are treated as zero-padded. Longer ones are
    assigned to cells by their leading components but scored in full. Rows are deduplicated by id, keeping
    the smallest vector in sort order. Other columns are ignored, and an empty index returns no matches.
    """
    vectors = _nonzero_vectors(df, id_column, vector_column)
    n_vectors, median_dim = vectors.agg(
        count("*"), percentile_approx(size("vector"), 0.5)
    ).first()
    sample = vectors.orderBy(xxhash64("id"), "id").limit(sample_rows).toArrow()
    n_held_out = min(probes, len(sample) // 2)
    n_centroids = min(math.isqrt(n_vectors // ENTRIES_PER_CELL) + 1, MAX_CENTROIDS)
    quantiser = Quantiser.fit(
        sample["vector"][n_held_out:], median_dim or 0, n_centroids
    )

    @arrow_udf("bigint")
    def assign_cell(batch: pa.Array) -> pa.Array:
        return pa.array(quantiser.cells(batch))

    entries = materialize(
        vectors.withColumn("cell", assign_cell("vector")), "multi-index"
    )
    cell_sizes = np.zeros(quantiser.n_cells, np.int64)
    counts = entries.groupBy("cell").count().toArrow()
    cell_sizes[counts["cell"].to_numpy()] = counts["count"].to_numpy()
    layout = ShardLayout(cell_sizes, shard_rows)

    probe_queries = sample.take(np.arange(n_held_out))
    true_cells = _find_true_neighbour_cells(entries, probe_queries, probe_neighbours)
    traversals = zip(
        probe_queries["id"].to_pylist(),
        quantiser.walks(probe_queries["vector"]),
        strict=True,
    )
    depths = [
        depth
        for qid, cells in traversals
        for depth in layout.entries_before(cells, true_cells.get(qid, []))
    ]
    return MultiIndex(entries, quantiser, layout, np.array(depths))


def _nonzero_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    vectors = filter_finite_vectors(df, id_column, vector_column)
    return deduplicate_by_id(vectors.filter(exists("vector", lambda value: value != 0)))


def _find_true_neighbour_cells(
    entries: DataFrame, probes: pa.Table, k: int
) -> dict[int, list[int]]:
    """Return the cells of each probe's exact ``k`` nearest neighbours, found by brute force.

    Intended for a small number of probes: ``k`` rows per probe are broadcast and collected.
    """

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from rerank(pa.table(batch), probes, k).to_batches()

    nearest = merge_top_k(
        entries.mapInArrow(
            search_partition, "query_id bigint, vec_id bigint, score double"
        ),
        k,
    )
    neighbour_cells = entries.select(col("id").alias("vec_id"), "cell").join(
        broadcast(nearest), "vec_id"
    )
    cells_by_query = neighbour_cells.groupBy("query_id").agg(collect_list("cell"))
    return dict(cells_by_query.collect())
