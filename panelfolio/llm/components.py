"""Distributed connected components for graphs too large for a single machine.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each iteration
repoints every edge to its parent's minimum parent (pointer jumping), then merges the parents of each node.
The merge step also contracts any other edges connected within a task, which reduces the iteration count.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from panelfolio.llm.kernels.forests import LINK_SCHEMA, contract_links
from panelfolio.operators.joins import join_hot
from panelfolio.sources.scratch import materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the minimum node of its component as ``parent``. Root nodes get no row.

    ``edges`` must point from a ``node`` to a smaller ``parent``. An iteration can only remove edges or
    decrease their endpoints, so the algorithm has converged once the edge count and endpoint sum are stable.
    """
    metric_exprs = count("*"), F.sum(col("node").cast("decimal(38, 0)") + col("parent"))
    prev_metrics = [0, None]
    edges, metrics = materialize_with_metrics(edges, "links", *metric_exprs)
    while metrics != prev_metrics:
        prev_metrics = metrics
        edges, metrics = materialize_with_metrics(
            _merge_parents(_jump_pointers(edges)), "links", *metric_exprs
        )
    return edges


def _jump_pointers(edges: DataFrame) -> DataFrame:
    grandparents = edges.groupBy("node").agg(F.min("parent")).toDF("parent", "above")
    joined = join_hot(edges, grandparents, ["parent"], "node", "left")
    return joined.select("node", coalesce("above", "parent").alias("parent"))


def _merge_parents(edges: DataFrame) -> DataFrame:
    """Merge each node's parents. No skew here: upstream tasks emit one edge per node per batch of stars."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return contract_links(
            np.stack([batch["node"], batch["parent"]]) for batch in batches
        )

    return (
        edges.repartition("node")
        .sortWithinPartitions("node")
        .mapInArrow(contract_partition, LINK_SCHEMA)
    )
