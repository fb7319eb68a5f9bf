"""Consistent-hash sharding with virtual nodes and bounded loads, implemented in Spark expressions.

Based on Mirrokni, Thorup and Zadimoghaddam, "Consistent Hashing with Bounded Loads" (2018). A key maps to
the next virtual node clockwise from its hash, and overflows clockwise while that node's shard is full.

All keys on the arc preceding a node share the same probe sequence. A table with one row per arc is therefore
enough to compute how many of them go to each shard, and a key's rank within its arc determines its placement.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    collect_list,
    count,
    expr,
    from_json,
    get,
    inline,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from panelfolio.operators.joins import BROADCAST_ROWS
from panelfolio.operators.ranking import number_rows
from panelfolio.sources.scratch import materialize_with_metrics

# The ring is sorted in a single task and its placements are broadcast. There are fewer than twice as many
# placements as nodes.
MAX_RING_NODES = BROADCAST_ROWS // 2
PLACEMENTS_SCHEMA = (
    "array<struct<first_place bigint, taken bigint, shard int, first_slot bigint>>"
)


def assign_shards(
    df: DataFrame,
    n_shards: int,
    key: str = "doc_id",
    virtual_nodes: int = 128,
    slack: float = 0.0,
) -> DataFrame:
    """Add a 0-based ``shard`` and a ``slot``, the row's contiguous 0-based index within its shard.

    Without ``slack``, shard row counts differ by at most one. With it, a shard may exceed the mean by
    that fraction, and fewer keys are reassigned when shards or rows are added.

    Null keys are hashed like any other. Rows with the same key each get a slot and overflow like distinct
    keys, in unspecified order. Existing ``shard`` or ``slot`` columns are overwritten, all others pass
    through, and empty input gives empty output.
    """
    if (
        min(n_shards, virtual_nodes) < 1
        or n_shards * virtual_nodes > MAX_RING_NODES
        or slack < 0
    ):
        raise ValueError(
            f"The ring must have 1 to {MAX_RING_NODES} nodes, and slack can't be negative"
        )
    ring = _build_hash_ring(df.sparkSession, n_shards, virtual_nodes)
    # The input partition id spreads a hot key across tasks and, unlike a row number, is stable on retry.
    hashed = df.select(struct("*"), xxhash64(key), spark_partition_id())
    with_arc = hashed.toDF("row", "position", "origin").withColumn(
        "arc", _find_arc(col("position"), ring)
    )

    placements = _compute_placements(
        ring, with_arc.groupBy("arc").count(), n_shards, slack
    )
    assigned = (
        number_rows(with_arc, ["arc"], ["position", "origin"])
        .join(broadcast(placements), "arc")
        .filter("place >= first_place AND place < first_place + taken")
    )
    slot = col("first_slot") + col("place") - col("first_place")
    row = col("row").withField("shard", col("shard")).withField("slot", slot)
    return assigned.select(row.alias("row")).select("row.*")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write sharded rows to a new directory as Parquet, partitioned by ``shard`` and sorted by ``slot``."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _build_hash_ring(
    spark: SparkSession, n_shards: int, virtual_nodes: int
) -> DataFrame:
    """Return each virtual node's ``owner`` shard, ``token``, and the index of the ``arc`` ending at it."""
    nodes = spark.range(n_shards * virtual_nodes, numPartitions=1).selectExpr(
        f"int(id DIV {virtual_nodes}) AS owner",
        f"xxhash64(id DIV {virtual_nodes}, id % {virtual_nodes}) AS token",
    )
    return nodes.withColumn(
        "arc", expr("row_number() OVER (ORDER BY token, owner) - 1")
    )


def _find_arc(position: Column, ring: DataFrame) -> Column:
    """Binary search for the index of the first token at or after ``position``, wrapping around the ring.

    The tokens are independent of the data, so they are embedded in the plan as a single literal.
    """
    n_nodes, tokens_json = ring.agg(
        count("*"), to_json(sort_array(collect_list("token")))
    ).first()
    tokens = from_json(lit(tokens_json), "array<bigint>")
    strides = array(*(lit(1 << bit) for bit in reversed(range(n_nodes.bit_length()))))

    def search_step(lower_bound: Column, stride: Column) -> Column:
        return when(
            get(tokens, lower_bound + stride - 1) < position, lower_bound + stride
        ).otherwise(lower_bound)

    return aggregate(strides, lit(0), search_step) % n_nodes


def _compute_placements(
    ring: DataFrame, arc_counts: DataFrame, n_shards: int, slack: float
) -> DataFrame:
    """Allocate each arc's keys to shards.

    Any iteration that leaves keys pending has filled at least one shard, and usually many.
    """
    total_keys = "sum(waiting) OVER ()"
    balanced_capacity = f"({total_keys} + {n_shards - 1} - owner) DIV {n_shards}"
    nodes = (
        ring.join(broadcast(arc_counts), "arc", "left")
        .selectExpr("arc", "owner", "coalesce(count, 0) AS waiting", "0L AS seated")
        .withColumn(
            "room",
            expr(
                f"ceil({1 + slack}D * {total_keys} / {n_shards})"
                if slack
                else balanced_capacity
            ),
        )
        .withColumn("stops", array().cast(PLACEMENTS_SCHEMA))
    )
    while True:
        nodes, (n_pending,) = materialize_with_metrics(
            _advance_pending_keys(nodes), "ring", F.sum("waiting")
        )
        if not n_pending:
            return nodes.select("arc", inline("stops"))
        nodes = nodes.coalesce(1)


def _advance_pending_keys(nodes: DataFrame) -> DataFrame:
    """Route pending keys to the next node whose shard has spare capacity. The nearest arcs take priority."""
    loads = (
        nodes.select(inline("stops"))
        .groupBy("shard")
        .agg(F.sum("taken"))
        .toDF("owner", "load")
    )
    available_node = "IF(load < room, struct(arc, owner, load, room), NULL)"
    next_available = f"coalesce(min({available_node}) OVER (ORDER BY arc DESC), min({available_node}) OVER ())"
    preceding_keys = (
        "sum(waiting) OVER (PARTITION BY next.owner ORDER BY hops, arc) - waiting"
    )
    placement = (
        "struct(seated + 1 AS first_place, taken, next.owner AS shard, first_slot)"
    )
    return (
        nodes.join(broadcast(loads), "owner", "left")
        .fillna(0, "load")
        .withColumn("next", expr(next_available))
        .withColumn("hops", expr("pmod(next.arc - arc, count(*) OVER ())"))
        .withColumn("first_slot", expr(f"next.load + {preceding_keys}"))
        .withColumn(
            "taken", expr("greatest(least(waiting, next.room - first_slot), 0)")
        )
        .selectExpr(
            "arc",
            "owner",
            "room",
            "waiting - taken AS waiting",
            "seated + taken AS seated",
            f"IF(taken > 0, array_append(stops, {placement}), stops) AS stops",
        )
    )
