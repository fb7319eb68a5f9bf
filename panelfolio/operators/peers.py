"""Nearest-neighbour search for each security's peers by fundamentals, without an all-pairs comparison.

A month too large for one task is partitioned into cells by median-split trees, level by level, until every
cell fits in a task. Each cell is searched independently. A security then queries only the other cells that
are closer than its farthest peer so far.
"""

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from panelfolio.functions.numeric import uniform_hash_sql
from panelfolio.kernels.neighbours import Points, Tree, search
from panelfolio.operators.cleaning import PANEL_KEY
from panelfolio.operators.joins import join_lookup
from panelfolio.operators.ranking import top_rows
from panelfolio.sources.scratch import materialize, materialize_with_metrics
from panelfolio.sources.tables import arrow_schema

# This search radius factor gives about 99% recall on financial ratios.
REACH = 0.6
CELL_POINTS = 50_000
TREE_DEPTH = 6
TREE_SAMPLE = 16_384
CELL = ["date", "cell"]
RESULT = ["date", "permno", "place", "peer.peer_permno", "peer.distance"]
PEERS = "peers array<struct<distance: double, peer_permno: bigint>>"
FOUND_SCHEMA = f"date date, permno bigint, features array<double>, jitter double, cell bigint, {PEERS}"
OFFERS_SCHEMA = f"date date, permno bigint, worst double, {PEERS}"


class _TreeLevel(NamedTuple):
    """One level of the partitioning, with a tree for each oversized cell."""

    trees: DataFrame
    n_trees: int


def nearest_peers(
    vectors: DataFrame,
    count: int = 5,
    reach: float = REACH,
    cell_points: int = CELL_POINTS,
) -> DataFrame:
    """Find each security's ``count`` nearest neighbours by ``features`` within the same ``date``, excluding itself.

    Reported distances are exact. ``reach`` trades recall for speed: the far side of a split is searched if the
    split is closer than that fraction of the farthest peer's distance so far, so 1 gives the exact neighbours.
    ``vectors`` is read several times, so it should come directly from a materialized table.
    """
    local_schema = arrow_schema(FOUND_SCHEMA)
    candidate_schema = arrow_schema(OFFERS_SCHEMA)

    def with_peers(queries: pa.Table, members: pa.Table, schema: pa.Schema) -> pa.Table:
        peers = search(
            Points.of(queries), Points.of(members.sort_by("permno")), count, reach
        )
        return queries.append_column("peers", peers).select(schema.names).cast(schema)

    points = _with_jitter(
        vectors.selectExpr("date", "permno", "features", "0L AS cell")
    )
    points, levels = _partition_into_cells(points, cell_points)
    local_peers = _gathered(points, CELL)
    local_peers = local_peers.applyInArrow(
        lambda cell: with_peers(cell, cell, local_schema), FOUND_SCHEMA
    )
    if not levels:
        return _explode_peers(local_peers).select(RESULT)

    routes = materialize(
        _route_to_candidate_cells(local_peers, levels, count, reach), "routes"
    )
    local_rows = routes.filter("is_home")
    remote_queries = routes.filter("NOT is_home").select(
        *CELL, "permno", "features", "worst"
    )
    query_groups, cell_groups = _salt_cell_queries(
        remote_queries, points, local_rows.select(CELL).distinct(), cell_points
    )
    remote_peers = query_groups.cogroup(cell_groups).applyInArrow(
        lambda queries, members: with_peers(queries, members, candidate_schema),
        OFFERS_SCHEMA,
    )
    remote_peers = remote_peers.withColumn(
        "peers", expr("filter(peers, peer -> peer.distance <= worst)")
    )
    candidates = (
        _explode_peers(local_rows.filter("crosses"))
        .union(_explode_peers(remote_peers))
        .drop("place")
    )
    top_peers = top_rows(candidates, PANEL_KEY, ["peer"], count).withColumn(
        "place", expr("int(place)")
    )
    all_peers = _explode_peers(local_rows.filter("NOT crosses")).unionByName(top_peers)
    return all_peers.select(RESULT)


def _with_jitter(points: DataFrame) -> DataFrame:
    return points.withColumn("jitter", expr(f"{uniform_hash_sql('permno')} * 1e-9"))


def _gathered(points: DataFrame, keys: list[str]) -> GroupedData:
    """Repartition and group by ``keys``. The jitter is recomputed from ``permno`` to avoid shuffling it."""
    return _with_jitter(points.drop("jitter").repartition(*keys)).groupBy(keys)


def _explode_peers(df: DataFrame) -> DataFrame:
    exploded = df.selectExpr(*PANEL_KEY, "posexplode(peers) AS (position, peer)")
    return exploded.selectExpr(*PANEL_KEY, "position + 1 AS place", "peer")


def _partition_into_cells(
    points: DataFrame, cell_points: int
) -> tuple[DataFrame, list[_TreeLevel]]:
    """Split oversized cells until none remain; return the points with their final ``cell`` and the tree levels."""

    def build_tree(key: tuple[pa.Scalar, ...], sample: pa.Table) -> pa.Table:
        target_cells = int(1.25 * sample["size"][0].as_py() / cell_points)
        tree = Tree.grow(
            Points.of(sample.sort_by("permno")),
            min(target_cells.bit_length(), TREE_DEPTH),
        )
        return pa.table(
            {
                "date": [key[0]],
                "cell": [key[1]],
                "axes": [tree.axes],
                "cuts": [tree.cuts],
            }
        )

    levels = []
    while True:
        cell_sizes = points.groupBy(CELL).agg(F.count("*").alias("size"))
        oversized_cells, (n_oversized,) = materialize_with_metrics(
            cell_sizes.filter(col("size") > cell_points), "crowded", F.count("*")
        )
        if not n_oversized:
            return points, levels
        trees = (
            join_lookup(points, oversized_cells, CELL, n_oversized, spread_by="permno")
            .filter(f"{uniform_hash_sql('permno', 'cell')} * size < {TREE_SAMPLE}")
            .groupBy(CELL)
            .applyInArrow(
                build_tree,
                "date date, cell bigint, axes array<int>, cuts array<double>",
            )
        )
        levels.append(_TreeLevel(materialize(trees, "trees"), n_oversized))
        zero_radius_cols = {"radius": lit(0.0), "crosses": lit(False)}
        points = _descend_level(points.withColumns(zero_radius_cols), levels[-1]).drop(
            *zero_radius_cols
        )


def _descend_level(points: DataFrame, level: _TreeLevel) -> DataFrame:
    """Route each point down one level. A split within its ``radius`` sends it to both sides and sets ``crosses``."""
    lookup_size = level.n_trees * 2**TREE_DEPTH
    routed = join_lookup(
        points, level.trees, CELL, lookup_size, spread_by="permno", how="left"
    )
    routed = routed.withColumn("node", lit(1))
    split_offset = expr("get(features, get(axes, node)) + jitter - get(cuts, node)")
    children = expr("""explode(CASE WHEN gap IS NULL THEN array(node)
                        WHEN abs(gap) < radius THEN array(2 * node, 2 * node + 1)
                        ELSE array(2 * node + int(gap > 0)) END)""")
    crosses = expr("crosses OR (abs(gap) < radius) IS TRUE")
    for _ in range(TREE_DEPTH):
        routed = (
            routed.withColumn("gap", split_offset)
            .withColumn("crosses", crosses)
            .withColumn("node", children)
        )
    cell = expr(f"cell * {2 ** (TREE_DEPTH + 1)} + node")
    return routed.withColumn("cell", cell).select(*points.columns)


def _route_to_candidate_cells(
    local_peers: DataFrame, levels: list[_TreeLevel], count: int, reach: float
) -> DataFrame:
    """Emit each point's peers for its own cell, and its features for every other cell that may hold a closer peer."""
    kth_distance = f"get(peers, {count - 1}).distance"
    routes = local_peers.withColumns(
        {
            "home": col("cell"),
            "cell": expr("0L"),
            "radius": expr(f"coalesce({kth_distance} * {reach}D, double('inf'))"),
            "crosses": lit(False),
        }
    )
    for level in levels:
        routes = _descend_level(routes, level)
    return routes.withColumn("is_home", expr("cell = home")).selectExpr(
        *CELL,
        "permno",
        "is_home",
        "crosses",
        "IF(is_home, peers, NULL) AS peers",
        "IF(is_home, NULL, features) AS features",
        f"IF(is_home, NULL, coalesce({kth_distance}, double('inf'))) AS worst",
    )


def _salt_cell_queries(
    queries: DataFrame, points: DataFrame, non_empty_cells: DataFrame, size: int
) -> tuple[GroupedData, GroupedData]:
    """Salt each cell's queries into groups of about ``size`` rows and replicate the cell's points to each group."""
    salt_counts = (
        queries.groupBy(CELL)
        .agg(expr(f"ceil(count(*) / {size}) AS n_parties"))
        .join(non_empty_cells, CELL)
    )
    salt_counts, (n_cells,) = materialize_with_metrics(
        salt_counts, "parties", F.count("*")
    )

    def group_by_salt(df: DataFrame, salt_expr: str) -> GroupedData:
        joined = join_lookup(df, salt_counts, CELL, n_cells, spread_by="permno")
        return _gathered(
            joined.withColumn("party", expr(salt_expr)).drop("n_parties"),
            [*CELL, "party"],
        )

    query_groups = group_by_salt(queries, "pmod(xxhash64(permno), n_parties)")
    return query_groups, group_by_salt(points, "explode(sequence(0L, n_parties - 1))")
