"""Select the momentum leaders of each group and determine how many of them to hold.

``scored`` has one row per snapshot (``keys``) and security, with a group column, ``momentum`` and
the lookback window's ``returns``. The basket at depth d holds the top d securities of every group.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count_if,
    desc,
    expr,
    isnotnull,
    max_by,
    struct,
)

from panelfolio.functions.numeric import round_for_comparison
from panelfolio.functions.vectors import compound_array_returns
from panelfolio.operators.baskets import (
    basket_statistics,
    basket_totals,
    additive_column_names,
)
from panelfolio.operators.ranking import number_rows, top_rows
from panelfolio.sources.scratch import materialize, materialize_with_metrics

# Minimum block size for running sums over depth, which are split so that no task processes a whole group.
DEPTH_BLOCK = 256
FIRST_DEPTH = 16
DEEPENING = 8


def with_momentum(securities: DataFrame, months: int) -> DataFrame:
    """Add ``momentum``: the gross return, i.e. the product of ``1 + ret`` over ``returns``."""
    return securities.withColumn("momentum", compound_array_returns("returns", months))


def momentum_order() -> list[Column]:
    """Return the sort order: momentum descending, with ties broken by ascending ``permno``."""
    return [round_for_comparison("momentum").desc(), asc("permno")]


def leaders(
    scored: DataFrame, keys: Sequence[str], group: str, depth: int
) -> DataFrame:
    """Return the top ``depth`` securities of each group, with their rank as ``place``. Null groups are dropped."""
    return top_rows(
        scored.filter(isnotnull(group)), [*keys, group], momentum_order(), depth
    )


def leaders_and_laggards(
    scored: DataFrame, keys: Sequence[str], group: str, depth: int
) -> DataFrame:
    """Return the top and bottom ``depth`` securities of each group, with ``side`` 1 and -1 respectively.

    A group too small to fill both sides is split in half, dropping the middle security if its size is odd.
    """
    group_keys = [*keys, group]
    scored = scored.filter(isnotnull(group)).select(*group_keys, "permno", "momentum")
    scored = materialize(scored, "scored")
    reverse_order = [round_for_comparison("momentum").asc(), desc("permno")]
    top, bottom = (
        top_rows(scored, group_keys, order, depth)
        for order in (momentum_order(), reverse_order)
    )
    # In a small group a security can be in both sets; assign it to the side where its rank is better.
    return (
        top.withColumnRenamed("place", "from_top")
        .unionByName(
            bottom.withColumnRenamed("place", "from_bottom"), allowMissingColumns=True
        )
        .groupBy(*keys, "permno")
        .agg(
            F.min("from_top").alias("from_top"),
            F.min("from_bottom").alias("from_bottom"),
        )
        .fillna(depth + 1, ["from_top", "from_bottom"])
        .selectExpr(*keys, "permno", "int(sign(from_bottom - from_top)) AS side")
        .filter("side != 0")
    )


def momentum_deciles(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``decile`` within each snapshot, from 1 (lowest momentum) to 10 (highest)."""
    numbered = number_rows(scored, keys, [round_for_comparison("momentum"), "permno"])
    decile = expr("int(1 + 10 * (place - 1) DIV group_size)")
    return numbered.withColumn("decile", decile).drop("place", "group_size")


def select_by_sharpe(
    scored: DataFrame,
    keys: Sequence[str],
    group: str,
    months: int,
    first_depth: int = FIRST_DEPTH,
    best_place: str = "1",
) -> DataFrame:
    """Select each snapshot's basket at the first depth where the Sharpe ratio stops improving.

    Returns the members with ``place``, and the basket's ``depth``, ``sharpe`` and equal ``weight``.

    Nearly every search stops early, so only the top rows of each group are shuffled. Searches that are
    still improving at the limit are rerun with a higher one until all have stopped. ``best_place`` is an
    optional SQL expression for each security's best possible rank, used to prune rows before sorting.
    """
    keys = list(keys)
    scored = scored.selectExpr(
        *keys, "permno", group, "momentum", "returns", f"{best_place} AS best"
    )

    def get_candidates(limit: int, pending_keys: DataFrame | None) -> DataFrame:
        candidates = (
            scored if pending_keys is None else scored.join(pending_keys, keys, "semi")
        )
        return candidates.filter(col("best") <= limit).drop("best")

    return select_among(get_candidates, keys, group, months, first_depth)


def select_among(
    contenders: Callable[[int, DataFrame | None], DataFrame],
    keys: list[str],
    group: str,
    months: int,
    first_depth: int = FIRST_DEPTH,
) -> DataFrame:
    """Run the :func:`select_by_sharpe` search when there are too many scored securities to enumerate.

    ``contenders`` takes a rank limit and the keys of the pending searches (``None`` on the first call,
    meaning all). It must return at least the securities ranked within that limit in their group.
    """
    baskets = []
    pending_keys = None
    limit = first_depth
    while True:
        ranked = leaders(contenders(limit, pending_keys), keys, group, limit)
        ranked = materialize(ranked.drop("momentum"), "leaders")
        is_pending = col("depth") == limit
        stop_depths, (n_pending,) = materialize_with_metrics(
            first_local_maximum(sharpe_by_depth(ranked, keys, months, limit), keys),
            "depths",
            count_if(is_pending),
        )
        baskets.append(
            ranked.join(stop_depths.filter(~is_pending), keys).filter("place <= depth")
        )
        if not n_pending:
            break
        pending_keys = stop_depths.filter(is_pending).select(keys)
        limit *= DEEPENING
    return reduce(DataFrame.unionByName, baskets).selectExpr(
        *keys,
        "permno",
        group,
        "int(place) AS place",
        "int(depth) AS depth",
        "sharpe",
        "1 / n_members AS weight",
    )


def depth_curve(
    scored: DataFrame, keys: Sequence[str], group: str, months: int
) -> DataFrame:
    """Compute the Sharpe ratio at every depth, flagging the search's stopping depth and the global maximum."""
    keys = list(keys)
    members = scored.filter(isnotnull(group)).select(
        *keys, group, "permno", "momentum", "returns"
    )
    ranked = number_rows(members, [*keys, group], momentum_order())
    max_rank = ranked.agg(F.max("group_size")).first()[0] or 1
    curve = materialize(sharpe_by_depth(ranked, keys, months, max_rank), "curve")
    sort_key = struct(round_for_comparison("sharpe"), -col("depth"))
    best_depths = (
        curve.filter("sharpe IS NOT NULL")
        .groupBy(keys)
        .agg(max_by("depth", sort_key).alias("best"))
    )
    stop_depths = first_local_maximum(curve, keys).selectExpr(*keys, "depth AS chosen")
    return curve.join(stop_depths.join(best_depths, keys, "left"), keys).selectExpr(
        *keys,
        "int(depth) AS depth",
        "n_members",
        "sharpe",
        "depth = chosen AS is_chosen",
        "depth <=> best AS is_best",
    )


def sharpe_by_depth(
    ranked: DataFrame, keys: Sequence[str], months: int, max_rank: int
) -> DataFrame:
    """Compute the basket statistics at each ``depth`` from running sums over ``place``.

    ``max_rank`` is an upper bound on ``place``. Block size and block count both grow with its square root.
    """
    block_size = max(DEPTH_BLOCK, isqrt(max_rank))
    rank_totals = basket_totals(ranked, [*keys, "place"], months)
    rank_totals = rank_totals.withColumn("block", expr(f"(place - 1) DIV {block_size}"))
    if max_rank > block_size:
        prefix_totals = _block_prefix_totals(rank_totals, keys, months, block_size)
        # These few rows fan out into a lot of work, so stop Spark from coalescing their small partitions.
        num_partitions = ranked.sparkSession.sparkContext.defaultParallelism
        rank_totals = rank_totals.unionByName(prefix_totals).repartition(
            num_partitions, *keys, "block"
        )
    else:
        rank_totals = rank_totals.repartition(*keys)
    block_keys = ", ".join([*keys, "block"])
    rank_window = f"PARTITION BY {block_keys}, gaps ORDER BY place"
    running_totals = (
        rank_totals.selectExpr(
            *keys,
            "block",
            "gaps",
            "place",
            f"""coalesce(lead(place) OVER ({rank_window}) - 1,
                         max(place) OVER (PARTITION BY {block_keys})) AS last_depth""",
            *_running_sums(months, rank_window),
        )
        .filter("place <= last_depth")
        .withColumn("depth", expr("explode(sequence(place, last_depth))"))
    )
    return basket_statistics(running_totals, [*keys, "block", "depth"], months).drop(
        "block"
    )


def first_local_maximum(curve: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each snapshot's first ``depth`` that the next doesn't improve on, with its size and Sharpe ratio.

    A comparison with an undefined ratio never counts as an improvement. A nonzero mean return with zero
    volatility is treated as a positive or negative infinite ratio.
    """
    zero_vol_sharpe = (
        "IF(volatility = 0 AND mean_ret != 0, sign(mean_ret) * double('inf'), NULL)"
    )
    comparisons = (
        curve.withColumn(
            "merit", coalesce(round_for_comparison("sharpe"), expr(zero_vol_sharpe))
        )
        .selectExpr(
            *keys,
            """stack(2, depth, n_members, sharpe, merit, NULL, depth - 1, NULL, NULL, NULL, merit)
               AS (depth, n_members, sharpe, merit, next_merit)""",
        )
        .groupBy(*keys, "depth")
        .agg(
            expr("max(n_members) AS n_members"),
            expr("max(sharpe) AS sharpe"),
            expr("max(next_merit) > max(merit) AS beaten"),
        )
    )
    return (
        comparisons.filter("depth > 0 AND beaten IS NOT TRUE")
        .groupBy(*keys)
        .agg(
            expr("min(depth) AS depth"),
            expr("min_by(n_members, depth) AS n_members"),
            expr("min_by(sharpe, depth) AS sharpe"),
        )
    )


def _running_sums(months: int, window: str) -> list[str]:
    return [
        f"sum({name}) OVER ({window} ROWS UNBOUNDED PRECEDING) AS {name}"
        for name in additive_column_names(months)
    ]


def _block_prefix_totals(
    rank_totals: DataFrame, keys: Sequence[str], months: int, block_size: int
) -> DataFrame:
    """Return the prefix sums of all preceding blocks as extra rows at each block's first ``place``."""
    sum_exprs = [
        expr(f"sum({name}) AS {name}") for name in additive_column_names(months)
    ]
    snapshot_keys = ", ".join(keys)
    block_window = f"PARTITION BY {snapshot_keys}, gaps ORDER BY block"
    return (
        rank_totals.groupBy(*keys, "gaps", "block")
        .agg(*sum_exprs)
        .selectExpr(
            *keys,
            "gaps",
            "block",
            f"""coalesce(lead(block) OVER ({block_window}),
                         max(block) OVER (PARTITION BY {snapshot_keys})) AS last_block""",
            *_running_sums(months, block_window),
        )
        .filter("block < last_block")
        .withColumn("block", expr("explode(sequence(block + 1, last_block))"))
        .withColumn("place", expr(f"block * {block_size} + 1"))
        .drop("last_block")
    )
