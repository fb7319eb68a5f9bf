"""Broadcast and salted joins of a large table to a lookup table on potentially skewed keys."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from panelfolio.functions.numeric import quoted
from panelfolio.sources.tables import create_small_table

BROADCAST_ROWS = 500_000
SALTS = 64
HOT_SPLITS = 256
# Approximate limits for each partition of a month: panel securities, and probe rows that join to them.
PART_SECURITIES = 500_000
PART_ROWS = 2_000_000


def broadcast_join_by_month(
    rows: DataFrame,
    monthly_lookup: DataFrame,
    on: str | list[str] = "date",
    how: str = "inner",
) -> DataFrame:
    """Broadcast join a table that has at most one row per month end or per year.

    Broadcasting is always safe: dates have four-digit years, so the table stays under 120,000 rows.
    """
    return rows.join(broadcast(monthly_lookup), on, how)


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    size: int,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``lookup`` with a broadcast join if it is small, or a salted sort-merge join otherwise.

    ``size`` is the lookup's row count or an upper bound on it; a row containing an array counts once per
    element. ``spread_by`` is the column of ``rows`` hashed for the salt, and should vary within a join key.
    """
    if size <= BROADCAST_ROWS:
        return rows.join(broadcast(lookup), list(on), how)
    salted = rows.withColumn("_salt", pmod(F.hash(spread_by), lit(SALTS)))
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), lit(SALTS - 1))))
    return salted.join(replicated.hint("merge"), [*on, "_salt"], how).drop("_salt")


def join_hot(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join a lookup of any size when a single hot key may account for most of ``rows``, which is read twice.

    Each key is salted with a hash of ``spread_by``. Lookup rows are replicated only for the salts that occur,
    so keys with a single row need no replication.
    """
    salted = rows.withColumn("_salt", pmod(xxhash64(spread_by), lit(HOT_SPLITS)))
    replicated = salted.select(*on, "_salt").distinct().join(lookup, list(on))
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def join_within_months(
    rows: DataFrame, panel: DataFrame, spread_by: Sequence[str]
) -> DataFrame:
    """Inner join on ``permno`` and ``date`` to a panel that is unique on that key. Both inputs are read twice.

    A plain join scatters a portfolio's month across all tasks, so aggregating it shuffles every row again.
    Here each month gets only as many partitions as its size requires: securities are hashed into buckets
    (``_lane``), and oversized buckets are salted by ``spread_by``, with the bucket's panel rows replicated to
    each split. Neither table is broadcast.
    """
    spark = rows.sparkSession
    join_key = ["permno", "date"]
    max_securities = panel.groupBy("date").count().agg(F.max("count")).first()[0] or 0
    n_buckets = 1 + max_securities // PART_SECURITIES
    probe_rows = rows.withColumn("_asks", lit(True))
    panel_rows = panel.withColumn("_asks", lit(False))
    combined = probe_rows.unionByName(panel_rows, allowMissingColumns=True).dropna(
        subset=join_key
    )
    combined = combined.withColumn("_lane", pmod(xxhash64("permno"), n_buckets))

    buckets, n_partitions, n_rows = [], 0, 0
    for day, bucket, count in sorted(
        combined.filter("_asks").groupBy("date", "_lane").count().collect()
    ):
        n_splits = math.ceil(count / PART_ROWS)
        buckets.append((day, bucket, n_partitions, n_splits))
        n_partitions = n_partitions + n_splits
        n_rows = n_rows + count + n_splits * max_securities // n_buckets
    layout = create_small_table(
        spark, buckets, "date date, _lane bigint, _first int, _splits int"
    )
    n_tasks = max(spark.sparkContext.defaultParallelism, 2 * n_rows // PART_ROWS)

    probe_partition = (
        f"array(_first + pmod(hash({', '.join(map(quoted, spread_by))}), _splits))"
    )
    partition_ids = expr(
        f"explode(IF(_asks, {probe_partition}, sequence(_first, _first + _splits - 1)))"
    )
    security_window = (
        "OVER (PARTITION BY _part, permno ORDER BY _asks ROWS UNBOUNDED PRECEDING)"
    )
    panel_cols = [
        f"first({name}) {security_window} AS {name}"
        for name in map(quoted, panel.drop(*join_key).columns)
    ]
    return (
        join_lookup(
            combined, layout, ["date", "_lane"], len(buckets), spread_by="permno"
        )
        .withColumn("_part", partition_ids)
        .repartitionById(max(min(n_tasks, n_partitions), 1), "_part")
        .selectExpr(
            *map(quoted, rows.columns),
            *panel_cols,
            f"_asks != first(_asks) {security_window} AS _is_match",
        )
        .filter("_is_match")
        .drop("_is_match")
    )
