"""Mean, volatility and Sharpe ratio of equal-weight baskets with missing returns.

A basket's variance is the sum of its members' pairwise covariances, each over the months in which
both have a return. Covariance is linear in each member, so members with the same null pattern can be
summed first. That leaves one series per null pattern: usually a handful, and at most ``2 ** n_months``
regardless of basket size. When a long lookback makes that bound too large for one task, the patterns
are split into blocks, and each pair of blocks is summed in a separate task.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, ceil, collect_list, expr

from panelfolio.functions.vectors import entries, pack_columns
from panelfolio.kernels.arrays import stack_by_length, to_matrix
from panelfolio.kernels.returns import summed_covariance
from panelfolio.operators.joins import join_hot, join_lookup
from panelfolio.sources.scratch import materialize, materialize_with_metrics

PATTERNS_PER_BLOCK = 4096
# Approximate number of series that a task unpacks from a batch at a time.
MAX_WORKING_SERIES = 16_384


def additive_column_names(n_months: int) -> list[str]:
    """Return the columns of :func:`basket_totals` that can be summed when baskets are merged."""
    return ["n_members", "n_means", "sum_of_means", *_month_column_names(n_months)]


def basket_totals(members: DataFrame, keys: Sequence[str], n_months: int) -> DataFrame:
    """Sum the ``returns`` array element-wise per basket and null pattern (``gaps``).

    Each member's first non-null return is subtracted from its series. This leaves covariances unchanged
    and makes those of a constant series exactly 0.
    """
    returns = entries("returns", n_months)
    null_flags = ", ".join(f"IF({ret} IS NULL, '-', '+')" for ret in returns)
    total = " + ".join(f"coalesce({ret}, 0D)" for ret in returns)
    count = " + ".join(f"int({ret} IS NOT NULL)" for ret in returns)
    member_stats = members.selectExpr(
        *keys,
        "returns",
        f"concat({null_flags}) AS gaps",
        f"try_divide({total}, {count}) AS mean",
        f"coalesce({', '.join(returns)}) AS origin",
    )
    aggs = [
        "count(*)",
        "count(mean)",
        "sum(mean)",
        *(f"sum({ret} - origin)" for ret in returns),
    ]
    named_aggs = zip(aggs, additive_column_names(n_months), strict=True)
    return member_stats.groupBy(*keys, "gaps").agg(
        *[expr(f"{sql} AS {name}") for sql, name in named_aggs]
    )


def basket_statistics(
    totals: DataFrame,
    keys: Sequence[str],
    n_months: int,
    block_patterns: int = PATTERNS_PER_BLOCK,
) -> DataFrame:
    """Compute ``n_members, mean_ret, volatility, sharpe`` per basket from :func:`basket_totals`.

    Volatility is null if any two members overlap in fewer than two months or the covariance sum is negative.
    The Sharpe ratio is monthly, and is null if volatility is null or zero.
    """
    aggs = [
        expr("sum(n_members) AS n_members"),
        expr("try_divide(sum(sum_of_means), sum(n_means)) AS mean_ret"),
    ]
    series = collect_list(pack_columns(_month_column_names(n_months))).alias("series")
    if 2**n_months <= block_patterns:
        baskets = totals.groupBy(*keys).agg(*aggs, series)
        baskets = baskets.withColumn("summed", _within_covariance_sum("series")).drop(
            "series"
        )
    else:
        totals = materialize(totals, "patterns")
        partials = block_pairs(totals, keys, series, block_patterns)
        partials = partials.select(
            *keys, _cross_covariance_sum("series", "others").alias("part")
        )
        combined = totals.unionByName(partials, allowMissingColumns=True)
        baskets = combined.groupBy(*keys).agg(*aggs, F.sum("part").alias("summed"))
    return (
        baskets.withColumn("volatility", expr("nanvl(sqrt(summed), NULL) / n_members"))
        .withColumn("sharpe", expr("try_divide(mean_ret, volatility)"))
        .drop("summed")
    )


def block_pairs(
    totals: DataFrame, keys: Sequence[str], series: Column, block_patterns: int
) -> DataFrame:
    """Hash each basket's patterns into blocks and return all ordered pairs as ``series`` and ``others``."""
    block_counts = totals.groupBy(*keys).agg(
        ceil(F.count("*") / block_patterns).alias("_blocks")
    )
    blocks = (
        join_hot(totals, block_counts, keys, spread_by="gaps")
        .groupBy(*keys, "_blocks", expr("pmod(xxhash64(gaps), _blocks) AS _block"))
        .agg(series)
    )
    all_block_ids = "explode(sequence(0, _blocks - 1))"
    left = blocks.selectExpr(
        *keys, "_block AS _left", f"{all_block_ids} AS _right", "series"
    )
    right = blocks.selectExpr(
        *keys, f"{all_block_ids} AS _left", "_block AS _right", "series AS others"
    )
    return left.join(right.hint("merge"), [*keys, "_left", "_right"])


def basket_sharpe(members: DataFrame, keys: Sequence[str], n_months: int) -> DataFrame:
    """Compute each basket's statistics from one row per member with a ``returns`` array."""
    return basket_statistics(basket_totals(members, keys, n_months), keys, n_months)


def covariance_matrix(
    members: DataFrame, keys: Sequence[str], n_months: int
) -> DataFrame:
    """Compute ``n_shared`` and ``covariance`` for each basket and pair ``permno_a <= permno_b``.

    The output is quadratic in basket size, so this is intended for reports on small baskets.
    """
    members, (n_rows,) = materialize_with_metrics(
        members.select(*keys, "permno", "returns"), "members", F.count("*")
    )
    left = members.selectExpr(*keys, "permno AS permno_a", "returns AS a")
    right = members.selectExpr(*keys, "permno AS permno_b", "returns AS b")
    return_pairs = list(
        zip(entries("a", n_months), entries("b", n_months), strict=True)
    )

    def sum_over_shared(template: str) -> str:
        """Build the SQL sum over months of a term that is null whenever either return is missing."""
        return " + ".join(
            f"coalesce({template.format(a=a, b=b)}, 0D)" for a, b in return_pairs
        )

    return (
        join_lookup(left, right, keys, n_rows * n_months, spread_by="permno_a")
        .filter("permno_a <= permno_b")
        .selectExpr(
            "*", f"bigint({sum_over_shared('int({a} + {b} IS NOT NULL)')}) AS n_shared"
        )
        .selectExpr(
            "*",
            f"try_divide({sum_over_shared('nvl2({b}, {a}, NULL)')}, n_shared) AS mean_a",
            f"try_divide({sum_over_shared('nvl2({a}, {b}, NULL)')}, n_shared) AS mean_b",
        )
        .withColumn(
            "products", expr(sum_over_shared("({a} - mean_a) * ({b} - mean_b)"))
        )
        .selectExpr(
            *keys,
            "permno_a",
            "permno_b",
            "n_shared",
            "IF(n_shared < 2, NULL, products / (n_shared - 1)) AS covariance",
        )
    )


def summed_within(baskets: pa.Array) -> pa.Array:
    """Sum the pairwise covariances within each list of series; NaN if any is undefined."""
    sums = np.empty(len(baskets))
    chunk_size = max(
        1, MAX_WORKING_SERIES // baskets.value_lengths().to_numpy().max(initial=1)
    )
    for start in range(0, len(baskets), chunk_size):
        chunk = baskets[start : start + chunk_size]
        for indices, stack in stack_by_length(chunk, to_matrix(chunk.flatten())):
            sums[start + indices] = summed_covariance(stack)
    return pa.array(sums)


def _month_column_names(n_months: int) -> list[str]:
    return [f"month_{lag}" for lag in range(n_months)]


def _within_covariance_sum(series_col: str) -> Column:
    return arrow_udf(summed_within, "double")(series_col)


def _cross_covariance_sum(left_col: str, right_col: str) -> Column:
    """Sum the pairwise covariances between two lists of series; NaN if any is undefined."""

    @arrow_udf("double")
    def sum_cross_covariances(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = (
            [to_matrix(block.values)[None] for block in pair]
            for pair in zip(left, right, strict=True)
        )
        return pa.array([summed_covariance(*pair)[0] for pair in pairs], pa.float64())

    return sum_cross_covariances(left_col, right_col)
