"""Portfolio exposures: factor loadings of returns and financial ratio exposures of holdings."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    expr,
    flatten,
    lit,
    nanvl,
    sort_array,
)

from panelfolio.functions.vectors import entries, pack_columns
from panelfolio.kernels.arrays import scatter_rows, stack_by_length
from panelfolio.kernels.regressions import fit_ols_batch
from panelfolio.operators.allocations import REBALANCE, Book
from panelfolio.operators.asof import asof_join
from panelfolio.operators.cleaning import PANEL_KEY, ratio_names
from panelfolio.operators.features import standardise
from panelfolio.operators.joins import broadcast_join_by_month, join_within_months
from panelfolio.sources.scratch import materialize


def factor_loadings(
    returns: DataFrame, factors: DataFrame, keys: Sequence[str], min_months: int = 12
) -> DataFrame:
    """Regress each series' ``ret`` on monthly factors, giving ``n_months``, ``alpha``, betas and ``r_squared``.

    Only months with all factors present are used, and series with fewer than ``min_months`` of them are dropped.
    The estimates are null if the factors are collinear over those months; ``r_squared`` is also null if the series
    is constant. A series has one row per month, so the data collected for each fit is bounded by the calendar.
    """
    factor_names = factors.drop("date").columns
    if min_months <= len(factor_names):
        raise ValueError(
            f"A fit to {len(factor_names)} factors needs more months than {min_months}"
        )

    @arrow_udf("array<double>")
    def fit_ols(observations: pa.Array) -> pa.Array:
        stacks = stack_by_length(observations, observations.flatten().to_numpy())
        shape = -1, len(factor_names) + 1
        return scatter_rows(
            [
                (rows, fit_ols_batch(stack.reshape(len(rows), *shape)))
                for rows, stack in stacks
            ]
        )

    output_cols = ["alpha", *(f"{name}_beta" for name in factor_names), "r_squared"]
    observations = flatten(
        sort_array(collect_list(pack_columns([*factor_names, "ret"])))
    )
    return (
        broadcast_join_by_month(
            returns.select(*keys, "date", "ret").dropna(subset="ret"), factors.dropna()
        )
        .groupBy(*keys)
        .agg(count("*").alias("n_months"), observations.alias("months"))
        .filter(col("n_months") >= min_months)
        .withColumn("fit", fit_ols("months"))
        .withColumns(
            {
                name: nanvl(col("fit")[i], lit(None))
                for i, name in enumerate(output_cols)
            }
        )
        .drop("months", "fit")
    )


def ratio_exposures(book: Book, ratios: DataFrame) -> DataFrame:
    """Compute each period's ``exposures``: the position-weighted sum of z-scores for each ratio.

    Each position is as-of joined to its security's latest ratios before the buy date, with no staleness limit,
    and counts as covered if there is a match. ``max_age_days`` is the age of the oldest matched ratios.
    """
    ratio_cols = ratio_names(ratios)
    ratios = materialize(ratios, "ratios")
    holdings = book.holdings.drop("sell_date")
    ratio_keys = ratios.select(PANEL_KEY)
    joined = asof_join(
        holdings, ratio_keys, ["permno"], "buy_date", "date", spread_by="portfolio_id"
    )
    covered = join_within_months(
        joined,
        standardise(ratios, ratio_cols).select(*PANEL_KEY, "z_scores"),
        REBALANCE,
    )
    positions = covered.unionByName(
        joined.filter("date IS NULL"), allowMissingColumns=True
    )
    sum_exprs = ", ".join(
        f"coalesce(sum(weight * {score}), 0D)"
        for score in entries("z_scores", len(ratio_cols))
    )
    return (
        positions.unionByName(book.periods, allowMissingColumns=True)
        .groupBy(REBALANCE)
        .agg(
            expr("count(permno) AS n_positions"),
            expr("count(date) AS n_covered"),
            expr("max(datediff(buy_date, date)) AS max_age_days"),
            expr(f"CAST(array({sum_exprs}) AS ARRAY<DOUBLE>) AS exposures"),
        )
    )
