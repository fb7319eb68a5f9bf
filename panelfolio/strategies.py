"""Portfolio strategies: functions that map snapshots to weights.

A strategy receives the :class:`~panelfolio.operators.snapshots.Snapshots` of all rebalances at once. It
returns the snapshot key columns, ``permno`` and ``weight``, plus any extra columns to store with the
holdings. Weights are not validated, so short and leveraged positions are allowed.
"""

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, explode, expr

from panelfolio.functions.numeric import finite
from panelfolio.kernels.cluster_model import FitConfig
from panelfolio.operators.clustering import cluster_labels, fit_clusters, points_by_date
from panelfolio.operators.features import with_features
from panelfolio.operators.ranking import top_rows
from panelfolio.operators.selection import (
    leaders,
    leaders_and_laggards,
    select_by_sharpe,
    with_momentum,
)
from panelfolio.operators.snapshots import Snapshots
from panelfolio.sources.scratch import materialize

Strategy = Callable[[Snapshots], DataFrame]


def weigh(
    snapshots: Snapshots, selection: DataFrame, weight_sql: str, **agg_exprs: str
) -> DataFrame:
    """Add a ``weight`` column from a SQL expression that may reference the named per-snapshot aggregates.

    Equivalent to a window over each snapshot, but avoids shuffling a whole snapshot into one task.
    ``selection`` is scanned twice.
    """
    aggregates = [expr(sql).alias(name) for name, sql in agg_exprs.items()]
    snapshot_stats = selection.groupBy(*snapshots.keys).agg(*aggregates)
    return (
        snapshots.join(selection, snapshot_stats)
        .withColumn("weight", expr(weight_sql))
        .drop(*agg_exprs)
    )


def equal_weights(snapshots: Snapshots, selection: DataFrame) -> DataFrame:
    """Assign weight 1/m to each of the m securities selected in a snapshot."""
    return weigh(snapshots, selection, "1 / n_chosen", n_chosen="count(*)")


def momentum_scores(snapshots: Snapshots) -> DataFrame:
    """Return the eligible securities with their ``momentum`` over the price lookback window."""
    return with_momentum(snapshots.securities, snapshots.n_prices)


def entire_market(snapshots: Snapshots) -> DataFrame:
    """Weight all eligible securities equally. The portfolio should track the market closely."""
    return equal_weights(snapshots, snapshots.universe)


def cap_weighted(snapshots: Snapshots) -> DataFrame:
    """Weight securities by market cap on the last lookback date, excluding those without a valid one."""
    market_caps = (
        snapshots.securities.selectExpr(
            *snapshots.keys, "permno", "abs(prc) * shrout AS size"
        )
        .withColumn("size", finite("size"))
        .where("size > 0")
    )
    return weigh(
        snapshots, materialize(market_caps, "sizes"), "size / total", total="sum(size)"
    ).drop("size")


def sector_leaders(snapshots: Snapshots, depth: int = 3) -> DataFrame:
    """Hold the top ``depth`` securities by momentum in each sector, equally weighted."""
    scored = momentum_scores(snapshots).select(
        *snapshots.keys, "permno", "sic2", "momentum"
    )
    selection = materialize(leaders(scored, snapshots.keys, "sic2", depth), "leaders")
    return equal_weights(snapshots, selection)


def sector_momentum(snapshots: Snapshots) -> DataFrame:
    """Run the baseline for :class:`ClusterMomentum`, grouping by sector instead of by fitted cluster."""
    return select_by_sharpe(
        momentum_scores(snapshots), snapshots.keys, "sic2", snapshots.n_prices
    )


def long_short_momentum(snapshots: Snapshots, depth: int = 3) -> DataFrame:
    """Buy each sector's momentum leaders and short as many laggards. Each ``side`` has gross exposure 1."""
    selection = leaders_and_laggards(
        momentum_scores(snapshots), snapshots.keys, "sic2", depth
    )
    return weigh(
        snapshots,
        materialize(selection, "ends"),
        "side / n_long",
        n_long="count_if(side > 0)",
    )


def profit_tilt(snapshots: Snapshots) -> DataFrame:
    """Go long or short in proportion to a demeaned score: mean return on assets plus mean return.

    Uses only the lookback rows, and serves as an example for custom strategies.
    """
    key_columns = [*snapshots.keys, "permno"]
    roa_expr = "roa" if "roa" in snapshots.ratio_names else "0D AS roa"
    scores = (
        snapshots.prices.select(*key_columns, "ret")
        .unionByName(
            snapshots.ratios.selectExpr(*key_columns, roa_expr),
            allowMissingColumns=True,
        )
        .groupBy(key_columns)
        .agg(expr("avg(roa) + coalesce(avg(ret), 0D) AS score"))
    )
    return tilt_weights(snapshots, scores)


def tilt_weights(snapshots: Snapshots, scores: DataFrame) -> DataFrame:
    """Demean ``score`` within each snapshot and normalise it to weights whose absolute values sum to 1."""
    demeaned = weigh(
        snapshots,
        materialize(scores, "scores"),
        "IF(differ, score - average, 0D)",
        average="avg(score)",
        differ="max(score) - min(score) > 1e-15 * max(abs(score))",
    )
    scaled = weigh(
        snapshots,
        demeaned,
        "IF(gross > 0, weight / gross, 0D)",
        gross="sum(abs(weight))",
    )
    return scaled.drop("score")


class ClusterMomentum:
    """Cluster securities by their fundamentals and hold each cluster's momentum leaders.

    At each rebalance, the feature vectors are reduced with PCA to the components that explain ``variance``,
    then grouped into ``n_clusters`` clusters. The portfolio starts with one leader per cluster, and adds one
    more from each for as long as that improves its Sharpe ratio over the lookback window.
    """

    def __init__(self, n_clusters: int, variance: float):
        self._fit = FitConfig(n_clusters, variance)

    def __call__(self, snapshots: Snapshots) -> DataFrame:
        return self.select(snapshots, self.score(snapshots))

    def score(self, snapshots: Snapshots) -> DataFrame:
        """Return each eligible security with its ``momentum`` and ``cluster`` (null if it has no sector)."""
        if snapshots.n_ratios != 1:
            raise ValueError(
                "Clustering takes one row of ratios per security, so n_ratios must be 1"
            )
        if list(snapshots.keys) != ["buy_date"]:
            raise ValueError(
                "Clustering takes the snapshots of one schedule; a sweep runs several"
            )
        ratio_names = snapshots.ratio_names
        columns = ["buy_date", "permno", "momentum", "returns"]
        features_df = with_features(momentum_scores(snapshots), ratio_names)
        features_df = materialize(features_df.select(*columns, "features"), "points")
        points = points_by_date(features_df.where("features IS NOT NULL"), "buy_date")
        models = fit_clusters(points, lambda _: [self._fit])
        # Explode the one-element label array rather than indexing it, so a filter does not recompute it.
        clustered = points.select(
            *columns, explode(cluster_labels(models)).alias("cluster")
        )
        without_sector = features_df.where("features IS NULL").select(columns)
        return clustered.unionByName(without_sector, allowMissingColumns=True)

    def select(self, snapshots: Snapshots, scored: DataFrame) -> DataFrame:
        """Select the holdings from the output of :meth:`score`."""
        return select_by_sharpe(scored, snapshots.keys, "cluster", snapshots.n_prices)


def pandas_strategy(
    score_fn: Callable[[pd.DataFrame], pd.Series], top: int | None = None
) -> Strategy:
    """Create a strategy from a pandas function that scores each security using only its own row.

    ``score_fn`` receives batches of ``Snapshots.securities``, which may span rebalances, and returns a score
    per row, or NaN to exclude it. Spark then computes the weights, so no task needs an entire snapshot. If
    ``top`` is set, the ``top`` highest-scoring securities are equally weighted, with ties going to the lower
    ``permno``. Otherwise, weights are proportional to the scores and their absolute values sum to 1.
    """

    def strategy(snapshots: Snapshots) -> DataFrame:
        key_columns = [*snapshots.keys, "permno"]

        def score_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield batch[key_columns].assign(score=score_fn(batch)).astype(
                    {"score": float}
                )

        schema = (
            f"{snapshots.securities.select(key_columns).schema.toDDL()}, score double"
        )
        scored = snapshots.securities.mapInPandas(score_batches, schema).where(
            finite("score").isNotNull()
        )
        if top is not None:
            top_scored = top_rows(
                scored, snapshots.keys, [desc("score"), "permno"], top
            )
            return equal_weights(
                snapshots, materialize(top_scored.drop("place"), "scores")
            )
        scored = materialize(scored, "scores")
        return weigh(
            snapshots,
            scored,
            "IF(gross > 0, score / gross, 0D)",
            gross="sum(abs(score))",
        )

    return strategy
