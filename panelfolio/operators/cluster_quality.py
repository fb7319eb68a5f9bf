"""Cluster quality metrics: monthly goodness of fit, separation, and stability over time."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, count, expr, get, lit

from panelfolio.functions.numeric import EPSILON, finite
from panelfolio.functions.vectors import entries
from panelfolio.kernels.arrays import group_indices_by_key, to_matrix
from panelfolio.kernels.cluster_model import FitConfig
from panelfolio.kernels.kmeans import squared_norms
from panelfolio.operators.calendar import Calendar
from panelfolio.operators.clustering import cluster_labels, fit_clusters
from panelfolio.operators.features import component_scores


def cluster_count_curve(
    points: DataFrame, n_features: int, cluster_counts: Sequence[int], variance: float
) -> DataFrame:
    """Compute the elbow curve: sums of squares of the component scores per ``date`` and cluster count ``k``.

    ``total_ss`` is relative to the date's mean and ``within_ss`` to each cluster's mean. ``points`` must
    have one group per date. All cluster counts are fitted and evaluated in the same passes.
    """
    fits = [FitConfig(k, variance) for k in dict.fromkeys([1, *cluster_counts])]
    models = fit_clusters(points, lambda _: fits)
    projections = {
        group: models_by_slot[0].projection for group, models_by_slot in models.items()
    }
    n_components = max(
        (len(projection.axes) for projection in projections.values()), default=0
    )
    variance_sql = " + ".join(
        [
            "0D",
            *(
                f"IF(min({x}) < max({x}), var_pop({x}), 0D)"
                for x in entries("scores", n_components)
            ),
        ]
    )
    return (
        points.select(
            "date",
            component_scores(projections, "group").alias("scores"),
            cluster_labels(models).alias("labels"),
        )
        .selectExpr("date", "scores", "posexplode(labels) AS (slot, cluster)")
        .groupBy("date", "slot", "cluster")
        .agg(expr("count(*) AS size"), expr(f"count(*) * ({variance_sql}) AS squares"))
        .repartition("date")
        .groupBy("date", "slot")
        .agg(
            expr("sum(size) AS n_securities"),
            expr("int(count(*)) AS n_clusters"),
            expr("sum(squares) AS within_ss"),
        )
        .select(
            "date",
            get(lit([fit.n_clusters for fit in fits]), "slot").alias("k"),
            "n_securities",
            "n_clusters",
            expr("min_by(within_ss, slot) OVER (PARTITION BY date) AS total_ss"),
            "within_ss",
        )
        .filter(col("k").isin(list(cluster_counts)))
    )


def with_silhouettes(clustered_df: DataFrame, n_features: int) -> DataFrame:
    """Add ``own_distance``, ``other_distance`` and the resulting ``silhouette`` score for each point.

    These are the point's mean squared distances to the other members of its ``cluster`` and to the members
    of the nearest other cluster in its ``group``, or null if there are none. Each is derived from the squared
    distance to the centroid plus the cluster variance, avoiding a self-join. ``clustered_df`` is read twice.
    """
    feature_exprs = entries("features", n_features)
    moments = clustered_df.groupBy("group", "cluster").agg(
        expr("count(*) AS size"),
        expr(
            f"array({', '.join(f'avg({feature})' for feature in feature_exprs)}) AS mean"
        ),
        expr(
            f"{' + '.join(f'var_pop({feature})' for feature in feature_exprs)} AS variance"
        ),
    )
    moments = moments.toArrow().sort_by("cluster")
    clusters_by_group = dict(group_indices_by_key(moments["group"].to_numpy()))
    centroids = to_matrix(moments["mean"])
    sizes = moments["size"].to_numpy()
    variances = moments["variance"].to_numpy()
    leave_one_out_factor = sizes / np.where(sizes > 1, sizes - 1, np.nan)

    @arrow_udf("struct<own_distance double, other_distance double>")
    def mean_distances(
        groups: pa.Array, labels: pa.Array, features: pa.Array
    ) -> pa.Array:
        matrix = to_matrix(features)
        result = np.empty((2, len(groups)))
        for group, rows in group_indices_by_key(groups.to_numpy()):
            points, clusters, own_labels = (
                matrix[rows],
                clusters_by_group[group],
                labels.to_numpy()[rows],
            )
            distances = np.array(
                [
                    squared_norms(points - centroids[idx]) + variances[idx]
                    for idx in clusters
                ]
            )
            result[0, rows] = (
                distances[own_labels, range(len(rows))]
                * leave_one_out_factor[clusters[own_labels]]
            )
            distances[own_labels, range(len(rows))] = np.inf
            result[1, rows] = distances.min(axis=0)
        return pa.StructArray.from_arrays(
            list(result), ["own_distance", "other_distance"]
        )

    max_distance = "greatest(own_distance, other_distance)"
    silhouette = f"IF({max_distance} < {EPSILON}, 0D, (other_distance - own_distance) / {max_distance})"
    return (
        clustered_df.withColumn(
            "distances", mean_distances("group", "cluster", "features")
        )
        .select(*clustered_df.columns, "distances.*")
        .withColumns(
            {name: finite(name) for name in ("own_distance", "other_distance")}
        )
        .withColumn("silhouette", expr(f"coalesce({silhouette}, 0D)"))
    )


def cluster_stability(clusters: DataFrame, calendar: Calendar) -> DataFrame:
    """Count the security pairs that share a cluster on each date, on the previous date, and on both.

    ``clusters`` has one ``cluster`` per ``date`` and ``permno``, on the dates in ``calendar``. Pair counts
    are derived from the cluster transition counts, without enumerating pairs. Finding the transitions takes
    one shuffle by security, and window partitions are bounded by the calendar length.
    """
    lag_sql = "lag({}) OVER (PARTITION BY permno ORDER BY number)".format
    previous_cluster = f"IF({lag_sql('number')} = number - 1 AND permno IS NOT NULL, {lag_sql('cluster')}, NULL)"
    transitions_df = (
        clusters.select(
            "permno", calendar.count_before("date").alias("number"), "cluster"
        )
        .withColumn("before", expr(previous_cluster))
        .filter("number > 0")
        .withColumn("date", calendar.date_at("number"))
        .groupBy("date", "before", "cluster")
        .agg(count("before").alias("n"))
        .repartition("date")
        .selectExpr(
            "date",
            "n",
            "sum(n) OVER (PARTITION BY date, before) AS n_before",
            "sum(n) OVER (PARTITION BY date, cluster) AS n_now",
        )
    )
    return (
        transitions_df.groupBy("date")
        .agg(
            calendar.step("date", -1).alias("previous_date"),
            expr("sum(n) AS n_common"),
            expr("sum(n * (n_before - 1)) DIV 2 AS pairs_before"),
            expr("sum(n * (n_now - 1)) DIV 2 AS pairs_now"),
            expr("sum(n * (n - 1)) DIV 2 AS pairs_both"),
        )
        .withColumn(
            "agreement",
            expr("try_divide(pairs_both, pairs_before + pairs_now - pairs_both)"),
        )
    )
