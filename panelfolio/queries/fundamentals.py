"""Jobs that explore the financial ratios and cluster securities by them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set

from panelfolio.kernels.cluster_model import FitConfig
from panelfolio.operators import cluster_quality, exploration, features
from panelfolio.operators.calendar import Calendar
from panelfolio.operators.cleaning import PANEL_KEY, latest_ratios, ratio_names
from panelfolio.operators.clustering import assign_clusters, points_by_date
from panelfolio.operators.peers import nearest_peers
from panelfolio.plans import models
from panelfolio.queries import inputs
from panelfolio.sources.scratch import materialize, materialize_with_metrics
from panelfolio.sources.tables import read_table
from panelfolio.study import INITIAL, TRAINING_CUTOFF, TUNED


def approx_ratio_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each ratio's median and outlier thresholds, per year and over the full history."""
    ratios = latest_ratios(read_table(spark, data_dir, "raw_ratios"))
    return exploration.ratio_quantiles(ratios, ratio_names(ratios), [1, 25, 50, 75, 99])


def standardised_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each ratio to z-scores within each month, so that none dominates because of its scale."""
    ratios = inputs.ratios(spark, data_dir)
    return features.standardise(ratios, ratio_names(ratios)).select(
        *PANEL_KEY, "z_scores"
    )


def ratio_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly pairwise correlations between ratios to identify redundant ones."""
    ratios = inputs.ratios(spark, data_dir)
    return exploration.yearly_correlations(ratios, ratio_names(ratios))


def ratio_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ratio's rank correlation with forward returns at each rebalance."""
    panels = inputs.panels(spark, data_dir)
    examples = materialize(exploration.forecast_examples(panels), "examples")
    return exploration.rank_correlations(examples, panels.ratio_names)


def ratio_return_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a linear model of returns on the ratios over the training period, then score all periods."""
    output_path = inputs.resolve_output_dir(spark, output_dir)
    return models.forecast_returns(
        inputs.panels(spark, data_dir), TRAINING_CUTOFF, output_path
    )


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each security's monthly ratios and sector into an L2-normalised feature vector."""
    vectors, _ = _build_feature_vectors(inputs.ratios(spark, data_dir))
    return vectors


def monthly_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce each month's feature vectors to the principal components explaining 90% of the variance."""
    vectors, _ = _build_feature_vectors(inputs.ratios(spark, data_dir))
    norm_expr = "sqrt(aggregate(scores, 0D, (total, score) -> total + score * score)) AS score_norm"
    reduced = features.reduce_features(vectors, INITIAL.v)
    return reduced.selectExpr(
        "date", "permno", "n_components", "explained", "scores", norm_expr
    )


def fundamental_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each month's securities into 15 clusters with similar fundamentals."""
    points, _ = _monthly_points(inputs.ratios(spark, data_dir))
    clustered = assign_clusters(points, FitConfig(INITIAL.k, INITIAL.v))
    return clustered.select("date", "permno", "n_clusters", "cluster")


def cluster_count_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each training month's elbow curve: the unexplained variance at each cluster count."""
    points, n_features = _monthly_points(
        inputs.ratios(spark, data_dir, TRAINING_CUTOFF)
    )
    return cluster_quality.cluster_count_curve(
        points, n_features, [1, 2, 5, 10, 15, 25, 50], INITIAL.v
    )


def cluster_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silhouette scores on all features for the tuned clusters, which are fit on few components."""
    points, n_features = _monthly_points(inputs.ratios(spark, data_dir))
    clustered = assign_clusters(points, FitConfig(TUNED.k, TUNED.v))
    return cluster_quality.with_silhouettes(clustered, n_features).select(
        "date",
        "permno",
        "n_clusters",
        "cluster",
        "own_distance",
        "other_distance",
        "silhouette",
    )


def cluster_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the stability of cluster assignments between consecutive months."""
    clusters, (dates,) = materialize_with_metrics(
        fundamental_clusters(spark, data_dir), "clusters", collect_set("date")
    )
    return cluster_quality.cluster_stability(clusters, Calendar(dates))


def pooled_cluster_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit one clustering model on all training months, so that labels are comparable over time."""
    ratios = inputs.ratios(spark, data_dir)
    model_path = f"{inputs.resolve_output_dir(spark, output_dir)}/cluster_model"
    models.fit_pooled_clusters(ratios, INITIAL.k, TRAINING_CUTOFF, model_path)
    return models.label_with_pooled_clusters(ratios, model_path)


def approx_fundamental_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each security's five approximate nearest neighbours by fundamentals in each month."""
    vectors, _ = _build_feature_vectors(
        materialize(inputs.ratios(spark, data_dir), "ratios")
    )
    return nearest_peers(vectors, count=5)


def _build_feature_vectors(ratios: DataFrame) -> tuple[DataFrame, int]:
    ratio_columns = ratio_names(ratios)
    vectors = features.feature_vectors(ratios, ratio_columns).select(
        *PANEL_KEY, "norm", "features"
    )
    return vectors, len(features.feature_names(ratio_columns))


def _monthly_points(ratios: DataFrame) -> tuple[DataFrame, int]:
    """Return the feature vectors by month and the number of features.

    Normalised vectors compress poorly, so the ratios are materialized instead and normalised on each read.
    """
    vectors, n_features = _build_feature_vectors(materialize(ratios, "ratios"))
    return points_by_date(vectors.drop("norm")), n_features
