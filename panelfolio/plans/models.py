"""Fit models on the training period, persist them, and apply them to all months."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, get, lit, xxhash64

from panelfolio.functions.dates import segment
from panelfolio.kernels.cluster_model import MODEL_SCHEMA, ClusterModel, FitConfig
from panelfolio.operators.cleaning import PANEL_KEY, Panels, ratio_names, apply_cutoff
from panelfolio.operators.clustering import as_points, cluster_labels, fit_clusters
from panelfolio.operators.exploration import fit_linear_model, forecast_examples
from panelfolio.operators.features import feature_names, feature_vectors
from panelfolio.sources.scratch import materialize, scratch_scope
from panelfolio.sources.storage import write_table, write_tables
from panelfolio.sources.tables import require_columns, create_small_table

POOLED_GROUP_ID = 0
# Pooled centroids also label out-of-sample months, so they use a tighter tolerance than monthly fits.
POOLED_FIT_TOLERANCE = 0.001


def fit_pooled_clusters(
    ratios: DataFrame, n_clusters: int, cutoff: date, path: str
) -> None:
    """Fit one k-means model on all months up to the cutoff, and save it with its feature names.

    If there are no training rows, the saved ``model`` is null.
    """
    names = ratio_names(ratios)
    vectors = feature_vectors(apply_cutoff(ratios, cutoff), names).select(
        *PANEL_KEY, "features"
    )
    config = FitConfig(n_clusters, tolerance=POOLED_FIT_TOLERANCE)
    with scratch_scope(ratios.sparkSession):
        points = _as_pooled_points(materialize(vectors, "points"))
        models = fit_clusters(points, lambda _: [config])
    model_record = models[POOLED_GROUP_ID][0].to_record() if models else None
    schema = f"feature_names array<string>, cutoff date, model struct<{MODEL_SCHEMA}>"
    row = feature_names(names), cutoff, model_record
    write_table(create_small_table(ratios.sparkSession, [row], schema), path)


def label_with_pooled_clusters(ratios: DataFrame, path: str) -> DataFrame:
    """Label each row that has a sector with its ``segment`` and the saved model's predicted ``cluster``."""
    saved = ratios.sparkSession.read.parquet(path).first()
    require_columns(ratios, saved.feature_names, "the ratio panel")
    points = _as_pooled_points(feature_vectors(ratios, saved.feature_names[:-1]))
    models = (
        {POOLED_GROUP_ID: {0: ClusterModel.from_record(saved.model)}}
        if saved.model
        else {}
    )
    return points.select(
        *PANEL_KEY,
        segment("date", saved.cutoff).alias("segment"),
        get(cluster_labels(models), 0).alias("cluster"),
    )


def forecast_returns(panels: Panels, cutoff: date, output_dir: str) -> DataFrame:
    """Regress returns on ratios by least squares, training on periods that end on or before the cutoff.

    Writes the ``coefficients`` and per-segment ``errors``, and returns the forecast for every example.
    """
    examples = forecast_examples(panels).withColumn(
        "segment", segment("sell_date", cutoff)
    )
    examples = materialize(examples, "examples")
    model = fit_linear_model(examples.filter("segment = 'train'"))
    predicted, terms = lit(None).cast("double"), []
    if model:
        predicted = model.prediction()
        terms = [
            ("(intercept)", model.intercept),
            *zip(panels.ratio_names, model.coefficients),
        ]
    scored = examples.select(
        "buy_date", "permno", "segment", "actual", predicted.alias("predicted")
    )
    errors = scored.groupBy("segment").agg(
        expr("count(*) AS n_examples"),
        expr("sqrt(avg(pow(predicted - actual, 2))) AS rmse"),
        expr("avg(abs(predicted - actual)) AS mae"),
        expr(
            "1 - try_divide(avg(pow(predicted - actual, 2)), var_pop(actual)) AS r_squared"
        ),
    )
    coefficients = create_small_table(
        scored.sparkSession, terms, "ratio string, coefficient double"
    )
    write_tables(
        {"coefficients": coefficients.repartition(1), "errors": errors}, output_dir
    )
    return scored


def _as_pooled_points(vectors: DataFrame) -> DataFrame:
    return as_points(vectors, lit(POOLED_GROUP_ID), xxhash64(*PANEL_KEY))
