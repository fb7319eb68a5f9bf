"""Feature vectors of financial ratios: normalisation, covariance statistics and PCA."""

import sys
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, unix_date

from panelfolio.functions.numeric import quoted
from panelfolio.functions.vectors import entries
from panelfolio.kernels.arrays import group_indices_by_key, scatter_rows, to_matrix
from panelfolio.kernels.components import (
    GramStats,
    Projection,
    Spread,
    centred_gram,
    validate_variance,
    merge_grams,
)
from panelfolio.operators.joins import broadcast_join_by_month
from panelfolio.operators.reduction import reduce_batches
from panelfolio.sources.tables import create_small_table


def feature_names(ratio_names: Sequence[str]) -> list[str]:
    """Return the feature columns in vector order: the ratios, then the sector code as a numeric feature."""
    return [*ratio_names, "sic2"]


def feature_vectors(ratios: DataFrame, ratio_names: Sequence[str]) -> DataFrame:
    """Apply :func:`with_features` to the rows with a non-null sector."""
    return with_features(ratios.filter("sic2 IS NOT NULL"), ratio_names)


def with_features(ratios: DataFrame, ratio_names: Sequence[str]) -> DataFrame:
    """Add L2-normalised ``features`` and their original ``norm``; both are null if the sector is null.

    Each row is normalised independently, and a zero vector stays zero. Unlike a sum of squares, ``hypot``
    doesn't overflow on extreme ratios.
    """
    columns = [quoted(name) for name in feature_names(ratio_names)]
    norm = reduce("hypot({}, {})".format, columns, "0D")
    scaled = ", ".join(
        f"{column} / greatest(norm, {sys.float_info.min})" for column in columns
    )
    features = f"IF(sic2 IS NULL, NULL, array({scaled}))"
    return ratios.withColumn("norm", expr(norm)).withColumn("features", expr(features))


def standardise(ratios: DataFrame, ratio_names: Sequence[str]) -> DataFrame:
    """Add ``z_scores``, standardising each ratio by its monthly mean and population standard deviation.

    A ratio that is constant within a month gets a z-score of 0 for that month.
    """
    columns = [quoted(name) for name in ratio_names]
    means = ", ".join(f"avg({column})" for column in columns)
    stds = ", ".join(
        f"IF(min({column}) < max({column}), stddev_pop({column}), 0D)"
        for column in columns
    )
    monthly_stats = ratios.groupBy("date").agg(
        expr(f"CAST(array({means}) AS ARRAY<DOUBLE>) AS _means"),
        expr(f"CAST(array({stds}) AS ARRAY<DOUBLE>) AS _stds"),
    )
    score_exprs = ", ".join(
        f"coalesce(try_divide({column} - _means[{i}], _stds[{i}]), 0D)"
        for i, column in enumerate(columns)
    )
    z_scores = expr(f"CAST(array({score_exprs}) AS ARRAY<DOUBLE>)")
    return (
        broadcast_join_by_month(ratios, monthly_stats)
        .withColumn("z_scores", z_scores)
        .drop("_means", "_stds")
    )


def covariance_rows(
    vectors: DataFrame, keys: Sequence[str], n_features: int
) -> DataFrame:
    """Compute the population covariance matrix of ``features`` per group, as one row per ``position``.

    Each row has ``n_rows``, the feature's ``mean``, whether it ``varies``, and its ``covariances``.
    This is a single pass with partial aggregation, so only these rows are shuffled regardless of group size.
    """
    covariances = ", ".join(
        f"covar_pop(value, {other})" for other in entries("features", n_features)
    )
    # With plain posexplode, Spark would evaluate the vectors two more times to filter out empty arrays.
    return (
        vectors.selectExpr(
            *keys, "features", "posexplode_outer(features) AS (position, value)"
        )
        .groupBy(*keys, "position")
        .agg(
            expr("count(*) AS n_rows"),
            expr("avg(value) AS mean"),
            expr("min(value) < max(value) AS varies"),
            expr(f"CAST(array({covariances}) AS ARRAY<DOUBLE>) AS covariances"),
        )
    )


def compute_covariance_stats(vectors: DataFrame, key_col: str) -> dict[int, Spread]:
    """Compute covariance statistics of ``features`` per group, for a low-cardinality key such as the month.

    Each batch needs one matrix product per group, regardless of the number of features. Only the resulting Gram
    matrices are shuffled, and they are merged by tree reduction.
    """

    def compute_grams(batch: pa.RecordBatch) -> Iterator[tuple[int, GramStats]]:
        matrix = to_matrix(batch["features"])
        return (
            (key, centred_gram(matrix[rows]))
            for key, rows in group_indices_by_key(batch[key_col].to_numpy())
        )

    merged = reduce_batches(
        vectors.select(key_col, "features"),
        compute_grams,
        lambda _, grams: merge_grams(grams),
    )
    return {key: Spread.of_gram(gram) for key, gram in merged.items()}


def component_scores(projections: Mapping[int, Projection], key_col: str) -> Column:
    """Return the component scores of ``features``, using the projection selected by ``key_col``."""

    @arrow_udf("array<double>")
    def project(keys: pa.Array, features: pa.Array) -> pa.Array:
        matrix = to_matrix(features)
        groups = group_indices_by_key(keys.to_numpy())
        return scatter_rows(
            [(rows, projections[key].scores(matrix[rows])) for key, rows in groups]
        )

    return project(key_col, "features")


def reduce_features(vectors: DataFrame, variance: float) -> DataFrame:
    """Run PCA per ``date`` and add each row's principal component ``scores``.

    Each date keeps the fewest components (``n_components``) whose explained variance ratio (``explained``)
    exceeds ``variance``. The input is read twice and never shuffled.
    """
    validate_variance(variance)
    vectors = vectors.withColumn("_day", unix_date("date"))
    stats_by_day = compute_covariance_stats(vectors, "_day")
    projections = {
        day: stats.projection(variance) for day, stats in stats_by_day.items()
    }
    summary = create_small_table(
        vectors.sparkSession,
        [
            (day, len(projection.axes), projection.explained)
            for day, projection in projections.items()
        ],
        "_day int, n_components int, explained double",
    )
    return (
        broadcast_join_by_month(vectors, summary, "_day")
        .withColumn("scores", component_scores(projections, "_day"))
        .drop("_day")
    )
