"""Default corpus preparation settings, shared by the built-in jobs and the pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    lit,
    log2,
    regexp_extract_all,
    struct,
)

from panelfolio.llm.filter_audit import audit_filters, flag_duplicates
from panelfolio.llm.mixing import WORD_PATTERN, MixPlan, plan_mix
from panelfolio.llm.quality import (
    QualityClassifier,
    fit_quality_classifier,
    is_held_out,
)
from panelfolio.sources.scratch import materialize
from panelfolio.sources.tables import read_table

SHINGLE_WORDS = 3
HAMMING_RADIUS = 3
SOURCE_WEIGHTS = (5, 2, 1)
TOTAL_EPOCHS = 1.5
MAX_EPOCHS = 2
N_SHARDS = 16
RESAMPLE_FRACTION = 0.05
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 2

# Rejection predicate per filter: too short, repetitive, excess uppercase, special characters, duplicate.
FILTERS = {
    "A": "n_words < 200",
    "B": "100L * n_distinct < 50L * n_words",
    "C": "100L * n_capitals > 2L * n_code_points",
    "D": "has_clutter",
    "E": "is_copy",
}


def fit_standard_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Fit the quality classifier on the training split. The only metadata feature is log2 of ``n_chars``."""
    train_labels = read_table(spark, data_dir, "labels").filter(
        ~is_held_out(col("doc_id"))
    )
    length_bucket = floor(log2("n_chars"))
    return fit_quality_classifier(
        read_table(spark, data_dir, "documents"), train_labels, [length_bucket]
    )


def plan_standard_mix(docs: DataFrame, quality: Column) -> MixPlan:
    """Plan a 1.5-epoch mix with source weights cycling through 5, 2 and 1, capped at 2 epochs per source."""
    return plan_mix(docs, SOURCE_WEIGHTS, TOTAL_EPOCHS, MAX_EPOCHS, quality)


def mix_documents(docs: DataFrame, classifier: QualityClassifier) -> DataFrame:
    """Build the standard mix weighted by classifier score. Scoring is expensive, so rows are materialized."""
    scored = materialize(
        docs.select(struct("*").alias("row"), classifier.score().alias("score")),
        "scored",
    )
    scored = scored.select("row.doc_id", "row.text", "row.source", "row", "score")
    return plan_standard_mix(scored, col("score")).documents().select("row.*")


def audit_standard_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit the standard filters by source, and count the good and toxic documents they remove.

    Metrics are computed on the full text, and a null text or source is treated as an empty string. A
    document is good, or toxic, if any label for its id marks it as such.
    """
    doc_metrics = (
        docs.selectExpr(
            "doc_id", "coalesce(source, '') AS source", "coalesce(text, '') AS text"
        )
        .withColumn("words", regexp_extract_all("text", lit(WORD_PATTERN), 0))
        .selectExpr(
            "doc_id",
            "source",
            "size(words) AS n_words",
            "size(array_distinct(words)) AS n_distinct",
            "regexp_count(text, '[A-Z]') AS n_capitals",
            "length(text) AS n_code_points",
            "text RLIKE '[#$%&*|]' AS has_clutter",
            "unhex(sha2(text, 256)) AS digest",
        )
    )
    label_flags = labels.groupBy("doc_id").agg(
        expr("any(quality = 1) AS good"), expr("any(toxic = 1) AS toxic")
    )
    return audit_filters(
        flag_duplicates(doc_metrics).join(label_flags.hint("merge"), "doc_id", "left"),
        {name: expr(predicate) for name, predicate in FILTERS.items()},
        col("source"),
        {"good_lost": col("good"), "toxic_lost": col("toxic")},
    )
