"""Pipeline from raw documents to token ids: filter by quality, deduplicate, redact, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All but the last
return the ``documents`` schema and pass through any extra columns, regardless of name. Every stage handles
texts of any length without truncation, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from panelfolio.llm import recipe
from panelfolio.llm.bpe import ByteBpe
from panelfolio.llm.pii import redact_pii
from panelfolio.llm.simhash import drop_near_duplicates
from panelfolio.sources.scratch import scratch_scope, get_shared_folder
from panelfolio.sources.storage import Folder, TemporaryFolder, write_table
from panelfolio.sources.tables import read_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by a quality classifier trained on the labelled documents in ``sf_dir``.

    Null texts are treated as empty, and duplicate rows get the same prediction.
    """
    return recipe.fit_standard_classifier(spark, sf_dir).keep(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each group of near duplicates.

    Null and blank texts form one group. Exact duplicates are kept at most once, and rows with a null id are
    dropped.
    """
    return drop_near_duplicates(docs, recipe.SHINGLE_WORDS, recipe.HAMMING_RADIUS)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and credentials with placeholders, and recompute ``n_chars``.

    All rows are preserved, including duplicates and rows with null or empty text.
    """
    redacted = docs.withColumn("text", redact_pii("text", credentials=True))
    return redacted.withColumn("n_chars", length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the source mix, emitting each row zero, one or two times with its original id.

    A row's sampling probability for the fractional epoch depends on its quality score. A null source counts
    as its own source, a null text has zero words, and duplicate rows get the same sampling decision.
    """
    return recipe.mix_documents(docs, recipe.fit_standard_classifier(spark, sf_dir))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as ``token_ids`` and check the round trip. Null and empty texts have no tokens."""
    encoded = docs.select(
        "doc_id", "source", "text", ByteBpe.load().round_trip("text").alias("trip")
    )
    return encoded.selectExpr(
        "doc_id",
        "source",
        "trip.ids AS token_ids",
        "bigint(size(trip.ids)) AS n_tokens",
        "trip.decoded = coalesce(text, '') AS round_trips",
    )


STAGES = [
    ("quality", filter_by_quality),
    ("near_dedup", deduplicate),
    ("pii", redact_personal_data),
    ("mix", mix_sources),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, checkpointing each stage's output.

    With a ``work_dir``, checkpoints are kept there and an interrupted run resumes after the last completed
    stage. Otherwise they are written to the shared folder, and each is deleted once the next is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = (
            Folder(spark, work_dir)
            if work_dir
            else TemporaryFolder(spark, get_shared_folder(spark))
        )
        path = f"{folder.location}/{name}"
        success_marker = f"_finished_{name}"
        if folder.has(success_marker):
            docs = spark.read.parquet(path)
            continue
        with scratch_scope(spark):
            docs = write_table(stage(spark, docs, sf_dir), path)
        folder.mark(success_marker)
        if isinstance(previous_folder, TemporaryFolder):
            previous_folder.remove()
        previous_folder = folder
    return docs
