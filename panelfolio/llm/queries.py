"""Predefined jobs that each run one corpus operator over a table in ``data_dir`` and report per-row results.

Large outputs, such as token ids or archives, are reported as digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha1,
    struct,
)

from panelfolio.llm import recipe
from panelfolio.llm.bpe import ByteBpe
from panelfolio.llm.chat import digest_chats, format_chats
from panelfolio.llm.impact_index import build_impact_index
from panelfolio.llm.kernels.identifiers import PII_KINDS
from panelfolio.llm.multi_index import build_multi_index
from panelfolio.llm.packing import pack_documents, explode_pieces, load_word_encoder
from panelfolio.llm.pii import detect_pii
from panelfolio.llm.quality import KEEP_THRESHOLD, is_held_out
from panelfolio.llm.resampling import fit_importance, resample
from panelfolio.llm.sharding import assign_shards
from panelfolio.llm.simhash import find_near_duplicate_groups
from panelfolio.llm.warc import parse_page_id, recover_warc, write_warc
from panelfolio.sources.scratch import scratch_path
from panelfolio.sources.tables import read_table


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five approximate nearest neighbours by cosine for every 50th id, using the multi-index."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return build_multi_index(embeddings).search(
        embeddings.filter("vec_id % 50 = 0"), k=5
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten inner products for every 100th id, with components quantised to 1/1024."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return build_impact_index(embeddings, scale=1024).search(
        embeddings.filter("vec_id % 100 = 0"), k=10
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the minimum id in its near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    groups = find_near_duplicate_groups(
        docs, recipe.SHINGLE_WORDS, recipe.HAMMING_RADIUS
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in a quality-weighted mix, with its source's target."""
    quality = recipe.fit_standard_classifier(spark, data_dir).score()
    return recipe.plan_standard_mix(
        read_table(spark, data_dir, "documents"), quality
    ).decisions()


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read them back and summarise each page's record."""
    archive_dir = output_dir or scratch_path(spark, "archives")
    n_written = write_warc(read_table(spark, data_dir, "pages"), archive_dir)

    def summarise_payload(payload: Column) -> Column:
        return struct(
            length(payload).cast("bigint").alias("bytes"), sha1(payload).alias("digest")
        )

    records = recover_warc(spark, archive_dir, summarise_payload).records
    if (n_read := records.count()) != n_written:
        raise OSError(
            f"{n_written} records were written to {archive_dir}, but {n_read} were read back"
        )
    return records.select(
        parse_page_id("record_id").alias("page_id"),
        col("payload.bytes").alias("payload_bytes"),
        col("payload.digest").alias("payload_digest"),
        "record_type",
        parse_page_id("refers_to").alias("refers_to"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum. Shard row counts differ by at most one."""
    content = coalesce("text", lit("")).cast("binary")
    manifest = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(content).cast("bigint") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    return assign_shards(manifest, recipe.N_SHARDS).withColumn(
        "grown_shard", lit(None).cast("int")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and whether it was held out from training."""
    score = recipe.fit_standard_classifier(spark, data_dir).score()
    scored = read_table(spark, data_dir, "documents").select(
        "doc_id", is_held_out(col("doc_id")).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= KEEP_THRESHOLD).cast("int"))


def formatted_chats(
    spark: SparkSession, data_dir: str, extra_turns: DataFrame | None = None
) -> DataFrame:
    """Format all conversations and any ``extra_turns``, and return a digest of each formatted chat."""
    turns = read_table(spark, data_dir, "conversations").select(
        "conv_id", "turn", "role", "text"
    )
    return digest_chats(
        format_chats(turns if extra_turns is None else turns.unionByName(extra_turns))
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    round_trip = ByteBpe.load(vocabulary).round_trip("text", packed=True).alias("trip")
    encoded = read_table(spark, data_dir, "documents").select("doc_id", round_trip)
    return encoded.selectExpr(
        "doc_id",
        "length(trip.ids) DIV 4 AS n_tokens",
        "sha2(trip.ids, 256) AS ids_sha256",
        "sha2(trip.decoded, 256) AS decoded_sha256",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's unobfuscated PII, and all spans, obfuscated or not."""

    def format_spans_sql(column: str) -> str:
        return f"array_join(transform({column}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    spans_df = read_table(spark, data_dir, "documents").select(
        "doc_id", detect_pii("text").alias("found")
    )
    return spans_df.withColumn(
        "plain", F.filter("found", lambda span: ~span.disguised)
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(plain, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in PII_KINDS
        ),
        f"sha2({format_spans_sql('plain')}, 256) AS base_sha256",
        f"{format_spans_sql('found')} AS spans",
        "bigint(size(found) - size(plain)) AS n_disguised",
    )


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight against the benchmark texts, and its rank if sampled."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_importance(docs, read_table(spark, data_dir, "benchmark"))
    sample = resample(docs, model, recipe.RESAMPLE_FRACTION)
    return sample.ranked().select("doc_id", "n_features", "weight", "score", "rank")


def packed_pieces(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Pack all documents into sequences, and return each piece's position and a checksum of its token ids."""
    docs = read_table(spark, data_dir, "documents")
    encode = load_word_encoder(vocabulary)
    sequences = pack_documents(
        docs, encode, recipe.END_OF_DOCUMENT_ID, recipe.SEQUENCE_TOKENS
    )
    return explode_pieces(sequences).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-source removal counts at each step of every permutation of the five standard filters."""
    return recipe.audit_standard_filters(
        *(read_table(spark, data_dir, name) for name in ("documents", "labels"))
    )
