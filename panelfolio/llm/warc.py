"""Write pages as WARC files, and recover the valid records from possibly corrupt archives.

Tasks stream the files through PyArrow, so the directory must be on a file system that PyArrow can access
from every executor: a shared mount, HDFS, S3 or GCS. For S3 and GCS, credentials come from the executor
environment, not from the Hadoop configuration.
"""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    format_string,
    least,
    length,
    lit,
    regexp_extract,
    sequence,
    sha2,
    when,
)

from panelfolio.llm.batching import limit_batch_bytes
from panelfolio.llm.joins import join_with_broadcast_if_small
from panelfolio.llm.kernels.warc_files import read_split, write_archive
from panelfolio.operators.joins import join_hot, join_lookup
from panelfolio.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)
from panelfolio.sources.storage import Folder
from panelfolio.sources.tables import arrow_schema

SCAN_SCHEMA = (
    "file string, offset bigint, length bigint, damage string, record_type string, record_id string, "
    "url string, date string, refers_to string, payload binary, split bigint"
)
SPLIT_BYTES = 128 << 20

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RecoveryResult:
    """The valid records recovered from a set of archives, and the quarantined byte ranges."""

    records: DataFrame
    gaps: DataFrame


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 1000,
    compress: bool = True,
    captured_at: datetime | None = None,
) -> int:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new directory; return the count.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id
    becomes the response record, and the others become revisit records. Each task writes one file.

    A null html is written as an empty payload and a null url as ``about:blank``; control characters and
    spaces in a url are percent-encoded. A page with a null id is always a response. Duplicate rows are
    preserved, and urls and payloads are never truncated. Other columns are ignored, and empty input
    produces no archive files.
    """
    folder = Folder(pages.sparkSession, path)
    if folder.names("*"):
        raise FileExistsError(f"{path} is not empty")
    prefix = f"{folder.create()}/part"
    extension = ".warc.gz" if compress else ".warc"
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uri = f"{prefix}-{TaskContext.get().partitionId():06d}{extension}"
        yield pa.record_batch({"records": [write_archive(batches, uri, warc_date)]})

    limit_batch_bytes(pages.sparkSession)
    payload = coalesce("html", lit("")).cast("binary")
    pages = pages.select(
        "page_id", "url", payload.alias("payload"), sha2(payload, 256).alias("digest")
    )
    with scratch_scope(pages.sparkSession):
        revisits, n_revisits = _find_revisits(pages, min_revisit_bytes)
        records = join_with_broadcast_if_small(
            pages, revisits, ["page_id", "digest"], n_revisits, "left"
        ).select(
            coalesce(
                record_id(col("page_id")), format_string("<urn:sha256:%s>", "digest")
            ),
            coalesce("url", lit("about:blank")),
            "payload",
            record_id(col("original")),
        )
        record_counts = records.toDF(
            "record_id", "url", "payload", "refers_to"
        ).mapInArrow(write_partition, "records bigint")
        n_written = record_counts.agg(F.sum("records")).first()[0]
    folder.mark("_SUCCESS")
    return n_written or 0


def scan_warc(
    spark: SparkSession,
    path: str,
    extract: Callable[[Column], Column] | None = None,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Scan a directory of plain or gzipped archives, materializing one row per valid record or gap.

    Each record is validated against its gzip member's CRC, header syntax, length and digest. On failure, the
    bytes up to the next valid record are reported as a gap, with the failed check in ``damage``. Members and
    headers may be of any length, but a block of 2 GiB or more exceeds Spark's row size limit and is also a
    gap. Revisit records have a null ``payload``, and empty files produce no rows. ``extract`` transforms
    each payload before it is materialized.

    Files are read in splits of ``split_bytes``, and each split resynchronizes on its first record as it
    would after corruption. The result is the same as reading every file sequentially.
    """
    schema = arrow_schema(SCAN_SCHEMA)

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split in batch.to_pylist():
                yield from read_split(
                    split["file"], split["start"], split["stop"], schema
                )

    def scan_splits(splits: DataFrame) -> DataFrame:
        n_splits, total_bytes = splits.agg(
            count("*"), expr("coalesce(sum(stop - start), 0)")
        ).first()
        n_partitions = max(
            total_bytes // split_bytes + 1,
            min(n_splits, spark.sparkContext.defaultParallelism),
        )
        scanned = splits.repartition(n_partitions).mapInArrow(read_batches, SCAN_SCHEMA)
        if extract:
            scanned = scanned.withColumn(
                "payload", when(scanned.payload.isNotNull(), extract(scanned.payload))
            )
        return materialize(scanned, "warc-findings")

    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    files = files.selectExpr(
        "_metadata.file_path AS file", "0L AS start", "length AS stop"
    ).filter("stop > 0")
    splits = files.withColumn(
        "start", explode(sequence("start", files.stop - 1, lit(split_bytes)))
    )
    scanned = scan_splits(
        splits.withColumn("stop", least("stop", col("start") + split_bytes))
    )

    overlaps, (n_overlaps,) = materialize_with_metrics(
        _find_overlapping_splits(scanned), "warc-overlaps", count("*")
    )
    if n_overlaps:
        scanned = join_lookup(
            scanned, overlaps, ["file", "split"], n_overlaps, "offset", "left"
        )
        # A spurious record that starts inside a payload and ends past it makes its split skip real records.
        files_to_rescan = (
            scanned.filter("offset < covered AND offset + length > covered")
            .select("file")
            .distinct()
        )
        valid_rows = scanned.filter("covered IS NULL OR offset >= covered").join(
            files_to_rescan, "file", "left_anti"
        )
        scanned = valid_rows.drop("covered").unionByName(
            scan_splits(files.join(files_to_rescan, "file", "left_semi"))
        )
    return scanned.drop("split")


def recover_warc(
    spark: SparkSession, path: str, extract: Callable[[Column], Column] | None = None
) -> RecoveryResult:
    """Read archives once with :func:`scan_warc`, log any gaps, and resolve revisit payloads.

    A revisit whose original is missing keeps a null ``payload``. Records are neither truncated nor
    deduplicated, and an empty directory gives an empty result.
    """
    scanned = scan_warc(spark, path, extract)
    gaps = scanned.filter("damage IS NOT NULL").select(
        "file", "offset", "length", "damage"
    )
    n_gaps, quarantined_bytes = gaps.agg(count("*"), F.sum("length")).first()
    if n_gaps:
        log.warning(
            "Quarantined %d bytes in %d gaps of the archives in %s",
            quarantined_bytes,
            n_gaps,
            path,
        )

    records = scanned.filter("damage IS NULL").drop("damage")
    non_revisits = records.filter("record_type != 'revisit'")
    revisits = records.filter("record_type = 'revisit'")
    originals = (
        non_revisits.select(col("record_id").alias("refers_to"), "payload")
        .join(revisits.select("refers_to").distinct(), "refers_to", "left_semi")
        .groupBy("refers_to")
        .agg(F.max("payload").alias("payload"))
    )
    resolved = join_hot(
        revisits.drop("payload"), originals, ["refers_to"], "record_id", "left"
    )
    return RecoveryResult(non_revisits.unionByName(resolved), gaps)


def record_id(page_id: Column) -> Column:
    """Format a page id as a WARC record id."""
    return concat(lit("<urn:page:"), page_id.cast("string"), lit(">"))


def parse_page_id(urn: Column | str) -> Column:
    """Extract the page id from a :func:`record_id` URN. Return null for any other format."""
    return regexp_extract(urn, "^<urn:page:(-?[0-9]+)>$", 1).try_cast("bigint")


def _find_overlapping_splits(scanned: DataFrame) -> DataFrame:
    """Find splits that misparsed part of a payload as a record, with the offset earlier splits ``covered``."""
    preceding_splits = "PARTITION BY file ORDER BY split ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return (
        scanned.groupBy("file", "split")
        .agg(F.min("offset").alias("first"), expr("max(offset + length) AS reach"))
        .withColumn("covered", expr(f"max(reach) OVER ({preceding_splits})"))
        .filter("first < covered")
        .select("file", "split", "covered")
    )


def _find_revisits(pages: DataFrame, min_bytes: int) -> tuple[DataFrame, int]:
    eligible_pages = pages.filter(
        col("page_id").isNotNull() & (length("payload") >= min_bytes)
    )
    digests = materialize(eligible_pages.select("page_id", "digest"), "payload-digests")
    originals = digests.groupBy("digest").agg(
        F.max("page_id").alias("original"), count("*").alias("n")
    )
    duplicates = join_hot(
        digests, originals.filter("n > 1").drop("n"), ["digest"], "page_id"
    )
    revisits = duplicates.filter("page_id != original").distinct()
    revisits, (n_revisits,) = materialize_with_metrics(revisits, "revisits", count("*"))
    return revisits, n_revisits
