"""Read vendor text files into a DataFrame of numbered lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, expr, when

from panelfolio.operators.joins import join_lookup
from panelfolio.sources.scratch import materialize_with_metrics, materialize_text

BYTE_ORDER_MARK = "\ufeff"
# File extensions that Spark decompresses on read.
COMPRESSED_FILE_PATTERN = r"(?i)\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$"


def read_lines(spark: SparkSession, path: str, keep_mark: bool = False) -> DataFrame:
    """Read a file, or all files under a folder, as ``file``, ``file_id``, ``line_no`` and ``line_text``.

    Files are numbered from 1 in name order, and lines from 1 within each file. Large files are read in
    multiple splits, so a line's number is its position in its split plus the line count of earlier splits.

    Spark strips a leading byte order mark (BOM). ``keep_mark`` restores it for uncompressed files, where it
    is detected by the total bytes read being less than the file size.
    """
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "_metadata.file_size AS file_size",
        "monotonically_increasing_id() AS read_as",
        "octet_length(value) + 1 AS n_bytes",
        "value AS line_text",
    )
    # Materialize because a second scan could use different split boundaries.
    lines = materialize_text(lines, "lines")
    splits = (
        lines.groupBy("file", "file_size", "split")
        .agg(
            count("*").alias("n_lines"),
            F.min("read_as").alias("first"),
            F.sum("n_bytes").alias("read"),
        )
        .selectExpr(
            "file",
            "split",
            "bigint(dense_rank() OVER (ORDER BY file)) AS file_id",
            "sum(n_lines) OVER (PARTITION BY file ORDER BY split) - n_lines - first + 1 AS shift",
            "sum(read) OVER (PARTITION BY file) < file_size AS falls_short",
        )
    )
    splits, (n_splits,) = materialize_with_metrics(splits, "splits", count("*"))
    numbered_lines = join_lookup(
        lines, splits, ["file", "split"], n_splits, spread_by="read_as"
    )
    numbered_lines = numbered_lines.withColumn("line_no", expr("read_as + shift"))
    if keep_mark:
        had_bom = expr("line_no = 1 AND falls_short") & ~col("file").rlike(
            COMPRESSED_FILE_PATTERN
        )
        restored_text = concat(
            when(had_bom, BYTE_ORDER_MARK).otherwise(""), "line_text"
        )
        numbered_lines = numbered_lines.withColumn("line_text", restored_text)
    return numbered_lines.select("file", "file_id", "line_no", "line_text")
