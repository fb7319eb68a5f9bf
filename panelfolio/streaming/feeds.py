"""Parquet file stream sources and the base class for all streaming jobs."""

import math
from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from panelfolio.sources.changelog import ChangeLog, MergeFunction
from panelfolio.sources.instalments import IncrementalStore
from panelfolio.sources.storage import Folder, write_table
from panelfolio.sources.tables import to_schema_string

MAX_BATCH_BYTES = 64 << 30
REPLAY_BATCHES = 3
# Target rows per file in a replayed batch. The file count per batch is capped at the number of cores.
ROWS_PER_FILE = 25_000


def read_feed(
    spark: SparkSession,
    inbox: str,
    columns: Mapping[str, str],
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream the Parquet files under ``inbox`` with an explicit schema and a micro-batch size limit."""
    reader = spark.readStream.schema(to_schema_string(columns))
    return reader.options(
        maxBytesPerTrigger=batch_bytes, recursiveFileLookup=True
    ).parquet(inbox)


def replay(
    spark: SparkSession,
    table_path: str,
    columns: Mapping[str, str],
    inbox: str,
    n_batches: int = REPLAY_BATCHES,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read a stored table as a stream, to backfill a streaming job and pick up later additions.

    The stream always reads from ``inbox``, so its checkpoint stays valid however the source table changes.
    Each call first stages new or modified files there, split into about ``n_batches`` micro-batches, or
    more if they would exceed ``batch_bytes``.
    """
    staging = IncrementalStore(spark, inbox)
    files_df = (
        spark.read.format("binaryFile")
        .load(table_path)
        .select("path", "length", "modificationTime")
    )
    if staging.n_finished:
        files_df = files_df.exceptAll(staging.read("files").drop("instalment"))
    paths = [file.path for file in staging.write("files", files_df).collect()]
    if paths or not staging.n_finished:
        read_options = (
            {"basePath": table_path} if Folder(spark, table_path).names("*=*") else {}
        )
        df = (
            spark.read.schema(to_schema_string(columns))
            .options(**read_options)
            .parquet(*paths)
        )
        rows_per_batch = df.count() / n_batches
        files_per_batch = min(
            1 + rows_per_batch // ROWS_PER_FILE, spark.sparkContext.defaultParallelism
        )
        staging.write(
            "rows", df, maxRecordsPerFile=math.ceil(rows_per_batch / files_per_batch)
        )
        staging.finish()
    # Add 20% headroom: file sizes vary, and a batch stops before the file that would exceed its limit.
    target_bytes = (
        1.2
        * Folder(spark, f"{inbox}/rows/instalment={staging.n_finished}").size()
        / n_batches
    )
    return read_feed(
        spark, f"{inbox}/rows", columns, min(math.ceil(target_bytes), batch_bytes)
    )


class StreamJob(ABC):
    """Base class for jobs that merge each micro-batch into tables under ``output_dir``.

    Records can arrive arbitrarily late, so a watermark cannot bound a state store. State lives in the
    output tables instead, and each batch appends only the rows it changes. Writes are idempotent: when
    Spark replays the last batch after a restart, it overwrites that batch's previous output.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.output_dir = output_dir

    @abstractmethod
    def prepare(self, *feeds: DataFrame) -> DataFrame:
        """Apply the stateless transformations, which become part of the streaming plan."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the output tables with one micro-batch of prepared rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(self, *feeds: DataFrame, **trigger: object) -> StreamingQuery:
        """Start the job with the given trigger, such as ``processingTime="1 hour"``."""
        writer = self.prepare(*feeds).writeStream.foreachBatch(self._apply_cached)
        writer = writer.option("checkpointLocation", f"{self.output_dir}/checkpoint")
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, *feeds: DataFrame) -> DataFrame:
        """Process all available data, stop, and return :meth:`result`."""
        self.start(*feeds, availableNow=True).awaitTermination()
        return self.result()

    def table(
        self, name: str, schema: str, merge_fn: MergeFunction, sort_column: str
    ) -> ChangeLog:
        """Return the change log for one of the job's keyed tables."""
        return ChangeLog(
            self.spark, f"{self.output_dir}/{name}", schema, merge_fn, sort_column
        )

    def for_this_batch(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` for reuse within a batch. The next batch overwrites it, bounding storage."""
        return write_table(df, f"{self.output_dir}/current_batch")

    def append(self, table: str, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` to the table's ``batch_id`` partition, overwriting it if the batch is replayed."""
        df.write.mode("overwrite").parquet(
            f"{self.output_dir}/{table}/batch_id={batch_id}"
        )

    def appended(self, table: str, schema: str) -> DataFrame:
        """Read all rows written to a table by :meth:`append`, including their ``batch_id``."""
        paths = (
            [f"{self.output_dir}/{table}"]
            if Folder(self.spark, self.output_dir).has(table)
            else []
        )
        return self.spark.read.schema(f"{schema}, batch_id bigint").parquet(*paths)

    def _apply_cached(self, batch_df: DataFrame, batch_id: int) -> None:
        """Run :meth:`apply` with the batch cached, so repeated reads do not parse it again."""
        batch_df.persist()
        try:
            self.apply(batch_df, batch_id)
        finally:
            batch_df.unpersist()
