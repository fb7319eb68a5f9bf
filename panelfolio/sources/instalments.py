"""Append-only tables written in numbered increments, for jobs that must resume after an interruption."""

from pyspark.sql import DataFrame, SparkSession

from panelfolio.sources.storage import Folder, write_table


class IncrementalStore:
    """A set of tables under one folder, each with one ``instalment`` partition per increment.

    An increment is committed by its marker file. Until then it is invisible to readers, and a retry
    reuses the same number and overwrites it, so no rows are lost or duplicated.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._markers = Folder(spark, path)
        self.n_finished = len(self._markers.names("_finished_*"))

    def write(self, name: str, df: DataFrame, **options: object) -> DataFrame:
        """Write one table's partition for the next increment and return a DataFrame that reads it back."""
        return write_table(
            df, f"{self._path}/{name}/instalment={self.n_finished + 1}", **options
        )

    def finish(self) -> None:
        """Atomically commit all partitions written since the last call."""
        self._markers.mark(f"_finished_{self.n_finished + 1}")
        self.n_finished += 1

    def read(self, name: str) -> DataFrame:
        """Read a table's committed increments. At least one must exist."""
        base_path = f"{self._path}/{name}"
        partition_paths = [
            f"{base_path}/instalment={i + 1}" for i in range(self.n_finished)
        ]
        return self._spark.read.option("basePath", base_path).parquet(*partition_paths)
