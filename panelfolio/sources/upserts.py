"""Upserts into a plain partitioned Parquet table, rewriting only the affected partitions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from panelfolio.sources.storage import Folder, write_table

PARTITION_COLUMN = "part"


def quarter_partition(date_col: str = "date") -> Column:
    """Return a year-quarter partition key (e.g. 20164), for tables whose changes cluster in a few months."""
    return expr(f"year({date_col}) * 10 + quarter({date_col})")


class UpsertTable:
    """A Parquet table partitioned by a low-cardinality integer expression.

    Spark overwrites a partition by deleting it and moving the new one into place, so a crash in between
    would lose data. :meth:`upsert` therefore stages the new partitions under ``<path>_staging`` and flags
    them as pending until they are published. Any pending data is published the next time the table is opened.
    Only one job may use a table at a time.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_expr: Column, schema: str
    ):
        self._spark = spark
        self._path = path.rstrip("/")
        self._partition = partition_expr.alias(PARTITION_COLUMN)
        self._schema = schema
        self._folder = Folder(spark, self._path)
        self._staging = Folder(spark, f"{self._path}_staging")
        self._staged_path = f"{self._path}_staging/rows"
        self._finish_stopped_upsert()

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table does not exist."""
        return self._read_partitions(self._folder.names(f"{PARTITION_COLUMN}=*"))

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table."""
        self._write(self._gathered(df.to(StructType.fromDDL(self._schema))), "static")

    def upsert(
        self, changes: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Overwrite the partitions affected by ``changes`` with ``merge(existing rows, changes)``.

        ``merge`` must be idempotent: reapplying the same changes must have no effect.
        """
        self._finish_stopped_upsert()
        affected_partitions = changes.select(self._partition).distinct().collect()
        partition_dirs = [f"{PARTITION_COLUMN}={row[0]}" for row in affected_partitions]
        existing_df = self._read_partitions(
            [name for name in partition_dirs if self._folder.has(name)]
        )
        staged_df = write_table(
            self._gathered(merge(existing_df, changes)), self._staged_path
        )
        self._staging.set_flag("pending", True)
        self._publish(staged_df)

    def _read_partitions(self, dir_names: list[str]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            *[f"{self._path}/{name}" for name in dir_names]
        )

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Add the partition column and rebalance on it; AQE splits any oversized partitions."""
        return df.select("*", self._partition).hint("rebalance", PARTITION_COLUMN)

    def _write(self, df: DataFrame, overwrite_mode: str) -> None:
        writer = df.write.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.partitionBy(PARTITION_COLUMN).parquet(self._path)

    def _publish(self, staged_df: DataFrame) -> None:
        self._write(staged_df, "dynamic")
        self._staging.set_flag("pending", False)

    def _finish_stopped_upsert(self) -> None:
        if self._staging.is_raised("pending"):
            self._publish(self._spark.read.parquet(self._staged_path))
