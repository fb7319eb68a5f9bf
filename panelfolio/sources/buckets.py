"""Parquet tables bucketed by a key (security by default), so windows and joins on that key avoid a shuffle.

Spark keeps bucketing metadata in the catalog. Each table is therefore registered as a uniquely named
external table, and dropped from the catalog as soon as it has been written or opened.
"""

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelfolio.sources.tables import to_schema_string

# Each bucket is read by one task. Small tables get one bucket per core, unless the files would be too small.
BUCKET_ROWS = 4_000_000
LEAST_BUCKET_ROWS = 40_000
# Spark's default limit on the number of buckets.
MAX_BUCKETS = 100_000
FILE_ROWS = 1_000_000


class Bucketing(NamedTuple):
    """A bucket spec: the bucketing column and the sort columns within each bucket."""

    key: str
    order: tuple[str, ...]


# Sorting by date gives each file in a bucket its own date range, so date filters can skip files.
BY_SECURITY = Bucketing("permno", ("date", "permno"))


def bucket_count(spark: SparkSession, n_rows: int) -> int:
    """Choose the number of buckets for a table of approximately ``n_rows`` rows."""
    min_buckets = min(
        math.ceil(n_rows / LEAST_BUCKET_ROWS), spark.sparkContext.defaultParallelism
    )
    return min(max(math.ceil(n_rows / BUCKET_ROWS), min_buckets, 1), MAX_BUCKETS)


def repartition_by_bucket(
    rows: DataFrame, n_buckets: int, by: Bucketing = BY_SECURITY
) -> DataFrame:
    """Repartition to one partition per bucket, so per-key operations and the write share one shuffle."""
    return rows.repartition(n_buckets, by.key)


def write_buckets(
    rows: DataFrame, path: str, n_buckets: int, by: Bucketing = BY_SECURITY
) -> None:
    """Overwrite a bucketed table. ``rows`` should be partitioned with :func:`repartition_by_bucket`."""
    writer = rows.write.bucketBy(n_buckets, by.key).sortBy(*by.order)
    with _temp_table_name(rows.sparkSession) as table_name:
        writer.saveAsTable(
            table_name, "parquet", "overwrite", path=path, maxRecordsPerFile=FILE_ROWS
        )


def read_bucketed_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    n_buckets: int,
    by: Bucketing = BY_SECURITY,
) -> DataFrame:
    """Read the files currently at ``path`` as a bucketed table."""
    schema_ddl = to_schema_string(
        {field.name: field.dataType.simpleString() for field in schema}
    )
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"""CREATE TABLE {table_name} ({schema_ddl}) USING parquet CLUSTERED BY ({by.key})
                SORTED BY ({", ".join(by.order)}) INTO {n_buckets} BUCKETS LOCATION :path""",
            {"path": path},
        )
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"panelfolio_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
