"""Parquet tables and marker files on any Hadoop-compatible file system."""

import uuid
from collections.abc import Callable, Mapping
from contextlib import closing
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from panelfolio.session import run_concurrently


def write_table(rows: DataFrame, path: str, **options: object) -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame that reads it back, avoiding recomputation."""
    rows.write.mode("overwrite").options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_with_metrics(
    rows: DataFrame, path: str, *metrics: Column
) -> tuple[DataFrame, list]:
    """Like :func:`write_table`, but also return aggregate metrics observed during the write."""
    return observe_write(partial(write_table, path=path), rows, *metrics)


def observe_write[Stored](
    write_fn: Callable[[DataFrame], Stored], rows: DataFrame, *metrics: Column
) -> tuple[Stored, list]:
    """Call ``write_fn`` on the rows and return its result with the metrics observed during the write."""
    observation = Observation()
    named_metrics = {f"figure_{i}": metric for i, metric in enumerate(metrics)}
    result = write_fn(
        rows.observe(
            observation, *[metric.alias(name) for name, metric in named_metrics.items()]
        )
    )
    metric_values = observation.get
    return result, [metric_values[name] for name in named_metrics]


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write independent tables concurrently, each to ``<folder>/<name>``."""
    spark = next(iter(tables.values())).sparkSession
    jobs = [partial(write_table, df, f"{folder}/{name}") for name, df in tables.items()]
    return dict(zip(tables, run_concurrently(spark, *jobs), strict=True))


class Folder:
    """A folder on a Hadoop file system, with marker files for tracking job progress."""

    def __init__(self, spark: SparkSession, path: str):
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = hadoop_path(path)
        self._child = partial(hadoop_path, self._path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def location(self) -> str:
        """The fully qualified path, which resolves identically for the catalog, readers and writers."""
        return self._files.makeQualified(self._path).toString()

    def create(self) -> str:
        """Create the folder if it does not exist and return its fully qualified URI."""
        self._files.mkdirs(self._path)
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def has(self, name: str) -> bool:
        """Return whether a marker, file or subfolder with this name exists."""
        return self._files.exists(self._child(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        statuses = self._files.globStatus(self._child(pattern)) or []
        return sorted(status.getPath().getName() for status in statuses)

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._files.getContentSummary(self._path).getLength()

    def mark(self, name: str) -> None:
        """Create a marker file. It is empty, so it cannot be partially written."""
        self._files.create(self._child(name), True).close()

    def is_raised(self, flag: str) -> bool:
        """Return whether the flag is currently set (see :meth:`set_flag`)."""
        return (
            self.has(flag) and self._files.getFileStatus(self._child(flag)).getLen() > 0
        )

    def set_flag(self, flag: str, value: bool) -> None:
        """Set or clear a flag, stored as a file that holds one byte when set and is empty otherwise."""
        self.write_text(flag, "1" if value else "")

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file."""
        with closing(self._files.create(self._child(name), True)) as stream:
            stream.write(text.encode())

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        with closing(self._files.open(self._child(name))) as stream:
            return stream.readAllBytes().decode()


class TemporaryFolder(Folder):
    """A new folder under ``parent`` that is deleted on application exit, unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent.rstrip('/')}/panelfolio-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)
        self.create()
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
