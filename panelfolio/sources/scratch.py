"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A written table outlives any executor, and gives the optimiser true sizes and column pruning.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from panelfolio.sources.storage import TemporaryFolder, observe_write, write_table

_current_scope: ContextVar[TemporaryFolder | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local mode falls back to a temp folder."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="panelfolio-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder, deleted when the enclosing scope or the application ends."""
    folder = _current_scope.get() or TemporaryFolder(spark, get_shared_folder(spark))
    return f"{folder.path}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit. Results must be persisted elsewhere."""
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    token = _current_scope.set(folder)
    try:
        yield
    finally:
        _current_scope.reset(token)
        folder.remove()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to scratch storage for reuse by several steps, truncating its lineage."""
    return write_table(rows, scratch_path(rows.sparkSession, label))


def materialize_text(rows: DataFrame, label: str) -> DataFrame:
    """Like :func:`materialize`, but with zstd compression, which is worth its cost for text data."""
    return write_table(rows, scratch_path(rows.sparkSession, label), compression="zstd")


def materialize_with_metrics(
    rows: DataFrame, label: str, *metrics: Column
) -> tuple[DataFrame, list]:
    """Like :func:`materialize`, but also return aggregate metrics observed during the write."""
    return observe_write(partial(materialize, label=label), rows, *metrics)
