"""SparkSession builders and a helper for running independent Spark jobs concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# AQE splits skewed partitions in large joins, and uses a shuffled hash join (no sort) when one side is small.
COMMON_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

# In local mode, fixed per-task and per-expression overhead dominates.
LOCAL_SETTINGS = {
    "spark.buffer.pageSize": "2m",
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -XX:InitialRAMPercentage=12 -Xmn768m "
        "-XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m"
    ),
    "spark.driver.memory": "8g",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.showConsoleProgress": "false",
}


def cluster_session(app_name: str = "panelfolio") -> SparkSession:
    """Get or create a session whose master and resources are set by ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name).config(map=COMMON_SETTINGS).getOrCreate()
    )


def local_session(
    cores: int = 8, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local session with one shuffle partition per core."""
    shuffle_settings = {"spark.sql.shuffle.partitions": str(cores)}
    return (
        SparkSession.builder.appName("panelfolio")
        .master(f"local[{cores}]")
        .config(
            map={
                **COMMON_SETTINGS,
                **LOCAL_SETTINGS,
                **shuffle_settings,
                **(settings or {}),
            }
        )
        .getOrCreate()
    )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently to improve executor utilisation.

    Results are returned in input order. The jobs inherit the caller's job group and scratch scope.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(job)) for job in jobs
        ]
        return [future.result() for future in futures]
