"""Size limits for the Arrow batches of text sent to Python workers.

By default Spark sends 10,000 rows per batch. For documents that is tens of megabytes, and the executor
and the Python worker each hold several copies outside Spark-managed memory.
"""

from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.functions import arrow_udf

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_batch_bytes(spark: SparkSession) -> None:
    """Cap Arrow batches at 4 MB, unless the session already sets a limit."""
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, 4 << 20)


def text_udf(return_type: str) -> Callable:
    """Return an ``arrow_udf`` decorator for functions of whole texts, capping the session's batch size."""
    limit_batch_bytes(SparkSession.active())
    return arrow_udf(return_type)
