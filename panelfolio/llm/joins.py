"""Join per-document results back to the full corpus."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from panelfolio.operators.joins import BROADCAST_ROWS


def join_with_broadcast_if_small(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], size: int, how: str
) -> DataFrame:
    """Join wide ``df`` to narrow ``lookup_df`` (``size`` rows), broadcasting it if small to avoid a shuffle.

    Above the threshold, Spark picks the join strategy from measured sizes, so a large side can spill.
    """
    return df.join(
        lookup_df.hint("broadcast") if size <= BROADCAST_ROWS else lookup_df,
        list(on),
        how,
    )
