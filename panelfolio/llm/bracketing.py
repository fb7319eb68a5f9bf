"""Exact top-k selection by score, without a global sort.

A quantile sketch estimates a narrow bracket of scores around the cutoff. Exact counts of the rows outside
it verify that it contains the cutoff; if not, it is widened. Only the rows in the bracket are sorted.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    desc,
    lit,
    percentile_approx,
)

from panelfolio.operators.ranking import number_rows

WIDENING_FACTOR = 4

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Bracket:
    """An inclusive score range from ``low`` to ``high``, with exact counts of the rows above and inside it."""

    low: int
    high: int
    n_above: int
    n_inside: int


def mark_top_k(
    df: DataFrame, k: int, n_rows: int, accuracy: int = 10_000, margin: float = 1e-4
) -> DataFrame:
    """Add a ``drawn`` column that is true for exactly ``k`` rows, regardless of sketch error.

    ``df`` must be materialized and have ``n_rows`` rows. The highest ``score`` values, which must not be
    null, are selected, with ties broken by ascending ``doc_id``, nulls last. If ties make the bracket
    large, its sort is distributed across tasks.
    """
    if k in (0, n_rows):
        return df.withColumn("drawn", lit(k > 0))
    bracket = find_bracket(df, k, n_rows, accuracy, margin)
    score = col("score")
    inside_df = number_rows(
        df.filter(score.between(bracket.low, bracket.high)), [], score_desc_order()
    )
    outside_df = df.filter(~score.between(bracket.low, bracket.high))
    marked_inside_df = inside_df.select(
        *df.columns, (col("place") <= k - bracket.n_above).alias("drawn")
    )
    return outside_df.withColumn("drawn", score > bracket.high).union(marked_inside_df)


def find_bracket(
    df: DataFrame, k: int, n_rows: int, accuracy: int, margin: float
) -> Bracket:
    """Find a bracket that is guaranteed to contain the k-th highest score.

    The first candidate spans a fraction ``margin`` of the rows on each side of the cutoff. One sketch gives
    its bounds and those of all wider candidates. The final fallback, the full score range, always succeeds.
    """
    if not (1 <= k <= n_rows and margin > 0):
        raise ValueError("k must be among the rows, and the margin positive")
    margins = [margin]
    while margins[-1] < 1:
        margins.append(margins[-1] * WIDENING_FACTOR)
    cutoff_quantile = 1 - (k - 0.5) / n_rows
    quantiles = [
        min(max(cutoff_quantile + sign * delta, 0.0), 1.0)
        for delta in margins
        for sign in (-1, 1)
    ]
    bounds, *min_max = df.agg(
        percentile_approx("score", quantiles, accuracy), F.min("score"), F.max("score")
    ).first()

    score = col("score")
    for low, high in dict.fromkeys(
        [*zip(bounds[::2], bounds[1::2], strict=True), tuple(min_max)]
    ):
        n_above, n_below = df.agg(count_if(score > high), count_if(score < low)).first()
        if n_above < k <= n_rows - n_below:
            break
        log.info(
            "The cutoff is not among the scores from %s to %s; widening", low, high
        )
    return Bracket(low, high, n_above, n_rows - n_above - n_below)


def score_desc_order() -> list:
    """Return the sort order for selection: ``score`` descending, then ``doc_id`` ascending with nulls last."""
    return [desc("score"), asc_nulls_last("doc_id")]
