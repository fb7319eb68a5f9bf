"""As-of joins and lookbacks on arbitrary dates or timestamps, without collecting or broadcasting a table.

The left rows are unioned with the right table's keys and timestamps and sorted into balanced partitions.
Each left row then takes the latest preceding right entry. This tolerates heavy key skew in either table,
and also works without a join key.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    col,
    expr,
    isnotnull,
    struct,
    when,
)

from panelfolio.functions.numeric import quoted
from panelfolio.operators.joins import join_hot
from panelfolio.operators.ranking import number_rows, running_max
from panelfolio.sources.scratch import materialize


def asof_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_on: str,
    right_on: str,
    spread_by: str,
    inclusive: bool = False,
) -> DataFrame:
    """Join each ``left`` row to the latest ``right`` row with equal ``by`` keys and ``right_on < left_on``.

    With ``inclusive``, equal timestamps also match. ``right`` must be unique per key and timestamp. Unmatched
    rows, including those with a null key or timestamp, get nulls. ``spread_by`` is a column of ``left`` that
    varies within a key and timestamp. Both inputs are read more than once, so they should be materialized.
    """
    if shared_cols := set(left.columns) & set(right.columns) - set(by):
        raise ValueError(
            f"Both tables of an as-of join have {', '.join(sorted(shared_cols))}"
        )
    right_keys = right.select(
        *by, col(right_on).alias("_moment"), col(right_on).alias("_known")
    ).dropna()
    tiebreaker = asc_nulls_last("_known") if inclusive else asc_nulls_first("_known")
    timeline = left.withColumn("_moment", col(left_on)).unionByName(
        right_keys, allowMissingColumns=True
    )
    right_entry = when(isnotnull("_known"), struct(*by, "_known"))
    matches = running_max(
        timeline, [*by, "_moment", tiebreaker, spread_by], right_entry
    ).filter("_known IS NULL")
    is_match = reduce(
        and_, [col("so_far")[name] == col(name) for name in by], isnotnull("_moment")
    )
    left_cols = [
        matches[quoted(f.name)].cast(f.dataType).alias(f.name)
        for f in left.schema.toNullable()
    ]
    joined = matches.select(
        *left_cols, when(is_match, col("so_far._known")).alias(right_on)
    )
    right_cols = [name for name in right.columns if name not in by]
    if right_cols == [right_on]:
        return joined
    return join_hot(joined, right, [*by, right_on], spread_by, "left").select(
        *left.columns, *right_cols
    )


def lookback_rows(
    requests: DataFrame,
    calendar: DataFrame,
    request_col: str,
    calendar_col: str,
    count: str,
    spread_by: str,
) -> DataFrame:
    """Join each request to the last ``count`` calendar rows with ``calendar_col < request_col``.

    The calendar must be unique per timestamp. ``back`` numbers each request's rows from 1, newest first. A
    lookback is truncated at the start of the calendar, and a null or empty lookback produces no rows.
    """
    numbered = number_rows(
        calendar.dropna(subset=calendar_col), [], [calendar_col]
    ).drop("group_size")
    numbered = materialize(numbered.withColumnRenamed("place", "_place"), "calendar")
    ends = numbered.select(
        col(calendar_col).alias("_last"), col("_place").alias("_end")
    )
    spans = asof_join(requests, ends, [], request_col, "_last", spread_by).filter(
        f"_end >= 1 AND ({count}) >= 1"
    )
    lookbacks = spans.withColumn(
        "back", expr(f"explode(sequence(1, int(least({count}, _end))))")
    )
    lookbacks = materialize(
        lookbacks.withColumn("_place", expr("_end + 1 - back")), "lookbacks"
    )
    return join_hot(lookbacks, numbered, ["_place"], spread_by).drop(
        "_place", "_last", "_end"
    )
