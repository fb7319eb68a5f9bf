"""Point-in-time snapshots: the data available for each security before a given date.

A single pass over each security's months computes every row's consecutive history length and trailing
returns. Eligibility for a snapshot is then read from the one row on the last lookback date, which
avoids duplicating the panels for each overlapping lookback.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    explode,
    expr,
    lit,
    pmod,
    xxhash64,
)

from panelfolio.functions.numeric import quoted
from panelfolio.functions.vectors import pack_columns
from panelfolio.operators.calendar import (
    Calendar,
    Schedule,
    holding_periods,
    schedule_table,
)
from panelfolio.operators.cleaning import PANEL_KEY, Panels
from panelfolio.operators.joins import join_lookup
from panelfolio.sources.scratch import materialize

# A security has one panel row per month, so the calendar length bounds each window partition.
BY_SECURITY = "OVER (PARTITION BY permno ORDER BY calendar_no)"
LANE_SIZE = 2048
# Target output rows per task when a date has snapshots with different lookbacks.
TASK_ROWS = 500_000


def with_history(panel: DataFrame, calendar: Calendar, months: int) -> DataFrame:
    """Add ``calendar_no`` and ``history`` to each row. All row dates must be on the calendar.

    ``calendar_no`` is the number of the next date, the first on which the row is visible. ``history``
    counts the consecutive calendar dates on which the security has been present, capped at ``months``.
    """
    numbered = panel.withColumn("calendar_no", calendar.count_before("date") + 1)
    if months == 1:
        return numbered.withColumn("history", lit(1))
    is_consecutive = f"lag(calendar_no) {BY_SECURITY} = calendar_no - 1"
    run_length = f"least(calendar_no + 1 - max(run_start) {BY_SECURITY}, {months})"
    return (
        numbered.withColumn(
            "run_start", expr(f"IF({is_consecutive}, NULL, calendar_no)")
        )
        .withColumn("history", expr(run_length))
        .drop("run_start")
    )


def price_histories(prices: DataFrame, calendar: Calendar, months: int) -> DataFrame:
    """Apply :func:`with_history` to prices and add the trailing ``returns`` array, newest first."""
    lagged_returns = [
        f"lag(ret, {offset}) {BY_SECURITY}" for offset in range(1, months)
    ]
    trailing_returns = expr(
        f"slice(array({', '.join(['ret', *lagged_returns])}), 1, history)"
    )
    return with_history(prices, calendar, months).withColumn(
        "returns", trailing_returns
    )


def matched_histories(
    panels: Panels, numbers: Collection[int], n_prices: int, n_ratios: int
) -> DataFrame:
    """Return the securities present in both panels on the date before each given calendar number.

    Rows include ``history`` and ``ratio_history``. Months outside the lookbacks are filtered out before
    any shuffle. If a column name appears in both panels, the ratio panel's column is kept.
    """

    def filter_to_lookback(df: DataFrame, months: int) -> DataFrame:
        return df.filter(panels.calendar.seen_from(numbers, months).holds("date"))

    prices = price_histories(
        filter_to_lookback(panels.prices, n_prices), panels.calendar, n_prices
    )
    ratios = with_history(
        filter_to_lookback(panels.ratios, n_ratios), panels.calendar, n_ratios
    )
    ratios = (
        filter_to_lookback(ratios, 1)
        .withColumnRenamed("history", "ratio_history")
        .drop("calendar_no")
    )
    prices = filter_to_lookback(prices, 1).drop(*panels.ratio_names, *panels.text_names)
    return (
        join_bucketed_panels(prices, ratios)
        if panels.share_buckets
        else prices.join(ratios, PANEL_KEY)
    )


def join_bucketed_panels(prices: DataFrame, ratios: DataFrame) -> DataFrame:
    """Inner join two co-bucketed tables on the panel key without a shuffle. The key must be unique in each.

    A regular join would shuffle both sides because the date is not a bucket column. A union preserves the
    bucketing, and sorting it puts each ratio row directly after its matching price row.
    """
    # Spark only recognizes the bucketing as compatible once the columns lose their table qualifiers.
    left, right = (
        df.toDF(*df.columns).withColumn("_side", lit(side))
        for side, df in enumerate([prices, ratios])
    )
    unioned = left.unionByName(right, allowMissingColumns=True)
    lag_sql = "lag({}) OVER (PARTITION BY permno ORDER BY date, _side)".format
    matched = unioned.selectExpr(
        *PANEL_KEY,
        *(
            f"{lag_sql(name)} AS {name}"
            for name in map(quoted, prices.drop(*PANEL_KEY).columns)
        ),
        *map(quoted, ratios.drop(*PANEL_KEY).columns),
        f"{lag_sql('date')} = date AS _is_matched",
    )
    return matched.filter("_is_matched").drop("_is_matched")


@dataclass(frozen=True)
class Snapshots:
    """A batch of snapshots, identified by the ``keys`` columns. This is the input to a strategy.

    ``windows`` has one row per snapshot: its keys, its exclusive end ``calendar_no``, and its
    ``n_prices`` and ``n_ratios``. The remaining fields summarize that table: an upper bound on its row
    count, its calendar numbers, its longest lookbacks, and the number of distinct lookbacks across
    its schedules.

    A security is eligible if it has a row on every date of both lookbacks, even one with a null return.
    """

    _panels: Panels
    keys: Sequence[str]
    windows: DataFrame
    n_windows: int
    numbers: Collection[int]
    n_prices: int
    n_ratios: int
    n_lookbacks: int = 1

    @property
    def ratio_names(self) -> list[str]:
        """The ratio column names, in table order."""
        return self._panels.ratio_names

    @cached_property
    def securities(self) -> DataFrame:
        """One row per snapshot and eligible security.

        Includes both panels' columns as of the last lookback date, and the price lookback as the
        array ``returns``, newest first.
        """
        histories = matched_histories(
            self._panels, self.numbers, self.n_prices, self.n_ratios
        )
        if self.n_lookbacks > 1:
            histories = self._in_small_tasks(histories)
        return (
            self.join(histories, self.windows, ["calendar_no"])
            .filter("history >= n_prices AND ratio_history >= n_ratios")
            .withColumn("returns", expr("slice(returns, 1, n_prices)"))
            .drop("history", "ratio_history")
        )

    @cached_property
    def universe(self) -> DataFrame:
        """The keys and ``permno`` of each eligible security, materialized if they require a shuffle."""
        eligible = self.securities if self._panels.share_buckets else self._eligible
        return eligible.select(*self.keys, "permno")

    @cached_property
    def prices(self) -> DataFrame:
        """The eligible securities' price rows on each date of the price lookback."""
        return self._lookback_rows(self._panels.prices, "n_prices")

    @cached_property
    def ratios(self) -> DataFrame:
        """The eligible securities' ratio rows on each date of the ratio lookback."""
        return self._lookback_rows(self._panels.ratios, "n_ratios")

    @cached_property
    def lookbacks(self) -> DataFrame:
        """The union of both lookbacks, with ``panel`` set to ``prices`` or ``ratios``."""
        prices = self.prices.drop(*self._panels.ratio_names, *self._panels.text_names)
        ratios = self.ratios.withColumn("panel", lit("ratios"))
        return prices.withColumn("panel", lit("prices")).unionByName(
            ratios, allowMissingColumns=True
        )

    @cached_property
    def lanes(self) -> DataFrame:
        """:attr:`lookbacks` with ``_lane``, a hash bucket of about ``LANE_SIZE`` securities per snapshot."""
        max_size = (
            self._eligible.groupBy(*self.keys).count().agg(F.max("count")).first()[0]
            or 0
        )
        return self.lookbacks.withColumn(
            "_lane", pmod(xxhash64("permno"), 1 + max_size // LANE_SIZE)
        )

    def join(
        self, df: DataFrame, per_snapshot: DataFrame, on: Sequence[str] | None = None
    ) -> DataFrame:
        """Join security-level rows to a table with one row per snapshot, avoiding skew."""
        return join_lookup(
            df, per_snapshot, on or self.keys, self.n_windows, spread_by="permno"
        )

    @cached_property
    def _eligible(self) -> DataFrame:
        columns = dict.fromkeys(
            [*self.keys, "permno", "calendar_no", "n_prices", "n_ratios"]
        )
        return materialize(self.securities.select(*columns), "eligible")

    def _in_small_tasks(self, histories: DataFrame) -> DataFrame:
        """Repartition into small partitions that each cover few dates.

        Spark would otherwise size tasks before the join fans each row out per lookback.
        """
        prices = self._panels.prices
        numbers = sorted(self.numbers)
        rows_per_date = self.n_lookbacks * (
            prices.groupBy("date").count().agg(F.max("count")).first()[0] or 0
        )
        n_buckets = 1 + rows_per_date // TASK_ROWS
        parallelism = prices.sparkSession.sparkContext.defaultParallelism
        date_index = array_position(lit(numbers), col("calendar_no"))
        partition_id = (
            date_index * n_buckets + pmod(xxhash64("permno"), n_buckets)
        ).cast("int")
        return histories.repartitionById(
            max(parallelism, rows_per_date * len(numbers) // TASK_ROWS), partition_id
        )

    def _lookback_rows(self, panel: DataFrame, count: str) -> DataFrame:
        dates = explode(self._panels.calendar.lookback("calendar_no", count)).alias(
            "date"
        )
        # Force a sort-merge join: the materialized keys compress so well that Spark would otherwise
        # broadcast them, with one copy per lookback date.
        return (
            self._eligible.select(*self.keys, "permno", dates)
            .hint("merge")
            .join(panel, PANEL_KEY)
        )


def rebalance_snapshots(
    panels: Panels, schedules: Sequence[Schedule], keys: Sequence[str] = ("buy_date",)
) -> Snapshots:
    """Build a snapshot for every rebalance that starts a holding period.

    Schedules that trade on the same date with the same lookbacks share a snapshot. If lookbacks
    differ between schedules, ``keys`` must include the lookback columns.
    """
    spark = panels.prices.sparkSession
    periods = holding_periods(schedule_table(spark, schedules), panels.calendar)
    windows = periods.select("buy_date", "calendar_no", "n_prices", "n_ratios")
    active_schedules = [
        schedule for schedule in schedules if schedule.buy_numbers(panels.calendar)
    ]
    numbers = [
        number
        for schedule in active_schedules
        for number in schedule.buy_numbers(panels.calendar)
    ]
    return Snapshots(
        panels,
        keys,
        windows.distinct() if len(schedules) > 1 else windows,
        n_windows=len(numbers),
        numbers=set(numbers),
        n_prices=max((schedule.n_prices for schedule in active_schedules), default=1),
        n_ratios=max(schedule.n_ratios for schedule in schedules),
        n_lookbacks=len(
            {(schedule.n_prices, schedule.n_ratios) for schedule in active_schedules}
        ),
    )


def with_rejection_reason(requests: DataFrame) -> DataFrame:
    """Add each snapshot request's rejection reason as ``refusal``, which is null for valid requests."""
    reason_sql = """CASE WHEN asof_date IS NULL THEN 'no_asof_date'
                      WHEN n_prices IS NULL OR n_prices < 1 THEN 'bad_n_prices'
                      WHEN n_ratios IS NULL OR n_ratios < 1 THEN 'bad_n_ratios' END"""
    return requests.withColumn("refusal", expr(reason_sql))


def requested_snapshots(panels: Panels, requests: DataFrame) -> Snapshots:
    """Build a snapshot of the data before each request's ``asof_date``, which may be any day.

    Lookbacks are truncated at the start of the calendar.
    """
    windows = (
        with_rejection_reason(requests)
        .withColumn("calendar_no", panels.calendar.count_before("asof_date"))
        .filter("refusal IS NULL AND calendar_no > 0")
        .selectExpr(
            "request_id",
            "calendar_no",
            "least(n_prices, calendar_no) AS n_prices",
            "least(n_ratios, calendar_no) AS n_ratios",
        )
    )
    window_stats = windows.selectExpr(
        "count(*) AS n_windows",
        "collect_set(calendar_no) AS numbers",
        "coalesce(max(n_prices), 1) AS n_prices",
        "coalesce(max(n_ratios), 1) AS n_ratios",
    )
    return Snapshots(panels, ["request_id"], windows, **window_stats.first().asDict())


def combine_panel_rows(
    prices: DataFrame,
    ratios: DataFrame,
    names: Sequence[str],
    keys: Sequence[str] = (),
    **extra_cols: Column,
) -> DataFrame:
    """Full outer join the panels into one row per security and month.

    Rows have ``ret``, ``sic2`` and the array ``ratios``. ``in_prices`` and ``in_ratios`` flag which tables
    contain the row. ``extra_cols`` are evaluated against the ``ratios`` table.
    """
    join_keys = [*keys, *PANEL_KEY]
    value_cols = [
        column.alias(name)
        for name, column in {"ratios": pack_columns(names), **extra_cols}.items()
    ]
    left = prices.select(*join_keys, lit(True).alias("in_prices"), "ret")
    right = ratios.select(*join_keys, lit(True).alias("in_ratios"), "sic2", *value_cols)
    joined = left.join(right, join_keys, "full").fillna(
        False, ["in_prices", "in_ratios"]
    )
    return joined.select(
        *join_keys, "in_prices", "in_ratios", "ret", "sic2", "ratios", *extra_cols
    )
