"""The trading calendar and the rebalance schedules defined on it.

Lookbacks and frequencies count calendar dates, not elapsed months, so months missing from the
calendar are skipped.
"""

import json
from bisect import bisect_left
from calendar import monthrange
from collections.abc import Iterable
from dataclasses import astuple, dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit

from panelfolio.sources.tables import create_small_table


class Calendar:
    """The distinct month-end dates of a panel, sorted ascending and indexed from 0.

    Years have four digits, so there are fewer than 120,000 dates regardless of panel size. They are
    embedded in query plans as constant arrays, which turns as-of joins and range joins on dates into
    lookups. The methods that build these lookups take column names or SQL expressions.
    """

    def __init__(self, month_ends: Iterable[date]):
        self.dates = tuple(sorted(month_ends))

    @classmethod
    def of(cls, panel: DataFrame) -> "Calendar":
        """Build a calendar from a panel's distinct dates."""
        return cls(row.date for row in panel.select("date").distinct().collect())

    def __len__(self) -> int:
        return len(self.dates)

    def up_to(self, cutoff: date | None) -> "Calendar":
        """Return the dates on or before the cutoff, or all dates if it is ``None``."""
        return Calendar(day for day in self.dates if cutoff is None or day <= cutoff)

    def seen_from(self, indices: Iterable[int], count: int) -> "Calendar":
        """Return the union of the ``count``-date lookback windows before each of the given indices."""
        return Calendar(
            {day for end in indices for day in self.dates[max(end - count, 0) : end]}
        )

    def holds(self, day: str) -> Column:
        """Build a predicate for whether ``day`` is a calendar date, in a form that supports data skipping.

        It combines a range check with a list of either the dates or the missing months, whichever is shorter.
        """
        if not self.dates:
            return lit(False)
        in_range = (
            f"{day} >= DATE '{self.dates[0]}' AND {day} <= DATE '{self.dates[-1]}'"
        )
        if len(self.dates) <= len(self._gaps):
            return expr(f"{in_range} AND {day} IN ({_date_literals(self.dates)})")
        not_in_gaps = (
            f"{day} NOT IN ({_date_literals(self._gaps)})" if self._gaps else "true"
        )
        return expr(f"{in_range} AND {day} = last_day({day}) AND {not_in_gaps}")

    def date_at(self, index: str) -> Column:
        """Return the date at ``index``, or null if it is out of range."""
        return expr(f"get({self._dates}, {index})")

    def count_before(self, day: str) -> Column:
        """Count the dates strictly before ``day``. For a calendar date, this is its index."""
        return expr(self._count_before(day))

    def step(self, day: str, offset: int) -> Column:
        """Return the date ``offset`` positions from the first on or after ``day``; null if out of range."""
        return self.date_at(f"{self._count_before(day)} + {offset}")

    def between(self, after: str, through: str) -> Column:
        """Return the array of dates with ``after < date <= through``."""
        start, end = (
            self._count_before(f"date_add({day}, 1)") for day in (after, through)
        )
        return expr(f"slice({self._dates}, {start} + 1, {end} - {start})")

    def lookback(self, index: str, count: str) -> Column:
        """Return the array of the ``count`` dates immediately before ``index``."""
        return expr(f"slice({self._dates}, ({index}) - ({count}) + 1, {count})")

    @cached_property
    def _dates(self) -> str:
        return _constant_array([day.isoformat() for day in self.dates], "date")

    @cached_property
    def _months(self) -> list[int]:
        return [month_end.year * 12 + month_end.month for month_end in self.dates]

    @cached_property
    def _gaps(self) -> list[date]:
        """The month ends missing from the calendar between its first and last dates."""
        missing = sorted(
            set(range(self._months[0], self._months[-1])).difference(self._months)
        )
        months = (divmod(month - 1, 12) for month in missing)
        return [
            date(year, month_idx + 1, monthrange(year, month_idx + 1)[1])
            for year, month_idx in months
        ]

    def _count_before(self, day: str) -> str:
        """Build SQL that looks up the count by month, since only earlier months end before ``day``."""
        if not self.dates:
            return "0"
        months = self._months
        counts = [
            bisect_left(months, month) for month in range(months[0], months[-1] + 2)
        ]
        offset = f"least(greatest(year({day}) * 12 + month({day}) - {months[0]}, 0), {len(counts) - 1})"
        return (
            f"get({_constant_array(counts, 'int')}, {offset})" if self._gaps else offset
        )


def _date_literals(days: Iterable[date]) -> str:
    return ", ".join(f"DATE '{day}'" for day in days)


def _constant_array(values: list, element_type: str) -> str:
    """Build an array from one constant-folded literal; ``array`` would need an expression per value."""
    return f"from_json('{json.dumps(values)}', 'array<{element_type}>')"


@dataclass(frozen=True)
class Schedule:
    """The rebalance timing and lookback lengths of a backtest.

    Each rebalance uses ``n_prices`` months of returns and ``n_ratios`` months of ratios. The first
    occurs ``phase`` dates after enough history is available, and the rest every ``frequency`` dates.
    """

    n_prices: int = 1
    n_ratios: int = 1
    frequency: int = 1
    phase: int = 0

    def __post_init__(self) -> None:
        if min(self.n_prices, self.n_ratios, self.frequency) < 1:
            raise ValueError(f"Lookbacks and frequency must be at least 1: {self}")
        if self.phase < 0:
            raise ValueError(f"The phase must not be negative: {self}")

    def buy_numbers(self, calendar: Calendar) -> range:
        """Return the calendar indices of the rebalances that start a period, i.e. all but the last."""
        first = max(self.n_prices, self.n_ratios) + self.phase
        return range(first, len(calendar) - self.frequency, self.frequency)


def schedule_table(spark: SparkSession, schedules: Iterable[Schedule]) -> DataFrame:
    """Convert schedules to a DataFrame with the schema that :func:`holding_periods` expects."""
    schema = "n_prices int, n_ratios int, frequency int, phase int"
    return create_small_table(spark, map(astuple, schedules), schema)


def holding_periods(schedules: DataFrame, calendar: Calendar) -> DataFrame:
    """Explode each schedule to one row per period, adding ``calendar_no``, ``buy_date`` and ``sell_date``.

    Periods are derived from the schedule rather than from holdings, so empty periods are preserved.
    """
    first = "bigint(greatest(n_prices, n_ratios)) + phase"
    last = f"{len(calendar) - 1}L - frequency"
    indices = (
        f"IF({first} <= {last}, sequence(int({first}), int({last}), frequency), NULL)"
    )
    return schedules.withColumn("calendar_no", expr(f"explode({indices})")).withColumns(
        {
            "buy_date": calendar.date_at("calendar_no"),
            "sell_date": calendar.date_at("calendar_no + frequency"),
        }
    )


def expand_to_return_dates(periods: DataFrame, price_dates: Calendar) -> DataFrame:
    """Explode each period to one row per price panel ``date`` with ``buy_date < date <= sell_date``."""
    return periods.withColumn(
        "date", explode(price_dates.between("buy_date", "sell_date"))
    )
