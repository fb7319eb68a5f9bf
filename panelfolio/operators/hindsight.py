"""Measure a backtest's look-ahead bias from data that arrived after its rebalances.

A record becomes visible at the first rebalance on or after its load date. That calendar number is an extra key
column, so all rebalances are replayed at once instead of cleaning each feed once per date.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, expr, lit, size

from panelfolio.functions.numeric import finite
from panelfolio.functions.parsing import parse_month_end
from panelfolio.operators.calendar import Calendar
from panelfolio.operators.cleaning import (
    PANEL_KEY,
    Panels,
    filter_valid_records,
    parse_price_records,
)
from panelfolio.operators.joins import broadcast_join_by_month, join_lookup
from panelfolio.operators.portfolio import holding_returns
from panelfolio.operators.selection import leaders, with_momentum
from panelfolio.sources.scratch import materialize

POSITION_KEY = ["buy_date", "permno"]
SNAPSHOT_ROW_KEY = ["calendar_no", "permno"]


def point_in_time_scores(
    raw_prices: DataFrame,
    raw_ratios: DataFrame,
    calendar: Calendar,
    ratio_names: Sequence[str],
    lookback_months: int,
) -> DataFrame:
    """Return the securities eligible on each ``buy_date``, using only records loaded up to that date.

    ``sic2`` and ``momentum`` are derived from the same records. ``calendar`` and ``ratio_names`` are
    taken as given, and the ratio lookback is one calendar date.
    """
    seen_from = calendar.count_before("date(loaded_at)").alias("seen_from")
    prices = parse_price_records(raw_prices).select(
        "record_id", *PANEL_KEY, "ret", "sic2", seen_from
    )
    prices = filter_valid_records(materialize(prices, "price_records"))
    is_complete = size(array_compact(array(*map(finite, ratio_names)))) == len(
        ratio_names
    )
    ratios = raw_ratios.select(
        "record_id",
        "permno",
        parse_month_end("public_date").alias("date"),
        is_complete.alias("ok"),
        seen_from,
    )
    complete_ratios = (
        _expand_to_lookbacks(ratios, calendar, 1)
        .groupBy(SNAPSHOT_ROW_KEY)
        .agg(expr("max_by(ok, record_id) AS ok"))
        .filter("ok")
    )
    active_intervals = "filter(spells, s -> s.seen_from <= calendar_no AND (calendar_no >= s.until) IS NOT TRUE)"
    return (
        with_momentum(
            _lookback_returns(prices, calendar, lookback_months), lookback_months
        )
        .join(complete_ratios, SNAPSHOT_ROW_KEY, "semi")
        .join(_sector_validity_intervals(prices), "permno", "left")
        .select(
            calendar.date_at("calendar_no").alias("buy_date"),
            "permno",
            expr(f"get({active_intervals}, 0).sic2 AS sic2"),
            "momentum",
        )
    )


def hindsight_gains(
    known_scores: DataFrame,
    final_scores: DataFrame,
    periods: DataFrame,
    panels: Panels,
    top_n: int = 3,
) -> DataFrame:
    """Compare the sector leaders selected from point-in-time and final scores, per period and security.

    ``hindsight_gain`` is the period's return multiplied by the final weight minus the point-in-time weight.
    """
    versions = [
        scores.select(
            *POSITION_KEY, "sic2", "momentum", lit(is_final).alias("is_final")
        )
        for scores, is_final in [(known_scores, False), (final_scores, True)]
    ]
    scored = materialize(
        broadcast_join_by_month(versions[0].union(versions[1]), periods, "buy_date"),
        "versions",
    )
    portfolio_key = ["buy_date", "is_final"]
    positions = materialize(leaders(scored, portfolio_key, "sic2", top_n), "leaders")
    position_counts = positions.groupBy(portfolio_key).count()
    positions = join_lookup(
        positions, position_counts, portfolio_key, 2 * len(panels.calendar), "permno"
    )
    positions = positions.selectExpr(
        *POSITION_KEY, "sell_date", "is_final", "1 / count AS weight"
    )
    return (
        scored.unionByName(positions, allowMissingColumns=True)
        .unionByName(
            holding_returns(positions, panels.prices, panels.price_dates),
            allowMissingColumns=True,
        )
        .groupBy(POSITION_KEY)
        .agg(
            expr("max(IF(is_final, NULL, momentum)) AS known_momentum"),
            expr("max(IF(is_final, momentum, NULL)) AS final_momentum"),
            expr("coalesce(max(IF(is_final, NULL, weight)), 0D) AS known_weight"),
            expr("coalesce(max(IF(is_final, weight, NULL)), 0D) AS final_weight"),
            expr("coalesce(sum(IF(is_final, ret, NULL)), sum(ret), 0D) AS earned"),
        )
        .withColumn(
            "hindsight_gain", expr("(final_weight - known_weight) * earned + 0D")
        )
        .drop("earned")
    )


def _expand_to_lookbacks(
    records: DataFrame, calendar: Calendar, lookback_months: int
) -> DataFrame:
    """Repeat each record for every ``calendar_no`` at which it is visible and within the lookback window.

    ``back`` is the record's offset within that window, with 0 for the most recent month.
    """
    return (
        records.filter(calendar.holds("date"))
        .withColumn("back", expr(f"explode(sequence(0, {lookback_months - 1}))"))
        .withColumn("calendar_no", calendar.count_before("date") + 1 + col("back"))
        .filter("seen_from <= calendar_no")
    )


def _lookback_returns(
    prices: DataFrame, calendar: Calendar, lookback_months: int
) -> DataFrame:
    return_exprs = ", ".join(
        f"max_by(ret, IF(back = {lag}, record_id, NULL))"
        for lag in range(lookback_months)
    )
    has_all_months = " AND ".join(
        f"any(back = {lag})" for lag in range(lookback_months)
    )
    return (
        _expand_to_lookbacks(prices, calendar, lookback_months)
        .groupBy(SNAPSHOT_ROW_KEY)
        .agg(
            expr(f"array({return_exprs}) AS returns"),
            expr(f"{has_all_months} AS has_all"),
        )
        .filter("has_all")
    )


def _sector_validity_intervals(prices: DataFrame) -> DataFrame:
    """Collect per security, sorted by month, the intervals in which each month's latest record had a sector.

    An interval is dropped if an earlier month has an open-ended interval that starts no later. That leaves
    one interval for most securities, and at most the number of months times the number of calendar dates.
    """
    month_window = "OVER (PARTITION BY permno, date ORDER BY seen_from)"
    preceding_window = """OVER (PARTITION BY permno ORDER BY date, seen_from
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    return (
        prices.groupBy(*PANEL_KEY, "seen_from")
        .agg(
            expr("max(record_id) AS record_id"), expr("max_by(sic2, record_id) AS sic2")
        )
        .repartition("permno")
        .selectExpr(
            *PANEL_KEY,
            "seen_from",
            f"lead(seen_from) {month_window} AS until",
            f"max_by(sic2, record_id) {month_window} AS sic2",
        )
        .filter("sic2 IS NOT NULL")
        .withColumn(
            "settled_from",
            expr(f"min(IF(until IS NULL, seen_from, NULL)) {preceding_window}"),
        )
        .filter("(seen_from >= settled_from) IS NOT TRUE")
        .groupBy("permno")
        .agg(
            expr(
                "sort_array(collect_list(struct(date, seen_from, until, sic2))) AS spells"
            )
        )
    )
