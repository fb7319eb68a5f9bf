"""Counts of securities excluded by the completeness rules, and turnover of the eligible universe."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from panelfolio.operators.calendar import Schedule, holding_periods, schedule_table
from panelfolio.operators.cleaning import Panels
from panelfolio.operators.snapshots import BY_SECURITY, with_history


def universe_attrition(panels: Panels, n_prices: int) -> DataFrame:
    """Count attrition per monthly rebalance, with lookbacks of ``n_prices`` returns and one month of ratios.

    A candidate is a security with any row in the lookbacks. It is eligible if it has a full price history
    and ratios. ``n_vanished`` counts eligible securities with no price row on the sell date.
    """
    schedules = schedule_table(panels.prices.sparkSession, [Schedule(n_prices)])
    return (
        holding_periods(schedules, panels.calendar)
        .join(
            _count_candidates(_eligibility_statuses(panels, n_prices)),
            "calendar_no",
            "left",
        )
        .fillna(0)
        .selectExpr(
            "buy_date",
            "n_candidates",
            "n_candidates - n_complete AS n_short_history",
            "n_complete - n_eligible AS n_no_ratios",
            "n_eligible",
            "n_eligible - n_stayed AS n_entered",
            "lag(n_eligible, 1, 0) OVER (ORDER BY buy_date) - n_stayed AS n_left",
            "n_vanished",
        )
    )


def _eligibility_statuses(panels: Panels, n_prices: int) -> DataFrame:
    """Compute each security's eligibility at the rebalance after each of its months in either panel.

    It remains a candidate from that rebalance until ``candidate_until`` (exclusive), which is when its
    latest price row leaves the lookback or its next row supersedes this one.
    """
    next_calendar_nos = ", ".join(
        f"lead(calendar_no, {offset}) {BY_SECURITY}" for offset in (1, 2)
    )
    prices = with_history(panels.calendar_prices, panels.calendar, n_prices).selectExpr(
        "permno",
        "calendar_no",
        "calendar_no AS priced_no",
        f"history >= {n_prices} AS is_complete",
        f"calendar_no + 2 IN ({next_calendar_nos}) AS can_be_sold",
    )
    ratios = with_history(panels.ratios, panels.calendar, 1).selectExpr(
        "permno", "calendar_no", "true AS has_ratios"
    )
    lookback_expiry = (
        f"greatest(max(priced_no) {BY_SECURITY} + {n_prices}, calendar_no + 1)"
    )
    was_eligible = f"lag(is_eligible) {BY_SECURITY} AND lag(calendar_no) {BY_SECURITY} = calendar_no - 1"
    return (
        prices.join(ratios, ["permno", "calendar_no"], "full")
        .fillna(False)
        .withColumn("is_eligible", expr("is_complete AND has_ratios"))
        .selectExpr(
            "*",
            f"least({lookback_expiry}, lead(calendar_no) {BY_SECURITY}) AS candidate_until",
            f"is_eligible AND {was_eligible} AS has_stayed",
        )
    )


def _count_candidates(statuses: DataFrame) -> DataFrame:
    """Count candidates per rebalance, aggregating by interval first so only the counts are exploded."""
    start_conditions = {
        "n_complete": "is_complete",
        "n_eligible": "is_eligible",
        "n_stayed": "has_stayed",
        "n_vanished": "is_eligible AND NOT can_be_sold",
    }
    interval_counts = statuses.groupBy(
        col("calendar_no").alias("start"), "candidate_until"
    ).agg(
        expr("count(*) AS n_candidates"),
        *[
            expr(f"count_if({condition}) AS {name}")
            for name, condition in start_conditions.items()
        ],
    )
    return (
        interval_counts.withColumn(
            "calendar_no", expr("explode(sequence(start, candidate_until - 1))")
        )
        .groupBy("calendar_no")
        .agg(
            expr("sum(n_candidates) AS n_candidates"),
            *[
                expr(f"sum(IF(calendar_no = start, {name}, 0)) AS {name}")
                for name in start_conditions
            ],
        )
    )
