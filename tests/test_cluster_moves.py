"""Tests for month-to-month cluster transitions of securities."""

from panelfolio.operators.calendar import Calendar
from panelfolio.operators.cluster_quality import cluster_stability
from panelfolio.sources.scratch import materialize
from panelfolio.sources.tables import create_small_table
from tests.support import month, get_physical_plan, to_sorted_tuples


def test_transitions_use_single_scan_and_do_not_span_missing_dates(spark):
    memberships = {
        1: {1: 0, 2: 0, 3: 0, 4: 1, 5: 1, None: 0},
        2: {1: 1, 2: 1, 3: 0, 4: 0, None: 0},
        4: {1: 0, 2: 0, 3: 0, 5: 0},
        5: {4: 0, 6: 0},
    }
    rows = [
        (month(month_no), *member)
        for month_no, members in memberships.items()
        for member in members.items()
    ]
    clusters = materialize(
        create_small_table(spark, rows, "date date, permno bigint, cluster int"),
        "clusters",
    )
    stability = cluster_stability(clusters, Calendar(map(month, memberships)))
    plan = get_physical_plan(stability)
    assert to_sorted_tuples(stability) == [
        (month(2), month(1), 4, 3, 2, 1, 0.25),
        (month(4), month(2), 3, 1, 3, 1, 1 / 3),
        (month(5), month(4), 0, 0, 0, 0, None),
    ]
    assert plan.count("FileScan") == 1 and "Join" not in plan
