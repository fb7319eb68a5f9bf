"""Test as-of joins and lookbacks on daily dates and timestamps against a brute-force search."""

import random
from datetime import date, datetime, timedelta

import pytest

from panelfolio import asof_join, lookback_rows
from panelfolio.sources.tables import create_small_table
from tests.support import settings, to_sorted_tuples


@pytest.fixture(autouse=True)
def many_slices(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.mark.parametrize("inclusive", [False, True])
def test_asof_join_matches_latest_record_per_key_across_partitions(spark, inclusive):
    rng = random.Random(0)

    def generate_event() -> tuple:
        timestamp = datetime(2020, 1, 1) + timedelta(seconds=rng.randrange(900))
        return rng.choice([0, 0, 0, 0, 1, 2, None]), (
            timestamp if rng.random() < 0.95 else None
        )

    events = {generate_event() for _ in range(12)} | {
        (None, datetime(2020, 1, 1)),
        (0, None),
    }
    requests = list(
        enumerate([*events, *events, *(generate_event() for _ in range(1500))])
    )
    history = [(*event, str(event)) for event in events]
    history = create_small_table(
        spark, history, "key int, dated timestamp_ntz, v string"
    )
    requests_df = create_small_table(
        spark,
        [(i, *request) for i, request in requests],
        "id int, key int, asked timestamp_ntz",
    )

    def get_latest_value(key: int | None, as_of: datetime | None) -> str | None:
        key_matches = [
            event for event in events if None not in (*event, as_of) and event[0] == key
        ]
        prior_events = [
            event
            for event in key_matches
            if event[1] < as_of or inclusive and event[1] == as_of
        ]
        return str(max(prior_events)) if prior_events else None

    joined_df = asof_join(
        requests_df, history, ["key"], "asked", "dated", "id", inclusive
    )
    assert joined_df.columns == ["id", "key", "asked", "dated", "v"]
    assert to_sorted_tuples(joined_df, "id", "v") == [
        (i, get_latest_value(*request)) for i, request in requests
    ]
    with pytest.raises(ValueError, match="have asked, id"):
        asof_join(requests_df, requests_df, ["key"], "asked", "asked", "id")


def test_daily_lookbacks_do_not_collect_to_driver(spark, monkeypatch):
    days = [date(2020, 1, 1) + timedelta(offset) for offset in range(-3, 400)]
    trading_days = [day for day in days[3:-9] if day.weekday() < 5]
    requests = [
        (i, day, [3, 1, 300, 0, -1, None][i % 6]) for i, day in enumerate([None, *days])
    ]
    requests_df = create_small_table(spark, requests, "id int, asked date, n int")
    calendar_df = create_small_table(
        spark, [(day,) for day in [*trading_days, None]], "day date"
    )
    with monkeypatch.context() as patch:
        for method_name in ("collect", "toArrow", "toPandas", "toLocalIterator"):
            patch.setattr(type(calendar_df), method_name, None)
        result_df = lookback_rows(
            requests_df, calendar_df, "asked", "day", "n", spread_by="id"
        )
    assert to_sorted_tuples(result_df, "id", "back", "day") == [
        (request_id, lag, day)
        for request_id, as_of, n in requests[1:]
        for lag, day in enumerate(
            reversed([day for day in trading_days if day < as_of]), 1
        )
        if lag <= (n or 0)
    ]
    assert lookback_rows(
        requests_df, calendar_df.limit(0), "asked", "day", "n", spread_by="id"
    ).isEmpty()
