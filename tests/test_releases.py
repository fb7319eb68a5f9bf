"""Publishing the price and ratio panels: atomicity, change detection between releases, and bucketing."""

import re
from dataclasses import replace

import pytest

from panelfolio import load_panels, republish_panels, store_panels
from panelfolio.operators.changes import panel_changes
from panelfolio.operators.snapshots import matched_histories
from panelfolio.plans import panels as panel_jobs
from panelfolio.plans import releases
from panelfolio.plans.panels import panel_paths, rebuild_panels
from panelfolio.plans.releases import PanelStore
from panelfolio.queries.inputs import read_raw_feeds
from panelfolio.sources import buckets
from panelfolio.sources.storage import Folder
from panelfolio.sources.tables import create_small_table
from tests.support import (
    assert_same_rows,
    month,
    get_physical_plan,
    sample_dir,
    settings,
    to_sorted_tuples,
)

JANUARY = month(1)


def make_feeds(spark, value: int, ratio_name: str = "bm") -> tuple:
    """Build price and ratio feeds for one security and month, with the same synthetic value in both."""
    id_schema = "record_id bigint, permno bigint"
    return (
        create_small_table(
            spark,
            [(1, 7, "2jan2020", str(value), 10)],
            f"{id_schema}, date string, ret string, sic2 int",
        ),
        create_small_table(
            spark,
            [(1, 7, "31jan2020", value)],
            f"{id_schema}, public_date string, {ratio_name} double",
        ),
    )


def values(panels) -> tuple:
    return tuple(
        row[2] for panel in (panels.prices, panels.ratios) for row in panel.collect()
    )


def test_publish_is_atomic_when_interrupted_at_any_step_and_rerun_completes(
    spark, tmp_path, monkeypatch
):
    folder = str(tmp_path / "it's 100% a path")
    paths = panel_paths(folder)
    with pytest.raises(ValueError, match="No panels have been published"):
        load_panels(spark, *paths)
    store_panels(*make_feeds(spark, 1), *paths)
    initial_panels = load_panels(spark, *paths)
    steps = [
        (releases, "write_buckets"),
        (Folder, "write_text"),
        (panel_jobs, "write_tables"),
    ]
    for target, name in [*steps, (Folder, "mark")]:

        def interrupt_after_step(*args, step=getattr(target, name), **kwargs):
            step(*args, **kwargs)
            raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(target, name, interrupt_after_step)
            republish_panels(*make_feeds(spark, 2), folder)
        assert values(load_panels(spark, *paths)) == (
            (2, 2) if name == "mark" else (1, 1)
        )
    assert values(initial_panels) == (1, 1)
    changed_rows = to_sorted_tuples(
        spark.read.parquet(f"{folder}/changed_rows"), "source", "changed_columns"
    )
    assert changed_rows == [("prices", ["ret"]), ("ratios", ["bm"])]

    changes = republish_panels(*make_feeds(spark, 3, "pe"), folder)
    assert to_sorted_tuples(changes) == [("prices", 7, JANUARY, "restated", ["ret"])]
    assert to_sorted_tuples(spark.read.parquet(f"{folder}/changed_ratios")) == [
        ("bm", "removed"),
        ("pe", "added"),
    ]
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        values(initial_panels)


def test_load_retries_after_concurrent_publish_and_rejects_mismatched_panels(
    spark, tmp_path, monkeypatch
):
    paths = panel_paths(str(tmp_path / "own"))
    other_paths = panel_paths(str(tmp_path / "other"))
    for value, output_paths in [(1, other_paths), (1, paths)]:
        store_panels(*make_feeds(spark, value), *output_paths)
    with pytest.raises(ValueError, match="not one finished build"):
        load_panels(spark, paths[0], other_paths[1])

    def read_with_concurrent_publish(store, version, original=PanelStore.read):
        if version == 1:
            store_panels(*make_feeds(spark, 2), *paths)
        return original(store, version)

    monkeypatch.setattr(PanelStore, "read", read_with_concurrent_publish)
    assert values(load_panels(spark, *paths)) == (2, 2)


def test_panel_changes_detects_added_removed_and_restated_rows(spark):
    nan = float("nan")
    make_schema = "permno bigint, date date, ret double, Name string, {} int".format
    old_rows = [
        (1, 0.0, None),
        (2, nan, "a"),
        (3, None, "a"),
        (4, 1.0, "a"),
        (5, None, None),
    ]
    new_rows = [
        (1, -0.0, None),
        (2, nan, "a"),
        (3, nan, "A"),
        (4, 1.0, "a "),
        (6, None, None),
    ]
    tables = (
        create_small_table(
            spark,
            [(key, JANUARY, *fields, key) for key, *fields in rows],
            make_schema(extra_column),
        )
        for rows, extra_column in [(old_rows, "dropped"), (new_rows, "gained")]
    )
    assert to_sorted_tuples(panel_changes(*tables).drop("date")) == [
        (3, "restated", ["Name", "ret"]),
        (4, "restated", ["Name"]),
        (5, "removed", []),
        (6, "added", []),
    ]


def test_matched_histories_need_no_shuffle_on_bucketed_panels(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(buckets, "BUCKET_ROWS", 4000)
    panels = rebuild_panels(*read_raw_feeds(spark, sample_dir("sf0.01")), str(tmp_path))
    assert len(panels.prices.inputFiles()) == len(panels.ratios.inputFiles()) > 3
    assert not spark.catalog.listTables(pattern="panelfolio_*")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for lookbacks in [(1, 1), (9, 3)]:
            bucketed_df, shuffled_df = (
                matched_histories(panel_pair, range(9, 120, 7), *lookbacks)
                for panel_pair in (panels, replace(panels, share_buckets=False))
            )
            assert "Exchange" not in get_physical_plan(
                bucketed_df
            ) and "Exchange" in get_physical_plan(shuffled_df)
            assert (
                len(re.findall("Bucketed: true", get_physical_plan(bucketed_df))) == 2
            )
            assert_same_rows(bucketed_df, shuffled_df)
