"""Large vendor deliveries materialize and shuffle as little raw text as possible. All test files are synthetic."""

import pytest

from panelfolio.operators import deliveries, quoted_records
from panelfolio.plans.updates import RatioHistory
from panelfolio.sources import scratch, storage
from panelfolio.sources.scratch import materialize
from panelfolio.sources.tables import create_small_table
from panelfolio.sources.vendor_files import read_lines
from tests.support import (
    write_vendor_files,
    month,
    get_physical_plan,
    settings,
    to_sorted_tuples,
)


def test_only_records_at_batch_boundaries_are_shuffled(spark, tmp_path, monkeypatch):
    materialized = {}

    def spy_materialize(df, label):
        materialized[label] = materialize(df, label)
        return materialized[label]

    monkeypatch.setattr(quoted_records, "materialize", spy_materialize)
    raw_records = [f'{record_id}|"a\n""b""\nc"|d' for record_id in range(1000)]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}):
        records = quoted_records.join_quoted_lines(
            read_lines(spark, write_vendor_files(tmp_path, a=raw_records))
        )
    expected = [
        (3 * i + 1, text.replace("|", "\t")) for i, text in enumerate(raw_records)
    ]
    assert to_sorted_tuples(records.whole, "line_no", "line_text") == expected
    assert 0 < materialized["members"].count() <= 6 * 6


@pytest.mark.parametrize("n_bitmaps", [4, 3], ids=["broadcast", "shuffled"])
def test_deduplication_selects_latest_lines_with_bitmap_join(
    spark, monkeypatch, n_bitmaps
):
    plans = []

    def spy_write_table(df, path, **options):
        plans.append(get_physical_plan(df))
        return storage.write_table(df, path, **options)

    monkeypatch.setattr(scratch, "write_table", spy_write_table)
    monkeypatch.setattr(deliveries, "BROADCAST_BITMAPS", n_bitmaps)
    text_expr = "IF(id < 2, 'permno|date|ret', concat(id % 70001, '|31jan2020|', id))"
    lines = spark.range(80_000).selectExpr(
        "id % 2 AS file_id",
        "id DIV 2 + 1 AS line_no",
        f"replace({text_expr}, '|', chr(9)) AS line_text",
    )
    delivery = deliveries.Delivery.of_prices(lines, plain=True)
    latest = {
        row_id % 70_001: row_id
        for row_id in [*range(2, 80_000, 2), *range(3, 80_000, 2)]
    }
    assert to_sorted_tuples(delivery.prices(), "permno", "ret") == sorted(
        latest.items()
    )
    assert delivery.n_winners == len(latest)
    assert any("ShuffledHashJoin" in plan for plan in plans) == (n_bitmaps < 4)


def test_ratio_history_stores_lineage_only_for_updated_values(spark, tmp_path):
    history = RatioHistory(spark, str(tmp_path / "ratios"))
    rows = [(permno, month(1), 7.0, 0.5, None) for permno in (1, 2)]
    history.create(
        create_small_table(
            spark, rows, "permno bigint, date date, pe double, bm double, roa double"
        )
    )
    lines = [(1, 1, "permno\tpublic_date\tbm\tcash"), (1, 2, "1\t31jan2020\t\t3")]
    history.merge(
        create_small_table(
            spark, lines, "file_id long, line_no long, line_text string"
        ),
        str(tmp_path),
    )
    assert to_sorted_tuples(history.read().drop("date")) == [
        (1, ["cash", "pe"], [3, 7], "updated"),
        (2, ["bm", "pe"], [0.5, 7], "untouched"),
    ]
    stored_df = spark.read.parquet(str(tmp_path / "ratios")).selectExpr(
        "permno", "sort_array(map_keys(ratios))"
    )
    assert to_sorted_tuples(stored_df) == [(1, ["bm", "cash"]), (2, None)]
