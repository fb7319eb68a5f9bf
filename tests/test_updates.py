"""Tests for merging update files out of order, repeatedly or after a crash. All input lines are synthetic."""

import pytest

from panelfolio.plans.updates import PriceHistory, RatioHistory, ingest_ratios
from panelfolio.sources.tables import create_small_table
from panelfolio.sources.upserts import UpsertTable
from tests.support import month, to_sorted_tuples

PRICE_FILES = {
    1: [
        "permno|date|ret",
        "1|31jan2020|.5",
        "2|31jan2020|.2",
        "3|30jun2021|.3",
        "x|31jan2020|.1",
    ],
    2: ["ret|permno|date", "C|1|2jan2020", ".4|3|30jun2021"],
}
MERGED_PRICES = [
    (1, month(1), None, 0.1, "updated"),
    (1, month(7), 0.7, 0.7, "untouched"),
    (2, month(1), 0.2, 0.2, "confirmed"),
    (2, month(2), 0.9, 0.9, "untouched"),
    (3, month(18), 0.4, None, "inserted"),
]
RATIO_FILES = {
    1: ["permno|public_date|pe|quick", "1|31jan2020|11|1.5", "2|31jan2020|NA|"],
    2: ["permno|public_date|pe|PE", "1|31jan2020||7"],
    3: ["1|31jan2020|5", "1|31jan2020|6"],
}


def make_lines_df(spark, files: dict, *file_ids: int):
    rows = [
        (file_id, line_no, text.replace("|", "\t"))
        for file_id in file_ids
        for line_no, text in enumerate(files[file_id], start=1)
    ]
    return create_small_table(
        spark, rows, "file_id long, line_no long, line_text string"
    )


@pytest.fixture
def prices(spark, tmp_path) -> PriceHistory:
    rows = [
        (1, month(1), 0.1),
        (2, month(1), 0.2),
        (2, month(2), 0.9),
        (1, month(7), 0.7),
    ]
    history = PriceHistory(spark, str(tmp_path / "prices"))
    history.create(
        create_small_table(spark, rows, "permno long, date date, ret double")
    )
    return history


def test_price_merge_is_order_independent_and_rewrites_only_affected_partitions(
    spark, prices, tmp_path
):
    q3_files_before = set((tmp_path / "prices" / "part=20203").iterdir())
    for file_ids in ([2], [1], [1, 2]):
        prices.merge(make_lines_df(spark, PRICE_FILES, *file_ids), str(tmp_path))
        assert file_ids == [2] or to_sorted_tuples(prices.read()) == MERGED_PRICES
    assert set((tmp_path / "prices" / "part=20203").iterdir()) == q3_files_before
    rejected_df = spark.read.parquet(str(tmp_path / "rejected_lines"))
    assert to_sorted_tuples(rejected_df) == [(1, 5, "x\t31jan2020\t.1", "bad_permno")]


def test_interrupted_partition_overwrite_recovers_without_data_loss(
    spark, prices, tmp_path, monkeypatch
):
    def fail_after_partial_write(table, staged_df):
        table._write(staged_df.filter("permno = 1"), "dynamic")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(UpsertTable, "_publish", fail_after_partial_write)
        prices.merge(make_lines_df(spark, PRICE_FILES, 1, 2), str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "prices")).filter("permno = 2").isEmpty()
    assert (
        to_sorted_tuples(PriceHistory(spark, str(tmp_path / "prices")).read())
        == MERGED_PRICES
    )


def test_ratio_merge_adds_new_ratios_and_older_file_does_not_overwrite_newer(
    spark, tmp_path
):
    rows = [(1, month(1), 0.5, 10.0), (1, month(7), 0.6, None)]
    history = RatioHistory(spark, str(tmp_path / "ratios"))
    history.create(
        create_small_table(spark, rows, "permno long, date date, bm double, pe double")
    )
    for file_id in (2, 1):
        history.merge(make_lines_df(spark, RATIO_FILES, file_id), str(tmp_path))
    assert to_sorted_tuples(history.read()) == [
        (1, month(1), ["PE", "bm", "quick"], [7, 0.5, 1.5], "updated"),
        (1, month(7), ["bm"], [0.6], "untouched"),
        (2, month(1), [], [], "inserted"),
    ]
    stored_df = spark.read.parquet(str(tmp_path / "ratios"))
    assert to_sorted_tuples(
        stored_df.filter("ratios.quick.value > 0"), "permno", "ratios.quick.value"
    ) == [(1, 1.5)]


def test_ingest_casts_ratios_and_quarantines_invalid_files(spark, tmp_path):
    ingest_ratios(make_lines_df(spark, RATIO_FILES, 1, 2, 3), str(tmp_path))
    accepted_df = spark.read.parquet(str(tmp_path / "accepted"))
    assert to_sorted_tuples(
        accepted_df.filter("permno = 1"), "ratios.pe", "ratios.quick"
    ) == [(None, None), (11, 1.5)]
    assert to_sorted_tuples(spark.read.parquet(str(tmp_path / "rejected_files"))) == [
        (3, 2, "bad_header", ["permno", "public_date"])
    ]


def test_very_wide_file_is_ingested_alongside_other_files(spark, tmp_path):
    ratio_names = [f"r{i:05d}" for i in range(10_001)]
    files = {
        **RATIO_FILES,
        4: [
            "|".join(["permno|public_date", *ratio_names]),
            "1|31jan2020" + "|2" * 10_001,
        ],
    }
    assert (
        ingest_ratios(make_lines_df(spark, files, 1, 4), str(tmp_path)).count()
        == 10_001 + 4
    )
    history = RatioHistory(spark, str(tmp_path / "ratios"))
    for file_ids in ([1, 4], [4]):
        history.merge(make_lines_df(spark, files, *file_ids), str(tmp_path))
    merged = to_sorted_tuples(history.read(), "permno", "ratio_names", "ratio_values")
    assert merged == [
        (1, ["pe", "quick", *ratio_names], [11, 1.5, *[2] * 10_001]),
        (2, [], []),
    ]
