"""Tests for reading multi-file vendor deliveries. The files and their malformed records are synthetic."""

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from panelfolio import ClusterMomentum, backtest, store_panels_from_files
from panelfolio.operators.deliveries import (
    RESERVED,
    Delivery,
    column_names,
    header_name,
)
from panelfolio.sources.vendor_files import read_lines
from panelfolio.strategies import equal_weights
from tests.support import write_vendor_files, month, settings, to_sorted_tuples


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    large_file_lines = [f"line\r{line_no}" * (line_no % 4) for line_no in range(1, 400)]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        lines_df = read_lines(
            spark, write_vendor_files(tmp_path, b=large_file_lines, a=["only"])
        )
    expected = [
        (1, 1, "only"),
        *((2, line_no, text) for line_no, text in enumerate(large_file_lines, 1)),
    ]
    assert to_sorted_tuples(lines_df, "file_id", "line_no", "line_text") == expected


@pytest.mark.parametrize("padded", ["earlier", "later"])
def test_later_file_takes_precedence_regardless_of_size(spark, tmp_path, padded):
    files = {
        "earlier": ["permno|date|ret", "1|31jan2020|.01"],
        "later": ["ret|date|permno", ".99|2jan2020|1"],
    }
    files[padded] += ["2|31jan2020|2"] * 500
    prices = Delivery.of_prices(
        read_lines(spark, write_vendor_files(tmp_path, **files)), plain=False
    ).prices()
    assert to_sorted_tuples(prices, "permno", "ret") == [(1, 0.99), (2, 2.0)]


def test_export_lines_are_parsed_or_rejected_with_reason(spark, tmp_path):
    lines = [
        "record_id|permno|date|comnam|ret\r",
        '9|1|31jan2020|"A|""B"" "|.5\r',
        "8|1|31jan2020|Superseded|.1",
        "7|2|31jan2020|Stray|7|.2",
        "x|3|31jan2020|Unnumbered|.3",
        "",
        "6|4|31jan2020",
    ]
    input_dir = write_vendor_files(
        tmp_path, export=lines, headless=["1|31jan2020|.9", "2|31jan2020|.9"]
    )
    delivery = Delivery.of_prices(read_lines(spark, input_dir), plain=False)
    assert to_sorted_tuples(delivery.prices(), "permno", "ret", "comnam") == [
        (1, 0.5, 'A\t"B" '),
        (4, None, None),
    ]
    rejected = to_sorted_tuples(delivery.rejected, "file", "line_no", "reason")
    assert [(file.rpartition("/")[2], *details) for file, *details in rejected] == [
        ("export.tsv", 4, "too_many_fields"),
        ("export.tsv", 5, "bad_record_id"),
        ("headless.tsv", 2, "bad_header"),
    ]


def test_type_inference_uses_deduplicated_rows_and_supports_wide_schemas(
    spark, tmp_path
):
    wide_lines = [
        "permno|public_date|" + "|".join(f"r{i}" for i in range(10_001)),
        "3|31jan2020|1|x",
    ]
    narrow_lines = [
        "permno|public_date|pe|note|pe",
        "1|31jan2020|junk|",
        "1|31jan2020|5|7",
        "2|31jan2020|n/A|b",
    ]
    delivery = Delivery.of_ratios(
        read_lines(spark, write_vendor_files(tmp_path, a=narrow_lines, b=wide_lines)),
        plain=True,
    )
    profile_columns = [
        "column_name",
        "n_files",
        "n_missing",
        "n_numbers",
        "n_texts",
        "kind",
        "is_sparse",
    ]
    profile = to_sorted_tuples(delivery.profile(max_missing=1), *profile_columns)
    assert len(profile) == 10_003
    assert profile[:4] == [
        ("note", 1, 1, 1, 1, "text", False),
        ("pe", 1, 2, 1, 0, "number", True),
        ("r0", 1, 2, 1, 0, "number", True),
        ("r1", 1, 2, 0, 1, "text", True),
    ]
    assert to_sorted_tuples(delivery.ratios(max_missing=1)) == [
        (1, month(1), "7"),
        (2, month(1), "b"),
    ]
    assert to_sorted_tuples(delivery.ratios(2, ["r0", "r1"], numbers=["note"])) == [
        (1, month(1), 5.0, 7.0)
    ]


def test_text_columns_are_available_to_strategies_but_excluded_from_features(
    spark, tmp_path
):
    keys = [
        (permno, f"28{month_name}2020")
        for permno in (1, 2)
        for month_name in ("jan", "feb", "mar")
    ]
    price_lines = [
        "permno|date|ret|sic2|ticker",
        *(f"{permno}|{day}|.{permno}|20|P" for permno, day in keys),
    ]
    ratio_lines = [
        "permno|public_date|ticker|pe|date",
        *(f"{permno}|{day}|T{permno}|{permno}|9" for permno, day in keys),
    ]
    input_dirs = write_vendor_files(tmp_path / "in", a=price_lines), write_vendor_files(
        tmp_path / "more", a=ratio_lines
    )
    panels = store_panels_from_files(
        spark, *input_dirs, str(tmp_path / "prices"), str(tmp_path / "ratios")
    )
    assert ([*map(header_name, panels.ratio_names)], panels.text_names) == (
        ["pe", "date"],
        ["ticker"],
    )

    def select_by_ticker(snapshots):
        selected_df = snapshots.securities.filter("ticker = 'T2'")
        return equal_weights(snapshots, selected_df.select("buy_date", "permno"))

    assert to_sorted_tuples(
        backtest(panels, select_by_ticker).returns, "date", "ret"
    ) == [(month(3), 0.2)]
    assert to_sorted_tuples(
        backtest(panels, ClusterMomentum(2, 0.9)).holdings, "weight"
    ) == [(0.5,), (0.5,)]


@examples(derandomize=True, database=None)
@given(
    st.lists(
        st.text("aAß%4.` ", min_size=1, max_size=3) | st.sampled_from(["date", "Date"]),
        unique=True,
    )
)
def test_header_names_map_to_unique_columns_and_round_trip(names):
    columns = column_names(names)
    assert len({column.lower() for column in columns} - RESERVED) == len(names)
    assert [header_name(column) for column in columns] == names
