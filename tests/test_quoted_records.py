"""Parsing of multiline records and arbitrary column names. All test files, including malformed ones, are synthetic."""

import csv
import io
import random

import pytest
from pyspark.sql.functions import translate

from panelfolio import backtest, store_panels_from_files
from panelfolio.operators.deliveries import Delivery, header_name
from panelfolio.operators.quoted_records import PART_LINES, join_quoted_lines
from panelfolio.operators.update_files import parse_price_lines
from panelfolio.plans.panels import panel_paths, store_prices_from_lines
from panelfolio.sources.tables import create_small_table
from panelfolio.sources.vendor_files import read_lines
from tests.support import write_vendor_files, month, settings, to_sorted_tuples

LINE_SCHEMA = "file_id bigint, line_no bigint, line_text string"


def reference_records(lines: list[str]) -> list[tuple]:
    """Return each record's first line number and text, using `csv.reader` to find record boundaries."""
    reader = csv.reader(io.StringIO("\n".join([*lines, ""])), delimiter="\t")
    records = []
    start = 0
    for _ in reader:
        records.append((start + 1, "\n".join(lines[start : reader.line_num])))
        start = reader.line_num
    return records


@pytest.mark.parametrize("block_lines", [1, 5, 1000])
def test_record_boundaries_match_csv_reader_on_random_text(spark, block_lines):
    rng = random.Random(block_lines)
    files = ["".join(rng.choices('""\t\n\na', k=120)).split("\n") for _ in range(300)]
    lines = [
        (file_id, *line)
        for file_id, texts in enumerate(files)
        for line in enumerate(texts, 1)
    ]
    records = join_quoted_lines(
        create_small_table(spark, lines, LINE_SCHEMA), block_lines
    )
    expected = [
        (file_id, *record)
        for file_id, texts in enumerate(files)
        for record in reference_records(texts)
    ]
    assert (
        to_sorted_tuples(records.whole.union(records.broken.drop("reason"))) == expected
    )


def test_records_are_unchanged_by_file_split_at_any_byte_offset(spark, tmp_path):
    record = '1|"é\r\n\n""\n"|2\r'
    split_bytes = 1 << 16
    offsets = range(len(record.encode()) + 2)
    files = {
        f"{offset:02d}": ["x" * (split_bytes - offset - 1), record, '5"']
        for offset in offsets
    }
    with settings(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}):
        lines = read_lines(spark, write_vendor_files(tmp_path, **files))
    records = join_quoted_lines(lines, block_lines=2).whole.filter("line_no > 1")
    expected = [(2, record.replace("|", "\t")), (6, '5"')]
    assert to_sorted_tuples(records, "line_no", "line_text") == sorted(
        expected * len(offsets)
    )


def test_text_columns_are_stored_verbatim_and_malformed_records_are_quarantined(
    spark, tmp_path
):
    long_text = "x\n" * 3 * PART_LINES
    header = "record_id|permno|date|note|comnam|ret"
    valid = [
        '1|1|31jan2020|007|"A\nB"|.05',
        '2|2|31jan2020||""|',
        f'3|3|31jan2020| 1 |"{long_text}"|1',
    ]
    bad_quote = [
        '4|4|31jan2020|"1|D|.4',
        "5|5|31jan2020|1|E|.5",
        '6|6|31jan2020|1|"F"|.6',
    ]
    bad_quote.append("7|7|31jan2020|1|NA|.7")
    unclosed = ['8|8|31jan2020|1|"H|.8', *["9|9|31jan2020|1|I|.9"] * PART_LINES]
    folder = write_vendor_files(
        tmp_path / "in",
        a=[header, *valid, *bad_quote],
        b=[header, *unclosed],
        c=['"permno|date'],
    )
    panel = store_prices_from_lines(
        read_lines(spark, folder), str(tmp_path / "prices"), texts=["note"]
    )
    assert to_sorted_tuples(panel, "record_id", "note", "comnam", "ret", "n_lines") == [
        (1, "007", "A\nB", 0.05, 2),
        (2, None, "", None, 1),
        (3, " 1 ", long_text, 1.0, 3 * PART_LINES + 1),
        (7, "1", "NA", 0.7, 1),
    ]
    rejected = spark.read.parquet(str(tmp_path / "prices_rejected"))
    assert to_sorted_tuples(
        rejected.select("reason", translate("line_text", "\t", "|"))
    ) == [
        ("bad_quote", "\n".join(bad_quote[:3])),
        ("unclosed_quote", '"permno|date'),
        ("unclosed_quote", "\n".join(unclosed[:-1])),
        ("unclosed_quote", unclosed[-1]),
    ]


def test_byte_order_mark_invalidates_header_only_in_plain_format(spark, tmp_path):
    bom_lines = ["\ufeffpermno|date|ret", "1|31jan2020|.99"]
    folder = write_vendor_files(
        tmp_path,
        a=["permno|date|ret", "1|31jan2020|.05", ""],
        b=bom_lines,
        c=[*bom_lines, ""],
    )
    lines = read_lines(spark, folder, keep_mark=True)
    statuses = to_sorted_tuples(parse_price_lines(lines), "file_id", "status")
    assert statuses == [(1, "ok"), (2, "bad_header"), (3, "bad_header")]
    assert to_sorted_tuples(
        Delivery.of_prices(read_lines(spark, folder), plain=False).prices(), "ret"
    ) == [(0.99,)]


def test_extra_columns_with_arbitrary_names_reach_strategy_with_inferred_types(
    spark, tmp_path
):
    rows = [
        (permno, f"28{month_name}2020")
        for permno in (1, 3)
        for month_name in ("jan", "feb", "mar")
    ]
    prices = [
        "permno|date|ret|sic2|vol|prc|${a}|_side",
        "1|1jan2020|0|20|superseded junk",
    ]
    prices += [
        f"{key}|{day}|.{key}|20| {key}e2 |{'bid' if key == 1 else 'NA'}|5"
        for key, day in rows
    ]
    ratios = [
        "permno|public_date|${a}|${b}",
        *(f"{key}|{day}|{key}|9" for key, day in rows),
    ]
    bom_lines = ["\ufeffpermno|date|ret", "1|31mar2020|.99"]
    folders = write_vendor_files(
        tmp_path / "in", a=prices, b=bom_lines
    ), write_vendor_files(tmp_path / "more", a=ratios)
    panels = store_panels_from_files(
        spark, *folders, *panel_paths(str(tmp_path)), plain=True
    )
    dtypes = {header_name(name): dtype for name, dtype in panels.prices.dtypes[3:]}
    assert dtypes == {
        "vol": "double",
        "prc": "string",
        "${a}": "double",
        "_side": "double",
    }
    assert [*map(header_name, panels.ratio_names)] == ["${a}", "${b}"]
    assert set(to_sorted_tuples(panels.prices, "vol", "prc")) == {
        (100.0, "bid"),
        (300.0, None),
    }

    def weight_by_volume(snapshots):
        return snapshots.securities.selectExpr(
            "buy_date", "permno", "vol / 400 AS weight"
        )

    assert to_sorted_tuples(
        backtest(panels, weight_by_volume).returns, "date", "ret"
    ) == [(month(3), pytest.approx(0.25))]
