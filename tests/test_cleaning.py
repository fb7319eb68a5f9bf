"""Tests for cleaning vendor files into stored panels. The file contents are synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import format_string, lit, nullif

from panelfolio import (
    adopt_panels,
    clean_panels,
    load_panels,
    store_panels,
    store_panels_from_files,
)
from panelfolio.operators.cleaning import deduplicate_feeds
from panelfolio.plans import releases
from panelfolio.sources.tables import create_small_table
from tests.support import assert_same_rows, month, to_sorted_tuples

PRICE_FILE = """\
permno|date|year|month|ret|sic2|ticker
1|30dec2016|2016|12|.05||AAA
1|31jan2017|2017|1|-.02|35|AAA
1|28feb2017|2017|2|1.25|73|AAA
2|30DEC2016|2016|12|.4|28|BBB
2|15dec2016|2016|12|C|28|BBB
2|31jan2017|2017|1|-1|28|BBB
3|1dec2016|2016|12|0.05|NA|CCC
3|31feb2016|2016|2|0.05||CCC
|30dec2016|2016|12|0.05||DDD
"""
RATIO_FILE = """\
permno|adate|qdate|public_date|f_a|f.b|f_sparse
1|x|x|31dec2016|3|4|
1|x|x|31jan2017|1|2|9
2|x|x|31dec2016|5|NaN|NULL
3|x|x|31dec2016|1|1|NA
9|x|x|31dec2016|2|2|7
"""
DECEMBER = date(2016, 12, 31)
TRAINING = date(2017, 1, 1)


@pytest.fixture
def paths(tmp_path) -> list[str]:
    (tmp_path / "prices.tsv").write_text(PRICE_FILE.replace("|", "\t"))
    (tmp_path / "ratios.tsv").write_text(RATIO_FILE.replace("|", "\t"))
    return [
        str(tmp_path / name)
        for name in ("prices.tsv", "ratios.tsv", "prices", "ratios")
    ]


@pytest.fixture
def feeds(spark, paths):
    raw_dfs = map(
        spark.read.options(sep="\t", header=True, inferSchema=True, nullValue="NA").csv,
        paths[:2],
    )
    return [
        df.selectExpr("*", "monotonically_increasing_id() AS record_id")
        for df in raw_dfs
    ]


def test_run_with_training_cutoff_overwrites_full_history(spark, paths):
    full_panels = store_panels_from_files(spark, *paths, max_missing=1)
    assert (date(2017, 2, 28), 1.25) in to_sorted_tuples(
        full_panels.prices, "date", "ret"
    )

    panels = store_panels_from_files(spark, *paths, TRAINING, max_missing=1)
    assert to_sorted_tuples(panels.prices) == [
        (1, DECEMBER, 0.05, "AAA"),
        (2, DECEMBER, None, "BBB"),
        (3, DECEMBER, 0.05, "CCC"),
    ]
    assert panels.ratio_names == ["f_a", "f.b"]
    assert to_sorted_tuples(panels.ratios) == [
        (1, DECEMBER, 3, 4, 35),
        (3, DECEMBER, 1, 1, None),
    ]
    assert panels.calendar.dates == panels.price_dates.dates == (DECEMBER,)
    rejected_df = spark.read.parquet(f"{paths[2]}_rejected")
    assert to_sorted_tuples(rejected_df, "reason", "line_no") == [
        ("bad_date", 9),
        ("bad_permno", 10),
    ]
    assert (
        rejected_df.filter("line_no = 9").first().line_text.split("\t")[1]
        == "31feb2016"
    )


def test_store_panels_writes_clean_and_rejected_rows_in_one_pass(spark, feeds, paths):
    prices, ratios = feeds
    renamed_df = prices.filter("permno = 2").withColumn(
        "ticker", format_string("B%d", "record_id")
    )
    raw_prices = prices.filter("permno IS DISTINCT FROM 2").union(renamed_df)
    raw_ratios = ratios.withColumn("permno", nullif("permno", lit(9)))
    store_panels(
        raw_prices.union(raw_prices), raw_ratios, *paths[2:], TRAINING, max_missing=1
    )
    panels = load_panels(spark, *paths[2:], check_keys=True)
    assert to_sorted_tuples(panels.prices, "ret", "ticker") == [
        (None, "B4"),
        (0.05, "AAA"),
        (0.05, "CCC"),
    ]
    assert to_sorted_tuples(panels.ratios) == [
        (1, DECEMBER, 3, 4, 35),
        (3, DECEMBER, 1, 1, None),
    ]
    rejected_prices, rejected_ratios = (
        spark.read.parquet(f"{path}_rejected") for path in paths[2:]
    )
    expected = [("bad_date", "31feb2016", 2), ("no_permno", "30dec2016", 2)]
    assert to_sorted_tuples(rejected_prices, "reason", "date", "copies") == expected
    assert to_sorted_tuples(rejected_ratios, "reason", "f_a", "copies") == [
        ("no_permno", 2, 1)
    ]


def test_failure_between_writes_keeps_previous_panels_until_rerun(
    spark, paths, monkeypatch
):
    old_panels = store_panels_from_files(spark, *paths, max_missing=1)
    old_rows = (
        to_sorted_tuples(old_panels.prices),
        to_sorted_tuples(old_panels.ratios),
    )
    write_buckets = releases.write_buckets

    def fail_on_ratios_write(panel, path, n_buckets):
        if paths[3] in path:
            raise InterruptedError
        write_buckets(panel, path, n_buckets)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(releases, "write_buckets", fail_on_ratios_write)
        store_panels_from_files(spark, *paths, TRAINING, max_missing=1)
    panels = load_panels(spark, *paths[2:])
    assert (
        to_sorted_tuples(panels.prices),
        to_sorted_tuples(panels.ratios),
    ) == old_rows

    panels = store_panels_from_files(spark, *paths, TRAINING, max_missing=1)
    assert panels.calendar.dates == panels.price_dates.dates == (DECEMBER,)


def test_legacy_decimal_option_enables_legacy_parsing(feeds):
    panels = clean_panels(*feeds, legacy_decimal=True)
    assert (date(2017, 2, 28), 10.25) in to_sorted_tuples(panels.prices, "date", "ret")


def test_applying_cutoff_first_prevents_lookahead(feeds):
    training_ratios = (
        deduplicate_feeds(*feeds)
        .known_by(TRAINING)
        .ratio_panel(TRAINING, max_missing=1)
    )
    assert to_sorted_tuples(training_ratios, "permno", "sic2") == [(1, None), (3, None)]


def test_pruning_ratio_columns_preserves_rows(feeds):
    pruned_df = deduplicate_feeds(*feeds, ratio_values=[]).ratio_panel(max_missing=1)
    assert_same_rows(
        pruned_df,
        deduplicate_feeds(*feeds).ratio_panel(max_missing=1).drop("f_a", "f.b"),
    )


def test_max_missing_keeps_or_drops_any_number_of_ratio_columns(spark, feeds):
    ratio_exprs = [
        f"IF(id = 1 OR id = 2 AND {i} > 62, NULL, 1D) AS r{i}" for i in range(70)
    ]
    key_exprs = ["id AS record_id", "id AS permno", "'1jan2017' AS public_date"]
    raw_ratios = spark.range(1, 4).selectExpr(*key_exprs, *ratio_exprs)
    deduplicated = deduplicate_feeds(feeds[0], raw_ratios)
    for max_missing, n_ratios, expected_permnos in [
        (2, 70, [3]),
        (1, 63, [2, 3]),
        (0, 0, [1, 2, 3]),
    ]:
        panels = deduplicated.panels(max_missing=max_missing)
        assert len(panels.ratio_names) == n_ratios
        assert to_sorted_tuples(panels.ratios, "permno") == [
            (permno,) for permno in expected_permnos
        ]


def test_missing_column_error_includes_column_name(feeds):
    with pytest.raises(ValueError, match="raw prices: ret"):
        clean_panels(feeds[0].drop("ret"), feeds[1])


@pytest.mark.parametrize(
    "key", [(1, month(1)), (None, month(1)), (2, None), (2, date(2020, 1, 15))]
)
def test_adopt_panels_rejects_invalid_keys(spark, key):
    prices = create_small_table(
        spark, [(1, month(1), 0.1), (*key, 0.2)], "permno long, date date, ret double"
    )
    ratios = create_small_table(
        spark, [(1, month(1), 10)], "permno long, date date, sic2 int"
    )
    with pytest.raises(ValueError, match="1 keys of the price panel"):
        adopt_panels(prices, ratios)
