"""Tests for the intermediate tables that monthly clustering jobs write to disk."""

from panelfolio.queries import fundamentals
from panelfolio.sources import scratch
from panelfolio.sources.storage import write_table
from tests.support import to_sorted_tuples


def test_cluster_count_curve_does_not_materialize_feature_vectors_or_returns(
    spark, tmp_path, monkeypatch
):
    base_df = spark.range(120, numPartitions=2).selectExpr(
        "id AS record_id",
        "id % 60 AS permno",
        "IF(id < 60, '30jan2015', '27feb2015') AS date",
    )
    prices = base_df.selectExpr("*", "'.05' AS ret", "IF(permno > 0, 10, NULL) AS sic2")
    ratios = base_df.selectExpr(
        "record_id", "permno", "date AS public_date", "permno % 3 * 5D AS bm"
    )
    write_table(prices, f"{tmp_path}/raw_prices.parquet")
    write_table(ratios, f"{tmp_path}/raw_ratios.parquet")
    written_dfs = []

    def spy_write_table(table, path):
        written_dfs.append(write_table(table, path))
        return written_dfs[-1]

    monkeypatch.setattr(scratch, "write_table", spy_write_table)
    curve = fundamentals.cluster_count_curve(spark, str(tmp_path))
    actual = to_sorted_tuples(
        curve.selectExpr("k", "n_securities", "n_clusters", "within_ss > 0")
    )
    assert actual == sorted(
        [(k, 59, min(k, 3), k < 3) for k in (1, 2, 5, 10, 15, 25, 50)] * 2
    )
    assert written_dfs and not any("features" in df.columns for df in written_dfs)
    assert all(
        df.filter("ret IS NOT NULL").isEmpty()
        for df in written_dfs
        if "ret" in df.columns
    )
