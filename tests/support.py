"""Helpers for building test data and comparing results."""

import calendar
import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

TABLES = [
    "raw_prices",
    "raw_ratios",
    "price_lines",
    "ratio_lines",
    "allocations",
    "return_series",
    "trials",
    "snapshot_requests",
]


def sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor, such as ``sf0.01``."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def month(number: int, first_year: int = 2020) -> date:
    """Return the month-end date of month ``number``, where 1 is January of ``first_year``."""
    year = first_year + (number - 1) // 12
    month_of_year = (number - 1) % 12 + 1
    return date(year, month_of_year, calendar.monthrange(year, month_of_year)[1])


def write_vendor_files(output_dir: Path, **files: list[str]) -> str:
    """Write each list of lines as a vendor TSV file, replacing ``|`` with tabs."""
    output_dir.mkdir(exist_ok=True)
    for name, lines in files.items():
        (output_dir / f"{name}.tsv").write_bytes(
            "\n".join(lines).replace("|", "\t").encode()
        )
    return str(output_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                file_pattern = f"{path}/*.parquet" if path.is_dir() else path
                connection.sql(f"CREATE VIEW {name} AS FROM '{file_pattern}'")
        return connection.sql(sql).to_arrow_table()


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    selected_df = df.select(*columns) if columns else df
    rows = [tuple(row) for row in selected_df.collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def records(df: DataFrame, key_column: str) -> Mapping:
    """Collect the rows into a dict keyed by ``key_column``."""
    return {row[key_column]: row for row in df.collect()}


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats within a tolerance."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not pa.types.is_floating(field.type) and not pa.types.is_nested(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_values(
            actual[name].combine_chunks(), expected[name].combine_chunks(), name
        )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _assert_same_values(actual: pa.Array, expected: pa.Array, name: str) -> None:
    np.testing.assert_array_equal(
        actual.is_null(), expected.is_null(), f"nulls of {name}"
    )
    if pa.types.is_list(actual.type):
        _assert_same_values(
            actual.value_lengths(), expected.value_lengths(), f"lengths of {name}"
        )
        _assert_same_values(actual.flatten(), expected.flatten(), name)
        return
    actual_values, expected_values = (
        values.drop_null().to_numpy(zero_copy_only=False)
        for values in (actual, expected)
    )
    if pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual_values, expected_values, rtol=1e-8, atol=1e-10, err_msg=name
        )
    else:
        np.testing.assert_array_equal(actual_values, expected_values, name)
