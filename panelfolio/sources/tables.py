"""Input table schemas, and helpers for reading the tables from a Parquet data directory."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelfolio.functions.numeric import quoted

PRICE_FEED_COLUMNS = {
    "record_id": "bigint",
    "permno": "bigint",
    "date": "string",
    "year": "int",
    "month": "int",
    "ret": "string",
    "sic2": "int",
    "comnam": "string",
    "prc": "double",
    "shrout": "bigint",
    "loaded_at": "timestamp_ntz",
}

# Any other column in the ratio feed is a ratio of type double.
RATIO_FEED_COLUMNS = {
    "record_id": "bigint",
    "permno": "bigint",
    "adate": "string",
    "qdate": "string",
    "public_date": "string",
    "loaded_at": "timestamp_ntz",
}

SERIES_FEED_COLUMNS = {"series_id": "bigint", "date": "date", "ret": "double"}


def to_schema_string(columns: Mapping[str, str]) -> str:
    """Format a mapping of column names to types as a DDL schema string."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in columns.items()
    )


def ratio_columns(raw_ratios: DataFrame) -> list[str]:
    """Return the names of the ratio columns in a raw ratio table, in schema order."""
    return [name for name in raw_ratios.columns if name not in RATIO_FEED_COLUMNS]


def require_columns(
    df: DataFrame, required_columns: Iterable[str], description: str
) -> None:
    """Fail fast with a ``ValueError`` if any required column is missing."""
    present = set(df.columns)
    missing = [name for name in required_columns if name not in present]
    if missing:
        raise ValueError(f"Missing from {description}: {', '.join(missing)}")


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single file or a folder of files."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table by name."""
    return spark.read.parquet(table_path(data_dir, name))


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as settings or totals, using Arrow to avoid Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
