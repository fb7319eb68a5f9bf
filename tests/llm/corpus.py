"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from panelfolio.sources.tables import create_small_table
from tests.support import sample_dir

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row key size score count origin shard slot place part digest payload id vector _salt a.b".split()


def prose(seed: int, n_words: int) -> str:
    """Generate deterministic sentences of random synthetic words."""
    rng = random.Random(seed)
    syllables = ["an", "er", "th", "in", "on", "re", "ed", "st", "ly", "ou"]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return " ".join(word + "." * (index % 9 == 8) for index, word in enumerate(words))


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame with the ``documents`` schema from ``(doc_id, text, source)`` rows."""
    records = [
        (doc_id, text, "en", source, text and len(text) or None)
        for doc_id, text, source in rows
    ]
    return create_small_table(spark, records, DOCUMENT_SCHEMA)


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return rows.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def load_sample_rows(table: str, scale: str = "sf0.01") -> list[dict]:
    """Load a sample table as a list of dicts."""
    return pq.read_table(f"{sample_dir(scale)}/{table}.parquet").to_pylist()
