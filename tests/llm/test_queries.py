"""Run every built-in corpus job on stored tables that are empty or hold a single row of nulls."""

import hashlib
from concurrent.futures import ThreadPoolExecutor
from unittest.mock import ANY

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from panelfolio.llm import queries
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES
from tests.support import sample_dir, to_sorted_tuples

EMPTY_SHA1 = "da39a3ee5e6b4b0d3255bfef95601890afd80709"
EMPTY_SHA256 = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"

# Expected output of each job for a single row with id 0 and nulls in all other columns.
EXPECTED_FOR_NULL_INPUT = {
    queries.nearest_neighbours: [],
    queries.top_inner_products: [],
    queries.near_duplicates: [(0, "0" * 16, 0)],
    queries.source_mix: [(0, 0, 0, 0.0, 0, None, 0)],
    queries.archived_pages: [(0, 0, EMPTY_SHA1, "response", None)],
    queries.document_shards: [(0, 1, 0, "rows", 0, 0, None)],
    queries.quality_scores: [(0, False, 0.5, 1)],
    queries.formatted_chats: [
        (0, 1, hashlib.sha256(b"\n\n").hexdigest(), 0, EMPTY_SHA256, ANY)
    ],
    queries.token_round_trip: [(0, 0, EMPTY_SHA256, EMPTY_SHA256)],
    queries.personal_data_spans: [(0, 0, 0, 0, 0, EMPTY_SHA256, "", 0)],
    corpus_pipeline.run: [],
}


@pytest.mark.parametrize("n_rows", [0, 1])
def test_jobs_handle_empty_tables_and_null_rows(spark, tmp_path, n_rows):
    for name in ("documents", "embeddings", "labels", "pages", "conversations"):
        fields = [*pq.read_schema(f"{sample_dir('sf0.001')}/{name}.parquet")]
        schema = pa.schema(
            fields
            + [pa.field(column, pa.string()) for column in CONFLICTING_COLUMN_NAMES]
        )
        table = pa.Table.from_pylist([{fields[0].name: 0}] * n_rows, schema)
        pq.write_table(table, tmp_path / f"{name}.parquet")
    with ThreadPoolExecutor(5) as pool:
        actual = list(
            pool.map(
                lambda job: to_sorted_tuples(job(spark, str(tmp_path))),
                EXPECTED_FOR_NULL_INPUT,
            )
        )
    assert actual == [rows[:n_rows] for rows in EXPECTED_FOR_NULL_INPUT.values()]
