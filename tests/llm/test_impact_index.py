"""Tests for score-at-a-time search against a brute-force reference."""

import math

import duckdb
import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from panelfolio.llm import queries, queries_sql
from panelfolio.llm.impact_index import build_impact_index
from panelfolio.llm.kernels.postings import Shard
from panelfolio.sources.tables import create_small_table
from tests.llm.corpus import with_clashing_columns
from tests.support import assert_same_rows, sample_dir, to_sorted_tuples

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force_top_k(
    vectors: list[list[int]], query_id: int, k: int
) -> list[tuple[int, int]]:
    inner_products = (
        sum(a * b for a, b in zip(vector, vectors[query_id], strict=False))
        for vector in vectors
    )
    scores = [
        (vec_id, max(-(2**63), min(score, 2**63 - 1)))
        for vec_id, score in enumerate(inner_products)
    ]
    return sorted(
        (pair for pair in scores if pair[0] != query_id), key=lambda pair: -pair[1]
    )[:k]


def to_arrow_table(vectors: list[list[int]]) -> pa.Table:
    return pa.table(
        {"id": range(len(vectors)), "vector": pa.array(vectors, pa.list_(pa.int64()))}
    )


VECTOR_COMPONENTS = (
    st.integers(-3, 3) | st.integers(-2000, 2000) | st.integers(-(2**63), 2**63 - 1)
)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(VECTOR_COMPONENTS, max_size=5), min_size=1, max_size=40),
    st.integers(1, 4),
)
def test_shard_search_matches_brute_force(vectors, k):
    results = Shard.from_row(Shard.build(to_arrow_table(vectors)).to_row()).search(
        to_arrow_table(vectors[:1]), k
    )
    assert [
        (row["vec_id"], row["score"]) for row in results.to_pylist()
    ] == brute_force_top_k(vectors, 0, k)


def test_pruning_retains_top_k_and_leaves_few_candidates_to_rescore():
    vectors = np.random.default_rng(0).normal(0, 128, (4000, 32)).astype(np.int64)
    candidates = Shard.build(to_arrow_table(vectors.tolist())).possible_members(
        vectors[0], np.arange(1, 4000), 10
    )
    assert {vec_id for vec_id, _ in brute_force_top_k(vectors.tolist(), 0, 10)} <= set(
        candidates
    )
    assert len(candidates) <= 250


def test_sample_search_matches_reference_sql(spark):
    with duckdb.connect() as connection:
        connection.read_parquet(
            f"{sample_dir('sf0.1')}/embeddings.parquet"
        ).create_view("embeddings")
        expected = connection.sql(queries_sql.TOP_INNER_PRODUCTS_SQL).to_arrow_table()
    assert_same_rows(queries.top_inner_products(spark, sample_dir("sf0.1")), expected)


def test_searches_across_shards_and_query_blocks_with_duplicate_vectors(spark):
    vectors = np.random.default_rng(1).integers(-4, 5, (600, 6))
    vectors[::3] = 4
    vectors = vectors.tolist()
    embeddings_df = create_small_table(spark, enumerate(vectors), EMBEDDING_SCHEMA)
    index = build_impact_index(embeddings_df, scale=1, shard_components=400)
    results = to_sorted_tuples(
        index.search(embeddings_df.filter("vec_id % 25 = 0"), k=4, block_queries=7)
    )
    expected = [
        (query_id, rank, *match)
        for query_id in range(0, 600, 25)
        for rank, match in enumerate(brute_force_top_k(vectors, query_id, 4), 1)
    ]
    assert index.n_shards == 9 and results == expected


def test_handles_edge_case_vectors_ties_and_duplicate_rows(spark):
    valid_rows = [(0, [1, -0.0001]), (3, [0, 1])] * 2 + [
        (4, [0, 0]),
        (2, []),
        (5, [3e38]),
    ]
    invalid_rows = [
        (None, [1, 1]),
        (8, None),
        (11, [1, None]),
        (12, [math.nan, 1]),
        (13, [math.inf, 1]),
    ]
    embeddings_df = with_clashing_columns(
        create_small_table(spark, valid_rows + invalid_rows, EMBEDDING_SCHEMA)
    )
    results_df = build_impact_index(embeddings_df).search(
        embeddings_df.filter("vec_id = 0 OR vec_id > 7")
    )
    assert to_sorted_tuples(results_df) == [
        (0, 1, 5, 2**63 - 1),
        (0, 2, 2, 0),
        (0, 3, 4, 0),
        (0, 4, 3, -1024),
    ]


def test_deduplicates_skewed_id_keeping_minimum_vector(spark):
    duplicate_rows = [(1, [9 - i % 7, 4]) for i in range(3000)]
    embeddings_df = create_small_table(
        spark, [(0, [1, 0]), *duplicate_rows, (2, [0, 1])], EMBEDDING_SCHEMA
    )
    index = build_impact_index(embeddings_df, scale=1, shard_components=100)
    assert index.n_shards == 1
    results = to_sorted_tuples(index.search(embeddings_df.filter("vec_id < 2")))
    assert results == [(0, 1, 1, 3), (0, 2, 2, 0), (1, 1, 2, 4), (1, 2, 0, 3)]


def test_does_not_pad_vectors_to_longest_dimension(spark):
    rng = np.random.default_rng(2)
    vectors = [
        rng.integers(-9, 10, 100_000).tolist(),
        *rng.integers(-9, 10, (500, 6)).tolist(),
    ]
    embeddings_df = create_small_table(spark, enumerate(vectors), EMBEDDING_SCHEMA)
    index = build_impact_index(embeddings_df, scale=1)
    assert to_sorted_tuples(index.shards.selectExpr("size(components)")) == [
        (3000,),
        (100_000,),
    ]
    results = to_sorted_tuples(
        index.search(embeddings_df.filter("vec_id % 100 = 0"), k=3)
    )
    expected = (
        (query_id, brute_force_top_k(vectors, query_id, 3))
        for query_id in range(0, 501, 100)
    )
    assert results == [
        (query_id, rank, *match)
        for query_id, top_k in expected
        for rank, match in enumerate(top_k, 1)
    ]


def test_empty_index_returns_no_results(spark):
    embeddings_df = create_small_table(spark, [(1, [1.0, 2.0])], EMBEDDING_SCHEMA)
    assert (
        to_sorted_tuples(
            build_impact_index(embeddings_df.limit(0)).search(embeddings_df)
        )
        == []
    )
