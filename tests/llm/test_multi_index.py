"""Tests for the inverted multi-index against a brute-force reference."""

import math
from itertools import islice

import numpy as np
import pyarrow as pa
import pytest

from panelfolio.llm import queries
from panelfolio.llm.kernels.cells import (
    ShardLayout,
    Quantiser,
    pairs_by_sum,
    rerank,
    summed_distances,
)
from panelfolio.llm.multi_index import build_multi_index
from panelfolio.sources.tables import create_small_table
from tests.llm.corpus import load_sample_rows, with_clashing_columns
from tests.support import sample_dir, to_sorted_tuples

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>"


def compute_recall(results: list[tuple], vectors: np.ndarray, k: int) -> float:
    """Return recall@k, asserting that each query has k ranked results with exact cosine similarities."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = []
    for query_id in {row[0] for row in results}:
        neighbours = [row for row in results if row[0] == query_id]
        cosines = unit_vectors @ unit_vectors[query_id]
        cosines[query_id] = -2
        assert [row[1] for row in neighbours] == list(range(1, k + 1))
        assert neighbours == sorted(neighbours, key=lambda row: (-row[3], row[2]))
        assert [row[3] for row in neighbours] == pytest.approx(
            cosines[[row[2] for row in neighbours]], abs=1e-14
        )
        hits += [row[3] >= np.sort(cosines)[-k] - 1e-12 for row in neighbours]
    return np.mean(hits)


def test_pairs_by_sum_yields_all_pairs_in_ascending_order():
    first_distances, second_distances = np.split(
        np.random.default_rng(1).integers(0, 9, 16).astype(float), [7]
    )
    pair_indices = list(pairs_by_sum(first_distances, second_distances))
    assert sorted(pair_indices) == list(range(63))
    assert (
        np.diff(np.add.outer(first_distances, second_distances).ravel()[pair_indices])
        >= 0
    ).all()


def test_skewed_cell_is_split_across_shards_and_queries_probe_all_of_them():
    layout = ShardLayout(np.array([10, 1000, 0, 10]), shard_rows=100)
    shards = layout.shards(np.ones(1000, int), np.arange(-500, 500))
    ((probed_shards, last_cell),) = layout.visits([iter([2, 1, 0, 3])], budget=5)
    assert np.bincount(shards).max() == 100
    assert probed_shards.tolist() == sorted(set(shards)) and last_cell == 1


def test_rerank_covers_exactly_the_probed_cells():
    vectors = pa.array(np.random.default_rng(3).normal(size=(500, 8)).tolist())
    quantiser = Quantiser.fit(vectors, 8, 6)
    cells = quantiser.cells(vectors)
    probed_cells = list(islice(next(quantiser.walks(vectors)), 9))
    max_distance = summed_distances(
        *next(quantiser.distances(vectors)), probed_cells[-1]
    )
    entries = pa.table({"id": range(500), "vector": vectors, "cell": cells})
    results = rerank(
        entries,
        pa.table({"id": [-1], "vector": vectors[:1], "reach": [max_distance]}),
        500,
        quantiser,
    )
    assert (
        sorted(results["vec_id"].to_pylist())
        == np.flatnonzero(np.isin(cells, probed_cells)).tolist()
    )


def test_does_not_pad_vectors_to_longest_dimension(spark):
    embeddings = [
        (0, [3.0] + [0.0] * 199_998 + [4.0]),
        *((vec_id, [1.0, vec_id - 1.0]) for vec_id in range(1, 20_000)),
    ]
    embeddings = create_small_table(spark, embeddings, EMBEDDING_SCHEMA)
    results = to_sorted_tuples(
        build_multi_index(embeddings).search(embeddings.filter("vec_id < 2"), k=2)
    )
    assert [(row[0], row[2]) for row in results] == [(0, 1), (0, 2), (1, 2), (1, 0)]
    assert results[0][3] == results[3][3] == 0.6


def test_recall_on_sample_embeddings(spark):
    vectors = np.array(
        [row["embedding"] for row in load_sample_rows("embeddings", "sf0.1")]
    )
    results = to_sorted_tuples(queries.nearest_neighbours(spark, sample_dir("sf0.1")))
    assert {row[0] for row in results} == set(range(0, len(vectors), 50))
    assert compute_recall(results, vectors, 5) >= 0.9


def test_clustered_vectors_need_few_candidates_across_shards_and_query_blocks(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(40, 15))[rng.integers(0, 40, 3000)] + rng.normal(
        0, 0.2, (3000, 15)
    )
    vectors[::3] = vectors[0]
    embeddings_df = create_small_table(
        spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA
    )
    index = build_multi_index(embeddings_df, sample_rows=1500, shard_rows=200)
    results = to_sorted_tuples(
        index.search(embeddings_df.filter("vec_id % 20 = 0"), block_queries=40)
    )
    assert index.budget_for(0.98) < len(vectors) / 8
    assert compute_recall(results, vectors, 5) >= 0.9
    assert [row[2] for row in results if row[0] == 60] == [0, 3, 6, 9, 12]


def test_handles_edge_case_vectors_ties_and_duplicate_rows(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (7, [1e200, 0.0]),
        (3, [2.0]),
        (3, [2.0]),
        (5, [0.0, 1e-200]),
    ]
    invalid_rows = [
        (None, [1.0, 0.0]),
        (8, None),
        (9, []),
        (10, [0.0, 0.0]),
        (11, [1.0, None]),
    ]
    invalid_rows += [(12, [math.nan, 1.0]), (13, [-math.inf, 1.0])]
    embeddings_df = with_clashing_columns(
        create_small_table(spark, valid_rows + invalid_rows, EMBEDDING_SCHEMA)
    )
    results_df = build_multi_index(embeddings_df).search(
        embeddings_df.filter("vec_id = 0 OR vec_id > 7")
    )
    assert to_sorted_tuples(results_df) == [
        (0, 1, 3, 1.0),
        (0, 2, 7, 1.0),
        (0, 3, 5, 0.0),
    ]


def test_deduplicates_skewed_id_keeping_minimum_valid_vector(spark):
    duplicate_rows = [(1, [float(3 + i % 7), 4.0]) for i in range(3000)]
    embeddings_df = create_small_table(
        spark,
        [(0, [1.0, 0.0]), *duplicate_rows, (1, [0.0, 0.0]), (2, [0.0, 1.0])],
        EMBEDDING_SCHEMA,
    )
    index = build_multi_index(embeddings_df)
    assert index.layout.sizes.sum() == 3
    results = to_sorted_tuples(index.search(embeddings_df.filter("vec_id < 2")))
    assert results == [(0, 1, 1, 0.6), (0, 2, 2, 0.0), (1, 1, 2, 0.8), (1, 2, 0, 0.6)]


def test_empty_index_returns_no_results(spark):
    embeddings_df = create_small_table(spark, [(1, [1.0, 2.0])], EMBEDDING_SCHEMA)
    assert (
        to_sorted_tuples(
            build_multi_index(embeddings_df.limit(0)).search(embeddings_df)
        )
        == []
    )
