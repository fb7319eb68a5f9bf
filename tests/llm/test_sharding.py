"""Test consistent-hash sharding against a reference that assigns keys sequentially."""

import zlib
from bisect import bisect_left
from collections import Counter

import pytest
from pyspark.sql.functions import xxhash64

from panelfolio.llm import queries
from panelfolio.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import documents, load_sample_rows, with_clashing_columns
from tests.support import get_physical_plan, sample_dir, settings, to_sorted_tuples


def assert_shards_balanced_and_contiguous(
    shard_slots: list[tuple[int, int]], n_shards: int
) -> None:
    assert sorted(shard_slots) == sorted(
        (i % n_shards, i // n_shards) for i in range(len(shard_slots))
    )


def test_sample_documents_are_sharded_evenly_without_python_udfs(spark):
    result_df = queries.document_shards(spark, sample_dir("sf0.01"))
    sizes = [
        (row["doc_id"], len(row["text"].encode()) + 1)
        for row in load_sample_rows("documents")
    ]
    rows = to_sorted_tuples(result_df, "doc_id", "size", "shard", "slot")
    assert [row[:2] for row in rows] == sorted(sizes)
    checksums = [
        (row["doc_id"], zlib.crc32(row["text"].encode()))
        for row in load_sample_rows("documents")
    ]
    assert to_sorted_tuples(result_df, "doc_id", "text_crc32") == sorted(checksums)
    assert_shards_balanced_and_contiguous([row[2:] for row in rows], 16)
    assert not any(
        keyword in get_physical_plan(result_df)
        for keyword in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )


def test_keys_are_assigned_to_next_shard_on_ring_with_capacity(spark):
    keys_df = spark.range(600).toDF("doc_id")
    ring = to_sorted_tuples(
        spark.range(20).selectExpr("xxhash64(id DIV 4, id % 4)", "id DIV 4")
    )
    positions = to_sorted_tuples(keys_df.select(xxhash64("doc_id"), "doc_id"))
    unassigned = sorted(
        (bisect_left(ring, (position,)) % 20, position, key)
        for position, key in positions
    )
    loads, expected = Counter(), {}
    while unassigned:
        available_nodes = [
            node for node, (_, shard) in enumerate(ring) if loads[shard] < 120
        ]
        queue = sorted(
            (min((node - row[0]) % 20 for node in available_nodes), *row)
            for row in unassigned
        )
        for hops, node, _, key in queue:
            shard = ring[(node + hops) % 20][1]
            if loads[shard] < 120:
                expected[key] = key, shard, loads[shard]
                loads[shard] += 1
        unassigned = [row for row in unassigned if row[2] not in expected]
    assert to_sorted_tuples(
        assign_shards(keys_df.repartition(3), 5, virtual_nodes=4)
    ) == sorted(expected.values())


@pytest.mark.parametrize(("slack", "most_moved"), [(0, 0.14), (0.5, 0.08)])
def test_adding_a_shard_reassigns_few_keys(spark, slack, most_moved):
    keys_df = spark.range(20_000).toDF("doc_id")
    before, after = (
        to_sorted_tuples(assign_shards(keys_df, n, slack=slack), "doc_id", "shard")
        for n in (16, 17)
    )
    assert len(set(after) - set(before)) <= most_moved * 20_000
    assert (
        max(Counter(shard for _, shard in after).values())
        <= (1 + slack) * 20_000 / 17 + 1
    )


def test_write_shards_handles_hot_key_nulls_and_conflicting_columns(spark, tmp_path):
    rows = (
        [(7, "same", "a")] * 100
        + [(None, None, None)] * 30
        + [(1, "", "a"), (2, "long " * 200_000, "a")]
    )
    docs_df = with_clashing_columns(documents(spark, rows))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        sharded_df = assign_shards(docs_df, 5)
    assert sharded_df.columns == docs_df.columns
    write_shards(sharded_df, str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_shards_balanced_and_contiguous(
        to_sorted_tuples(stored_df, "shard", "slot"), 5
    )
    assert Counter(to_sorted_tuples(stored_df, "doc_id", "text", "source")) == Counter(
        rows
    )


@pytest.mark.parametrize("n_rows", [0, 3])
def test_fewer_rows_than_shards(spark, n_rows):
    sharded_df = assign_shards(spark.range(n_rows), 16, key="id")
    assert to_sorted_tuples(sharded_df, "shard", "slot") == [
        (shard, 0) for shard in range(n_rows)
    ]
