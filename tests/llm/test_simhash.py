"""Test SimHash fingerprints, candidate tile pairs and near-duplicate groups against brute-force references."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from panelfolio.llm import queries
from panelfolio.llm.components import connected_components
from panelfolio.llm.kernels.fingerprints import fingerprint
from panelfolio.llm.kernels.forests import LINK_SCHEMA, contract_links
from panelfolio.llm.simhash import (
    drop_near_duplicates,
    band_masks,
    cluster_fingerprints,
    find_near_duplicate_groups,
    candidate_tile_pairs,
)
from panelfolio.sources.tables import create_small_table
from tests import support
from tests.llm.corpus import documents, prose, load_sample_rows, with_clashing_columns
from tests.support import sample_dir, to_sorted_tuples


def reference_fingerprint(text: str) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def least_reachable(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components |= dict.fromkeys(components[right], components[left])
    return {node: min(component) for node, component in components.items()}


def reference_groups(fingerprints: dict[int, int], radius: int) -> dict[int, int]:
    edges = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    )
    return least_reachable(fingerprints, edges)


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


@settings(deadline=None)
@given(st.text("aAÉé \t\n\x0b\x1c\x85\xa0😀", max_size=30))
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert fingerprint(text.encode(), 3) == signed(reference_fingerprint(text))


def test_fingerprint_does_not_truncate_long_text():
    assert fingerprint(b"a " * 70_000 + b"b " * 70_010, 3) == fingerprint(b"b b b", 3)


def test_sample_documents_match_reference(spark):
    fingerprints = {
        row["doc_id"]: reference_fingerprint(row["text"])
        for row in load_sample_rows("documents", "sf0.001")
    }
    groups = reference_groups(fingerprints, 3)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert len(set(groups.values())) < len(groups)
    assert (
        to_sorted_tuples(queries.near_duplicates(spark, sample_dir("sf0.001")))
        == expected
    )


@pytest.mark.parametrize("radius", [0, 3, 6])
def test_small_tiles_match_reference_on_chains_and_dense_clusters(spark, radius):
    rng = random.Random(radius)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(60))]
    for i in range(700):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(0, radius + 1))
        )
        fingerprints.append(
            (rng.choice(fingerprints) if i % 3 else fingerprints[2]) ^ flip_mask
        )
    fingerprints = dict(
        zip(
            rng.sample(range(-1000, 1000), len(fingerprints)), fingerprints, strict=True
        )
    )
    rows = [(doc_id, signed(bits)) for doc_id, bits in fingerprints.items()]
    result_df = cluster_fingerprints(
        create_small_table(spark, rows, "doc_id bigint, fingerprint bigint"), radius, 8
    )
    assert dict(
        to_sorted_tuples(result_df, "doc_id", "component_id")
    ) == reference_groups(fingerprints, radius)


@pytest.mark.parametrize(
    ("count", "n_masks"), [(0, 4), (10**8, 4), (10**11, 10), (10**13, 20)]
)
def test_band_masks_bound_bucket_size_and_tolerate_three_bit_flips(count, n_masks):
    masks = band_masks(count, 3, 8192)
    assert len(masks) == n_masks
    assert count >> min(mask.bit_count() for mask in masks) <= 8192
    for flip_mask in map(sum, combinations([1 << bit for bit in range(64)], 3)):
        assert any(not mask & flip_mask for mask in masks)


def test_candidates_include_all_near_duplicate_pairs_at_large_corpus_size(spark):
    rng = random.Random(5)
    fingerprints = [rng.getrandbits(64) for _ in range(100)]
    fingerprints += [
        bits ^ sum(1 << bit for bit in rng.sample(range(64), 3))
        for bits in fingerprints
    ]
    fingerprints_df = create_small_table(
        spark, enumerate(map(signed, fingerprints)), "node bigint, fingerprint bigint"
    )
    pairs = candidate_tile_pairs(fingerprints_df, 10**11, 3, 512).collect()
    candidates = {
        frozenset((a.node, b.node))
        for pair in pairs
        for a in pair.left
        for b in pair.right
        if a != b
    }
    assert candidates >= {frozenset((node, node + 100)) for node in range(100)}
    assert len(candidates) < 110


def test_tiles_with_distant_popcounts_are_not_paired(spark):
    rows = [(bit, 1 << bit) for bit in range(8)] + [
        (8 + bit, ~(1 << bit)) for bit in range(8)
    ]
    pairs = candidate_tile_pairs(
        create_small_table(spark, rows, "node bigint, fingerprint bigint"), 16, 3, 8
    ).collect()
    assert len(pairs) == 8
    assert all(
        len({member.node // 8 for member in pair.left + pair.right}) == 1
        for pair in pairs
    )


def test_connected_components_handles_long_chain_and_hub_across_partitions(spark):
    path = random.Random(3).sample(range(150), 150)
    edges = [
        *zip(path, path[1:], strict=False),
        *((999, leaf) for leaf in range(200, 400)),
    ]
    edges_df = create_small_table(
        spark, [sorted(edge, reverse=True) for edge in edges], LINK_SCHEMA
    )
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = to_sorted_tuples(connected_components(edges_df))
    assert actual == [(node, 0) for node in range(1, 150)] + [
        (node, 200) for node in [*range(201, 400), 999]
    ]


def test_contract_links_preserves_connectivity_when_flushing_early():
    edges = np.random.default_rng(4).integers(0, 500, (2, 400))
    batches = list(contract_links(np.split(edges, 40, axis=1), limit=30))
    star_edges = [tuple(row.values()) for batch in batches for row in batch.to_pylist()]
    assert len(batches) > 5
    assert least_reachable(range(500), star_edges) == least_reachable(
        range(500), edges.T.tolist()
    )


def test_edge_case_rows_are_grouped_and_deduplicated(spark):
    long_text = prose(1, 150_000)
    short_text = prose(2, 80)
    rows = [
        (5, None),
        (3, ""),
        (9, " \n"),
        (7, long_text.upper()),
        (8, long_text + " end"),
        (None, "no id"),
    ]
    rows += [
        (20, short_text),
        (20, short_text),
        (21, short_text),
        (21, short_text),
        (30, "one"),
    ]
    docs_df = with_clashing_columns(documents(spark, [(*row, None) for row in rows]))
    groups = to_sorted_tuples(
        find_near_duplicate_groups(docs_df), "doc_id", "component_id"
    )
    assert groups == [
        (3, 3),
        (5, 3),
        (7, 7),
        (8, 7),
        (9, 3),
        *[(20, 20)] * 2,
        *[(21, 20)] * 2,
        (30, 30),
    ]
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert to_sorted_tuples(deduped_df, "doc_id", "text") == [
        (3, ""),
        (7, long_text.upper()),
        (20, short_text),
        (30, "one"),
    ]


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
