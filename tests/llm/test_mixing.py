"""Tests for per-source size targets and weighted document sampling."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, when
from xxhash import xxh64_intdigest

from panelfolio.llm import queries
from panelfolio.llm.mixing import plan_mix
from tests.llm.corpus import documents, load_sample_rows, with_clashing_columns
from tests.support import sample_dir, settings, to_sorted_tuples


def reference_targets(sizes: dict[str, int], budget: float) -> dict[str, float]:
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(sizes))}
    capped = {}
    while True:
        unit_share = (budget - sum(capped.values())) / sum(
            weights[source] for source in sizes if source not in capped
        )
        targets = {source: unit_share * weights[source] for source in sizes} | capped
        newly_capped = {
            source: 2 * sizes[source]
            for source in sizes
            if targets[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return targets
        capped |= newly_capped


def test_sample_mix_meets_source_targets(spark):
    sizes = Counter()
    for row in load_sample_rows("documents"):
        sizes[row["source"]] += len(row["text"].encode().split())
    targets = reference_targets(sizes, 1.5 * sizes.total())
    rows_by_source = defaultdict(list)
    for row in queries.source_mix(spark, sample_dir("sf0.01")).collect():
        rows_by_source[row.source].append(row)
    assert sum(map(len, rows_by_source.values())) == len(load_sample_rows("documents"))
    for source, rows in rows_by_source.items():
        assert {row.source_size for row in rows} == {sizes[source]}
        assert rows[0].target == pytest.approx(targets[source])
        assert (
            abs(sum(row.taken for row in rows) - targets[source])
            <= max(row.size for row in rows) / 2
        )
        epochs = rows[0].target // sizes[source]
        assert {row.copies for row in rows} <= {epochs, min(epochs + 1, 2)}


def test_mix_matches_reference_sampler_weighted_by_classifier_scores(spark):
    scores = dict(
        to_sorted_tuples(
            queries.quality_scores(spark, sample_dir("sf0.01")), "doc_id", "score"
        )
    )
    rows_by_source = defaultdict(list)
    expected_copies = {}
    for row in load_sample_rows("documents"):
        hash_value = 42
        for field in (
            bytes(4),
            row["doc_id"].to_bytes(8, "little"),
            row["text"].encode(),
        ):
            hash_value = xxh64_intdigest(field, hash_value)
        sampling_key = (
            -math.log(((hash_value >> 12) + 0.5) / 2**52) / scores[row["doc_id"]]
        )
        rows_by_source[row["source"]].append(
            (sampling_key, row["doc_id"], len(row["text"].encode().split()))
        )
    sizes = {
        source: sum(size for _, _, size in rows)
        for source, rows in rows_by_source.items()
    }
    for source, target in reference_targets(sizes, 1.5 * sum(sizes.values())).items():
        epochs, remainder = divmod(target, sizes[source])
        for _, doc_id, size in sorted(rows_by_source[source]):
            expected_copies[doc_id], remainder = (
                epochs + (size / 2 < remainder),
                remainder - size,
            )
    assert (
        dict(
            to_sorted_tuples(
                queries.source_mix(spark, sample_dir("sf0.01")), "doc_id", "copies"
            )
        )
        == expected_copies
    )


def test_partial_epoch_selects_lowest_sampling_keys_and_favours_quality(spark):
    docs_df = documents(
        spark,
        [
            (doc_id, "one two", "hot" if doc_id % 9 else "cold")
            for doc_id in range(4500)
        ],
    )
    quality = when(col("doc_id") % 2 == 0, 4).otherwise(1)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        mix = plan_mix(
            docs_df, {"hot": 4, "cold": 6}, total_epochs=2 / 9, quality=quality
        )
    copies = dict(to_sorted_tuples(mix.decisions(), "doc_id", "copies"))
    hot_ids = [
        doc_id
        for _, doc_id in to_sorted_tuples(mix.measured, "key", "doc_id")
        if doc_id % 9
    ]
    assert [copies[doc_id] for doc_id in hot_ids] == [1] * 400 + [0] * 3600
    assert Counter(copies[doc_id] for doc_id in range(0, 4500, 9)) == {1: 400, 2: 100}
    assert 0.72 < sum(doc_id % 2 == 0 for doc_id in hot_ids[:400]) / 400 < 0.86

    repartitioned_mix = plan_mix(
        docs_df.repartition(5),
        {"hot": 4, "cold": 6},
        total_epochs=2 / 9,
        quality=quality,
    )
    assert Counter(
        doc_id
        for (doc_id,) in to_sorted_tuples(repartitioned_mix.documents(), "doc_id")
    ) == Counter(copies)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "w " * 200_000, "Z"),
        (2, None, "Z"),
        (3, "", "a"),
        (4, "x y", None),
        (4, "x y", None),
    ]
    rows += [(None, "p q r s", "é")]
    docs_df = with_clashing_columns(documents(spark, rows))
    mix = plan_mix(docs_df, [1, 7, 0, 1], total_epochs=1, quality=lit(float("nan")))
    assert to_sorted_tuples(
        mix.decisions(), "doc_id", "size", "source_size", "target", "taken"
    ) == [
        (None, 4, 4, 0.0, 0),
        (1, 200_000, 200_000, 200_000.0, 200_000),
        (2, 0, 200_000, 200_000.0, 0),
        (3, 0, 0, 0.0, 0),
        *[(4, 2, 4, 8.0, 4)] * 2,
    ]
    assert mix.documents().columns == docs_df.columns
    assert to_sorted_tuples(mix.documents(), "doc_id") == [(1,), (2,), *[(4,)] * 4]


def test_handles_empty_input(spark):
    mix = plan_mix(documents(spark, []), [5, 2, 1])
    assert mix.decisions().count() == mix.documents().count() == 0
