"""Test importance weights and resampling against a reference that builds every n-gram and does a full sort."""

import hashlib
import logging
import math
import random
import re
import string
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from panelfolio.llm import queries
from panelfolio.llm.bracketing import find_bracket, mark_top_k
from panelfolio.llm.kernels.ngram_buckets import NgramHasher
from panelfolio.llm.resampling import fit_importance, resample
from panelfolio.sources.tables import create_small_table
from tests.llm.corpus import documents, prose, load_sample_rows, with_clashing_columns
from tests.support import sample_dir, to_sorted_tuples

BUCKETS = NgramHasher(10_000, 3)
COLUMNS = ["doc_id", "n_features", "weight", "score", "rank"]


def reference_words(text: str | None) -> list[str]:
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def reference_buckets(text: str | None, ngram_sizes=(1, 2, 3)) -> list[int]:
    words = reference_words(text)
    ngrams = (
        " ".join(words[i : i + n])
        for n in ngram_sizes
        for i in range(len(words) - n + 1)
    )
    return [zlib.crc32(ngram.encode()) % 10_000 for ngram in ngrams]


def reference_sample(
    docs: list[tuple], target_texts: list[str], percent: int
) -> Counter:
    features = [reference_buckets(text) for _, text in docs]
    source_counts = Counter(bucket for buckets in features for bucket in buckets)
    target_counts = Counter(
        bucket for text in target_texts for bucket in reference_buckets(text)
    )
    n_source = source_counts.total() + 10_000
    n_target = target_counts.total() + 10_000
    ratios = [
        (target_counts[bucket] + 1)
        * n_source
        / ((source_counts[bucket] + 1) * n_target)
        for bucket in range(10_000)
    ]
    log_ratios = [math.floor(1000 * math.log(ratio)) for ratio in ratios]
    rows = []
    for (doc_id, _), buckets in zip(docs, features, strict=True):
        id_hash = int(
            hashlib.sha256(
                f"42:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        gumbel_noise = math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        weight = sum(log_ratios[bucket] for bucket in buckets)
        rows.append([doc_id, len(buckets), weight, weight + gumbel_noise, None])
    eligible = [
        row
        for row, (_, text) in zip(rows, docs, strict=True)
        if len(reference_words(text)) >= 20
    ]
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0]))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], 1):
        row[4] = rank
    return Counter(map(tuple, rows))


@given(
    st.lists(st.none() | st.text() | st.text("aB é.\n"), min_size=1, max_size=5),
    st.integers(0, 40_000),
)
def test_combined_checksums_match_direct_ngram_checksums(texts, word_length):
    texts = [*texts, f"a {'x' * word_length} b"][:: 1 if word_length % 2 else -1]
    for ngram_size, (buckets, counts) in enumerate(
        BUCKETS(pa.array(["skipped", *texts])[1:]), 1
    ):
        expected = [reference_buckets(text, [ngram_size]) for text in texts]
        assert (buckets.tolist(), counts.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )


def test_sample_documents_match_reference(spark):
    docs = [(row["doc_id"], row["text"]) for row in load_sample_rows("documents")]
    expected = reference_sample(
        docs, [row["text"] for row in load_sample_rows("benchmark")], 5
    )
    result_df = queries.resampled_documents(spark, sample_dir("sf0.01"))
    assert result_df.dtypes == [(name, "bigint") for name in COLUMNS]
    assert Counter(to_sorted_tuples(result_df)) == expected


def test_resampling_favours_documents_similar_to_target(spark):
    def make_text(seed: int, vocabulary: str) -> str:
        return " ".join(random.Random(seed).choices(vocabulary.split(), k=30))

    rows = [
        (
            doc_id,
            make_text(doc_id, "oak elm ash" if doc_id % 10 else "sun moon star"),
            "a",
        )
        for doc_id in range(200)
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    model = fit_importance(
        docs_df, documents(spark, [(0, make_text(0, "sun moon star"), None)])
    )
    sampled_df = resample(docs_df, model, 0.1).documents()
    assert sampled_df.dtypes == docs_df.dtypes
    assert to_sorted_tuples(sampled_df, "doc_id", "text", "source") == rows[::10]


@pytest.mark.parametrize("target", [[], [None, "", prose(1, 50)]])
def test_edge_case_rows_match_reference(spark, target):
    rows = [
        (None, prose(0, 30)),
        (1, None),
        (2, ""),
        (3, "?! \0"),
        (4, "Éé AB"),
        (5, prose(5, 200_000)),
    ]
    rows += [
        (-6, prose(6, 20)),
        (-6, prose(6, 20)),
        (7, prose(7, 19)),
        (8, prose(6, 20)),
    ]
    docs_df = with_clashing_columns(documents(spark, [(*row, None) for row in rows]))
    model = fit_importance(
        docs_df, documents(spark, [(None, text, None) for text in target])
    )
    assert Counter(
        to_sorted_tuples(resample(docs_df, model, 0.8).ranked(), *COLUMNS)
    ) == reference_sample(rows, target, 80)


def test_empty_input(spark):
    docs_df = documents(spark, [])
    result = resample(docs_df, fit_importance(docs_df, docs_df), 0.5)
    assert result.ranked().count() == result.documents().count() == 0


def test_bracket_is_narrow_for_accurate_sketch_and_widened_for_coarse_sketch(
    spark, caplog
):
    scores_df = spark.range(100_000).selectExpr(
        "id AS doc_id", "id * 7919 % 100000 AS score"
    )
    with caplog.at_level(logging.INFO, "panelfolio"):
        narrow = find_bracket(scores_df, 5000, 100_000, accuracy=10_000, margin=2e-4)
        assert narrow.n_inside < 70 and "widening" not in caplog.text
        widened = find_bracket(scores_df, 5000, 100_000, accuracy=10, margin=1e-5)
        assert "widening" in caplog.text
    for bracket in (narrow, widened):
        assert (
            bracket.low <= 95_000 <= bracket.high
            and bracket.n_above == 99_999 - bracket.high
        )


@pytest.mark.parametrize("k", [1, 1000, 2999])
def test_top_k_breaks_ties_by_ascending_id(spark, k):
    rows = [(doc_id, 5 if doc_id % 3 else doc_id % 11) for doc_id in range(3000)]
    marked_df = mark_top_k(
        create_small_table(spark, rows, "doc_id bigint, score bigint"),
        k,
        3000,
        accuracy=5,
    )
    expected_ids = {
        doc_id for doc_id, _ in sorted(rows, key=lambda row: (-row[1], row[0]))[:k]
    }
    assert to_sorted_tuples(marked_df, "doc_id", "drawn") == [
        (doc_id, doc_id in expected_ids) for doc_id in range(3000)
    ]
