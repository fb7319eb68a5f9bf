"""Tests for the factorisation machine's scores, gradients and accuracy on held-out labels."""

import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from panelfolio.llm import queries, recipe
from panelfolio.llm.kernels.factorisation import FactorisationMachine
from panelfolio.llm.kernels.text_features import SparseRows, feature_count, featurise
from panelfolio.llm.quality import fit_quality_classifier, is_held_out
from panelfolio.sources.tables import read_table, create_small_table
from tests.llm.corpus import documents, prose, load_sample_rows, with_clashing_columns
from tests.support import records, sample_dir, to_sorted_tuples

LABEL_SCHEMA = "doc_id bigint, quality int"


@pytest.fixture(scope="module")
def sample_scores(spark):
    return records(queries.quality_scores(spark, sample_dir("sf0.01")), "doc_id")


def test_linear_time_score_and_gradient_match_pairwise_reference():
    rng = np.random.default_rng(0)
    model = FactorisationMachine(0.2, rng.normal(0, 0.3, 9), rng.normal(0, 0.3, (9, 3)))
    rows = SparseRows(np.array([0, 2, 3, 7]), rng.random(4), np.array([4]))
    entries = list(zip(rows.features, rows.values, strict=True))
    logit = 0.2 + sum(model.weights[i] * x for i, x in entries)
    for (i, x), (j, y) in combinations(entries, 2):
        logit += model.factors[i] @ model.factors[j] * x * y
    (score,) = model.probabilities(rows)
    assert score == pytest.approx(1 / (1 + np.exp(-logit)))

    _, gradient = model.gradient(rows, np.array([1]))
    model.factors[2, 1] += 1e-6
    assert gradient[1, 2] == pytest.approx(
        np.log(score / model.probabilities(rows)[0]) / 1e-6, rel=1e-4
    )


def test_feature_interactions_learn_xor():
    bits = np.random.default_rng(1).integers(0, 2, (6000, 2))
    rows = SparseRows(
        (bits + [0, 2]).ravel(), np.ones(bits.size), np.full(len(bits), 2)
    )
    model = FactorisationMachine.fit(
        rows, bits[:, 0] ^ bits[:, 1], n_features=4, rank=8
    )
    assert ((model.probabilities(rows) > 0.5) == bits[:, 0] ^ bits[:, 1]).all()


def test_held_out_accuracy(sample_scores):
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in sample_scores.items()
    )
    held_out = [
        row
        for row in load_sample_rows("labels")
        if sample_scores[row["doc_id"]].held_out
    ]
    for label in (0, 1):
        predictions = [
            sample_scores[row["doc_id"]].predicted
            for row in held_out
            if row["quality"] == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_spark_scores_match_pairwise_reference(spark, sample_scores):
    classifier = recipe.fit_standard_classifier(spark, sample_dir("sf0.01"))
    model = classifier.machine
    n_buckets = classifier.word_buckets
    word_offset = feature_count(0)
    docs_df = read_table(spark, sample_dir("sf0.01"), "documents")
    for doc_id, text, tag in docs_df.selectExpr(
        "doc_id", "text", "hash(0, floor(log2(n_chars)))"
    ).collect():
        row = featurise(pa.array([text], pa.string()), pa.array([[tag]]), n_buckets)
        entries = {
            i: x
            for i, x in zip(row.features, row.values.tolist(), strict=True)
            if i < word_offset
        }
        bucket_counts = Counter(
            zlib.crc32(word) % n_buckets
            for word in (text or "").encode().lower().split()
        )
        entries |= {
            word_offset + bucket: (count / bucket_counts.total()) ** 0.5
            for bucket, count in bucket_counts.items()
        }
        factors = model.factors[list(entries)].astype(float)
        values = np.array(list(entries.values()))
        interactions = np.triu(factors @ factors.T * np.outer(values, values), 1)
        logit = model.bias + model.weights[list(entries)] @ values + interactions.sum()
        assert sample_scores[doc_id].score == pytest.approx(
            1 / (1 + np.exp(-logit)), abs=1e-6
        )
        assert sample_scores[doc_id].predicted == (sample_scores[doc_id].score >= 0.3)


def test_chunked_training_uses_all_examples_and_preserves_accuracy(spark, monkeypatch):
    original_fit = FactorisationMachine.fit_in_parts
    part_sizes = []

    def spy_fit(read_parts, *shape):
        parts = list(read_parts())
        part_sizes.extend(
            (len(labels), len(rows.features) - rows.lengths[-1])
            for rows, labels in parts
        )
        return original_fit(lambda: parts, *shape)

    monkeypatch.setattr(FactorisationMachine, "fit_in_parts", spy_fit)
    docs_df, labels_df = (
        read_table(spark, sample_dir("sf0.01"), name)
        for name in ("documents", "labels")
    )
    held_out = is_held_out(col("doc_id"))
    classifier = fit_quality_classifier(
        docs_df, labels_df.filter(~held_out), part_features=20_000
    )
    assert len(part_sizes) > 2 and all(
        features_before_last_row < 20_000 for _, features_before_last_row in part_sizes
    )
    assert (
        sum(n_rows for n_rows, _ in part_sizes) == labels_df.filter(~held_out).count()
    )
    is_correct = (classifier.score() >= 0.3) == (col("quality") == 1)
    assert (
        np.mean(
            to_sorted_tuples(
                docs_df.join(labels_df.filter(held_out), "doc_id").select(is_correct)
            )
        )
        >= 0.9
    )


def test_scores_are_independent_of_held_out_labels_language_source_and_row_order(
    spark, tmp_path, sample_scores
):
    docs_df, labels_df = (
        read_table(spark, sample_dir("sf0.01"), name)
        for name in ("documents", "labels")
    )
    flipped_quality = when(is_held_out(col("doc_id")), 1 - col("quality")).otherwise(
        col("quality")
    )
    labels_df.withColumn("quality", flipped_quality).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs_df = docs_df.withColumns(
        {"lang": lit("xx"), "source": lit("other")}
    ).repartition(3)
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert (
        records(queries.quality_scores(spark, str(tmp_path)), "doc_id") == sample_scores
    )


def test_scores_edge_case_rows_and_detects_spam_late_in_long_text(spark):
    def make_spam(seed: int, n_words: int) -> str:
        """Generate synthetic spam text."""
        return prose(seed, n_words).replace(" ", "$$$ ")

    rows = [
        (doc_id, (make_spam, prose)[doc_id % 2](doc_id, 40 + doc_id), "a")
        for doc_id in range(120)
    ]
    rows += [rows[1], (None, prose(7, 90), None), (200, None, None), (201, "", None)]
    rows += [(202, prose(1, 3000) + make_spam(2, 100_000), None)]
    labels = [(doc_id, doc_id % 2) for doc_id in range(120)] + [
        (None, 1),
        (200, None),
        (201, 7),
        (0, 1),
        (999, 0),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    labels = with_clashing_columns(create_small_table(spark, labels, LABEL_SCHEMA))
    classifier = fit_quality_classifier(
        docs_df, labels, [col("source")], max_examples=80
    )
    scores = dict(to_sorted_tuples(docs_df.select("doc_id", classifier.score())))
    assert 0 <= scores[200] == scores[201] <= 1
    filtered_df = classifier.keep(docs_df.filter("length(text) > 0"))
    assert filtered_df.columns == docs_df.columns
    assert [doc_id for (doc_id,) in to_sorted_tuples(filtered_df, "doc_id")] == [
        None,
        1,
        *range(1, 120, 2),
    ]


def test_empty_training_set_retains_all_documents(spark):
    classifier = fit_quality_classifier(
        documents(spark, []), create_small_table(spark, [], LABEL_SCHEMA)
    )
    assert to_sorted_tuples(
        documents(spark, [(1, "some text", "a")]).select(classifier.score())
    ) == [(0.5,)]
    assert classifier.keep(documents(spark, [])).count() == 0
