"""Select documents that resemble a target corpus using importance resampling (Xie et al., 2023).

Both corpora are reduced to hashed word n-gram counts, which give a log probability ratio per bucket. A
document's log weight is the sum of these ratios over its n-grams. Adding Gumbel noise and taking the top k
scores samples without replacement, in proportion to the weights. Log weights and scores are fixed-point
integers (thousandths of a nat), so sums are independent of evaluation order.

Texts are scanned twice and never shuffled, and only the per-bucket counts are collected to the driver.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, expr, lit, struct

from panelfolio.llm.batching import limit_batch_bytes
from panelfolio.llm.bracketing import score_desc_order, mark_top_k
from panelfolio.llm.joins import join_with_broadcast_if_small
from panelfolio.llm.kernels.batches import slice_texts_by_bytes
from panelfolio.llm.kernels.ngram_buckets import NgramHasher
from panelfolio.operators.ranking import number_rows
from panelfolio.session import run_concurrently
from panelfolio.sources.scratch import materialize_with_metrics

FIXED_POINT_SCALE = 1000
# Small enough that a slice's working arrays fit in the CPU cache.
SLICE_BYTES = 256 << 10


@dataclass(frozen=True)
class ImportanceModel:
    """Log ratios (``gains``) per hash bucket, for n-grams of up to ``max_words`` words."""

    gains: np.ndarray
    max_words: int

    def weigh(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` with ``n_words``, ``n_features`` and ``weight`` of its full ``text``.

        All three are 0 for a text that is null or has no words.
        """
        log_ratios, max_words = self.gains, self.max_words

        def compute_weights(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            hasher = NgramHasher(len(log_ratios), max_words)
            for batch in batches:
                counts = np.zeros((max_words, len(batch)), np.int64)
                weights = np.zeros(len(batch), np.int64)
                for row_slice in slice_texts_by_bytes(batch["text"], SLICE_BYTES):
                    for order_idx, (buckets, n_ngrams) in enumerate(
                        hasher(batch["text"][row_slice])
                    ):
                        prefix_sums = np.cumulative_sum(
                            log_ratios.take(buckets), include_initial=True
                        )
                        weights[row_slice] += np.diff(
                            prefix_sums[np.cumsum(n_ngrams)], prepend=0
                        )
                        counts[order_idx, row_slice] = n_ngrams
                metrics = {
                    "n_words": counts[0],
                    "n_features": counts.sum(axis=0),
                    "weight": weights,
                }
                yield pa.record_batch({"doc_id": batch["doc_id"], **metrics})

        limit_batch_bytes(docs.sparkSession)
        schema = "doc_id bigint, n_words bigint, n_features bigint, weight bigint"
        return docs.selectExpr("bigint(doc_id) AS doc_id", "text").mapInArrow(
            compute_weights, schema
        )


@dataclass(frozen=True)
class ResampleResult:
    """A sample of ``n_drawn`` rows. ``decisions`` holds each row's metrics, ``score`` and ``drawn`` flag."""

    docs: DataFrame
    decisions: DataFrame
    n_drawn: int

    def documents(self) -> DataFrame:
        """Return the rows whose id was sampled, with all columns. Rows with a null id can't be joined back."""
        sampled_ids = self.decisions.filter("drawn").select("doc_id")
        rows = self.docs.select("doc_id", struct("*").alias("row"))
        return join_with_broadcast_if_small(
            rows, sampled_ids, ["doc_id"], self.n_drawn, "left_semi"
        ).select("row.*")

    def ranked(self) -> DataFrame:
        """Return the decisions with a 1-based ``rank`` for sampled rows and null for the rest."""
        sampled = number_rows(self.decisions.filter("drawn"), [], score_desc_order())
        sampled = sampled.drop("group_size").withColumnRenamed("place", "rank")
        return self.decisions.filter("NOT drawn").unionByName(
            sampled, allowMissingColumns=True
        )


def fit_importance(
    docs: DataFrame, target: DataFrame, n_buckets: int = 10_000, max_words: int = 3
) -> ImportanceModel:
    """Fit per-bucket log ratios of ``target`` to ``docs`` from their ``text``, with add-one smoothing.

    Words are sequences of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Texts are
    never truncated, duplicates count once per occurrence, and nulls are skipped. Either table may be
    empty, which gives it a uniform distribution over the buckets. Other columns are ignored.
    """
    if min(n_buckets, max_words) < 1:
        raise ValueError("n_buckets and max_words must be positive")
    raw_counts, target_counts = run_concurrently(
        docs.sparkSession,
        lambda: _bucket_counts(docs, n_buckets, max_words),
        lambda: _bucket_counts(target, n_buckets, max_words),
    )
    ratios = (
        (target_counts + 1.0)
        * (raw_counts.sum() + n_buckets)
        / ((raw_counts + 1.0) * (target_counts.sum() + n_buckets))
    )
    return ImportanceModel(
        np.array([math.floor(FIXED_POINT_SCALE * math.log(ratio)) for ratio in ratios]),
        max_words,
    )


def resample(
    docs: DataFrame,
    model: ImportanceModel,
    fraction: float,
    min_words: int = 20,
    seed: int = 42,
) -> ResampleResult:
    """Sample a ``fraction``, rounded down, of the rows with at least ``min_words`` words.

    The noise depends only on ``seed`` and ``doc_id``, so the sample is deterministic. A null id is hashed as
    an empty string. Ties go to the smaller id, with nulls last. Duplicate rows are each eligible, and empty
    input gives an empty sample. Columns other than ``doc_id`` and ``text`` pass through unchanged.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"The share must lie between 0 and 1: {fraction}")
    is_eligible = col("n_words") >= min_words
    scored = model.weigh(docs).withColumn("score", col("weight") + _gumbel_noise(seed))
    scored, (n_eligible,) = materialize_with_metrics(
        scored, "importance", count_if(is_eligible)
    )
    sample_size = math.floor(Fraction(str(fraction)) * n_eligible)
    flagged = mark_top_k(scored.filter(is_eligible), sample_size, n_eligible)
    too_short = scored.filter(~is_eligible).withColumn("drawn", lit(False))
    return ResampleResult(docs, flagged.union(too_short), sample_size)


def _bucket_counts(df: DataFrame, n_buckets: int, max_words: int) -> np.ndarray:
    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = NgramHasher(n_buckets, max_words)
        counts = np.zeros(n_buckets, np.int64)
        for texts in (
            batch["text"][row_slice]
            for batch in batches
            for row_slice in slice_texts_by_bytes(batch["text"], SLICE_BYTES)
        ):
            for buckets, _ in hasher(texts):
                counts += np.bincount(buckets, minlength=n_buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    limit_batch_bytes(df.sparkSession)
    partial_counts = df.select("text").mapInArrow(
        count_ngrams, "bucket bigint, n bigint"
    )
    totals = partial_counts.groupBy("bucket").sum("n").toArrow()
    dense_counts = np.zeros(n_buckets, np.int64)
    dense_counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return dense_counts


def _gumbel_noise(seed: int) -> Column:
    digest = f"sha2(concat('{int(seed)}:', coalesce(string(doc_id), '')), 256)"
    uniform = f"(bigint(conv(left({digest}, 8), 16, 10)) + 0.5D) / {1 << 32}"
    return expr(f"floor(-{FIXED_POINT_SCALE} * ln(-ln({uniform})))")
