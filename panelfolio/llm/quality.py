"""Document quality classifier: a factorisation machine over hashed words, structural features and metadata.

The model is trained on a bounded sample of labelled documents and has a fixed size, under a megabyte by
default. Scoring is a single pass over the full texts and needs no shuffle.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, crc32, lit, size, xxhash64

from panelfolio.kernels.arrays import to_lists
from panelfolio.llm.batching import limit_batch_bytes, text_udf
from panelfolio.llm.kernels.batches import slice_by_size, slice_texts_by_bytes
from panelfolio.llm.kernels.factorisation import Examples, FactorisationMachine
from panelfolio.llm.kernels.text_features import SparseRows, feature_count, featurise
from panelfolio.operators.ranking import top_rows
from panelfolio.sources.scratch import materialize, scratch_scope

FOLDS = 5
KEEP_THRESHOLD = 0.3
EXAMPLE_SCHEMA = "draw bigint, label int, features array<int>, values array<float>"


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% holdout set used to evaluate the classifier."""
    return crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted model and the column expressions for its metadata features."""

    machine: FactorisationMachine
    word_buckets: int
    metadata: Sequence[Column]

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the full text is high quality.

        A null text is scored as an empty string, and null metadata is treated as its own category.
        Identical rows get identical scores.
        """
        model = self.machine
        word_buckets = self.word_buckets

        @text_udf("double")
        def score_batch(texts: pa.Array, tags: pa.Array) -> pa.Array:
            chunks = (
                featurise(texts[span], tags[span], word_buckets)
                for span in slice_texts_by_bytes(texts)
            )
            return pa.array(np.concatenate([[], *map(model.probabilities, chunks)]))

        return score_batch(text, _hash_metadata(self.metadata))

    def keep(self, docs: DataFrame, threshold: float = KEEP_THRESHOLD) -> DataFrame:
        """Filter to rows whose ``text`` scores at least ``threshold``, preserving the schema."""
        return docs.filter(self.score() >= threshold)


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column] = (),
    max_examples: int = 16_384,
    word_buckets: int = 1 << 14,
    rank: int = 8,
    part_features: int = 1 << 23,
) -> QualityClassifier:
    """Train a classifier to predict ``labels.quality`` from ``docs.text``, joined on ``doc_id``.

    Up to ``max_examples`` labelled documents are sampled by a hash of their id. Regardless of text length,
    each example has at most slightly more than ``word_buckets`` features, and training collects about
    ``part_features`` features at a time. ``metadata`` lists expressions over ``docs`` to use as categorical
    features.

    Null ids and labels other than 0 and 1 are ignored. An id with conflicting labels is labelled 0, and
    examples are deduplicated by id. With no examples, every score is 0.5. Other columns are ignored.
    """

    def featurise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[span]
            for batch in batches
            for span in slice_texts_by_bytes(batch["text"])
        ):
            rows = featurise(chunk["text"], chunk["tags"], word_buckets)
            columns = {
                name: to_lists(getattr(rows, name), rows.lengths)
                for name in ("features", "values")
            }
            yield pa.record_batch(
                {"draw": chunk["draw"], "label": chunk["label"], **columns}
            )

    limit_batch_bytes(docs.sparkSession)
    valid_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"))
    )
    sampled = (
        valid_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .select("doc_id", col("label").cast("int"), xxhash64("doc_id").alias("draw"))
        .orderBy("draw", "doc_id")
        .limit(max_examples)
    )
    texts = docs.select("doc_id", "text", _hash_metadata(metadata).alias("tags")).join(
        broadcast(sampled), "doc_id"
    )
    examples = texts.mapInArrow(featurise_partition, EXAMPLE_SCHEMA)
    with scratch_scope(docs.sparkSession):
        examples = top_rows(examples, ["draw"], [xxhash64("features", "values")], 1)
        read_partitions = _make_partition_reader(examples, part_features)
        model = FactorisationMachine.fit_in_parts(
            read_partitions, feature_count(word_buckets), rank
        )
    return QualityClassifier(model, word_buckets, metadata)


def _make_partition_reader(
    examples: DataFrame, part_features: int
) -> Callable[[], Iterator[Examples]]:
    """Materialise the examples and return a reader that yields them by partition, in ``draw`` order.

    The most recently fetched partition is cached.
    """
    materialised = materialize(
        examples.withColumn("size", size("features")), "examples"
    )
    manifest = materialised.select("draw", "size").toArrow().sort_by("draw")
    keys = manifest["draw"].to_pylist()
    spans = list(slice_by_size(manifest["size"].to_numpy(), part_features))

    @lru_cache(maxsize=1)
    def fetch_partition(min_key: int, max_key: int) -> Examples:
        partition = (
            materialised.filter(col("draw").between(min_key, max_key))
            .toArrow()
            .sort_by("draw")
        )
        features, values = (
            pc.list_flatten(partition[name]).to_numpy()
            for name in ("features", "values")
        )
        return (
            SparseRows(features, values, partition["size"].to_numpy()),
            partition["label"].to_numpy(),
        )

    return lambda: (
        fetch_partition(keys[span.start], keys[span.stop - 1]) for span in spans
    )


def _hash_metadata(metadata: Sequence[Column]) -> Column:
    hashes = [F.hash(lit(index), column) for index, column in enumerate(metadata)]
    return array(*hashes).cast("array<int>")
