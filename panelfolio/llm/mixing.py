"""Mix sources to target weights using weighted sampling without replacement.

Each source gets a word budget, which is filled with full epochs first. For the remainder, each document
gets an exponential sampling key divided by its quality weight (Efraimidis and Spirakis, 2006). Documents
are then selected in key order until their cumulative size reaches the remaining budget.

Cumulative sums are computed over balanced ranges of the sorted keys, so no task sorts an entire source.
The result is one key cutoff per source, which can be applied without shuffling any text.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    log,
    nanvl,
    regexp_count,
    struct,
    when,
)

from panelfolio.functions.numeric import uniform_hash_sql
from panelfolio.operators.joins import join_lookup
from panelfolio.operators.ranking import with_preceding_count, number_rows
from panelfolio.sources.scratch import materialize, materialize_with_metrics

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

SourceWeights = Mapping[str | None, float] | Sequence[float]


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace. A null text counts as 0."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("bigint")


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan. ``sources`` holds each source's ``target``, full ``epochs`` and key ``cutoff``."""

    docs: DataFrame
    key: Column
    measured: DataFrame
    sources: DataFrame
    n_sources: int

    def decisions(self) -> DataFrame:
        """Return each row's ``size``, source statistics, number of ``copies`` and words ``taken``."""
        return self._with_copies(self.measured).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "origin.source",
            "copies",
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus, with each row repeated once per sampled copy and all columns preserved."""
        keyed_df = self.docs.select(
            struct("*").alias("row"), _source_join_key(), self.key.alias("key")
        )
        repeats = array_repeat(lit(0), col("copies").cast("int"))
        return (
            self._with_copies(keyed_df).select("row", explode(repeats)).select("row.*")
        )

    def _with_copies(self, keyed_df: DataFrame) -> DataFrame:
        joined_df = join_lookup(
            keyed_df, self.sources, ["origin"], self.n_sources, "key"
        )
        return joined_df.withColumn("copies", expr("epochs + if(key <= cutoff, 1, 0)"))


def plan_mix(
    docs: DataFrame,
    weights: SourceWeights,
    total_epochs: float = 1.0,
    max_epochs: float = 2.0,
    quality: Column | None = None,
    size: Column | None = None,
    seed: int = 0,
) -> MixPlan:
    """Allocate ``total_epochs`` times the corpus size across sources, and sample documents to fill it.

    ``docs`` must have ``doc_id``, ``text`` and ``source``. ``weights`` is either a mapping from source to
    weight (unlisted sources get 0), or a sequence assigned round-robin to the sources in code point order,
    nulls last. Each source's target is capped at ``max_epochs`` times its size, and the excess is
    redistributed to the other sources by weight. The sampled size is within half a document of the target.
    ``size`` defaults to :func:`word_count`. ``quality`` defaults to uniform weights; a classifier score
    works well. Note that it is evaluated again when the mixed documents are produced.

    A null source forms its own group, and a null size counts as 0. A source of size 0 contributes no rows.
    Documents with null, NaN or non-positive quality are sampled last. Sampling keys are derived from the
    id, text and seed, so reruns are deterministic. Duplicate rows all count, and rows with equal keys are
    selected or dropped together. Texts are never truncated, other columns pass through unchanged, and
    empty input yields an empty mix.
    """
    if not (0 <= total_epochs < math.inf and max_epochs > 0):
        raise ValueError(
            "total_epochs must be finite and not negative, and max_epochs positive"
        )
    quality = lit(1.0) if quality is None else quality.cast("double")
    size = word_count("text") if size is None else greatest(size.cast("bigint"), lit(0))
    exp_variate = -log(expr(uniform_hash_sql(int(seed), "doc_id", "text")))
    sampling_key = exp_variate / least(
        greatest(nanvl(quality, lit(0.0)), lit(1e-100)), lit(1e100)
    )

    keyed_df = docs.select(
        "doc_id", _source_join_key(), size.alias("size"), sampling_key.alias("key")
    )
    keyed_df = materialize(keyed_df, "mix-keys")
    source_sizes = keyed_df.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources, (n_sources, corpus_size) = materialize_with_metrics(
        _with_weights(source_sizes, weights),
        "mix-sources",
        count("*"),
        F.sum("source_size"),
    )
    sources = _with_targets(sources, total_epochs * (corpus_size or 0), max_epochs)
    sources = sources.join(
        _compute_cutoffs(keyed_df, sources, n_sources), "origin", "left"
    )
    return MixPlan(
        docs, sampling_key, keyed_df, materialize(sources, "mix-plan"), n_sources
    )


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return struct("source").alias("origin")


def _with_weights(sources: DataFrame, weights: SourceWeights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or not all(0 <= value < math.inf for value in values):
        raise ValueError("There must be weights, all finite and none negative")
    weight_array = array(*(lit(float(value)) for value in values))
    if isinstance(weights, Mapping):
        source_keys = array(
            *(struct(lit(name).cast("string").alias("source")) for name in weights)
        )
        weight_index = array_position(source_keys, col("origin")) - 1
    else:
        sources = number_rows(sources, [], [col("origin.source").asc_nulls_last()])
        weight_index = (col("place") - 1) % len(values)
    weight = coalesce(get(weight_array, weight_index.cast("int")), lit(0.0))
    return sources.select("origin", "source_size", weight.alias("weight"))


def _with_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add targets by water-filling: raise the words per unit weight until uncapped sources absorb the excess."""
    cap = when(
        col("source_size") > 0, col("source_size") * float(max_epochs)
    ).otherwise(0.0)
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = col("weight") * words_per_weight >= cap
        n_capped, capped_size, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            break
        words_per_weight = max(
            words_per_weight, (budget - (capped_size or 0)) / uncapped_weight
        )
        prev_n_capped = n_capped
    return sources.withColumn(
        "target", least(col("weight") * words_per_weight, cap)
    ).withColumn("epochs", expr("coalesce(floor(try_divide(target, source_size)), 0)"))


def _compute_cutoffs(
    keyed_df: DataFrame, sources: DataFrame, n_sources: int
) -> DataFrame:
    """Return the largest sampling key per source that brings its fractional epoch closer to the target."""
    remainders = sources.selectExpr(
        "origin", "target - epochs * source_size AS rest"
    ).filter("rest > 0")
    candidates = join_lookup(keyed_df, remainders, ["origin"], n_sources, "key")
    key_sizes = candidates.groupBy("origin", "rest", "key").agg(
        F.sum("size").alias("size")
    )
    selected = with_preceding_count(key_sizes, ["origin"], ["key"], "size").filter(
        "ahead + size / 2 < rest"
    )
    return selected.groupBy("origin").agg(F.max("key").alias("cutoff"))
