"""Audit overlap between document filters: removals under every filter order, and each filter's Shapley value.

Filtering is modelled as a cooperative game in which a coalition's value is the number of documents that fail
at least one of its filters. Each step of an order is the difference between two coalition values. Shapley
values are differences of potentials (Hart and Mas-Colell, 1989), computed from the smallest coalition up.

Only the set of filters that a document fails matters, so the corpus is aggregated once into counts per group
and failure bitmask. The remaining computation runs on a single row per group, regardless of group size.
"""

import json
import math
from collections.abc import Mapping
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    count_if,
    expr,
    from_json,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from panelfolio.sources.scratch import materialize

# The number of orders grows factorially: seven filters already give 5,040.
MAX_FILTERS = 7


def audit_filters(
    docs: DataFrame,
    filters: Mapping[str, Column],
    group_key: Column,
    losses: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return document counts per ``part`` (the group key), ``filter_order`` and ``step``, including zeros.

    ``filters`` maps a one-character name to a predicate that is true for failing rows. The counts are
    ``kept`` (remaining after the step), ``removed`` (dropped by the step), ``redundant`` (fail its filter but
    were dropped earlier), ``unique_fails`` (fail only its filter) and ``shapley`` (dropped by its filter,
    summed over all orders). Each entry in ``losses`` adds a count of the removed rows matching its predicate.

    Null predicates are treated as false, and a null group key forms its own group. Duplicate rows are each
    counted, other columns are ignored, and empty input produces empty output.
    """
    losses, letters = losses or {}, "".join(filters)
    if not 1 <= len(filters) <= MAX_FILTERS or any(
        len(letter) != 1 for letter in filters
    ):
        raise ValueError(
            f"There must be 1 to {MAX_FILTERS} filters, each named by one character"
        )
    failure_mask = sum(
        when(fails, 1 << bit).otherwise(0) for bit, fails in enumerate(filters.values())
    )
    metrics = {"worth": lit(True)} | {
        f"loss_{i}": predicate for i, predicate in enumerate(losses.values())
    }
    flags_df = docs.select(group_key, failure_mask, *metrics.values()).toDF(
        "part", "failed", *metrics
    )

    full_mask = (1 << len(letters)) - 1
    marginal_sql = "{0}[before | own] - {0}[before]".format
    return (
        _coalition_values(flags_df, len(letters))
        .withColumn("potential", _potentials(len(letters)))
        .select("*", inline(_permutation_steps(letters)))
        .select(
            "part",
            "filter_order",
            "step",
            expr("n_docs - worth[before | own] AS kept"),
            expr(f"{marginal_sql('worth')} AS removed"),
            expr(f"worth[own] - ({marginal_sql('worth')}) AS redundant"),
            expr(f"worth[{full_mask}] - worth[{full_mask} ^ own] AS unique_fails"),
            *(
                expr(marginal_sql(f"loss_{i}")).alias(name)
                for i, name in enumerate(losses)
            ),
            expr(f"potential[{full_mask}] - potential[{full_mask} ^ own] AS shapley"),
        )
    )


def flag_duplicates(df: DataFrame) -> DataFrame:
    """Add ``is_copy``, true if a row with a smaller ``doc_id`` has the same ``digest`` (must be non-null).

    Rows with a null id are never flagged and never cause others to be. Identical rows get the same flag.
    The minimum id per digest is found by partial aggregation and joined back on both columns to avoid skew.
    """
    df = materialize(df, "digests")
    originals = df.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), lit(False).alias("is_copy")
    )
    joined = df.drop("is_copy").join(
        originals.hint("merge"), ["digest", "doc_id"], "left"
    )
    return joined.withColumn("is_copy", coalesce("is_copy", isnotnull("doc_id")))


def _coalition_values(flags_df: DataFrame, n_filters: int) -> DataFrame:
    """Return, per group, ``n_docs`` and an array of coalition values for each metric, indexed by bitmask."""
    metrics = flags_df.columns[2:]
    counts = flags_df.groupBy("part", "failed").agg(
        *(count_if(metric).alias(metric) for metric in metrics)
    )
    value_exprs = (f"""transform(sequence(0, {(1 << n_filters) - 1}), coalition ->
                aggregate(tallies, 0L, (total, one) -> total + IF(one.failed & coalition = 0, 0, one.{metric}))
            ) AS {metric}""" for metric in metrics)
    return (
        counts.groupBy("part")
        .agg(
            F.sum("worth").alias("n_docs"),
            collect_list(struct("failed", *metrics)).alias("tallies"),
        )
        .selectExpr("part", "n_docs", *value_exprs)
    )


def _potentials(n_filters: int) -> Column:
    """Compute each coalition's potential: its value plus its leave-one-out potentials, divided by its size.

    Potentials are scaled by the number of orders, which makes them all integers.
    """
    bits = [1 << bit for bit in range(n_filters)]
    subset_sum = " + ".join(
        f"IF(coalition & {bit} = 0, 0, known[coalition ^ {bit}])" for bit in bits
    )
    potential = f"({math.factorial(n_filters)} * worth[coalition] + {subset_sum}) DIV bit_count(coalition)"
    merge_sql = f"(known, coalition) -> array_append(known, {potential})"
    return expr(f"aggregate(sequence(1, {sum(bits)}), array(0L), {merge_sql})")


def _permutation_steps(letters: str) -> Column:
    """Build a literal array of all steps of all orders, with masks of prior (``before``) and ``own`` filters."""
    bits = {letter: 1 << bit for bit, letter in enumerate(letters)}
    steps = [
        {
            "filter_order": order,
            "step": i + 1,
            "before": sum(map(bits.get, order[:i])),
            "own": bits[letter],
        }
        for order in map("".join, permutations(letters))
        for i, letter in enumerate(order)
    ]
    schema = "array<struct<filter_order string, step int, before int, own int>>"
    return from_json(lit(json.dumps(steps)), schema)
