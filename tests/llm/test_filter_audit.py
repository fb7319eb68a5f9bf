"""Tests for the filter audit against a reference that applies the filters sequentially in every order."""

import re
from collections import Counter
from itertools import permutations

import duckdb
import pytest
from pyspark.sql.functions import lit

from panelfolio.llm import queries, queries_sql
from panelfolio.llm.filter_audit import audit_filters
from panelfolio.llm.recipe import audit_standard_filters
from panelfolio.sources.tables import create_small_table
from tests.llm.corpus import documents, with_clashing_columns
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    sample_dir,
    to_sorted_tuples,
)

LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"


def reference_audit(
    rows: list[tuple], good_ids: set[int], toxic_ids: set[int]
) -> list[tuple]:
    def get_failed_filters(doc_id: int | None, text: str) -> set[str]:
        words = text.encode().split()
        failure_flags = [
            len(words) < 200,
            100 * len(set(words)) < 50 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            set(text) & set("#$%&*|"),
            any(
                None not in (doc_id, other_id)
                and other_id < doc_id
                and (other_text or "") == text
                for other_id, other_text, _ in rows
            ),
        ]
        return {
            filter_id
            for filter_id, failed in zip("ABCDE", failure_flags, strict=True)
            if failed
        }

    steps, shapley = [], Counter()
    for group in {source or "" for _, _, source in rows}:
        docs = [
            (doc_id, get_failed_filters(doc_id, text or ""))
            for doc_id, text, source in rows
            if (source or "") == group
        ]
        for order in map("".join, permutations("ABCDE")):
            remaining = docs
            for step, filter_id in enumerate(order, 1):
                removed_ids = [
                    doc_id for doc_id, failures in remaining if filter_id in failures
                ]
                remaining = [
                    (doc_id, failures)
                    for doc_id, failures in remaining
                    if filter_id not in failures
                ]
                n_redundant = sum(filter_id in failures for _, failures in docs) - len(
                    removed_ids
                )
                n_unique = sum(failures == {filter_id} for _, failures in docs)
                removed_by_label = (
                    sum(doc_id in labelled_ids for doc_id in removed_ids)
                    for labelled_ids in (good_ids, toxic_ids)
                )
                steps.append(
                    (
                        group,
                        order,
                        step,
                        len(remaining),
                        len(removed_ids),
                        n_redundant,
                        n_unique,
                        *removed_by_label,
                    )
                )
                shapley[group, filter_id] += len(removed_ids)
    return sorted((*row, shapley[row[0], row[1][row[2] - 1]]) for row in steps)


def test_two_filter_audit_matches_hand_computed_result(spark):
    rows = [(True, False)] * 3 + [(True, True)] * 2 + [(None, True), (False, None)]
    docs_df = create_small_table(spark, rows, "short boolean, failed boolean")
    filters = {"S": docs_df.short, "F": docs_df.failed}
    audit_df = audit_filters(
        docs_df, filters, lit(None).cast("string"), {"short_lost": docs_df.short}
    )
    assert audit_df.columns[3:] == [
        "kept",
        "removed",
        "redundant",
        "unique_fails",
        "short_lost",
        "shapley",
    ]
    assert to_sorted_tuples(audit_df) == [
        (None, "FS", 1, 4, 3, 0, 1, 2, 4),
        (None, "FS", 2, 1, 3, 2, 3, 3, 8),
        (None, "SF", 1, 2, 5, 0, 3, 5, 8),
        (None, "SF", 2, 1, 1, 2, 1, 0, 4),
    ]
    with pytest.raises(ValueError, match="one character"):
        audit_filters(docs_df, {"short": docs_df.short}, lit(""))


def test_sample_audit_matches_reference_sql(spark):
    with duckdb.connect() as connection:
        for name in ("documents", "labels"):
            connection.read_parquet(
                f"{sample_dir('sf0.01')}/{name}.parquet"
            ).create_view(name)
        expected = connection.sql(queries_sql.FILTER_INTERACTIONS_SQL).to_arrow_table()
    audit_df = queries.filter_interactions(spark, sample_dir("sf0.01"))
    assert_same_rows(audit_df, expected)
    assert not re.search(
        "Cartesian|NestedLoop|Window|Python", get_physical_plan(audit_df)
    )


def test_handles_edge_case_rows_and_threshold_boundaries(spark):
    def make_text(n_distinct: int, n_words: int = 200) -> str:
        return " ".join(f"w{i % n_distinct:03d}" for i in range(n_words)) + "\v"

    texts = [
        None,
        "",
        " ",
        make_text(200),
        make_text(199, 199),
        make_text(100),
        make_text(99),
        make_text(999, 300_000),
    ]
    texts += [
        make_text(200).replace("w", "W", n).replace("w", "😀", 9) for n in (20, 21)
    ]
    texts += [make_text(200) + symbol for symbol in "#$%&*|^"] + [
        make_text(200).replace(" ", "\xa0", 1),
        "AB # a a a a",
    ]
    sources = [None, "", "a", "é"]
    rows = [
        (doc_id, text, sources[doc_id % 4])
        for doc_id, text in enumerate(texts * 2 + [make_text(200)] * 20)
    ]
    rows += [
        (None, make_text(200), "a"),
        (None, make_text(150), "a"),
        (99, make_text(150), "a"),
        (99, make_text(150), "a"),
    ]
    labels = [(doc_id, doc_id % 2, doc_id % 3) for doc_id in range(40)] + [
        (1, 0, None),
        (2, None, 1),
        (None, 1, 1),
    ]
    tables = documents(spark, rows), create_small_table(spark, labels, LABEL_SCHEMA)
    audit_df = audit_standard_filters(*map(with_clashing_columns, tables))
    assert to_sorted_tuples(audit_df) == reference_audit(
        rows, set(range(1, 40, 2)), {2, *range(1, 40, 3)}
    )


def test_handles_empty_input(spark):
    assert (
        audit_standard_filters(
            documents(spark, []), create_small_table(spark, [], LABEL_SCHEMA)
        ).count()
        == 0
    )
