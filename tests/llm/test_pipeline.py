"""End-to-end tests for the corpus pipeline stages. All PII is synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from panelfolio.sources.storage import write_table
from tests.llm.corpus import documents, prose, load_sample_rows, with_clashing_columns
from tests.support import sample_dir, to_sorted_tuples


def test_stage_output_propagates_downstream(spark, tmp_path):
    texts = {row["doc_id"]: row["text"] for row in load_sample_rows("documents")}
    labels = load_sample_rows("labels")
    good_texts, bad_texts = (
        [texts[row["doc_id"]] for row in labels if row["quality"] == label]
        for label in (1, 0)
    )
    good_texts = sorted(
        set(good_texts), key=lambda text: (abs(len(text.split()) - 400), text)
    )
    rows = [
        (1, good_texts[0], "a"),
        (2, good_texts[0].replace("\n", " \n"), "a"),
        (3, bad_texts[0], "a"),
    ]
    rows += [(4, good_texts[1] + " Mail jo [at] example.com", "b")]
    docs_df = documents(spark, rows)
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = stage_outputs[name] = write_table(
            stage(spark, docs_df, sample_dir("sf0.01")), str(tmp_path / name)
        )
    assert to_sorted_tuples(stage_outputs["quality"], "doc_id") == [(1,), (2,), (4,)]
    assert to_sorted_tuples(stage_outputs["near_dedup"], "doc_id") == [(1,), (4,)]
    redacted_row = stage_outputs["pii"].filter("doc_id = 4").first()
    assert redacted_row.text.endswith(" Mail <EMAIL>") and redacted_row.n_chars == len(
        redacted_row.text
    )
    assert to_sorted_tuples(stage_outputs["mix"], "doc_id") == [(1,), (1,), (4,)]
    assert to_sorted_tuples(stage_outputs["bpe"], "doc_id", "round_trips") == [
        (1, True),
        (1, True),
        (4, True),
    ]


def test_redacts_credentials_but_not_prose_mentioning_them(spark):
    # These are dummy credentials and grant no access.
    fake_key = "0123456789abcdef" * 2
    format_pem_marker = "-----{} RSA PRIVATE KEY-----".format
    expected_by_input = {
        f'a TOKEN = "{fake_key}"### b': 'a TOKEN = "<SECRET>"### b',
        f"api_key: {fake_key}. Bearer {fake_key}.{fake_key}": "api_key: <SECRET>. Bearer <SECRET>",
        f"AKIA{'X' * 16}, ghp_{fake_key}abcd": "<SECRET>, <SECRET>",
        f"{format_pem_marker('BEGIN')}\n{fake_key}\n{format_pem_marker('END')}": "<SECRET>",
        "The secret: a token of thanks.": "The secret: a token of thanks.",
        None: None,
    }
    docs_df = documents(
        spark, [(doc_id, text, None) for doc_id, text in enumerate(expected_by_input)]
    )
    redacted_df = corpus_pipeline.redact_personal_data(
        spark, docs_df, sample_dir("sf0.001")
    )
    assert to_sorted_tuples(redacted_df, "doc_id", "text") == list(
        enumerate(expected_by_input.values())
    )


def test_interrupted_run_resumes_from_last_checkpoint(spark, tmp_path, monkeypatch):
    input_counts = []

    def keep_first_half(spark, docs, sf_dir):
        input_counts.append(docs.count())
        if len(input_counts) == 2:
            raise InterruptedError
        return docs.filter(f"doc_id < {input_counts[-1] // 2}")

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", keep_first_half), ("second", keep_first_half)],
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, sample_dir("sf0.001"), str(tmp_path))
    assert (
        corpus_pipeline.run(spark, sample_dir("sf0.001"), str(tmp_path)).count() == 50
    )
    assert input_counts == [200, 100, 100]


def test_runs_end_to_end_on_sample_documents(spark):
    rows = corpus_pipeline.run(spark, sample_dir("sf0.001")).collect()
    copies = Counter(row.doc_id for row in rows)
    texts = {
        row["doc_id"]: row["text"] for row in load_sample_rows("documents", "sf0.001")
    }
    assert set(copies.values()) == {1, 2}
    assert len({texts[doc_id] for doc_id in copies}) == len(copies) > len(texts) / 2
    assert all(row.round_trips and row.n_tokens == len(row.token_ids) for row in rows)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, name, stage):
    good_text = load_sample_rows("documents", "sf0.001")[1]["text"]
    rows = [
        (None, None, None),
        (1, "", "a"),
        (2, good_text, None),
        (2, good_text, None),
        (3, prose(3, 100_000), "b"),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    result_df = stage(spark, docs_df, sample_dir("sf0.001"))
    assert name == "bpe" or result_df.dtypes == docs_df.dtypes
    assert [row.doc_id for row in result_df.collect()].count(2) == {
        "near_dedup": 1,
        "mix": 4,
    }.get(name, 2)
    assert stage(spark, docs_df.limit(0), sample_dir("sf0.001")).collect() == []
