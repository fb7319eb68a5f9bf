"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import re
import time

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelfolio.llm import queries
from panelfolio.llm.kernels.identifiers import (
    PII_KINDS,
    find_spans,
    may_contain_pii,
    redact,
)
from panelfolio.llm.pii import detect_pii, redact_pii
from tests.llm.corpus import documents, prose, load_sample_rows, with_clashing_columns
from tests.support import sample_dir, to_sorted_tuples

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    "a",
    "@",
    ".",
    "-",
    "_",
    " ",
    "+",
    "(",
    "1",
    "00",
    "255",
    "256",
    "1.2",
    "b.c",
    "é",
    "😀",
    "\u200b",
]
TEXT_FRAGMENTS += [
    "4111",
    "4111 1111 1111 1111",
    "+1 555",
    " dot ",
    " at ",
    "[at]",
    "com",
    "one",
    "５",
    "о",
]
TEXT_FRAGMENTS += ["&#64;", "%40", "_at_", " . ", " oh", "double ", "O", "l"]
OBFUSCATED_EMAIL_FRAGMENTS = (
    "a|é| at | AT |_at_|-at-|&commat;| DOT |-dot-| . |(at)|{.}|.|com|One|＠".split("|")
)


def is_valid(kind: str, candidate: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", candidate)]
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(reversed(digits))
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in candidate.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def reference_spans(text: str) -> list[tuple]:
    matches = [
        (kind, match)
        for kind in PII_KINDS
        for match in re.finditer(PATTERNS[kind], text)
    ]
    spans = [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_unobfuscated_spans_match_reference_and_are_redacted(text):
    assert [span[:3] for span in find_spans(text) if not span[3]] == reference_spans(
        text
    )
    assert all(0 <= start < end <= len(text) for _, start, end, _ in find_spans(text))
    assert reference_spans(redact(text)) == []


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(OBFUSCATED_EMAIL_FRAGMENTS)).map("".join))
def test_prefilter_has_no_false_negatives(text):
    assert may_contain_pii(pa.array([text]))[0].as_py() or not find_spans(text)


@pytest.mark.parametrize(
    ("kind", "disguised"),
    [
        ("email", "jo.doe [at] example [dot] com"),
        ("email", "jo dot doe at mail dot example dot org"),
        ("email", "jo(AT)example.com"),
        ("email", "jо＠ехample。cоm"),
        ("email", "j\u200bo@exa\u00admple.com"),
        ("email", "jo at mail.example dot com"),
        ("email", "jo [at] mail.example [dot] com"),
        ("email", "jo AT example.com"),
        ("email", "jo_at_example_dot_com"),
        ("email", "jo-at-my-example-dot-org"),
        ("email", "jo @ mail . example . com"),
        ("email", "&#106;o&#x40;example&period;com"),
        ("email", "jo%40example.com"),
        ("card", "4lll 1111 1I11 1111"),
        ("phone", "plus one triple five, double five five oh one oh oh"),
        ("phone", "+1 555 555 O1OO"),
        ("ip", "192[.]0[.]2[.]44"),
        ("ip", "one nine two dot zero dot two dot four four"),
        ("ip", "１９２.٠.２.４"),
        ("card", "four one one one 1111 1111 one-one-one-one"),
        ("card", "𝟒111‑1111‑1111‑111①"),
        ("phone", "plus one 555 fіve five five 0100"),
    ],
)
def test_obfuscated_pii_maps_to_original_offsets(kind, disguised):
    prefix = "😀 Seven\u200b, eight [dot] then: "
    text = f"{prefix}{disguised}\u200b; nine"
    assert may_contain_pii(pa.array([disguised]))[0].as_py()
    obfuscated_spans = [span[:3] for span in find_spans(text) if span[3]]
    assert obfuscated_spans == [(kind, len(prefix), len(prefix + disguised))]
    assert redact(text) == f"{prefix}<{kind.upper()}>\u200b; nine"


@pytest.mark.parametrize(
    "text",
    [
        "We met at noon. Then look at example.com, or stare at the dot on the wall.",
        "Someone phoned at one, two or three; the score was 4 plus 5.",
        "Version 1.2.3.400 of 4111 1111 1111 1112, see +1 555.",
        "LOOK AT EXAMPLE.COM, or at stay-at-home.org . Oh, a double six, and 1l of oil &#38; salt.",
        "Это просто русский текст, και ελληνικά.",
    ],
)
def test_clean_text_has_no_false_positives(text):
    assert find_spans(text) == []


def test_redacts_obfuscated_card_followed_by_spelled_out_digit():
    assert (
        redact("Use ４111 1111 1111 1111 one last time") == "Use <CARD> one last time"
    )


def test_redacts_identifier_exposed_by_earlier_redaction():
    assert redact("192.0.2.1 4111111111111111") == "<IP> <CARD>"


@pytest.mark.parametrize(
    "unit", ["a", "1", "a@", "1.", " ", "+1", " at a dot", "one ", "-at", "a . ", "l"]
)
def test_scans_repetitive_input_in_linear_time(unit):
    start_time = time.process_time()
    find_spans(unit * 100_000)
    assert time.process_time() - start_time < 10


def test_sample_document_spans_match_reference(spark):
    expected = []
    for row in load_sample_rows("documents"):
        spans = reference_spans(row["text"])
        serialised_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind in PII_KINDS]
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(serialised_spans.encode()).hexdigest(),
                serialised_spans,
                0,
            )
        )
    assert to_sorted_tuples(
        queries.personal_data_spans(spark, sample_dir("sf0.01"))
    ) == sorted(expected)


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = prose(0, 200_000) + " "
    texts = [None, "", "a@b.c", "a@b.c", long_text + "a [at] b.c"]
    docs_df = with_clashing_columns(
        documents(spark, [(None, text, None) for text in texts])
    )
    result_df = docs_df.select(detect_pii("text"), redact_pii("text"))
    assert [tuple(row) for row in result_df.collect()] == [
        ([], None),
        ([], ""),
        *[([("email", 0, 5, False)], "<EMAIL>")] * 2,
        ([("email", len(long_text), len(long_text) + 10, True)], long_text + "<EMAIL>"),
    ]
    assert result_df.limit(0).collect() == []
