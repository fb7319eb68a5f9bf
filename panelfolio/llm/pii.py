"""Detect and redact PII, including obfuscated forms, with spans that refer to the original text.

Transducers normalise character references, homoglyphs, invisible characters, spelled-out digits and forms
like ``[at]`` and ``dot`` to plain ASCII, recording each edit. Detection runs after each transducer, and
spans are mapped back through the edits. Matches in the original text are always reported as well:

* ``email``: letters, digits or ``._%+-``, then ``@`` and a domain with a dot;
* ``ip``: four dot-separated numbers of at most 255;
* ``card``: 14 to 19 digits that pass the Luhn check, with single spaces or hyphens as separators;
* ``phone``: ``+`` and 10 to 15 digits, with spaces, brackets, dots or hyphens as separators.

Matching is leftmost-longest for each kind, and a match that fails validation is not retried at a shorter
length. Both functions work row by row on texts of any length, so they need no shuffle and leave other
columns unchanged. Duplicate rows give identical results, and empty input gives empty output.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from panelfolio.llm.batching import text_udf
from panelfolio.llm.kernels.identifiers import find_spans, may_contain_pii, redact
from panelfolio.sources.tables import arrow_schema

SPAN_SCHEMA = "kind string, start int, end int, disguised boolean"
# Matches long values assigned to names like "token" or "password", and some well-known key formats.
CREDENTIALS_PATTERN = (
    r"""((?i:token|secret|passw(?:or)?d|(?:api|access|secret)[_-]?key)["']? *[:=] *["']?|Bearer )"""
    r"[\w+/=~-][\w+/=~.-]{14,}[\w+/=~-]|\bAKIA[0-9A-Z]{16}\b|\bgh[pousr]_[0-9A-Za-z]{36,}"
    r"|-----BEGIN [A-Z ]*PRIVATE KEY-----[^-]*-----END [A-Z ]*PRIVATE KEY-----"
)


def detect_pii(text: Column | str) -> Column:
    """Return a text's PII spans, sorted by start and then kind. A null or empty text yields an empty array.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, and a ``disguised`` flag
    that marks obfuscated matches. Spans may overlap.
    """
    spans_type = pa.list_(pa.struct(arrow_schema(SPAN_SCHEMA)))

    @text_udf(f"array<struct<{SPAN_SCHEMA}>>")
    def detect_spans(texts: pa.Array) -> pa.Array:
        flagged = zip(texts, may_contain_pii(texts).to_pylist(), strict=True)
        return pa.array(
            [
                find_spans(doc.as_py()) if is_candidate else []
                for doc, is_candidate in flagged
            ],
            spans_type,
        )

    return detect_spans(text)


def redact_pii(text: Column | str, credentials: bool = False) -> Column:
    """Replace each PII span with ``<EMAIL>``, ``<IP>``, ``<CARD>`` or ``<PHONE>``. Nulls are preserved.

    Overlapping spans are merged and take the kind of the first. With ``credentials``, access tokens and
    keys are also replaced with ``<SECRET>``. All other text is left unchanged, even if it is obfuscated.
    """

    @text_udf("string")
    def redact_batch(texts: pa.Array) -> pa.Array:
        if credentials:
            texts = pc.replace_substring_regex(
                texts, CREDENTIALS_PATTERN, r"\1<SECRET>"
            )
        is_candidate = may_contain_pii(texts)
        redacted = pa.array(
            [redact(doc.as_py()) for doc in texts.filter(is_candidate)], texts.type
        )
        return pc.replace_with_mask(texts, is_candidate, redacted)

    return redact_batch(text)
