"""Linear-time PII detection for email addresses, IP addresses, card numbers and phone numbers."""

import re
import string
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc

from panelfolio.llm.kernels.transducers import DEOBFUSCATORS, OBFUSCATION_HINT_PATTERN

PII_KINDS = ["email", "ip", "card", "phone"]

LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Luhn checksum lookup table: the digit sum of 2 * d for each digit d.
LUHN_DOUBLES = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]

# (kind, start, exclusive end, whether the match required deobfuscation)
Span = tuple[str, int, int, bool]


def may_contain_pii(texts: pa.Array) -> pa.BooleanArray:
    """Prefilter texts in one fast pass: false for those with no digit or @, whether plain or obfuscated."""
    return pc.match_substring_regex(
        texts, f"[0-9@]|{OBFUSCATION_HINT_PATTERN}"
    ).fill_null(False)


def find_spans(text: str) -> list[Span]:
    """Return the plain and obfuscated PII spans, sorted by start offset and then kind.

    An obfuscated span is dropped if it is contained in another span of the same kind.
    """
    matches = dict.fromkeys(_find_obfuscated_spans(text), True) | dict.fromkeys(
        _find_plain_spans(text), False
    )
    spans, max_end = [], dict.fromkeys(PII_KINDS, 0)
    for kind, start, end in sorted(matches, key=lambda span: (span[1], -span[2])):
        is_obfuscated = matches[kind, start, end]
        if end > max_end[kind] or not is_obfuscated:
            spans.append((kind, start, end, is_obfuscated))
        max_end[kind] = max(max_end[kind], end)
    return sorted(spans, key=lambda span: (span[1], PII_KINDS.index(span[0]), span[2]))


def redact(text: str) -> str:
    """Replace PII with a placeholder per kind until none remains, as one redaction can expose a new match."""
    while spans := find_spans(text):
        parts, cursor = [], 0
        for kind, start, end, _ in spans:
            if start >= cursor:
                parts += text[cursor:start], f"<{kind.upper()}>"
            cursor = max(cursor, end)
        text = "".join(parts) + text[cursor:]
    return text


def _find_obfuscated_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Search after each transducer, as a later one can break a card number by converting a trailing "one"."""
    rewrites = []
    for transducer in DEOBFUSCATORS:
        result = transducer.rewrite(text)
        if not result.edits:
            continue
        rewrites.append(result)
        text = result.text
        for kind, start, end in _find_plain_spans(text):
            for rewrite in reversed(rewrites):
                start, end = rewrite.source_span(start, end)
            yield kind, start, end


def _find_plain_spans(text: str) -> Iterator[tuple[str, int, int]]:
    yield from _find_emails(text)
    for match in IP_PATTERN.finditer(text):
        octets = [octet.lstrip("0") for octet in match[0].split(".")]
        if all((len(octet), octet) <= (3, "255") for octet in octets):
            yield "ip", *match.span()
    for match in CARD_PATTERN.finditer(text):
        digits = _extract_digits(match[0])[::-1]
        checksum = sum(digits[::2]) + sum(LUHN_DOUBLES[digit] for digit in digits[1::2])
        if 14 <= len(digits) <= 19 and checksum % 10 == 0:
            yield "card", *match.span()
    for match in PHONE_PATTERN.finditer(text):
        if 10 <= len(_extract_digits(match[0])) <= 15:
            yield "phone", *match.span()


def _find_emails(text: str) -> Iterator[tuple[str, int, int]]:
    """Match each domain, then scan backwards for the local part, to avoid trying every start position."""
    cursor = 0
    for domain in EMAIL_DOMAIN_PATTERN.finditer(text):
        start = cursor + len(
            text[cursor : domain.start()].rstrip(LOCAL_PART_CHARACTERS)
        )
        cursor = domain.start()
        if start < cursor:
            cursor = domain.end()
            yield "email", start, cursor


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]
