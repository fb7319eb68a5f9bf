"""Deobfuscate text while tracking each character's offset in the source."""

import html
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass

# Cyrillic letters, Greek letters and punctuation, mapped to the ASCII characters they resemble.
HOMOGLYPHS = {
    "АВЕКМНОРСТУХЅІЈ": "ABEKMHOPCTYXSIJ",
    "аеорсухѕіјһӏԁԛԝ": "aeopcyxsijhldqw",
    "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ": "ABEZHIKMNOPTYX",
    "αικνορυ": "aikvopu",
    "‐‑‒–−": "-----",
    "·。｡": "...",
}
HOMOGLYPH_TABLE = str.maketrans("".join(HOMOGLYPHS), "".join(HOMOGLYPHS.values()))
# ASCII letters used as digit lookalikes inside a number.
LETTER_TO_DIGIT_TABLE = str.maketrans("OoIl", "0011")
# Spelled-out digits, indexed by value.
DIGIT_NAMES = [
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
]
# Common TLDs. Forms of "at" that also occur in prose count as obfuscation only before a domain ending in one.
TOP_LEVEL_DOMAINS = (
    "com org net edu gov info io co eu uk us ca au de fr es nl ch ru jp cn br".split()
)


@dataclass(frozen=True)
class Rewrite:
    """A rewritten text and its edits, each stored as ``(start, end, source_start, source_end)``."""

    text: str
    edits: list[tuple[int, int, int, int]]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of the rewritten text to its span in the source."""
        return self._source(start)[0], self._source(end - 1)[1]

    def _source(self, position: int) -> tuple[int, int]:
        index = bisect_right(self.edits, position, key=lambda edit: edit[0])
        _, end, source_start, source_end = (
            self.edits[index - 1] if index else (0, 0, 0, 0)
        )
        if position < end:
            return source_start, source_end
        return source_end + position - end, source_end + position - end + 1


@dataclass(frozen=True)
class Transducer:
    """A regex substitution that records its edits."""

    pattern: re.Pattern
    replace: Callable[[re.Match], str]

    def rewrite(self, text: str) -> Rewrite:
        """Return the rewritten text with its offset mapping back to the source."""
        edits, shift = [], 0

        def apply_edit(match: re.Match) -> str:
            nonlocal shift
            replacement, (start, end) = self.replace(match), match.span()
            if replacement != match[0]:
                edits.append(
                    (start + shift, start + shift + len(replacement), start, end)
                )
                shift += len(replacement) - (end - start)
            return replacement

        return Rewrite(self.pattern.sub(apply_edit, text), edits)


def normalise_character(character: str) -> str:
    """Return the ASCII lookalike of a character, an empty string if invisible, or else the character."""
    if unicodedata.category(character) == "Cf":
        return ""
    if character.isdecimal():
        return str(unicodedata.decimal(character))
    normalised = unicodedata.normalize("NFKC", character.translate(HOMOGLYPH_TABLE))
    return normalised if len(normalised) == 1 and normalised.isascii() else character


def _parse_spelled_digits(match: re.Match) -> str:
    multiplier, digit_name = (group.lower() for group in match.groups(""))
    return (
        str(DIGIT_NAMES.index(digit_name))
        * {"": 1, "double": 2, "triple": 3}[multiplier]
    )


def _bracketed_pattern(words: str) -> str:
    return rf" ?[\[({{<] ?(?:{words}) ?[\])}}>] ?"


def _compile_ascii(pattern: str) -> re.Pattern:
    return re.compile(pattern, re.ASCII | re.IGNORECASE)


_DIGIT = "|".join(DIGIT_NAMES)
_LABEL = r"(?:(?!-dot-)[a-z0-9-]){1,63}+"
_TLD = rf"(?:{'|'.join(TOP_LEVEL_DOMAINS)})\b"
_DOT = (
    _bracketed_pattern(r"dot|\.")
    + rf"| dot |_dot_|-dot-| \. (?=(?:{_LABEL} \. ){{0,8}}{_TLD})"
)
_DOMAIN = rf"(?:{_LABEL}(?:{_DOT}|\.)){{1,8}}{_TLD}"
_OBFUSCATED_DOMAIN = rf"(?=(?:{_LABEL}\.){{0,8}}{_LABEL}(?:{_DOT})){_DOMAIN}"
_AT = [
    _bracketed_pattern("at|@"),
    " @ (?=[a-z])",
    rf"(?: at |-at-)(?={_OBFUSCATED_DOMAIN})",
    rf"(?:_at_|%40|(?-i: AT (?=[a-z])))(?={_DOMAIN})",
]

# Applied in order. Accented Latin letters are skipped because they are not obfuscation.
DEOBFUSCATORS = [
    Transducer(
        _compile_ascii(r"&(?:#[0-9]{1,7}|#x[0-9a-f]{1,6}|commat|period);"),
        lambda match: html.unescape(match[0]),
    ),
    Transducer(
        re.compile(r"[^\x00-\x7f\xc0-\xff]"),
        lambda match: normalise_character(match[0]),
    ),
    Transducer(
        re.compile(r"\b(?=[OoIl]*+[0-9])[0-9OoIl]++\b"),
        lambda match: match[0].translate(LETTER_TO_DIGIT_TABLE),
    ),
    Transducer(
        _compile_ascii(
            rf"(?<![a-z])(?:(double|triple)[ -])?({_DIGIT})(?![a-z])"
            rf"(?:[ ,-]{{1,2}}(?=(?:(?:double|triple)[ -])?(?:{_DIGIT})(?![a-z])))?"
        ),
        _parse_spelled_digits,
    ),
    Transducer(
        _compile_ascii(r"(?<=[0-9])(?:[ -]oh\b)++"),
        lambda match: "0" * (len(match[0]) // len(" oh")),
    ),
    Transducer(_compile_ascii(r"\bplus ?(?=[0-9])"), lambda _: "+"),
    Transducer(_compile_ascii("|".join(_AT)), lambda _: "@"),
    Transducer(_compile_ascii(_DOT), lambda _: "."),
]

# Prefilter in RE2 syntax. Unless a text matches it, no transducer can introduce the text's first digit or @.
OBFUSCATION_HINT_PATTERN = (
    r"[^\x00-\x7f\xc0-\xff]|[\[({<]|&#|&commat;| AT | \. |"
    rf"(?i:_at_|(?:^|[^a-z])(?:{_DIGIT}|dot)(?:$|[^a-z]))"
)
