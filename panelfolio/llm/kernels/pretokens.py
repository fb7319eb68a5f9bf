r"""Vectorised pre-tokenisation: split UTF-8 text into the words that byte-level BPE encodes independently.

Word boundaries are derived from the classes of adjacent characters and match the standard pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import unicodedata

import numpy as np

LETTER, NUMBER, OTHER, SPACE = range(4)
# Suffixes that can follow the apostrophe in a contraction.
CONTRACTIONS = [b"s", b"t", b"re", b"ve", b"m", b"ll", b"d"]


def find_word_starts(data: np.ndarray, forced_splits: np.ndarray) -> np.ndarray:
    """Return a mask of word starts, of length ``len(data) + 1``. Words never span ``forced_splits``."""
    size = len(data)
    is_split = np.zeros(size + 3, bool)
    is_split[forced_splits] = True
    padded = np.concatenate([data, np.zeros(3, np.uint8)])
    classes = _byte_classes(padded)[:size]
    is_start = is_split[: size + 1].copy()
    is_start[1:size] |= classes[1:] != classes[:-1]

    # Split off the last whitespace character before a word, and attach it to the word if it is a plain space.
    is_space = classes == SPACE
    last_spaces = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_split[1:size])
    is_start[last_spaces[data[last_spaces] == ord(" ")] + 1] = False
    while (is_continuation := data[last_spaces] & 0xC0 == 0x80).any():
        last_spaces -= is_continuation
    is_start[last_spaces] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:size])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[
                (padded[matches + offset] == letter) & ~is_split[matches + offset]
            ]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
    return is_start


def character_class(character: str) -> int:
    """Classify a character as ``LETTER``, ``NUMBER``, ``SPACE`` or ``OTHER``."""
    category = unicodedata.category(character)
    if category == "Cn":
        return _fallback_character_class(character)
    if category[0] == "Z" or character in "\t\n\v\f\r\x85":
        return SPACE
    return {"L": LETTER, "N": NUMBER}.get(category[0], OTHER)


def _fallback_character_class(character: str) -> int:
    """Classify a character that is unassigned in Python's Unicode database using the tokenizers library.

    The library may support a newer Unicode version than Python, and its token ids are the reference.
    """
    from tokenizers.pre_tokenizers import ByteLevel

    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    matches = (
        kind
        for kind, probe in [(LETTER, "a"), (NUMBER, "1")]
        if len(split(probe + character)) == 1
    )
    return next(matches, OTHER)


def _byte_classes(padded: np.ndarray) -> np.ndarray:
    """Return, for each byte, the class of the character it belongs to."""
    class_table = np.array(
        [character_class(chr(byte)) for byte in range(128)] + [OTHER] * 128, np.uint8
    )
    classes = class_table.take(padded)
    lead_pos = np.flatnonzero(padded >= 0xC0)
    widths = 2 + (padded[lead_pos] >= 0xE0) + (padded[lead_pos] >= 0xF0)
    code_points = padded[lead_pos] & (0x7F >> widths)
    for offset in (1, 2, 3):
        code_points = np.where(
            offset < widths,
            code_points << 6 | padded[lead_pos + offset] & 0x3F,
            code_points,
        )
    distinct, inverse = np.unique(code_points, return_inverse=True)
    char_classes = np.array(
        [character_class(chr(min(cp, 0x10FFFF))) for cp in distinct], np.uint8
    )[inverse]
    for offset in range(4):
        classes[lead_pos[offset < widths] + offset] = char_classes[offset < widths]
    return classes
