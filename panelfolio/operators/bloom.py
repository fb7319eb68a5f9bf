"""A Bloom filter for prefiltering a large table before it is shuffled for a selective join.

Each key sets a few bits in a single 64-bit word (Putze, Sanders and Singler, 2007). The filter can therefore
be built with a partial aggregate, which is unaffected by key skew, and probed with one lookup in generated
code.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

from panelfolio.functions.numeric import quoted
from panelfolio.operators.joins import BROADCAST_ROWS

# These settings give a false positive rate of about 0.5%.
KEYS_PER_WORD = 4
BITS_PER_KEY = 5
CAPACITY = KEYS_PER_WORD * BROADCAST_ROWS


@dataclass(frozen=True)
class BloomFilter:
    """A filter of ``n_words`` words, storing the non-zero ``words`` and the key ``columns`` with types."""

    columns: Sequence[tuple[str, str]]
    words: DataFrame
    n_words: int

    @classmethod
    def of(cls, keys: DataFrame, n_keys: int) -> "BloomFilter":
        """Build a filter from all rows of ``keys``, sized for about ``n_keys`` distinct keys.

        The filter is always small enough to broadcast. Exceeding ``n_keys`` or ``CAPACITY`` only
        raises the false positive rate.
        """
        n_words = min(max(math.ceil(n_keys / KEYS_PER_WORD), 1), BROADCAST_ROWS)
        word, mask = _word_index_and_mask(keys.dtypes, n_words)
        return cls(
            keys.dtypes,
            keys.groupBy(word.alias("_word")).agg(bit_or(mask).alias("_bits")),
            n_words,
        )

    def admit(self, df: DataFrame) -> DataFrame:
        """Keep every row with a matching key, plus a few false positives, without shuffling ``df``."""
        word, mask = _word_index_and_mask(self.columns, self.n_words)
        might_contain = (col("_word") == word) & (col("_bits").bitwiseAND(mask) == mask)
        return df.join(broadcast(self.words), might_contain, "left_semi")


def _word_index_and_mask(
    columns: Sequence[tuple[str, str]], n_words: int
) -> tuple[Column, Column]:
    """Return a key's word index and bitmask. Columns are cast because the hash depends on the data type."""
    hashed = f"xxhash64({', '.join(f'try_cast({quoted(name)} AS {dtype})' for name, dtype in columns)})"
    bits = (
        f"shiftleft(1L, int(shiftright({hashed}, {6 * i}) & 63))"
        for i in range(BITS_PER_KEY)
    )
    return expr(f"shiftrightunsigned({hashed}, {6 * BITS_PER_KEY}) % {n_words}"), expr(
        " | ".join(bits)
    )
