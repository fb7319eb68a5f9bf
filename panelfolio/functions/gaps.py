"""Null bitmasks that record a row's missing ratios, one bit per ratio.

Many jobs only need to know whether a row is complete, so they shuffle one long instead of its values.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr

from panelfolio.functions.numeric import quoted

BITS_PER_COLUMN = 63


@dataclass(frozen=True)
class NullBitmask:
    """Bit layout for a list of ratios, split across as many long columns as needed."""

    names: Sequence[str]

    @property
    def columns(self) -> dict[str, Sequence[str]]:
        """Mapping from each mask column to the ratios it covers, least significant bit first."""
        starts = range(0, len(self.names), BITS_PER_COLUMN)
        return {
            f"_gaps_{start}": self.names[start : start + BITS_PER_COLUMN]
            for start in starts
        }

    def marks(self) -> list[Column]:
        """Build the mask columns, setting a bit for each null ratio."""
        masks = []
        for column, names in self.columns.items():
            bits = [
                f"IF({quoted(name)} IS NULL, {1 << bit}L, 0L)"
                for bit, name in enumerate(names)
            ]
            masks.append(expr(f"{' | '.join(bits)} AS {column}"))
        return masks

    def missing_counts(self, condition: str = "true") -> Column:
        """Return an aggregate that counts nulls per ratio over the rows matching ``condition``."""
        counts = [
            f"count_if({condition} AND {column} & {1 << bit}L != 0)"
            for column, names in self.columns.items()
            for bit in range(len(names))
        ]
        return expr(f"CAST(array({', '.join(counts)}) AS ARRAY<BIGINT>)")

    def has_all(self, required: Collection[str]) -> Column:
        """Return a predicate that is true when all ``required`` ratios are non-null."""
        predicates = [
            f"{column} & {sum(1 << bit for bit, name in enumerate(names) if name in required)}L = 0"
            for column, names in self.columns.items()
        ]
        return expr(" AND ".join(predicates) or "true")
