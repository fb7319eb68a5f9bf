"""One shard of an impact-ordered index, searched a score at a time.

After Anh and Moffat, "Pruned Query Evaluation Using Pre-Computed Impacts" (2006), with bounds that also
hold for negative values.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from panelfolio.llm.kernels.batches import even_runs, padded_matrix, ranges
from panelfolio.llm.kernels.matches import best_of, match_table

LEVELS_PER_DOUBLING = 8
# How often a search pauses to try for a proof, at most.
PAUSES = 8
# Rescoring this share of the rows costs less than reading on to the next pause.
RESCORED_SHARE = 1 / 16
LONG = np.iinfo(np.int64).min, np.iinfo(np.int64).max

SHARD_SCHEMA = (
    "ids array<bigint>, components array<bigint>, dimensions array<bigint>, lows array<double>, "
    "highs array<double>, sizes array<bigint>, postings array<int>"
)


@dataclass(frozen=True)
class Shard:
    """Some vectors, and their non-zero components as posting segments.

    A segment lists the rows whose values in one dimension have the same sign and the same quantised
    magnitude. ``dimensions``, ``lows``, ``highs`` and ``sizes`` have one entry per segment.
    """

    ids: np.ndarray
    components: np.ndarray
    dimensions: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    sizes: np.ndarray
    postings: np.ndarray

    @classmethod
    def build(cls, rows: pa.Table) -> "Shard":
        """Index rows of a unique ``id`` and an integer ``vector``."""
        vectors = padded_matrix(rows["vector"])
        members, dimensions = np.nonzero(vectors)
        values = vectors[members, dimensions].astype(np.float64)
        levels = (LEVELS_PER_DOUBLING * np.log2(np.abs(values))).astype(np.int64)
        segments = (levels * vectors.shape[1] + dimensions) * 2 + (values < 0)
        order = np.argsort(segments, kind="stable")
        starts = np.flatnonzero(np.diff(segments[order], prepend=-1))
        return cls(
            ids=rows["id"].to_numpy(),
            components=vectors.ravel(),
            dimensions=dimensions[order[starts]],
            lows=np.minimum.reduceat(values[order], starts),
            highs=np.maximum.reduceat(values[order], starts),
            sizes=np.diff(starts, append=len(order)),
            postings=members[order].astype(np.int32),
        )

    @classmethod
    def from_row(cls, row: pa.Table) -> "Shard":
        """The reverse of :meth:`to_row`."""
        lists = [field.name for field in row.schema if pa.types.is_list(field.type)]
        return cls(**{name: row[name][0].values.to_numpy() for name in lists})

    def to_row(self) -> pa.Table:
        """The shard as one row of lists."""
        lists = {
            name: pa.ListArray.from_arrays([0, len(held)], held)
            for name, held in vars(self).items()
        }
        return pa.table(lists)

    @property
    def vectors(self) -> np.ndarray:
        """The indexed vectors, one per row."""
        return self.components.reshape(
            len(self.ids), len(self.components) // len(self.ids)
        )

    def search(self, queries: pa.Table, k: int) -> pa.Table:
        """Each query's ``k`` highest inner products with the rows of other ids."""
        width = self.vectors.shape[1]
        query_ids, found = queries["id"].to_numpy(), []
        for query_id, vector in zip(query_ids, queries["vector"], strict=True):
            query = np.zeros(width, np.int64)
            given = vector.values[:width].to_numpy()
            query[: len(given)] = given
            rows = self.possible_members(query, np.flatnonzero(self.ids != query_id), k)
            found.append(best_of(self.ids[rows], self._exact(rows, query), k))
        return match_table(query_ids, found, np.int64)

    def possible_members(
        self, query: np.ndarray, rows: np.ndarray, k: int
    ) -> np.ndarray:
        """Those of ``rows`` that are not proved to score below ``k`` others.

        Segments are read by descending impact. A row can then gain no more, in each dimension where
        it has not come up yet, than the best unread segment gives. The exact scores of the leading
        rows are a floor for the ``k``-th score, and rows whose ceiling is under it are out.
        """
        ends = query[self.dimensions] * np.stack([self.lows, self.highs])
        gains = ends.max(axis=0)
        impacts = np.abs(ends).max(axis=0)
        order = np.argsort(-impacts)[: np.count_nonzero(impacts)]
        starts = np.cumsum(self.sizes) - self.sizes
        totals = np.zeros(len(self.ids))
        unseen = np.full(len(self.ids), np.count_nonzero(query))
        rounding = (
            impacts.max(initial=0) * (len(query) + 2) ** 2 * np.finfo(np.float64).eps
        )
        for run in even_runs(self.sizes[order], self.sizes[order].sum() // PAUSES + 1):
            if len(rows) <= max(k, RESCORED_SHARE * len(self.ids)):
                break
            segments = order[run]
            members = self.postings[
                ranges(starts[segments], self.sizes[segments])
            ].astype(np.intp)
            totals += np.bincount(
                members, np.repeat(gains[segments], self.sizes[segments]), len(totals)
            )
            unseen -= np.bincount(members, minlength=len(totals))
            ceilings = (
                totals[rows]
                + unseen[rows] * gains[order[run.stop :]].max(initial=0)
                + rounding
            )
            floor = self._exact(
                rows[np.argpartition(totals[rows], -k)[-k:]], query
            ).min()
            rows = rows[np.maximum(ceilings, LONG[0]) >= floor]
        return rows

    def _exact(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        vectors = self.vectors[rows]
        if np.all(
            np.abs(vectors, dtype=np.float64) @ np.abs(query, dtype=np.float64)
            < 2.0**62
        ):
            return vectors @ query
        return np.clip(vectors.astype(object) @ query.astype(object), *LONG).astype(
            np.int64
        )
