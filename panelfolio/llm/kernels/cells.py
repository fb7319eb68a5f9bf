"""The cells of an inverted multi-index: placing vectors, walking cells, and reranking their entries.

After Babenko and Lempitsky, "The Inverted Multi-Index" (2012).
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelfolio.kernels.arrays import rows_by_key
from panelfolio.llm.kernels.batches import padded_matrix, ranges
from panelfolio.llm.kernels.matches import best_of, match_table

CODEBOOK_PASSES = 12
DISTANCE_ROWS = 2048
# Two machines may round a summed distance differently.
REACH_SLACK = 1e-5


@dataclass(frozen=True)
class Quantiser:
    """One codebook for each half of a unit vector. A cell is a pair of centroids, one of each."""

    front: np.ndarray
    back: np.ndarray

    @classmethod
    def fit(cls, sample: pa.ChunkedArray, width: int, centroids: int) -> "Quantiser":
        """Cluster the two halves of some vectors separately. The vectors must be in random order."""
        units = _leading_units(sample, width)
        return cls(
            *(_codebook(half, centroids) for half in np.hsplit(units, [width // 2]))
        )

    @property
    def n_cells(self) -> int:
        """The number of centroid pairs."""
        return len(self.front) * len(self.back)

    def cells(self, vectors: pa.Array) -> np.ndarray:
        """The cell of each vector."""
        fronts, backs = self._halves(vectors)
        return _nearest(fronts, self.front) * len(self.back) + _nearest(
            backs, self.back
        )

    def distances(self, vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each vector, the distances of its halves to all their centroids."""
        for front, back in zip(*self._halves(vectors), strict=True):
            yield _distances(front, self.front), _distances(back, self.back)

    def walks(self, vectors: pa.Array) -> Iterator[Iterator[int]]:
        """For each vector, all cells by the sum of its distances to their two centroids."""
        return (pairs_by_sum(front, back) for front, back in self.distances(vectors))

    def _halves(self, vectors: pa.Array) -> list[np.ndarray]:
        middle = self.front.shape[1]
        width = self.front.shape[1] + self.back.shape[1]
        return np.hsplit(_leading_units(vectors, width), [middle])


@dataclass(frozen=True)
class Layout:
    """The cells laid end to end and cut into shards of equal size, so a crowded cell spans several."""

    sizes: np.ndarray
    shard_rows: int

    def shards(self, cells: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """The shard of each entry, given its cell and a hash of its id."""
        starts = np.cumsum(self.sizes) - self.sizes
        return (starts[cells] + hashes % self.sizes[cells]) // self.shard_rows

    def visits(
        self, walks: Iterator[Iterator[int]], budget: int
    ) -> Iterator[tuple[np.ndarray, int]]:
        """For each walk, the shards that hold its first ``budget`` entries, and the cell where it stops."""
        sizes = self.sizes.tolist()
        ends = np.cumsum(self.sizes)
        for walk in walks:
            cells, entries = [], 0
            for cell in filter(sizes.__getitem__, walk):
                cells.append(cell)
                entries += sizes[cell]
                if entries >= budget:
                    break
            cells = np.array(cells, np.int64)
            first = (ends[cells] - self.sizes[cells]) // self.shard_rows
            spanned = (ends[cells] - 1) // self.shard_rows - first + 1
            yield np.unique(ranges(first, spanned)), cells[-1] if len(cells) else 0

    def entries_before(self, walk: Iterator[int], wanted: list[int]) -> list[int]:
        """How many entries a walk has passed when it comes to each of the wanted cells."""
        reached, entries, missing = {}, 0, set(wanted)
        while missing:
            cell = next(walk)
            reached[cell] = entries
            entries += int(self.sizes[cell])
            missing.discard(cell)
        return [reached[cell] for cell in wanted]


def pairs_by_sum(front: np.ndarray, back: np.ndarray) -> Iterator[int]:
    """All pairs ``i * len(back) + j`` in order of ``front[i] + back[j]``, without forming them first."""
    front_order = np.argsort(front, kind="stable")
    back_order = np.argsort(back, kind="stable")
    rows = (front_order * len(back)).tolist()
    columns = back_order.tolist()
    front = front[front_order].tolist()
    back = back[back_order].tolist()
    heap = [(front[0] + back[0], 0, 0)]
    while heap:
        _, i, j = heapq.heappop(heap)
        yield rows[i] + columns[j]
        if j == 0 and i + 1 < len(front):
            heapq.heappush(heap, (front[i + 1] + back[0], i + 1, 0))
        if j + 1 < len(back):
            heapq.heappush(heap, (front[i] + back[j + 1], i, j + 1))


def summed_distances(
    front: np.ndarray, back: np.ndarray, cells: np.ndarray | int
) -> np.ndarray:
    """The sums by which :func:`pairs_by_sum` orders these cells."""
    return front.take(cells // len(back)).astype(np.float64) + back.take(
        cells % len(back)
    )


def rerank(
    entries: pa.Table, queries: pa.Table, k: int, quantiser: Quantiser | None = None
) -> pa.Table:
    """Matches that include each query's ``k`` largest cosines among the entries.

    With a quantiser, only the entries count whose cells lie within a query's ``reach``. Vectors are taken
    in groups of about one length, so that a very long one does not widen the others.
    """
    pairs = product(_by_length(entries.sort_by("cell")), _by_length(queries))
    found = [_rerank_alike(held, asking, k, quantiser) for held, asking in pairs]
    return pa.concat_tables([match_table([], [], np.float64), *found])


def _rerank_alike(
    entries: pa.Table, queries: pa.Table, k: int, quantiser: Quantiser | None
) -> pa.Table:
    """Single precision rules out what is clearly too far. Then equal vectors must tie exactly."""
    ids = entries["id"].to_numpy()
    query_ids = queries["id"].to_numpy()
    cells, sizes = np.unique(entries["cell"].to_numpy(), return_counts=True)
    vectors, asked = (
        _rescaled(padded_matrix(side["vector"])) for side in (entries, queries)
    )
    shared = min(vectors.shape[1], asked.shape[1])
    units = _units(vectors)[:, :shared]
    norms = _norms(vectors)
    rounding = 4 * (shared + 2) * np.finfo(np.float32).eps
    distances = quantiser and quantiser.distances(queries["vector"])
    found = []
    for number, (unit, norm) in enumerate(
        zip(_units(asked)[:, :shared], _norms(asked), strict=True)
    ):
        wanted = ids != query_ids[number]
        if quantiser:
            reach = queries["reach"][number].as_py() + REACH_SLACK
            wanted &= np.repeat(
                summed_distances(*next(distances), cells) <= reach, sizes
            )
        rows = np.flatnonzero(wanted)
        if len(rows) > k:
            rough = units.take(rows, axis=0) @ unit
            rows = rows[rough >= np.partition(rough, -k)[-k] - rounding]
        cosines = (vectors[rows, :shared] * asked[number, :shared]).sum(axis=1) / (
            norms[rows] * norm
        )
        found.append(best_of(ids[rows], cosines, k))
    return match_table(query_ids, found, np.float64)


def _by_length(rows: pa.Table) -> list[pa.Table]:
    _, magnitudes = np.frexp(pc.list_value_length(rows["vector"]).to_numpy() - 1)
    return [rows.take(alike) for _, alike in rows_by_key(magnitudes)]


def _leading_units(vectors: pa.Array, width: int) -> np.ndarray:
    """The directions of the vectors' first ``width`` components; zero where those are all zero."""
    leading = padded_matrix(pc.list_slice(vectors, 0, max(width, 1)), width)[:, :width]
    with np.errstate(invalid="ignore"):
        return np.nan_to_num(_units(leading))


def _rescaled(vectors: np.ndarray) -> np.ndarray:
    """Powers of two change no cosine, and keep the squares from overflowing or vanishing."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, initial=0, keepdims=True))
    return np.ldexp(vectors.astype(np.float64), -exponents)


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def _units(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescaled(vectors)
    return (vectors / _norms(vectors)[:, None]).astype(np.float32)


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances, less the points' own squared lengths, which change no order."""
    return (centroids * centroids).sum(axis=1) - 2 * points @ centroids.T


def _nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    pieces = np.split(points, range(DISTANCE_ROWS, len(points), DISTANCE_ROWS))
    return np.concatenate(
        [_distances(piece, centroids).argmin(axis=1) for piece in pieces]
    )


def _codebook(points: np.ndarray, size: int) -> np.ndarray:
    if not points.size:
        return np.zeros((1, points.shape[1]), np.float32)
    distinct = np.sort(np.unique(points, axis=0, return_index=True)[1])
    centroids = points[distinct[:size]]
    for _ in range(CODEBOOK_PASSES):
        labels = _nearest(points, centroids)
        counts = np.bincount(labels, minlength=len(centroids))
        sums = np.stack(
            [np.bincount(labels, column, len(centroids)) for column in points.T], axis=1
        )
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids
