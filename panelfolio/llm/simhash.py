"""Near-duplicate detection by exact, tiled comparison of SimHash fingerprints.

Distinct fingerprints are ordered by popcount and split into tiles of bounded size. Two tiles are compared
by Hamming distance (XOR and popcount), unless their popcounts alone differ by more than the radius.
Matching pairs are contracted to star graphs in the task that finds them, and are never materialized.

Tiling the whole corpus at once would take quadratic time, so tiles are built within LSH buckets (the
``lane`` column). With the bits split into ``radius + n`` blocks, two fingerprints within the radius agree
on at least ``n`` blocks, and so share the bucket keyed by those blocks' values. ``n`` grows with the corpus,
which keeps buckets small at any scale. Bucketing causes no false negatives, and a skewed bucket just has
more tiles, which are spread across tasks.
"""

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    lit,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from panelfolio.functions.numeric import quoted
from panelfolio.llm.batching import text_udf
from panelfolio.llm.components import connected_components
from panelfolio.llm.joins import join_with_broadcast_if_small
from panelfolio.llm.kernels.batches import to_utf8_bytes
from panelfolio.llm.kernels.fingerprints import find_close_pairs, fingerprint
from panelfolio.llm.kernels.forests import LINK_SCHEMA, contract_links
from panelfolio.operators.joins import join_hot, join_lookup
from panelfolio.sources.scratch import materialize, materialize_with_metrics

FINGERPRINT_BITS = 64
TILE_ROWS = 512
TILES_PER_BUCKET = 16


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text.

    Words are split on ASCII whitespace, with A-Z lowercased. Every shingle contributes its XXH64 hash,
    including duplicates. A text with too few words is a single shingle; null or blank text hashes to 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    @text_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            (
                fingerprint(encoded.as_py(), shingle_words)
                for encoded in to_utf8_bytes(texts)
            ),
            pa.int64(),
        )

    return compute_fingerprints(text)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of every row.

    Fingerprints within Hamming distance ``radius`` are connected, and ``component_id`` is the smallest id
    in the connected component. Null and blank texts are matched like any others. Rows with a null id are
    dropped and duplicate rows are preserved. Other columns are ignored, and empty input gives empty output.
    """
    valid_docs = docs.filter(col(id_column).isNotNull())
    fingerprints = valid_docs.select(
        col(id_column).cast("bigint"), simhash(text_column, shingle_words)
    )
    return cluster_fingerprints(
        materialize(fingerprints.toDF("doc_id", "fingerprint"), "fingerprints"), radius
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one row, with all its columns, per group from :func:`find_near_duplicate_groups`.

    The row with the smallest id is kept. If several rows share that id, the one whose text sorts first
    is kept. Rows with a null id are dropped.
    """
    groups = find_near_duplicate_groups(
        docs, shingle_words, radius, id_column, text_column
    )
    by_id = groups.groupBy("doc_id").agg(
        F.min("component_id").alias("first"), count("*").alias("rows")
    )
    duplicate_ids = by_id.filter("first < doc_id OR rows > 1").selectExpr(
        "doc_id", "first = doc_id AS stays"
    )
    duplicate_ids, (n_ids, n_tied_ids) = materialize_with_metrics(
        duplicate_ids, "copies", count("*"), count_if("stays")
    )

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        joined = join_with_broadcast_if_small(
            docs, ids.select("doc_id").toDF(id_column), [id_column], n_ids, how
        )
        return joined.select(*map(quoted, docs.columns))

    unique_docs = filter_by_ids(duplicate_ids, "left_anti").filter(
        col(id_column).isNotNull()
    )
    if not n_tied_ids:
        return unique_docs
    first_row = min_by(struct(*map(quoted, docs.columns)), struct(text_column))
    representatives = (
        filter_by_ids(duplicate_ids.filter("stays"), "left_semi")
        .groupBy(id_column)
        .agg(first_row)
    )
    return unique_docs.union(representatives.toDF("id", "row").select("row.*"))


def cluster_fingerprints(
    fingerprints: DataFrame, radius: int = 3, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Add ``component_id`` to a materialized DataFrame of ``doc_id`` and ``fingerprint``."""
    if not 0 <= radius < FINGERPRINT_BITS:
        raise ValueError(f"The radius must be from 0 to {FINGERPRINT_BITS - 1} bits")

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for left, right in zip(batch["left"], batch["right"], strict=True):
                left_ids, left_fingerprints = map(np.asarray, left.values.flatten())
                right_ids, right_fingerprints = map(np.asarray, right.values.flatten())
                left_idx, right_idx = find_close_pairs(
                    left_fingerprints, right_fingerprints, radius
                )
                edges = np.stack([left_ids[left_idx], right_ids[right_idx]])
                yield edges[:, edges[0] != edges[1]]

    nodes = fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    nodes, (n_fingerprints,) = materialize_with_metrics(
        nodes, "distinct-fingerprints", count("*")
    )
    tile_pairs = candidate_tile_pairs(nodes, n_fingerprints, radius, tile_rows)
    roots = connected_components(
        tile_pairs.mapInArrow(
            lambda batches: contract_links(find_edges(batches)), LINK_SCHEMA
        )
    )
    components = nodes.join(roots, "node", "left").select(
        "fingerprint", coalesce("parent", "node").alias("component_id")
    )
    return join_hot(fingerprints, components, ["fingerprint"], "doc_id").select(
        *fingerprints.columns, "component_id"
    )


def candidate_tile_pairs(
    nodes: DataFrame, n_fingerprints: int, radius: int, tile_rows: int
) -> DataFrame:
    """Return the ``left`` and ``right`` tiles to compare, as arrays of ``node`` and ``fingerprint`` structs."""
    bucket_rows = tile_rows * TILES_PER_BUCKET
    n_buckets = max(1, math.ceil(n_fingerprints / bucket_rows))
    masks = band_masks(n_fingerprints, radius, bucket_rows)
    bucketed = nodes.select(
        "*",
        explode(_lsh_buckets(masks, n_buckets)).alias("lane"),
        bit_count("fingerprint").alias("population"),
    )
    running_sum_sql = "sum(count) OVER (PARTITION BY lane ORDER BY population RANGE BETWEEN UNBOUNDED PRECEDING"
    histogram = bucketed.groupBy("lane", "population").count()
    histogram = histogram.selectExpr(
        "*",
        f"{running_sum_sql} AND CURRENT ROW) - count AS start",
        f"({running_sum_sql} AND {radius} FOLLOWING) - 1) DIV {tile_rows} AS last_in_reach",
    )
    max_histogram_rows = n_buckets * len(masks) * (FINGERPRINT_BITS + 1)
    tiles = (
        join_lookup(
            bucketed,
            histogram,
            ["lane", "population"],
            max_histogram_rows,
            "fingerprint",
        )
        .withColumn(
            "tile",
            expr(f"(start + pmod(xxhash64(fingerprint), count)) DIV {tile_rows}"),
        )
        .groupBy("lane", "tile")
        .agg(
            collect_list(struct("node", "fingerprint")).alias("members"),
            F.max("last_in_reach").alias("last_in_reach"),
        )
    )
    tiles = materialize(tiles, "tiles")
    left = tiles.selectExpr(
        "lane", "explode(sequence(tile, last_in_reach)) AS tile", "members AS left"
    )
    right = tiles.selectExpr("lane", "tile", "members AS right")
    return left.join(right.hint("merge"), ["lane", "tile"]).select("left", "right")


def band_masks(n_fingerprints: int, radius: int, bucket_rows: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``radius`` are equal under at least one.

    Wider masks give smaller buckets, but more masks are needed. The width is chosen to minimize
    comparisons, given that buckets smaller than ``bucket_rows`` are merged up to that size.
    """

    def estimate_comparisons(n_blocks: int) -> float:
        expected_bucket_rows = n_fingerprints / 2 ** (
            FINGERPRINT_BITS * (n_blocks - radius) // n_blocks
        )
        return math.comb(n_blocks, radius) * max(expected_bucket_rows, bucket_rows)

    n_blocks = min(range(radius + 1, FINGERPRINT_BITS + 1), key=estimate_comparisons)
    block_masks = [
        sum(1 << bit for bit in range(offset, FINGERPRINT_BITS, n_blocks))
        for offset in range(n_blocks)
    ]
    return [sum(subset) for subset in combinations(block_masks, n_blocks - radius)]


def _lsh_buckets(masks: list[int], n_buckets: int) -> Column:
    signed_masks = np.array(masks, np.uint64).view(np.int64).tolist()
    hashes = (xxhash64(col("fingerprint").bitwiseAND(mask)) for mask in signed_masks)
    return array(
        *(
            pmod(band_hash, lit(n_buckets)) + band * n_buckets
            for band, band_hash in enumerate(hashes)
        )
    )
