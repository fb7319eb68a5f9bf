"""Pack documents into fixed-length training sequences using Karmarkar-Karp multiway differencing.

Each task tokenises its own documents and packs them in pools of a few hundred sequences, which is enough
to keep padding around 1%. Neither texts nor token ids are shuffled, and memory use per task is independent
of partition size.
"""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, inline, octet_length, xxhash64

from panelfolio.llm.batching import limit_batch_bytes
from panelfolio.llm.kernels.sequences import pack_pool, batch_into_pools
from panelfolio.llm.kernels.word_codec import WordEncoder

DEFAULT_VOCABULARY = "word_bpe_49k.json"
POOL_BYTES = 4 << 20
SEQUENCE_SCHEMA = (
    "sequence_id bigint, ids binary, n_tokens bigint, "
    "pieces array<struct<doc_id bigint, start bigint, length bigint, doc_tokens bigint, offset bigint>>"
)

Encoder = Callable[[pa.Array], pa.ListArray]


def load_word_encoder(path: str | None = None) -> Encoder:
    """The tokenizer of a local file; by default ``word_bpe_49k.json`` in the folder ``$TOKENIZER_DIR``."""
    tokenizer_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    return WordEncoder(tokenizer_path.read_text(encoding="utf-8"))


def pack_documents(
    docs: DataFrame,
    encode: Encoder,
    end_id: int,
    capacity: int = 4096,
    pad_id: int = 0,
    max_padding: float = 0.03,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Return one row per sequence, with ``capacity`` little-endian uint32 ``ids`` and its document ``pieces``.

    Each document's full ``text`` is tokenised with ``encode`` and terminated with ``end_id``. Every token
    belongs to exactly one piece. A document is split only if it is longer than a sequence, or if its pool
    of ``pool_bytes`` would otherwise exceed the minimum number of sequences by a fraction of ``max_padding``.
    The first ``n_tokens`` ids of a sequence come from its pieces, and the rest are ``pad_id``.

    A null or empty text yields only ``end_id``, a null ``doc_id`` stays null, and duplicate rows are each
    packed. Other columns are ignored, and empty input yields no sequences. Sequence ids are unique but not
    consecutive. Each task sorts its rows by hash to break ties, so retries are deterministic regardless of
    input order. Partitions are coalesced if they are smaller than a pool on average.
    """
    if capacity < 1 or pool_bytes < 1 or not max_padding >= 0:
        raise ValueError(
            "capacity and pool_bytes must be positive, and max_padding can't be negative"
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 32
        for pool in batch_into_pools(batches, pool_bytes):
            token_ids = encode(pool["text"])
            for sequences in pack_pool(
                pool["doc_id"], token_ids, end_id, pad_id, capacity, max_padding
            ):
                yield sequences.add_column(
                    0, "sequence_id", pa.array(next_id + np.arange(len(sequences)))
                )
                next_id += len(sequences)

    limit_batch_bytes(docs.sparkSession)
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "coalesce(text, '') AS text")
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    return (
        texts.coalesce(max(n_bytes // pool_bytes, 1))
        .sortWithinPartitions(xxhash64("doc_id"), "doc_id", "text")
        .mapInArrow(pack_partition, SEQUENCE_SCHEMA)
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its ``ids`` sliced from the parent sequence."""
    pieces = sequences.select("sequence_id", "ids", inline("pieces"))
    return pieces.withColumn("ids", expr("substring(ids, 4 * offset + 1, 4 * length)"))
