"""Pack a task's document batches into sequences of token ids, one size-bounded pool at a time."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelfolio.kernels.arrays import to_lists
from panelfolio.llm.kernels.batches import unflatten_bytes
from panelfolio.llm.kernels.differencing import plan_packing

# Minimum size counted per document, so that a pool of short documents cannot grow to millions of rows.
MIN_DOC_BYTES = 256
TOKENS_PER_BATCH = 1 << 19


def batch_into_pools(
    batches: Iterator[pa.RecordBatch], pool_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch whole documents in order, emitting a pool as soon as it reaches ``pool_bytes``."""
    buffer, remaining = [], pool_bytes
    for batch in batches:
        sizes = np.maximum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), MIN_DOC_BYTES
        )
        ends = np.cumsum(sizes)
        while len(ends) and ends[-1] >= remaining:
            count = ends.searchsorted(remaining) + 1
            yield pa.concat_batches([*buffer, batch[:count]])
            buffer = []
            remaining = pool_bytes
            batch = batch[count:]
            ends = ends[count:] - ends[count - 1]
        if len(ends):
            buffer = [*buffer, batch]
            remaining = remaining - ends[-1]
    if buffer:
        yield pa.concat_batches(buffer)


def pack_pool(
    doc_ids: pa.Array,
    token_ids: pa.ListArray,
    end_id: int,
    pad_id: int,
    capacity: int,
    max_padding: float,
) -> Iterator[pa.RecordBatch]:
    """Yield batches of packed sequences with the columns ``ids`` (padded), ``n_tokens`` and ``pieces``."""
    doc_tokens = token_ids.value_lengths().to_numpy().astype(np.int64) + 1
    doc_starts = np.cumsum(doc_tokens) - doc_tokens
    tokens = np.insert(
        token_ids.flatten().to_numpy(), np.cumsum(doc_tokens - 1), end_id
    )

    layout = plan_packing(doc_tokens, capacity, max_padding)
    starts, lengths, windows = (
        column[np.lexsort((layout.starts, layout.windows))] for column in layout
    )
    doc_indices = doc_starts.searchsorted(starts, side="right") - 1
    global_offsets = np.cumsum(lengths) - lengths
    offsets = global_offsets - global_offsets[windows.searchsorted(windows)]
    fields = {
        "doc_id": doc_ids.take(doc_indices),
        "start": starts - doc_starts[doc_indices],
        "length": lengths,
        "doc_tokens": doc_tokens[doc_indices],
        "offset": offsets,
    }
    pieces = to_lists(
        pa.StructArray.from_arrays(fields.values(), list(fields)), np.bincount(windows)
    )
    n_tokens = np.bincount(windows, lengths).astype(np.int64)

    spans = np.column_stack([windows, offsets, starts, lengths])
    batch_size = max(TOKENS_PER_BATCH // capacity, 1)
    for first_row in range(0, len(pieces), batch_size):
        rows = slice(first_row, first_row + batch_size)
        padded = np.full((len(n_tokens[rows]), capacity), pad_id, "<u4")
        for window, offset, start, length in spans[
            slice(*windows.searchsorted([first_row, rows.stop]))
        ].tolist():
            padded[window - first_row, offset : offset + length] = tokens[
                start : start + length
            ]
        packed = unflatten_bytes(
            padded.view(np.uint8).ravel(), 4 * capacity * np.arange(len(padded) + 1)
        )
        yield pa.record_batch(
            {
                "ids": packed.cast(pa.binary()),
                "n_tokens": n_tokens[rows],
                "pieces": pieces[rows],
            }
        )
