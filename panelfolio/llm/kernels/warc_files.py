"""Streaming WARC I/O: write a task's pages to one archive, and read an archive as record batches."""

import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSystem

from panelfolio.llm.kernels.batches import SLICE_BYTES, slice_texts_by_bytes
from panelfolio.llm.kernels.warc_records import (
    CorruptRange,
    Record,
    as_member,
    serialise_record,
    recover_records,
)

ROWS_PER_BATCH = 4096


def to_arrow_uri(uri: str) -> str:
    """Convert a Hadoop URI for PyArrow, which uses ``s3://`` in place of ``s3a://`` and ``s3n://``."""
    return re.sub("^s3[an]://", "s3://", uri)


def write_archive(batches: Iterator[pa.RecordBatch], uri: str, date: str) -> int:
    """Write rows of :func:`serialise_record` arguments to an archive and return the row count.

    Output goes to a hidden temporary file that is renamed once complete. Retries are idempotent: a retried
    task overwrites the archive with the same records.
    """
    first_batch = next(batches, None)
    if first_batch is None:
        return 0
    fs, path = FileSystem.from_uri(to_arrow_uri(uri))
    directory, _, filename = path.rpartition("/")
    temp_path = f"{directory}/.{filename}.{uuid.uuid4().hex}"
    row_count = 0
    encode = as_member if filename.endswith(".gz") else bytes
    with fs.open_output_stream(temp_path, compression=None) as archive:
        for batch in chain([first_batch], batches):
            row_count += len(batch)
            for chunk in slice_texts_by_bytes(batch["payload"]):
                archive.write(
                    b"".join(
                        encode(serialise_record(date=date, **row))
                        for row in batch[chunk].to_pylist()
                    )
                )
    fs.move(temp_path, path)
    return row_count


def read_split(
    uri: str, start: int, stop: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield the records and corrupt ranges of a file split, holding only one batch in memory at a time."""
    fs, path = FileSystem.from_uri(to_arrow_uri(uri))
    with fs.open_input_file(path) as file:
        entries = recover_records(file, start, stop)
        rows = ({"file": uri, "split": start, **_to_row(entry)} for entry in entries)
        for batch in _batch_rows(rows):
            yield pa.RecordBatch.from_pylist(batch, schema)


def _to_row(entry: Record | CorruptRange) -> dict:
    location = {"offset": entry.start, "length": entry.end - entry.start}
    if isinstance(entry, CorruptRange):
        return {**location, "damage": entry.reason}
    record_type = entry.headers["warc-type"]
    return {
        **location,
        "record_type": record_type,
        "record_id": entry.headers["warc-record-id"],
        "url": entry.headers.get("warc-target-uri"),
        "date": entry.headers.get("warc-date"),
        "refers_to": entry.headers.get("warc-refers-to"),
        "payload": None if record_type == "revisit" else entry.payload,
    }


def _batch_rows(rows: Iterable[dict]) -> Iterator[list[dict]]:
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += len(row.get("payload") or b"") + len(row.get("url") or "")
        if size >= SLICE_BYTES or len(batch) >= ROWS_PER_BATCH:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch
