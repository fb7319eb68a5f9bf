"""Serialise WARC 1.1 records and recover valid records from files that may be corrupt."""

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from itertools import chain, islice
from urllib.parse import quote

import pyarrow as pa

from panelfolio.llm.kernels.gzip_members import CHUNK_BYTES, GzipMember

GZIP_MAGIC = b"\x1f\x8b\x08"
VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
RECORD_START = re.compile(re.escape(GZIP_MAGIC) + b"|" + VERSION_LINE.pattern)
BLANK_LINE = b"\r\n\r\n"
HEADER_END = re.compile(BLANK_LINE + b"|\r\n" + VERSION_LINE.pattern)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

COMPRESSION_LEVEL = 4
# Maximum size of a single value in a Spark row.
MAX_FIELD_VALUE_BYTES = (1 << 31) - 1

Readable = pa.NativeFile | GzipMember


class CorruptRecordError(ValueError):
    """Raised when a record fails validation. The message names the failed check."""


@dataclass(frozen=True)
class Record:
    """A valid record, with the file byte range of the record or of its enclosing gzip member."""

    start: int
    end: int
    headers: Mapping[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block, with any HTTP headers removed."""
        is_http = self.headers.get("content-type", "").startswith("application/http")
        return self.block.partition(BLANK_LINE)[2] if is_http else self.block

    @property
    def holds_whole_payload(self) -> bool:
        """Whether the record has its full payload: it is not a revisit, truncated, segmented or chunked."""
        partial_headers = self.headers.keys() & {
            "warc-truncated",
            "warc-segment-number",
        }
        is_chunked = b"chunked" in self.block[: self.block.find(BLANK_LINE) + 1].lower()
        return not (
            partial_headers or is_chunked or self.headers["warc-type"] == "revisit"
        )


@dataclass(frozen=True)
class CorruptRange:
    """A byte range with no valid record, and the name of the check that failed at its start."""

    start: int
    end: int
    reason: str


def serialise_record(
    record_id: str, url: str, date: str, payload: bytes, refers_to: str | None
) -> bytes:
    """Serialise a response record or, if ``refers_to`` is set, a revisit record that omits the payload."""
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    block = http_header.encode() + BLANK_LINE + (b"" if refers_to else payload)
    headers = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url
        ),
        **(
            {"WARC-Refers-To": refers_to, "WARC-Profile": REVISIT_PROFILE}
            if refers_to
            else {}
        ),
        "WARC-Payload-Digest": _format_digest(payload),
        "WARC-Block-Digest": _format_digest(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
    return "\r\n".join(lines).encode() + BLANK_LINE + block + BLANK_LINE


def as_member(record: bytes) -> bytes:
    """Compress a record as its own gzip member, so that corruption in it does not affect other records."""
    return gzip.compress(record, COMPRESSION_LEVEL, mtime=0)


def recover_records(
    file: Readable, start: int = 0, stop: int | None = None, inflate: bool = True
) -> Iterator[Record | CorruptRange]:
    """Yield every valid record and the corrupt ranges between them, which together cover the whole file.

    After a validation failure, reading resumes at the next gzip member or version line that passes all
    checks. A split from ``start`` to ``stop`` yields the records that begin in it and the corrupt ranges that
    follow them, so any bytes before its first record belong to earlier splits.
    """
    size = file.size()
    stop = size if stop is None else min(stop, size)
    position = start
    corrupt_start = None
    reason = ""
    is_synced = start == 0
    while position < (scan_limit := size if is_synced else stop):
        try:
            if inflate and file.read_at(len(GZIP_MAGIC), position) == GZIP_MAGIC:
                entries, end = _read_member_at(file, position)
            else:
                entries = [_read_record_at(file, position)]
                end = entries[0].end
        except CorruptRecordError as error:
            if is_synced and corrupt_start is None:
                corrupt_start, reason = position, str(error)
            position = _find_pattern(file, RECORD_START, position + 1, scan_limit)
            continue
        if corrupt_start is not None:
            yield CorruptRange(corrupt_start, position, reason)
        if position >= stop:
            return
        yield from entries
        position = end
        corrupt_start = None
        is_synced = True
    if corrupt_start is not None:
        yield CorruptRange(corrupt_start, size, reason)


def _read_member_at(
    file: pa.NativeFile, start: int
) -> tuple[Iterator[Record | CorruptRange], int]:
    """Validate a gzip member's length and CRC, then return an iterator of its entries and its end offset."""
    try:
        member = GzipMember(file, start)
    except EOFError as error:
        raise CorruptRecordError("truncated") from error
    except zlib.error as error:
        raise CorruptRecordError("bad_gzip") from error
    entries = recover_records(member, inflate=False)
    # Corrupt ranges are never consecutive, so if the member has a record, one is in the first two entries.
    peeked = list(islice(entries, 2))
    if not any(isinstance(entry, Record) for entry in peeked):
        raise CorruptRecordError(peeked[0].reason if peeked else "no_record")
    return (
        replace(entry, start=start, end=member.end) for entry in chain(peeked, entries)
    ), member.end


def _read_record_at(file: Readable, start: int) -> Record:
    if not VERSION_LINE.match(file.read_at(16, start)):
        raise CorruptRecordError("no_record")
    header_end = _find_pattern(file, HEADER_END, start, file.size())
    if file.read_at(len(BLANK_LINE), header_end) != BLANK_LINE:
        raise CorruptRecordError("truncated")
    raw_header = file.read_at(header_end - start, start)
    # A version line at the end of a header value starts the next record if a complete header follows it.
    *leading_parts, last_part = VERSION_LINE.split(raw_header)
    headers = _parse_headers(raw_header.partition(b"\r\n")[2])
    if headers is None or len(leading_parts) > 1 and _parse_headers(last_part):
        raise CorruptRecordError("bad_header")
    length = int(headers["content-length"])
    block_start = header_end + len(BLANK_LINE)
    end = block_start + length + len(BLANK_LINE)
    if (
        end > file.size()
        or file.read_at(len(BLANK_LINE), block_start + length) != BLANK_LINE
    ):
        raise CorruptRecordError("bad_length")
    if length > MAX_FIELD_VALUE_BYTES:
        raise CorruptRecordError("too_large")
    record = Record(start, end, headers, file.read_at(length, block_start))
    _verify_digest(headers.get("warc-block-digest", ""), record.block)
    if record.holds_whole_payload:
        _verify_digest(headers.get("warc-payload-digest", ""), record.payload)
    return record


def _parse_headers(lines: bytes) -> dict[str, str] | None:
    """Parse the header fields after a version line. Return ``None`` if they are malformed or incomplete."""
    unfolded = re.sub(r"\r\n[ \t]+", " ", lines.decode(errors="replace"))
    fields = [line.partition(":") for line in unfolded.split("\r\n")]
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    is_complete = (
        all(colon for _, colon, _ in fields)
        and {"warc-type", "warc-record-id"} <= headers.keys()
    )
    return (
        headers
        if is_complete
        and re.fullmatch("[0-9]{1,18}", headers.get("content-length", ""))
        else None
    )


def _find_pattern(file: Readable, pattern: re.Pattern, start: int, stop: int) -> int:
    """Return the offset of a short pattern's first match in ``[start, stop)``, or ``stop`` if none."""
    for position in range(start, stop, CHUNK_BYTES):
        if match := pattern.search(file.read_at(CHUNK_BYTES + 16, position)):
            return min(position + match.start(), stop)
    return stop


def _format_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _verify_digest(digest_header: str, content: bytes) -> None:
    algorithm, _, expected = digest_header.lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        if expected.rstrip("=") not in (
            digest.hex(),
            base64.b32encode(digest).decode().lower().rstrip("="),
        ):
            raise CorruptRecordError("bad_digest")
