"""Test writing WARC archives and recovering corrupt ones. The pages and the corruption are synthetic."""

import gzip
import hashlib
import io
import random
import tracemalloc

import duckdb
import pyarrow as pa
import pytest

from panelfolio.llm import queries, queries_sql
from panelfolio.llm.kernels import gzip_members
from panelfolio.llm.kernels.warc_files import to_arrow_uri
from panelfolio.llm.kernels.warc_records import (
    CorruptRange,
    Record,
    as_member,
    serialise_record,
    recover_records,
)
from panelfolio.llm.warc import parse_page_id, recover_warc, scan_warc, write_warc
from panelfolio.sources.tables import create_small_table
from tests.llm.corpus import prose, load_sample_rows, with_clashing_columns
from tests.support import assert_same_rows, sample_dir, to_sorted_tuples

PAGE_SCHEMA = "page_id bigint, url string, html string"


def make_record(page_id: int, payload: bytes | None = None) -> bytes:
    payload = prose(page_id, 30).encode() if payload is None else payload
    return serialise_record(
        f"<urn:page:{page_id}>",
        "http://example.org/",
        "2020-01-01T00:00:00Z",
        payload,
        None,
    )


def read_records_and_gaps(content: bytes) -> list[Record | CorruptRange]:
    return list(recover_records(pa.BufferReader(content)))


def extract_payloads(items: list[Record | CorruptRange]) -> list[bytes]:
    return [item.payload for item in items if isinstance(item, Record)]


@pytest.mark.parametrize("pack", [bytes, as_member])
def test_corruption_at_any_offset_preserves_other_records_and_byte_coverage(pack):
    first, middle, last = (pack(make_record(page_id)) for page_id in range(3))
    expected = [prose(page_id, 30).encode() for page_id in range(3)]
    for offset in range(len(middle)):
        flipped = (
            middle[:offset] + bytes([middle[offset] ^ 0x55]) + middle[offset + 1 :]
        )
        for damaged in (flipped, middle[:offset], middle[offset + 1 :]):
            items = read_records_and_gaps(first + damaged + last)
            assert extract_payloads(items) in (expected, expected[::2])
            assert [0, *(item.end for item in items)] == [
                *(item.start for item in items),
                items[-1].end,
            ]
            assert (items[-1].start, items[-1].end) == (
                len(first + damaged),
                len(first + damaged + last),
            )
            assert isinstance(items[1], CorruptRange) or damaged in (flipped, b"")


@pytest.mark.parametrize(
    ("damaged", "reason"),
    [
        (make_record(1, b"abc").replace(b"abc\r\n", b"abd\r\n"), "bad_digest"),
        (make_record(1, b"abc").replace(b"abc\r\n", b"abcd\r\n"), "bad_length"),
        (make_record(1).replace(b"WARC-Type:", b"WARC-Type"), "bad_header"),
        (as_member(make_record(1))[:-8] + bytes(8), "bad_gzip"),
        (as_member(bytes(1 << 20)), "no_record"),
        (random.Random(0).randbytes(40_000), "no_record"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_corrupt_range_reports_failure_reason(damaged, reason):
    corrupt_range, valid_record = read_records_and_gaps(
        damaged + make_record(2, b"good")
    )
    assert (
        corrupt_range == CorruptRange(0, len(damaged), reason)
        and valid_record.payload == b"good"
    )


def test_handles_nested_records_and_multi_record_gzip_members():
    nested = make_record(5) + as_member(make_record(6))
    assert extract_payloads(
        read_records_and_gaps(make_record(1, nested) + make_record(2, b""))
    ) == [nested, b""]
    assert extract_payloads(
        read_records_and_gaps(
            gzip.compress(make_record(1, b"a") + make_record(2, b"b"))
        )
    ) == [b"a", b"b"]


@pytest.mark.parametrize("pack", [bytes, as_member])
def test_split_at_any_offset_matches_unsplit_read(pack):
    content = (
        b"junk"
        + pack(make_record(0))
        + pack(make_record(1))[:90]
        + pack(make_record(2))
        + pack(make_record(3))
        + b"WARC/"
    )
    expected = read_records_and_gaps(content)
    for offset in range(1, len(content)):
        split_results = [
            recover_records(pa.BufferReader(content), *split)
            for split in ((0, offset), (offset, None))
        ]
        assert [*split_results[0], *split_results[1]] == expected


def test_split_scan_ignores_records_embedded_in_payloads(spark, tmp_path):
    padding = prose(0, 200).encode()
    next_record = make_record(2)
    # A fake header at the end of a payload, whose Content-Length extends to the end of the next real record.
    fake_header = b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:decoy>\r\nContent-Length: %d\r\n\r\n"
    archives = {
        "damaged.warc.gz": b"".join(
            as_member(make_record(page_id))[page_id % 4 == 1 :] for page_id in range(12)
        ),
        "decoy.warc": make_record(1, padding + fake_header % len(next_record))
        + next_record
        + make_record(3),
        "nested.warc": make_record(
            1, padding + make_record(7) + as_member(make_record(8)) + make_record(9)
        )
        + make_record(2),
    }
    expected = []
    for name, content in archives.items():
        (tmp_path / name).write_bytes(content)
        for item in read_records_and_gaps(content):
            expected.append(
                (name, item.start, item.end - item.start, getattr(item, "reason", None))
            )
    result_df = scan_warc(spark, str(tmp_path), split_bytes=700)
    result_df = result_df.selectExpr(
        "substring_index(file, '/', -1) AS name", "offset", "length", "damage"
    )
    assert to_sorted_tuples(result_df) == expected and len(expected) == 17


def test_sample_pages_match_reference_sql(spark):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir('sf0.01')}/pages.parquet").create_view(
            "pages"
        )
        expected = connection.sql(queries_sql.ARCHIVED_PAGES_SQL).to_arrow_table()
    assert_same_rows(queries.archived_pages(spark, sample_dir("sf0.01")), expected)


def test_only_large_duplicate_payloads_become_revisits_of_max_page_id(spark, tmp_path):
    large_html, small_html = "é" * 500, "x" * 999
    rows = [
        (page_id, "http://example.org/", large_html if page_id < 300 else small_html)
        for page_id in range(-2, 302)
    ]
    create_small_table(spark, rows, PAGE_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    digests = [
        hashlib.sha1(html.encode()).hexdigest() for html in (large_html, small_html)
    ]
    assert to_sorted_tuples(queries.archived_pages(spark, str(tmp_path))) == [
        *((page_id, 1000, digests[0], "revisit", 299) for page_id in range(-2, 299)),
        (299, 1000, digests[0], "response", None),
        *((page_id, 999, digests[1], "response", None) for page_id in (300, 301)),
    ]


@pytest.mark.parametrize("compress", [True, False])
def test_edge_case_pages_round_trip(spark, tmp_path, compress):
    long_html = prose(0, 300_000)
    url = "http://example.org/é"
    rows = [
        (None, url, long_html),
        (1, None, None),
        (2, url + " \r\nX: y", "\r\n\r\nWARC/1.1\r\n\0"),
    ]
    rows += [
        (3, url, ""),
        (4, url, long_html),
        (4, url, long_html),
        (5, url, long_html),
        (5, url, long_html),
    ]
    output_dir = str(tmp_path / "my archives")
    assert (
        write_warc(
            with_clashing_columns(create_small_table(spark, rows, PAGE_SCHEMA)),
            output_dir,
            compress=compress,
        )
        == 8
    )
    recovered = recover_warc(spark, output_dir)
    pages_df = recovered.records.select(
        parse_page_id("record_id"), "url", recovered.records.payload.cast("string")
    )
    rows[1:3] = (1, "about:blank", ""), (2, url + "%20%0D%0AX:%20y", rows[2][2])
    assert to_sorted_tuples(pages_df) == rows and recovered.gaps.count() == 0
    with pytest.raises(FileExistsError):
        write_warc(create_small_table(spark, rows, PAGE_SCHEMA), output_dir)


def test_corrupt_ranges_are_quarantined_and_logged(spark, tmp_path, caplog):
    members = [as_member(make_record(page_id)) for page_id in range(3)]
    revisit = serialise_record(
        "<urn:page:9>",
        "http://example.org/",
        "2020-01-01T00:00:00Z",
        b"",
        "<urn:page:1>",
    )
    (tmp_path / "a.warc.gz").write_bytes(
        members[0] + members[1][:100] + members[2] + members[0][:50]
    )
    (tmp_path / "b.warc").write_bytes(revisit)
    (tmp_path / "empty.warc").write_bytes(b"")
    recovered = recover_warc(spark, str(tmp_path))
    gap_offsets = len(members[0]), len(members[0]) + 100 + len(members[2])
    assert to_sorted_tuples(recovered.gaps, "offset", "length") == [
        (gap_offsets[0], 100),
        (gap_offsets[1], 50),
    ]
    actual = to_sorted_tuples(
        recovered.records.select(
            parse_page_id("record_id"), recovered.records.payload.isNull()
        )
    )
    assert actual == [(0, False), (2, False), (9, True)]
    assert "Quarantined 150 bytes in 2 gaps" in caplog.text


def test_gzip_member_over_1_gib_is_read_with_bounded_memory():
    payload, compressed = bytes(1 << 20), io.BytesIO()
    with gzip.open(compressed, "wb", compresslevel=1) as archive:
        archive.writelines([make_record(1, payload)] * 1030)
    reader = pa.BufferReader(compressed.getvalue())
    tracemalloc.start()
    n_intact = sum(item.payload == payload for item in recover_records(reader))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_intact == 1030 and peak_bytes < 40 << 20


def test_gzip_member_supports_random_access(monkeypatch):
    monkeypatch.setattr(gzip_members, "BLOCK_BYTES", 100)
    monkeypatch.setattr(gzip_members, "RESUMABLE_BLOCKS", 7)
    rng = random.Random(0)
    content = prose(0, 20_000).encode()[:90_000]
    member = gzip_members.GzipMember(
        pa.BufferReader(b"ab" + as_member(content) + b"cd"), 2
    )
    assert (member.size(), member.end) == (len(content), 2 + len(as_member(content)))
    for offset, length in [
        (rng.randrange(91_000), rng.randrange(900)) for _ in range(300)
    ]:
        assert member.read_at(length, offset) == content[offset : offset + length]


def test_long_urls_and_urls_ending_in_warc_version_round_trip(
    spark, tmp_path, monkeypatch
):
    rows = [
        (1, "http://example.org/WARC/1.1", "a"),
        (2, "u" * (17 << 20), "bb"),
        (3, None, ""),
    ]
    create_small_table(spark, rows, PAGE_SCHEMA).coalesce(1).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    result_df = queries.archived_pages(spark, str(tmp_path))
    assert to_sorted_tuples(result_df, "page_id", "payload_bytes") == [
        (1, 1),
        (2, 2),
        (3, 0),
    ]

    monkeypatch.setattr(queries, "write_warc", lambda *args: write_warc(*args) + 1)
    with pytest.raises(OSError, match="4 records were written .* but 3 were read"):
        queries.archived_pages(spark, str(tmp_path))


def test_reference_reader_parses_all_written_pages(spark, tmp_path):
    write_warc(
        spark.read.parquet(f"{sample_dir('sf0.001')}/pages.parquet"), str(tmp_path)
    )
    actual = []
    for path in tmp_path.glob("*.warc.gz"):
        with gzip.open(path) as archive:
            while archive.readline() == b"WARC/1.1\r\n":
                header_lines = iter(archive.readline, b"\r\n")
                headers = dict(
                    line.decode().rstrip().split(": ", 1) for line in header_lines
                )
                block = archive.read(int(headers["Content-Length"]))
                assert archive.read(4) == b"\r\n\r\n"
                actual.append(
                    (headers["WARC-Record-ID"], block.split(b"\r\n\r\n", 1)[1].decode())
                )
    pages = load_sample_rows("pages", "sf0.001")
    assert sorted(actual) == sorted(
        (f"<urn:page:{page['page_id']}>", page["html"]) for page in pages
    )


@pytest.mark.parametrize("scheme", ["s3", "s3a", "s3n"])
def test_to_arrow_uri_normalises_s3_schemes(scheme):
    assert to_arrow_uri(f"{scheme}://made-up/s3a://x") == "s3://made-up/s3a://x"
    assert (
        to_arrow_uri(f"hdfs://made-up/{scheme}://x") == f"hdfs://made-up/{scheme}://x"
    )


def test_empty_input(spark, tmp_path):
    assert write_warc(create_small_table(spark, [], PAGE_SCHEMA), str(tmp_path)) == 0
    assert recover_warc(spark, str(tmp_path)).records.count() == 0
