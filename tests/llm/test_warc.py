"""Test WARC round trips and the assembly of records into captures. All pages and hosts are synthetic."""

import base64
import gzip
import hashlib
import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from parcelwise.llm import queries
from parcelwise.llm.warc import assemble_captures, read_records, write_archives
from tests.llm.corpus import collect_sorted_by_id, generate_text, with_clashing_columns
from tests.support import create_arrow_table, create_df, read_input_rows

PAGES_SCHEMA = "page_id long, url string, html string"
EDGE_CASE_PAGES = [
    (1, "http://a.example/x?q=1#top", "<p>same</p>"),
    (7, "https://user@b.example:8443", "<p>same</p>"),
    (3, "http://a.example/é \r\nWARC-Type: forged", "<p>same</p>"),
    (4, None, None),
    (-5, "", ""),
    (6, "http://[broken", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00😀"),
    (8, "http://a.example/long", "<b>long</b>" * 500_000),
]


def expected_rows(pages):
    max_id_by_html = {html or "": page_id for page_id, _, html in sorted(pages)}
    for page_id, _, html in sorted(pages):
        payload = (html or "").encode()
        original_id = max_id_by_html[html or ""]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield page_id, len(payload), digest, *(
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )


def record(record_type, record_id, block, *headers):
    content_type = (
        "application/warc-fields"
        if record_type in ("metadata", "warcinfo")
        else "application/http"
    )
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-ID: <urn:{record_id}>",
        *headers,
    ]
    return "\r\n".join(
        [
            *lines,
            f"Content-Type: {content_type}",
            f"Content-Length: {len(block)}",
            "",
            block,
            "",
            "",
        ]
    )


@pytest.mark.parametrize("pages", [EDGE_CASE_PAGES, []])
def test_edge_case_pages_round_trip(spark, tmp_path, pages):
    pq.write_table(create_arrow_table(pages, PAGES_SCHEMA), tmp_path / "pages.parquet")
    rows = collect_sorted_by_id(queries.archived_pages(spark, str(tmp_path)), "page_id")
    assert [tuple(row)[:5] for row in rows] == list(expected_rows(pages))


def test_sample_pages_round_trip(spark, sample_dir):
    pages = [tuple(row.values()) for row in read_input_rows(sample_dir, "pages")]
    rows = collect_sorted_by_id(queries.archived_pages(spark, sample_dir), "page_id")
    assert [tuple(row)[:5] for row in rows] == list(expected_rows(pages))


def test_archives_have_one_gzip_member_per_record_and_can_be_streamed(spark, tmp_path):
    output_dir = tmp_path / "with space"
    pages = [*EDGE_CASE_PAGES, EDGE_CASE_PAGES[0], (None, "http://c.example/", "x")]
    write_archives(
        with_clashing_columns(create_df(spark, pages, PAGES_SCHEMA)),
        str(output_dir),
        min_revisit_bytes=12,
    )
    records = []
    for remaining in (path.read_bytes() for path in output_dir.glob("*.warc.gz")):
        while remaining:
            decompressor = zlib.decompressobj(31)
            records.append(decompressor.decompress(remaining))
            assert decompressor.eof
            remaining = decompressor.unused_data
    assert len(records) == 3 * len(pages)
    assert all(
        raw_record.startswith(b"WARC/1.1\r\n") and raw_record.endswith(b"\r\n\r\n")
        for raw_record in records
    )

    captures = assemble_captures(
        read_records(spark, str(output_dir), max_loaded_bytes=0)
    ).collect()
    assert sorted(bytes(row.response.payload).decode() for row in captures) == sorted(
        html or "" for *_, html in pages
    )
    requests = {
        row.target_uri: (row.request.start_line, row.request.fields["host"])
        for row in captures
    }
    assert requests["http://a.example/x?q=1#top"] == (
        "GET /x?q=1 HTTP/1.1",
        "a.example",
    )
    assert requests["https://user@b.example:8443"] == (
        "GET / HTTP/1.1",
        "b.example:8443",
    )
    with pytest.raises(FileExistsError):
        write_archives(create_df(spark, pages, PAGES_SCHEMA), str(output_dir))


def test_single_partition_is_split_into_size_limited_archives(spark, tmp_path):
    output_dir = tmp_path / "archives"
    pages = [(i, f"http://a.example/{i}", generate_text(i, 50)) for i in range(600)]
    write_archives(
        create_df(spark, pages, PAGES_SCHEMA).coalesce(1),
        str(output_dir),
        archive_bytes=128_000,
    )
    sizes = sorted(path.stat().st_size for path in output_dir.glob("*.warc.gz"))
    assert len(sizes) > 3 and 64_000 < sizes[1] and sizes[-1] <= 128_000
    responses_df = read_records(spark, str(output_dir)).filter(
        "record_type = 'response'"
    )
    rows = responses_df.selectExpr("target_uri", "string(payload)").collect()
    assert sorted(map(tuple, rows)) == sorted(page[1:] for page in pages)


def test_joins_records_across_files_regardless_of_reference_direction(spark, tmp_path):
    plain_records = [
        record("warcinfo", "info", "software: none"),
        record(
            "request", "q1", "GET /1 HTTP/1.1\r\nAccept: a,\r\n b\r\nAccept: c\r\n\r\n"
        ),
        record("metadata", "m2", "via: request", "WARC-Concurrent-To: <urn:q1>"),
        record(
            "revisit", "r2", "HTTP/1.1 304 Same\r\n\r\n", "WARC-Refers-To: <urn:r1>"
        ),
        record(
            "request",
            "lost",
            "GET /lost HTTP/1.1\r\n\r\n",
            "WARC-Concurrent-To: <urn:nothing>",
        ),
    ]
    gzip_records = [
        record(
            "metadata",
            "m1",
            "via: both",
            "WARC-Concurrent-To: <urn:r1>",
            "WARC-Concurrent-To: <urn:q1>",
        ),
        record(
            "response",
            "r1",
            "HTTP/1.1 200 OK\r\n\r\nbody",
            "WARC-Concurrent-To: <urn:q1>",
        ),
        *[
            record(
                "request",
                "q2",
                "GET /2 HTTP/1.1\r\n\r\n",
                "WARC-Concurrent-To: <urn:r2>",
            )
        ]
        * 2,
        record("response", "r3", "HTTP/1.1 404 Gone\n\nalone"),
    ]
    (tmp_path / "a.warc").write_bytes("".join(plain_records).encode())
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress("".join(gzip_records).encode()))
    captures = assemble_captures(read_records(spark, str(tmp_path))).collect()
    complete, revisit, unmatched = sorted(
        captures, key=lambda row: row.response.record_id
    )
    assert (complete.request.fields, complete.response.payload, complete.original) == (
        {"accept": "a, b, c"},
        b"body",
        None,
    )
    assert [entry.fields["via"] for entry in complete.metadata] == ["both", "request"]
    assert (revisit.request.start_line, revisit.original.payload_bytes) == (
        "GET /2 HTTP/1.1",
        4,
    )
    assert (unmatched.request, unmatched.metadata, unmatched.response.payload) == (
        None,
        [],
        b"alone",
    )


def test_truncated_archive_raises(spark, tmp_path):
    # Deliberately truncate the record.
    (tmp_path / "a.warc").write_bytes(
        record("response", "r", "HTTP/1.1 200 OK\r\n\r\nbody").encode()[:-6]
    )
    with pytest.raises(PythonException, match="cut off"):
        read_records(spark, str(tmp_path)).collect()
