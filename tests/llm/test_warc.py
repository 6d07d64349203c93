"""Test WARC write/read round trips and the assembly of records into captures.

All pages, URLs and archives here are synthetic test data.
"""

import base64
import gzip
import hashlib
import zlib

import pytest
from pyspark.errors import PythonException

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_rows,
    write_input_table,
    with_conflicting_columns,
)
from tillhouse.llm import plans, warc
from tillhouse.sources.literals import create_literal_df

PAGE_SCHEMA = "page_id long, url string, html string"
ROWS = [
    *(
        (page_id, f"http://example.org/{page_id}", html)
        for page_id, html in EDGE_CASE_ROWS
    ),
    (3, None, "<p>same</p>"),
    (1, "http://example.org/a b\r\nWARC-Type: x", "<p>same</p>"),
    (2, "", "<p>same</p>"),
    (None, "http://example.org/é#top", "<p>same</p>"),
    (4, "http://example.org", "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"),
]


def make_warc_record(
    record_type: str, record_id: str, *concurrent_ids: str, block: bytes = b""
) -> bytes:
    content_type = (
        "application/warc-fields" if record_type == "metadata" else "application/http"
    )
    concurrent_headers = "".join(
        f"WARC-Concurrent-To:\r\n <{other_id}>\r\n" for other_id in concurrent_ids
    )
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Record-ID: <{record_id}>\r\n{concurrent_headers}"
    header += f"Content-Type: {content_type}\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def test_captures_plan_classifies_pages_as_response_or_revisit(spark, tmp_path):
    expected = []
    for page_id, _, html in ROWS:
        payload = (html or "").encode()
        matching_ids = [
            n
            for n, _, other_html in ROWS
            if n is not None and (other_html or "") == (html or "")
        ]
        original_id = (
            min(matching_ids)
            if page_id is not None and min(matching_ids) < page_id
            else None
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append(
            (
                page_id,
                len(payload),
                digest,
                "revisit" if original_id else "response",
                original_id,
            )
        )
    pages_df = with_conflicting_columns(
        create_literal_df(spark, ROWS, PAGE_SCHEMA), "payload", "content", "original"
    )
    captures = plans.warc_captures(
        spark, write_input_table(pages_df, tmp_path, "pages")
    ).collect()
    assert sort_rows(row[:5] for row in captures) == sort_rows(expected)


def test_archives_use_one_gzip_member_per_record_and_preserve_payloads(spark, tmp_path):
    archive_dir = tmp_path / "archives"
    pages_df = create_literal_df(spark, ROWS, PAGE_SCHEMA)
    warc.write_archives(
        pages_df, str(archive_dir), min_revisit_bytes=5, pages_per_file=4
    )
    member_count = 0
    for data in (file.read_bytes() for file in archive_dir.glob("part-*")):
        while data:
            decompressor = zlib.decompressobj(31)
            record = decompressor.decompress(data)
            assert (
                decompressor.eof
                and record.startswith(b"WARC/1.1\r\n")
                and record.endswith(b"\r\n\r\n")
            )
            data = decompressor.unused_data
            member_count = member_count + 1
    assert member_count == 3 * len(ROWS)

    captures = warc.assemble_captures(
        warc.read_records(spark, str(archive_dir))
    ).collect()
    assert all(len(row.requests) == len(row.metadata) == 1 for row in captures)
    assert sum(row.response.record_type == "revisit" for row in captures) == 2
    payloads = {row.capture_id: row.response.payload for row in captures}
    restored = [payloads[row.response.refers_to or row.capture_id] for row in captures]
    assert sorted(restored) == sorted((html or "").encode() for *_, html in ROWS)


def test_records_are_joined_in_either_direction_and_across_files(spark, tmp_path):
    first_records = [
        make_warc_record("warcinfo", "info"),
        make_warc_record("response", "a", block=b"HTTP/1.1 200 OK\r\n\r\nbody"),
        make_warc_record("request", "b-request"),
        make_warc_record(
            "metadata", "b-notes", "b-request", block=b"outlink: x\r\noutlink: y\r\n"
        ),
        make_warc_record("request", "a-request", "a"),
        make_warc_record("metadata", "shared-notes", "a", "c"),
    ]
    second_records = [
        make_warc_record("request", "a-request", "a"),
        make_warc_record("response", "b", "b-request"),
        make_warc_record("revisit", "c"),
        make_warc_record("response", "alone"),
        make_warc_record("request", "unanswered", "lost"),
    ]
    (tmp_path / "first.warc").write_bytes(b"".join(first_records))
    (tmp_path / "second.warc.gz").write_bytes(
        b"".join(map(gzip.compress, second_records))
    )
    captures_df = warc.assemble_captures(warc.read_records(spark, str(tmp_path)))
    columns = (
        "capture_id",
        "response.payload",
        "requests.record_id",
        "metadata.fields",
    )
    assert sort_rows(captures_df.select(*columns)) == [
        ("<a>", b"body", ["<a-request>"], [[]]),
        ("<alone>", b"", [], []),
        ("<b>", b"", ["<b-request>"], [[("outlink", "x"), ("outlink", "y")]]),
        ("<c>", b"", [], [[]]),
        ("<unanswered>", None, ["<unanswered>"], []),
    ]


def test_truncated_archive_raises_unless_damaged_records_are_skipped(spark, tmp_path):
    # Deliberately truncate the second record.
    truncated = (
        make_warc_record("response", "a")
        + make_warc_record("response", "b", block=b"x" * 99)[:-50]
    )
    (tmp_path / "cut.warc").write_bytes(truncated)
    with pytest.raises(PythonException, match="cut.warc: a record is cut short"):
        warc.read_records(spark, str(tmp_path)).collect()
    intact_df = warc.read_records(spark, str(tmp_path), skip_damaged=True)
    assert sort_rows(intact_df.select("record_id")) == [("<a>",)]


def test_empty_input_returns_no_captures(spark, tmp_path):
    data_dir = write_input_table(
        create_literal_df(spark, [], PAGE_SCHEMA), tmp_path, "pages"
    )
    assert plans.warc_captures(spark, data_dir).collect() == []
