"""Web archives: writing pages as WARC, reading records, and assembling them into captures.

A crawler stores one fetch as several records: the response (or a revisit, for a duplicate
payload), the request and some metadata. They reference each other through ``WARC-Concurrent-To``,
in either direction, and may be in different files. ``assemble_captures`` joins them back together.
"""

import gzip
import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    length,
    lit,
    sha2,
    sort_array,
    struct,
    to_json,
    unhex,
)

from tillhouse.llm import warc_format
from tillhouse.llm.batches import (
    SLICE_BYTES,
    Batches,
    Columns,
    map_batches,
    iter_slices,
    text_or_empty,
)
from tillhouse.llm.stages import checkpoint_and_free_shuffles
from tillhouse.llm.warc_format import CorruptArchiveError, Fields

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE_TYPES = ("response", "revisit", "resource")

RECORD_SCHEMA = (
    "record_id string, record_type string, concurrent_to array<string>, refers_to string, "
    "target_uri string, date string, payload_digest string, http_head string, "
    "fields array<struct<name: string, value: string>>, payload_bytes long, payload binary"
)

_EMPTY_GZIP_MEMBER = gzip.compress(b"", mtime=0)
_HOST_AND_PATH = re.compile(r"(?:[^:/?#]+://([^/?#]*))?([^#]*)")
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7F]")


def write_archives(
    pages: DataFrame,
    output_dir: str,
    fetched_at: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 0,
    pages_per_file: int = 2_000,
    compression_level: int = 1,
) -> None:
    """Write each row of ``page_id``, ``url`` and ``html`` as a capture in a new ``output_dir``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    written as a response and the others as revisits. Each page also gets a request, and a metadata
    record with its ``page-id``, its ``payload-bytes`` and, for a revisit, the ``original-page-id``.

    Null html becomes an empty payload, and a null URL becomes ``about:blank``. A page without an id
    is always a response. Duplicate rows produce duplicate records. Each record is gzipped
    separately at ``compression_level``, and the files keep Spark's default text part-file names.
    """
    pages = pages.select(
        col("page_id").cast("long"),
        coalesce(col("url").cast("string"), lit("about:blank")).alias("url"),
        text_or_empty("html").cast("binary").alias("payload"),
    ).withColumn("content", unhex(sha2("payload", 256)))
    # Compare payloads by SHA-256, because SHA-1 is vulnerable to collision attacks.
    originals = (
        pages.filter(
            col("page_id").isNotNull() & (length("payload") >= min_revisit_bytes)
        )
        .groupBy("content")
        .agg(
            F.min(struct("page_id", "url")).alias("original"),
            count("*").alias("copies"),
        )
        .filter("copies > 1")
        .select("content", "original")
    )
    pages_with_original = pages.join(
        checkpoint_and_free_shuffles(originals), "content", "left"
    )

    def serialize_batches(batches: Batches) -> Iterator[Columns]:
        for batch in iter_slices(batches, "payload"):
            yield [
                [
                    _serialize_capture(fetched_at, compression_level, **page)
                    for page in batch.to_pylist()
                ]
            ]

    # Spark's text writer supports every file system and commits a retried task exactly once. It
    # appends a separator to each row, so use NUL to restore the gzip member's trailing zero byte.
    captures = map_batches(
        pages_with_original, serialize_batches, "value binary"
    ).select(col("value").cast("string"))
    writer = captures.write.option("maxRecordsPerFile", pages_per_file)
    writer.text(output_dir, compression="none", lineSep="\0")


def read_records(
    spark: SparkSession, path: str, payloads: bool = True, skip_damaged: bool = False
) -> DataFrame:
    """Read the plain or gzipped archives at ``path`` into a DataFrame with ``RECORD_SCHEMA``.

    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) are computed from the payload as read,
    whether or not it is returned. A revisit has no payload, so its declared digest is used. Each
    task holds one compressed file (under 2 GB) in memory and decompresses it record by record. A
    corrupt file raises or, with ``skip_damaged``, yields the records before the corruption.
    """

    def parse_archive(file_path: str, archive: bytes) -> Iterator[tuple]:
        try:
            yield from (
                _record_to_row(*record, payloads)
                for record in warc_format.parse_records(archive)
            )
        except CorruptArchiveError as error:
            if not skip_damaged:
                raise CorruptArchiveError(f"{file_path}: {error}") from error

    def parse_batches(batches: Batches) -> Iterator[Columns]:
        buffer, buffer_bytes = [], 0
        for batch in batches:
            for file_path, archive in zip(batch["path"], batch["content"]):
                for record in parse_archive(file_path.as_py(), archive.as_py()):
                    buffer.append(record)
                    buffer_bytes += 512 + len(record[-1] or b"")
                    if buffer_bytes >= SLICE_BYTES:
                        yield [*zip(*buffer)]
                        buffer, buffer_bytes = [], 0
        if buffer:
            yield [*zip(*buffer)]

    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return map_batches(files.select("path", "content"), parse_batches, RECORD_SCHEMA)


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per capture: ``capture_id``, ``response``, ``requests`` and ``metadata``.

    ``response`` is the full response, revisit or resource record. The arrays hold the records that
    reference it, are referenced by it, or reference one of its requests, sorted by id. These
    records are deduplicated, but duplicate responses produce duplicate rows. An orphaned request
    or metadata record produces a row with a null ``response``. Other record types, such as
    ``warcinfo``, are dropped.
    """
    is_capture = col("record_type").isin(*CAPTURE_TYPES)
    # Fall back to a content hash for records without an id.
    record_id = coalesce("record_id", sha2(to_json(struct("*")), 256)).alias(
        "record_id"
    )
    records = records.filter(
        is_capture | col("record_type").isin("request", "metadata")
    )
    records = checkpoint_and_free_shuffles(
        records.select(record_id, "record_type", struct("*").alias("record"))
    )
    responses = records.filter(is_capture).select(
        col("record_id").alias("capture_id"), "record"
    )
    auxiliary_records = records.filter(~is_capture).select("record_id", "record")

    linked_records = auxiliary_records.join(
        _map_records_to_captures(responses, auxiliary_records), "record_id", "left"
    )
    records_by_capture = linked_records.groupBy(
        coalesce("capture_id", "record_id").alias("capture_id")
    ).agg(sort_array(collect_set("record")).alias("companions"))

    def filter_by_type(record_type: str) -> Column:
        matching = F.filter(
            "companions", lambda record: record["record_type"] == record_type
        )
        return coalesce(matching, array())

    return responses.join(records_by_capture, "capture_id", "full").select(
        "capture_id",
        col("record").alias("response"),
        filter_by_type("request").alias("requests"),
        filter_by_type("metadata").alias("metadata"),
    )


def get_metadata_field(record: Column, name: str) -> Column:
    """Return the first value of a metadata field, or null. ``name`` must be lowercase."""
    return get(F.filter(record["fields"], lambda field: field["name"] == name), 0)[
        "value"
    ]


def _map_records_to_captures(
    responses: DataFrame, auxiliary_records: DataFrame
) -> DataFrame:
    """Map the ``record_id`` of each request or metadata record to its ``capture_id``."""
    target = explode("record.concurrent_to")
    outgoing_links = responses.select(target.alias("record_id"), "capture_id")
    auxiliary_links = auxiliary_records.select("record_id", target.alias("target"))
    capture_ids = responses.select(col("capture_id").alias("target"))
    incoming_links = auxiliary_links.join(capture_ids, "target", "left_semi").select(
        "record_id", "target"
    )
    direct_links = outgoing_links.union(incoming_links).distinct()
    two_hop_links = auxiliary_links.join(
        direct_links.toDF("target", "capture_id"), "target"
    ).select(direct_links.columns)
    return direct_links.union(two_hop_links).distinct()


def _serialize_capture(
    fetched_at: str,
    compression_level: int,
    content: bytes,
    page_id: int | None,
    url: str,
    payload: bytes,
    original: dict | None,
) -> bytes:
    """Serialize a page as three gzipped records, omitting the trailing zero byte."""
    url = _escape_url(url)
    capture_id, request_id, metadata_id = _record_ids(page_id, url, content)
    capture_fields = {"WARC-Payload-Digest": f"sha1:{warc_format.base32_sha1(payload)}"}
    metadata_fields = {"page-id": page_id, "payload-bytes": len(payload)}
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    is_revisit = original and page_id is not None and page_id > original["page_id"]
    if is_revisit:
        original_url = _escape_url(original["url"])
        payload, metadata_fields["original-page-id"] = b"", original["page_id"]
        capture_fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_ids(original["page_id"], original_url, content)[
                0
            ],
            "WARC-Refers-To-Target-URI": original_url,
            "WARC-Refers-To-Date": fetched_at,
        }

    def serialize_record(
        record_type: str, record_id: str, content_type: str, fields: dict, block: bytes
    ) -> bytes:
        common_fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": fetched_at,
            "WARC-Target-URI": url,
            "Content-Type": content_type,
        }
        return warc_format.serialize_gzip_record(
            common_fields | fields, block, compression_level
        )

    host, path = _HOST_AND_PATH.match(url).groups("")
    response = (
        f"HTTP/1.1 200 OK\r\n{warc_format.format_fields(http_headers)}\r\n".encode()
        + payload
    )
    request = f"GET {path or '/'} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    metadata = warc_format.format_fields(metadata_fields).encode()
    link_fields = {"WARC-Concurrent-To": capture_id}
    record_type = "revisit" if is_revisit else "response"
    members = [
        serialize_record(
            record_type,
            capture_id,
            "application/http; msgtype=response",
            capture_fields,
            response,
        ),
        serialize_record(
            "request",
            request_id,
            "application/http; msgtype=request",
            link_fields,
            request,
        ),
        serialize_record(
            "metadata", metadata_id, "application/warc-fields", link_fields, metadata
        ),
    ]
    # A gzip member ends with the high byte of its uncompressed size, which is zero below 16 MiB.
    if members[-1][-1]:
        members.append(_EMPTY_GZIP_MEMBER)
    return b"".join(members)[:-1]


def _escape_url(url: str) -> str:
    return _INVALID_URI_CHARS.sub(lambda match: quote(match[0]), url)


def _record_ids(page_id: int | None, url: str, content_hash: bytes) -> list[str]:
    """Derive three deterministic UUIDs from a page, so a revisit can reference its original."""
    digest = hashlib.sha256(f"{page_id} {url} ".encode() + content_hash).hexdigest()
    prefix = (
        f"{digest[:8]}-{digest[8:12]}-8{digest[12:15]}-a{digest[15:18]}-{digest[18:29]}"
    )
    return [f"<urn:uuid:{prefix}{suffix}>" for suffix in range(3)]


def _record_to_row(fields: Fields, block: bytes, include_payload: bool) -> tuple:
    headers = dict(fields)
    record_type = headers.get("warc-type")
    content_type = headers.get("content-type", "")
    http_head = None
    metadata_fields = None
    payload = block
    if content_type.startswith("application/http"):
        http_head, payload = warc_format.parse_http(block)
    elif content_type.startswith("application/warc-fields"):
        metadata_fields = warc_format.parse_fields(block)
        payload = b""
    if record_type == "revisit":
        digest = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
    else:
        digest = (
            warc_format.base32_sha1(payload) if record_type in CAPTURE_TYPES else None
        )
    return (
        headers.get("warc-record-id"),
        record_type,
        [value for name, value in fields if name == "warc-concurrent-to"],
        headers.get("warc-refers-to"),
        headers.get("warc-target-uri"),
        headers.get("warc-date"),
        digest,
        http_head,
        metadata_fields,
        len(payload),
        payload if include_payload else None,
    )
