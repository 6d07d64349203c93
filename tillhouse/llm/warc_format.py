"""Parsing and serialization of WARC records (ISO 28500) and the HTTP messages inside them."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

Fields = list[tuple[str, str]]

_GZIP_MAGIC = b"\x1f\x8b"
_LINE_FOLDING = re.compile(r"\r?\n[ \t]+")
_HEADER_END = re.compile(rb"\r?\n\r?\n")


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated or is not valid WARC."""


def base32_sha1(payload: bytes) -> str:
    """Return the WARC payload digest (base32 SHA-1) without the ``sha1:`` prefix."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_fields(fields: dict[str, object]) -> str:
    """Format fields as ``name: value`` lines, skipping ``None`` values."""
    return "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )


def serialize_gzip_record(
    fields: dict[str, object], block: bytes, compression_level: int
) -> bytes:
    """Serialize a record as a separate gzip member, so that readers can seek to it."""
    header = f"WARC/1.1\r\n{format_fields(fields)}Content-Length: {len(block)}\r\n\r\n"
    return zlib.compress(
        b"".join([header.encode(), block, b"\r\n\r\n"]), compression_level, wbits=31
    )


def parse_fields(lines: bytes) -> Fields:
    """Parse fields in order, lowercasing names and unfolding continuation lines."""
    split_lines = (
        line.partition(":")
        for line in _LINE_FOLDING.sub(" ", _decode_text(lines)).split("\n")
    )
    return [
        (name.strip().lower(), value.strip(" \t\r"))
        for name, colon, value in split_lines
        if colon
    ]


def parse_http(block: bytes) -> tuple[str, bytes]:
    """Split an HTTP message into its head (start line and headers) and its raw body."""
    separator = _HEADER_END.search(block)
    return (
        (_decode_text(block[: separator.start()]), block[separator.end() :])
        if separator
        else (_decode_text(block), b"")
    )


def parse_records(archive: bytes | memoryview) -> Iterator[tuple[Fields, bytes]]:
    """Lazily yield the fields and content block of each record in a plain or gzipped archive."""
    stream = io.BytesIO(archive)
    if archive[:2] == _GZIP_MAGIC:
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 20)
    try:
        while line := stream.readline():
            if line.strip():
                yield _read_record(line, stream)
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise CorruptArchiveError(str(error)) from error


def _read_record(version_line: bytes, stream: BinaryIO) -> tuple[Fields, bytes]:
    if not version_line.startswith(b"WARC/"):
        raise CorruptArchiveError(f"a record begins with {version_line[:20]!r}")
    lines = []
    while (line := stream.readline()).strip():
        lines.append(line)
    fields = parse_fields(b"".join(lines))
    content_length = dict(fields).get("content-length", "")
    if not content_length.isdecimal():
        raise CorruptArchiveError("a record has no length")
    block = stream.read(int(content_length))
    if len(block) < int(content_length):
        raise CorruptArchiveError("a record is cut short")
    return fields, block


def _decode_text(data: bytes) -> str:
    return data.decode(errors="replace")
