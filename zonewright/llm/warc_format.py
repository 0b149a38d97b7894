"""Streaming reader and writer for WARC 1.1 records (ISO 28500). At most one payload chunk is held in memory."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO, NamedTuple

_LINE_END = b"\r\n"
_MAX_HEADER_BYTES = 1 << 24
_GZIP_WBITS = 31


class WarcRecord(NamedTuple):
    """A WARC record. Its content block is ``http_head`` (possibly empty), then ``size`` payload bytes in ``chunks``."""

    fields: Mapping[str, str]
    http_head: bytes
    size: int
    chunks: Iterable[bytes]

    def field(self, name: str) -> str | None:
        """Look up a header field by case-insensitive name, returning None if it is missing."""
        return next(
            (
                value
                for key, value in self.fields.items()
                if key.lower() == name.lower()
            ),
            None,
        )


def write_record(stream: BinaryIO, record: WarcRecord, gzip_level: int) -> None:
    """Write a record as a separate gzip member, so that readers can seek to any record."""
    lines = [
        f"{name}: {value}"
        for name, value in record.fields.items()
        if name.lower() != "content-length"
    ]
    lines = [
        "WARC/1.1",
        *lines,
        f"Content-Length: {len(record.http_head) + record.size}",
        "",
        "",
    ]
    header = _LINE_END.join(
        line.replace("\r", "%0D").replace("\n", "%0A").encode() for line in lines
    )
    compressor = zlib.compressobj(gzip_level, wbits=_GZIP_WBITS)
    bytes_written = 0
    stream.write(compressor.compress(header + record.http_head))
    for chunk in record.chunks:
        stream.write(compressor.compress(chunk))
        bytes_written += len(chunk)
    if bytes_written != record.size:
        raise ValueError(
            f"record {record.field('WARC-Record-ID')} has {bytes_written} bytes instead of {record.size}"
        )
    stream.write(compressor.compress(2 * _LINE_END) + compressor.flush())


def _read_header(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the next blank line, consuming at most ``max_bytes``."""
    lines = []
    while line := stream.readline(max_bytes):
        lines.append(line)
        max_bytes -= len(line)
        if not line.strip():
            break
    return b"".join(lines)


def _parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse header fields, unfolding continuation lines and joining the values of repeated fields with commas."""
    fields, canonical_names, name = {}, {}, None
    for line in header.decode(errors="replace").split("\n"):
        if line[:1] in (" ", "\t") and name:
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        elif ":" in line:
            name, value = (part.strip() for part in line.split(":", 1))
            name = canonical_names.setdefault(name.lower(), name)
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _read_chunks(
    stream: BinaryIO, payload_bytes: int, chunk_bytes: int
) -> Iterator[bytes]:
    for offset in range(0, max(payload_bytes, 1), chunk_bytes):
        chunk = stream.read(expected_bytes := min(chunk_bytes, payload_bytes - offset))
        if len(chunk) < expected_bytes:
            raise ValueError("the archive ends within a record")
        yield chunk


def read_stream(stream: BinaryIO, chunk_bytes: int) -> Iterator[WarcRecord]:
    """Yield an archive's records, each with at least one chunk. Raise ``ValueError`` if the archive is corrupt.

    A record's chunks are only readable until the iterator advances to the next record.
    """
    while line := stream.readline(_MAX_HEADER_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record but found {line[:40]!r}")
        record = WarcRecord(
            _parse_header_fields(_read_header(stream, _MAX_HEADER_BYTES)), b"", 0, ()
        )
        if not (content_length := record.field("Content-Length") or "").isdecimal():
            raise ValueError("a record does not state its length")
        is_http = (record.field("Content-Type") or "").startswith("application/http")
        http_head = (
            _read_header(stream, min(int(content_length), _MAX_HEADER_BYTES))
            if is_http
            else b""
        )
        payload_bytes = int(content_length) - len(http_head)
        chunks = _read_chunks(stream, payload_bytes, chunk_bytes)
        yield WarcRecord(record.fields, http_head, payload_bytes, chunks)
        for _ in chunks:
            pass
