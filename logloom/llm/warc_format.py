"""Streaming reader and writer for the WARC 1.1 file format.

Both hold at most one payload chunk of a record in memory.
"""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_RECORD_TERMINATOR = b"\r\n\r\n"
_GZIP_WBITS = 31
_GZIP_LEVEL = 4
_MAX_HEADER_LINE_BYTES = 1 << 24


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated or is not valid WARC."""


class RecordWriter:
    """Appends records to a file, each as a separate gzip member to allow random access."""

    def __init__(self, file: BinaryIO):
        self._file = file

    def begin(
        self, fields: Mapping[str, object], http_headers: bytes, payload_bytes: int
    ) -> None:
        """Start a record and write its headers, omitting fields whose value is None."""
        fields = {**fields, "Content-Length": len(http_headers) + payload_bytes}
        lines = (
            f"{name}: {value}\r\n"
            for name, value in fields.items()
            if value is not None
        )
        self._member = zlib.compressobj(_GZIP_LEVEL, wbits=_GZIP_WBITS)
        self.write(f"WARC/1.1\r\n{''.join(lines)}\r\n".encode() + http_headers)

    def write(self, chunk: bytes) -> None:
        self._file.write(self._member.compress(chunk))

    def end(self) -> None:
        self._file.write(
            self._member.compress(_RECORD_TERMINATOR) + self._member.flush()
        )


def read_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Yield one row per payload chunk of each record. An empty payload yields one empty chunk.

    ``digest`` and ``payload_end`` are cumulative, up to and including the current chunk. Only a
    record's last chunk has ``fields`` (the headers, with lowercase names) and ``intact`` (whether
    the payload matches its declared SHA-1). ``intact`` is null for revisit records and for records
    that declare no SHA-1.
    """
    while line := stream.readline(_MAX_HEADER_LINE_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise CorruptArchiveError(f"A record begins with {line[:40]!r}")
        fields = _read_header_fields(stream)
        if not fields.get("content-length", "").isdecimal():
            raise CorruptArchiveError("A record does not state its length")
        payload_bytes = int(fields["content-length"])
        if fields.get("content-type", "").startswith("application/http"):
            payload_bytes -= _skip_http_headers(stream, payload_bytes)

        digest = hashlib.sha1(usedforsecurity=False)
        payload_end = 0
        for chunk_number, offset in enumerate(
            range(0, max(payload_bytes, 1), chunk_bytes)
        ):
            read_size = min(chunk_bytes, payload_bytes - offset)
            data = stream.read(read_size)
            if len(data) < read_size:
                raise CorruptArchiveError(
                    f"The record {fields.get('warc-record-id')} is cut off"
                )
            digest.update(data)
            payload_end += read_size
            yield {
                "record_id": fields.get("warc-record-id"),
                "chunk_number": chunk_number,
                "data": data,
                "payload_end": payload_end,
                "digest": digest.hexdigest(),
                "fields": fields if payload_end == payload_bytes else None,
                "intact": (
                    _verify_digest(fields, digest.digest())
                    if payload_end == payload_bytes
                    else None
                ),
            }


def format_digest(sha1: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value, ``sha1:<base32>``."""
    return f"sha1:{base64.b32encode(sha1).decode()}"


def _verify_digest(fields: Mapping[str, str], sha1: bytes) -> bool | None:
    expected = fields.get("warc-payload-digest", "").lower()
    if fields.get("warc-type") == "revisit" or not expected.startswith("sha1:"):
        return None
    return expected in (format_digest(sha1).lower(), f"sha1:{sha1.hex()}")


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, None
    while (
        line := stream.readline(_MAX_HEADER_LINE_BYTES).decode(errors="replace")
    ).strip():
        if line[0] in " \t" and name:
            fields[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip(" \t\r\n")
    return fields


def _skip_http_headers(stream: BinaryIO, block_bytes: int) -> int:
    """Skip the HTTP status line and headers, and return the number of bytes consumed."""
    skipped = 0
    while skipped < block_bytes:
        line = stream.readline(min(block_bytes - skipped, _MAX_HEADER_LINE_BYTES))
        skipped += len(line)
        if not line.strip():
            break
    return skipped
