"""WARC record framing (ISO 28500) for single-pass sequential streams."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

from tillstar.errors import TillstarError

RECORD_END = b"\r\n\r\n"
_READ_CHUNK_BYTES = 1 << 20
_MAX_HEADER_BYTES = 1 << 26
_GZIP_WBITS = 16 + zlib.MAX_WBITS


class MalformedArchiveError(TillstarError):
    """Raised when a file is not a sequence of complete WARC records."""


@dataclass(frozen=True)
class RecordHeader:
    """A record's raw header bytes and its parsed fields, keyed by lowercase name."""

    raw: bytes
    fields: Mapping[str, str]

    @property
    def block_bytes(self) -> int:
        return int(self.fields["content-length"])


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a complete WARC record, omitting fields whose value is None."""
    header_fields = {**fields, "Content-Length": len(block)}
    lines = [
        f"{name}: {value}\r\n"
        for name, value in header_fields.items()
        if value is not None
    ]
    return f"WARC/1.1\r\n{''.join(lines)}\r\n".encode() + block + RECORD_END


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse WARC or HTTP header fields, skipping the start line and joining folded lines."""
    fields, name = {}, None
    for line in header.decode(errors="replace").split("\n")[1:]:
        if name and line.startswith((" ", "\t")):
            fields[name] += f" {line.strip()}"
        elif ":" in line:
            name, value = line.split(":", 1)
            fields[name := name.strip().lower()] = value.strip()
    return fields


def read_header(stream: BinaryIO) -> RecordHeader | None:
    """Read the next record header, leaving the stream at its content block. Return None at EOF."""
    while (line := stream.readline(_MAX_HEADER_BYTES)) in (b"\r\n", b"\n"):
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise MalformedArchiveError(f"A record starts with {line[:20]!r}")
    raw = bytearray(line)
    while line not in (b"\r\n", b"\n"):
        line = stream.readline(_MAX_HEADER_BYTES - len(raw))
        if not line:
            raise MalformedArchiveError("A record's head does not end")
        raw += line
    header = RecordHeader(bytes(raw), parse_fields(raw))
    if not header.fields.get("content-length", "").isdecimal():
        raise MalformedArchiveError("A record has no valid Content-Length")
    return header


def read_block(stream: BinaryIO, header: RecordHeader) -> Iterator[bytes]:
    """Yield the content block that follows a header, in chunks of bounded size."""
    remaining = header.block_bytes
    while remaining:
        chunk = stream.read(min(remaining, _READ_CHUNK_BYTES))
        if not chunk:
            raise MalformedArchiveError("A record's block is cut short")
        remaining -= len(chunk)
        yield chunk


def write_gzip_member(
    stream: BinaryIO, chunks: Iterable[bytes], compression_level: int
) -> int:
    """Write the chunks as one gzip member and return its compressed length."""
    compressor = zlib.compressobj(compression_level, wbits=_GZIP_WBITS)
    length = sum(stream.write(compressor.compress(chunk)) for chunk in chunks)
    return length + stream.write(compressor.flush())
