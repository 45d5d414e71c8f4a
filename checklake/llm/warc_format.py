"""Encode and decode WARC 1.1 records (ISO 28500). Each is written as a separate gzip member."""

from __future__ import annotations

import zlib
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from typing import BinaryIO

GZIP_LEVEL, GZIP_WINDOW_BITS = 3, 31
MAX_HEADER_LINE = 1 << 20

HeaderFields = dict[str, list[str]]


class DamagedArchive(ValueError):
    """Raised when an archive is truncated or has unexpected data where a record should start."""


def compute_payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, as used in WARC headers."""
    return b32encode(sha1(payload).digest()).decode()


def encode_record(fields: dict[str, object], block: bytes) -> bytes:
    """Serialize and gzip a record, omitting header fields whose value is None."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    header = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
    return zlib.compress(
        b"".join((header, block, b"\r\n\r\n")), GZIP_LEVEL, GZIP_WINDOW_BITS
    )


def decode_records(stream: BinaryIO) -> Iterator[tuple[HeaderFields, bytes]]:
    """Yield the header fields and content block of each record in an uncompressed stream.

    Field names are lowercased. Blocks are read by `Content-Length`, so they can safely contain text
    that looks like a record.
    """
    while line := stream.readline(MAX_HEADER_LINE):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise DamagedArchive(f"expected a record, found {line[:40]!r}")
        fields = _read_header_fields(stream)
        length = fields.get("content-length", [""])[0]
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise DamagedArchive(f"record {fields.get('warc-record-id')} is incomplete")
        yield fields, block


def parse_http_message(block: bytes) -> tuple[str, int | None, bytes]:
    """Split an HTTP message into its head, status code (None unless it is a response) and body."""
    head, separator, body = block.partition(b"\r\n\r\n")
    if not separator:
        head, _, body = block.partition(b"\n\n")
    tokens = head[:64].split()
    has_status = (
        len(tokens) > 1 and tokens[0].startswith(b"HTTP/") and tokens[1][:3].isdigit()
    )
    return (
        head.decode(errors="replace"),
        int(tokens[1][:3]) if has_status else None,
        body,
    )


def _read_header_fields(stream: BinaryIO) -> HeaderFields:
    fields: HeaderFields = {}
    values: list[str] = []
    while (
        line := stream.readline(MAX_HEADER_LINE).decode(errors="replace").rstrip("\r\n")
    ):
        if line[0] in " \t" and values:
            values[-1] = f"{values[-1]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            values = fields.setdefault(name.strip().lower(), [])
            values.append(value.strip())
    return fields
