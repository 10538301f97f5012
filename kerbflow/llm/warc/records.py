"""Serialise and parse individual WARC 1.1 records."""

import base64
import hashlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

from kerbflow.llm.warc.errors import ArchiveError

PAGE_ID_FIELD = "WARC-Page-ID"


def format_sha1_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in WARC header format."""
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def serialise_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a WARC record, omitting null header fields."""
    header_fields = {**fields, "Content-Length": len(block)}.items()
    header = "".join(
        f"{name}: {value}\r\n" for name, value in header_fields if value is not None
    )
    return b"".join([b"WARC/1.1\r\n", header.encode(), b"\r\n", block, b"\r\n\r\n"])


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(fields, payload)`` per record of an uncompressed stream, lowercasing field names."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ArchiveError(f"expected a WARC record, not {line[:20]!r}")
        fields = _parse_fields(stream)
        size = fields.get("content-length", "")
        if not size.isdecimal() or len(block := stream.read(int(size))) != int(size):
            raise ArchiveError("a record is cut short or does not state its length")
        is_http = fields.get("content-type", "").startswith("application/http")
        yield fields, block.partition(b"\r\n\r\n")[2] if is_http else block


def _parse_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, None
    while line := stream.readline().rstrip(b"\r\n").decode("utf-8", "replace"):
        if name and line[0] in " \t":
            fields[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip(" \t")
    return fields
