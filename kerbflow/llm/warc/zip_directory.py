"""List and read ZIP members from the central directory using only range reads."""

import io
import struct
import zlib
from collections.abc import Iterator

import pyarrow as pa

from kerbflow.llm.warc.errors import ArchiveError


class _RecordFormat:
    """The binary format of a fixed-size ZIP record that starts with a signature."""

    def __init__(self, signature: bytes, layout: str):
        self.signature = signature
        self.layout = layout
        self.size = struct.calcsize(layout)

    def unpack(self, data: bytes) -> tuple:
        if len(data) != self.size or not data.startswith(self.signature):
            raise ArchiveError(f"expected the ZIP record {self.signature!r}")
        return struct.unpack(self.layout, data)

    def read(self, file: pa.NativeFile, start: int) -> tuple:
        return self.unpack(read_range(file, start, self.size))


# Signatures, layouts and codes from the ZIP specification. Unused fields are skipped.
_END = _RecordFormat(b"PK\x05\x06", "<4x H 4x H I I H")
_ZIP64_LOCATOR = _RecordFormat(b"PK\x06\x07", "<8x Q 4x")
_ZIP64_END = _RecordFormat(b"PK\x06\x06", "<16x I 12x Q Q Q")
_ENTRY = _RecordFormat(b"PK\x01\x02", "<8x H H 4x I I I H H H 8x I")
_LOCAL_HEADER = _RecordFormat(b"PK\x03\x04", "<26x H H")
STORED, DEFLATED = 0, 8
_ZIP64_FIELD = 1
_IN_ZIP64_FIELD = 0xFFFFFFFF
_MAX_COMMENT = 0xFFFF
_ENCRYPTED_FLAG, _UTF8_FLAG = 1, 1 << 11

_READ_BYTES = 1 << 18


def iter_members(file: pa.NativeFile) -> Iterator[dict]:
    """Yield each member's ``name``, ``method``, ``crc``, and its data's ``start`` and ``size``."""
    entry_count, directory_size, directory_start = _find_directory(file)
    directory = io.BytesIO(read_range(file, directory_start, directory_size))
    for _ in range(entry_count):
        entry = _ENTRY.unpack(directory.read(_ENTRY.size))
        flags, method, crc, size, uncompressed_size, *lengths, header_offset = entry
        name, extra, _ = map(directory.read, lengths)
        if flags & _ENCRYPTED_FLAG:
            raise ArchiveError(f"member {name!r} is encrypted")
        _, size, header_offset = _apply_zip64_extra(
            [uncompressed_size, size, header_offset], extra
        )
        # The local header repeats the name, and its extra field may have a different length.
        local_lengths = _LOCAL_HEADER.read(file, header_offset)
        yield {
            "name": name.decode("utf-8" if flags & _UTF8_FLAG else "cp437", "replace"),
            "method": method,
            "crc": crc,
            "start": header_offset + _LOCAL_HEADER.size + sum(local_lengths),
            "size": size,
        }


def iter_member_lines(file: pa.NativeFile, member: dict) -> Iterator[bytes]:
    """Yield the lines of a stored or deflated member, which may hold concatenated gzip streams."""
    method = member["method"]
    start = member["start"]
    size = member["size"]
    if method not in (STORED, DEFLATED):
        raise ArchiveError(f"compression method {method} is not supported")
    offsets = range(start, start + size, _READ_BYTES)
    chunks = (
        read_range(file, pos, min(_READ_BYTES, start + size - pos)) for pos in offsets
    )
    if method == DEFLATED:
        chunks = map(zlib.decompressobj(-zlib.MAX_WBITS).decompress, chunks)
    partial_line = b""
    for chunk in _decompress_gzip(_verify_crc(chunks, member)):
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def read_range(file: pa.NativeFile, start: int, size: int) -> bytes:
    """Read exactly ``size`` bytes at ``start``, raising if the range is out of bounds."""
    if start < 0 or size < 0 or start + size > file.size():
        raise ArchiveError(f"{size} bytes at {start} lie outside the file")
    return file.read_at(size, start)


def _verify_crc(chunks: Iterator[bytes], member: dict) -> Iterator[bytes]:
    crc = 0
    for chunk in chunks:
        crc = zlib.crc32(chunk, crc)
        yield chunk
    if crc != member["crc"]:
        raise ArchiveError(f"{member['name']} does not have its stated CRC-32")


def _decompress_gzip(chunks: Iterator[bytes]) -> Iterator[bytes]:
    chunk = next(chunks, b"")
    if not chunk.startswith(b"\x1f\x8b"):
        yield chunk
        yield from chunks
        return
    decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
    while chunk is not None:
        yield decompressor.decompress(chunk)
        chunk = decompressor.unused_data or next(chunks, None)
        if decompressor.eof:
            decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)


def _find_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the central directory's entry count, size and start offset."""
    tail_size = min(file.size(), _ZIP64_LOCATOR.size + _END.size + _MAX_COMMENT)
    tail = read_range(file, file.size() - tail_size, tail_size)
    # The comment may also contain the signature, so find the record whose comment ends at EOF.
    pos = max(0, len(tail) - _END.size + 1)
    while (pos := tail.rfind(_END.signature, 0, pos + len(_END.signature) - 1)) >= 0:
        disk_number, *directory, comment_size = _END.unpack(tail[pos : pos + _END.size])
        if pos + _END.size + comment_size == len(tail):
            break
    else:
        raise ArchiveError("no end of a ZIP central directory")
    locator = tail[max(0, pos - _ZIP64_LOCATOR.size) : pos]
    if locator.startswith(_ZIP64_LOCATOR.signature):
        (zip64_end_offset,) = _ZIP64_LOCATOR.unpack(locator)
        disk_number, *directory = _ZIP64_END.read(file, zip64_end_offset)
    if disk_number:
        raise ArchiveError("the archive is split over several files")
    return tuple(directory)


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace values that overflowed 32 bits with those from the ZIP64 extra field."""
    overflow_count = values.count(_IN_ZIP64_FIELD)
    while overflow_count and len(extra) >= 4 + 8 * overflow_count:
        header_id, length = struct.unpack_from("<HH", extra)
        if header_id == _ZIP64_FIELD:
            zip64_values = iter(struct.unpack_from(f"<{overflow_count}Q", extra, 4))
            return [
                next(zip64_values) if value == _IN_ZIP64_FIELD else value
                for value in values
            ]
        extra = extra[4 + length :]
    return values
