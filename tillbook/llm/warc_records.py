"""Read individual WARC records by byte offset from uncompressed or per-record gzipped files."""

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

_MAGIC, _GZIP_MAGIC = b"WARC/1.", b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
# Cap the line count to avoid quadratic scan time on payloads full of header-like text.
_HEADER_LINES = re.compile(
    rb"WARC/1\.[0-9]+\r\n(?:(?:[!-9;-~]++:|[ \t])[^\r\n]*+\r\n){0,500}+"
)
_CONTENT_LENGTH = re.compile(rb"\r\ncontent-length:[ \t]*([0-9]{1,18})[ \t]*\r\n", re.I)
_HEADER_CONTINUATION = re.compile(r"\r\n[ \t]+")

_STEP_BYTES = 4096


class Record(NamedTuple):
    """A record's header fields keyed by lowercase name, content block, and next record offset."""

    fields: dict[str, str]
    block: bytes
    successor: int


class Extent:
    """A buffered byte range of an archive. Reads past the buffer fall back to the file."""

    def __init__(self, file: pa.NativeFile, start: int, end: int, gzipped: bool):
        self._file = file
        self._start = start
        self._end = end
        self._gzipped = gzipped
        self._size = file.size()
        self._data = file.read_at(min(end + _STEP_BYTES, self._size) - start, start)

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield the start and end offsets of candidate records, including any inside a payload."""
        magic = _GZIP_MAGIC if self._gzipped else _MAGIC
        position = -1
        while (
            0
            <= (position := self._data.find(magic, position + 1))
            < self._end - self._start
        ):
            if successor := self._successor(self._start + position):
                yield self._start + position, successor

    def record(self, offset: int) -> Record | None:
        """Parse the record at ``offset``, or return None if no complete record starts there."""
        if self._gzipped:
            data, successor = self._inflate(offset)
        else:
            successor = self._successor(offset)
            data = self._read(offset, successor - offset) if successor else b""
        if len(data) != _parse_record_size(data):
            return None
        header = _HEADER_LINES.match(data)
        lines = _HEADER_CONTINUATION.sub(" ", header[0].decode(errors="replace")).split(
            "\r\n"
        )[1:-1]
        parts = (line.partition(":") for line in lines)
        fields = {name.lower(): value.strip(" \t") for name, _, value in parts}
        return Record(fields, data[header.end() + 2 : -len(_BLANK_LINE)], successor)

    def _read(self, offset: int, num_bytes: int) -> bytes:
        num_bytes = max(0, min(num_bytes, self._size - offset))
        position = offset - self._start
        if not num_bytes or position + num_bytes <= len(self._data):
            return self._data[position : position + num_bytes]
        return self._file.read_at(num_bytes, offset)

    def _successor(self, offset: int) -> int | None:
        if self._gzipped:
            return self._inflate(offset)[1]
        if not (record_size := _parse_record_size(self._header(offset))):
            return None
        terminator = self._read(
            offset + record_size - len(_BLANK_LINE), len(_BLANK_LINE)
        )
        return offset + record_size if terminator == _BLANK_LINE else None

    def _header(self, offset: int) -> bytes:
        """Read a header of any size, including its blank line. Return empty bytes if malformed."""
        read_size = _STEP_BYTES
        while header := _HEADER_LINES.match(data := self._read(offset, read_size)):
            if data.startswith(b"\r\n", header.end()):
                return data[: header.end() + 2]
            if len(data) < read_size or b"\n" in data[header.end() :]:
                break
            read_size *= 2
        return b""

    def _inflate(self, offset: int) -> tuple[bytes, int | None]:
        """Return a gzip member's content and end offset. Abort early if it is not one record."""
        decompressor = zlib.decompressobj(wbits=31)
        data = bytearray()
        record_size = None
        while not decompressor.eof:
            compressed = self._read(offset, _STEP_BYTES)
            offset += len(compressed)
            try:
                data += decompressor.decompress(compressed)
            except zlib.error:
                return b"", None
            record_size = record_size or _parse_record_size(data)
            is_oversized = record_size is not None and len(data) > record_size
            if (
                is_oversized
                or not compressed
                or not _MAGIC.startswith(data[: len(_MAGIC)])
            ):
                return b"", None
        return bytes(data), offset - len(decompressor.unused_data)


def extract_payload(record: Record) -> bytes:
    """Return the record's content block, stripping the HTTP header if it is an HTTP message."""
    if record.fields.get("content-type", "").lower().startswith("application/http"):
        return record.block.partition(_BLANK_LINE)[2]
    return record.block


def _parse_record_size(data: bytes | bytearray) -> int | None:
    """Return the record size in bytes, or None unless ``data`` starts with a complete header."""
    header = _HEADER_LINES.match(data)
    length_match = (
        header
        and data.startswith(b"\r\n", header.end())
        and _CONTENT_LENGTH.search(header[0])
    )
    return (
        header.end() + 2 + int(length_match[1]) + len(_BLANK_LINE)
        if length_match
        else None
    )
