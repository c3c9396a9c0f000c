"""Byte-level handling of WARC 1.1 records, their gzip members and their embedded HTTP responses."""

import re
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator, Mapping
from hashlib import sha1
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

# Every record starts with this prefix, followed by the minor version digit.
RECORD_MARK = b"WARC/1."

# Internal field holding the reason a record is incomplete. It cannot collide with a header name.
DAMAGE = ":damage"

_MEMBER_MARK = b"\x1f\x8b\x08"
_READ_BYTES = 2**14

# A member's decompressed data is buffered until its checksum passes, unless it exceeds this size.
_HELD_BYTES = 2**24

_LINE_END = b"\r\n"
_BLANK_LINE = b"\r\n\r\n"
_HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)
_CONTROL = re.compile(r"[\x00-\x1f\x7f]")
_CHUNKED = re.compile(rb"\r\ntransfer-encoding:[^\r]*chunked", re.IGNORECASE)
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r]*)?\r\n")


class CorruptRecordError(ValueError):
    """Raised when a record cannot be decoded; the message gives the reason."""


class WarcRecord(NamedTuple):
    """A record's header ``fields``, keyed by lowercase name, and its content ``block``."""

    fields: dict[str, str]
    block: bytes

    def number(self, name: str) -> int | None:
        """Parse a field as a signed 64-bit integer, or return None if it is missing or invalid."""
        value = self.fields.get(name, "")
        digits = value.removeprefix("-")
        is_int64 = (
            digits.isdecimal() and len(digits) < 20 and -(2**63) <= int(value) < 2**63
        )
        return int(value) if is_int64 else None


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, as used in WARC headers."""
    return b32encode(sha1(payload).digest()).decode()


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting null fields and percent-encoding header control characters."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    if _CONTROL.search("".join(lines)):
        lines = [_CONTROL.sub(lambda match: quote(match[0]), line) for line in lines]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join((header.encode(), _BLANK_LINE, block, _BLANK_LINE))


def decompress_members(file: BinaryIO) -> Iterator[bytes | CorruptRecordError]:
    """Decompress gzip members in chunks, yielding a ``CorruptRecordError`` wherever data is lost.

    After a corrupt member, reading resumes at the next valid one.
    """
    data, resyncing = b"", False
    while data := data or file.read(_READ_BYTES):
        start = file.tell() - len(data)
        decompressor = zlib.decompressobj(31)
        buffer = bytearray()
        reason = "archive cut short"
        try:
            while not decompressor.eof and (data := data or file.read(_READ_BYTES)):
                if len(buffer) > _HELD_BYTES:
                    yield bytes(buffer)
                    buffer, resyncing = bytearray(), False
                buffer += decompressor.decompress(data)
                data = decompressor.unused_data
        except zlib.error:
            buffer, reason = b"", "broken gzip member"
        if decompressor.eof or not resyncing:
            yield bytes(buffer)
        if not decompressor.eof:
            if not resyncing:
                yield CorruptRecordError(reason)
            data = _read_from_next_member(file, start + 1)
        resyncing = not decompressor.eof


def decode_records(
    pieces: Iterable[bytes | CorruptRecordError],
) -> Iterator[WarcRecord]:
    """Parse records from decompressed chunks, adding a record with ``DAMAGE`` for each data loss.

    That record carries any header fields already read from the interrupted record.
    """
    buffer = bytearray()
    for chunk in pieces:
        if isinstance(chunk, CorruptRecordError):
            yield _build_damaged_record(buffer, str(chunk))
            buffer.clear()
        else:
            buffer += chunk
            while record := _pop_record(buffer):
                yield record
    if buffer.strip():
        yield _build_damaged_record(buffer, "record cut short")


def encode_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Wrap ``payload`` in an HTTP response with chunked transfer encoding."""
    chunks = (
        payload[pos : pos + chunk_bytes] for pos in range(0, len(payload), chunk_bytes)
    )
    framed_chunks = (b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)
    return b"".join((_HTTP_HEAD, *framed_chunks, b"0", _BLANK_LINE))


def decode_response(response: bytes) -> bytes:
    """Extract an HTTP response's payload, stripping chunk sizes, chunk extensions and trailers."""
    header, separator, body = response.partition(_BLANK_LINE)
    if not separator:
        raise CorruptRecordError("no HTTP header")
    if not _CHUNKED.search(header):
        return body
    chunks, pos = [], 0
    while size_match := _CHUNK_SIZE.match(body, pos):
        end = size_match.end() + int(size_match[1], 16)
        if end == size_match.end():
            return b"".join(chunks)
        if not body.startswith(_LINE_END, end):
            break
        chunks.append(body[size_match.end() : end])
        pos = end + len(_LINE_END)
    raise CorruptRecordError("broken chunk framing")


def _read_from_next_member(file: BinaryIO, offset: int) -> bytes:
    """Scan to the next gzip signature and return the bytes read from there; empty at EOF."""
    file.seek(offset)
    data = b""
    while chunk := file.read(_READ_BYTES):
        data = data[-len(_MEMBER_MARK) :] + chunk
        if (member_start := data.find(_MEMBER_MARK)) >= 0:
            return data[member_start:]
    return b""


def _fields(header: bytes) -> dict[str, str]:
    parts = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in parts}


def _pop_record(buffer: bytearray) -> WarcRecord | None:
    """Remove and return the first record in ``buffer``, or return None if it is incomplete."""
    start = buffer.find(RECORD_MARK)
    del buffer[: start if start >= 0 else -len(RECORD_MARK)]
    if start < 0 or (header_end := buffer.find(_BLANK_LINE)) < 0:
        return None
    record = WarcRecord(_fields(buffer[:header_end]), b"")
    start = header_end + len(_BLANK_LINE)
    if (end := start + max(record.number("content-length") or 0, 0)) > len(buffer):
        return None
    block = bytes(buffer[start:end])
    del buffer[:end]
    return record._replace(block=block)


def _build_damaged_record(buffer: bytearray, reason: str) -> WarcRecord:
    header, separator, _ = buffer.partition(_BLANK_LINE)
    complete_lines = header if separator else header.rpartition(_LINE_END)[0]
    return WarcRecord({**_fields(complete_lines), DAMAGE: reason}, b"")
