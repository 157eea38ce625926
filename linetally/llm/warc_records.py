"""Serialize WARC 1.1 records (ISO 28500) and recover valid records from corrupt archives."""

import hashlib
import io
import re
import zlib
from base64 import b32encode
from collections.abc import Iterator
from contextlib import ExitStack
from tempfile import SpooledTemporaryFile
from typing import BinaryIO, NamedTuple

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_TERMINATOR = b"\r\n\r\n"
_HEADER_END = re.compile(_TERMINATOR)
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_OR_MEMBER_START = re.compile(_GZIP_MAGIC + b"|" + _VERSION_LINE.pattern)
_MANDATORY_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")

# Archives are decompressed and searched in chunks. Search chunks overlap by one version line.
_READ_CHUNK_BYTES = 1 << 14
_VERSION_BYTES = len(b"WARC/1.1\r\n")

# A record too large for a Spark row is treated as corrupt.
_MAX_RECORD_BYTES = (1 << 31) - 1
_MAX_HEADER_BYTES = 1 << 24

# A gzip member whose decompressed size exceeds this limit spills to a temporary file.
_MAX_IN_MEMORY_MEMBER_BYTES = 32 << 20


class Record(NamedTuple):
    """A validated record. If it is compressed, offset and length refer to its gzip member."""

    offset: int
    length: int
    fields: dict[str, str]
    block: bytes


class CorruptRange(NamedTuple):
    """A quarantined byte range, with the reason validation failed at its start."""

    offset: int
    length: int
    reason: str


class _CorruptDataError(Exception):
    """Raised when a record or gzip member fails validation."""


class _ArchiveReader:
    """Random-access reader that loads only the requested bytes of a seekable stream."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self.size = stream.seek(0, io.SEEK_END)

    def read(self, start: int, length: int) -> bytes:
        self._stream.seek(min(start, self.size))
        return self._stream.read(length)

    def has(self, marker: bytes, start: int) -> bool:
        return self.read(start, len(marker)) == marker

    def find(self, pattern: re.Pattern, start: int, end: int) -> int | None:
        for position in range(start, min(end, self.size), _READ_CHUNK_BYTES):
            if match := pattern.search(
                self.read(position, _READ_CHUNK_BYTES + _VERSION_BYTES)
            ):
                return position + match.start()
        return None


def format_digest(digest: bytes, algorithm: str = "sha1") -> str:
    return f"{algorithm}:{b32encode(digest).decode()}"


def build_gzip_member(fields: dict[str, str], block: bytes, level: int) -> bytes:
    """Serialize one record as a gzip member, adding its content length and block digest."""
    integrity_fields = {
        "WARC-Block-Digest": format_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{k}: {v}" for k, v in (fields | integrity_fields).items())]
    )
    return zlib.compress(
        b"".join([header.encode(), _TERMINATOR, block, _TERMINATOR]), level, _GZIP_WBITS
    )


def recover_records(source: bytes | BinaryIO) -> Iterator[Record | CorruptRange]:
    """Yield every valid record of a plain or gzipped archive, and corrupt ranges for the rest.

    After a validation failure, scanning resumes at the next byte and looks for a gzip member or
    version line that passes all checks. A member may contain several records; corruption among
    them is reported with the offset and length of the whole member. Seekable streams are buffered
    one member at a time. Members can be any size: large ones are decompressed to a temporary file
    and read record by record.
    """
    archive = _ArchiveReader(
        io.BytesIO(source) if isinstance(source, bytes) else source
    )
    position, corrupt_range = 0, None
    while position < archive.size:
        read = _read_member if archive.has(_GZIP_MAGIC, position) else _read_record
        try:
            items, end = read(archive, position)
        except _CorruptDataError as error:
            corrupt_range = corrupt_range or CorruptRange(position, 0, str(error))
            position = (
                archive.find(_RECORD_OR_MEMBER_START, position + 1, archive.size)
                or archive.size
            )
            continue
        if corrupt_range:
            yield corrupt_range._replace(length=position - corrupt_range.offset)
        yield from items
        position, corrupt_range = end, None
    if corrupt_range:
        yield corrupt_range._replace(length=position - corrupt_range.offset)


def _read_member(
    archive: _ArchiveReader, start: int
) -> tuple[Iterator[Record | CorruptRange], int]:
    """Return an iterator over a gzip member's contents, and the member's end offset.

    The member is fully decompressed first, as its length and validity are only known at its end.
    """
    decompressor, end = zlib.decompressobj(_GZIP_WBITS), start
    with ExitStack() as cleanup:
        content = cleanup.enter_context(
            SpooledTemporaryFile(_MAX_IN_MEMORY_MEMBER_BYTES)
        )
        while not decompressor.eof:
            chunk = archive.read(end, _READ_CHUNK_BYTES)
            _require(bool(chunk), "truncated gzip member")
            try:
                content.write(decompressor.decompress(chunk))
            except zlib.error as error:
                raise _CorruptDataError("corrupt gzip member") from error
            end += len(chunk) - len(decompressor.unused_data)
        _require(not _ArchiveReader(content).has(_GZIP_MAGIC, 0), "nested gzip member")
        cleanup.pop_all()

    def iter_items() -> Iterator[Record | CorruptRange]:
        with content:
            for item in recover_records(content):
                yield item._replace(offset=start, length=end - start)

    return iter_items(), end


def _read_record(archive: _ArchiveReader, start: int) -> tuple[list[Record], int]:
    _require(
        bool(_VERSION_LINE.match(archive.read(start, _VERSION_BYTES))),
        "no version line",
    )
    header_end = archive.find(_HEADER_END, start, start + _MAX_HEADER_BYTES)
    _require(header_end is not None, "unterminated header")
    header = archive.read(start, header_end - start)[_VERSION_BYTES:].decode(
        errors="replace"
    )
    lines = [
        line.partition(":") for line in re.sub(r"\r\n[ \t]+", " ", header).split("\r\n")
    ]
    _require(all(colon for _, colon, _ in lines), "malformed header line")
    # A truncated header that runs into the next record has duplicate mandatory fields.
    mandatory = [
        name.lower() for name, _, _ in lines if name.lower() in _MANDATORY_FIELDS
    ]
    _require(
        sorted(mandatory) == sorted(_MANDATORY_FIELDS),
        "mandatory field missing or repeated",
    )
    fields = {name.lower(): value.strip(" \t") for name, _, value in lines}
    _require(
        bool(re.fullmatch("[0-9]{1,18}", fields["content-length"])), "malformed length"
    )

    block_start = header_end + len(_TERMINATOR)
    length = int(fields["content-length"])
    _require(archive.has(_TERMINATOR, block_start + length), "wrong length")
    _require(length <= _MAX_RECORD_BYTES, "oversized record")
    block = archive.read(block_start, length)
    end = block_start + length + len(_TERMINATOR)
    _require(
        _matches_digest(block, fields.get("warc-block-digest", "")),
        "wrong block digest",
    )
    return [Record(start, end - start, fields, block)], end


def _matches_digest(block: bytes, expected_digest: str) -> bool:
    """Verify a block against a base32 or hex digest. Missing digests and unknown algorithms pass."""
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, block).digest()
    return value.rstrip("=") in (
        digest.hex(),
        b32encode(digest).decode().lower().rstrip("="),
    )


def _require(condition: bool, reason: str) -> None:
    if not condition:
        raise _CorruptDataError(reason)
