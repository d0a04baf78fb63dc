"""The WARC file format (ISO 28500): record encoding and recovery from corrupt files."""

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa

_HEADER_TERMINATOR = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE_PATTERN = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START_PATTERN = re.compile(
    re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE_PATTERN.pattern
)
_MAX_START_MARKER_BYTES = len(b"WARC/1.1\r\n")
_MAX_HEADER_BYTES = 1024 * 1024
_CHUNK_BYTES = 8 * 1024
_BUFFER_BYTES = 4 * 1024 * 1024
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


@dataclass(frozen=True)
class Record:
    """A validated record. If it is compressed, offset and length refer to its gzip member."""

    offset: int
    length: int
    # Header fields, keyed by lower-case name.
    fields: dict[str, str]
    payload: bytes


@dataclass(frozen=True)
class Gap:
    """A byte range that contains no valid record, with its first validation error."""

    offset: int
    length: int
    problem: str


def encode_record(
    fields: Mapping[str, object], block: bytes, compression_level: int | None = 1
) -> bytes:
    """Encode a record with its length and block digest, gzipped unless ``compression_level`` is None."""
    computed_fields = {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    lines = (
        f"{name}: {value}\r\n"
        for name, value in {**fields, **computed_fields}.items()
        if value is not None
    )
    record = b"".join(
        [f"WARC/1.1\r\n{''.join(lines)}\r\n".encode(), block, _HEADER_TERMINATOR]
    )
    return (
        record
        if compression_level is None
        else gzip.compress(record, compression_level, mtime=0)
    )


def recover_records(
    archive: pa.NativeFile, max_record_bytes: int
) -> Iterator[Record | Gap]:
    """Yield the valid records of a file, compressed or not, and the gaps between them, in order.

    After a validation failure, reading resumes at the next gzip member or version line that starts
    a valid record. Together, the records and gaps cover every byte of the file.
    """
    source = _BufferedSource(archive)
    offset, pending_gap = 0, None
    while offset < source.size:
        try:
            records = _read_records_at(source, offset, max_record_bytes)
        except _CorruptRecordError as error:
            pending_gap = pending_gap or (offset, str(error))
            offset = source.find_record_start(offset + 1)
            continue
        if pending_gap:
            yield Gap(pending_gap[0], offset - pending_gap[0], pending_gap[1])
        yield from records
        offset = offset + records[0].length
        pending_gap = None
    if pending_gap:
        yield Gap(pending_gap[0], source.size - pending_gap[0], pending_gap[1])


class _CorruptRecordError(Exception):
    """Raised when the bytes at an offset are not a valid record."""


class _BufferedSource:
    """A buffered random-access reader that reduces the number of requests for remote files."""

    def __init__(self, file: pa.NativeFile) -> None:
        self.size = file.size()
        self._file = file
        self._start = 0
        self._buffer = b""

    def read(self, offset: int, length: int) -> bytes:
        length = min(length, self.size - offset)
        if length <= 0:
            return b""
        if not self._start <= offset <= self._start + len(self._buffer) - length:
            self._start, self._buffer = offset, self._file.read_at(
                max(length, _BUFFER_BYTES), offset
            )
        return self._buffer[offset - self._start : offset - self._start + length]

    def find_record_start(self, start: int) -> int:
        for offset in range(start, self.size, _CHUNK_BYTES):
            if match := _RECORD_START_PATTERN.search(
                self.read(offset, _CHUNK_BYTES + _MAX_START_MARKER_BYTES)
            ):
                return offset + match.start()
        return self.size


def _read_records_at(
    source: _BufferedSource, offset: int, max_bytes: int
) -> list[Record]:
    if source.read(offset, len(_GZIP_MAGIC)) != _GZIP_MAGIC:
        return [Record(offset, *_parse_record(source, offset, max_bytes))]
    content, compressed_length = _decompress_member(source, offset, max_bytes)
    member = _BufferedSource(pa.BufferReader(content))
    records = []
    offset_in_member = 0
    while offset_in_member < member.size or not records:
        length, fields, payload = _parse_record(member, offset_in_member, max_bytes)
        records.append(Record(offset, compressed_length, fields, payload))
        offset_in_member += length
    return records


def _decompress_member(
    source: _BufferedSource, start: int, max_bytes: int
) -> tuple[bytes, int]:
    """Decompress a gzip member, verify its CRC, and return its content and compressed length."""
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    chunks, size, offset = [], 0, start
    while not decompressor.eof:
        if not (compressed := source.read(offset, _CHUNK_BYTES)):
            raise _CorruptRecordError("gzip member is cut short")
        try:
            chunks.append(decompressor.decompress(compressed, max_bytes - size + 1))
        except zlib.error as error:
            raise _CorruptRecordError("gzip member is corrupt") from error
        offset = offset + len(compressed)
        size = size + len(chunks[-1])
        if size > max_bytes:
            raise _CorruptRecordError("record is too large")
    return b"".join(chunks), offset - len(decompressor.unused_data) - start


def _parse_record(
    source: _BufferedSource, offset: int, max_bytes: int
) -> tuple[int, dict[str, str], bytes]:
    """Parse and validate an uncompressed record, returning its length, header fields and payload."""
    header_length, fields = _parse_header(source, offset)
    if not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
        raise _CorruptRecordError("length is missing or no number")
    if "warc-type" not in fields or "warc-record-id" not in fields:
        raise _CorruptRecordError("type or id is missing")
    block_start = offset + header_length
    block_length = int(fields["content-length"])
    if (
        source.read(block_start + block_length, len(_HEADER_TERMINATOR))
        != _HEADER_TERMINATOR
    ):
        raise _CorruptRecordError("record does not end at its stated length")
    if block_length > max_bytes:
        raise _CorruptRecordError("record is too large")
    block = source.read(block_start, block_length)
    is_http = fields.get("content-type", "").startswith("application/http")
    payload = block.partition(_HEADER_TERMINATOR)[2] if is_http else block
    if "warc-block-digest" in fields:
        _check_digest(fields["warc-block-digest"], block)
    elif "warc-payload-digest" in fields and fields["warc-type"] != "revisit":
        _check_digest(fields["warc-payload-digest"], payload)
    return header_length + block_length + len(_HEADER_TERMINATOR), fields, payload


def _parse_header(source: _BufferedSource, offset: int) -> tuple[int, dict[str, str]]:
    chunk = source.read(offset, _CHUNK_BYTES)
    if not _VERSION_LINE_PATTERN.match(chunk):
        raise _CorruptRecordError("version line is missing")
    if _HEADER_TERMINATOR not in chunk:
        chunk = source.read(offset, _MAX_HEADER_BYTES)
    header, terminator, _ = chunk.partition(_HEADER_TERMINATOR)
    unfolded = re.sub(rb"\r\n[ \t]+", b" ", header).decode(errors="replace")
    lines = [line.partition(":") for line in unfolded.split("\r\n")[1:]]
    # A truncated header runs into the version line of the next record.
    if (
        not terminator
        or not all(colon for _, colon, _ in lines)
        or _contains_second_header(lines)
    ):
        raise _CorruptRecordError("header is malformed")
    return len(header) + len(_HEADER_TERMINATOR), {
        name.lower(): value.strip() for name, _, value in lines
    }


def _contains_second_header(lines: list[tuple[str, str, str]]) -> bool:
    """Return whether a line ends in a WARC version and a field other than WARC-Concurrent-To repeats."""
    names = [
        name.lower() for name, _, _ in lines if name.lower() != "warc-concurrent-to"
    ]
    has_version_suffix = any(
        value.endswith(("WARC/1.0", "WARC/1.1")) for _, _, value in lines
    )
    return has_version_suffix and len(set(names)) < len(names)


def _check_digest(expected_digest: str, content: bytes) -> None:
    """Verify a hex or Base32 digest. Verification is skipped for unknown algorithms."""
    algorithm, _, value = expected_digest.lower().partition(":")
    if (algorithm := algorithm.replace("-", "")) in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, content, usedforsecurity=False).digest()
        base32_digest = base64.b32encode(digest).decode().lower().rstrip("=")
        if value.rstrip("=") not in (digest.hex(), base32_digest):
            raise _CorruptRecordError("digest does not match")
