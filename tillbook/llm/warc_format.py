"""WARC file format (ISO 28500): serialize records and recover valid records from corrupt files."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from typing import BinaryIO
from urllib.parse import quote

LINE_END = b"\r\n"
BLANK_LINE = LINE_END * 2
GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_FORMAT = 16 + zlib.MAX_WBITS

# Oversized headers and members are treated as corruption or a decompression bomb and reported as gaps.
MAX_HEADER_BYTES = 1 << 24
MAX_MEMBER_BYTES = 1 << 30
READ_CHUNK_BYTES = 1 << 14

VERSION_BYTES = len(b"WARC/1.1\r\n")
HEADER_END = re.compile(BLANK_LINE)
VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
MEMBER_OR_VERSION_LINE = re.compile(re.escape(GZIP_MAGIC) + b"|" + VERSION_LINE.pattern)
FIELD = re.compile(r"([!#-'*+.0-9A-Z^-z|~-]+):([^\r\n]*)")
HEADER_CONTINUATION = re.compile(r"\r\n[ \t]+")
UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")

MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class CorruptRecordError(ValueError):
    """Raised when a record or gzip member fails validation. The message identifies the failed check."""


@dataclass(frozen=True)
class Record:
    """A validated record and its byte range in the file. Field names are lowercase."""

    start: int
    end: int
    fields: Mapping[str, str]
    payload: bytes


@dataclass(frozen=True)
class Gap:
    """A skipped byte range and its first validation error."""

    start: int
    end: int
    reason: str


def format_digest(sha1: bytes) -> str:
    return "sha1:" + base64.b32encode(sha1).decode()


def escape_uri(url: str) -> str:
    """Percent-encode spaces and control characters so that the URL cannot break a header."""
    return UNSAFE_IN_URI.sub(lambda match: quote(match[0]), url)


def build_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record with the non-null ``fields``, adding the block's digest and length."""
    block_fields = {
        "WARC-Block-Digest": format_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {value}".encode()
        for name, value in {**fields, **block_fields}.items()
        if value is not None
    ]
    return b"".join(
        [LINE_END.join([b"WARC/1.1", *lines]), BLANK_LINE, block, BLANK_LINE]
    )


def gzip_member(content: bytes, level: int = 3) -> bytes:
    return zlib.compress(content, level, GZIP_FORMAT)


def recover_records(file: BinaryIO, members: bool = True) -> Iterator[Record | Gap]:
    """Yield the valid records of a plain or gzipped file and the gaps between them, covering the whole file.

    After a validation error, scanning resumes at the next byte because lengths in a corrupt record
    cannot be trusted. A gap ends only at the next valid record or gzip member. Items inside a gzip
    member are reported with the byte range of the whole member. The file must be seekable;
    only one member or record is held in memory at a time.
    """
    size, offset, gap = file.seek(0, io.SEEK_END), 0, None
    while offset < size:
        try:
            if members and _read_at(file, offset, len(GZIP_MAGIC)) == GZIP_MAGIC:
                content, end = _decompress_member(file, offset)
                items = (
                    replace(item, start=offset, end=end)
                    for item in recover_records(content, members=False)
                )
            else:
                record = _parse_record(file, offset, size)
                items, end = [record], record.end
        except CorruptRecordError as error:
            gap = gap or Gap(offset, size, str(error))
            offset = _find_next_match(
                file,
                MEMBER_OR_VERSION_LINE if members else VERSION_LINE,
                offset + 1,
                size,
            )
            continue
        if gap:
            yield replace(gap, end=offset)
        yield from items
        offset, gap = end, None
    if gap:
        yield gap


def _read_at(file: BinaryIO, offset: int, num_bytes: int) -> bytes:
    file.seek(offset)
    return file.read(num_bytes)


def _find_next_match(file: BinaryIO, pattern: re.Pattern, start: int, end: int) -> int:
    """Return the offset of the next match before ``end``, else ``end``. Matches must fit in ``VERSION_BYTES``."""
    for offset in range(start, end, READ_CHUNK_BYTES):
        if match := pattern.search(
            _read_at(file, offset, READ_CHUNK_BYTES + VERSION_BYTES)
        ):
            return min(offset + match.start(), end)
    return end


def _decompress_member(file: BinaryIO, start: int) -> tuple[BinaryIO, int]:
    """Decompress the gzip member at ``start`` and return its content and end offset."""
    decompressor = zlib.decompressobj(GZIP_FORMAT)
    content = io.BytesIO()
    file.seek(start)
    while not decompressor.eof:
        chunk = file.read(READ_CHUNK_BYTES)
        if not chunk:
            raise CorruptRecordError("truncated gzip member")
        try:
            content.write(decompressor.decompress(chunk))
        except zlib.error as error:
            raise CorruptRecordError("corrupt gzip member") from error
        if content.tell() > MAX_MEMBER_BYTES:
            raise CorruptRecordError("oversized gzip member")
    return content, file.tell() - len(decompressor.unused_data)


def _parse_record(file: BinaryIO, start: int, size: int) -> Record:
    if not VERSION_LINE.match(_read_at(file, start, VERSION_BYTES)):
        raise CorruptRecordError("no version line")
    limit = min(size, start + MAX_HEADER_BYTES)
    header_end = _find_next_match(file, HEADER_END, start, limit)
    if header_end == limit:
        raise CorruptRecordError("unterminated header")
    fields = _parse_fields(
        _read_at(file, start, header_end - start)[VERSION_BYTES:].decode(
            errors="replace"
        )
    )
    block_start = header_end + len(BLANK_LINE)
    block_end = block_start + int(fields["content-length"])
    if block_end > size or _read_at(file, block_end, len(BLANK_LINE)) != BLANK_LINE:
        raise CorruptRecordError("wrong content length")

    block = payload = _read_at(file, block_start, block_end - block_start)
    if fields.get("content-type", "").startswith("application/http"):
        payload = block.partition(BLANK_LINE)[2]
    # The block digest also covers the payload. A revisit's payload digest refers to another record.
    if "warc-block-digest" in fields:
        _verify_digest(fields["warc-block-digest"], block)
    elif "warc-payload-digest" in fields and fields["warc-type"] != "revisit":
        _verify_digest(fields["warc-payload-digest"], payload)
    return Record(start, block_end + len(BLANK_LINE), fields, payload)


def _parse_fields(header: str) -> dict[str, str]:
    fields = {}
    for line in HEADER_CONTINUATION.sub(" ", header).split("\r\n"):
        field = FIELD.fullmatch(line)
        # A duplicate mandatory field indicates a truncated header that runs into the next record's header.
        if (
            not field
            or (name := field[1].lower()) in fields
            and name in MANDATORY_FIELDS
        ):
            raise CorruptRecordError("malformed header")
        fields[name] = field[2].strip(" \t")
    if not all(name in fields for name in MANDATORY_FIELDS):
        raise CorruptRecordError("missing mandatory field")
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise CorruptRecordError("wrong content length")
    return fields


def _verify_digest(expected_digest: str, content: bytes) -> None:
    """Verify a base32 or hex digest. Digests with an unknown algorithm are accepted without verification."""
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm in DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, content).digest()
        if value.rstrip("=") not in (
            base64.b32encode(digest).decode().lower().rstrip("="),
            digest.hex(),
        ):
            raise CorruptRecordError("digest mismatch")
