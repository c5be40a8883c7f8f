"""Serialize and parse WARC records (ISO 28500), and recover the intact ones from a corrupt file."""

import base64
import hashlib
import math
import re
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import suppress
from itertools import chain
from typing import NamedTuple

import pyarrow as pa

# The maximum size of a single value in Spark.
MAX_RECORD_BYTES = (1 << 31) - 1

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_VERSION_BYTES = len(b"WARC/1.1\r\n")
_RECORD_START = re.compile(re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern)
_MEMBER_START = re.compile(re.escape(_GZIP_MAGIC))
_REQUIRED_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_MAX_HEADER_BYTES = 1 << 20
_READ_BYTES = 1 << 20
# Chunk size for searching and decompressing.
_STEP_BYTES = 1 << 14
# Gzip members with more content than this are decompressed twice (to validate, then to read) instead of buffered.
_MAX_BUFFERED_MEMBER_BYTES = 16 << 20
_CORRUPT = "corrupt gzip member"
_TRUNCATED = "truncated gzip member"
_WRONG_LENGTH = "wrong length"


class Record(NamedTuple):
    """An intact record: its byte range in the file, its header fields keyed by lowercase name, and its block."""

    start: int
    end: int
    fields: dict[str, str]
    block: bytes


class Gap(NamedTuple):
    """A byte range that belongs to no intact record, and the validation failure at its start."""

    start: int
    end: int
    reason: str


class _ValidSpan(NamedTuple):
    """An uncompressed record, or a gzip member that contains only intact records."""

    start: int
    end: int
    records: Iterable[Record]


class _CorruptRecordError(Exception):
    pass


def sha1_base32(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def format_record(
    fields: Mapping[str, str], block: bytes, compression_level: int | None
) -> bytes:
    """Serialize a record with its length and block digest, as a separate gzip member unless the level is None."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    record = b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])
    return (
        record
        if compression_level is None
        else zlib.compress(record, compression_level, _GZIP_FORMAT)
    )


class SalvageReader:
    """Iterate over the records of a file and the gaps between them, which together cover every byte.

    A valid record has a version line, the required fields, its declared length and the trailing blank
    lines, and matches its gzip checksum and block digest if present. After a failure, the reader
    resynchronizes by scanning from the next byte for a gzip member or version line that passes these checks.
    If the file's first intact record is gzipped, the reader scans only for gzip members, so that a record
    embedded in a page's payload is not mistaken for a real one.

    A member may contain any number of records, as when a whole file was compressed at once, and they all
    share its byte range. A corrupt member becomes part of a gap, but any of its records that can be
    verified are still recovered, with the byte range of that gap. Members are parsed while they are
    decompressed, so their size is not limited by memory.
    """

    def __init__(self, file: pa.NativeFile, max_record_bytes: int = MAX_RECORD_BYTES):
        self._file = file
        self._size = file.size()
        self._max_bytes = max_record_bytes
        self._held_from, self._held = 0, b""
        self._start_pattern = (
            _MEMBER_START if self._opens_with_member() else _RECORD_START
        )

    def __iter__(self) -> Iterator[Record | Gap]:
        return self.split(0, self._size)

    def split(self, start: int, end: int) -> Iterator[Record | Gap]:
        """Yield the records that start in the byte range ``[start, end)``, each followed by its trailing gap, if any.

        Bytes before the first record belong to the previous split. A split that begins inside a page may
        yield false entries from its payload; these start before the end of the earlier split's last entry.
        """
        position = start
        if start:
            span, _ = self._next_intact(start, end)
            yield from span.records
            position = span.end
        while position < self._size:
            span, reason = self._next_intact(position, self._size)
            if reason:
                gap = Gap(position, span.start, reason)
                yield from (
                    record._replace(start=gap.start, end=gap.end)
                    for record in self._recover(gap)
                )
                yield gap
            if span.start >= end:
                return
            yield from span.records
            position = span.end

    def _opens_with_member(self) -> bool:
        for start in self._starts(_RECORD_START, 0, _READ_BYTES):
            is_member = self._read(start, 3) == _GZIP_MAGIC
            parse_args = (
                (_Member(self._read, start, self._size).read, 0)
                if is_member
                else (self._read, start)
            )
            with suppress(_CorruptRecordError):
                self._parse(*parse_args)
                return is_member
        return False

    def _next_intact(self, position: int, end: int) -> tuple[_ValidSpan, str | None]:
        """Return the next intact record or member that starts before ``end``, and the first failure reason, if any."""
        reason = None
        for start in chain(
            [position], self._starts(self._start_pattern, position + 1, end)
        ):
            try:
                return self._intact_at(start), reason
            except _CorruptRecordError as error:
                reason = reason or str(error)
        return _ValidSpan(self._size, self._size, []), reason

    def _read(self, start: int, length: int) -> bytes:
        end = min(start + length, self._size)
        if start < end and not self._held_from <= start < end <= self._held_from + len(
            self._held
        ):
            self._held_from, self._held = start, self._file.read_at(
                max(end - start, _READ_BYTES), start
            )
        return (
            self._held[start - self._held_from : end - self._held_from]
            if start < end
            else b""
        )

    def _starts(self, pattern: re.Pattern, position: int, end: int) -> Iterator[int]:
        for chunk_start in range(position, min(end, self._size), _STEP_BYTES):
            offsets = (
                match.start()
                for match in pattern.finditer(
                    self._read(chunk_start, _STEP_BYTES + _VERSION_BYTES)
                )
            )
            yield from (
                chunk_start + offset
                for offset in offsets
                if offset < min(_STEP_BYTES, end - chunk_start)
            )

    def _intact_at(self, start: int) -> _ValidSpan:
        if self._read(start, 3) != _GZIP_MAGIC:
            record = self._parse(self._read, start)
            return _ValidSpan(start, record.end, [record])
        member = _Member(self._read, start, self._size)
        buffered = []
        n_records = 0
        try:
            for n_records, record in enumerate(self._all_records(member), 1):
                if n_records == 1 or record.end <= _MAX_BUFFERED_MEMBER_BYTES:
                    buffered.append(record)
        except _CorruptRecordError as error:
            raise _CorruptRecordError(member.failure or str(error)) from None
        if member.failure:
            raise _CorruptRecordError(member.failure)
        records = (
            buffered
            if len(buffered) == n_records
            else self._all_records(_Member(self._read, start, self._size))
        )
        return _ValidSpan(
            start,
            member.end,
            (record._replace(start=start, end=member.end) for record in records),
        )

    def _all_records(self, member: "_Member") -> Iterator[Record]:
        position = 0
        while position == 0 or member.read(position, 1):
            record = self._parse(member.read, position)
            member.forget(position := record.end)
            yield record

    def _recover(self, gap: Gap) -> Iterator[Record]:
        """Recover records from the gzip members in a gap. Records in a corrupt member need a valid block digest."""
        recovered_end = gap.start
        for start in self._starts(_MEMBER_START, gap.start, gap.end):
            if start < recovered_end:
                continue
            probe = _Member(self._read, start, gap.end)
            probe.skip_to_end()
            for record in self._findable_records(
                _Member(self._read, start, gap.end, careful_from=probe.end)
            ):
                if probe.failure != _CORRUPT or _verify_block_digest(
                    record.fields, record.block
                ):
                    recovered_end = probe.end
                    yield record

    def _findable_records(self, member: "_Member") -> Iterator[Record]:
        position = 0
        while chunk := member.read(position, _STEP_BYTES + _VERSION_BYTES):
            match = _VERSION_LINE.search(chunk)
            position += match.start() if match else min(len(chunk), _STEP_BYTES)
            if match:
                try:
                    record = self._parse(member.read, position)
                except _CorruptRecordError as error:
                    # Everything after a truncated record's header is its own payload, so stop searching.
                    if member.failure and str(error) == _WRONG_LENGTH:
                        return
                    position += 1
                else:
                    # No digest covers the header, so the only record in a member is valid only if the member is.
                    if record.start or member.read(record.end, 1):
                        yield record
                    position = record.end
            member.forget(position)

    def _parse(self, read, start: int) -> Record:
        prefix = read(start, 2048)
        if not _VERSION_LINE.match(prefix):
            raise _CorruptRecordError("no version line")
        header, separator, _ = (
            prefix if _BLANK_LINE in prefix else read(start, _MAX_HEADER_BYTES)
        ).partition(_BLANK_LINE)
        fields = _parse_header_fields(header) if separator else {}
        if not fields.keys() >= _REQUIRED_FIELDS or not re.fullmatch(
            "[0-9]{1,18}", fields["content-length"]
        ):
            raise _CorruptRecordError("malformed header")
        block_start = start + len(header) + len(_BLANK_LINE)
        length = int(fields["content-length"])
        if length > self._max_bytes:
            raise _CorruptRecordError("record too large")
        if read(block_start + length, len(_BLANK_LINE)) != _BLANK_LINE:
            raise _CorruptRecordError(_WRONG_LENGTH)
        block = read(block_start, length)
        if _verify_block_digest(fields, block) is False:
            raise _CorruptRecordError("wrong block digest")
        return Record(start, block_start + length + len(_BLANK_LINE), fields, block)


class _Member:
    """Lazily decompress the gzip member at ``start``, without reading past the file offset ``limit``.

    ``end`` is the file offset consumed so far, and ``failure`` is the reason decompression stopped early. A chunk
    that fails to decompress produces no output, so from ``careful_from`` onward input is fed one byte at a time.
    """

    def __init__(
        self,
        read: Callable[[int, int], bytes],
        start: int,
        limit: int,
        careful_from: float = math.inf,
    ):
        self._read_file = read
        self._limit = limit
        self._careful_from = careful_from
        self._inflater = zlib.decompressobj(_GZIP_FORMAT)
        self._held_from, self._held = 0, bytearray()
        self.end, self.failure = start, None

    def read(self, start: int, length: int) -> bytes:
        offset = start - self._held_from
        while len(self._held) < offset + length and self._inflate():
            pass
        return bytes(memoryview(self._held)[offset : offset + length])

    def forget(self, position: int) -> None:
        del self._held[: position - self._held_from]
        self._held_from = position

    def skip_to_end(self) -> None:
        while self._inflate():
            self.forget(self._held_from + len(self._held))

    def _inflate(self) -> bool:
        if self._inflater.eof or self.failure:
            return False
        chunk_size = _STEP_BYTES if self.end < self._careful_from else 1
        if not (
            compressed := self._read_file(
                self.end, min(chunk_size, self._limit - self.end)
            )
        ):
            self.failure = _TRUNCATED
            return False
        try:
            self._held += self._inflater.decompress(compressed)
        except zlib.error:
            self.failure = _CORRUPT
            return False
        self.end += len(compressed) - len(self._inflater.unused_data)
        return True


def _parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse the header fields. Return an empty dict if a line is malformed or a required field is duplicated.

    Duplicates can occur when a truncated header runs into the next one.
    """
    fields, name = {}, None
    for line in header.decode(errors="replace").split("\r\n")[1:]:
        if name and line.startswith((" ", "\t")):
            fields[name] += f" {line.strip()}"
            continue
        name, colon, value = line.partition(":")
        name = name.lower()
        if not colon or name in _REQUIRED_FIELDS and name in fields:
            return {}
        fields[name] = value.strip()
    return fields


def _verify_block_digest(fields: dict[str, str], block: bytes) -> bool | None:
    """Return whether a base-32 or hex block digest such as ``sha1:...`` matches, or None if missing or unsupported."""
    algorithm, _, expected = fields.get("warc-block-digest", "").lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    digest = hashlib.new(algorithm, block).digest()
    return expected.rstrip("=") in (
        digest.hex(),
        base64.b32encode(digest).decode().lower().rstrip("="),
    )
