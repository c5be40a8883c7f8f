"""Write web pages to WARC archives, and read archives back while skipping corrupt regions.

Executors read and write the files through PyArrow. The search that resynchronizes after corruption also
finds the first record after any byte offset, so a large file can be split across many tasks.
"""

import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from guestlex import storage
from guestlex.llm import tasks
from guestlex.llm.warc_records import (
    MAX_RECORD_BYTES,
    Gap,
    Record,
    SalvageReader,
    format_record,
    sha1_base32,
)
from guestlex.operators.layout import join_skewed

SPLIT_BYTES = 256 << 20

# The WARC standard's profile URI for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\r\ncontent-length: *([0-9]{1,18})\b", re.IGNORECASE
)
_BYTES_PER_PART = 4 << 20

_ENTRY_SCHEMA = (
    "file string, start long, end long, reason string, record_type string, record_id string, refers_to string, "
    "url string, date string, payload_digest string, payload_bytes long, payload binary, split long"
)


class SalvageResult(NamedTuple):
    """The intact ``records`` of scanned archives, and their ``gaps`` (``file``, ``start``, ``end``, ``reason``)."""

    records: DataFrame
    gaps: DataFrame

    def complete_records(self) -> DataFrame:
        """Return the records, or raise :class:`OSError` if there is any gap. Use when data loss is unacceptable."""
        if gap := self.gaps.first():
            raise OSError(
                f"{gap.file} is damaged from byte {gap.start} to {gap.end}: {gap.reason}"
            )
        return self.records


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    file_bytes: int = 128 << 20,
    compression_level: int | None = 3,
) -> DataFrame:
    """Write one WARC record per page (``page_id``, ``url``, ``html``) to an empty directory.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id gets a
    response record and the others get revisit records that refer to it. A null ``html`` is written as an
    empty payload, and a page without a ``url`` uses its record id as the target URI. Rows with a null id are
    dropped, but duplicate rows are not. Any page that fits in a Spark value is written as a single record
    and read back in full. Returns the ``file``, ``n_records`` and ``n_bytes`` of each archive.

    Each file is renamed to its final name only once complete, and a retried task writes the same
    files, so losing an executor leaves no partial or duplicate records.
    """
    spark = pages.sparkSession
    if storage.list_entries(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    uri = storage.to_arrow_uri(spark, storage.ensure_folder(spark, output_dir))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    suffix = ".warc" if compression_level is None else ".warc.gz"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> tasks.Parts:
        file_system, root = FileSystem.from_uri(uri)
        rows = (
            row
            for batch in batches
            for chunk in tasks.iter_text_chunks(batch)
            for row in chunk.to_pylist()
        )
        records = (
            format_record(*_build_page_record(date, **row), compression_level)
            for row in rows
        )
        for file_index, first_record in enumerate(records):
            temp_path = f"{root}/.{uuid.uuid4().hex}"
            n_records = 0
            n_bytes = 0
            with file_system.open_output_stream(
                temp_path, compression=None, buffer_size=1 << 20
            ) as stream:
                for record in chain([first_record], records):
                    n_records, n_bytes = n_records + 1, n_bytes + stream.write(record)
                    if n_bytes >= file_bytes:
                        break
            file_name = (
                f"pages-{TaskContext.get().partitionId():05}-{file_index:04}{suffix}"
            )
            file_system.move(temp_path, f"{root}/{file_name}")
            yield [file_name], [n_records], [n_bytes]

    sorted_pages = _with_originals(pages, min_revisit_bytes).sortWithinPartitions(
        "page_id", "url", "text"
    )
    return tasks.settle(
        tasks.map_partitions(
            sorted_pages, write_partition, "file string, n_records long, n_bytes long"
        )
    )


def scan_archives(
    spark: SparkSession,
    input_path: str,
    max_record_bytes: int = MAX_RECORD_BYTES,
    split_bytes: int = SPLIT_BYTES,
    with_payloads: bool = True,
) -> DataFrame:
    """Return one row per intact record and per gap in the plain or gzipped WARC files at ``input_path``.

    Every row has its ``file`` and byte range, from ``start`` to ``end`` (exclusive). A gap has a ``reason``.
    A record has ``record_type``, ``record_id``, ``refers_to``, ``url``, ``date``, its ``payload``
    without the HTTP header, and that payload's ``payload_bytes`` and base-32 SHA-1 ``payload_digest``.
    A revisit has no payload, and reports the size and digest of the one it refers to. A record larger than
    ``max_record_bytes`` is reported as a gap. An empty file or directory produces no rows.

    A task reads at most ``split_bytes`` of a file, plus the remainder of its last record or gap. The rows
    are materialized in the shared directory, so the archives are read only once.
    """
    if split_bytes < 1:
        raise ValueError("split_bytes must be positive")
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(input_path)
    )
    splits, has_split_files = _plan_splits(files, split_bytes)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> tasks.Parts:
        rows, n_bytes = [], 0
        for uri, split_start in (
            split.values() for batch in batches for split in batch.to_pylist()
        ):
            file_system, path = FileSystem.from_uri(storage.normalize_arrow_scheme(uri))
            with file_system.open_input_file(path) as file:
                for entry in SalvageReader(file, max_record_bytes).split(
                    split_start, split_start + split_bytes
                ):
                    *metadata, payload = _entry_to_row(entry)
                    rows.append(
                        (
                            uri,
                            *metadata,
                            payload if with_payloads else None,
                            split_start,
                        )
                    )
                    n_bytes += len(payload or b"") + 512
                    if n_bytes >= _BYTES_PER_PART:
                        yield list(zip(*rows, strict=True))
                        rows, n_bytes = [], 0
        yield list(zip(*rows, strict=True))

    entries = tasks.map_partitions(splits, scan_partition, _ENTRY_SCHEMA)
    entries = tasks.settle(entries if with_payloads else entries.drop("payload"))
    return (_drop_overlapping_entries(entries) if has_split_files else entries).drop(
        "split"
    )


def salvage_archives(
    spark: SparkSession,
    input_path: str,
    with_payloads: bool = True,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> SalvageResult:
    """Scan the archives once, and separate the intact records from the log of quarantined gaps."""
    entries = scan_archives(
        spark, input_path, max_record_bytes, with_payloads=with_payloads
    )
    is_gap = F.col("reason").isNotNull()
    gaps = entries.filter(is_gap).select("file", "start", "end", "reason")
    return SalvageResult(entries.filter(~is_gap).drop("reason"), gaps)


def extract_page_id(record_id: Column | str) -> Column:
    """Extract the page id from a record id column. Returns null for records not written by this module."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")


def _plan_splits(files: DataFrame, split_bytes: int) -> tuple[DataFrame, bool]:
    """Return each ``file`` with its ``split`` offsets, and whether any has several. Such splits get one task each."""
    path = F.col("_metadata.file_path").alias("file")
    file_size = F.col("_metadata.file_size")
    small_files = files.filter(file_size <= split_bytes).select(
        path, F.lit(0).cast("long").alias("split")
    )
    offsets = F.sequence(
        F.lit(0).cast("long"), file_size - 1, F.lit(split_bytes).cast("long")
    )
    large_file_splits = files.filter(file_size > split_bytes).select(
        path, F.explode(offsets).alias("split")
    )
    if n_splits := large_file_splits.count():
        return (
            small_files.union(
                large_file_splits.repartitionByRange(n_splits, "file", "split")
            ),
            True,
        )
    return small_files, False


def _drop_overlapping_entries(entries: DataFrame) -> DataFrame:
    """Drop entries that start inside a record from an earlier split, such as the records of a nested archive."""
    preceding = (
        Window.partitionBy("file")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    splits = entries.groupBy("file", "split").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    overlaps = splits.withColumn("taken", F.max("end").over(preceding)).filter(
        F.col("start") < F.col("taken")
    )
    joined = join_skewed(
        entries,
        tasks.settle(overlaps.drop("start", "end")),
        ["file", "split"],
        "start",
        "left",
    )
    return joined.filter(F.col("start") >= F.coalesce("taken", F.lit(0))).select(
        entries.columns
    )


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the ``original`` page id to pages with duplicate payloads. Aggregates only digests, never page content."""
    text = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    digest = F.when(F.length(text) >= min_revisit_bytes, F.unhex(F.sha2(text, 256)))
    id_columns = F.col("page_id").cast("long"), F.col("url").cast("string")
    pages = pages.select(
        *id_columns, text.alias("text"), digest.alias("digest")
    ).dropna(subset="page_id")
    groups = pages.groupBy("digest").agg(
        F.when(F.count("digest") > 1, F.max("page_id")).alias("original")
    )
    originals = tasks.settle(groups.dropna(subset="original"))
    return join_skewed(pages, originals, ["digest"], by="page_id", how="left").drop(
        "digest"
    )


def _build_page_record(
    date: str, page_id: int, url: str | None, text: bytes, original: int | None
) -> tuple[dict, bytes]:
    is_revisit = original not in (None, page_id)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": (
            quote(url, _URI_PUNCTUATION) if url else f"urn:page:{page_id}"
        ),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(text)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields |= {
            "WARC-Refers-To": f"<urn:page:{original}>",
            "WARC-Profile": _REVISIT_PROFILE,
        }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(text)
    )
    return fields, http_header if is_revisit else http_header + text


def _entry_to_row(entry: Record | Gap) -> tuple:
    if isinstance(entry, Gap):
        return *entry, *[None] * 8
    fields = entry.fields
    http_header = b""
    payload = entry.block
    if fields.get("content-type", "").lower().startswith("application/http"):
        http_header, _, payload = payload.partition(b"\r\n\r\n")
    if fields["warc-type"] == "revisit":
        match = _CONTENT_LENGTH_PATTERN.search(http_header)
        payload_info = (
            fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
            match and int(match[1]),
            None,
        )
    else:
        payload_info = sha1_base32(payload), len(payload), payload
    field_names = (
        "warc-type",
        "warc-record-id",
        "warc-refers-to",
        "warc-target-uri",
        "warc-date",
    )
    return entry.start, entry.end, None, *map(fields.get, field_names), *payload_info
