"""Tests for writing WARC archives and recovering records from corrupt ones. All pages and corruption are synthetic."""

import base64
import gzip
import hashlib
import random
import re
import tracemalloc
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from guestlex.llm import queries
from guestlex.llm.warc import (
    extract_page_id,
    salvage_archives,
    scan_archives,
    write_archives,
)
from guestlex.llm.warc_records import Gap, Record, SalvageReader, format_record
from guestlex.operators.reports import create_local_table
from tests.helpers import rows
from tests.llm.corpus import random_text, read_parquet_rows, with_clashing_columns

BLOCKS = [random_text(random.Random(seed), 40).encode() for seed in range(6)]


def make_record(block, level):
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:test>",
        "WARC-Date": "2024-01-01T00:00:00Z",
    }
    return format_record(fields, block, level)


def recover_blocks(content, **options):
    entries = list(SalvageReader(pa.BufferReader(content), **options))
    spans = sorted({entry[:2] for entry in entries})
    assert [0, *(end for _, end in spans)] == [
        *(start for start, _ in spans),
        len(content),
    ]
    return [entry.block if isinstance(entry, Record) else entry for entry in entries]


def pages(spark, input_rows):
    return with_clashing_columns(
        create_local_table(spark, input_rows, "page_id long, url string, html string")
    )


@settings(max_examples=400, deadline=None)
@given(
    st.sampled_from([None, 6]),
    st.floats(0, 1),
    st.integers(0, 500),
    st.binary(max_size=40),
)
@example(None, 0, 0, b"\x1f\x8b\x08")
def test_corruption_only_affects_overlapping_records(
    level, relative_offset, n_lost, noise
):
    records = [make_record(block, level) for block in BLOCKS]
    content = b"".join(records)
    ends = list(accumulate(map(len, records)))
    offset = int(relative_offset * len(content))
    corrupted = content[:offset] + noise + content[offset + n_lost :]
    recovered = [
        entry for entry in recover_blocks(corrupted) if not isinstance(entry, Gap)
    ]
    intact = [
        block
        for block, start, end in zip(BLOCKS, [0, *ends], ends)
        if not start - n_lost < offset < end
    ]
    assert set(intact) <= set(recovered) <= set(BLOCKS)


@pytest.mark.parametrize(
    ("level", "damage", "reason"),
    [
        (None, lambda record: b"junk" + record[4:], "no version line"),
        (
            None,
            lambda record: record.replace(b"WARC-Type:", b"WARC-Type"),
            "malformed header",
        ),
        (None, lambda record: record[:60], "malformed header"),
        (None, lambda record: record[:-20], "wrong length"),
        (
            None,
            lambda record: record.replace(BLOCKS[1], BLOCKS[1].upper()),
            "wrong block digest",
        ),
        (6, lambda record: record[:-8] + bytes(8), "corrupt gzip member"),
        (6, lambda record: gzip.compress(bytes(100_000)), "no version line"),
        (6, lambda record: make_record(bytes(100_000), 6), "record too large"),
    ],
)
def test_gap_reports_byte_range_and_reason(level, damage, reason):
    first, second, third = (make_record(block, level) for block in BLOCKS[:3])
    gap = Gap(len(first), len(first + damage(second)), reason)
    assert recover_blocks(first + damage(second) + third, max_record_bytes=10_000) == [
        BLOCKS[0],
        gap,
        BLOCKS[2],
    ]


def test_handles_nested_records_long_gaps_and_multi_record_gzip_members():
    inner_record = make_record(BLOCKS[0], None)
    junk = b"WARC/1.0\r\nnot one\r\n\r\n\x1f\x8b\x08" + bytes(3_000_000)
    assert recover_blocks(junk + make_record(inner_record, None)) == [
        Gap(0, len(junk), "malformed header"),
        inner_record,
    ]
    assert (
        recover_blocks(
            gzip.compress(b"".join(make_record(block, None) for block in BLOCKS))
        )
        == BLOCKS
    )
    assert recover_blocks(b"") == []


def test_large_single_member_gzip_file_is_streamed_in_bounded_memory(tmp_path):
    block = (BLOCKS[0] * 5000)[: 1 << 20]
    with gzip.open(tmp_path / "whole", "wb", compresslevel=1) as file:
        file.writelines([make_record(block, None)] * 260)
    tracemalloc.start()
    with pa.OSFile(str(tmp_path / "whole")) as file:
        assert [entry.block == block for entry in SalvageReader(file)] == [True] * 260
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 40 << 20


def test_recovers_records_from_corrupt_gzip_member():
    blocks = [random_text(random.Random(seed), 40).encode() for seed in range(1000)]
    uncompressed = b"".join(make_record(block, None) for block in blocks)
    next_member = make_record(b"after", 6)
    compressed = gzip.compress(uncompressed)
    without_digests = gzip.compress(
        re.sub(rb"WARC-Block-Digest: .*\n", b"", uncompressed)
    )
    for corrupted, recovered, reason in [
        (compressed[:-5], blocks, "truncated gzip member"),
        (compressed[:-20], blocks[:-1], "truncated gzip member"),
        (without_digests[:-20], blocks[:-1], "truncated gzip member"),
        (compressed[:-8] + bytes(8), blocks, "corrupt gzip member"),
        (without_digests[:-8] + bytes(8), [], "corrupt gzip member"),
        ((compressed[:-8] + bytes(8)) * 2, blocks * 2, "corrupt gzip member"),
        (
            gzip.compress(uncompressed.replace(blocks[7], b"lost")),
            blocks[:7] + blocks[8:],
            "wrong length",
        ),
        (make_record(uncompressed, 6)[:-50], [], "truncated gzip member"),
    ]:
        assert recover_blocks(corrupted) == [*recovered, Gap(0, len(corrupted), reason)]
    *recovered, gap, last = recover_blocks(
        compressed[: len(compressed) // 2] + next_member
    )
    assert recovered == blocks[: len(recovered)] and len(recovered) > 490
    assert (gap.end, last) == (len(compressed) // 2, b"after")


@pytest.mark.parametrize("level", [None, 3])
def test_edge_case_pages_round_trip_and_payloads_are_deduplicated(
    spark, tmp_path, level, without_broadcasts
):
    long_html = "é" * 2_000_000
    warc_like_html = "\r\n\r\nWARC/1.1\r\n"
    input_rows = [
        (1, "http://a.example/ b\r\nX: y", warc_like_html),
        *[(-2, None, warc_like_html)] * 2,
        (None, "u", "no id"),
    ]
    input_rows += [(3, "u", None), (4, "u", ""), (5, "u", long_html)]
    output_dir = str(tmp_path / "with space")
    options = {"min_revisit_bytes": 1, "file_bytes": 1, "compression_level": level}
    manifest_df = write_archives(pages(spark, input_rows), output_dir, **options)
    assert rows(manifest_df, "n_records") == [(1,)] * 6
    records, gaps = salvage_archives(spark, output_dir)
    assert gaps.isEmpty()
    actual_df = records.select(
        extract_page_id("record_id"),
        "url",
        extract_page_id("refers_to"),
        "payload_bytes",
        "payload",
    )
    assert rows(actual_df) == [
        *[(-2, "urn:page:-2", 1, 14, None)] * 2,
        (1, "http://a.example/%20b%0D%0AX:%20y", None, 14, warc_like_html.encode()),
        (3, "u", None, 0, b""),
        (4, "u", None, 0, b""),
        (5, "u", None, 4_000_000, long_html.encode()),
    ]
    with pytest.raises(FileExistsError):
        write_archives(pages(spark, input_rows), output_dir)


def test_corrupt_archive_returns_intact_pages_and_reports_gaps(spark, tmp_path):
    pages_df = pages(
        spark, [(page_id, "u", block.decode()) for page_id, block in enumerate(BLOCKS)]
    )
    write_archives(pages_df.coalesce(1), str(tmp_path))
    (archive,) = tmp_path.iterdir()
    assert (
        gzip.decompress(content := archive.read_bytes()).count(
            b"WARC/1.1\r\nWARC-Type: response\r\n"
        )
        == 6
    )
    spans = rows(scan_archives(spark, str(tmp_path)), "start", "end")
    archive.write_bytes(
        content[: spans[2][0] + 50] + bytes(9) + content[spans[2][0] + 59 : -5]
    )
    records, gaps = result = salvage_archives(spark, str(tmp_path))
    with pytest.raises(OSError, match="is damaged from byte"):
        result.complete_records()
    assert rows(records.select(extract_page_id("record_id"))) == [
        (0,),
        (1,),
        (3,),
        (4,),
    ]
    assert rows(gaps, "start", "end", "reason") == [
        (*spans[2], "corrupt gzip member"),
        (spans[5][0], len(content) - 5, "truncated gzip member"),
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.sampled_from([None, 6]),
    st.floats(0, 1),
    st.integers(0, 900),
    st.integers(20, 1500),
)
def test_split_reads_match_full_read_for_any_split_size(
    level, relative_offset, n_lost, split_bytes
):
    content = b"".join(make_record(block, level) for block in BLOCKS)
    offset = int(relative_offset * len(content))
    corrupted = content[:offset] + bytes(n_lost) + content[offset + n_lost :]
    reader = SalvageReader(pa.BufferReader(corrupted))
    starts = range(0, len(corrupted), split_bytes)
    assert [
        entry for start in starts for entry in reader.split(start, start + split_bytes)
    ] == list(reader)


def test_parallel_scan_matches_single_task_scan_with_nested_archives(spark, tmp_path):
    inner = [
        b"".join(make_record(block, level) for block in BLOCKS) for level in (None, 6)
    ]
    for level in (None, 0):
        first, *rest = (make_record(block, level) for block in (*inner, *BLOCKS))
        (tmp_path / f"outer-{level}").write_bytes(
            b"".join([first, bytes(2500), *rest])[:-9]
        )
    (tmp_path / "small").write_bytes(make_record(BLOCKS[0], 6))
    unsplit_df, split_df = (
        scan_archives(spark, str(tmp_path), split_bytes=size)
        for size in (1 << 20, 1000)
    )
    assert rows(split_df) == rows(unsplit_df)
    assert rows(unsplit_df.filter("reason IS NULL"), "payload") == sorted(
        zip([*inner, *BLOCKS[:-1]] * 2 + BLOCKS[:1])
    )
    assert len(split_df.inputFiles()) > 10


def test_empty_input_writes_no_archives(spark, output):
    assert (
        write_archives(pages(spark, []), output).isEmpty()
        and scan_archives(spark, output).isEmpty()
    )


def test_stored_pages_round_trip(spark, stored_folder):
    payloads = sorted(
        (page_id, html.encode())
        for page_id, html in read_parquet_rows(
            stored_folder, "pages", "page_id", "html"
        )
    )
    canonical_ids = {payload: page_id for page_id, payload in payloads}
    assert rows(queries.archived_pages(spark, stored_folder)) == [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if canonical_ids[payload] == page_id
            else ("revisit", canonical_ids[payload])
        )
        for page_id, payload in payloads
    ]
