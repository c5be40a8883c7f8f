"""Cross-document line deduplication, using two Bloom filters to keep most lines out of the shuffle.

One filter holds the bits set at least once, the other the bits set at least twice. A line can only be a
duplicate if all its bits are in the second filter, so only the text of those candidates is shuffled and
compared. The filters are blocked: all bits of a line fall in one 64-bit word (Putze et al., 2007), so they
can be built, stored and probed in shards, and scale with the corpus without being collected on one node.

The documents themselves are never shuffled. Per-line results are stored in a side table keyed by each
document's position in its file, and the task that rereads a file split also loads that split's annotations.
"""

from collections.abc import Iterator
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guestlex.llm import arrays, hashing, tasks
from guestlex.llm.side_tables import RowAnnotations, make_addressable
from guestlex.operators.layout import join_skewed, spread

_WHITE_SPACE = " \t\n\v\f\r"
# Each 64-bit word is split into this many equal lanes, and a line sets one bit per lane.
_LANES = 4
_BITS_PER_LINE = 16
_SHARD_LINES = 1 << 18
_BUFFERED_BYTES = 16 << 20
_ADDRESS = ["part", "row"]


def remove_repeated_lines(
    documents: DataFrame,
    min_chars: int = 40,
    min_documents: int = 5,
    keep: Literal["first", "last"] = "first",
    bits_per_line: float = _BITS_PER_LINE,
) -> DataFrame:
    """Deduplicate lines found in at least ``min_documents`` documents, keeping them in the first or last by id.

    Lines are split on ``\\n`` and normalized for comparison by trimming ASCII whitespace and lowercasing
    A-Z. Normalized lines shorter than ``min_chars`` code points are always kept. Returns ``doc_id``, the
    remaining ``text``, the original line count ``n_lines``, and the zero-based ``dropped`` line numbers.

    Null or empty text counts as one empty line, and rows with a null id are dropped. Rows with the same
    id count as one document. ``bits_per_line`` sizes the Bloom filters and affects only cost, not results.
    """
    documents, address = make_addressable(tasks.select_texts(documents))
    texts = spread(documents.select("*", *address), "doc_id")
    line_numbers = _collect_line_numbers(
        _find_lines_to_drop(texts, min_chars, min_documents, keep, bits_per_line)
    )
    text, dropped = F.col("text"), F.col("dropped")
    annotated = texts.withColumn(
        "dropped", line_numbers.column(list(map(F.col, _ADDRESS)))
    )
    return annotated.select(
        "doc_id",
        _remove_lines(text, dropped).alias("text"),
        (F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"))) + 1)
        .cast("long")
        .alias("n_lines"),
        F.coalesce(dropped, F.array()).alias("dropped"),
    )


def without_repeated_lines(
    documents: DataFrame,
    min_chars: int = 40,
    min_documents: int = 5,
    keep: Literal["first", "last"] = "first",
    drop_remnants: bool = False,
) -> DataFrame:
    """Deduplicate lines as in :func:`remove_repeated_lines`, preserving all rows and columns of ``documents``.

    For a group of near-duplicates, this leaves one full document and remnants that no longer resemble it.
    With ``drop_remnants``, a row is also dropped if only whitespace remains, or if the lines removed in
    favor of a single other document make up more than half of each of the two documents.
    """
    documents, address = make_addressable(documents)
    texts = spread(tasks.select_texts(documents, *address), "doc_id")
    removals = RowAnnotations(
        _summarize_dropped_lines(
            _find_lines_to_drop(texts, min_chars, min_documents, keep, _BITS_PER_LINE)
        )
    )
    annotated = documents.select(
        F.struct("*").alias("given"), removals.column(address).alias("loss")
    )
    if drop_remnants:
        annotated = annotated.filter(~F.col("loss.is_remnant").eqNullSafe(True))
    cleaned = F.col("given").withField(
        "text", _remove_lines(F.col("given.text"), F.col("loss.lines"))
    )
    return annotated.select(cleaned.alias("cleaned")).select("cleaned.*")


def _find_lines_to_drop(
    texts: DataFrame,
    min_chars: int,
    min_documents: int,
    keep: str,
    bits_per_line: float,
) -> DataFrame:
    """Return the row address, ``line`` number, ``key``, document ``size`` and ``keeper`` of each line to drop."""
    if min_documents < 2 or keep not in ("first", "last"):
        raise ValueError('min_documents must be at least 2, and keep "first" or "last"')
    hashed = tasks.map_texts(
        texts,
        partial(_hash_lines, min_chars=min_chars),
        _build_line_schema("hash long, bits long"),
    )
    candidates = _collect_line_numbers(
        _suspected_repeats(tasks.settle(hashed), bits_per_line)
    )
    schema = _build_line_schema("key string, doc_id long, size long")
    lines = tasks.settle(
        tasks.map_texts(
            texts, partial(_extract_selected_keys, chosen=candidates), schema
        )
    )

    canonical_doc = (F.min if keep == "first" else F.max)(F.struct("doc_id", "size"))
    canonical_docs = lines.groupBy("key").agg(
        F.when(F.count_distinct("doc_id") >= min_documents, canonical_doc).alias(
            "keeper"
        )
    )
    duplicates = join_skewed(
        lines, tasks.settle(canonical_docs.dropna()), ["key"], by="doc_id"
    )
    return duplicates.filter(F.col("doc_id") != F.col("keeper.doc_id"))


def _build_line_schema(extra_fields: str) -> str:
    return f"part long, row long, line int, {extra_fields}"


def _collect_line_numbers(lines: DataFrame) -> RowAnnotations:
    return RowAnnotations(
        lines.repartition("part")
        .groupBy(_ADDRESS)
        .agg(F.sort_array(F.collect_list("line")).alias("note"))
    )


def _summarize_dropped_lines(lines: DataFrame) -> DataFrame:
    """Build one annotation per document with its dropped ``lines`` and an ``is_remnant`` flag."""
    size, dropped_chars = F.col("size"), F.col("lost")
    by_canonical_doc = (
        lines.withColumn("lost", F.length("key"))
        .repartition("part")
        .groupBy(*_ADDRESS, size, "keeper")
    )
    by_canonical_doc = by_canonical_doc.agg(
        F.collect_list("line").alias("lines"), F.sum(dropped_chars).alias("lost")
    )
    is_remnant = (F.sum(dropped_chars) == size) | F.bool_or(
        2 * dropped_chars > F.greatest(size, "keeper.size")
    )
    annotation = F.struct(
        F.flatten(F.collect_list("lines")).alias("lines"),
        is_remnant.alias("is_remnant"),
    )
    return by_canonical_doc.groupBy(*_ADDRESS, size).agg(annotation.alias("note"))


def _remove_lines(text: Column, dropped: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), dropped
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    # Bind the lines to a lambda argument so the text is split once rather than once per line.
    return F.when(dropped.isNull(), text).otherwise(
        F.transform(F.array(F.split(text, "\n")), join_remaining_lines)[0]
    )


def _suspected_repeats(hashed: DataFrame, bits_per_line: float) -> DataFrame:
    """Return candidate duplicates: lines whose Bloom filter bits were all set at least twice."""
    n_lines = hashed.count()
    n_words = int(n_lines * bits_per_line) // 64 + 1
    n_shards = n_lines // _SHARD_LINES + 1
    lines = hashed.withColumn("word", F.pmod("hash", F.lit(n_words)))
    partial_filters = tasks.map_partitions(
        lines.select("word", "bits"),
        partial(_build_partial_filters, shard_words=n_words // n_shards + 1),
        "shard long, words binary, once binary, twice binary",
    )
    seen_twice = tasks.settle(
        tasks.map_groups(
            partial_filters, ["shard"], _merge_shard, "word long, twice long"
        )
    )
    probed = join_skewed(lines, seen_twice, ["word"], by="row")
    return probed.filter(F.col("twice").bitwiseAND(F.col("bits")) == F.col("bits"))


def _build_partial_filters(
    batches: Iterator[pa.RecordBatch], shard_words: int
) -> tasks.Parts:
    """Build both Bloom filters for one partition and yield their nonzero words, grouped by shard."""
    for lines in tasks.coalesce_batches(batches, _BUFFERED_BYTES):
        bits = lines["bits"].to_numpy()
        filters = _merge_filters(lines["word"].to_numpy(), bits, np.zeros_like(bits))
        shards = filters[0] // shard_words
        shard_starts, _ = arrays.runs(shards)
        yield shards[shard_starts], *(
            arrays.pack_binary(column, np.append(shard_starts, len(shards)))
            for column in filters
        )


def _merge_shard(parts: pa.Table) -> tasks.Parts:
    columns = (
        arrays.unpack_binary(parts[name], np.int64)[0]
        for name in ("words", "once", "twice")
    )
    words, _, seen_twice = _merge_filters(*columns)
    can_match = np.bitwise_count(seen_twice.view(np.uint64)) >= _LANES
    yield words[can_match], seen_twice[can_match]


def _merge_filters(
    words: np.ndarray, seen_once: np.ndarray, seen_twice: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge filter entries by word. A bit is seen twice if any entry marks it so, or if two entries set it."""
    order = np.argsort(words)
    words = words[order]
    seen_once = seen_once[order]
    seen_twice = seen_twice[order]
    stride = 1
    while len(left := np.flatnonzero(words[:-stride] == words[stride:])):
        seen_twice[left] |= (
            seen_twice[left + stride] | seen_once[left] & seen_once[left + stride]
        )
        seen_once[left] |= seen_once[left + stride]
        stride *= 2
    run_starts, _ = arrays.runs(words)
    return words[run_starts], seen_once[run_starts], seen_twice[run_starts]


def _split_lines(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
    lines, counts = arrays.flatten_lists(pc.split_pattern(batch["text"], "\n"))
    return lines, arrays.lengths_to_offsets(counts)


def _normalize_lines(lines: pa.Array) -> pa.Array:
    return pc.ascii_lower(pc.ascii_trim(lines, _WHITE_SPACE))


def _hash_lines(batch: pa.RecordBatch, min_chars: int) -> tuple:
    lines, offsets = _split_lines(batch)
    keys = _normalize_lines(lines)
    eligible_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
    data, byte_offsets = arrays.flatten_bytes(keys)
    hashes = hashing.hash_spans(
        data, byte_offsets[eligible_indices], np.diff(byte_offsets)[eligible_indices]
    )
    mixed_hashes = hashing.mix64(hashes)
    bits = np.zeros_like(hashes)
    lane_width = 64 // _LANES
    for lane_offset in range(0, 64, lane_width):
        bits |= (
            np.uint64(1 << lane_offset) << (mixed_hashes >> lane_offset) % lane_width
        )
    rows = np.searchsorted(offsets, eligible_indices, "right") - 1
    address = (batch[name].take(rows) for name in _ADDRESS)
    return (
        *address,
        eligible_indices - offsets[rows],
        hashes.view(np.int64),
        bits.view(np.int64),
    )


def _extract_selected_keys(batch: pa.RecordBatch, chosen: RowAnnotations) -> tuple:
    """Return the key of each selected line, with its document's size (the total length of all its keys)."""
    lines, offsets = _split_lines(batch)
    keys = _normalize_lines(lines)
    doc_sizes = np.add.reduceat(pc.utf8_length(keys).to_numpy(), offsets[:-1])
    line_numbers, counts = arrays.flatten_lists(
        chosen.of(*(batch[name] for name in _ADDRESS))
    )
    rows = arrays.lengths_to_segment_ids(counts)
    *address, doc_ids = (batch[name].take(rows) for name in (*_ADDRESS, "doc_id"))
    return (
        *address,
        line_numbers,
        keys.take(offsets[rows] + line_numbers.to_numpy()),
        doc_ids,
        doc_sizes[rows],
    )
