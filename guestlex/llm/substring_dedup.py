"""Exact substring deduplication across documents using suffix arrays (Lee et al., 2022).

A corpus is too large for one suffix array, so the text is sharded in a way that preserves every match.
Each window of ``min_bytes`` bytes has an *anchor* (minimizer): the minimum hash of its shorter substrings.
Identical windows have the same anchor, so a window with a unique anchor cannot be a duplicate. All other
windows are assigned to a *cell*, a bucket determined only by the anchor. Adjacent windows usually share a
cell and are shuffled together as one *passage*. Cells are hash-partitioned into shards, and each shard's
suffix array finds the duplicates.

Identical passages are deduplicated first, starting on the map side, so that text found in a large share of
the documents is not shuffled and sorted once per copy. Shards that exceed the memory budget spill to disk.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guestlex import storage
from guestlex.functions.columns import total
from guestlex.llm import arrays, tasks
from guestlex.llm.census import MAX_COUNT, KeyCounts, with_key_counts
from guestlex.llm.hashing import GOLDEN_GAMMA, mix64, sliding_uint64
from guestlex.llm.induced_sort import build_suffix_array
from guestlex.llm.spill import SpillQueue, SpillSpace, SpillArray
from guestlex.operators.layout import join_skewed, get_shuffle_partitions

# Consecutive anchors are grouped by this count, and an anchor's cell is the group in which it first
# occurs. This ensures that all copies of a text are split into passages at the same boundaries.
_ANCHORS_PER_CELL = 12
# Maximum windows per anchor run. A repeated byte would otherwise produce a run of unbounded length.
_LONGEST_STRETCH = 1024
# Symbol encoding in a shard: 0 is the end-of-text sentinel, 1 ends a passage, and byte values start at 2.
_SEPARATOR, _FIRST_BYTE = 1, 2

# The anchors used to split an oversized cell are this many bytes shorter than a window.
_FINE_ANCHOR_SLACK = 3
# Regardless of its byte size, a cell is hot if it holds several partitions' worth of passages
# and enough of them to justify an extra pass.
_HOT_PARTITIONS, _LEAST_HOT_PASSAGES = 3, 2000
_COUNTLESS = np.iinfo(np.int64).max

_SPANS = "doc_id long, version long, start long, end long"
# Each row represents `n_copies` identical passages. Null content marks a passage known to be a full duplicate.
_PASSAGES = f"{_SPANS}, cell long, most_uses long, n_copies long, content binary"


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor, located by byte offset within a block."""

    keys: np.ndarray
    holders: np.ndarray
    starts: np.ndarray
    n_windows: np.ndarray


def remove_repeated_substrings(
    documents: DataFrame,
    min_bytes: int = 50,
    shard_bytes: int = 3 << 20,
    memory_bytes: int = 128 << 20,
    max_cell_bytes: int = 64 << 20,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that also occurs in a document with a smaller id.

    Returns ``doc_id``, ``n_bytes``, ``removed`` (the maximal removed spans as ``start`` and exclusive
    ``end``) and ``kept``, the remaining UTF-8 bytes. A span boundary may fall inside a multi-byte character.
    Substrings are matched against the original input and compared by bytes, never by hash. Duplicates within
    a document, or across rows with the same id, are retained. Null texts are treated as empty, and rows
    with a null id are dropped.

    Each shard holds about ``shard_bytes`` of passages. Sorting needs up to 60 times that, and anything
    beyond ``memory_bytes`` spills to shared storage. A skewed cell enlarges its shard and spills in the
    same way. A cell that exceeds ``max_cell_bytes``, or holds several tasks' worth of work, is split across
    the suffix arrays of multiple shards.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts = tasks.select_versioned_texts(documents)
    find_runs = partial(
        _find_anchor_runs, min_bytes=min_bytes, anchor_bytes=max(1, 2 * min_bytes // 3)
    )
    passages = tasks.settle(
        with_key_counts(
            texts, find_runs, partial(_build_passages, min_bytes=min_bytes), _PASSAGES
        )
    )
    passages = _mitigate_cell_skew(passages, shard_bytes, _merge_across_tasks)
    passages = _mitigate_cell_skew(
        passages, max_cell_bytes, partial(_split_cells, min_bytes=min_bytes)
    )

    repeated_spans = _sort_shards(
        passages.filter(F.col("content").isNotNull()),
        min_bytes,
        shard_bytes,
        memory_bytes,
    )
    full_duplicates = passages.filter(F.col("content").isNull()).select(
        repeated_spans.columns
    )
    spans = F.collect_list(F.struct("start", "end")).alias("spans")
    spans_to_remove = tasks.settle(
        repeated_spans.union(full_duplicates).groupBy(*tasks.TEXT_KEY).agg(spans)
    )
    return tasks.map_texts(
        texts.join(spans_to_remove, tasks.TEXT_KEY, "left"),
        _remove_spans,
        "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary",
    )


def _compute_anchor_hashes(
    data: np.ndarray, min_bytes: int, anchor_bytes: int
) -> np.ndarray:
    """Return, for each window, the minimum hash of its substrings of length ``anchor_bytes`` (winnowing)."""
    n_substrings = len(data) - anchor_bytes + 1
    word_hashes = mix64(
        sliding_uint64(data) & np.uint64((1 << 8 * min(anchor_bytes, 8)) - 1)
    )
    hashes = word_hashes[max(anchor_bytes - 8, 0) :][:n_substrings].copy()
    for offset in range(0, anchor_bytes - 8, 8):
        hashes *= GOLDEN_GAMMA
        hashes += word_hashes[offset : offset + n_substrings]
    width = 1
    target_width = min_bytes - anchor_bytes + 1
    while width < target_width:
        step = min(width, target_width - width)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        width += step
    return hashes


def _find_anchor_runs(
    block: pa.Table, min_bytes: int, anchor_bytes: int
) -> _AnchorRuns:
    data, offsets = arrays.flatten_bytes(block["text"])
    # Also break runs at the first window that overlaps the next text, and at the start of that text.
    boundaries = np.concatenate([offsets, offsets - min_bytes + 1])
    n_windows = max(len(data) - min_bytes + 1, 0)
    starts = [np.zeros(0, np.int64)]
    keys = [np.zeros(0, np.uint64)]
    for offset in range(0, n_windows, step := 1 << 15):
        anchors = _compute_anchor_hashes(
            data[offset : offset + step + min_bytes - 1], min_bytes, anchor_bytes
        )
        is_start = arrays.row_change_mask(anchors)
        is_start[
            boundaries[(boundaries >= offset) & (boundaries < offset + len(anchors))]
            - offset
        ] = True
        local_starts = np.flatnonzero(is_start)
        starts.append(offset + local_starts)
        keys.append(mix64(anchors[local_starts]))
    starts = np.concatenate(starts)
    keys = np.concatenate(keys)
    ends = np.append(starts, n_windows)[1:]
    is_within_text = (
        starts + min_bytes <= offsets[np.searchsorted(offsets, starts, "right")]
    )
    n_parts = is_within_text * -((starts - ends) // _LONGEST_STRETCH)
    starts = np.repeat(starts, n_parts) + _LONGEST_STRETCH * arrays.concat_ranges(
        0, n_parts
    )
    lengths = np.minimum(np.repeat(ends, n_parts) - starts, _LONGEST_STRETCH)
    return _AnchorRuns(
        np.repeat(keys, n_parts),
        np.arange(len(starts)) // _ANCHORS_PER_CELL,
        starts,
        lengths,
    )


def _build_passages(
    block: pa.Table, stretches: _AnchorRuns, tally: KeyCounts, min_bytes: int
) -> tasks.Parts:
    """Merge adjacent anchor runs of the same cell into passages, dropping runs with a unique anchor."""
    shared = np.flatnonzero(tally.counts > 1)
    starts, n_windows, counts, cells = (
        column[shared] for column in (stretches.starts, stretches.n_windows, *tally)
    )
    is_first = arrays.row_change_mask(cells)
    is_first[1:] |= (starts[1:] != starts[:-1] + n_windows[:-1]) | (
        n_windows[:-1] == _LONGEST_STRETCH
    )
    data, offsets = arrays.flatten_bytes(block["text"])
    rows = np.searchsorted(offsets, starts, "right") - 1
    first_runs = np.flatnonzero(is_first | arrays.row_change_mask(rows))
    rows, starts, lengths = (
        rows[first_runs],
        starts[first_runs],
        np.add.reduceat(n_windows, first_runs) + min_bytes - 1,
    )
    passages = {
        **{name: block[name].take(rows) for name in tasks.TEXT_KEY},
        "start": starts - offsets[rows],
        "end": starts - offsets[rows] + lengths,
        "cell": cells[first_runs],
        "most_uses": np.maximum.reduceat(
            np.where(counts < MAX_COUNT, counts, _COUNTLESS), first_runs
        ),
        "n_copies": np.ones(len(rows), np.int64),
        "content": _slice_bytes(data, starts, lengths),
    }
    distinct, duplicates = _deduplicate_passages(pa.table(passages))
    yield distinct.columns
    yield *duplicates.columns[:-1], pa.nulls(len(duplicates))


def _slice_bytes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    buffer = data.tobytes()
    spans = zip(starts.tolist(), (starts + lengths).tolist(), strict=True)
    return pa.array([buffer[start:end] for start, end in spans], pa.large_binary())


def _mitigate_cell_skew(
    passages: DataFrame, max_bytes: int, mitigate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``mitigate`` to the passages of any cells that are hot or have more than ``max_bytes`` to sort."""
    n_bytes = F.sum(F.length("content")).alias("cell_bytes")
    n_passages = F.count("content").alias("n_passages")
    cell_sizes = tasks.settle(passages.groupBy("cell").agg(n_bytes, n_passages))
    avg_per_partition = cell_sizes.agg(total("n_passages")).first()[
        0
    ] / get_shuffle_partitions(passages.sparkSession)
    is_hot = F.col("n_passages") > max(
        _HOT_PARTITIONS * avg_per_partition, _LEAST_HOT_PASSAGES
    )
    skewed_cells = cell_sizes.filter(is_hot | (F.col("cell_bytes") > max_bytes))
    if skewed_cells.isEmpty():
        return passages
    joined = join_skewed(passages, skewed_cells, ["cell"], by="doc_id", how="left")
    is_regular = F.col("cell_bytes").isNull() | F.col("content").isNull()
    regular, skewed = (
        joined.filter(condition).select(passages.columns)
        for condition in (is_regular, ~is_regular)
    )
    return regular.union(mitigate(skewed))


def _split_cells(passages: DataFrame, min_bytes: int) -> DataFrame:
    """Split passages again using longer anchors, with one cell per anchor.

    Longer anchors extend past shared boilerplate into the varied text around it, which spreads out a hot cell.
    """

    def split_passages(batch: pa.RecordBatch) -> tuple:
        runs = _find_anchor_runs(
            batch, min_bytes, max(1, min_bytes - _FINE_ANCHOR_SLACK)
        )
        data, offsets = arrays.flatten_bytes(batch["text"])
        rows = np.searchsorted(offsets, runs.starts, "right") - 1
        lengths = runs.n_windows + min_bytes - 1
        starts = batch["start"].to_numpy()[rows] + runs.starts - offsets[rows]
        spans = (
            *(batch[name].take(rows) for name in tasks.TEXT_KEY),
            starts,
            starts + lengths,
        )
        counts = np.full(len(rows), _COUNTLESS), batch["n_copies"].take(rows)
        return (
            *spans,
            runs.keys.view(np.int64),
            *counts,
            _slice_bytes(data, runs.starts, lengths),
        )

    subpassages = tasks.map_texts(
        passages.withColumnRenamed("content", "text"), split_passages, _PASSAGES
    )
    return _merge_across_tasks(tasks.settle(subpassages))


def _merge_across_tasks(passages: DataFrame) -> DataFrame:
    """Deduplicate passages across partitions, setting the content of full duplicates to null.

    This is the distributed version of :func:`_deduplicate_passages` and scales to any number of copies.
    """
    first_id = F.when(F.count("*") > 1, F.min("doc_id")).alias("first_id")
    content_stats = passages.groupBy("content").agg(
        first_id, F.sum("n_copies").alias("all_copies")
    )
    joined = join_skewed(
        passages,
        tasks.settle(content_stats.dropna()),
        ["content"],
        by="doc_id",
        how="left",
    )
    is_duplicate = (F.col("doc_id") > F.col("first_id")).eqNullSafe(True)
    has_other_uses = F.col("most_uses") > F.coalesce("all_copies", "n_copies")
    merged = joined.filter(is_duplicate | has_other_uses).withColumn(
        "content", F.when(~is_duplicate, F.col("content"))
    )
    return tasks.settle(merged.select(passages.columns))


def _deduplicate_passages(passages: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Deduplicate passages by content, keeping the copy from the document with the smallest id.

    Returns the passages that still need sorting and the duplicates from later documents. If the copies
    account for every occurrence of their anchors, nothing else can match the first copy, so it is dropped.
    """
    content_ids = (
        arrays.unchunked(passages["content"]).dictionary_encode().indices.to_numpy()
    )
    doc_ids = passages["doc_id"].to_numpy()
    n_copies = passages["n_copies"].to_numpy().copy()
    order = np.lexsort([doc_ids, content_ids])
    first_rows = order[arrays.row_change_mask(content_ids[order])]
    is_duplicate = doc_ids > doc_ids[first_rows[content_ids]]
    has_other_uses = (
        passages["most_uses"].to_numpy()
        > np.bincount(content_ids, n_copies)[content_ids]
    )
    np.add.at(n_copies, first_rows[content_ids[is_duplicate]], n_copies[is_duplicate])
    passages = passages.set_column(
        passages.column_names.index("n_copies"), "n_copies", [n_copies]
    )
    return passages.filter(~is_duplicate & has_other_uses), passages.filter(
        is_duplicate
    )


def _sort_shards(
    passages: DataFrame, min_bytes: int, shard_bytes: int, memory_bytes: int
) -> DataFrame:
    spark = passages.sparkSession
    spill_uri = storage.to_arrow_uri(spark, tasks.create_work_folder(spark, "spill"))
    n_shards = tasks.compute_group_count(passages, F.length("content"), shard_bytes)
    shards = passages.withColumn("shard", tasks.hash_bucket(n_shards, "cell")).drop(
        "cell"
    )

    def find_repeated_spans(batches: Iterator[pa.RecordBatch]) -> tasks.Parts:
        with SpillSpace(spill_uri, memory_bytes) as space:
            shard = _Shard(space)
            for chunk in tasks.coalesce_batches(batches, space.share_bytes // 2):
                distinct, duplicates = _deduplicate_passages(chunk)
                shard.add(distinct)
                yield duplicates.select([*tasks.TEXT_KEY, "start", "end"]).columns
            yield from shard.repeated_spans(min_bytes)

    return tasks.stream_groups(shards, ["shard"], find_repeated_spans, _SPANS, n_shards)


class _Shard:
    """Passages concatenated in a spillable array. Only their offsets always stay in memory."""

    def __init__(self, space: SpillSpace):
        self._space = space
        self._symbols = SpillArray(space, np.int16)
        self._origins = SpillArray(space, np.int64, 3)
        self._offsets = np.zeros(1, np.int64)

    def add(self, passages: pa.Table) -> None:
        data, offsets = arrays.flatten_bytes(passages["content"])
        self._offsets = np.append(
            self._offsets, len(self._symbols) + np.cumsum(np.diff(offsets) + 1)
        )
        self._symbols.append(
            np.insert(data.astype(np.int16) + _FIRST_BYTE, offsets[1:], _SEPARATOR)
        )
        self._origins.append(
            np.column_stack(
                [passages[name].to_numpy() for name in (*tasks.TEXT_KEY, "start")]
            )
        )

    def repeated_spans(self, min_bytes: int) -> tasks.Parts:
        if not len(self._symbols):
            return
        self._symbols.append(np.zeros(1))
        position_queue = SpillQueue(self._space, len(self._symbols), 1)
        for positions in self._repeated_windows(min_bytes):
            position_queue.push(positions, positions[:, None])
        for rows in position_queue.drain():
            run_starts, n_windows = arrays.runs(rows[:, 0] - np.arange(len(rows)))
            positions = rows[run_starts, 0]
            passage_ids = self._passages_at(positions)
            doc_ids, versions, starts = self._origins.take(passage_ids).T
            starts = starts + positions - self._offsets[passage_ids]
            yield doc_ids, versions, starts, starts + n_windows + min_bytes - 1

    def _repeated_windows(self, min_bytes: int) -> Iterator[np.ndarray]:
        """Yield the positions of windows that also occur in a document with a smaller id.

        Suffixes with a common prefix of ``min_bytes`` are adjacent in the suffix array. Within each such
        group, all suffixes except those from the first document are duplicates.
        """
        pending = np.zeros(0, np.int64)
        for positions, lcp in build_suffix_array(
            self._symbols, _FIRST_BYTE + 256, self._space
        ):
            positions = np.concatenate([pending, positions])
            is_group_start = np.concatenate(
                [np.zeros(len(pending), bool), lcp < min_bytes]
            )
            is_group_start[0] = True
            is_candidate = ~(is_group_start & np.append(is_group_start[1:], False))
            positions = positions[is_candidate]
            is_group_start = is_group_start[is_candidate]
            group_ids = np.cumsum(is_group_start) - 1
            passage_ids = self._passages_at(positions)
            doc_ids = self._origins.take(passage_ids)[:, 0]
            is_duplicate = (
                doc_ids
                > np.minimum.reduceat(doc_ids, np.flatnonzero(is_group_start))[
                    group_ids
                ]
            )
            is_full_window = positions + min_bytes < self._offsets[passage_ids + 1]
            yield positions[is_full_window & is_duplicate]
            pending = positions[
                is_full_window & ~is_duplicate & (group_ids == group_ids[-1])
            ]

    def _passages_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._offsets[1:-1], positions, "right")


def _remove_spans(batch: pa.RecordBatch) -> tuple:
    data, offsets = arrays.flatten_bytes(batch["text"])
    spans, n_spans = arrays.flatten_lists(batch["spans"])
    # Pad each text by one position so that spans from adjacent texts are not merged.
    bases = offsets + np.arange(len(offsets))
    starts, ends = arrays.merge_spans(
        *(
            bound.to_numpy() + np.repeat(bases[:-1], n_spans)
            for bound in spans.flatten()
        )
    )
    span_offsets = np.searchsorted(starts, bases)
    rows = arrays.lengths_to_segment_ids(np.diff(span_offsets))
    kept = np.delete(data, arrays.concat_ranges(starts - rows, ends - starts))
    removed = pa.StructArray.from_arrays(
        [starts - bases[rows], ends - bases[rows]], ["start", "end"]
    )
    kept_offsets = offsets - arrays.lengths_to_offsets(ends - starts)[span_offsets]
    return (
        batch["doc_id"],
        np.diff(offsets),
        arrays.listed(removed, span_offsets),
        arrays.pack_binary(kept, kept_offsets),
    )
