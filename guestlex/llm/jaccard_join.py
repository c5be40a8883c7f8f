"""Exact self-join of documents on the Jaccard similarity of their word shingles.

A similarity threshold implies a minimum number of shared shingles, so the join is a T-occurrence
search over inverted lists. The lists for a whole corpus do not fit in one task, so they are built per
*cell* (a blocking key). With shingles sorted by ascending frequency, two similar documents share at
least one prefix shingle (prefix filtering). Each prefix shingle maps to a cell, keyed by its leader
(the first document containing it) and the set's size class. Similar documents therefore always share
a cell, and a document whose prefix shingles are all unique is not assigned to any.

When no shingle is rare, as in templated text, cells become skewed with unrelated documents.
:mod:`guestlex.llm.crowded_cells` splits such cells into clusters of candidate matches, and inverted
lists are built only for those clusters.

Text is split into words on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle
yields a single shingle of all its words; a text with no words has no shingles and matches nothing.
Shingles are compared by their 64-bit hashes.
"""

import hashlib
import math
from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guestlex.llm import arrays, hashing, selection, tasks
from guestlex.llm.bitmap_bound import Bitmaps
from guestlex.llm.census import KeyCounts, with_key_counts
from guestlex.llm.components import find_connected_components
from guestlex.llm.crowded_cells import (
    index_range,
    size_class_width,
    places,
    plan_remaining_searches,
)
from guestlex.llm.divide_skip import InvertedIndex
from guestlex.operators.layout import broadcast_if_small, join_skewed

TILE_SIZE = 512

# Small searches are sent to Python workers in bundles of about this many shingles.
_BUNDLE_SHINGLES = 1 << 19

_LINKS = "node long, root long"
_SETS = (
    "doc_id long, n_shingles long, digest binary, shingles binary, "
    "cells array<struct<leader: long, size_class: long, indexed: boolean>>"
)


class SimilarPairs(NamedTuple):
    """Result of the similarity self-join.

    ``members`` maps each ``doc_id`` to its ``representative``, the smallest id with the same shingle set.
    ``pairs`` holds all similar pairs of representatives: ``left_id`` < ``right_id``, ``overlap`` and ``similarity``.
    """

    members: DataFrame
    pairs: DataFrame


class _Shingles(NamedTuple):
    keys: np.ndarray
    holders: np.ndarray
    offsets: np.ndarray


def find_similar_pairs(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_size: int = TILE_SIZE,
) -> SimilarPairs:
    """Return all pairs of distinct shingle sets with a Jaccard similarity of at least ``threshold``.

    Large cells are searched as a grid of tiles of about ``tile_size`` documents. The output grows with
    the number of matching pairs; for deduplication, :func:`near_duplicate_groups` is much cheaper.
    """
    threshold = _to_fraction(threshold)
    members, entries = _build_members_and_entries(
        documents, shingle_words, threshold, tile_size
    )
    schema = "left_id long, right_id long, overlap long, similarity double"
    find_pairs = partial(
        _search, search=_SimilaritySearch.all_pairs, threshold=threshold, schema=schema
    )
    pairs = find_pairs(
        entries.filter(~_is_skewed_cell()).withColumn("search", F.lit(0))
    )
    if (
        remaining := plan_remaining_searches(
            entries.filter(_is_skewed_cell()), threshold, tile_size
        )
    ) is not None:
        pairs = pairs.union(find_pairs(remaining))
    return SimilarPairs(members, pairs.distinct())


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (smallest id in its connected component).

    Two documents share an edge if their similarity is at least ``threshold``. Only pairs that are already
    connected are skipped, so the components are exact and a large group of near-duplicates takes linear
    time. A text that is null or has no words forms its own group, and rows with a null id are dropped.
    Duplicate rows produce duplicate results; different texts with the same id all contribute edges to that id.
    """
    threshold = _to_fraction(threshold)
    members, entries = _build_members_and_entries(
        documents, shingle_words, threshold, tile_size
    )
    find_edges = partial(
        _search,
        search=_SimilaritySearch.spanning_links,
        threshold=threshold,
        schema=_LINKS,
    )

    # First search each tile together with its cell's first tile, which connects a group of near-duplicates.
    tile_id = tasks.hash_bucket(F.col("n_tiles"), "doc_id")
    search_ids = F.when(tile_id == 0, index_range(F.col("n_tiles"))).otherwise(
        F.array(tile_id)
    )
    roots = find_connected_components(
        find_edges(entries.withColumn("search", F.explode(search_ids)))
    )
    skewed = entries.filter(_is_skewed_cell()).join(
        broadcast_if_small(roots.toDF("doc_id", "root")), "doc_id", "left"
    )
    skewed = skewed.withColumn("label", F.coalesce("root", "doc_id"))
    if (remaining := plan_remaining_searches(skewed, threshold, tile_size)) is not None:
        new_edges = tasks.settle(find_edges(remaining))
        roots = (
            roots
            if new_edges.isEmpty()
            else find_connected_components(roots.union(new_edges))
        )

    with_roots = join_skewed(
        members,
        roots.toDF("representative", "root"),
        ["representative"],
        by="doc_id",
        how="left",
    )
    return with_roots.select(
        "doc_id",
        "n_shingles",
        F.coalesce("root", "representative").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the rows with the smallest id in each near-duplicate group, preserving all columns."""
    find_groups = partial(near_duplicate_groups, documents, shingle_words, threshold)
    return selection.drop_rejected_ids(
        documents,
        lambda: find_groups().filter(F.col("doc_id") != F.col("component_id")),
    )


def _to_fraction(threshold: float) -> Fraction:
    """Convert the threshold to a fraction, so that 9 shared shingles out of 10 meet 0.9 exactly."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(1_000_000)


def _build_members_and_entries(
    documents: DataFrame, n_words: int, threshold: Fraction, tile_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the members table and one entry per distinct shingle set and cell where it could have a match."""
    if n_words < 1:
        raise ValueError("a shingle needs at least one word")
    extract = partial(_build_shingles, n_words=n_words)
    assign = partial(_assign_cells, threshold=threshold)
    sets = tasks.settle(
        with_key_counts(tasks.select_texts(documents), extract, assign, _SETS)
    )
    ids = (
        sets.dropna(subset="digest")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n"))
    )
    duplicates = tasks.settle(ids.filter("n > 1").drop("n"))
    sets = join_skewed(sets, duplicates, ["digest"], by="doc_id", how="left")
    sets = sets.withColumn("representative", F.coalesce("first_id", "doc_id"))

    distinct = sets.filter(F.col("doc_id") == F.col("representative"))
    entries = distinct.select(
        "doc_id",
        F.col("doc_id").alias("label"),
        "n_shingles",
        "shingles",
        F.inline("cells"),
    )
    entries = entries.withColumn("cell", F.xxhash64("leader", "size_class"))
    has_pairs = (F.count("*") > 1) & F.bool_or("indexed")
    cells = entries.groupBy("cell").agg(
        F.when(has_pairs, F.ceil(places() / tile_size)).alias("n_tiles")
    )
    entries = join_skewed(entries, tasks.settle(cells.dropna()), ["cell"], by="doc_id")
    return sets.select("doc_id", "n_shingles", "representative"), entries


def _is_skewed_cell() -> Column:
    return F.col("n_tiles") > 2


def _build_shingles(block: pa.Table, n_words: int) -> _Shingles:
    keys, sizes = [], []
    for chunk in tasks.iter_text_chunks(block):
        words = hashing.tokenize_whitespace(chunk["text"])
        distinct, offsets = hashing.deduplicate_per_text(
            *hashing.hash_ngrams(words.hashes(), words.offsets, n_words)
        )
        keys.append(distinct)
        sizes.append(np.diff(offsets))
    sizes = np.concatenate(sizes)
    return _Shingles(
        np.concatenate(keys),
        arrays.lengths_to_segment_ids(sizes),
        arrays.lengths_to_offsets(sizes),
    )


def _assign_cells(
    block: pa.Table, shingles: _Shingles, tally: KeyCounts, threshold: Fraction
) -> tasks.Parts:
    """Assign each document to its cells. Within a block, a shingle set is emitted only on its first occurrence."""
    rows, seen = [], set()
    unique_counts = np.diff(
        np.searchsorted(np.flatnonzero(tally.counts == 1), shingles.offsets)
    ).tolist()
    offsets = shingles.offsets.tolist()
    for start, end, n_unique in zip(offsets, offsets[1:], unique_counts, strict=False):
        size, row = end - start, (None, None, None)
        if size and size - n_unique >= threshold * size:
            shingle_bytes = shingles.keys[start:end].tobytes()
            digest = hashlib.sha256(shingle_bytes).digest()
            row = digest, None, None
            if digest not in seen:
                seen.add(digest)
                leaders = tally.leaders[start:end]
                frequency_order = np.lexsort([leaders, tally.counts[start:end]])
                row = (
                    digest,
                    shingle_bytes,
                    _cells(leaders[frequency_order], n_unique, threshold),
                )
        rows.append(row)
    yield block["doc_id"], np.diff(shingles.offsets), *zip(*rows, strict=True)


def _cells(
    leaders: np.ndarray, n_unique: int, threshold: Fraction
) -> list[tuple[int, int, bool]]:
    """Return a set's ``(leader, size_class, indexed)`` cells, given its shingles' leaders, rarest shingle first.

    A set probes for smaller matches, which are in its own size class or the one below. Matching a larger
    set requires a greater overlap, so the indexing prefix can be shorter than the probing prefix.
    """
    size = len(leaders)
    size_class = int(math.log(size) / size_class_width(threshold))
    probe_prefix, index_prefix = (
        set(leaders[n_unique : size - math.ceil(overlap_ratio * size) + 1].tolist())
        for overlap_ratio in (threshold, 2 * threshold / (1 + threshold))
    )
    same_class_cells = [
        (leader, size_class, leader in index_prefix) for leader in probe_prefix
    ]
    return same_class_cells + [
        (leader, size_class - 1, False) for leader in probe_prefix
    ]


def _search(
    entries: DataFrame, search: Callable, threshold: Fraction, schema: str
) -> DataFrame:
    """Apply the ``search`` function to the entries, grouped by their ``cell`` and ``search`` columns."""
    n_bundles = tasks.compute_group_count(
        entries, F.col("n_shingles"), _BUNDLE_SHINGLES
    )
    bundle = tasks.hash_bucket(n_bundles, "cell", "search").alias("bundle")
    bundles = entries.select(
        bundle, "cell", "search", "n_shingles", "doc_id", "label", "indexed", "shingles"
    )

    def search_bundle(table: pa.Table) -> tasks.Parts:
        table = table.sort_by(
            [(name, "ascending") for name in ("cell", "search", "n_shingles", "doc_id")]
        )
        ids, labels, indexed = (
            table[name].to_numpy() for name in ("doc_id", "label", "indexed")
        )
        keys, offsets = arrays.unpack_binary(table["shingles"], np.uint64)
        sets, results = np.split(keys, offsets[1:-1]), []
        for start, count in zip(
            *arrays.runs(table["cell"].to_numpy(), table["search"].to_numpy()),
            strict=True,
        ):
            group = slice(start, start + count)
            if indexed[group][:-1].any():
                results.extend(
                    search(
                        _SimilaritySearch(
                            sets[group],
                            ids[group],
                            labels[group],
                            indexed[group],
                            threshold,
                        )
                    )
                )
        yield list(zip(*results, strict=True))

    return tasks.map_groups(bundles, ["bundle"], search_bundle, schema, n_bundles)


class _SimilaritySearch:
    """Similarity search over sets sorted by size, where each set probes the indexed sets that precede it."""

    def __init__(
        self,
        sets: list,
        ids: np.ndarray,
        labels: np.ndarray,
        is_indexed: np.ndarray,
        threshold: Fraction,
    ):
        self._sets = sets
        self._ids = ids
        self._labels = labels
        self._share = threshold / (1 + threshold)
        positions = np.arange(len(sets))
        sizes = np.array(list(map(len, sets)))
        indexed = np.flatnonzero(is_indexed)
        bounds = Bitmaps.of(np.concatenate(sets), sizes, sizes[-1], threshold).may_link(
            positions, indexed, threshold
        )
        is_candidate = np.vstack([mask for _, mask in bounds]) & (
            indexed < positions[:, None]
        )
        is_needed = is_candidate.any(axis=0)
        self._is_close = is_candidate[:, is_needed]
        self._indexed = indexed[is_needed]
        self._queries, self._sizes = (
            np.flatnonzero(is_candidate.any(axis=1)),
            sizes[self._indexed],
        )

    @cached_property
    def _index(self) -> InvertedIndex:
        return InvertedIndex([self._sets[position] for position in self._indexed])

    def all_pairs(self) -> Iterator[tuple]:
        for query, query_id in zip(
            self._queries, self._ids[self._queries], strict=True
        ):
            for match, overlap in self._partners(query, self._ids != query_id):
                union = len(self._sets[query]) + len(self._sets[match]) - overlap
                yield *sorted([query_id, self._ids[match]]), overlap, overlap / union

    def spanning_links(self) -> Iterator[tuple]:
        """Link each label to the smallest label in its component. Sets sharing a label are already connected."""
        labels = self._labels.copy()
        for query in self._queries:
            while match := next(self._partners(query, labels != labels[query]), None):
                low, high = sorted([labels[query], labels[match[0]]])
                labels[labels == high] = low
        changed = labels != self._labels
        return iter(
            set(
                zip(
                    self._labels[changed].tolist(),
                    labels[changed].tolist(),
                    strict=True,
                )
            )
        )

    def _partners(
        self, query: int, include_mask: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        min_overlap = -(
            -(len(self._sets[query]) + self._sizes)
            * self._share.numerator
            // self._share.denominator
        )
        eligible = (
            include_mask[self._indexed]
            & self._is_close[query]
            & (min_overlap <= self._sizes)
        )
        if eligible.any():
            for position, overlap in self._index.search(
                self._sets[query], min_overlap, eligible
            ):
                yield self._indexed[position], overlap
