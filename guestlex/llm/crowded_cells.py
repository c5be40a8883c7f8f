"""Skew handling for cells of the Jaccard join that contain many unrelated documents.

Such cells occur when no shingle is rare, as in templated text. They are prefiltered using small bitmaps
instead of the full sets, which splits each one into clusters of potentially similar documents.

Filtering is quadratic in cell size, so the largest cells are regrouped first. The shingles are hashed
into more parts than the maximum number of differences between two similar sets, so similar sets are
equal in at least one part (Arasu, Ganti and Kaushik, 2006). Each part's hash is the key of a finer cell.
A whole part is rare even when each of its shingles is common.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guestlex.llm import arrays, tasks
from guestlex.llm.bitmap_bound import Bitmaps
from guestlex.llm.components import find_connected_components
from guestlex.operators.layout import broadcast_if_small, join_skewed

# A document takes one tile slot, plus one more per this many shingles.
_SHINGLES_PER_PLACE = 2048
# Size of a tile of bitmaps relative to a tile of full sets.
_SCREENING_FACTOR = 8
# Small bitmap searches are sent to Python in batches of about this many slots.
_BUNDLE_PLACES = 1 << 15
# Approximate cost of replicating a bitmap to one more cell, measured in bitmap comparisons.
_COPY_COST = 256

_SKETCH = ["size_class", "doc_id", "label", "n_shingles"]
_CELL = ["cell", "largest", "n_outer", "n_places"]


def size_class_width(threshold: Fraction) -> float:
    """Return a strict upper bound on the difference between the log sizes of two similar sets."""
    return 0.001 - math.log(threshold)


def places() -> Column:
    """Return an aggregate expression for the number of tile slots the entries occupy."""
    return F.sum(1 + F.floor(F.col("n_shingles") / _SHINGLES_PER_PLACE))


def index_range(count: Column) -> Column:
    """Return the array ``0 .. count - 1``. ``count`` must be positive."""
    return F.sequence(F.lit(0).cast("long"), count - 1)


def plan_remaining_searches(
    entries: DataFrame, threshold: Fraction, tile_size: int
) -> DataFrame | None:
    """Plan searches covering each cell's potentially similar pairs with different labels. Return None if there are none."""
    if (cells := _find_multi_label_cells(entries)).isEmpty():
        return None
    clusters = broadcast_if_small(
        _cluster_by_bitmap(entries, cells, threshold, _SCREENING_FACTOR * tile_size)
    )
    clustered = entries.join(clusters, "doc_id").withColumn(
        "cell", F.xxhash64("cell", "cluster")
    )
    if (cells := _find_multi_label_cells(clustered)).isEmpty():
        return None
    return _in_grid(_filter_to_cells(clustered, cells), tile_size)


def compute_part_hashes(
    keys: np.ndarray, sizes: np.ndarray, max_size: int, threshold: Fraction
) -> np.ndarray:
    """Return one row of part hashes for each of the concatenated sets of hashed ``keys``.

    Two similar sets share a hash in at least one column, provided one has at most ``max_size`` elements.
    """
    n_parts = math.floor(max_size * (1 / threshold - 1)) + 1
    part_ids = ((keys >> np.uint64(32)) % np.uint64(n_parts)).view(np.int64)
    sums = np.zeros(len(sizes) * n_parts, np.uint64)
    np.add.at(sums, arrays.lengths_to_segment_ids(sizes) * n_parts + part_ids, keys)
    return sums.view(np.int64).reshape(len(sizes), n_parts)


def _find_multi_label_cells(entries: DataFrame) -> DataFrame:
    """Return multi-label cells with their ``largest`` label, slots outside it (``n_outer``) and total slots (``n_places``)."""
    label_sizes = entries.groupBy("cell", "size_class", "label").agg(
        places().alias("places")
    )
    cells = label_sizes.groupBy("cell", "size_class").agg(
        F.max_by("label", "places").alias("largest"),
        (F.sum("places") - F.max("places")).alias("n_outer"),
        F.sum("places").alias("n_places"),
    )
    return tasks.settle(cells.filter("n_outer > 0"))


def _filter_to_cells(entries: DataFrame, cells: DataFrame) -> DataFrame:
    return join_skewed(entries, cells.select(_CELL), ["cell"], by="doc_id")


def _in_grid(entries: DataFrame, tile_size: int) -> DataFrame:
    """Replicate entries so that those outside their cell's largest component are compared with all others.

    Each entry is copied to one column of a grid of searches, and entries outside the largest component also to one row.
    ``in_row`` and ``in_column`` record which side of its ``search`` an entry is on. Most cells need a single search.
    """
    n_rows = F.ceil(F.col("n_outer") / tile_size)
    n_columns = F.ceil(F.col("n_places") / tile_size)
    search = F.col("search")
    row_index = F.when(
        F.col("label") != F.col("largest"), tasks.hash_bucket(n_rows, "doc_id")
    )
    column_index = tasks.hash_bucket(n_columns, "doc_id")
    column_searches = F.transform(
        index_range(n_rows), lambda row: row * n_columns + column_index
    )
    row_searches = F.transform(
        index_range(n_columns), lambda column: row_index * n_columns + column
    )
    return (
        entries.withColumn(
            "search",
            F.explode(
                F.when(row_index.isNull(), column_searches).otherwise(
                    F.array_union(column_searches, row_searches)
                )
            ),
        )
        .withColumn("in_row", row_index.eqNullSafe(F.floor(search / n_columns)))
        .withColumn("in_column", column_index == search % n_columns)
    )


def _cluster_by_bitmap(
    entries: DataFrame, cells: DataFrame, threshold: Fraction, tile_size: int
) -> DataFrame:
    """Return the ``cluster`` of each ``doc_id`` whose bitmap is close to that of a document with a different label."""
    sketches, cells = _select_cheapest_cells(entries, cells, threshold, tile_size)
    n_copies = F.col("n_places") * (2 * F.ceil(F.col("n_outer") / tile_size) - 1)
    n_bundles = tasks.compute_group_count(cells, n_copies, _BUNDLE_PLACES)
    bundle = tasks.hash_bucket(n_bundles, "cell", "search").alias("bundle")
    grid = _in_grid(sketches, tile_size).select(
        bundle, "cell", "search", "in_row", "in_column", *_SKETCH, "bitmap"
    )
    cluster_bundle = partial(_cluster_cell_group, threshold=threshold)
    roots = find_connected_components(
        tasks.map_groups(
            grid, ["bundle"], cluster_bundle, "node long, root long", n_bundles
        )
    )
    return tasks.settle(
        roots.union(roots.select("root", "root").distinct()).toDF("doc_id", "cluster")
    )


def _select_cheapest_cells(
    entries: DataFrame, cells: DataFrame, threshold: Fraction, tile_size: int
) -> tuple[DataFrame, DataFrame]:
    """Choose the cells to prefilter and return (sketches, cells). The choice affects cost only, not recall.

    Cells larger than one tile are replaced by finer cells in each size class where the estimated cost is lower.
    It is not lower for near-duplicates just below the threshold, since they are equal in many parts.
    """
    is_oversized = F.col("n_outer") > tile_size
    oversized_cells = cells.filter(is_oversized)
    if oversized_cells.isEmpty():
        return _build_sketches(_filter_to_cells(entries, cells), threshold), cells
    sketches = tasks.settle(
        _build_sketches(
            _filter_to_cells(entries, oversized_cells), threshold, with_parts=True
        )
        .drop(*_CELL)
        .distinct()
    )
    parts = sketches.select(*_SKETCH, F.posexplode("parts").alias("part", "hash"))
    regrouped = parts.select(
        F.xxhash64("size_class", "part", "hash").alias("cell"), *_SKETCH
    )
    finer_cells = _find_multi_label_cells(regrouped)

    cost = (F.col("n_outer").cast("double") + _COPY_COST) * F.col("n_places")
    savings = oversized_cells.select("size_class", cost.alias("saved")).union(
        finer_cells.select("size_class", -cost)
    )
    # Safe to collect: size classes grow geometrically, so there are few of them.
    cheaper_classes = (
        savings.groupBy("size_class")
        .agg(F.sum("saved").alias("saved"))
        .filter("saved > 0")
        .collect()
    )
    is_cheaper = F.col("size_class").isin([row.size_class for row in cheaper_classes])
    unchanged_cells = cells.filter(~(is_oversized & is_cheaper))
    finer_cells = finer_cells.filter(is_cheaper)
    regrouped_sketches = _filter_to_cells(regrouped, finer_cells).join(
        sketches.drop("parts"), _SKETCH
    )
    return _build_sketches(
        _filter_to_cells(entries, unchanged_cells), threshold
    ).unionByName(regrouped_sketches), unchanged_cells.union(finer_cells)


def _build_sketches(
    entries: DataFrame, threshold: Fraction, with_parts: bool = False
) -> DataFrame:
    """Replace each entry's shingle set with a ``bitmap`` and optionally ``parts`` hashes, both sized for its size class."""
    passthrough_columns = [*_CELL, *_SKETCH]

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> tasks.Parts:
        for batch in batches:
            for size_class in np.unique(size_classes := batch["size_class"].to_numpy()):
                rows = batch.filter(size_classes == size_class)
                keys, offsets = arrays.unpack_binary(rows["shingles"], np.uint64)
                max_size = math.ceil(
                    math.exp((size_class + 1) * size_class_width(threshold))
                )
                sketch_args = (keys, np.diff(offsets), max_size, threshold)
                row_offsets = np.arange(len(rows) + 1)
                words = Bitmaps.of(*sketch_args).words
                columns = [
                    *rows.select(passthrough_columns).columns,
                    arrays.pack_binary(words, words.shape[1] * row_offsets),
                ]
                if with_parts:
                    hashes = compute_part_hashes(*sketch_args)
                    columns.append(
                        pa.ListArray.from_arrays(
                            hashes.shape[1] * row_offsets, hashes.ravel()
                        )
                    )
                yield columns

    fields = [
        *(f"{name} long" for name in passthrough_columns),
        "bitmap binary",
        *["parts array<long>"] * with_parts,
    ]
    return tasks.map_partitions(
        entries.select(*passthrough_columns, "shingles"),
        sketch_batches,
        ", ".join(fields),
    )


def _cluster_cell_group(bundle: pa.Table, threshold: Fraction) -> tasks.Parts:
    bundle = bundle.sort_by([("cell", "ascending"), ("search", "ascending")])
    doc_ids, labels, sizes, in_row, in_column = (
        bundle[name].to_numpy()
        for name in ("doc_id", "label", "n_shingles", "in_row", "in_column")
    )
    words, offsets = arrays.unpack_binary(bundle["bitmap"], np.uint64)
    clusters = doc_ids.copy()
    for start, count in zip(
        *arrays.runs(bundle["cell"].to_numpy(), bundle["search"].to_numpy()),
        strict=True,
    ):
        group = slice(start, start + count)
        bitmaps = Bitmaps(
            words[offsets[group.start] : offsets[group.stop]].reshape(count, -1),
            sizes[group],
        )
        rows = np.flatnonzero(in_row[group])
        columns = np.flatnonzero(in_column[group])
        _merge_close_clusters(
            clusters[group],
            labels[group],
            columns,
            bitmaps.may_link(rows, columns, threshold),
        )
    yield doc_ids[doc_ids != clusters], clusters[doc_ids != clusters]


def _merge_close_clusters(
    clusters: np.ndarray,
    labels: np.ndarray,
    columns: np.ndarray,
    candidate_batches: Iterator[tuple],
) -> None:
    """Merge ``clusters`` in place for document pairs that have different labels and pass the bitmap filter."""
    for rows, is_close in candidate_batches:
        is_close &= labels[rows, None] != labels[columns]
        for i in np.flatnonzero(is_close.any(axis=1)):
            row_cluster = clusters[rows[i]]
            matched_clusters = clusters[columns[is_close[i]]]
            if (matched_clusters != row_cluster).any():
                clusters[np.isin(clusters, matched_clusters)] = row_cluster
