"""Exact top-k inner product search using block-max pruning (Mallia, Suel and Tonellotto, 2024).

Each vector component is treated as a term. The vectors in a shard are reordered so that similar ones are
adjacent, then split into contiguous blocks. Each block stores the maximum and minimum value of every term,
which give an upper bound on the score of any query against any vector in the block. A query visits the
blocks in descending order of that bound, scores each using the block's forward index, and stops when the
next bound is below its k-th best score.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guestlex.llm import arrays, tasks
from guestlex.llm.side_tables import SideTable
from guestlex.operators.reports import top_per_group

# Vectors with a component this large may need arbitrary-precision integers, so they are
# processed separately to avoid slowing down the rest.
_LARGE_MAGNITUDE_THRESHOLD = 1 << 24
_INT64_INFO = np.iinfo(np.int64)
_OVERFLOW_MESSAGE = "a score among the best does not fit 64 bits"
_QUERY_BATCH_SIZE = 128
_MAX_BLOCKS_PER_STEP = 16


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and ``vector``, where each component of ``embedding`` is quantized to ``floor(scale * x)``.

    The quantized integers are stored as doubles, which represent them exactly at any magnitude. Rows are
    dropped only if the id is null, or if the embedding is null or has a null or non-finite component.
    """

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return F.when(
            F.abs(scaled) < 2.0**53, F.floor(scaled).cast("double")
        ).otherwise(scaled)

    valid_df = embeddings.filter(
        F.forall("embedding", lambda x: F.abs(x) < float("inf"))
        & F.col("vec_id").isNotNull()
    )
    return valid_df.select(
        F.col("vec_id").cast("long"),
        F.transform("embedding", quantize_component).alias("vector"),
    )


def top_k_search(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    exclude_own_id: bool = True,
    block_size: int = 16,
    shard_values: int = 1 << 20,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs must be in the format produced by :func:`quantize`. Ties are broken by the smaller ``vec_id``,
    a query with fewer than ``k`` candidates returns all of them, and shorter vectors are zero-padded. Rows are
    deduplicated by id, keeping the lexicographically largest vector. Scores are exact for vectors of any
    dimension and magnitude, and the job fails only if a score that belongs in the result overflows 64 bits.

    Each vector is shuffled once, to a shard of about ``shard_values`` components. Each shard builds its
    index once and streams the queries from shared storage.
    """
    if k < 1 or block_size < 1:
        raise ValueError("k and block_size must be positive")
    query_table = SideTable.store(
        queries.groupBy("vec_id").agg(
            F.max("vector").alias("vector"), F.lit(0).alias("part")
        )
    )
    n_shards = tasks.compute_group_count(vectors, F.size("vector") + 1, shard_values)
    shards = vectors.select(
        "vec_id", "vector", tasks.hash_bucket(n_shards, "vec_id").alias("shard")
    )

    def search_shard(batches: Iterator[pa.RecordBatch]) -> tasks.Parts:
        indexes = [
            BlockMaxIndex(*part, block_size)
            for part in _split_by_magnitude(pa.Table.from_batches(batches))
        ]
        for query_ids, weights in chain.from_iterable(
            map(_split_by_magnitude, query_table.batches(0, _QUERY_BATCH_SIZE))
        ):
            for index in indexes:
                ids, scores = index.search(
                    weights, k, query_ids if exclude_own_id else None
                )
                is_valid = scores > _sentinel_score(scores.dtype)
                yield np.repeat(query_ids, is_valid.sum(axis=1)), ids[
                    is_valid
                ], _to_int64_scores(scores[is_valid])

    candidates = tasks.stream_groups(
        shards,
        ["shard"],
        search_shard,
        "query_id long, vec_id long, score long",
        n_shards,
    )
    ranked = top_per_group(
        candidates, ["query_id"], [F.desc_nulls_last("score"), "vec_id"], k
    )
    score = F.coalesce("score", F.raise_error(F.lit(_OVERFLOW_MESSAGE)))
    return ranked.select(
        "query_id", F.col("place").alias("rank"), "vec_id", score.alias("score")
    )


class BlockMaxIndex:
    """A block-max index that groups integer vectors, given in any order, into blocks by similarity."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_size: int):
        # Pad the last block by repeating its last vector, which leaves its bounds unchanged.
        positions = np.arange(-(-len(ids) // block_size) * block_size).reshape(
            -1, block_size
        )
        self._is_filler = positions >= len(ids)
        block_rows = _order_by_similarity(vectors, block_size).take(
            positions, mode="clip"
        )
        self._ids = ids[block_rows]
        self._forward = vectors[block_rows]
        self._extremes = np.hstack(
            [self._forward.max(axis=1), self._forward.min(axis=1)]
        ).astype(np.float64)
        self.blocks_scored = 0

    def search(
        self, queries: np.ndarray, k: int, exclude_ids: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` ids and scores per query. Each step scores the next blocks of all active queries."""
        queries = arrays.pad_or_truncate(queries, self._forward.shape[2])
        signed_parts = np.hstack(
            [np.maximum(queries, 0), np.minimum(queries, 0)]
        ).astype(np.float64)
        max_abs_sum = np.abs(signed_parts).sum(axis=1).max(initial=1) * np.abs(
            self._extremes
        ).max(initial=1)
        # Integer sums are exact in float64 below 2**53; beyond that, add a margin for rounding error.
        bounds = signed_parts @ self._extremes.T + (
            max_abs_sum * 1e-12 if max_abs_sum >= 1 << 53 else 0
        )
        bounds[np.isnan(bounds)] = np.inf
        forward = _to_exact_dtype(self._forward, max_abs_sum)
        queries = _to_exact_dtype(queries, max_abs_sum)
        score_type = object if forward.dtype == object else np.int64
        order = np.argsort(-bounds, axis=1)
        sentinel = _sentinel_score(score_type)

        best_ids = np.zeros((len(queries), k), np.int64)
        best_scores = np.full((len(queries), k), sentinel, score_type)
        active, n_visited = np.arange(len(queries)), 0
        while n_visited < len(forward):
            # A block whose bound equals the k-th score may still contain a tie with a smaller id.
            active = active[
                bounds[active, order[active, n_visited]] >= best_scores[active, -1]
            ]
            if not len(active):
                break
            blocks = order[
                active,
                n_visited : n_visited + min(1 + n_visited // 4, _MAX_BLOCKS_PER_STEP),
            ]
            n_visited += blocks.shape[1]
            self.blocks_scored += blocks.size
            candidates = forward[blocks].reshape(len(active), -1, forward.shape[2])
            scores = (candidates @ queries[active, :, None])[:, :, 0].astype(score_type)
            ids = self._ids[blocks].reshape(scores.shape)
            scores[self._is_filler[blocks].reshape(scores.shape)] = sentinel
            if exclude_ids is not None:
                scores[ids == exclude_ids[active, None]] = sentinel
            improves = scores.max(axis=1) >= best_scores[active, -1]
            rows = active[improves]
            ids = np.hstack([best_ids[rows], ids[improves]])
            scores = np.hstack([best_scores[rows], scores[improves]])
            top = np.lexsort([ids, -scores])[:, :k]
            best_ids[rows], best_scores[rows] = np.take_along_axis(
                ids, top, 1
            ), np.take_along_axis(scores, top, 1)
        return best_ids, best_scores


def _order_by_similarity(vectors: np.ndarray, block_size: int) -> np.ndarray:
    """Return an ordering that tightens block bounds by bisecting each range along the axis of two distant pivots."""
    scaled = (vectors / np.abs(vectors).max(initial=1)).astype(np.float32)
    order = np.arange(len(vectors))
    ranges = [(0, len(vectors))]
    while ranges:
        start, end = ranges.pop()
        if end - start > block_size:
            points = scaled[order[start:end]]
            pivot_a = points[np.square(points - points[0]).sum(axis=1).argmax()]
            pivot_b = points[np.square(points - pivot_a).sum(axis=1).argmax()]
            order[start:end] = order[start:end][
                np.argsort(points @ (pivot_a - pivot_b))
            ]
            middle = start + -((start - end) // block_size) // 2 * block_size
            ranges += [(start, middle), (middle, end)]
    return order


def _split_by_magnitude(
    rows: pa.Table | pa.RecordBatch,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Keep the lexicographically largest vector per id, then split into regular and large-magnitude groups."""
    ids, matrix = rows["vec_id"].to_numpy(), arrays.to_matrix(rows["vector"])
    if len(np.unique(ids)) < len(ids):
        # Match Spark's array ordering, in which a missing component sorts before any value.
        is_missing = (
            np.arange(matrix.shape[1])
            >= arrays.flatten_lists(rows["vector"])[1][:, None]
        )
        order = np.lexsort([*np.where(is_missing, np.inf, -matrix).T[::-1], ids])
        unique_rows = order[arrays.row_change_mask(ids[order])]
        ids, matrix = ids[unique_rows], matrix[unique_rows]
    is_large = np.abs(matrix).max(axis=1) >= _LARGE_MAGNITUDE_THRESHOLD
    return [(ids[mask], matrix[mask]) for mask in (~is_large, is_large) if mask.any()]


def _to_exact_dtype(values: np.ndarray, max_abs_sum: float) -> np.ndarray:
    """Cast integer values to the fastest dtype that represents sums up to ``max_abs_sum`` exactly."""
    if max_abs_sum < 1 << 62:
        return values.astype(np.float32 if max_abs_sum < 1 << 24 else np.int64)
    return np.frompyfunc(int, 1, 1)(values)


def _sentinel_score(score_type: np.dtype | type) -> float:
    return -np.inf if np.dtype(score_type).hasobject else _INT64_INFO.min + 1


def _to_int64_scores(scores: np.ndarray) -> pa.Array:
    """Convert scores to an int64 Arrow array.

    A score above the int64 range raises an error because it would rank in the top k. A score below the
    range becomes null, since results from other shards may still outrank it.
    """
    if (scores > _INT64_INFO.max).any():
        raise OverflowError(_OVERFLOW_MESSAGE)
    return pa.array(
        np.maximum(scores, _INT64_INFO.min).astype(np.int64),
        mask=scores < _INT64_INFO.min,
    )
