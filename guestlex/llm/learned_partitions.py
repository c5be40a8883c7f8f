"""Approximate nearest neighbour search by inner product, using learned partitions (Dong et al., 2020).

The k-NN graph of a sample is split into balanced partitions, and a small classifier is trained to extend
that partitioning to the whole space. It assigns each vector to its most probable partition and routes each
query to several partitions, whose vectors are then ranked by exact inner product.

The number of partitions to probe depends on how clustered the data is, so it is calibrated against a
brute-force search. The index is materialized once, sorted by partition, and is not shuffled during a
search: each task reads the queries routed to the partitions it holds. A query's most probable partitions
are searched first, and their k-th best score becomes the threshold for pruning results from the rest.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guestlex.llm import arrays, tasks
from guestlex.llm.graph_partition import balanced_partition
from guestlex.llm.router import Router, l2_normalize, fit_router
from guestlex.llm.side_tables import SideTable
from guestlex.operators.layout import get_shuffle_partitions
from guestlex.operators.reports import top_per_group

# Maximum total vector components in a sample. Bounds the data collected and broadcast, regardless of dimension.
MAX_SAMPLE_VALUES = 1 << 22
SHARD_VALUES = 1 << 21

_GRAPH_DEGREE = 10
_MIN_SAMPLES_PER_PARTITION = 16
_SCORE_BATCH_SIZE = 1 << 20
# The first 1/N of a query's probes run in an initial pass that sets its score threshold.
_INITIAL_PROBE_DIVISOR = 32
_NO_SCORE_THRESHOLD = float(np.finfo(float).min / 2)


class PartitionIndex(NamedTuple):
    """The materialized index ``rows`` (``partition``, ``vec_id``, ``vector``) and the row count per partition."""

    router: Router
    rows: DataFrame
    sizes: np.ndarray
    shard_rows: int


class Calibration(NamedTuple):
    """A probe count, with its recall and the fraction of the index scanned, measured on the trial queries."""

    n_probes: int
    recall: float
    scanned_share: float


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Materialize the searchable rows of ``embeddings`` (``vec_id``, ``embedding``) as ``vec_id`` and ``vector``.

    Drops rows with a null id, and vectors that are null, empty, all zero, or contain a null or
    non-finite component. Rows are deduplicated by id, keeping the lexicographically greatest vector.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    valid = embeddings.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    by_id = valid.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    return tasks.settle(by_id.agg(F.max("embedding").alias("vector")))


def build_index(
    vectors: DataFrame,
    n_partitions: int = 256,
    sample_size: int = 10_000,
    shard_values: int = SHARD_VALUES,
) -> PartitionIndex:
    """Index the output of :func:`filter_valid_vectors`, learning the partitions from up to ``sample_size`` vectors.

    The sample is selected by id hash, and a small sample yields fewer partitions. Rows are stored in
    shards of about ``shard_values`` components, so a skewed partition is spread across many tasks.
    """
    if min(n_partitions, sample_size, shard_values) < 1:
        raise ValueError("n_partitions, sample_size and shard_values must be positive")
    return index_vectors(
        vectors,
        _train_router(_sample_vectors(vectors, sample_size), n_partitions),
        shard_values,
    )


def index_vectors(
    vectors: DataFrame, router: Router, shard_values: int = SHARD_VALUES
) -> PartitionIndex:
    """Index the output of :func:`filter_valid_vectors` using an already trained ``router``."""

    def assign_partitions(batch: pa.RecordBatch) -> tuple:
        return (
            router.logits(arrays.to_matrix(batch["vector"])).argmax(axis=1),
            batch["vec_id"],
            batch["vector"],
        )

    schema = f"partition int, vec_id long, vector {dict(vectors.dtypes)['vector']}"
    assigned = tasks.map_partitions(
        vectors, lambda batches: map(assign_partitions, batches), schema
    )
    n_shards = tasks.compute_group_count(vectors, F.size("vector"), shard_values)
    rows = tasks.settle(
        assigned.repartitionByRange(
            n_shards, "partition", "vec_id"
        ).sortWithinPartitions("partition")
    )
    counts = dict(rows.groupBy("partition").count().collect())
    sizes = np.array(
        [counts.get(partition, 0) for partition in range(router.n_partitions)]
    )
    return PartitionIndex(router, rows, sizes, int(sizes.sum()) // n_shards + 1)


def calibrate(
    index: PartitionIndex,
    queries: DataFrame,
    k: int = 20,
    target_recall: float = 0.95,
    n_trials: int = 500,
) -> Calibration:
    """Find the smallest probe count whose recall@k reaches ``target_recall`` on up to ``n_trials`` sampled queries.

    The ground truth comes from a brute-force search of the whole index.
    """
    if not 0 < target_recall <= 1:
        raise ValueError("target_recall must be above 0 and at most 1")
    trials = _sample_vectors(queries, n_trials)
    n_partitions = index.router.n_partitions
    ground_truth = (
        _search_top_k(index, trials, k, n_partitions)
        .select("query_id", "partition")
        .toArrow()
    )
    if not len(ground_truth):
        return Calibration(n_partitions, 1.0, 1.0)
    trial_table = trials.toArrow().sort_by("vec_id")
    probe_order = index.router.preferences(arrays.to_matrix(trial_table["vector"]))
    query_idx = np.searchsorted(
        trial_table["vec_id"].to_numpy(), ground_truth["query_id"].to_numpy()
    )
    probe_ranks = np.argsort(probe_order, axis=1)[
        query_idx, ground_truth["partition"].to_numpy()
    ]
    recalls = np.cumsum(np.bincount(probe_ranks)) / len(ground_truth)
    n_probes = int(np.searchsorted(recalls, target_recall)) + 1
    scanned_fraction = (
        index.sizes[probe_order[:, :n_probes]].sum(axis=1).mean() / index.sizes.sum()
    )
    return Calibration(n_probes, float(recalls[n_probes - 1]), float(scanned_fraction))


def search(
    index: PartitionIndex, queries: DataFrame, k: int = 20, n_probes: int | None = None
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, 1-based ``rank``, ``vec_id`` and inner product ``score``.

    ``queries`` must be the output of :func:`filter_valid_vectors`. A query never matches the vector with
    its own id. Scores are summed in double precision in component order, shorter vectors are zero-padded,
    and ties go to the smaller ``vec_id``. If ``n_probes`` is omitted, it is calibrated. A query probes
    additional partitions until it has ``k`` candidates or none remain. Empty input returns no rows.
    """
    results = _search_top_k(
        index, queries, k, n_probes or calibrate(index, queries, k).n_probes
    )
    return results.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def _sample_vectors(vectors: DataFrame, size: int) -> DataFrame:
    """Sample up to ``size`` vectors by id hash.

    Filtering on the hash first avoids every task sending ``size`` rows to the task that applies the limit.
    """
    n_rows, max_dim = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    size = min(size, max(MAX_SAMPLE_VALUES // (max_dim or 1), 1))
    bucket = tasks.hash_bucket(max(n_rows, 1), "vec_id")
    return tasks.settle(
        vectors.filter(bucket < 2 * size + 50).orderBy(bucket, "vec_id").limit(size)
    )


def _train_router(sample: DataFrame, n_partitions: int) -> Router:
    spark = sample.sparkSession
    # Deduplicate: identical vectors would only be each other's neighbours, and no classifier could separate them.
    points = np.unique(
        l2_normalize(arrays.to_matrix(sample.toArrow()["vector"])), axis=0
    )
    n_partitions = min(n_partitions, len(points) // _MIN_SAMPLES_PER_PARTITION)
    if n_partitions < 2:
        return Router(np.zeros((1, 1)), np.zeros(1))
    broadcast_points = spark.sparkContext.broadcast(points)

    def find_neighbours(batches: Iterator[pa.RecordBatch]) -> tasks.Parts:
        all_points = broadcast_points.value
        n_neighbours = _GRAPH_DEGREE + 1
        for batch in batches:
            for nodes in _iter_row_batches(batch["id"].to_numpy(), len(all_points)):
                nearest = np.argpartition(
                    all_points[nodes] @ all_points.T, -n_neighbours
                )[:, -n_neighbours:]
                yield nodes, arrays.listed(
                    np.sort(nearest).ravel(), n_neighbours * np.arange(len(nodes) + 1)
                )

    nodes = spark.range(
        len(points),
        numPartitions=min(get_shuffle_partitions(spark), len(points) // 1000 + 1),
    )
    graph = (
        tasks.map_partitions(nodes, find_neighbours, "node long, neighbours array<int>")
        .toArrow()
        .sort_by("node")
    )
    broadcast_points.destroy()
    neighbours = arrays.to_matrix(graph["neighbours"]).astype(np.int64)
    return fit_router(
        points, balanced_partition(neighbours, n_partitions)[neighbours], n_partitions
    )


def _search_top_k(
    index: PartitionIndex, queries: DataFrame, k: int, n_probes: int
) -> DataFrame:
    if k < 1 or n_probes < 1:
        raise ValueError("k and n_probes must be positive")
    top_k = partial(
        top_per_group, by=["query_id"], order=[F.desc("score"), "vec_id"], limit=k
    )
    n_initial = -(-n_probes // _INITIAL_PROBE_DIVISOR)
    initial = tasks.settle(
        top_k(
            _probe_partitions(
                index,
                queries.withColumn("floor", F.lit(_NO_SCORE_THRESHOLD)),
                k,
                range(n_initial),
            )
        )
    )
    if n_initial == n_probes:
        return initial
    # A query with fewer than k results has already scanned the whole index.
    thresholds = (
        initial.filter(F.col("place") == k)
        .select("query_id", "score")
        .toDF("vec_id", "floor")
    )
    return top_k(
        initial.drop("place").union(
            _probe_partitions(
                index, queries.join(thresholds, "vec_id"), k, range(n_initial, n_probes)
            )
        )
    )


def _probe_partitions(
    index: PartitionIndex, queries: DataFrame, k: int, probe_range: range
) -> DataFrame:
    """Return each shard's top ``k`` per query, from the partitions whose probe rank is in ``probe_range``.

    Scores below the query's ``floor`` are pruned. Rank 0 covers enough partitions to provide ``k`` candidates.
    """
    router, rows, sizes, shard_rows = index
    # Adjacent small partitions share one part of the side table of routed queries.
    parts = arrays.lengths_to_offsets(sizes)[:-1] // shard_rows

    def route_queries(batches: Iterator[pa.RecordBatch]) -> tasks.Parts:
        for batch in batches:
            probe_order = router.preferences(arrays.to_matrix(batch["vector"]))
            n_scanned_before = (
                np.cumsum(sizes[probe_order], axis=1) - sizes[probe_order]
            )
            probe_ranks = np.where(n_scanned_before <= k, 0, np.arange(len(sizes)))
            is_probed = (probe_ranks >= probe_range.start) & (
                probe_ranks < probe_range.stop
            )
            for part in np.unique(parts):
                probe_mask = is_probed & (parts[probe_order] == part)
                query_idx = np.flatnonzero(probe_mask.any(axis=1))
                probes = arrays.listed(
                    probe_order[probe_mask],
                    arrays.lengths_to_offsets(probe_mask[query_idx].sum(axis=1)),
                )
                yield np.full(len(query_idx), part), *batch.take(
                    query_idx
                ).columns, probes

    schema = f"part long, vec_id long, vector {dict(queries.dtypes)['vector']}, floor double, probes array<int>"
    routed = SideTable.store(
        tasks.map_partitions(
            queries.select("vec_id", "vector", "floor"), route_queries, schema
        )
    )

    def scan_shards(batches: Iterator[pa.RecordBatch]) -> tasks.Parts:
        for chunk in tasks.coalesce_batches(batches, shard_rows, measure=len):
            row_parts = parts[chunk["partition"].to_numpy()]
            for part in np.unique(row_parts):
                shard = _Shard(chunk.filter(row_parts == part), k)
                yield from map(shard.nearest, routed.batches(part))

    return tasks.map_partitions(
        rows, scan_shards, "query_id long, vec_id long, partition int, score double"
    )


class _Shard:
    """An in-memory slice of the index, spanning one or more partitions, that answers top-k queries."""

    def __init__(self, rows: pa.Table, k: int):
        rows, self._k = (
            rows.sort_by([("partition", "ascending"), ("vec_id", "ascending")]),
            k,
        )
        vectors = arrays.to_matrix(rows["vector"])
        # Keep the k + 1 smallest ids of each duplicated vector; the rest cannot reach any query's top k.
        encoded = arrays.pack_binary(
            vectors.ravel(), vectors.shape[1] * np.arange(len(rows) + 1)
        ).dictionary_encode()
        sort_order = np.lexsort([rows["vec_id"].to_numpy(), encoded.indices.to_numpy()])
        keep_idx = np.sort(
            sort_order[
                arrays.concat_ranges(0, np.bincount(encoded.indices.to_numpy())) <= k
            ]
        )
        self._vectors = vectors[keep_idx]
        self._ids, self._partitions = (
            rows[name].to_numpy()[keep_idx] for name in ("vec_id", "partition")
        )

    def nearest(self, queries: pa.RecordBatch) -> tuple:
        """Return each query's top ``k``.

        Candidates are reranked with a fixed summation order, so a score does not depend on the vector's
        position in a matrix product.
        """
        query_ids = queries["vec_id"].to_numpy()
        vectors = arrays.pad_or_truncate(
            arrays.to_matrix(queries["vector"]), self._vectors.shape[1]
        )
        query_idx, candidate_idx = self._close_candidates(queries, vectors)
        scores = np.zeros(len(query_idx))
        for query_values, index_values in zip(vectors.T, self._vectors.T, strict=True):
            scores += query_values[query_idx] * index_values[candidate_idx]
        top = np.lexsort([self._ids[candidate_idx], -scores, query_idx])
        top = top[arrays.concat_ranges(0, np.bincount(query_idx)) < self._k]
        return (
            query_ids[query_idx[top]],
            self._ids[candidate_idx[top]],
            self._partitions[candidate_idx[top]],
            scores[top],
        )

    def _close_candidates(
        self, queries: pa.RecordBatch, vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, probed vector) row indices that reach the query's k-th best score, up to rounding error."""
        tolerances = (
            4
            * vectors.shape[1]
            * np.finfo(float).eps
            * np.abs(vectors)
            @ np.abs(self._vectors).max(axis=0)
        )
        probes, probe_counts = arrays.flatten_lists(queries["probes"])
        query_ids = queries["vec_id"].to_numpy()
        probes = probes.to_numpy()
        probe_query_idx = arrays.lengths_to_segment_ids(probe_counts)
        top_scores = np.repeat(queries["floor"].to_numpy()[:, None], self._k, axis=1)
        candidates = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for start, count in zip(*arrays.runs(self._partitions), strict=True):
            partition_rows = slice(start, start + count)
            for query_idx in _iter_row_batches(
                probe_query_idx[probes == self._partitions[start]], count
            ):
                scores = vectors[query_idx] @ self._vectors[partition_rows].T
                scores[query_ids[query_idx, None] == self._ids[partition_rows]] = (
                    -np.inf
                )
                top_scores[query_idx] = np.partition(
                    np.hstack([top_scores[query_idx], scores]), -self._k
                )[:, -self._k :]
                rows, columns = np.nonzero(
                    scores
                    >= (top_scores[query_idx, 0] - tolerances[query_idx])[:, None]
                )
                candidates.append(
                    (query_idx[rows], start + columns, scores[rows, columns])
                )
        query_idx, candidate_idx, scores = map(
            np.concatenate, zip(*candidates, strict=True)
        )
        is_candidate = scores >= (top_scores[:, 0] - tolerances)[query_idx]
        return query_idx[is_candidate], candidate_idx[is_candidate]


def _iter_row_batches(rows: np.ndarray, n_columns: int) -> Iterator[np.ndarray]:
    """Split ``rows`` into batches to limit the memory used when scoring against ``n_columns`` vectors."""
    batch_size = max(_SCORE_BATCH_SIZE // n_columns, 1)
    return (
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    )
