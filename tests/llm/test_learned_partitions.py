"""Tests for approximate nearest neighbour search with learned partitions against brute force."""

import math

import numpy as np
import pytest

from guestlex.llm import queries
from guestlex.llm.graph_partition import balanced_partition
from guestlex.llm.learned_partitions import (
    build_index,
    calibrate,
    search,
    filter_valid_vectors,
)
from guestlex.llm.router import l2_normalize, fit_router
from guestlex.operators.reports import create_local_table
from tests.helpers import rows
from tests.llm.corpus import read_parquet_rows, with_clashing_columns


def make_vectors(spark, input_rows):
    return filter_valid_vectors(
        with_clashing_columns(
            create_local_table(spark, input_rows, "vec_id long, embedding array<float>")
        )
    )


def generate_clustered_vectors(count, n_clusters, seed):
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(n_clusters, 24))
    return (
        centroids[rng.permutation(count) % n_clusters]
        + 0.3 * rng.normal(size=(count, 24))
    ).astype("f4")


def brute_force(vectors, step, k):
    """Return the exact top ``k`` neighbours of every ``step``-th vector, using positions as ids."""
    vectors = np.array(vectors, np.float64)
    results = []
    for query_id in range(0, len(vectors), step):
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        top_k = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[: k + 1].tolist()
            if vec_id != query_id
        ][:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k, 1)
        ]
    return results


def recall(actual, expected):
    return len(
        {(row[0], *row[2:]) for row in actual}
        & {(row[0], *row[2:]) for row in expected}
    ) / len(expected)


def test_partitions_are_balanced_with_low_edge_cut_and_router_generalizes():
    points = l2_normalize(generate_clustered_vectors(2000, 16, seed=1))
    neighbours = np.argsort(-points @ points.T)[:, :11]
    partition_ids = balanced_partition(neighbours, 16)
    assert np.bincount(partition_ids).max() <= math.ceil(1.1 * 2000 / 16)
    assert (partition_ids[neighbours] == partition_ids[:, None]).mean() > 0.9
    router = fit_router(points[:1500], partition_ids[neighbours[:1500]], 16)
    assert (router.preferences(points[1500:])[:, :2] == partition_ids[1500:, None]).any(
        axis=1
    ).mean() > 0.95


def test_clustered_vectors_need_few_probes_and_all_rows_are_indexed(spark):
    embeddings = generate_clustered_vectors(8000, 60, seed=2)
    vectors_df = make_vectors(spark, list(enumerate(embeddings.tolist())))
    index = build_index(
        vectors_df, n_partitions=64, sample_size=2000, shard_values=20_000
    )
    assert rows(index.rows, "vec_id") == [(vec_id,) for vec_id in range(8000)]
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    calibration = calibrate(index, queries_df, n_trials=100)
    assert calibration.recall >= 0.95 and calibration.scanned_share < 0.1
    assert (
        recall(
            rows(search(index, queries_df, n_probes=calibration.n_probes)),
            brute_force(embeddings, 10, 20),
        )
        >= 0.9
    )


def test_probing_all_partitions_is_exact_with_many_duplicate_vectors(spark):
    embeddings = generate_clustered_vectors(1500, 10, seed=3)
    embeddings[::3] = embeddings[0]
    vectors_df = make_vectors(spark, list(enumerate(embeddings.tolist())) * 2)
    index = build_index(vectors_df, n_partitions=12, shard_values=3000)
    assert index.sizes.max() > 3 * index.shard_rows
    assert rows(
        search(index, vectors_df.filter("vec_id % 7 = 0"), k=6, n_probes=12)
    ) == brute_force(embeddings, 7, 6)


def test_recall_with_widely_varying_norms(spark):
    rng = np.random.default_rng(4)
    embeddings = (rng.normal(size=(2000, 12)) * rng.lognormal(0, 2, (2000, 1))).astype(
        "f4"
    )
    vectors_df = make_vectors(spark, list(enumerate(embeddings.tolist())))
    actual = rows(search(build_index(vectors_df), vectors_df.filter("vec_id % 2 = 0")))
    assert recall(actual, brute_force(embeddings, 2, 20)) >= 0.9


def test_search_probes_more_partitions_until_it_has_enough_candidates(spark):
    embeddings = generate_clustered_vectors(200, 8, seed=5)
    vectors_df = make_vectors(spark, list(enumerate(embeddings.tolist())))
    result_df = search(
        build_index(vectors_df), vectors_df.filter("vec_id % 50 = 0"), k=300, n_probes=1
    )
    assert rows(result_df) == brute_force(embeddings, 50, 300)


def test_invalid_vectors_are_dropped_and_short_vectors_are_zero_padded(spark):
    valid = [[1.0], [2.0**100, 1], [-(2.0**-120)], [0.0] * 4999 + [3.0]]
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [None, 1.0],
        [math.nan, 1],
        [math.inf],
        [-math.inf],
    ]
    vectors_df = make_vectors(
        spark, [*enumerate(valid + invalid), (None, [1.0]), (0, [0.5])]
    )
    expected = brute_force(
        [vector + [0] * (5000 - len(vector)) for vector in valid], 1, 20
    )
    assert rows(search(build_index(vectors_df), vectors_df)) == expected


@pytest.mark.parametrize("given_rows", [[], [(1, [1.0])]])
def test_search_returns_no_rows_without_candidates(spark, given_rows):
    vectors_df = make_vectors(spark, given_rows)
    assert rows(search(build_index(vectors_df), vectors_df)) == []


def test_recall_on_stored_embeddings(spark, stored_folder):
    folder = stored_folder.replace("sf0.01", "sf0.1")
    embeddings = [
        vector
        for _, vector in sorted(
            read_parquet_rows(folder, "embeddings", "vec_id", "embedding")
        )
    ]
    actual = rows(queries.approximate_neighbours(spark, folder))
    expected = brute_force(embeddings, 20, 20)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert recall(actual, expected) >= 0.9
