"""Tests for block-max top-k search against brute-force pairwise scoring."""

import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from guestlex.llm import queries, queries_sql
from guestlex.llm.top_k import BlockMaxIndex, quantize, top_k_search
from guestlex.operators.reports import create_local_table
from tests.helpers import get_physical_plan, rows
from tests.llm.corpus import query_duckdb, with_clashing_columns


def embeddings(spark, vectors):
    return with_clashing_columns(
        create_local_table(spark, vectors, "vec_id long, embedding array<float>")
    )


def brute_force(vectors, k):
    results = []
    for query_id, query in sorted(vectors.items()):
        scores = [
            (-sum(x * y for x, y in zip(query, other)), key)
            for key, other in vectors.items()
            if key != query_id
        ]
        results += [
            (query_id, rank, key, -score)
            for rank, (score, key) in enumerate(sorted(scores)[:k], 1)
        ]
    return results


@settings(deadline=None)
@given(
    st.lists(st.tuples(*[st.integers(-3, 3)] * 2), min_size=4),
    st.integers(1, 5),
    st.sampled_from([1, 100_000_007]),
)
def test_pruning_preserves_results_and_ties(points, block_size, scale):
    vectors = np.array(points) * scale + 1
    ids = np.arange(len(points))
    neighbor_ids, scores = BlockMaxIndex(ids, vectors, block_size).search(
        vectors, 3, ids
    )
    expected = brute_force(dict(enumerate(vectors.tolist())), 3)
    assert list(zip(neighbor_ids.ravel(), scores.ravel())) == [
        row[2:] for row in expected
    ]


def test_prunes_most_blocks_when_similar_vectors_have_adjacent_ids():
    rng = np.random.default_rng(14)
    vectors = np.repeat(rng.integers(-99, 99, (50, 32)), 64, axis=0) + rng.integers(
        -9, 9, (3200, 32)
    )
    index = BlockMaxIndex(np.arange(3200), vectors, 16)
    _, scores = index.search(vectors[::50], 5, None)
    assert (scores == -np.sort(-vectors[::50] @ vectors.T)[:, :5]).all()
    assert index.blocks_scored < 0.05 * 64 * 200


def test_prunes_most_blocks_when_similar_vectors_have_scattered_ids():
    rng = np.random.default_rng(16)
    vectors = rng.choice(rng.integers(-99, 99, (50, 32)), 16_000) + rng.integers(
        -9, 9, (16_000, 32)
    )
    index = BlockMaxIndex(np.arange(16_000), vectors, 16)
    _, scores = index.search(vectors[:100], 5, None)
    assert (scores == -np.sort(-vectors[:100] @ vectors.T)[:, :5]).all()
    assert index.blocks_scored < 0.1 * 100 * 1000


def test_quantize_drops_invalid_vectors(spark):
    invalid_vectors = [None, [None, 1.0], [math.nan], [math.inf], [-math.inf]]
    input_rows = [
        *enumerate(invalid_vectors),
        (None, [1.0]),
        (10, [-0.001, 0.999]),
        (11, []),
        (12, [2.0**100]),
    ]
    assert rows(quantize(embeddings(spark, input_rows))) == [
        (10, [-1, 255]),
        (11, []),
        (12, [2**108]),
    ]


def test_large_components_are_scored_exactly(spark):
    def search(vectors, k):
        df = quantize(embeddings(spark, vectors.items()))
        return rows(top_k_search(df.filter("vec_id % 50 = 0"), df, k))

    assert search({0: [1, 0], 1: [1e7, 0], 2: [0.5, 0], 50: [0, 1e7]}, k=5) == [
        *[(0, 1, 1, 655_360_000_000), (0, 2, 2, 32_768), (0, 3, 50, 0)],
        *[(50, 1, 0, 0), (50, 2, 1, 0), (50, 3, 2, 0)],
    ]
    huge = 2.0**120
    cancelling_vectors = {
        0: [huge, huge, 1],
        1: [huge, -huge, 3],
        2: [-huge, 0, 0],
        3: [0, 0, 2],
    }
    assert search(cancelling_vectors, k=2) == [
        (0, 1, 1, 3 * 65_536),
        (0, 2, 3, 2 * 65_536),
    ]
    for vectors in (cancelling_vectors, {0: [huge], 1: [1]}):
        with pytest.raises(PySparkException, match="does not fit 64 bits"):
            search(vectors, k=3)


def test_handles_high_dimensional_vectors(spark):
    vectors = dict(
        enumerate(
            np.random.default_rng(17)
            .integers(-(1 << 20), 1 << 20, (6, 50_000))
            .tolist()
        )
    )
    df = quantize(embeddings(spark, vectors.items()), scale=1)
    assert rows(top_k_search(df, df, k=2, block_size=2)) == brute_force(vectors, 2)


def test_vectors_are_shuffled_once_regardless_of_query_count(spark):
    df = quantize(embeddings(spark, [(vec_id, [vec_id, 1]) for vec_id in range(300)]))
    plan = get_physical_plan(top_k_search(df, df, shard_values=100))
    assert plan.count("Exchange") == 2 and "Generate" not in plan


@pytest.mark.parametrize("count", [0, 1, 3, 150])
def test_handles_ties_duplicates_and_mixed_dimensions_across_shards_and_batches(
    spark, count
):
    rng = random.Random(15)
    vectors = {
        i * 3 - 9: rng.choices(range(-2, 3), k=rng.randint(0, 4)) for i in range(count)
    }
    df = quantize(embeddings(spark, [*vectors.items()] * 2), scale=1)
    assert rows(
        top_k_search(df, df, k=5, block_size=4, shard_values=300)
    ) == brute_force(vectors, 5)


def test_stored_embeddings_match_reference_sql(spark, stored_folder):
    expected = query_duckdb(stored_folder, "embeddings", queries_sql.NEAREST_EMBEDDINGS)
    assert rows(queries.nearest_embeddings(spark, stored_folder)) == expected
