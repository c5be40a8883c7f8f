"""Tests for T-occurrence search, the Jaccard similarity join and near-duplicate grouping against brute force."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from guestlex.llm import crowded_cells, jaccard_join, queries, queries_sql
from guestlex.llm.bitmap_bound import Bitmaps
from guestlex.llm.components import find_connected_components
from guestlex.llm.divide_skip import InvertedIndex, merge_skip
from guestlex.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_similar_pairs,
)
from guestlex.operators.reports import create_local_table
from tests.helpers import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    query_duckdb,
    documents,
    apply_random_edits,
    random_text,
    words,
)

SETS = st.lists(st.sets(st.integers(0, 25), min_size=1), min_size=1, max_size=12)


def get_shingles(text, n_words):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    n_shingles = max(len(tokens) - n_words + 1, bool(tokens))
    return frozenset(
        tuple(tokens[start : start + n_words]) for start in range(n_shingles)
    )


def brute_force_similar_pairs(sets, threshold):
    return [
        (left, right, len(sets[left] & sets[right]))
        for left, right in combinations(sorted(sets), 2)
        if sets[left]
        and len(sets[left] & sets[right])
        >= Fraction(str(threshold)) * len(sets[left] | sets[right])
    ]


def find_component_roots(nodes, edges):
    roots = {node: node for node in nodes}
    for src, dst, *_ in edges:
        low, high = sorted([roots[src], roots[dst]])
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots


def generate_templated_texts(rng, count):
    """Generate texts from a template of twelve slots with four phrases each, so that no shingle is rare."""
    slots = [[random_text(rng, 10) for _ in range(4)] for _ in range(12)]
    return [" ".join(map(rng.choice, slots)) for _ in range(count)]


@pytest.fixture(scope="module")
def crowded_texts():
    """Exact duplicates, a dense cluster and a chain of near duplicates, shared boilerplate and edge cases."""
    rng = random.Random(3)
    base = random_text(rng, 120)
    boilerplate = random_text(rng, 60)
    long_text = random_text(rng, 20_000)
    chain_words = words(rng, 260)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "One two",
        "one\tTWO",
        "É",
        "é",
        long_text,
        apply_random_edits(rng, long_text, 50),
        *[base] * 20,
    ]
    texts += [apply_random_edits(rng, base, rng.randint(1, 5)) for _ in range(120)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 160, 4)]
    texts += [
        f"{boilerplate} {random_text(rng, rng.randint(0, 12))}" for _ in range(60)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts, -9))


@settings(deadline=None)
@given(SETS, st.integers(1, 6))
def test_merge_skip_matches_naive_counting(sets, threshold):
    counts = Counter(value for values in sets for value in values)
    expected = sorted(pair for pair in counts.items() if pair[1] >= threshold)
    assert list(merge_skip([sorted(values) for values in sets], threshold)) == expected


@settings(deadline=None)
@given(SETS, st.sets(st.integers(0, 30)), st.integers(1, 8))
def test_inverted_index_finds_all_sets_with_required_overlap(sets, query, min_overlap):
    index = InvertedIndex([np.array(sorted(terms)) for terms in sets])
    set_ids = np.arange(len(sets))
    required = min_overlap + set_ids % 2
    eligible = set_ids != 1
    overlaps = enumerate(len(terms & query) for terms in sets)
    expected = [
        (set_id, overlap)
        for set_id, overlap in overlaps
        if eligible[set_id] and overlap >= required[set_id]
    ]
    assert (
        list(index.search(np.array(sorted(query), int), required, eligible)) == expected
    )


@pytest.mark.parametrize(
    ("n_words", "threshold", "tile_size"), [(3, 0.9, 8), (5, 0.8, 512)]
)
def test_groups_match_brute_force(spark, crowded_texts, n_words, threshold, tile_size):
    sets = {doc_id: get_shingles(text, n_words) for doc_id, text in crowded_texts}
    roots = find_component_roots(sets, brute_force_similar_pairs(sets, threshold))
    input_rows = crowded_texts + crowded_texts[:30]
    groups_df = near_duplicate_groups(
        documents(spark, [*input_rows, (None, "x")]), n_words, threshold, tile_size
    )
    assert rows(groups_df) == sorted(
        (doc_id, len(sets[doc_id]), roots[doc_id]) for doc_id, _ in input_rows
    )


def test_finds_all_similar_pairs_between_distinct_sets(
    spark, crowded_texts, without_broadcasts
):
    sets = {doc_id: get_shingles(text, 3) for doc_id, text in crowded_texts}
    representatives = {
        shingles: doc_id for doc_id, shingles in reversed(sets.items()) if shingles
    }
    members_df, pairs_df = find_similar_pairs(
        documents(spark, crowded_texts), 3, 0.85, tile_size=16
    )
    assert rows(members_df, "doc_id", "representative") == [
        (doc_id, representatives.get(sets[doc_id], doc_id)) for doc_id in sets
    ]
    assert rows(
        pairs_df, "left_id", "right_id", "overlap"
    ) == brute_force_similar_pairs(
        {doc_id: sets[doc_id] for doc_id in representatives.values()}, 0.85
    )


@settings(deadline=None)
@given(
    SETS, st.fractions(Fraction(1, 10), 1, max_denominator=12), st.sampled_from([1, 32])
)
def test_bitmap_filter_has_no_false_negatives(sets, threshold, stride):
    keys = np.uint64([key * stride for terms in sets for key in terms])
    set_ids = np.arange(len(sets))
    bitmaps = Bitmaps.of(keys, np.array(list(map(len, sets))), 0, threshold)
    ((_, is_candidate),) = bitmaps.may_link(set_ids, set_ids, threshold)
    assert all(
        is_candidate[left, right]
        for left, right, _ in brute_force_similar_pairs(
            dict(enumerate(sets)), threshold
        )
    )


@settings(deadline=None)
@given(SETS, st.fractions(Fraction(1, 10), 1, max_denominator=12))
def test_similar_sets_share_at_least_one_part_hash(sets, threshold):
    for left, right, _ in brute_force_similar_pairs(dict(enumerate(sets)), threshold):
        keys = np.uint64([(key + 1) << 32 for key in [*sets[left], *sets[right]]])
        sizes = [len(sets[left]), len(sets[right])]
        hashes = crowded_cells.compute_part_hashes(
            keys, np.array(sizes), min(sizes), threshold
        )
        assert (hashes[0] == hashes[1]).any()


def test_regrouping_limits_bitmap_comparisons_for_templated_text(spark):
    rng = random.Random(6)
    texts = generate_templated_texts(rng, 2000)
    # The truncated copies fall on both sides of the similarity threshold and of a size class boundary.
    texts += [
        " ".join(text.split()[: -1 - i % 15]) for i, text in enumerate(texts[:60])
    ]
    sets = [get_shingles(text, 3) for text in texts]
    incidence = np.array(
        [[shingle in shingles for shingles in sets] for shingle in set().union(*sets)],
        np.float32,
    )
    overlaps = incidence.T @ incidence
    sizes = incidence.sum(axis=0)
    expected = np.argwhere(
        np.triu(10 * overlaps >= 9 * (sizes + sizes[:, None] - overlaps), 1)
    )
    with patch.object(
        crowded_cells, "_in_grid", wraps=crowded_cells._in_grid
    ) as in_grid_spy:
        members_df, pairs_df = find_similar_pairs(
            documents(spark, enumerate(texts)), 3, 0.9, tile_size=4
        )
    representatives = dict(rows(members_df, "doc_id", "representative"))
    representative_pairs = {
        tuple(sorted([representatives[left], representatives[right]]))
        for left, right in expected
    }
    assert rows(pairs_df, "left_id", "right_id") == sorted(
        pair for pair in representative_pairs if pair[0] != pair[1]
    )
    n_compared = (
        in_grid_spy.call_args_list[0].args[0].groupBy().sum("n_outer").first()[0]
    )
    assert 40 <= len(expected) <= n_compared < 10 * len(texts)


def test_prefiltering_limits_sets_searched_again_for_templated_text(spark):
    rng = random.Random(5)
    texts = generate_templated_texts(rng, 700)
    texts += [apply_random_edits(rng, text, 1) for text in texts[:10]] + [
        text[:-20] for text in texts[10:20]
    ]
    sets = {doc_id: get_shingles(text, 3) for doc_id, text in enumerate(texts)}
    with patch.object(
        jaccard_join, "_search", wraps=jaccard_join._search
    ) as search_spy:
        groups_df = near_duplicate_groups(
            documents(spark, enumerate(texts)), 3, 0.9, tile_size=8
        )
    assert dict(rows(groups_df, "doc_id", "component_id")) == find_component_roots(
        sets, brute_force_similar_pairs(sets, 0.9)
    )
    assert 0 < search_spy.call_args.args[0].select("doc_id").distinct().count() <= 60


def test_threshold_is_inclusive_and_other_columns_are_preserved(spark):
    docs_df = documents(
        spark,
        [(1, "a b c d e f g h i j"), (2, "a b c d e f g h i"), (3, "c d e f g h i j")],
    )
    assert rows(drop_near_duplicates(docs_df, shingle_words=1, threshold=0.9)) == rows(
        docs_df.filter("doc_id <> 2")
    )


def test_connected_components_handle_long_chain_and_star(spark):
    chain = random.Random(4).sample(range(64), 64)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 300)),
        (500, 500),
    ]
    expected = [(node, 0) for node in range(1, 64)] + [
        (node, 100) for node in [*range(101, 300), 999]
    ]
    assert (
        rows(
            find_connected_components(
                create_local_table(spark, edges, "one long, other long")
            )
        )
        == expected
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


def test_stored_documents_match_reference_sql(spark, stored_folder):
    expected = query_duckdb(stored_folder, "documents", queries_sql.NEAR_DUPLICATES)
    assert rows(queries.near_duplicates(spark, stored_folder)) == expected
