"""Tests for pipelined BM25 ranking against brute-force scoring of all item-document pairs. All texts are synthetic."""

import math
import random
import re
from collections import Counter

import pytest

from guestlex.llm import queries, queries_sql
from guestlex.llm.lexical_search import Bm25, rank_documents
from guestlex.operators.reports import create_local_table
from tests.helpers import get_physical_plan, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    query_duckdb,
    documents,
    with_clashing_columns,
    words,
)


def make_items(spark, input_rows):
    return with_clashing_columns(
        create_local_table(spark, input_rows, "item_id long, text string")
    )


def extract_terms(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force(texts, items, k, k1_tenths=20, b_percent=50):
    docs = [
        (doc_id, Counter(terms))
        for doc_id, text in texts
        if doc_id is not None and (terms := extract_terms(text))
    ]
    n_terms = sum(term_freq.total() for _, term_freq in docs)
    doc_freq = Counter(term for _, term_freq in docs for term in term_freq)

    def compute_score(query_terms, term_freq):
        length_norm = k1_tenths * (
            100 - b_percent + b_percent * term_freq.total() * len(docs) // n_terms
        )
        return sum(
            math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * doc_freq[term] + 1)))
            * (10**9 * term_freq[term] // (1000 * term_freq[term] + length_norm))
            for term in query_terms & term_freq.keys()
        )

    results = []
    for item_id in sorted({key for key, _ in items} - {None}):
        query_terms = {
            term
            for key, text in items
            if key == item_id
            for term in extract_terms(text)
        }
        top_k = sorted(
            (-compute_score(query_terms, term_freq), doc_id)
            for doc_id, term_freq in docs
        )[:k]
        results += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
            if neg_score
        ]
    return results


def generate_skewed_texts(rng, vocabulary, count, max_words):
    weights = [1 / rank for rank in range(1, len(vocabulary) + 1)]
    return [
        " ".join(rng.choices(vocabulary, weights, k=rng.randint(1, max_words)))
        for _ in range(count)
    ]


@pytest.mark.parametrize(
    ("n_stages", "bundle_items", "shard_bytes"), [(1, 256, 1 << 20), (4, 5, 2000)]
)
def test_scores_are_independent_of_stage_bundle_and_shard_settings(
    spark, without_broadcasts, n_stages, bundle_items, shard_bytes
):
    rng = random.Random(21)
    vocabulary = words(rng, 400)
    texts = generate_skewed_texts(rng, vocabulary, 400, 60)
    texts = list(zip(rng.sample(range(-500, 500), 600), texts + [texts[0]] * 200))
    items = list(
        enumerate([texts[0][1], *generate_skewed_texts(rng, vocabulary, 20, 12)])
    )
    options = {
        "n_stages": n_stages,
        "bundle_items": bundle_items,
        "shard_bytes": shard_bytes,
    }
    ranked_df = rank_documents(
        documents(spark, texts), make_items(spark, items), 7, Bm25(12, 75), **options
    )
    assert get_physical_plan(ranked_df).count("FlatMapCoGroupsInArrow") == n_stages
    assert rows(ranked_df) == brute_force(texts, items, 7, 12, 75)


def test_handles_edge_cases_long_texts_and_duplicate_rows(spark):
    input_texts = [
        *EDGE_CASE_TEXTS,
        "ÜNÏ ünï",
        "snake_case x2,X",
        "long " * 400_000 + "needle",
        "needle",
    ]
    texts = [*enumerate(input_texts), (4, "x"), (None, "x needle")]
    items = [
        *enumerate([*EDGE_CASE_TEXTS, "NEEDLE needle", "absent", "Case"]),
        (9, "x2"),
        (9, "x2"),
        (None, "x"),
    ]
    assert rows(
        rank_documents(documents(spark, texts), make_items(spark, items))
    ) == brute_force(texts, items, 50)


def test_term_in_every_document_of_large_corpus_has_zero_idf(spark):
    texts = [
        (doc_id, "common rare" if doc_id == 3 else "common") for doc_id in range(600)
    ]
    ranked_df = rank_documents(
        documents(spark, texts), make_items(spark, [(1, "common"), (2, "rare common")])
    )
    assert rows(ranked_df, "item_id", "doc_id") == [(2, 3)]


@pytest.mark.parametrize(
    ("texts", "items"), [([], [(1, "x")]), ([(1, "x")], []), ([(1, None)], [(1, "x")])]
)
def test_returns_no_rows_when_documents_or_items_have_no_terms(spark, texts, items):
    assert rows(rank_documents(documents(spark, texts), make_items(spark, items))) == []


def test_stored_documents_match_reference_sql(spark, stored_folder):
    expected = query_duckdb(
        stored_folder, "documents benchmark", queries_sql.BEST_MATCHING_DOCUMENTS
    )
    assert rows(queries.best_matching_documents(spark, stored_folder)) == expected != []
