"""Tests for local alignment and for detecting verbatim and edited benchmark items in documents."""

import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from guestlex.llm import queries
from guestlex.llm.alignment import compute_local_alignments
from guestlex.llm.decontamination import (
    DEFAULT_RULE,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from guestlex.operators.reports import create_local_table
from tests.helpers import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_parquet_rows,
    with_clashing_columns,
    words,
)

SEQUENCES = st.lists(st.integers(2, 5), max_size=14)


def plain_score(pattern, text):
    matrix = np.zeros((len(pattern) + 1, len(text) + 1), int)
    for row, column in np.ndindex(len(pattern), len(text)):
        diagonal = matrix[row, column] + (2 if pattern[row] == text[column] else -1)
        matrix[row + 1, column + 1] = max(
            0, diagonal, matrix[row, column + 1] - 1, matrix[row + 1, column] - 1
        )
    return matrix.max()


def benchmark(spark, items):
    return with_clashing_columns(
        create_local_table(spark, items, "item_id long, text string")
    )


def mutate_words(rng, item, weights=(6, 1, 1, 2)):
    """Randomly keep, delete, substitute or insert after each word, using the respective ``weights``."""
    edits = (
        rng.choices([[word], [], ["changed"], [word, "added"]], weights)[0]
        for word in item
    )
    return [word for edit in edits for word in edit]


def brute_force_leaks(texts, items):
    vocabulary, leaks = {}, set()
    encoded_items, encoded_texts = (
        [
            np.uint64(
                [vocabulary.setdefault(word, len(vocabulary) + 2) for word in text]
            )
            for text in corpus
        ]
        for corpus in (items, texts)
    )
    for item_id, item in enumerate(encoded_items):
        scores = compute_local_alignments([item] * len(texts), encoded_texts)[:, 0]
        leaks |= {
            (int(doc_id), item_id)
            for doc_id in np.flatnonzero(
                scores >= DEFAULT_RULE.needed_scores(len(item))
            )
        }
    return leaks


def run_find_leaks(spark, texts, items):
    doc_rows, item_rows = (
        [*enumerate(map(" ".join, corpus))] for corpus in (texts, items)
    )
    return set(
        rows(
            find_leaks(documents(spark, doc_rows), benchmark(spark, item_rows)),
            "doc_id",
            "item_id",
        )
    )


@settings(deadline=None)
@given(st.lists(st.tuples(SEQUENCES, SEQUENCES), min_size=1, max_size=6))
def test_batched_alignment_matches_reference_smith_waterman(pairs):
    patterns, texts = (
        [np.array(sequence, np.uint64) for sequence in sequences]
        for sequences in zip(*pairs)
    )
    for (pattern, text), (score, start, end) in zip(
        pairs, compute_local_alignments(patterns, texts)
    ):
        assert (
            score == plain_score(pattern, text) == plain_score(pattern, text[start:end])
        )


def test_flags_verbatim_edited_and_partial_copies_without_false_positives(spark):
    rng = random.Random(12)
    item, other_item = words(rng, 40), words(rng, 20)
    every_fourth_changed = [
        "changed" if index % 4 == 2 else word for index, word in enumerate(item)
    ]
    texts = [
        [*words(rng, 50_000), *item, "end"],
        ["«" + ",\n".join(item).upper() + "»"],
        every_fourth_changed,
        [*item[:10], "two", "more", *item[10:30], *item[31:]],
        ["start", *item[5:18]],
        other_item,
        item[5:17],
        rng.sample(item, 40),
    ]
    items = [
        *((item_id, " ".join(item)) for item_id in (7, 7, 8)),
        (None, " ".join(other_item)),
        (1, None),
        (2, "x"),
    ]
    doc_rows = [
        *enumerate([*map(" ".join, texts), *EDGE_CASE_TEXTS]),
        (None, " ".join(item)),
    ]
    assert rows(
        flag_contaminated(documents(spark, doc_rows), benchmark(spark, items))
    ) == [
        (0, True, 2, 1, 7, 50_000, 50_040),
        (1, True, 2, 1, 7, 0, 40),
        (2, True, 2, 50 / 80, 7, 0, 40),
        (3, True, 2, 75 / 80, 7, 0, 41),
        (4, True, 2, 26 / 80, 7, 1, 14),
        (5, True, 1, 1, None, 0, 20),
        *(
            (doc_id, False, 0, 0, None, None, None)
            for doc_id in range(6, 8 + len(EDGE_CASE_TEXTS))
        ),
    ]


def test_detects_edited_copy_present_in_half_of_documents(spark, without_broadcasts):
    rng = random.Random(13)
    item = f"which of the following is {random_text(rng, 15)}"
    copy = " ".join(
        "changed" if index % 5 == 4 else word for index, word in enumerate(item.split())
    )
    texts = [
        (n, f"{random_text(rng, 9)} {copy if n % 2 else 'which of the following is'}")
        for n in range(400)
    ]
    docs_df = documents(spark, texts + texts[:10])
    clean_df = drop_contaminated(docs_df, benchmark(spark, [(1, item)]))
    assert rows(clean_df) == rows(docs_df.filter("doc_id % 2 = 0"))


def test_detects_copies_without_intact_trigrams_and_minimum_length_items(spark):
    rng = random.Random(14)
    item = words(rng, 30)
    four_word_item = words(rng, 4)
    three_word_item = words(rng, 3)
    texts = [
        ["changed" if index % 3 == 2 else word for index, word in enumerate(item)],
        [word for index, word in enumerate(item) if index % 3 != 2],
        [f"{word} added" if index % 2 else word for index, word in enumerate(item)],
        four_word_item,
        three_word_item,
        three_word_item[:2],
        three_word_item[2:],
    ]
    items = benchmark(
        spark, [*enumerate(map(" ".join, [item, four_word_item, three_word_item]))]
    )
    leaks = find_leaks(documents(spark, [*enumerate(map(" ".join, texts))]), items)
    assert rows(leaks, "doc_id", "item_id", "score") == [
        (0, 0, 31),
        (1, 0, 31),
        (2, 0, 46),
        (3, 1, 8),
        (4, 2, 6),
    ]


def test_seeding_has_high_recall_against_brute_force_alignment(spark):
    rng = random.Random(15)
    items = [words(rng, rng.randint(12, 40)) for _ in range(10)]
    copies = (mutate_words(rng, rng.choice(items)) for _ in range(600))
    texts = [[*words(rng, 5), *copy, *words(rng, 5)] for copy in copies]
    expected = brute_force_leaks(texts, items)
    actual = run_find_leaks(spark, texts, items)
    assert actual <= expected and len(actual) >= 0.99 * len(expected) > 300


def test_detects_leaks_of_only_common_words_in_million_word_corpus(
    spark, record_property
):
    rng = random.Random(18)
    common_words = words(rng, 60)
    # Seeds must also cover an item's common words, even when the rest of the item consists of rare words.
    items = [
        rng.choices(common_words, k=20) + words(rng, item_id % 2 * 30)
        for item_id in range(10)
    ]
    spans = [
        (item_id, item[start : start + 13])
        for item_id, item in enumerate(items)
        for start in range(len(item) - 12)
    ]
    edited_copies = [
        mutate_words(rng, rng.choice(items[::2]), [16, 1, 2, 1]) for _ in range(500)
    ]
    leaked_texts = [*(span for _, span in spans), *edited_copies]
    actual = run_find_leaks(
        spark,
        leaked_texts + [rng.choices(common_words, k=30) for _ in range(40_000)],
        items,
    )

    assert {(doc_id, item_id) for doc_id, (item_id, _) in enumerate(spans)} <= actual
    expected = {
        (len(spans) + index, item_id)
        for index, item_id in brute_force_leaks(edited_copies, items)
    }
    record_property("recall", recall := len(actual & expected) / len(expected))
    assert len(expected) > 400 and recall >= 0.9


def test_empty_tables_have_no_leaks(spark):
    assert find_leaks(
        documents(spark, []), benchmark(spark, [(1, "a b c d")])
    ).isEmpty()
    assert (
        not flag_contaminated(documents(spark, [(1, "a b c d")]), benchmark(spark, []))
        .first()
        .is_contaminated
    )


def test_flags_stored_documents_with_long_ngram_overlap_but_not_unrelated_ones(
    spark, stored_folder
):
    def ngrams(text, n):
        tokens = re.findall(r"[^\W_]+", text.lower())
        return set(zip(*(tokens[offset:] for offset in range(n))))

    def find_overlapping_doc_ids(n):
        item_ngrams = set().union(
            *(
                ngrams(text, n)
                for (text,) in read_parquet_rows(stored_folder, "benchmark", "text")
            )
        )
        texts = read_parquet_rows(stored_folder, "documents", "doc_id", "text")
        return {doc_id for doc_id, text in texts if item_ngrams & ngrams(text, n)}

    flagged = {
        doc_id
        for (doc_id,) in rows(
            queries.benchmark_leaks(spark, stored_folder).filter("is_contaminated"),
            "doc_id",
        )
    }
    assert (
        set() < find_overlapping_doc_ids(13) <= flagged <= find_overlapping_doc_ids(5)
    )
