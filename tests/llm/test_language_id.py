"""Tests for language identification on held-out documents and synthetic languages."""

import random
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from guestlex.llm import queries
from guestlex.llm.language_id import fit_language_filters, identify_languages
from guestlex.operators.reports import create_local_table
from tests.helpers import rows
from tests.llm.corpus import (
    documents,
    random_text,
    read_parquet_rows,
    with_clashing_columns,
)

ALPHABETS = dict(
    zip(
        "abcdefghij",
        ["abc", "def", "ghi", "jkl", "mno", "pqr", "stu", "äöü", "абв", "日本語"],
    )
)


def make_examples(spark, labelled_rows):
    return with_clashing_columns(
        create_local_table(spark, labelled_rows, "lang string, text string")
    )


def test_handles_more_than_eight_languages_edge_cases_and_long_texts(spark):
    rng = random.Random(8)
    labelled_rows = [
        (lang, random_text(rng, 300, letters)) for lang, letters in ALPHABETS.items()
    ]
    filters = fit_language_filters(
        make_examples(
            spark,
            [
                *labelled_rows,
                labelled_rows[2],
                (None, "xyz"),
                ("k", None),
                ("l", "123"),
            ],
        )
    )
    assert filters.languages[0] == "c" and sorted(filters.languages) == list(ALPHABETS)

    cases = [
        (random_text(rng, 3, letters).upper(), lang)
        for lang, letters in ALPHABETS.items()
    ]
    cases += [(text, "und") for text in (None, "", " \n", "12 + 3 😀")]
    cases += [
        ("xyz", "c"),
        (f"{random_text(rng, 15_000, 'abc')} {random_text(rng, 25_000, 'def')}", "b"),
    ]
    texts = [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
    actual = rows(
        identify_languages(documents(spark, [*texts * 2, (None, "abc")]), filters)
    )
    assert actual[::2] == actual[1::2] and [lang for _, lang, _ in actual[::2]] == [
        lang for _, lang in cases
    ]
    assert all(
        score == 0 if lang == "und" else 0 <= score <= 1 for _, lang, score in actual
    )


def test_saturated_filter_false_positives_do_not_bias_prediction(spark):
    rng = random.Random(9)
    labelled_rows = [
        ("large", random_text(rng, 3000, "abcdefghi")),
        ("small", random_text(rng, 12, "uvwxyz")),
    ]
    filters = fit_language_filters(make_examples(spark, labelled_rows), slot_bits=13)
    assert (
        filters.false_positive_rates[0] > 0.8 and filters.false_positive_rates[1] < 0.01
    )
    (lang,), (score,) = filters.predict(pa.array([random_text(rng, 500, "stuvwxyz")]))
    assert lang == "small" and score < 0.8


def test_empty_training_set_predicts_undetermined(spark):
    filters = fit_language_filters(make_examples(spark, []))
    assert rows(identify_languages(documents(spark, [(1, "text")]), filters)) == [
        (1, "und", 0)
    ]
    assert identify_languages(documents(spark, []), filters).isEmpty()


def test_accuracy_on_held_out_stored_documents(spark, stored_folder):
    labels = dict(read_parquet_rows(stored_folder, "documents", "doc_id", "lang"))
    actual = rows(queries.document_languages(spark, stored_folder))
    assert [row[:2] for row in actual] == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 4 == 2) for doc_id in sorted(labels)
    ]
    is_correct = [
        lang == labels[doc_id] for doc_id, held_out, lang, _ in actual if held_out
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_filter_scores_match_exact_ngram_sets(spark, stored_folder):
    def count_ngrams(text):
        normalized = " ".join(
            "".join(char if char.isalpha() else " " for char in text.lower()).split()
        )
        ngrams = (
            f" {normalized} "[start : start + n]
            for n in range(1, 5)
            for start in range(len(normalized) + 3 - n)
        )
        return Counter(gram for gram in ngrams if gram.strip())

    stored_rows = read_parquet_rows(stored_folder, "documents", "lang", "text")
    counts = defaultdict(Counter)
    for lang, text in stored_rows[:300]:
        counts[lang].update(count_ngrams(text))
    totals = {lang: lang_counts.total() for lang, lang_counts in counts.items()}
    rates = {
        lang: Counter({gram: n / totals[lang] for gram, n in lang_counts.items()})
        for lang, lang_counts in counts.items()
    }
    ngram_sets = {
        lang: {
            gram
            for gram, rate in lang_rates.items()
            if rate
            >= max(1e-6, *(0.2 * other_rates[gram] for other_rates in rates.values()))
        }
        for lang, lang_rates in rates.items()
    }
    texts = [text for _, text in stored_rows[300:450] if count_ngrams(text)]
    predicted = fit_language_filters(make_examples(spark, stored_rows[:300])).predict(
        pa.array(texts)
    )
    for grams, lang, score in zip(map(count_ngrams, texts), *predicted):
        hit_rates = {
            name: sum(map(grams.get, ngram_set & grams.keys())) / grams.total()
            for name, ngram_set in ngram_sets.items()
        }
        assert [hit_rates[lang], score] == pytest.approx(
            [max(hit_rates.values())] * 2, abs=0.01
        )
