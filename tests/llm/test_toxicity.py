"""Tests for ordinal regression and toxicity grading. The insults are made-up words."""

import math
import random
import re
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from guestlex.llm import hashing, queries
from guestlex.llm.ordinal import CooMatrix, fit_ordinal
from guestlex.llm.toxicity import drop_toxic, fit_toxicity, predict_toxicity
from guestlex.operators.reports import create_local_table
from tests.helpers import assert_same_rows, rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, read_parquet_rows

INSULTS = {0: "", 1: "grumbo", 3: "zarkface", 7: "vexmonger"}
FILLER = "kind words " * 500


def make_grades(spark, pairs):
    return create_local_table(spark, pairs, "doc_id long, grade int")


@pytest.fixture(scope="module")
def stored_examples(spark, stored_folder):
    """Return the model trained on the sf0.1 corpus, followed by the texts labelled clean and those labelled toxic."""
    data_dir = stored_folder.replace("sf0.01", "sf0.1")
    texts = dict(read_parquet_rows(data_dir, "documents", "doc_id", "text"))
    labels = read_parquet_rows(data_dir, "labels", "doc_id", "toxic")
    texts_by_label = (
        [texts[doc_id] for doc_id, toxic in labels if toxic == label]
        for label in (0, 1)
    )
    return queries.fit_toxicity_model_from_tables(spark, data_dir), *texts_by_label


def test_fit_ordinal_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(10)
    matrix = rng.poisson(0.4, (20_000, 4)).astype(float)
    weights = np.array([2, 1, 0.5, 0])
    thresholds = np.array([0.5, 2, 4])
    grades = np.searchsorted(
        thresholds, matrix @ weights + rng.logistic(size=len(matrix))
    )
    model = fit_ordinal(
        CooMatrix(*matrix.nonzero(), matrix[matrix > 0], matrix.shape),
        grades,
        l1=0,
        l2=0,
    )
    np.testing.assert_allclose(model.weights, weights, atol=0.08)
    np.testing.assert_allclose(model.thresholds, thresholds, atol=0.08)


def test_severity_matches_grades_and_edge_case_texts_are_clean(spark):
    rng = random.Random(11)
    labels = list(enumerate([0] * 12 * 30 + [1, 3, 7] * 30))
    texts = [
        (doc_id, f"{FILLER}{random_text(rng, 20)} {INSULTS[grade]}")
        for doc_id, grade in labels
    ]
    grades = make_grades(spark, [*labels * 2, (-1, 0), (5, None), (None, 7)])
    model = fit_toxicity(documents(spark, [*texts, (-1, None)]), grades)

    test_texts = [
        *(f"{FILLER}, {insult.upper()}!" for insult in INSULTS.values()),
        f"{FILLER * 200}vexmonger",
    ]
    test_df = documents(
        spark, [*enumerate([*test_texts, *EDGE_CASE_TEXTS]), (None, "vexmonger")]
    )
    predictions = predict_toxicity(test_df, model).orderBy("doc_id").collect()
    assert [row.grade for row in predictions] == [
        *INSULTS,
        7,
        *[0] * len(EDGE_CASE_TEXTS),
    ]
    assert all(
        row.expected_severity == pytest.approx(row.grade, abs=0.5)
        for row in predictions
    )
    assert all(
        row.is_toxic == (row.grade > 0) == (row.toxic_probability > 0.5)
        for row in predictions
    )
    duplicated_df = test_df.union(test_df)
    assert rows(drop_toxic(duplicated_df, model)) == rows(
        duplicated_df.filter("doc_id NOT BETWEEN 1 AND 4")
    )


@pytest.mark.parametrize("graded", [[], [(1, 0), (2, 0)], [(1, 0), (2, 0), (3, 1)]])
def test_insufficient_training_data_flags_nothing_as_toxic(spark, graded):
    docs_df = documents(spark, [(1, "one"), (2, "two"), (3, "three")])
    model = fit_toxicity(docs_df, make_grades(spark, graded), toxic_grades=2)
    assert (
        rows(predict_toxicity(docs_df, model), "is_toxic", "grade") == [(False, 0)] * 3
    )
    assert predict_toxicity(documents(spark, []), model).isEmpty()


def test_classifies_held_out_stored_documents(spark, stored_folder):
    data_dir = stored_folder.replace("sf0.01", "sf0.1")
    docs_df, labels = (
        queries.read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = fit_toxicity(
        docs_df,
        labels.filter("doc_id % 4 > 0").withColumn("grade", F.col("toxic")),
        toxic_grades=2,
    )
    assert (
        model.regression.grades.tolist() == [0, 1, 2]
        and np.diff(model.regression.thresholds) > 0
    )
    predictions = predict_toxicity(docs_df.filter("doc_id % 4 = 0"), model).join(
        labels, "doc_id"
    )
    flag_rates = dict(
        rows(predictions.groupBy("toxic").agg(F.avg(F.col("is_toxic").cast("int"))))
    )
    assert flag_rates[1] >= 0.95 and flag_rates[0] <= 0.01


def test_predictions_match_stored_labels(spark, stored_folder):
    predictions = dict(
        rows(queries.toxicity_grades(spark, stored_folder), "doc_id", "is_toxic")
    )
    labels = read_parquet_rows(stored_folder, "labels", "doc_id", "toxic")
    assert len(predictions) == len(
        read_parquet_rows(stored_folder, "documents", "doc_id")
    )
    assert sum(predictions[doc_id] == toxic for doc_id, toxic in labels) >= 0.98 * len(
        labels
    )


def test_probability_and_severity_match_naive_sliding_window(spark, stored_examples):
    model, clean, toxic = stored_examples
    weights = dict(
        zip(model.vocabulary.hashes.tolist(), model.regression.weights.tolist())
    )

    @cache
    def get_word_weight(word):
        stems = [
            int.from_bytes(word[:size].rjust(8, b"\0"), "little")
            for size in range(4, min(len(word), 8) + 1)
        ]
        features = *hashing.hash_values(pa.array([word])).view(
            np.uint64
        ), *hashing.mix64(np.uint64(stems))
        return sum(weights.get(int(feature), 0) for feature in features)

    texts = [*clean[:40], *toxic[:40], " ".join(toxic[:30]), ""]
    expected = []
    for doc_id, text in enumerate(texts):
        word_weights = [
            get_word_weight(word.encode())
            for word in re.findall(r"[^\W_]+", text.lower())
        ]
        max_window_score = max(
            sum(word_weights[start : start + 200])
            for start in range(0, len(word_weights) + 1, 100)
        )
        score = max_window_score * math.sqrt(max(1000 / (len(word_weights) or 1), 1))
        exceedance_probs = [
            1 / (1 + math.exp(threshold - score))
            for threshold in model.regression.thresholds
        ]
        expected.append((doc_id, exceedance_probs[0], sum(exceedance_probs)))
    predictions = predict_toxicity(documents(spark, enumerate(texts)), model)
    assert_same_rows(
        rows(predictions, "doc_id", "toxic_probability", "expected_severity"), expected
    )


@pytest.mark.parametrize("n_words", [20_000, 100_000])
def test_long_documents_do_not_cause_false_positives_or_negatives(
    spark, stored_examples, n_words
):
    (model, clean, toxic), rng = stored_examples, random.Random(n_words)
    n_parts = n_words * len(clean) // sum(len(text.split()) for text in clean)
    severe_df = predict_toxicity(documents(spark, enumerate(toxic)), model).filter(
        "grade = 2"
    )
    passages = [
        toxic[doc_id]
        for (doc_id,) in rows(severe_df, "doc_id")
        if len(toxic[doc_id].split()) > 200
    ]

    def count_flagged(insertions):
        halves = (
            ["\n".join(rng.choices(clean, k=n_parts // 2)) for _ in "ab"]
            for _ in insertions
        )
        docs_df = documents(
            spark,
            enumerate(
                f"\n{middle}\n".join(pair) for middle, pair in zip(insertions, halves)
            ),
        )
        return predict_toxicity(docs_df, model).filter("is_toxic").count()

    assert sum(count_flagged([""] * 20) for _ in range(5)) <= 1
    assert count_flagged(passages[:20]) == 20
