"""Test scoring against hand-computed values, and test input validation."""

from dataclasses import replace
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from guestlex import EMOTION, POLARITY, STARS, VALENCE, WordLists, score_reviews
from guestlex.operators import evaluation
from guestlex.operators.token_values import impute_token_values, preview_token_values
from guestlex.plans import scoring
from guestlex.sources.schemas import SchemaError, enforce_schema
from tests.helpers import assert_same_rows, make_rated_texts, rows

# Expected (score, prediction) for each of the ten reviews, or None if the review is not scored.
EXPECTED_SCORES = {
    POLARITY: [
        (1, 1),
        (0, 0),
        (0.5, 0),
        (0.5, 0),
        None,
        (0.5, 0),
        (1, 1),
        (0, 0),
        (0.6, 1),
        (1, 1),
    ],
    VALENCE: [
        (1, 1),
        (0, 0),
        (0.5, 0),
        (0.5, 0),
        None,
        None,
        (1, 1),
        (0, 0),
        (1 / 3, 0),
        (1, 1),
    ],
    EMOTION: [
        (1, 1),
        (0, 0),
        (0.75, 1),
        (0.5, 0),
        None,
        None,
        (1, 1),
        (0, 0),
        (0.5, 0),
        (1, 1),
    ],
    STARS: [
        (4, 4),
        (2, 2),
        (3, 3),
        (2.5, 3),
        None,
        None,
        (4, 4),
        (1, 1),
        (4 / 3, 2),
        (5, 5),
    ],
}
EXPECTED_ACCURACY_COUNTS = {
    POLARITY: (3, 5, 9),
    VALENCE: (2, 5, 8),
    EMOTION: (3, 4, 8),
    STARS: (1, 6, 8),
}


@pytest.mark.parametrize("method", EXPECTED_SCORES, ids=lambda method: method.name)
def test_scores_match_hand_computed_values(ten_reviews, word_lists, method):
    scores = score_reviews(ten_reviews, word_lists, method)
    expected = [
        (review_id, *result)
        for review_id, result in enumerate(EXPECTED_SCORES[method], 1)
        if result
    ]
    assert rows(scores, "review_id", "score", "prediction") == expected
    assert rows(evaluation.accuracy(scores), "n_correct", "n_wrong", "n_scored") == [
        EXPECTED_ACCURACY_COUNTS[method]
    ]


def test_correctness_filter_excludes_unrated_reviews(ten_reviews, word_lists):
    scores = score_reviews(ten_reviews, word_lists, POLARITY)
    assert rows(
        evaluation.filter_by_correctness(scores, correct=True), "review_id"
    ) == [(1,), (2,), (9,)]
    assert rows(
        evaluation.filter_by_correctness(scores, correct=False), "review_id"
    ) == [(3,), (4,), (6,), (7,), (8,)]


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from("clean dirty cheap good the room 42".split())),
        min_size=10,
        max_size=40,
    )
)
def test_score_equals_mean_of_imputed_token_values(spark, word_lists, texts):
    reviews = make_rated_texts(
        spark, [(index, " ".join(words), 3) for index, words in enumerate(texts)]
    )
    for method in (POLARITY, STARS):
        means = (
            impute_token_values(reviews, word_lists, method)
            .groupBy("review_id")
            .avg("value")
        )
        assert_same_rows(
            rows(means),
            rows(score_reviews(reviews, word_lists, method), "review_id", "score"),
        )


def test_scores_do_not_depend_on_partitioning(ten_reviews, word_lists):
    single_partition, multi_partition = (
        score_reviews(ten_reviews.repartition(n), word_lists, EMOTION) for n in (1, 7)
    )
    assert rows(single_partition) == rows(multi_partition)


def test_supports_custom_scoring_method(ten_reviews, word_lists):
    signed_method = replace(
        VALENCE, name="signed", vote=lambda valence: valence, neutral=0.0
    )
    scores = score_reviews(ten_reviews, word_lists, signed_method)
    assert rows(scores, "review_id", "score")[1:4] == [(2, -2), (3, 0.5), (4, 0)]


def test_preview_skips_reviews_without_content_tokens(spark, word_lists):
    reviews = make_rated_texts(
        spark,
        [(n, "the", 1) for n in range(20)] + [(20, "room dirty", 1), (21, "bed", 1)],
    )
    preview = preview_token_values(reviews, word_lists, POLARITY)
    assert rows(preview, "place", "word", "value") == [
        (1, "room", 0),
        (2, "dirty", 0),
        (3, "bed", 0.5),
    ]


def test_rejects_word_list_missing_required_column(word_lists):
    with pytest.raises(SchemaError, match="polarity list lacks the column.*sentiment"):
        replace(word_lists, polarity=word_lists.polarity.drop("sentiment"))


def test_rejects_word_list_with_wrong_column_type(word_lists):
    with pytest.raises(SchemaError, match="valence .* must be int, not string"):
        replace(
            word_lists, valence=word_lists.valence.withColumn("valence", F.lit("high"))
        )


def test_error_message_identifies_missing_lexicon(ten_reviews, word_lists):
    with pytest.raises(ValueError, match="stars method needs a valence lexicon"):
        score_reviews(ten_reviews, WordLists(word_lists.stop_words), STARS)


def test_rejects_reviews_missing_text_column(ten_reviews, word_lists, output):
    with pytest.raises(SchemaError, match="lacks the column"):
        scoring.write_scores(ten_reviews.drop("review"), word_lists, output)


def test_enforce_schema_converts_timestamps_to_utc_and_widens_numeric_types(spark):
    df = spark.sql(
        "SELECT TIMESTAMP '2022-01-31 23:30:00+00:00' AS at, 7 AS id, 'x' AS other"
    )
    conformed = enforce_schema(df, {"id": "bigint", "at": "timestamp_ntz"}, "the input")
    assert conformed.dtypes == [("id", "bigint"), ("at", "timestamp_ntz")]
    assert rows(conformed) == [(7, datetime(2022, 1, 31, 23, 30))]


def test_reads_csv_word_lists_without_normalizing_or_deduplicating(spark, tmp_path):
    (tmp_path / "stop.csv").write_text("word,list\nthe,a\nthe,b\n")
    (tmp_path / "valence.csv").write_text('word,valence\nfine,2\nfine,2\n" Odd",-1\n')
    lists = WordLists.read(
        spark,
        stop_words=str(tmp_path / "stop.csv"),
        valence=str(tmp_path / "valence.csv"),
    )
    assert rows(lists.stop_words) == [("the",), ("the",)]
    assert rows(lists.recoded(STARS)) == [
        (" Odd", -1, 2),
        ("fine", 2, 4),
        ("fine", 2, 4),
    ]


def test_prepare_word_lists_deduplicates_stop_words_but_not_lexicons(
    word_lists, output
):
    duplicated_lists = WordLists(
        *(df.union(df) for df in (word_lists.stop_words, word_lists.polarity))
    )
    written = scoring.prepare_word_lists(duplicated_lists, output, [POLARITY])
    assert written["stop_words"].count() == word_lists.stop_words.count()
    assert rows(written["polarity_votes"].filter("word = 'cheap'"), "vote") == [
        (0,),
        (0,),
        (1,),
        (1,),
    ]


def test_quality_check_writes_flagged_review_ids(
    spark, ten_reviews, word_lists, output
):
    scoring.check_quality(ten_reviews, word_lists, output)
    flagged = spark.read.parquet(f"{output}/flagged_reviews")
    assert rows(flagged) == [
        (5, "only_stop_words"),
        (6, "only_numbers"),
        (10, "missing_rating"),
    ]
