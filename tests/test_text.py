"""Tests for text tokenization and cleaning."""

import random

import pytest
from pyspark.sql import functions as F

from guestlex.functions import text
from guestlex.operators import tokens
from tests.helpers import make_rated_texts, rows, split_words

# Letters, combining marks and digits from several scripts and Unicode planes, plus every word-joining character.
TRICKY_CHARACTERS = "abZßΣİé́ा房𝐚𐐀19٣𝟗_''’’..,,;;  \n\r-:²👍\0"


def evaluate(spark, column_fn, texts):
    reviews_df = make_rated_texts(
        spark, [(index, content, None) for index, content in enumerate(texts)]
    )
    return [
        result
        for _, result in rows(
            reviews_df.select("review_id", column_fn(F.col("review")))
        )
    ]


def test_tokenization_follows_word_boundary_rules(spark):
    cases = {
        "Didn't like it, did n't stay": "didn't like it did n't stay",
        "check-in 4th floor 24/7": "check in 4th floor 24 7",
        "$1,200.50 or 3.5 stars, 2008": "1,200.50 or 3.5 stars 2008",
        "clean.staff nice,quiet": "clean.staff nice quiet",
        "Café ÉTÉ Straße a_b ΟΔΟΣ": "café été straße a_b οδος",
        "'quoted' guests' u.s.a. a..b 1.a a.1": "quoted guests u.s.a a b 1 a a 1",
        "me@x.com http://t.example/ab": "me x.com http t.example ab",
        "!!! ...": "",
        "": "",
    }
    assert evaluate(spark, text.words, cases) == [
        expected.split() for expected in cases.values()
    ]


def test_tokenization_matches_reference_regex_on_random_text(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(TRICKY_CHARACTERS, k=rng.randrange(14)))
        for _ in range(20_000)
    ]
    expected = [split_words(content) for content in texts]
    assert evaluate(spark, text.words, texts) == expected
    assert evaluate(spark, text.has_word, texts) == [bool(words) for words in expected]


@pytest.mark.parametrize(("character", "joiner"), [("x", ""), ("é", "."), ("1", ",")])
def test_very_long_word_is_not_split(spark, character, joiner):
    word = joiner.join(character * 200_000)
    assert evaluate(spark, text.words, [f"a {word}!"]) == [["a", word]]


def test_is_number_accepts_only_unicode_digits(spark):
    cases = {
        "101": True,
        "٣٤": True,
        "２０": True,
        "4th": False,
        "3.5": False,
        "²": False,
        "1\n": False,
        "": False,
    }
    assert evaluate(spark, text.is_number, cases) == list(cases.values())


def test_negation_marks_only_the_next_word(spark):
    actual = evaluate(
        spark,
        text.words_marking_negated,
        ["Not, clean; knot fine. Wasn’t  very nice, no never", "no"],
    )
    assert actual == [
        ["not", "¬clean", "knot", "fine", "wasn’t", "¬very", "nice", "no", "¬never"],
        ["no"],
    ]


def test_links_are_stripped_in_a_single_pass(spark):
    reviews_df = make_rated_texts(
        spark,
        [(1, "a+b.c/Xy9 a+bxc/z a+b.c/ &amp;amp;", 1), (2, "&amp;", 1), (3, None, 1)],
    )
    stripped_df = tokens.strip_links(reviews_df, prefix="a+b.c/").drop("rating")
    assert rows(stripped_df) == [
        (1, " a+bxc/z a+b.c/ amp;", 2),
        (2, "", 1),
        (3, None, 0),
    ]


def test_tokenizes_with_custom_separator(spark, word_lists):
    reviews_df = make_rated_texts(spark, [(1, "#Fab|the|'the||42|top-notch|''x", 5)])
    tokens_df = tokens.tokenize_by_separator(
        reviews_df, word_lists.stop_words, separator=r"\|"
    )
    assert rows(tokens_df, "pos", "word") == [
        (0, "#fab"),
        (2, "the"),
        (4, "top-notch"),
        (5, "'x"),
    ]


def test_is_first_is_set_once_per_review_and_word(spark):
    reviews_df = make_rated_texts(
        spark, [(1, "b a, b b", 1), (2, "b", 1), (3, "!", 1), (4, None, 1)]
    )
    assert rows(
        tokens.explode_words_with_first_flag(reviews_df),
        "review_id",
        "word",
        "is_first",
    ) == [
        (1, "a", True),
        (1, "b", False),
        (1, "b", False),
        (1, "b", True),
        (2, "b", True),
    ]
