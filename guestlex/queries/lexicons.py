"""Queries that load the word lists and audit them against the stored reviews."""

from pyspark.sql import DataFrame, SparkSession

from guestlex.methods import ALL_METHODS, EMOTION, LABEL_METHODS, POLARITY
from guestlex.operators import lexicon_audit, word_influence
from guestlex.plans.scoring import prepare_word_lists
from guestlex.sources.tables import Tables
from guestlex.storage import create_unique_folder


def load_word_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and recode all word lists and return their entries, flagging those that can never affect a score."""
    word_lists = Tables(spark, folder).word_lists(*ALL_METHODS)
    return prepare_word_lists(word_lists, create_unique_folder(spark, "word_lists"))[
        "entries"
    ]


def lexicon_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count lexicon entries per class or valence, before and after recoding them to votes."""
    return lexicon_audit.lexicon_distribution(
        Tables(spark, folder).word_lists(*ALL_METHODS)
    )


def lexicon_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each lexicon's token coverage and the number of reviews that default to the neutral score."""
    return lexicon_audit.lexicon_coverage(*Tables(spark, folder).inputs(*LABEL_METHODS))


def unmatched_frequent_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 200 words by document frequency that are not in any lexicon."""
    return lexicon_audit.unmatched_frequent_words(
        *Tables(spark, folder).inputs(*LABEL_METHODS)
    )


def lexicon_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return words that the lexicons classify as both positive and negative, with their occurrence counts."""
    return lexicon_audit.lexicon_conflicts(
        *Tables(spark, folder).inputs(*LABEL_METHODS)
    )


def sentiment_words_by_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 positive and top 20 negative words by vote count for each rating."""
    return lexicon_audit.sentiment_words_by_rating(
        *Tables(spark, folder).inputs(POLARITY)
    )


def emotion_profile_by_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the distribution of emotion categories for each rating."""
    return lexicon_audit.emotion_profile_by_rating(
        *Tables(spark, folder).inputs(EMOTION)
    )


def word_removal_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Count the predictions fixed and broken by removing each lexicon word; a net gain indicates a misleading word."""
    return word_influence.word_removal_effect(*Tables(spark, folder).inputs(POLARITY))
