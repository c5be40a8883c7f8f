"""Token-level queries over the stored reviews."""

from pyspark.sql import DataFrame, SparkSession

from guestlex.methods import EMOTION, POLARITY, STARS
from guestlex.operators import phrases, token_values, tokens
from guestlex.operators.scoring import with_label, word_counts
from guestlex.sources.tables import Tables

SHORT_LINK_PREFIX = "https://t.example/"


def strip_links(spark: SparkSession, folder: str) -> DataFrame:
    """Remove short links and escaped ampersands from each review's text."""
    return tokens.strip_links(
        Tables(spark, folder).reviews().select("review_id", "review"), SHORT_LINK_PREFIX
    )


def tokenize_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Split each review into lowercase tokens with their positions."""
    return tokens.tokenize(Tables(spark, folder).reviews()).select(
        "review_id", "pos", "word", "rating"
    )


def remove_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tokens used by the polarity method, which drops stop words but keeps numbers."""
    reviews, word_lists = Tables(spark, folder).inputs()
    filtered_tokens = tokens.filter_content_words(
        tokens.tokenize(reviews), word_lists.stop_words, drop_numbers=False
    )
    return filtered_tokens.select("review_id", "pos", "word")


def content_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return the content words: tokens that are neither stop words nor digits only."""
    reviews, word_lists = Tables(spark, folder).inputs()
    content_words = tokens.filter_content_words(
        tokens.tokenize(with_label(reviews)), word_lists.stop_words
    )
    return content_words.select("review_id", "pos", "word", "rating", "label")


def tokenize_by_separator(spark: SparkSession, folder: str) -> DataFrame:
    """Return content words from a separator-based tokenizer that preserves hashtags and handles."""
    reviews, word_lists = Tables(spark, folder).inputs()
    return tokens.tokenize_by_separator(reviews, word_lists.stop_words).select(
        "review_id", "pos", "word"
    )


def review_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each review's words excluding stop words, both with and without numbers."""
    return word_counts(*Tables(spark, folder).inputs())


def imputed_token_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return each token's lexicon polarity, imputing missing values with the review mean or else neutral."""
    imputed_tokens = token_values.impute_token_values(
        *Tables(spark, folder).inputs(POLARITY), POLARITY
    )
    return imputed_tokens.select("review_id", "pos", "word", "value", "origin")


def preview_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the first six tokens with their polarity values."""
    reviews, word_lists = Tables(spark, folder).inputs(POLARITY)
    preview = token_values.preview_token_values(
        with_label(reviews), word_lists, POLARITY
    )
    return preview.select("place", "review_id", "label", "value", "word")


def lexicon_join(spark: SparkSession, folder: str) -> DataFrame:
    """Left join content words to their valence and star value, which are null for words not in the lexicon."""
    reviews, word_lists = Tables(spark, folder).inputs(STARS)
    matches = token_values.match_tokens(tokens.tokenize(reviews), word_lists, STARS)
    return matches.select("review_id", "pos", "word", "valence", "value")


def emotion_token_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Left join content words to the emotion lexicon, with one row per matching category."""
    reviews, word_lists = Tables(spark, folder).inputs(EMOTION)
    matches = token_values.match_tokens(tokens.tokenize(reviews), word_lists, EMOTION)
    return matches.select("review_id", "pos", "word", "sentiment", "value")


def value_rating_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Count content words by star value, pivoted on review rating."""
    return token_values.value_rating_pivot(*Tables(spark, folder).inputs(STARS), STARS)


def recurring_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Return frequent bigrams and trigrams with their share of positive ratings and their lexicon score."""
    return phrases.recurring_phrases(*Tables(spark, folder).inputs(POLARITY))
