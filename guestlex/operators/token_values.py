"""Token-level lexicon values, for tracing how a review's score was computed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from guestlex.functions.votes import RATING_SCALE, is_valid_rating
from guestlex.methods import Method
from guestlex.operators.layout import repartition_by_review
from guestlex.operators.reports import count_by, top_n
from guestlex.operators.tokens import (
    filter_content_words,
    look_up,
    tokenize,
    explode_words,
)
from guestlex.sources.word_lists import WordLists
from guestlex.storage import checkpoint

PREVIEW_ROWS = 6


def match_tokens(tokens: DataFrame, word_lists: WordLists, method: Method) -> DataFrame:
    """Left join the tokens that ``method`` keeps to its lexicon, giving one row and ``value`` per match.

    An unmatched token appears once, with null lexicon columns.
    """
    entries = (
        word_lists.recoded(method)
        .withColumn("value", F.col("vote").cast("double"))
        .drop("vote")
    )
    return look_up(
        filter_content_words(tokens, word_lists.stop_words, method.drop_numbers),
        entries,
    )


def impute_token_values(
    reviews: DataFrame, word_lists: WordLists, method: Method
) -> DataFrame:
    """Assign a ``value`` to every token that ``method`` keeps, and record its source in ``origin``.

    A token with no lexicon value is imputed with the mean of the other values in its review, or the
    neutral value if there are none. Mean imputation does not change the mean, so scoring skips
    this step.
    """
    matches = match_tokens(tokenize(repartition_by_review(reviews)), word_lists, method)
    value = F.col("value")
    review_mean = F.col("review_mean")
    origin = (
        F.when(value.isNotNull(), "lexicon")
        .when(review_mean.isNotNull(), "review_mean")
        .otherwise("neutral")
    )
    return (
        matches.withColumn(
            "review_mean", F.avg(value).over(Window.partitionBy("review_id"))
        )
        .withColumns(
            {
                "value": F.coalesce(value, review_mean, F.lit(method.neutral)),
                "origin": origin,
            }
        )
        .drop("review_mean")
    )


def preview_token_values(
    reviews: DataFrame, word_lists: WordLists, method: Method, limit: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first rows of :func:`impute_token_values` by review, position and value, numbered by ``place``.

    The first ``limit`` reviews almost always yield at least ``limit`` tokens. The full input is
    tokenized only as a fallback when they do not.
    """

    def get_first_rows(df: DataFrame) -> DataFrame:
        return top_n(
            impute_token_values(df, word_lists, method),
            ["review_id", "pos", "value"],
            limit,
        )

    preview = checkpoint(get_first_rows(reviews.orderBy("review_id").limit(limit)))
    return preview if preview.count() == limit else get_first_rows(reviews)


def value_rating_pivot(
    reviews: DataFrame, word_lists: WordLists, method: Method
) -> DataFrame:
    """Pivot token counts into one row per ``value`` ("none" if unmatched) and one column per review rating.

    Null and invalid ratings are counted in ``rating_other``. Empty cells are null.
    """
    rating, n = F.col("rating"), F.col("n")
    content_words = filter_content_words(
        explode_words(reviews), word_lists.stop_words, method.drop_numbers
    )
    counts = (
        look_up(content_words, count_by(word_lists.recoded(method), "word", "vote"))
        .groupBy("vote", F.when(is_valid_rating(rating), rating).alias("rating"))
        .agg(F.sum(F.coalesce(n, F.lit(1))).alias("n"))
    )
    value = F.coalesce(F.col("vote").cast("string"), F.lit("none"))
    return counts.groupBy(value.alias("value")).agg(
        *(
            F.sum(F.when(rating == stars, n)).alias(f"rating_{stars}")
            for stars in RATING_SCALE
        ),
        F.sum(F.when(rating.isNull(), n)).alias("rating_other"),
    )
