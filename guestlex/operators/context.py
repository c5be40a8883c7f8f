"""Context-aware polarity scoring: negation handling and aspect-based sentiment.

Neighbouring words are read from each review's own word array, which avoids shuffling or sorting token rows.
Positions include stop words and ignore punctuation.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guestlex.functions.columns import safe_divide, total
from guestlex.functions.text import is_negation, neighbours
from guestlex.methods import POLARITY
from guestlex.operators.scoring import join_token_votes, mean_vote, get_voting_words
from guestlex.operators.tokens import look_up, tokenize_in_context
from guestlex.sources.word_lists import WordLists

ASPECTS = ("room", "staff", "breakfast", "location", "pool", "price", "bathroom")
ASPECT_WINDOW_WORDS = 3


def negation_aware_scores(reviews: DataFrame, word_lists: WordLists) -> DataFrame:
    """Score reviews, flipping the votes of any word that directly follows a negation.

    Returns the baseline ``plain_score``, the number of flipped votes, and the adjusted score and prediction.
    """
    negated = F.col("negated")
    n_votes = F.col("polarity_votes")
    points = F.col("polarity_points")
    previous_word = F.get("words", F.col("pos") - 1)
    tokens = tokenize_in_context(reviews).select(
        "review_id", "word", previous_word.alias("previous")
    )
    adjusted_points = F.when(negated, n_votes - points).otherwise(points)
    return (
        join_token_votes(tokens, word_lists, [POLARITY])
        .withColumn("negated", n_votes.isNotNull() & is_negation(F.col("previous")))
        .groupBy("review_id")
        .agg(
            mean_vote(F.sum(points), F.sum(n_votes), POLARITY).alias("plain_score"),
            total(n_votes, negated).alias("n_flipped"),
            mean_vote(F.sum(adjusted_points), F.sum(n_votes), POLARITY).alias("score"),
        )
        .withColumn("prediction", POLARITY.predict(F.col("score")))
    )


def aspect_sentiment(
    reviews: DataFrame,
    word_lists: WordLists,
    aspects: Sequence[str] = ASPECTS,
    radius: int = ASPECT_WINDOW_WORDS,
) -> DataFrame:
    """Aggregate mentions, votes within ``radius`` words of a mention, and the positive share per hotel and aspect."""
    context_words = (
        tokenize_in_context(reviews)
        .filter(F.col("word").isin(*aspects))
        .select(
            "hotel_id",
            F.col("word").alias("aspect"),
            neighbours("words", F.col("pos"), radius).alias("neighbours"),
        )
        .select(
            "hotel_id", "aspect", F.posexplode_outer("neighbours").alias("slot", "word")
        )
    )
    return (
        look_up(context_words, get_voting_words(word_lists, POLARITY))
        .groupBy("hotel_id", "aspect")
        .agg(
            F.count_if(F.col("slot") == 0).alias("n_mentions"),
            total("n_votes").alias("n_votes"),
            safe_divide(F.sum("points"), F.sum("n_votes")).alias("positive_share"),
        )
    )
