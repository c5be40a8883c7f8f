"""Learn a polarity lexicon from review ratings."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guestlex.functions.columns import total
from guestlex.learning.holdout import is_held_out
from guestlex.methods import POLARITY
from guestlex.operators.reports import aggregate_to_rows, union_all
from guestlex.operators.scoring import mean_vote, get_voting_words, with_label
from guestlex.operators.tokens import (
    filter_content_words,
    look_up,
    explode_words,
    explode_words_with_first_flag,
)
from guestlex.sources.word_lists import WordLists
from guestlex.storage import checkpoint

MIN_REVIEWS = 5
# Additive smoothing, so that a word seen in only one class still has finite odds.
PRIOR_COUNT = 0.5
# Two-sided significance at the 5% level.
CRITICAL_Z = 1.96


def compute_word_log_odds(
    reviews: DataFrame, word_lists: WordLists, min_reviews: int = MIN_REVIEWS
) -> DataFrame:
    """Compare the frequency of each content word in positively and negatively rated reviews.

    Returns both counts, the ``log_odds`` ratio, its ``z`` score, and a ``sentiment`` where the
    difference is significant. Words in fewer than ``min_reviews`` rated reviews are excluded.
    """
    is_positive = F.col("label") == 1
    counts = checkpoint(
        filter_content_words(
            explode_words_with_first_flag(with_label(reviews.dropna(subset="rating"))),
            word_lists.stop_words,
        )
        .groupBy("word")
        .agg(
            F.count_if(is_positive).alias("n_positive"),
            F.count_if(~is_positive).alias("n_negative"),
            F.count_if("is_first").alias("n_reviews"),
        )
    )
    total_positive, total_negative = counts.agg(
        total("n_positive"), total("n_negative")
    ).first()

    n_positive = F.col("n_positive")
    n_negative = F.col("n_negative")
    observed = (
        n_positive,
        total_positive - n_positive,
        n_negative,
        total_negative - n_negative,
    )
    smoothed_counts = [count + PRIOR_COUNT for count in observed]
    word_positive, other_positive, word_negative, other_negative = smoothed_counts
    log_odds = F.log(word_positive * other_negative / (other_positive * word_negative))
    z = log_odds / F.sqrt(sum(1 / count for count in smoothed_counts))
    sentiment = F.when(z >= CRITICAL_Z, "positive").when(z <= -CRITICAL_Z, "negative")
    return counts.filter(F.col("n_reviews") >= min_reviews).select(
        "word",
        n_positive,
        n_negative,
        log_odds.alias("log_odds"),
        z.alias("z"),
        sentiment.alias("sentiment"),
    )


def log_odds_to_lexicon(word_log_odds: DataFrame) -> DataFrame:
    """Return the words classified by :func:`compute_word_log_odds`, in the polarity lexicon schema."""
    return word_log_odds.select("word", "sentiment").dropna()


def evaluate_lexicons_on_holdout(
    reviews: DataFrame, word_lists: WordLists
) -> DataFrame:
    """Evaluate three polarity lexicons on the rated reviews in the holdout set.

    "given" is the input lexicon, "learned" is fitted on the training reviews, and "extended" is the
    input lexicon plus the learned words it lacks. ``balanced_accuracy`` weights both labels equally.
    """
    given = word_lists.lexicon(POLARITY)
    learned = checkpoint(
        log_odds_to_lexicon(
            compute_word_log_odds(reviews.filter(~is_held_out()), word_lists)
        )
    )
    extended = given.union(look_up(learned, given.select("word"), "left_anti"))
    holdout_reviews = reviews.filter(is_held_out()).dropna(subset="rating")
    lexicons = {"given": given, "learned": learned, "extended": extended}

    def get_prefixed_votes(name: str) -> DataFrame:
        votes = get_voting_words(replace(word_lists, polarity=lexicons[name]), POLARITY)
        return votes.toDF("word", f"{name}_votes", f"{name}_points")

    def build_metrics(name: str) -> dict[str, object]:
        n_votes = F.col(f"{name}_votes")
        label = F.col("label")
        is_correct = (
            POLARITY.predict(mean_vote(F.col(f"{name}_points"), n_votes, POLARITY))
            == label
        ).cast("int")
        return {
            "lexicon": name,
            "n_scored": F.count("*"),
            "n_no_votes": F.count_if(n_votes == 0),
            "accuracy": F.avg(is_correct),
            "balanced_accuracy": sum(
                F.avg(F.when(label == value, is_correct)) for value in (0, 1)
            )
            / 2,
        }

    entries = union_all(map(get_prefixed_votes, lexicons))
    sum_cols = [total(column).alias(column) for column in entries.columns[1:]]
    content_words = filter_content_words(
        explode_words(with_label(holdout_reviews)),
        word_lists.stop_words,
        POLARITY.drop_numbers,
    )
    vote_totals = (
        look_up(content_words, entries.groupBy("word").agg(*sum_cols))
        .groupBy("review_id", "label")
        .agg(*sum_cols)
    )
    return aggregate_to_rows(vote_totals, map(build_metrics, lexicons))
