"""Attribution of misclassifications to words in the polarity lexicon.

A review's ``margin`` is its positive minus its negative votes; it is predicted positive if the margin
is above zero. A word's ``pull`` is its contribution to the margin, so the effect of removing it from
the lexicon can be computed by subtraction, without re-reading the text.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from guestlex.functions.columns import total
from guestlex.methods import POLARITY
from guestlex.operators.reports import create_local_table
from guestlex.operators.scoring import REVIEW_COLUMNS, join_token_votes, with_label
from guestlex.operators.tokens import explode_words
from guestlex.sources.word_lists import WordLists
from guestlex.storage import stage

MAX_REMOVALS = 10


def votes_by_review_and_word(reviews: DataFrame, word_lists: WordLists) -> DataFrame:
    """Aggregate ``positive_votes`` and ``negative_votes`` per word in each rated, scored review.

    Words without votes are grouped into one row with a null ``word``, so reviews without votes are kept.
    Only these aggregated rows are shuffled, never the text.
    """
    word = F.col("word")
    n_votes = F.col("polarity_votes")
    points = F.col("polarity_points")
    return with_label(
        join_token_votes(
            explode_words(reviews.dropna(subset="rating")), word_lists, [POLARITY]
        )
        .filter(word.isNotNull())
        .groupBy(*REVIEW_COLUMNS, F.when(n_votes > 0, word).alias("word"))
        .agg(
            total(points).alias("positive_votes"),
            total(n_votes - points).alias("negative_votes"),
        )
    )


def misclassified_reviews(reviews: DataFrame, word_lists: WordLists) -> DataFrame:
    """Return misclassified reviews with their ``cause`` and the ``top_word`` with most votes for the wrong class."""
    positive = F.col("positive_votes")
    negative = F.col("negative_votes")
    label = F.col("label")
    wrong_votes = F.when(label == 1, negative).otherwise(positive)
    sort_key = F.when(wrong_votes > 0, F.struct(-wrong_votes, "word"))
    prediction = (positive > negative).cast("int")
    cause = (
        F.when(positive + negative == 0, "no_votes")
        .when(positive == negative, "tie")
        .otherwise("outvoted")
    )
    return (
        votes_by_review_and_word(reviews, word_lists)
        .groupBy(*REVIEW_COLUMNS, label)
        .agg(
            F.sum(positive).alias("positive_votes"),
            F.sum(negative).alias("negative_votes"),
            F.collect_list(sort_key).alias("culprits"),
        )
        .filter(prediction != label)
        .withColumn("top_word", F.array_min("culprits")["word"])
        .select(
            *REVIEW_COLUMNS,
            prediction.alias("prediction"),
            positive,
            negative,
            cause.alias("cause"),
            "top_word"
        )
    )


def word_removal_effect(reviews: DataFrame, word_lists: WordLists) -> DataFrame:
    """For each word with votes in rated reviews, count the predictions fixed and broken by removing only that word."""
    contributions = (
        votes_by_review_and_word(reviews, word_lists)
        .dropna(subset="word")
        .withColumn("pull", _net_votes())
    )
    return _removal_effects(
        contributions.withColumn(
            "margin", F.sum("pull").over(Window.partitionBy("review_id"))
        )
    )


def select_greedy_removals(
    reviews: DataFrame, word_lists: WordLists, max_removals: int = MAX_REMOVALS
) -> DataFrame:
    """Greedily remove, at each ``step``, the word with the largest net gain in correct predictions.

    Stops early when no removal has a positive ``gain``. ``n_correct`` counts the correct predictions after
    the step. The text is read once; each step scans a narrow table and shuffles one row per word and task.
    """
    contribution = F.col("pull")
    review_margins = stage(
        votes_by_review_and_word(reviews, word_lists)
        .withColumn("pull", _net_votes())
        .groupBy("review_id", "label")
        .agg(
            F.sum(contribution).alias("margin"),
            F.max(F.abs(contribution)).alias("strongest_pull"),
            F.collect_list(
                F.when(contribution != 0, F.struct("word", contribution))
            ).alias("pulls"),
        )
    )
    n_correct = review_margins.filter(_is_correct(F.col("margin"))).count()
    removed_words, steps = [], []
    while len(removed_words) < max_removals:
        removed_contributions = F.filter(
            "pulls", lambda entry: entry["word"].isin(removed_words)
        )
        margin = F.aggregate(
            removed_contributions, "margin", lambda acc, entry: acc - entry["pull"]
        )
        # Removing one word cannot flip a prediction whose absolute margin exceeds the largest contribution.
        candidates = (
            review_margins.filter(F.abs(margin) <= F.col("strongest_pull"))
            .select("label", margin.alias("margin"), "pulls")
            .select("label", "margin", F.inline("pulls"))
            .filter(~F.col("word").isin(removed_words))
        )
        best = (
            _removal_effects(candidates)
            .filter(F.col("gain") > 0)
            .orderBy(F.desc("gain"), "word")
            .first()
        )
        if best is None:
            break
        removed_words.append(best.word)
        n_correct += best.gain
        steps.append((len(removed_words), best.word, best.gain, n_correct))
    return create_local_table(
        reviews.sparkSession,
        steps,
        "step int, word string, gain bigint, n_correct bigint",
    )


def _net_votes() -> Column:
    return F.col("positive_votes") - F.col("negative_votes")


def _is_correct(margin: Column) -> Column:
    return (margin > 0) == (F.col("label") == 1)


def _removal_effects(contributions: DataFrame) -> DataFrame:
    correct_before = _is_correct(F.col("margin"))
    correct_after = _is_correct(F.col("margin") - F.col("pull"))
    return (
        contributions.groupBy("word")
        .agg(
            F.count("*").alias("n_reviews"),
            F.count_if(correct_after & ~correct_before).alias("n_fixed"),
            F.count_if(correct_before & ~correct_after).alias("n_broken"),
        )
        .withColumn("gain", F.col("n_fixed") - F.col("n_broken"))
    )
