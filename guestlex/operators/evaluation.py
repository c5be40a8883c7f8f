"""Evaluate a single method's predictions against the ratings.

These functions take the output of ``score_reviews``. An unrated review has a null error: it is neither
correct nor incorrect, but it counts as a scored review and therefore lowers the accuracy.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from guestlex.functions.columns import safe_divide
from guestlex.operators.reports import count_by

MIN_ERROR_SHARE = 0.01


def is_correct() -> Column:
    """Return whether the prediction matches the ground truth, or null for an unrated review."""
    return F.col("error") == 0


def filter_by_correctness(scores: DataFrame, correct: bool) -> DataFrame:
    """Return the correctly or incorrectly predicted reviews. Unrated reviews are always excluded."""
    return scores.filter(is_correct() == correct)


def with_accuracy(counts: DataFrame) -> DataFrame:
    """Add an ``accuracy`` column computed from ``n_correct`` and ``n_scored``."""
    return counts.withColumn("accuracy", safe_divide("n_correct", "n_scored"))


def accuracy(scores: DataFrame, *by: str) -> DataFrame:
    """Compute accuracy and total, scored, predicted-positive, correct and incorrect counts, overall or per group."""
    return with_accuracy(
        scores.groupBy(*by).agg(
            F.count("*").alias("n_reviews"),
            F.count("score").alias("n_scored"),
            F.count_if(F.col("prediction") == 1).alias("n_positive"),
            F.count_if(is_correct()).alias("n_correct"),
            F.count_if(~is_correct()).alias("n_wrong"),
        )
    )


def misclassifications(scores: DataFrame, *by: str) -> DataFrame:
    """Count incorrect predictions by rating, label and prediction, overall or per group."""
    return count_by(
        filter_by_correctness(scores, correct=False),
        *by,
        "rating",
        "label",
        "prediction"
    )


def accuracy_by_length(scores: DataFrame) -> DataFrame:
    """Compute accuracy per power-of-two word count bucket, and count the reviews with no votes or a tie."""
    # Bit length is exact at powers of two, where a floating-point logarithm could round down.
    min_words = F.pow(F.lit(2), F.length(F.bin("word_count")) - 1).cast("bigint")
    n_votes = F.col("n_votes")
    return with_accuracy(
        scores.groupBy(min_words.alias("min_words")).agg(
            F.count("*").alias("n_scored"),
            F.count_if(n_votes == 0).alias("n_no_votes"),
            F.count_if((n_votes > 0) & (F.col("points") * 2 == n_votes)).alias(
                "n_ties"
            ),
            F.count_if(is_correct()).alias("n_correct"),
        )
    )


def mae_by_rating(scores: DataFrame) -> DataFrame:
    """Compute the review count ``n`` and mean absolute error ``mae`` per rating."""
    absolute_error = F.abs(F.col("error").cast("double"))
    return scores.groupBy("rating").agg(
        F.count("*").alias("n"), F.avg(absolute_error).alias("mae")
    )


def error_shares(scores: DataFrame, min_share: float = MIN_ERROR_SHARE) -> DataFrame:
    """Compute the count and ``share`` of reviews per signed error, keeping shares greater than ``min_share``."""
    share = safe_divide("n", F.sum("n").over(Window.partitionBy()))
    return (
        count_by(scores, "error")
        .withColumn("share", share)
        .filter(F.col("share") > min_share)
    )


def confusion_matrix(scores: DataFrame) -> DataFrame:
    """Count reviews by rating and prediction, adding each count's share of its rating and the total per prediction."""
    return count_by(scores, "rating", "prediction").withColumns(
        {
            "share_of_rating": safe_divide(
                "n", F.sum("n").over(Window.partitionBy("rating"))
            ),
            "n_predicted": F.sum("n").over(Window.partitionBy("prediction")),
        }
    )
