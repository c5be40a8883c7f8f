"""Tuning of the negative/positive classification threshold, which defaults to 0.5.

A review is positive at threshold t if its score is strictly above t/100. The comparison uses integer
arithmetic, so a score of 7/10 is not above 70. Reviews are first counted by the threshold at which
their prediction flips to negative, and only that small aggregate is exploded across all thresholds.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from guestlex.functions.columns import safe_divide, total
from guestlex.methods import LABEL_METHODS, Method
from guestlex.operators.reports import count_by, fill_missing_keys, top_per_group
from guestlex.operators.scoring import score_by_method
from guestlex.sources.word_lists import WordLists

DEFAULT_THRESHOLD_PCT = 50
N_FOLDS = 5


def threshold_sweep(
    reviews: DataFrame, word_lists: WordLists, methods: Sequence[Method] = LABEL_METHODS
) -> DataFrame:
    """Compute each method's confusion matrix and accuracy at every ``threshold_pct`` from 0 to 100."""
    counts = _count_by_flip_threshold(
        score_by_method(reviews, word_lists, methods), "method"
    )
    confusion = _confusion_by_threshold(
        fill_missing_keys(counts, "method", [method.name for method in methods]),
        "method",
    )
    return confusion.withColumn(
        "accuracy", safe_divide(F.col("tp") + F.col("tn"), "n")
    ).drop("n")


def cross_validated_threshold(
    reviews: DataFrame,
    word_lists: WordLists,
    methods: Sequence[Method] = LABEL_METHODS,
    n_folds: int = N_FOLDS,
) -> DataFrame:
    """For each method and fold, select the best threshold on the training folds and evaluate it on the held-out fold.

    Ties are broken by distance from the default threshold, then by the lower threshold.
    """
    scores = score_by_method(reviews.dropna(subset="rating"), word_lists, methods)
    folds = scores.withColumn("fold", F.pmod("review_id", F.lit(n_folds)).cast("int"))
    confusion = _confusion_by_threshold(
        _count_by_flip_threshold(folds, "method", "fold"), "method", "fold"
    )

    threshold = F.col("threshold_pct")
    n_correct = F.col("tp") + F.col("tn")
    n_correct_at_default = F.when(threshold == DEFAULT_THRESHOLD_PCT, n_correct)
    candidates = confusion.withColumns(
        {
            "correct_elsewhere": F.sum(n_correct).over(
                Window.partitionBy("method", threshold)
            )
            - n_correct,
            "correct_by_default": F.max(n_correct_at_default).over(
                Window.partitionBy("method", "fold")
            ),
        }
    )
    sort_order = [
        F.desc("correct_elsewhere"),
        F.abs(threshold - DEFAULT_THRESHOLD_PCT),
        threshold,
    ]
    return top_per_group(candidates, ["method", "fold"], sort_order, 1).select(
        "method",
        "fold",
        threshold,
        F.col("n").alias("n_test"),
        safe_divide(n_correct, "n").alias("tuned_accuracy"),
        safe_divide("correct_by_default", "n").alias("default_accuracy"),
    )


def _count_by_flip_threshold(scores: DataFrame, *by: str) -> DataFrame:
    n_votes = F.col("n_votes")
    score_pct_ceil = F.call_function(
        "div", F.col("points") * 100 + n_votes - 1, n_votes
    )
    flip_threshold = F.when(n_votes > 0, score_pct_ceil).otherwise(
        DEFAULT_THRESHOLD_PCT
    )
    return count_by(scores, *by, "label", flip_threshold.alias("negative_from"))


def _confusion_by_threshold(counts: DataFrame, *by: str) -> DataFrame:
    predicted_positive = F.col("threshold_pct") < F.col("negative_from")
    actual_positive = F.col("label") == 1
    return (
        counts.withColumn("threshold_pct", F.explode(F.sequence(F.lit(0), F.lit(100))))
        .groupBy(*by, "threshold_pct")
        .agg(
            total("n").alias("n"),
            total("n", predicted_positive & actual_positive).alias("tp"),
            total("n", predicted_positive & ~actual_positive).alias("fp"),
            total("n", ~predicted_positive & ~actual_positive).alias("tn"),
            total("n", ~predicted_positive & actual_positive).alias("fn"),
        )
    )
