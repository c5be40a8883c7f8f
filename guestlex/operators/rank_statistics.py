"""Exact rank statistics. Reviews are pre-aggregated by distinct value, so only the counts need sorting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from guestlex.functions.columns import safe_divide, array_of_structs, total
from guestlex.methods import ALL_METHODS, POLARITY, Method
from guestlex.operators.layout import with_exclusive_running_total
from guestlex.operators.reports import count_by, fill_missing_keys
from guestlex.operators.scoring import prediction_columns, score_by_method, tally
from guestlex.sources.word_lists import WordLists
from guestlex.storage import checkpoint


def area_under_curve(scores: DataFrame, *by: str) -> DataFrame:
    """Compute ROC ``auc``: the probability that a positive review outscores a negative one, with ties counting half."""
    is_positive = F.col("label") == 1
    positives = F.col("positives")
    negatives = F.col("negatives")
    per_score = scores.groupBy(*by, "score").agg(
        F.count_if(is_positive).alias("positives"),
        F.count_if(~is_positive).alias("negatives"),
    )
    u_statistic = F.sum(positives * (F.col("total_before") + negatives / 2))
    return (
        with_exclusive_running_total(per_score, "negatives", "score", by)
        .groupBy(*by)
        .agg(
            total(positives).alias("n_positive"),
            total(negatives).alias("n_negative"),
            safe_divide(
                u_statistic, F.sum(positives).cast("double") * F.sum(negatives)
            ).alias("auc"),
        )
    )


def score_auc(
    reviews: DataFrame, word_lists: WordLists, methods: Sequence[Method] = ALL_METHODS
) -> DataFrame:
    """Compute each method's ROC AUC on the rated reviews, a threshold-independent measure of ranking quality."""
    auc_by_method = area_under_curve(
        score_by_method(reviews.dropna(subset="rating"), word_lists, methods), "method"
    )
    return fill_missing_keys(
        auc_by_method, "method", [method.name for method in methods]
    ).fillna(0, ["n_positive", "n_negative"])


def rating_correlations(reviews: DataFrame, word_lists: WordLists) -> DataFrame:
    """Compute Pearson and Spearman correlations of the rating with each method's score and with review length."""
    measures = {
        method.name: prediction_columns(method)["score"] for method in ALL_METHODS
    }
    measures["word_count"] = prediction_columns(POLARITY)["word_count"].cast("double")
    values = tally(reviews.dropna(subset="rating"), word_lists, ALL_METHODS).select(
        "rating",
        F.inline(
            array_of_structs(
                {"measure": name, "value": value} for name, value in measures.items()
            )
        ),
    )
    joint_counts = checkpoint(
        count_by(values.dropna(subset="value"), "measure", "value", "rating")
    )

    # Tied values get their average rank.
    n_tied = F.col("tied")
    mean_rank = F.col("total_before") + (n_tied + 1) / 2
    per_value = joint_counts.groupBy("measure", "value").agg(F.sum("n").alias("tied"))
    value_ranks = with_exclusive_running_total(per_value, "tied", "value", ["measure"])
    rating_ranks = (
        joint_counts.groupBy("measure", "rating")
        .agg(F.sum("n").alias("tied"))
        .withColumn(
            "total_before",
            F.sum(n_tied).over(Window.partitionBy("measure").orderBy("rating"))
            - n_tied,
        )
    )
    correlations = (
        joint_counts.join(
            value_ranks.select("measure", "value", mean_rank.alias("value_rank")),
            ["measure", "value"],
        )
        .join(
            rating_ranks.select("measure", "rating", mean_rank.alias("rating_rank")),
            ["measure", "rating"],
        )
        .groupBy("measure")
        .agg(
            F.sum("n").alias("n"),
            _weighted_correlation(F.col("value"), F.col("rating").cast("double")).alias(
                "pearson"
            ),
            _weighted_correlation(F.col("value_rank"), F.col("rating_rank")).alias(
                "spearman"
            ),
        )
    )
    return fill_missing_keys(correlations, "measure", list(measures)).fillna(0, "n")


def _weighted_correlation(x: Column, y: Column) -> Column:
    """Return an aggregate expression for Pearson correlation weighted by ``n``; null if either input is constant."""

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * F.col("n")) / F.sum("n")

    def covariance(a: Column, b: Column) -> Column:
        return weighted_mean(a * b) - weighted_mean(a) * weighted_mean(b)

    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        has_variance,
        safe_divide(covariance(x, y), F.sqrt(covariance(x, x) * covariance(y, y))),
    )
