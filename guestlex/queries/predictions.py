"""Evaluation metrics and error analysis for predictions on the stored reviews."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from guestlex.methods import ALL_METHODS, LABEL_METHODS, POLARITY, STARS, Method
from guestlex.operators import (
    comparison,
    evaluation,
    histograms,
    rank_statistics,
    sampling,
    thresholds,
    word_influence,
)
from guestlex.operators.layout import join_review_columns
from guestlex.operators.reports import count_by
from guestlex.operators.scoring import score_by_method, score_reviews
from guestlex.sources.tables import Tables


def accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each lexicon's accuracy against the labels derived from guest ratings."""
    return evaluation.accuracy(
        _scores_by_method(spark, folder, LABEL_METHODS), "method"
    ).drop("n_reviews")


def prediction_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count reviews by method and predicted label or star rating."""
    return count_by(
        _scores_by_method(spark, folder, ALL_METHODS), "method", "prediction"
    )


def misclassifications(spark: SparkSession, folder: str) -> DataFrame:
    """Count each lexicon's misclassifications by rating and predicted label."""
    return evaluation.misclassifications(
        _scores_by_method(spark, folder, LABEL_METHODS), "method"
    )


def mae_by_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean absolute error of the star predictions for each rating."""
    return evaluation.mae_by_rating(_scores(spark, folder, STARS))


def error_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return the signed star errors that occur in more than 1% of scored reviews."""
    return evaluation.error_shares(_scores(spark, folder, STARS))


def score_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 30-bin histogram of each method's unrounded scores."""
    return histograms.score_histogram(_scores_by_method(spark, folder, ALL_METHODS))


def error_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute 30-bin histograms of the signed label errors and absolute star errors."""
    return histograms.error_histogram(_scores_by_method(spark, folder, ALL_METHODS))


def star_confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the confusion matrix of actual versus predicted star ratings."""
    return evaluation.confusion_matrix(_scores(spark, folder, STARS))


def accuracy_by_length(spark: SparkSession, folder: str) -> DataFrame:
    """Compute polarity prediction accuracy per review length bucket."""
    return evaluation.accuracy_by_length(_scores(spark, folder, POLARITY))


def misclassified_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reviews misclassified by the polarity lexicon, each with its cause and top contributing word."""
    return word_influence.misclassified_reviews(*Tables(spark, folder).inputs(POLARITY))


def compare_classifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Compare classification metrics across all methods and an always-positive baseline."""
    return comparison.compare_classifiers(*Tables(spark, folder).inputs(*ALL_METHODS))


def classifier_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each pair of lexicons on agreement (Cohen's kappa) and difference in accuracy (McNemar's test)."""
    return comparison.classifier_agreement(
        *Tables(spark, folder).inputs(*LABEL_METHODS)
    )


def compare_text_preparation(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how removing stop words and numbers affects vote counts and accuracy."""
    return comparison.compare_text_preparation(*Tables(spark, folder).inputs(POLARITY))


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute accuracy, false positives and false negatives at each classification threshold."""
    return thresholds.threshold_sweep(*Tables(spark, folder).inputs(*LABEL_METHODS))


def cross_validated_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Tune each lexicon's threshold with five-fold cross-validation and compare held-out accuracy with the default."""
    return thresholds.cross_validated_threshold(
        *Tables(spark, folder).inputs(*LABEL_METHODS)
    )


def score_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the ROC AUC of each method's score."""
    return rank_statistics.score_auc(*Tables(spark, folder).inputs(*ALL_METHODS))


def rating_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the Pearson and Spearman correlations of the rating with each score and with review length."""
    return rank_statistics.rating_correlations(
        *Tables(spark, folder).inputs(*ALL_METHODS)
    )


def bootstrap_accuracy_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each lexicon's accuracy."""
    return sampling.bootstrap_accuracy(_scores_by_method(spark, folder, LABEL_METHODS))


def stratified_review_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a reproducible sample stratified by label and prediction, with review text for manual inspection."""
    reviews, word_lists = Tables(spark, folder).inputs(POLARITY)
    sample = sampling.stratified_sample(score_reviews(reviews, word_lists, POLARITY))
    sample_with_text = join_review_columns(sample, reviews, ["review"])
    return sample_with_text.select(
        "review_id", "label", "prediction", "score", "review", "n_group", "weight"
    )


def _scores(spark: SparkSession, folder: str, method: Method) -> DataFrame:
    return score_reviews(*Tables(spark, folder).inputs(method), method)


def _scores_by_method(
    spark: SparkSession, folder: str, methods: Sequence[Method]
) -> DataFrame:
    return score_by_method(*Tables(spark, folder).inputs(*methods), methods)
