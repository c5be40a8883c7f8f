"""Data profiling and data quality queries over the stored reviews."""

from pyspark.sql import DataFrame, SparkSession

from guestlex.methods import POLARITY, STARS
from guestlex.operators import profiling, sketches, smoothing
from guestlex.operators.scoring import with_label
from guestlex.operators.summary import summarize_columns
from guestlex.plans.scoring import check_quality
from guestlex.sources.tables import Tables
from guestlex.storage import create_unique_folder


def preview_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first six reviews with their labels."""
    return profiling.preview_reviews(Tables(spark, folder).reviews())


def table_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the ID, rating, label and text columns with null counts, min, max, exact quartiles and mean."""
    reviews = with_label(Tables(spark, folder).reviews())
    return summarize_columns(reviews.select("review_id", "rating", "label", "review"))


def review_quality_check(spark: SparkSession, folder: str) -> DataFrame:
    """Count reviews with missing values, out-of-range ratings or no scorable text."""
    return check_quality(
        *Tables(spark, folder).inputs(), create_unique_folder(spark, "quality_check")
    )


def rating_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count reviews per rating and per label to show class imbalance."""
    return profiling.rating_distribution(_load_content_lengths(spark, folder))


def mean_words_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean review length per rating and per label to show whether negative reviews are longer."""
    return profiling.mean_words_by_class(
        _load_content_lengths(spark, folder), "rating", "label"
    )


def smoothed_rating_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Fit smoothed curves of review length and review count against rating, with standard errors."""
    return smoothing.rating_trends(_load_content_lengths(spark, folder))


def smoothed_rating_by_length(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a smoothed curve of rating against log review length."""
    return smoothing.rating_by_length(_load_content_lengths(spark, folder))


def approx_review_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate percentiles of review IDs, lengths and scores in a single pass."""
    return sketches.review_quantiles(*Tables(spark, folder).inputs(POLARITY, STARS))


def approx_vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly and cumulative vocabulary size to track the growth a lexicon needs to cover."""
    return sketches.vocabulary_growth(*Tables(spark, folder).inputs())


def approx_frequent_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most frequent content words in positive and in negative reviews, with approximate counts."""
    return sketches.frequent_words(*Tables(spark, folder).inputs())


def _load_content_lengths(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.content_lengths(*Tables(spark, folder).inputs())
