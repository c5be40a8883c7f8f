"""Hotel-level sentiment queries over the stored reviews."""

from pyspark.sql import DataFrame, SparkSession

from guestlex.methods import POLARITY
from guestlex.operators import context, hotels
from guestlex.sources.tables import Tables


def hotel_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate ratings and scores per hotel, and rank hotels by their share of reviews predicted positive."""
    return hotels.hotel_scorecard(*Tables(spark, folder).inputs(POLARITY))


def hotel_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each hotel's monthly positive share with the preceding three months to detect declines."""
    return hotels.hotel_monthly_trend(*Tables(spark, folder).inputs(POLARITY))


def explain_score_change(spark: SparkSession, folder: str) -> DataFrame:
    """Break down the year-over-year change in each hotel's mean score into per-word contributions."""
    return hotels.explain_score_change(*Tables(spark, folder).inputs(POLARITY))


def hotel_most_negative_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return each hotel's five most negative reviews for manual inspection."""
    return hotels.most_negative_reviews(*Tables(spark, folder).inputs(POLARITY))


def aspect_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sentiment by hotel and aspect (room, staff, breakfast, etc.)."""
    return context.aspect_sentiment(*Tables(spark, folder).inputs(POLARITY))
