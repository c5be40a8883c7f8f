"""Queries that replay historical data through the streaming jobs, restarting them between batches."""

from pyspark.sql import DataFrame, SparkSession

from guestlex.methods import POLARITY
from guestlex.sources.tables import Tables
from guestlex.storage import create_unique_folder, scratch_folder
from guestlex.streaming.csv_folder import FileScores
from guestlex.streaming.feed import (
    DailyAccuracy,
    FeedJob,
    HotelAlerts,
    HotelStanding,
    MessageScores,
)
from guestlex.streaming.replay import replay_archive, replay_feed


def stream_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Score CSV exports as they arrive in a landing folder and return the accuracy of each file."""
    tables = Tables(spark, folder)
    job = FileScores(
        spark,
        tables.word_lists(POLARITY),
        create_unique_folder(spark, "FileScores"),
        names=None,
    )
    with scratch_folder(spark, "inbox") as landing_dir:
        return replay_archive(job, tables.file_archive(), landing_dir)


def stream_score_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a label and a star rating for each post or edit message, exactly once."""
    return _run_feed_replay(MessageScores, spark, folder)


def stream_hotel_standing(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each hotel's current sentiment, retracting old values of edited, moved and deleted reviews."""
    return _run_feed_replay(HotelStanding, spark, folder)


def stream_daily_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute accuracy and lexicon coverage by event date to detect drift."""
    return _run_feed_replay(DailyAccuracy, spark, folder)


def stream_hotel_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each hotel's new reviews per seven-day sliding window and alert on spikes in negative reviews."""
    return _run_feed_replay(HotelAlerts, spark, folder)


def _run_feed_replay(
    job_type: type[FeedJob], spark: SparkSession, folder: str
) -> DataFrame:
    tables = Tables(spark, folder)
    job = job_type(
        spark,
        tables.word_lists(*job_type.METHODS),
        create_unique_folder(spark, job_type.__name__),
    )
    with scratch_folder(spark, "inbox") as landing_dir:
        return replay_feed(job, tables.feed(), landing_dir)
