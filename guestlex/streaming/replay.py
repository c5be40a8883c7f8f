"""Backfill a streaming job from historical data stored in a table.

The history is written unchanged to the job's landing folder in a few chunks. After each chunk the job
starts, processes the available data and stops, as it would under a scheduler. It can then continue
with new files that arrive in the same folder.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guestlex.session import limit_listing_parallelism
from guestlex.sources.archive import restore_files, deduplicate_archive
from guestlex.streaming.csv_folder import FileScores, stream_file_paths
from guestlex.streaming.feed import FeedJob, read_feed

FEED_DELIVERIES = 3
FILE_DELIVERIES = 2


def replay_feed(
    job: FeedJob, feed: DataFrame, landing_folder: str, n_chunks: int = FEED_DELIVERIES
) -> DataFrame:
    """Run ``job`` over a stored feed in message ID order and return the job's result."""
    for chunk in _split_by_range(feed, "message_id", n_chunks):
        chunk.write.mode("append").parquet(landing_folder)
        job.start(read_feed(job.spark, landing_folder)).awaitTermination()
    return job.result()


def replay_archive(
    job: FileScores,
    archive: DataFrame,
    landing_folder: str,
    n_chunks: int = FILE_DELIVERIES,
) -> DataFrame:
    """Run ``job`` over the deduplicated archive of exports and return the job's result."""
    for chunk in _split_by_range(deduplicate_archive(archive), "file_id", n_chunks):
        restore_files(chunk, landing_folder)
        with limit_listing_parallelism(job.spark):
            job.start(stream_file_paths(job.spark, landing_folder)).awaitTermination()
    return job.result()


def _split_by_range(df: DataFrame, order: str, n_chunks: int) -> list[DataFrame]:
    """Split ``df`` into at most ``n_chunks`` equal-width ranges of the integer column ``order``."""
    min_value, max_value = df.agg(F.min(order), F.max(order)).first()
    if min_value is None:
        return []
    width = (max_value - min_value) // n_chunks + 1
    starts = range(min_value, max_value + 1, width)
    return [
        df.filter(F.col(order).between(start, min(start + width - 1, max_value)))
        for start in starts
    ]
