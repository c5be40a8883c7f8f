"""Streaming jobs over the change feed of posted, edited and deleted reviews.

Results must not be affected by late, out-of-order or duplicate messages, so the jobs use no watermark.
Instead they track every message ID, or the latest version of each review. This state is stored in tables
partitioned by ID or date range, so a micro-batch reads and writes only the partitions that its
messages belong to. Review text is scored where it is read and is never persisted.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from guestlex import storage
from guestlex.functions.columns import safe_divide, array_of_structs
from guestlex.methods import POLARITY, STARS
from guestlex.operators.evaluation import is_correct, with_accuracy
from guestlex.operators.scoring import (
    filter_scored,
    prediction_columns,
    score_reviews,
    tally,
)
from guestlex.plans.upkeep import SCORE_SCHEMA, score_newer_messages
from guestlex.sources import schemas
from guestlex.sources.keyed_table import (
    MAX_PARTITIONS,
    KeyedTable,
    range_partition_expr,
)
from guestlex.sources.word_lists import WordLists
from guestlex.streaming.runner import append_batch, read_batches, start_foreach_batch

LATE_AFTER_HOURS = 24
ALERT_WINDOW_DAYS = 7
ALERT_MIN_NEGATIVE = 2
ALERT_MIN_SHARE = 0.5


def read_feed(
    spark: SparkSession, folder: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream change feed messages from the Parquet files that arrive in ``folder``."""
    reader = spark.readStream.schema(schemas.to_ddl(schemas.FEED_SCHEMA))
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(folder)


@dataclass
class FeedJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint under ``output``.

    Each table has up to ``max_parts`` partitions, with ranges of ``ids_per_part`` IDs assigned round-robin.
    Neither value may change between runs on the same folder, but the cluster can be resized.
    """

    # Scoring methods whose lexicons must be present in ``word_lists``.
    METHODS = (POLARITY,)

    spark: SparkSession
    word_lists: WordLists
    output: str
    ids_per_part: int = 1 << 20
    max_parts: int = MAX_PARTITIONS

    def start(
        self, messages: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on a message stream, resuming from any checkpoint in ``output``."""
        return start_foreach_batch(
            self.select(messages), self.process, self.output, trigger_interval
        )

    def select(self, messages: DataFrame) -> DataFrame:
        """Filter to the messages this job processes. By default, exclude deletes, which have no text."""
        return messages.filter(F.col("change_type") != "delete")

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current results."""

    @cached_property
    def seen(self) -> KeyedTable:
        return self._table("seen_messages", {"message_id": "bigint"}, ["message_id"])

    def _table(
        self,
        name: str,
        schema: schemas.Schema,
        key: Sequence[str],
        partition_expr: str | None = None,
    ) -> KeyedTable:
        partition_expr = partition_expr or range_partition_expr(
            key[0], self.ids_per_part, self.max_parts
        )
        return KeyedTable(
            self.spark, storage.child(self.output, name), schema, key, partition_expr
        )

    def _first_deliveries(self, scores: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate scored messages against earlier batches and record the new message IDs as seen.

        Scoring already collapses duplicates within a batch into one row, and their repeated votes
        do not change the mean.
        """
        scores = storage.checkpoint(scores)
        new_scores = storage.checkpoint(
            scores.join(
                self.seen.look_up(scores, before=batch_id), "message_id", "left_anti"
            )
        )
        self.seen.upsert(new_scores, batch_id)
        return new_scores


class MessageScores(FeedJob):
    """Appends the polarity and estimated star rating of each post or edit to ``scored_messages``."""

    METHODS = (POLARITY, STARS)
    SCHEMA = {
        "message_id": "bigint",
        "review_id": "bigint",
        "score": "double",
        "prediction": "int",
        "stars": "int",
    }

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        polarity = prediction_columns(POLARITY)
        scores = tally(
            batch_df, self.word_lists, self.METHODS, keep=["message_id", "review_id"]
        ).withColumns(
            {
                "score": polarity["score"],
                "prediction": polarity["prediction"],
                "stars": prediction_columns(STARS)["prediction"],
            }
        )
        new_scores = self._first_deliveries(scores.select(*self.SCHEMA), batch_id)
        append_batch(new_scores, self.output, "scored_messages", batch_id)

    def result(self) -> DataFrame:
        return read_batches(self.spark, self.output, "scored_messages", self.SCHEMA)


class DailyAccuracy(FeedJob):
    """Maintains ``daily_counts`` by event date, so a late message updates the day it was written."""

    @cached_property
    def days(self) -> KeyedTable:
        count_schema = dict.fromkeys(
            ["n_scored", "n_no_votes", "n_late", "n_correct"], "bigint"
        )
        return self._table(
            "daily_counts",
            {"change_date": "date", **count_schema},
            ["change_date"],
            "year(change_date)",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        scores = score_reviews(
            batch_df,
            self.word_lists,
            POLARITY,
            carry=["message_id", "changed_at", "received_at"],
        )
        is_late = F.col("received_at") > F.timestamp_add(
            "HOUR", F.lit(LATE_AFTER_HOURS), "changed_at"
        )
        new_scores = self._first_deliveries(scores, batch_id)
        increments = new_scores.groupBy(
            F.col("changed_at").cast("date").alias("change_date")
        ).agg(
            F.count("*").alias("n_scored"),
            F.count_if(F.col("n_votes") == 0).alias("n_no_votes"),
            F.count_if(is_late).alias("n_late"),
            F.count_if(is_correct()).alias("n_correct"),
        )
        self.days.upsert(_apply_increments(self.days, increments, batch_id), batch_id)

    def result(self) -> DataFrame:
        return with_accuracy(self.days.read())


class HotelAlerts(FeedJob):
    """Counts new reviews per sliding window in ``hotel_windows`` and upserts mostly negative windows to ``alerts``.

    An alert is deleted when later messages bring its window back below the threshold.
    """

    SCHEMA = {
        "hotel_id": "bigint",
        "window_start": "date",
        "n_scored": "bigint",
        "n_negative": "bigint",
    }
    KEY = ("hotel_id", "window_start")

    @cached_property
    def windows(self) -> KeyedTable:
        return self._by_week("hotel_windows")

    @cached_property
    def alerts(self) -> KeyedTable:
        return self._by_week("alerts")

    def select(self, messages: DataFrame) -> DataFrame:
        return messages.filter(
            (F.col("change_type") == "post") & F.col("hotel_id").isNotNull()
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        scores = score_reviews(
            batch_df,
            self.word_lists,
            POLARITY,
            carry=["message_id", "hotel_id", "changed_at"],
        )
        # Pre-aggregate by day so that daily counts, not individual reviews, are exploded into the windows.
        increments = (
            self._first_deliveries(scores, batch_id)
            .groupBy("hotel_id", F.col("changed_at").cast("date").alias("day"))
            .agg(
                F.count("*").alias("n_scored"),
                F.count_if(F.col("prediction") == 0).alias("n_negative"),
            )
            .withColumn(
                "days_back",
                F.explode(F.sequence(F.lit(0), F.lit(ALERT_WINDOW_DAYS - 1))),
            )
            .withColumn("window_start", F.date_sub("day", "days_back"))
        )
        totals = storage.checkpoint(
            _apply_increments(self.windows, increments, batch_id)
        )
        self.windows.upsert(totals, batch_id)
        # Counts never decrease, so a window below ALERT_MIN_NEGATIVE cannot have an existing alert to delete.
        self.alerts.upsert(
            totals.filter(F.col("n_negative") >= ALERT_MIN_NEGATIVE),
            batch_id,
            delete_where=~_is_alert(),
        )

    def result(self) -> DataFrame:
        return self.windows.read().withColumn("alert", _is_alert())

    def _by_week(self, name: str) -> KeyedTable:
        return self._table(
            name,
            self.SCHEMA,
            self.KEY,
            range_partition_expr("unix_date(window_start)", 7, self.max_parts),
        )


class HotelStanding(FeedJob):
    """Maintains ``hotel_totals`` over the latest version of each review, retracting superseded versions.

    Scores are summed as decimals, so retractions are exact and the totals have no floating-point drift.
    """

    SCHEMA = {
        "hotel_id": "bigint",
        "n_scored": "bigint",
        "n_negative": "bigint",
        "score_sum": "decimal(38,17)",
    }

    @cached_property
    def hotels(self) -> KeyedTable:
        return self._table("hotel_totals", self.SCHEMA, ["hotel_id"])

    @cached_property
    def versions(self) -> KeyedTable:
        return self._table("review_versions", SCORE_SCHEMA, ["review_id"])

    def select(self, messages: DataFrame) -> DataFrame:
        return messages

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        changes = storage.checkpoint(
            score_newer_messages(
                self.versions, batch_df, self.word_lists, before=batch_id
            )
        )
        deltas = array_of_structs(
            {
                "sign": sign,
                **{
                    name: F.col(prefix + name)
                    for name in ("hotel_id", "score", "prediction")
                },
            }
            for sign, prefix in ((1, ""), (-1, "replaced."))
        )
        sign = F.col("sign")
        increments = (
            filter_scored(changes.select(F.inline(deltas)))
            .groupBy("hotel_id")
            .agg(
                F.sum(sign).alias("n_scored"),
                F.sum(sign * (1 - F.col("prediction"))).alias("n_negative"),
                F.sum((sign * F.col("score")).cast("decimal(18,17)")).alias(
                    "score_sum"
                ),
            )
        )
        self.versions.upsert(changes, batch_id)
        self.hotels.upsert(
            _apply_increments(self.hotels, increments, batch_id),
            batch_id,
            delete_where=F.col("n_scored") == 0,
        )

    def result(self) -> DataFrame:
        mean_score = safe_divide(F.col("score_sum").cast("double"), "n_scored")
        return self.hotels.read().select(
            "hotel_id", "n_scored", "n_negative", mean_score.alias("mean_score")
        )


def _is_alert() -> Column:
    n_negative = F.col("n_negative")
    return (n_negative >= ALERT_MIN_NEGATIVE) & (
        n_negative >= F.col("n_scored") * ALERT_MIN_SHARE
    )


def _apply_increments(
    table: KeyedTable, increments: DataFrame, batch_id: int
) -> DataFrame:
    """Return updated totals for the keys in ``increments``, added to the table's values before ``batch_id``."""
    increments = storage.checkpoint(increments.select(*table.schema))
    sums = (F.sum(name).alias(name) for name in table.schema if name not in table.key)
    return (
        increments.unionByName(table.look_up(increments, before=batch_id))
        .groupBy(*table.key)
        .agg(*sums)
    )
