"""Resumable backfill of review scores into a table partitioned by month."""

import math
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from guestlex import storage
from guestlex.functions.columns import month_start
from guestlex.methods import POLARITY, Method
from guestlex.operators.evaluation import is_correct
from guestlex.operators.reports import create_local_table, top_per_group, union_all
from guestlex.operators.scoring import score_reviews
from guestlex.sources.schemas import to_ddl
from guestlex.sources.word_lists import WordLists

MONTHS_PER_STEP = 6

SCORES = "monthly_scores"
FINISHED = "finished_months"
_MONTH_SCHEMA = "month_start date, n_reviews bigint, first_id bigint, last_id bigint, checksum bigint"
_SCORE_SCHEMA = {
    "review_id": "bigint",
    "rating": "int",
    "score": "double",
    "prediction": "int",
    "error": "int",
    "month_start": "date",
}


class MonthPartition(NamedTuple):
    """A month's start date (None for reviews without a timestamp), row count, id range and id checksum."""

    start: date | None
    n_reviews: int
    first_id: int
    last_id: int
    checksum: int


def find_pending_months(reviews: DataFrame, output: str) -> list[MonthPartition]:
    """Return months that are unfinished or whose review ids have since changed, oldest first and None last."""
    completion_log = _read(
        reviews.sparkSession,
        output,
        FINISHED,
        f"{_MONTH_SCHEMA}, finished_at timestamp",
    )
    finished_months = top_per_group(
        completion_log, ["month_start"], [F.desc("finished_at")], 1
    ).drop("finished_at", "place")
    month_stats = reviews.groupBy(month_start(F.col("posted_at"))).agg(
        F.count("*"),
        F.min("review_id"),
        F.max("review_id"),
        F.bit_xor(F.xxhash64("review_id")),
    )
    pending_months = [
        MonthPartition(*row) for row in month_stats.subtract(finished_months).collect()
    ]
    return sorted(pending_months, key=lambda month: month.start or date.max)


def reviews_of(reviews: DataFrame, months: list[MonthPartition]) -> DataFrame:
    """Filter reviews to ``months`` and add a ``month_start`` column.

    Ids are roughly chronological, so pushing down an id range filter lets Parquet skip most other
    months' text. A predicate on a timestamp without a time zone would not allow this data skipping.
    """
    in_id_range = F.col("review_id").between(
        min(month.first_id for month in months), max(month.last_id for month in months)
    )
    reviews_with_month = reviews.filter(in_id_range).withColumn(
        "month_start", month_start(F.col("posted_at"))
    )
    return reviews_with_month.filter(_is_in_months(months))


def score_months(
    reviews: DataFrame,
    word_lists: WordLists,
    output: str,
    months: list[MonthPartition],
    method: Method = POLARITY,
) -> None:
    """Write the scores for ``months``, including unscored rows, and only then mark those months as finished.

    Partial output from an interrupted run is overwritten for these months; other partitions are untouched.
    """
    if months:
        _mark_months_finished(
            _compute_monthly_scores(reviews, months, word_lists, method), months, output
        )


def score_history(
    reviews: DataFrame,
    word_lists: WordLists,
    output: str,
    method: Method = POLARITY,
    months_per_step: int = MONTHS_PER_STEP,
) -> DataFrame:
    """Score all pending months in batches of ``months_per_step`` and return the full table.

    Late-arriving reviews make the months' id ranges overlap. To avoid reading any text twice, each batch
    continues from the previous batch's id high-water mark and stages the scores that belong to later batches.
    An interruption loses the staged scores, but never a finished month.
    """
    spark = reviews.sparkSession
    pending_months = find_pending_months(reviews, output)
    with storage.scratch_folder(spark, "history") as staging:
        remaining_reviews, high_water_mark, score_batches = reviews, -math.inf, []
        for offset in range(0, len(pending_months), months_per_step):
            months = pending_months[offset : offset + months_per_step]
            if (last_id := max(month.last_id for month in months)) > high_water_mark:
                in_id_range = F.col("review_id") <= last_id
                scores = _compute_monthly_scores(
                    remaining_reviews.filter(in_id_range),
                    pending_months[offset:],
                    word_lists,
                    method,
                )
                is_last_batch = offset + months_per_step >= len(pending_months)
                score_batches.append(
                    scores if is_last_batch else storage.stage(scores, staging)
                )
                remaining_reviews, high_water_mark = (
                    reviews.filter(~in_id_range),
                    last_id,
                )
            _mark_months_finished(
                union_all(score_batches).filter(_is_in_months(months)), months, output
            )
    return _read(spark, output, SCORES, to_ddl(_SCORE_SCHEMA))


def summarize_months(monthly_scores: DataFrame) -> DataFrame:
    """Return the total, scored and correctly predicted review counts and the mean score for each month."""
    return monthly_scores.groupBy("month_start").agg(
        F.count("*").alias("n_reviews"),
        F.count("score").alias("n_scored"),
        F.count_if(is_correct()).alias("n_correct"),
        F.avg("score").alias("mean_score"),
    )


def _compute_monthly_scores(
    reviews: DataFrame,
    months: list[MonthPartition],
    word_lists: WordLists,
    method: Method,
) -> DataFrame:
    scores = score_reviews(
        reviews_of(reviews, months),
        word_lists,
        method,
        carry=["month_start"],
        keep_unscored=True,
    )
    return scores.select(*_SCORE_SCHEMA)


def _mark_months_finished(
    scores: DataFrame, months: list[MonthPartition], output: str
) -> None:
    (
        # Rebalance so that small partitions produce a single file and large ones are split across tasks.
        scores.hint("rebalance", "month_start")
        .write.partitionBy("month_start")
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .parquet(storage.child(output, SCORES))
    )
    finished_months = create_local_table(
        scores.sparkSession, months, _MONTH_SCHEMA
    ).withColumn("finished_at", F.now())
    finished_months.coalesce(1).write.mode("append").parquet(
        storage.child(output, FINISHED)
    )


def _is_in_months(months: list[MonthPartition]) -> Column:
    month_col = F.col("month_start")
    start_dates = [month.start for month in months]
    return month_col.isin([day for day in start_dates if day]) | (
        month_col.isNull() & F.lit(None in start_dates)
    )


def _read(spark: SparkSession, output: str, table: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(
        storage.ensure_folder(spark, storage.child(output, table))
    )
