"""Incrementally maintain a polarity score table so it matches a full recompute as reviews and the lexicon change.

The table is partitioned by month and stores its active lexicon, which takes precedence over the one
passed to an incremental job. Only changed rows are written. The jobs are idempotent, order-independent
and safe to rerun after an interruption.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guestlex.functions.columns import month_start
from guestlex.methods import POLARITY
from guestlex.operators.layout import join_review_columns
from guestlex.operators.reports import top_per_group, union_all
from guestlex.operators.scoring import (
    mean_vote,
    filter_scored,
    score_reviews,
    get_voting_words,
)
from guestlex.operators.tokens import look_up, explode_words
from guestlex.sources.keyed_table import KeyedTable
from guestlex.sources.sinks import write_table
from guestlex.sources.word_lists import WordLists
from guestlex.storage import checkpoint, child, stage

# Rows from the change feed record their source message. A deleted review is kept as a tombstone, so that
# neither an older message nor the original review can restore it by arriving late.
SCORE_SCHEMA = {
    "review_id": "bigint",
    "hotel_id": "bigint",
    "rating": "int",
    "score": "double",
    "prediction": "int",
    "changed_at": "timestamp_ntz",
    "message_id": "bigint",
    "month_start": "date",
    "is_deleted": "boolean",
}

_LEXICON_PROPERTY = "polarity_lexicon"


def open_score_table(spark: SparkSession, output: str) -> KeyedTable:
    """Open the ``scores`` table in ``output``; it is empty if nothing has been written yet."""
    return KeyedTable(
        spark,
        child(output, "scores"),
        SCORE_SCHEMA,
        ["review_id", "month_start"],
        part="month_start",
    )


def read_current_scores(table: KeyedTable) -> DataFrame:
    """Return the non-deleted reviews that have a score; ``message_id`` is null for rows not from the change feed."""
    return filter_scored(table.read()).select(
        "review_id", "hotel_id", "rating", "score", "prediction", "message_id"
    )


def read_current_reviews(table: KeyedTable) -> DataFrame:
    """Return all non-deleted reviews, including unscored ones, with the month in which each was last changed."""
    active_rows = table.read().filter(~F.col("is_deleted"))
    return active_rows.select(
        "review_id",
        "hotel_id",
        "rating",
        "message_id",
        "month_start",
        "score",
        "prediction",
    )


def get_active_word_lists(table: KeyedTable, word_lists: WordLists) -> WordLists:
    """Return ``word_lists`` with its polarity lexicon replaced by the active lexicon of ``table``, if there is one."""
    lexicon_name = table.properties().get(_LEXICON_PROPERTY)
    return (
        replace(
            word_lists,
            polarity=table.spark.read.parquet(child(table.path, lexicon_name)),
        )
        if lexicon_name
        else word_lists
    )


def build_score_table(
    reviews: DataFrame, word_lists: WordLists, output: str
) -> KeyedTable:
    """Score all reviews, overwrite the score table with the result, and activate the given lexicon."""
    table = open_score_table(reviews.sparkSession, output)
    table.replace(
        _build_initial_rows(reviews, word_lists), _write_lexicon(table, word_lists)
    )
    return table


def insert_late_reviews(
    table: KeyedTable, reviews: DataFrame, word_lists: WordLists
) -> DataFrame:
    """Insert the ``reviews`` that are missing from the table, regardless of month, and return the current scores."""
    missing_ids = reviews.select("review_id").join(
        table.read(), "review_id", "left_anti"
    )
    late_reviews = join_review_columns(
        missing_ids, reviews, ["review", "rating", "hotel_id", "posted_at"]
    )
    table.upsert(
        _build_initial_rows(late_reviews, get_active_word_lists(table, word_lists))
    )
    return read_current_scores(table)


def score_newer_messages(
    table: KeyedTable, messages: DataFrame, word_lists: WordLists, before: int
) -> DataFrame:
    """Score each review's latest message if it is newer than the row ``table`` held prior to version ``before``.

    Messages are deduplicated by latest ``changed_at``, then highest ``message_id``, so duplicates and
    arrival order have no effect. ``replaced`` is the superseded stored row, or null for a new review.
    """
    is_deleted = F.col("change_type") == "delete"
    flagged_messages = messages.withColumns(
        {"review": F.when(~is_deleted, F.col("review")), "is_deleted": is_deleted}
    )
    # Score all messages before deduplicating, so that only narrow rows are shuffled.
    passthrough_columns = ["hotel_id", "changed_at", "message_id", "is_deleted"]
    scores = score_reviews(
        flagged_messages, word_lists, POLARITY, passthrough_columns, keep_unscored=True
    )
    latest_scores = top_per_group(
        scores, ["review_id"], [F.desc("changed_at"), F.desc("message_id")], 1
    )
    incoming_rows = checkpoint(
        latest_scores.withColumn(
            "month_start", month_start(F.col("changed_at"))
        ).select(*SCORE_SCHEMA)
    )
    stored_rows = table.look_up(incoming_rows.select("review_id"), before)
    stored_rows = stored_rows.select(
        "review_id", F.struct(*SCORE_SCHEMA).alias("replaced")
    )
    is_newer = F.struct("changed_at", "message_id") > F.struct(
        "replaced.changed_at", "replaced.message_id"
    )
    return incoming_rows.join(stored_rows, "review_id", "left").filter(
        F.col("replaced.message_id").isNull() | is_newer
    )


def merge_feed(table: KeyedTable, feed: DataFrame, word_lists: WordLists) -> DataFrame:
    """Merge the change feed's inserts, updates and deletes into the score table, and return the current scores.

    The feed can be applied all at once or in batches, in any order.
    """
    version = table.next_version()
    newer_rows = checkpoint(
        score_newer_messages(
            table, feed, get_active_word_lists(table, word_lists), version
        )
    )
    moved_rows = newer_rows.filter(
        F.col("replaced").isNotNull()
        & ~F.col("month_start").eqNullSafe(F.col("replaced.month_start"))
    )
    changes = union_all(
        [newer_rows, moved_rows.select("replaced.*", F.lit(True).alias("has_left"))]
    )
    table.upsert(changes, version, delete_where=F.col("has_left").isNotNull())
    return read_current_scores(table)


def apply_lexicon_corrections(lexicon: DataFrame, corrections: DataFrame) -> DataFrame:
    """Replace each corrected word's rows with one row per new sentiment; a null sentiment only deletes the old rows."""
    additions = corrections.dropna(subset="sentiment").distinct()
    return look_up(lexicon, corrections.select("word"), "left_anti").unionByName(
        additions
    )


def rescore(
    table: KeyedTable,
    reviews: DataFrame,
    word_lists: WordLists,
    corrections: DataFrame,
    output: str,
    feed: DataFrame | None = None,
) -> DataFrame:
    """Apply ``corrections`` to the active lexicon and update the affected scores in a single commit.

    Also writes ``corrected_lexicon`` and ``score_changes``, and returns the latter. ``feed`` is required
    once messages have been merged into the table, because their text is needed for rescoring.
    """
    texts = reviews.select(
        "review_id", "review", F.lit(None).cast("bigint").alias("message_id")
    )
    if feed is not None:
        texts = texts.unionByName(feed.select(*texts.columns))
    elif not table.read().dropna(subset="message_id").isEmpty():
        raise ValueError(
            "the table holds reviews from the feed, so rescoring needs the feed as well"
        )

    old_word_lists = get_active_word_lists(table, word_lists)
    new_word_lists = replace(
        old_word_lists,
        polarity=checkpoint(
            apply_lexicon_corrections(old_word_lists.lexicon(POLARITY), corrections)
        ),
    )
    rescored = _find_score_changes(texts, old_word_lists, new_word_lists)
    # A review can have several text versions; keep only the one its stored row was scored from.
    updated_rows = stage(
        filter_scored(table.read())
        .join(rescored.withColumnRenamed("message_id", "source"), "review_id")
        .filter(F.col("message_id").eqNullSafe(F.col("source")))
    )
    changes = write_table(
        updated_rows.select(rescored.drop("message_id").columns),
        output,
        "score_changes",
    )
    updated_rows = updated_rows.withColumns(
        {"score": F.col("new_score"), "prediction": F.col("new_prediction")}
    )
    table.upsert(updated_rows, properties=_write_lexicon(table, new_word_lists))
    write_table(new_word_lists.lexicon(POLARITY), output, "corrected_lexicon")
    return changes


def _build_initial_rows(reviews: DataFrame, word_lists: WordLists) -> DataFrame:
    reviews_with_month = reviews.withColumn(
        "month_start", month_start(F.col("posted_at"))
    )
    scores = score_reviews(
        reviews_with_month,
        word_lists,
        POLARITY,
        carry=["hotel_id", "month_start"],
        keep_unscored=True,
    )
    return scores.withColumns(
        {
            "changed_at": F.lit(None),
            "message_id": F.lit(None),
            "is_deleted": F.lit(False),
        }
    )


def _write_lexicon(table: KeyedTable, word_lists: WordLists) -> dict[str, str]:
    """Write the lexicon under the table's path and return the table property that activates it in the next version."""
    lexicon_name = f"lexicons/{table.next_version()}"
    write_table(word_lists.lexicon(POLARITY), table.path, lexicon_name)
    return {_LEXICON_PROPERTY: lexicon_name}


def _find_score_changes(
    texts: DataFrame, old_word_lists: WordLists, new_word_lists: WordLists
) -> DataFrame:
    """Find the texts whose polarity score differs between two lexicons, in a single pass.

    A duplicate message counts all of its votes twice, which leaves their mean unchanged.
    """
    versions = {"old": old_word_lists, "new": new_word_lists}
    votes = union_all(
        get_voting_words(word_lists, POLARITY).toDF(
            "word", f"{name}_votes", f"{name}_points"
        )
        for name, word_lists in versions.items()
    )
    score_columns = (
        mean_vote(F.sum(f"{name}_points"), F.sum(f"{name}_votes"), POLARITY).alias(
            f"{name}_score"
        )
        for name in versions
    )
    return (
        look_up(explode_words(texts), votes, "inner")
        .groupBy("review_id", "message_id")
        .agg(*score_columns)
        .filter(F.col("old_score") != F.col("new_score"))
        .withColumns(
            {
                f"{name}_prediction": POLARITY.predict(F.col(f"{name}_score"))
                for name in versions
            }
        )
    )
