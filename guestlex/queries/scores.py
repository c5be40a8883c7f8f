"""Review scoring queries and the jobs that maintain the score tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guestlex.methods import ALL_METHODS, EMOTION, POLARITY, STARS, VALENCE, Method
from guestlex.operators import context, phrases
from guestlex.operators.reports import union_all
from guestlex.plans import monthly, scoring, upkeep
from guestlex.sources.tables import Tables
from guestlex.storage import create_unique_folder

# About one in N reviews is excluded from the initial load to simulate late-arriving data.
LATE_ONE_IN = 20


def classify_polarity(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each review as positive or negative by the fraction of its lexicon matches that are positive."""
    return _store_scores(spark, folder, POLARITY)


def classify_valence(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each review as positive or negative by the signs of its word valences."""
    return _store_scores(spark, folder, VALENCE)


def classify_emotion(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each review as positive or negative by its words' emotions, with one vote per matched emotion."""
    return _store_scores(spark, folder, EMOTION)


def estimate_stars(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate a review's star rating as the mean star value of its words, rounded up."""
    return _store_scores(spark, folder, STARS)


def score_all_lexicons(spark: SparkSession, folder: str) -> DataFrame:
    """Return all four scores for each review, with the majority vote of the three binary classifiers."""
    reviews, word_lists = Tables(spark, folder).inputs(*ALL_METHODS)
    return scoring.write_combined_scores(
        reviews, word_lists, create_unique_folder(spark, "combined_scores")
    )


def negation_aware_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return polarity scores with and without negation handling, which treats "not clean" as negative."""
    return context.negation_aware_scores(*Tables(spark, folder).inputs(POLARITY))


def sentence_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Score each sentence's polarity to find complaints in positive reviews and praise in negative ones."""
    return phrases.sentence_sentiment(*Tables(spark, folder).inputs(POLARITY))


def export_scored_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Export the scored reviews with their text to Parquet and CSV, then read both back and union them."""
    exports = scoring.export_scored_reviews(
        *Tables(spark, folder).inputs(POLARITY), create_unique_folder(spark, "export")
    )
    return union_all(
        df.select(F.lit(file_format).alias("file_format"), "*")
        for file_format, df in exports.items()
    )


def resumable_monthly_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill monthly scores in two runs, the second resuming the first, and summarize the output table."""
    reviews, word_lists = Tables(spark, folder).inputs(POLARITY)
    output_dir = create_unique_folder(spark, "monthly_scoring")
    pending_months = monthly.find_pending_months(reviews, output_dir)
    monthly.score_months(
        reviews, word_lists, output_dir, pending_months[: len(pending_months) // 2]
    )
    return monthly.summarize_months(
        monthly.score_history(reviews, word_lists, output_dir)
    )


def merge_feed_into_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Build the score table, merge in the change feed's posts, edits and deletes, and return the result."""
    tables = Tables(spark, folder)
    reviews, word_lists = tables.inputs(POLARITY)
    score_table = upkeep.build_score_table(
        reviews, word_lists, create_unique_folder(spark, "merged_scores")
    )
    return upkeep.merge_feed(score_table, tables.feed(), word_lists)


def rescore_after_lexicon_change(spark: SparkSession, folder: str) -> DataFrame:
    """Build the score table, apply the editor's lexicon corrections, and return the scores that changed."""
    tables = Tables(spark, folder)
    reviews, word_lists = tables.inputs(POLARITY)
    output_dir = create_unique_folder(spark, "rescoring")
    score_table = upkeep.build_score_table(reviews, word_lists, output_dir)
    return upkeep.rescore(
        score_table, reviews, word_lists, tables.polarity_changes(), output_dir
    )


def maintain_score_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write scores by month, then apply lexicon corrections, the change feed and late reviews in separate runs."""
    tables = Tables(spark, folder)
    (reviews, word_lists), feed = tables.inputs(POLARITY), tables.feed()
    output_dir = create_unique_folder(spark, "score_history")
    on_time_reviews = reviews.filter(
        F.pmod(F.xxhash64("review_id"), F.lit(LATE_ONE_IN)) > 0
    )
    score_table = upkeep.build_score_table(on_time_reviews, word_lists, output_dir)
    upkeep.rescore(
        score_table, on_time_reviews, word_lists, tables.polarity_changes(), output_dir
    )
    upkeep.merge_feed(score_table, feed, word_lists)
    upkeep.insert_late_reviews(score_table, reviews, word_lists)
    return upkeep.read_current_reviews(score_table)


def _store_scores(spark: SparkSession, folder: str, method: Method) -> DataFrame:
    reviews, word_lists = Tables(spark, folder).inputs(method)
    return scoring.write_scores(
        reviews,
        word_lists,
        create_unique_folder(spark, f"{method.name}_scores"),
        method,
    )
