"""Profile reviews before scoring: data quality, class balance and length."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from guestlex.functions.columns import safe_divide, array_of_structs
from guestlex.functions.text import has_word
from guestlex.functions.votes import is_valid_rating
from guestlex.operators.reports import aggregate_to_rows
from guestlex.operators.scoring import REVIEW_COLUMNS, tally, with_label, word_counts
from guestlex.operators.token_values import PREVIEW_ROWS
from guestlex.sources.word_lists import WordLists

# A review can have several problems, but the first four are mutually exclusive.
PROBLEMS = (
    "missing_text",
    "no_words",
    "only_stop_words",
    "only_numbers",
    "missing_rating",
    "rating_out_of_range",
    "missing_hotel",
    "missing_time",
)


def preview_reviews(reviews: DataFrame, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Return the ID, rating and label of the first ``limit`` reviews, ordered by ID."""
    return with_label(reviews.select(*REVIEW_COLUMNS)).orderBy("review_id").limit(limit)


def flag_problems(reviews: DataFrame, word_lists: WordLists) -> DataFrame:
    """Return one row per ``review_id`` and data quality ``problem`` that excludes the review from some analysis."""
    text = F.col("review")
    flagged_reviews = reviews.withColumn("has_word", has_word(text))
    counts = tally(
        flagged_reviews,
        word_lists,
        keep=[*REVIEW_COLUMNS, "hotel_id", "posted_at", "has_word"],
    )
    contains_word = F.col("has_word")
    word_count = F.col("word_count")
    rating = F.col("rating")
    conditions = [
        contains_word.isNull(),
        ~contains_word,
        contains_word & (word_count == 0),
        (word_count > 0) & (F.col("content_count") == 0),
        rating.isNull(),
        ~is_valid_rating(rating),
        F.col("hotel_id").isNull(),
        F.col("posted_at").isNull(),
    ]
    problems = F.array(
        *(
            F.when(condition, name)
            for condition, name in zip(conditions, PROBLEMS, strict=True)
        )
    )
    return counts.select("review_id", F.explode(problems).alias("problem")).dropna(
        subset="problem"
    )


def count_problems(flags: DataFrame, n_reviews: int) -> DataFrame:
    """Count the reviews with each problem and their ``share`` of ``n_reviews``, including zero counts."""
    counts = (
        {"problem": name, "n": F.count_if(F.col("problem") == name)}
        for name in PROBLEMS
    )
    return aggregate_to_rows(flags, counts).withColumn(
        "share", safe_divide("n", F.lit(n_reviews))
    )


def content_lengths(reviews: DataFrame, word_lists: WordLists) -> DataFrame:
    """Return each review's ``rating``, ``label`` and number of content words as ``word_count`` (null if none)."""
    counts = word_counts(reviews, word_lists)
    return with_label(
        counts.select(*REVIEW_COLUMNS, F.col("content_count").alias("word_count"))
    )


def rating_distribution(lengths: DataFrame) -> DataFrame:
    """Count all reviews (``n``) and those with a ``word_count`` per rating, with per-label and overall totals."""
    per_rating = lengths.groupBy("rating", "label").agg(
        F.count("*").alias("n"), F.count("word_count").alias("n_scored")
    )
    return per_rating.withColumns(
        {
            "n_label": F.sum("n").over(Window.partitionBy("label")),
            "n_total": F.sum("n").over(Window.partitionBy()),
        }
    )


def mean_words_by_class(lengths: DataFrame, *class_cols: str) -> DataFrame:
    """Return the mean ``word_count`` for each value of each column in ``class_cols``.

    ``mean_words`` propagates nulls: it is null if any review in the group has no words.
    ``mean_words_present`` ignores those reviews.
    """
    group_keys = array_of_structs(
        {"grouped_by": name, "group_value": F.col(name)} for name in class_cols
    )
    n_without_words = F.count("*") - F.count("word_count")
    return (
        lengths.select("word_count", F.inline(group_keys))
        .groupBy("grouped_by", "group_value")
        .agg(
            F.count("*").alias("n_reviews"),
            n_without_words.alias("n_wordless"),
            F.when(n_without_words == 0, F.avg("word_count")).alias("mean_words"),
            F.avg("word_count").alias("mean_words_present"),
        )
    )
