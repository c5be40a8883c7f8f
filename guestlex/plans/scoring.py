"""Jobs that validate or score the stored reviews and write the results as tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from guestlex.methods import ALL_METHODS, POLARITY, Method
from guestlex.operators import profiling
from guestlex.operators.lexicon_audit import describe_entries
from guestlex.operators.scoring import score_reviews, score_all_methods_wide
from guestlex.sources import schemas
from guestlex.sources.sinks import write_csv, write_table, write_tables
from guestlex.sources.word_lists import WordLists


def write_scores(
    reviews: DataFrame, word_lists: WordLists, output: str, method: Method = POLARITY
) -> DataFrame:
    """Write ``scored_reviews``: each review that ``method`` can score, with its ground truth, prediction and error."""
    scores = score_reviews(
        schemas.enforce_schema(reviews, schemas.RATED_TEXT_SCHEMA, "the reviews"),
        word_lists,
        method,
    )
    ground_truth_columns = dict.fromkeys(["rating", method.truth])
    columns = [
        "review_id",
        *ground_truth_columns,
        "word_count",
        "score",
        "prediction",
        "error",
    ]
    return write_table(scores.select(*columns), output, "scored_reviews")


def write_combined_scores(
    reviews: DataFrame, word_lists: WordLists, output: str
) -> DataFrame:
    """Write ``combined_scores``: every review with the scores of all four methods and their majority vote."""
    scores = score_all_methods_wide(
        schemas.enforce_schema(reviews, schemas.RATED_TEXT_SCHEMA, "the reviews"),
        word_lists,
    )
    return write_table(scores, output, "combined_scores")


def export_scored_reviews(
    reviews: DataFrame, word_lists: WordLists, output: str, method: Method = POLARITY
) -> dict[str, DataFrame]:
    """Write the scored reviews with their text to the ``parquet`` and ``csv`` folders, and read both back."""
    scores = score_reviews(reviews, word_lists, method).select(
        "review_id", "rating", "score", "prediction", "error"
    )
    parquet_df = write_table(
        reviews.select("review_id", "review").join(scores, "review_id"),
        output,
        "parquet",
    )
    return {"parquet": parquet_df, "csv": write_csv(parquet_df, output, "csv")}


def check_quality(reviews: DataFrame, word_lists: WordLists, output: str) -> DataFrame:
    """Write ``flagged_reviews`` (review ids with their data quality issues) and return the frequency of each issue."""
    flagged_reviews = write_table(
        profiling.flag_problems(reviews, word_lists), output, "flagged_reviews"
    )
    return profiling.count_problems(flagged_reviews, reviews.count())


def prepare_word_lists(
    word_lists: WordLists, output: str, methods: Sequence[Method] = ALL_METHODS
) -> dict[str, DataFrame]:
    """Write the deduplicated ``stop_words``, each method's lexicon with its votes, and an audit of all ``entries``."""
    tables = {
        "entries": describe_entries(word_lists, methods),
        "stop_words": word_lists.stop_words.distinct(),
        **{f"{method.name}_votes": word_lists.recoded(method) for method in methods},
    }
    return write_tables(tables, output)
