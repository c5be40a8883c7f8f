"""End-to-end queries over the archived CSV exports, which are restored to files before being read.

Archived records hold a review followed by a rating, so the analyses resolve columns by position, not by header.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from guestlex.methods import EMOTION, POLARITY, STARS, VALENCE, Method
from guestlex.plans import analyses, ingest
from guestlex.sources.archive import restore_locations
from guestlex.sources.tables import Tables
from guestlex.storage import create_unique_folder, scratch_folder

# Maximum fraction of a column's values that may fail to parse as its inferred type.
_TOLERANCE = 0.05


def load_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Load the exports with a sequential id and a label, falling back to the mirror if the primary copy is missing."""
    with _restore_exports(spark, folder, only_used=False) as locations:
        return ingest.load_reviews(
            spark, locations, create_unique_folder(spark, "load_reviews"), names=None
        )["reviews"]


def csv_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the valid and malformed records in every archived copy of an export."""
    return ingest.audit_archive(
        Tables(spark, folder).file_archive(),
        create_unique_folder(spark, "csv_file_audit"),
    )["file_audit"]


def export_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the schema of the exports and count the type mismatches in each column."""
    return _load_all_columns(spark, folder)["column_types"].drop("column_name")


def export_problem_fields(spark: SparkSession, folder: str) -> DataFrame:
    """List the values that do not match their column type and the records that do not match their header."""
    return _load_all_columns(spark, folder)["problem_fields"].drop("column_name")


def polarity_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full analysis with the positive/negative lexicon and return its accuracy."""
    return _run_label_analysis(spark, folder, POLARITY)["accuracy"]


def valence_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full analysis with the sign of word valences and return its misclassifications by rating."""
    return analyses.summarize_label_errors(_run_label_analysis(spark, folder, VALENCE))


def emotion_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full analysis with emotion categories and return its misclassifications by rating."""
    return analyses.summarize_label_errors(_run_label_analysis(spark, folder, EMOTION))


def star_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full star rating analysis and return its MAE per rating and its most common errors."""
    word_lists = Tables(spark, folder).word_lists(STARS)
    with _restore_exports(spark, folder) as locations:
        tables = analyses.star_analysis(
            spark,
            locations,
            word_lists,
            create_unique_folder(spark, "star_analysis"),
            names=None,
        )
    return analyses.summarize_star_metrics(tables)


def sentiment_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write all polarity report tables and return their metrics as a single long-format table."""
    word_lists = Tables(spark, folder).word_lists(POLARITY)
    output = create_unique_folder(spark, "sentiment_report")
    with _restore_exports(spark, folder) as locations:
        tables = analyses.sentiment_report(
            spark, locations, word_lists, output, names=None
        )
    return analyses.summarize_report_metrics(tables)


def _load_all_columns(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    with _restore_exports(spark, folder) as locations:
        return ingest.load_all_columns(
            spark, locations, create_unique_folder(spark, "all_columns"), _TOLERANCE
        )


def _run_label_analysis(
    spark: SparkSession, folder: str, method: Method
) -> dict[str, DataFrame]:
    word_lists = Tables(spark, folder).word_lists(method)
    output = create_unique_folder(spark, f"{method.name}_analysis")
    with _restore_exports(spark, folder) as locations:
        return analyses.run_label_analysis(
            spark, locations, word_lists, output, method, names=None
        )


@contextmanager
def _restore_exports(
    spark: SparkSession, folder: str, only_used: bool = True
) -> Iterator[list[str]]:
    with scratch_folder(spark, "exports") as restore_folder:
        yield restore_locations(
            Tables(spark, folder).file_archive(), restore_folder, only_used
        )
