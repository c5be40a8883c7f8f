"""Jobs that ingest CSV exports into a reviews table and audit the export archive."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guestlex.methods import Method
from guestlex.operators.scoring import score_reviews, with_label
from guestlex.sources import exports
from guestlex.sources.archive import flag_selected_copies, restore_files
from guestlex.sources.headed_exports import POSITIONAL_FALLBACK_CONFIG, HeaderConfig
from guestlex.sources.sinks import write_tables
from guestlex.sources.typed_exports import read_all_columns
from guestlex.sources.word_lists import WordLists
from guestlex.storage import scratch_folder

_PROBLEM_COLUMNS = ("record_number", "problem", "review", "rating_field")


def read_reviews(
    spark: SparkSession,
    locations: Sequence[str],
    single_line: bool = False,
    names: HeaderConfig | None = POSITIONAL_FALLBACK_CONFIG,
    staging: str | None = None,
) -> DataFrame:
    """Read each export from the first of ``locations`` that contains it, adding a ``review_id`` and a label.

    The last three parameters are passed to :func:`exports.read_records`.
    """
    paths = exports.resolve_export_paths(spark, locations)
    records = exports.read_records(
        spark, paths, names, single_line=single_line, staging=staging
    )
    return with_label(records.withColumnRenamed("id", "review_id"))


def score_exports(
    spark: SparkSession,
    paths: Sequence[str],
    word_lists: WordLists,
    method: Method,
    names: HeaderConfig | None = POSITIONAL_FALLBACK_CONFIG,
    staging: str | None = None,
) -> DataFrame:
    """Score all records at ``paths``, keeping unscored rows and the lineage columns (source file and record number)."""
    records = exports.read_records(
        spark, paths, names, staging=staging
    ).withColumnRenamed("id", "review_id")
    return score_reviews(
        records, word_lists, method, carry=exports.LINEAGE_COLUMNS, keep_unscored=True
    )


def problem_records(records: DataFrame, *key_columns: str) -> DataFrame:
    """Return the ``key_columns``, record number, problem type and fields of each malformed record."""
    return records.dropna(subset="problem").select(*key_columns, *_PROBLEM_COLUMNS)


def load_reviews(
    spark: SparkSession,
    locations: Sequence[str],
    output: str,
    single_line: bool = False,
    names: HeaderConfig | None = POSITIONAL_FALLBACK_CONFIG,
    numbers: Mapping[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Write all records to the ``reviews`` table, and also write the malformed ones to ``problem_records``.

    The last three parameters are passed to :func:`exports.read_records`.
    """
    with scratch_folder(spark, "load") as staging:
        paths = exports.resolve_export_paths(spark, locations)
        records = with_label(
            exports.read_records(spark, paths, names, numbers, single_line, staging)
        )
        tables = {
            "reviews": records.select(
                "id", "file_name", "review", "rating", *(numbers or ()), "label"
            ),
            "problem_records": problem_records(records, "id", "file_name"),
        }
        return write_tables(tables, output)


def load_reviews_by_header(
    spark: SparkSession,
    locations: Sequence[str],
    output: str,
    review_header: str = "Review",
    rating_header: str = "Rating",
    numbers: Mapping[str, str] | None = None,
    single_line: bool = False,
) -> DataFrame:
    """Run :func:`load_reviews` with columns resolved by header name, and return the ``reviews`` table.

    A file missing the ``review_header`` or ``rating_header`` column is rejected before anything is written.
    """
    return load_reviews(
        spark,
        locations,
        output,
        single_line,
        HeaderConfig(review_header, rating_header),
        numbers,
    )["reviews"]


def load_all_columns(
    spark: SparkSession,
    locations: Sequence[str],
    output: str,
    tolerance: float = 0.0,
    types: Mapping[str, str] | None = None,
    single_line: bool = False,
) -> dict[str, DataFrame]:
    """Load exports with schema inference, writing ``records``, ``column_types`` and ``problem_fields``.

    The last three parameters are passed to :func:`read_all_columns`.
    """
    with scratch_folder(spark, "load") as staging:
        paths = exports.resolve_export_paths(spark, locations)
        return write_tables(
            read_all_columns(
                spark, paths, tolerance, types, single_line, staging
            )._asdict(),
            output,
        )


def audit_archive(archive: DataFrame, output: str) -> dict[str, DataFrame]:
    """Parse every archived copy, including unused ones, to detect a corrupt mirror before it is needed.

    Writes ``file_audit`` (record counts per copy and problem type) and ``problem_records``.
    """
    spark = archive.sparkSession
    problem = F.col("problem")
    with scratch_folder(spark, "audit") as restore_folder, scratch_folder(
        spark, "load"
    ) as staging:
        restore_files(
            archive.withColumn("file_name", F.col("file_id").cast("string")),
            restore_folder,
        )
        records = exports.read_records(
            spark, [restore_folder], names=None, staging=staging
        )
        records = records.withColumn("file_id", F.col("file_name").cast("bigint"))
        file_counts = records.groupBy("file_id").agg(
            F.count("*").alias("n_records"),
            *(
                F.count_if(problem == problem_type).alias(f"n_{problem_type}")
                for problem_type in exports.PROBLEM_TYPES
            ),
            F.count_if(problem.isNull()).alias("n_clean"),
        )
        tables = {
            "file_audit": flag_selected_copies(archive)
            .join(file_counts, "file_id", "left")
            .fillna(0),
            "problem_records": problem_records(records, "file_id"),
        }
        return write_tables(tables, output)
