"""Read CSV review exports: files with a header, review and rating fields, and optional extra fields.

Malformed records do not fail the job. They are kept, with nulls for missing values and the
reason in ``problem``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from guestlex import storage
from guestlex.functions.columns import array_of_structs
from guestlex.functions.votes import is_valid_rating
from guestlex.operators.layout import join_skewed
from guestlex.sources.csv_quoting import field_text, split_fields
from guestlex.sources.csv_records import split_into_records
from guestlex.sources.headed_exports import (
    POSITIONAL_FALLBACK_CONFIG,
    HeaderConfig,
    resolve_column_layouts,
    build_positional_layout,
)

# Validation errors in priority order. Only the first one that applies to a record is reported.
PROBLEM_TYPES = (
    "bad_shape",
    "missing_rating",
    "unreadable_rating",
    "out_of_range",
    "missing_review",
)
# Columns that identify a record's source file and position.
LINEAGE_COLUMNS = ("file_name", "record_number")

_MISSING_VALUES = ("", "NA")
_BASE_COLUMNS = ("id", *LINEAGE_COLUMNS, "review", "rating", "rating_field", "problem")


def resolve_export_paths(spark: SparkSession, locations: Sequence[str]) -> list[str]:
    """Return the paths to read, taking each file name from the first location that contains it.

    Missing locations are skipped. If the first existing location is a single file, only that file is
    read. Empty files still take precedence. Files are deduplicated by name, so duplicates are never opened.
    """
    existing = [location for location in locations if storage.exists(spark, location)]
    if not existing:
        raise FileNotFoundError(
            f"none of these locations exists: {', '.join(locations)}"
        )
    preferred, *fallbacks = existing
    paths = [preferred]
    if not fallbacks or storage.is_file(spark, preferred):
        return paths
    seen_names = set(storage.list_entries(spark, preferred))
    for location in fallbacks:
        entries = storage.list_entries(spark, location)
        new_paths = [path for name, path in entries.items() if name not in seen_names]
        paths += [location] if len(new_paths) == len(entries) else new_paths
        seen_names.update(entries)
    return paths


def read_records(
    spark: SparkSession,
    paths: Sequence[str],
    names: HeaderConfig | None = POSITIONAL_FALLBACK_CONFIG,
    int_columns: Mapping[str, str] | None = None,
    single_line: bool = False,
    staging: str | None = None,
) -> DataFrame:
    """Parse the exports at ``paths``, using :func:`split_into_records` to split, number and stage the records.

    Each row has a sequential ``id``, the ``LINEAGE_COLUMNS``, ``review``, ``rating``, the unparsed
    ``rating_field`` and ``problem``. Fields are trimmed of spaces and tabs; empty and NA values become null.

    Columns are located by matching ``names`` against each file's header. ``int_columns`` maps additional
    integer columns to their header names. If ``names`` is None, headers are ignored and records are read
    by position as review and rating. A record with the wrong field count keeps its text, but its numeric
    columns are set to null.
    """
    int_columns = int_columns or {}
    if int_columns and (names is None or int_columns.keys() & set(_BASE_COLUMNS)):
        raise ValueError(
            f"further columns need header names, and cannot be called {', '.join(_BASE_COLUMNS)}"
        )
    headers, records = split_into_records(spark, paths, single_line, staging)
    if names is None:
        with_layout = records.withColumn("layout", build_positional_layout())
    else:
        with_layout = join_skewed(
            records,
            resolve_column_layouts(headers, names, int_columns),
            ["path"],
            by="id",
        )
    return _parse_records(with_layout, list(int_columns))


def nullify_missing(text: Column) -> Column:
    """Replace missing-value markers (empty or NA) with null."""
    return F.when(~text.isin(*_MISSING_VALUES), text)


def _parse_records(records: DataFrame, int_columns: Sequence[str]) -> DataFrame:
    def get_field(name: str) -> Column:
        return nullify_missing(F.col("texts")[name])

    def parse_int(name: str, dtype: str) -> Column:
        """Cast optionally signed ASCII digits to ``dtype``; return null for invalid or overflowing values."""
        return F.when(
            F.col("fits_header") & get_field(name).rlike(r"^[+-]?[0-9]+\z"),
            get_field(name).try_cast(dtype),
        )

    positions = F.col("layout.places")
    texts = (
        field_text(F.get("fields", positions[name])).alias(name)
        for name in ("review", "rating", *int_columns)
    )
    exprs = {
        "texts": F.struct(*texts),
        "fits_header": F.size("fields") == F.col("layout.width"),
    }
    # The generator blocks predicate pushdown, which would re-split the record for every column a filter references.
    split_df = records.withColumn("fields", split_fields(F.col("written"))).select(
        "*", F.inline(array_of_structs([exprs]))
    )

    review = get_field("review")
    rating_field = get_field("rating")
    rating = parse_int("rating", "int")
    checks = (
        ~F.col("fits_header"),
        rating_field.isNull(),
        rating.isNull(),
        ~is_valid_rating(rating),
        review.isNull(),
    )
    problem = F.coalesce(
        *(
            F.when(failed, name)
            for failed, name in zip(checks, PROBLEM_TYPES, strict=True)
        )
    )
    extra_columns = (parse_int(name, "bigint") for name in int_columns)
    parsed_df = split_df.select(
        "id", *LINEAGE_COLUMNS, review, rating, rating_field, problem, *extra_columns
    )
    return parsed_df.toDF(*_BASE_COLUMNS, *int_columns)
