"""Resolve column positions from each CSV export's header, allowing any column order and extra columns."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guestlex.sources.csv_quoting import field_text, split_fields
from guestlex.sources.schemas import SchemaError
from guestlex.storage import checkpoint


class HeaderConfig(NamedTuple):
    """Header names of the review and rating columns, and whether a file missing either is rejected.

    If ``required`` is False, such a file is read by position as review and rating.
    """

    review: str = "Review"
    rating: str = "Rating"
    required: bool = True


DEFAULT_HEADER_CONFIG = HeaderConfig()
POSITIONAL_FALLBACK_CONFIG = HeaderConfig(required=False)


def build_positional_layout(*optional: str) -> Column:
    """Build the two-column layout (review, rating), with all ``optional`` columns marked as absent."""
    positions = {**dict.fromkeys(optional, -1), "review": 0, "rating": 1}
    return _build_layout(
        F.lit(2), {name: F.lit(position) for name, position in positions.items()}
    )


def resolve_column_layouts(
    headers: DataFrame, config: HeaderConfig, optional: Mapping[str, str]
) -> DataFrame:
    """Return the ``layout`` of each ``path``: its field count (``width``) and 0-based column positions (``places``).

    Header names are matched exactly, and the first occurrence of a duplicate is used. ``optional`` maps
    additional columns to their header names; those missing from a file get position -1. Raises
    :class:`SchemaError` if a file is missing a required column.
    """
    header_names = {**optional, "review": config.review, "rating": config.rating}
    positions = {
        name: (F.array_position("titles", header) - 1).cast("int")
        for name, header in header_names.items()
    }
    missing = F.array_except(F.lit([config.review, config.rating]), "titles")
    layout = F.when(
        F.size(missing) == 0, _build_layout(F.size("titles"), positions)
    ).otherwise(build_positional_layout(*optional))
    parsed_headers = headers.withColumn(
        "titles", F.transform(split_fields(F.col("written")), field_text)
    )
    layouts = checkpoint(
        parsed_headers.select(
            "path", "file_name", missing.alias("missing"), layout.alias("layout")
        )
    )
    if config.required and (
        invalid := layouts.filter(F.size("missing") > 0).orderBy("file_name").first()
    ):
        raise SchemaError(
            f"{invalid.file_name} lacks the column {' and '.join(invalid.missing)} (at {invalid.path})"
        )
    return layouts.select("path", "layout")


def _build_layout(width: Column, positions: Mapping[str, Column]) -> Column:
    positions_struct = F.struct(
        *(position.alias(name) for name, position in positions.items())
    )
    return F.struct(width.alias("width"), positions_struct.alias("places"))
