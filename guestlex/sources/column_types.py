"""Parse strings as booleans, numbers, dates and timestamps, and infer column types.

Inference scans every value in a column rather than a sample, so the result does not depend on
row order or partitioning.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STRING_TYPE = "string"

_DATE_PATTERN = r"[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,6})?)?"
# Regex for each type, narrowest first. Values with leading zeros, such as postcodes, are not numeric,
# and integers that could lose precision do not match double.
TYPE_PATTERNS = {
    "boolean": r"(?i)true|false",
    "bigint": r"[+-]?(0|[1-9][0-9]*)",
    "double": r"[+-]?((0|[1-9][0-9]{0,14})(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]{1,2})?",
    "date": _DATE_PATTERN,
    "timestamp_ntz": rf"{_DATE_PATTERN}([T ]{_TIME_PATTERN}Z?)?",
}
SUPPORTED_TYPES = (*TYPE_PATTERNS, STRING_TYPE)


def parse_as_type(text: Column, data_type: str) -> Column:
    """Parse ``text`` as one of the ``SUPPORTED_TYPES``, returning null for invalid values. Timestamps are UTC."""
    if data_type == STRING_TYPE:
        return text
    return F.when(
        text.rlike(rf"^(?:{TYPE_PATTERNS[data_type]})\z"),
        F.rtrim(text, F.lit("Z")).try_cast(data_type),
    )


def count_parseable_values(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, dict[str, int]]:
    """Count the values that parse as each type in each of the string ``columns``. Only the counts are shuffled."""
    values_df = df.select(
        F.posexplode(F.array(*columns).cast("array<string>")).alias("place", "text")
    )
    counts_df = values_df.groupBy("place").agg(
        *(
            F.count(parse_as_type(F.col("text"), data_type))
            for data_type in SUPPORTED_TYPES
        )
    )
    counts_by_column = {
        columns[index]: dict(zip(SUPPORTED_TYPES, counts, strict=True))
        for index, *counts in counts_df.collect()
    }
    return {
        name: counts_by_column.get(name, dict.fromkeys(SUPPORTED_TYPES, 0))
        for name in columns
    }


def infer_type(parse_counts: Mapping[str, int], tolerance: float = 0.0) -> str:
    """Return the narrowest type that parses the most values, or string if none parse or the failure rate exceeds ``tolerance``."""
    best_type = max(TYPE_PATTERNS, key=parse_counts.get)
    within_tolerance = (
        parse_counts[STRING_TYPE] - parse_counts[best_type]
        <= tolerance * parse_counts[STRING_TYPE]
    )
    return best_type if parse_counts[best_type] and within_tolerance else STRING_TYPE
