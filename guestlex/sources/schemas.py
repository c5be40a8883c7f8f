"""Input schemas and schema validation. All timestamps are UTC, stored without a time zone."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Schema = Mapping[str, str]

RATED_TEXT_SCHEMA: Schema = {"review_id": "bigint", "review": "string", "rating": "int"}
REVIEWS_SCHEMA: Schema = {
    **RATED_TEXT_SCHEMA,
    "hotel_id": "bigint",
    "posted_at": "timestamp_ntz",
}
FILE_ARCHIVE_SCHEMA: Schema = {
    "file_id": "bigint",
    "file_name": "string",
    "location": "string",
    "content": "string",
}
FEED_SCHEMA: Schema = {
    "message_id": "bigint",
    "review_id": "bigint",
    "change_type": "string",
    "review": "string",
    "rating": "int",
    "hotel_id": "bigint",
    "changed_at": "timestamp_ntz",
    "received_at": "timestamp_ntz",
}
STOP_WORDS_SCHEMA: Schema = {"word": "string"}
SENTIMENT_LEXICON_SCHEMA: Schema = {"word": "string", "sentiment": "string"}
VALENCE_LEXICON_SCHEMA: Schema = {"word": "string", "valence": "int"}

_INTEGER_TYPES = {"tinyint", "smallint", "int", "bigint"}


class SchemaError(ValueError):
    """Raised when an input is missing a required column or a column has the wrong type."""


def to_ddl(schema: Schema) -> str:
    """Convert ``schema`` to a DDL string for Spark's readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def enforce_schema(df: DataFrame, schema: Schema, source_name: str) -> DataFrame:
    """Select the columns of ``schema`` from ``df``, or raise a :class:`SchemaError` that names ``source_name``.

    Integers are cast to the expected width and zoned timestamps are converted to UTC. No other types are coerced.
    """
    dtypes = dict(df.dtypes)
    missing = [name for name in schema if name not in dtypes]
    if missing:
        raise SchemaError(
            f"{source_name} lacks the column(s) {', '.join(missing)}; it has {', '.join(dtypes)}"
        )
    if list(dtypes.items()) == list(schema.items()):
        return df
    return df.select(
        *(
            _cast_column(name, dtypes[name], dtype, source_name).alias(name)
            for name, dtype in schema.items()
        )
    )


def _cast_column(
    name: str, actual_type: str, expected_type: str, source_name: str
) -> Column:
    if actual_type == expected_type:
        return F.col(name)
    if {actual_type, expected_type} <= _INTEGER_TYPES:
        return F.col(name).cast(expected_type)
    if (actual_type, expected_type) == ("timestamp", "timestamp_ntz"):
        return F.timestamp_add(
            "MICROSECOND", F.unix_micros(name), F.lit("1970-01-01").cast(expected_type)
        )
    raise SchemaError(
        f"column {name} of {source_name} must be {expected_type}, not {actual_type}"
    )
