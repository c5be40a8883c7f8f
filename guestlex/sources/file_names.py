"""Reversibly encode arbitrary export names as valid file names.

Most names are percent-encoded. If the encoded name is too long, its hash is used instead and the
original name is stored in a small sidecar file in a hidden folder next to the export.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guestlex import storage
from guestlex.operators.layout import join_skewed

LONG_NAMES_FOLDER = "_long/names"
HASHED_PREFIX = "%~"

# File systems allow 255 bytes per name; leave room for Hadoop's checksum file prefix and suffix.
_MAX_NAME_BYTES = 240


def encode_file_name(file_name: Column) -> Column:
    """Encode an export's name so that it is safe to use as a file name.

    Besides characters a file system might reject, this escapes a leading character that would make Spark
    treat the file as hidden, and the dot of any extension but ".csv", which could imply a compression codec.
    """
    encoded = F.url_encode(file_name)
    for pattern, replacement in (
        (r"\+", "%20"),
        (r"\*", "%2A"),
        ("^_", "%5F"),
        (r"^\.|\.(?!csv$)", "%2E"),
    ):
        encoded = F.regexp_replace(encoded, pattern, replacement)
    hashed = F.concat(F.lit(HASHED_PREFIX), F.sha2(file_name, 256))
    return F.when(F.length(encoded).between(1, _MAX_NAME_BYTES), encoded).otherwise(
        hashed
    )


def decode_file_name(uri_name: Column) -> Column:
    """Reverse :func:`encode_file_name`. Decodes twice because Spark reports names URI-encoded."""
    return _percent_decode(_percent_decode(uri_name))


def restore_long_names(records: DataFrame, paths: Sequence[str], by: str) -> DataFrame:
    """Restore hashed ``file_name`` values in rows read from ``paths``. ``by`` distinguishes rows in the skew join."""
    spark = records.sparkSession
    folders = {
        path.partition(f"/{HASHED_PREFIX}")[0]
        for path in paths
        if not path.endswith(".csv")
    }
    folders = [
        storage.child(folder, LONG_NAMES_FOLDER)
        for folder in folders
        if not storage.is_file(spark, folder)
    ]
    if not (
        existing := [folder for folder in folders if storage.exists(spark, folder)]
    ):
        return records
    full_name = F.col("full_name")
    names = (
        spark.read.schema("full_name string")
        .json(existing)
        .withColumn("file_name", encode_file_name(full_name))
    )
    joined = join_skewed(
        records, storage.stage(names.distinct()), ["file_name"], by=by, how="left"
    )
    return joined.withColumn("file_name", F.coalesce(full_name, "file_name")).select(
        records.columns
    )


def _percent_decode(name: Column) -> Column:
    decoded = F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    return F.coalesce(F.when(name.contains("%"), decoded), name)
