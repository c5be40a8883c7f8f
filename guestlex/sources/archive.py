"""Deduplicate and restore files from the CSV export archive, a table with one row per stored copy."""

import json
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guestlex import storage
from guestlex.operators.layout import broadcast_if_small, spread
from guestlex.sources.file_names import (
    HASHED_PREFIX,
    LONG_NAMES_FOLDER,
    encode_file_name,
)

PRIMARY, MIRROR = "primary", "mirror"


def flag_selected_copies(archive: DataFrame) -> DataFrame:
    """Return every ``file_id`` with a ``used`` flag marking the copies kept by :func:`deduplicate_archive`."""
    selected_ids = _select_preferred_ids(archive, "file_name").withColumn(
        "used", F.lit(True)
    )
    return archive.select("file_id").join(selected_ids, "file_id", "left").fillna(False)


def deduplicate_archive(archive: DataFrame) -> DataFrame:
    """Keep one copy per file name, preferring the primary location and breaking ties by lowest ``file_id``."""
    return _select_preferred_copies(archive, "file_name")


def restore_locations(
    archive: DataFrame, output_dir: str, selected_only: bool = False
) -> list[str]:
    """Restore the archive into primary and mirror subfolders of ``output_dir`` and return both paths.

    Any non-primary location is treated as the mirror. Each subfolder is deduplicated by file name,
    keeping the lowest ``file_id``. ``selected_only`` skips mirror copies of files that have a primary copy.
    """
    location_col = F.when(F.col("location") == PRIMARY, PRIMARY).otherwise(MIRROR)
    paths = [
        storage.ensure_folder(archive.sparkSession, storage.child(output_dir, name))
        for name in (PRIMARY, MIRROR)
    ]
    copies = (
        deduplicate_archive(archive)
        if selected_only
        else _select_preferred_copies(archive, "file_name", location_col)
    )
    restore_files(copies, output_dir, subfolder=location_col)
    return paths


def restore_files(
    copies: DataFrame, output_dir: str, subfolder: Column | None = None
) -> None:
    """Write each row's ``content`` to a file in ``output_dir`` named after its ``file_name``, on the executors.

    Each file is written to a hidden temporary path and then renamed, so readers never see a partial
    file and task retries are idempotent.
    """
    spark = copies.sparkSession
    uri = storage.to_arrow_uri(spark, storage.ensure_folder(spark, output_dir))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)

        def write_atomically(parent_dir: str, name: str, content: bytes) -> None:
            temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
            with file_system.open_output_stream(temp_path) as stream:
                stream.write(content)
            file_system.move(temp_path, f"{parent_dir}/{name}")

        for batch in batches:
            for subdir, encoded_name, file_name, content in zip(
                *batch.columns, strict=True
            ):
                parent_dir = f"{root}/{subdir}" if subdir.is_valid else root
                if str(encoded_name).startswith(HASHED_PREFIX):
                    file_system.create_dir(f"{parent_dir}/{LONG_NAMES_FOLDER}")
                    write_atomically(
                        f"{parent_dir}/{LONG_NAMES_FOLDER}",
                        encoded_name,
                        json.dumps({"full_name": str(file_name)}).encode(),
                    )
                write_atomically(parent_dir, encoded_name, content.as_buffer())
            yield pa.record_batch({"n_files": [batch.num_rows]})

    subdir_col = F.lit(subfolder).cast("string")
    name_col = encode_file_name(F.col("file_name"))
    files = spread(copies, "file_name").select(
        subdir_col.alias("place"), name_col.alias("name"), "file_name", "content"
    )
    files.mapInArrow(write_partition, "n_files bigint").write.format("noop").mode(
        "append"
    ).save()


def _select_preferred_copies(archive: DataFrame, *by: Column | str) -> DataFrame:
    """Keep one copy per group, using a semi join on ``file_id`` to keep file content out of the aggregation."""
    return archive.join(
        broadcast_if_small(_select_preferred_ids(archive, *by)), "file_id", "left_semi"
    )


def _select_preferred_ids(archive: DataFrame, *by: Column | str) -> DataFrame:
    min_primary_id = F.min(F.when(F.col("location") == PRIMARY, F.col("file_id")))
    return (
        archive.groupBy(*by)
        .agg(F.coalesce(min_primary_id, F.min("file_id")).alias("file_id"))
        .select("file_id")
    )
