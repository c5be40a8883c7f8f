"""Helpers for folders and intermediate results on the cluster's shared file system.

Data that a job reads more than once is materialized under ``spark.checkpoint.dir`` rather than cached
on the executors, so losing an executor only requires rerunning its active tasks.
"""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Small row groups keep skewed output splittable, so many tasks can read one oversized file in parallel.
STAGED_ROW_GROUP_BYTES = 8 << 20


def child(folder: str, *names: str) -> str:
    """Join ``names`` onto ``folder``, which may be a local path or a URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, which must be accessible from every node in the cluster.

    The setting is optional only in local mode, where it defaults to a temporary folder that is
    deleted when the application exits.
    """
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if folder is None:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="guestlex-")
        _remove_at_exit(spark, folder)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def create_unique_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty, uniquely named folder under the shared folder."""
    return ensure_folder(
        spark,
        child(get_shared_folder(spark), "guestlex", f"{purpose}-{uuid.uuid4().hex}"),
    )


def create_session_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder that is deleted when the application exits."""
    folder = create_unique_folder(spark, purpose)
    _remove_at_exit(spark, folder)
    return folder


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary folder and delete it when the context exits."""
    folder = create_unique_folder(spark, purpose)
    try:
        yield folder
    finally:
        remove_owned_folder(spark, folder)


def remove_owned_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Use only on folders that the caller created in this run."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.delete(path, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and truncate its lineage. Best for aggregates that are read back in full."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, parent_folder: str | None = None) -> DataFrame:
    """Materialize ``df`` as a Parquet table that is deleted when the application exits.

    Best for large tables that benefit from column pruning. If a scratch folder is passed as
    ``parent_folder``, the table is written there and deleted along with it.
    """
    spark = df.sparkSession
    folder = (
        child(parent_folder, uuid.uuid4().hex)
        if parent_folder
        else create_session_folder(spark, "staged")
    )
    df.write.mode("append").option(
        "parquet.block.size", STAGED_ROW_GROUP_BYTES
    ).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a file rather than a folder."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.getFileStatus(path).isFile()


def ensure_folder(spark: SparkSession, folder: str) -> str:
    """Create ``folder`` and any missing parents, and return its path."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    return folder


def to_qualified_uri(spark: SparkSession, location: str) -> str:
    """Convert ``location`` to a fully qualified URI, including the file system scheme."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def to_arrow_uri(spark: SparkSession, location: str) -> str:
    """Convert ``location`` to a URI that PyArrow can open on the executors."""
    return normalize_arrow_scheme(to_qualified_uri(spark, location))


def normalize_arrow_scheme(uri: str) -> str:
    """Replace ``s3a://`` with ``s3://``, the only S3 scheme that PyArrow supports."""
    return uri.replace("s3a://", "s3://", 1)


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Atomically write a small new file by renaming a temporary file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}")
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(content)
    if not file_system.rename(temp_path, path):
        raise OSError(f"could not write {location}")


def read_bytes(spark: SparkSession, location: str) -> bytes:
    """Read the contents of a small file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes())


def list_entries(spark: SparkSession, location: str) -> dict[str, str]:
    """Map each entry name in a folder to its path, excluding entries that Spark treats as hidden.

    If ``location`` is a file, return just that file. If it does not exist, return an empty dict.
    """
    file_system, path = _resolve_hadoop_path(spark, location)
    if not file_system.exists(path):
        return {}
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.listStatus(path)
    )
    # Join the paths in the JVM so that a listing of any size is fetched in a single Py4J call.
    joined_paths = (
        getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    entries = {
        entry.rpartition("/")[2]: entry for entry in joined_paths.split("\0") if entry
    }
    return {
        name: entry
        for name, entry in entries.items()
        if not name.startswith((".", "_"))
    }


def _remove_at_exit(spark: SparkSession, own_folder: str) -> None:
    file_system, path = _resolve_hadoop_path(spark, own_folder)
    file_system.deleteOnExit(path)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
