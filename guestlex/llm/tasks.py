"""Helpers for running NumPy and Arrow code in Spark tasks.

A task function yields its output in parts. Each part is a sequence of columns in output schema
order, given as Arrow arrays, NumPy arrays or lists.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from guestlex import storage
from guestlex.functions.columns import total
from guestlex.llm.arrays import chunk_by_size, unchunked
from guestlex.operators.layout import get_shuffle_partitions
from guestlex.session import default_setting
from guestlex.shipping import ship_package

Parts = Iterable[Sequence]

TEXT_KEY = ["doc_id", "version"]

# Process texts in chunks small enough for their temporary arrays to fit in the CPU cache.
TEXT_CHUNK_BYTES = 1 << 18
# Larger Arrow batches only increase memory usage, in both the JVM and the Python worker.
_BATCH_BYTES = 4 << 20
# Approximate maximum number of groups per task, when the group count is known.
_GROUPS_PER_TASK = 16
# Sizing of the hash prefilter bitmap.
_SIEVE_BYTES_PER_HASH = 64
_MAX_SIEVE_BYTES = 32 << 20

_scratch_dir: ContextVar[str | None] = ContextVar("scratch", default=None)


def select_texts(documents: DataFrame, *extra_cols) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols``, dropping null ids and replacing null texts with ``""``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    selected = documents.select(
        F.col("doc_id").cast("long"), text.alias("text"), *extra_cols
    )
    return selected.where(F.col("doc_id").isNotNull())


def select_versioned_texts(documents: DataFrame) -> DataFrame:
    """Select texts with a ``version`` hash, so that offsets are never applied to another text with the same id."""
    return select_texts(documents).withColumn("version", F.xxhash64("text"))


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Delete tables materialized inside the block when it exits, rather than when the application ends."""
    with storage.scratch_folder(spark, "scratch") as folder:
        token = _scratch_dir.set(folder)
        try:
            yield
        finally:
            _scratch_dir.reset(token)


def create_work_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder in shared storage with the same lifetime as the tables materialized in the current scope."""
    if parent_dir := _scratch_dir.get():
        return storage.ensure_folder(
            spark, storage.child(parent_dir, f"{purpose}-{uuid.uuid4().hex}")
        )
    return storage.create_session_folder(spark, purpose)


def settle(df: DataFrame, parent_dir: str | None = None) -> DataFrame:
    """Materialize ``df`` to shared storage, where it survives executor loss, and clean up its shuffle files.

    The table is deleted with ``parent_dir`` if given, and otherwise when the enclosing :func:`scratch` exits.
    """
    with frugally(df.sparkSession):
        return storage.stage(df, parent_dir or _scratch_dir.get())


@contextmanager
def frugally(spark: SparkSession) -> Iterator[None]:
    """Configure jobs in the block to use small Arrow batches and delete their shuffle files on completion."""
    with (
        default_setting(
            spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
        ),
        default_setting(
            spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(_BATCH_BYTES)
        ),
    ):
        yield


def collect_bitmap(positions: DataFrame, n_bytes: int) -> np.ndarray:
    """Build a little-endian bitmap with each ``bit`` in ``positions`` set.

    Only the aggregated 64-bit words are collected to the driver.
    """
    words = positions.groupBy(F.shiftright("bit", 6)).agg(
        F.bit_or(F.expr("shiftleft(1L, int(bit % 64))"))
    )
    word_indices, word_values = words.toArrow().columns
    bitmap = np.zeros(-(-n_bytes // 8), "<i8")
    bitmap[word_indices.to_numpy()] = word_values.to_numpy()
    return bitmap.view(np.uint8)[:n_bytes]


def build_hash_prefilter(hashes: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Build an approximate membership filter from a single-column DataFrame, for use in tasks.

    The returned function gives the indices of the array values that may be in ``hashes``, with false
    positives but no false negatives. It uses a broadcast bitmap of at most 32 MiB, indexed by the low bits
    of each hash. A very large input saturates the bitmap, which affects performance but not correctness.
    """
    n_bytes = min(
        1 << (hashes.count() * _SIEVE_BYTES_PER_HASH).bit_length(), _MAX_SIEVE_BYTES
    )
    bits = hashes.select(F.pmod(hashes[0], F.lit(8 * n_bytes)).alias("bit"))
    bitmap = hashes.sparkSession.sparkContext.broadcast(collect_bitmap(bits, n_bytes))
    return lambda values: np.flatnonzero(
        (bitmap.value[(values >> 3) & (n_bytes - 1)] >> (values & 7)) & 1
    )


def compute_group_count(df: DataFrame, row_size: Column, group_size: int) -> int:
    """Return the number of groups needed to keep the average total ``row_size`` per group within ``group_size``.

    Small inputs get smaller groups, down to 1/16 of ``group_size``, to keep all partitions busy.
    """
    total_size = df.agg(total(row_size)).first()[0]
    min_parallelism = min(
        get_shuffle_partitions(df.sparkSession), 16 * total_size // group_size
    )
    return max(1, -(-total_size // group_size), min_parallelism)


def hash_bucket(n_groups: int | Column, *keys: Column | str) -> Column:
    """Hash ``keys`` to a deterministic bucket id in ``[0, n_groups)``."""
    return F.pmod(F.xxhash64(*keys), F.lit(n_groups))


def explode_range(count: int | Column) -> Column:
    """Generate one row for each integer in ``[0, count)``. ``count`` must be positive."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count).cast("long") - 1))


def iter_text_chunks(
    rows: pa.RecordBatch | pa.Table, chunk_bytes: int = TEXT_CHUNK_BYTES
) -> Iterator:
    """Yield consecutive slices of ``rows`` with about ``chunk_bytes`` of text each, never splitting a text."""
    for offset, n_rows in chunk_by_size(
        pc.binary_length(rows["text"]).to_numpy() + 1, chunk_bytes
    ):
        yield rows.slice(offset, n_rows)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch],
    limit: int,
    measure: Callable[[pa.RecordBatch], int] = attrgetter("nbytes"),
) -> Iterator[pa.Table]:
    """Combine batches into tables whose size is about ``limit``, as given by ``measure`` (bytes by default)."""
    buffer, size = [], 0
    for batch in batches:
        buffer.append(batch)
        size += measure(batch)
        if size >= limit:
            yield pa.Table.from_batches(buffer)
            buffer, size = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def map_partitions(
    df: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], Parts], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of record batches."""
    arrow_schema = _prepare_arrow_schema(df.sparkSession, schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _to_record_batches(func(batches), arrow_schema)
        # Python workers are reused, so release this task's peak memory before the next task runs.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return df.mapInArrow(apply, schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Apply ``func``, which returns one part, to each chunk of a DataFrame with a ``text`` column."""
    return map_partitions(
        df,
        lambda batches: (
            func(chunk) for batch in batches for chunk in iter_text_chunks(batch)
        ),
        schema,
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Parts],
    schema: str,
    n_groups: int = 0,
) -> DataFrame:
    """Apply ``func`` to each group. The caller is responsible for bounding the group size.

    If ``n_groups`` is given, the number of tasks scales with it, which also bounds the task size.
    The same applies to :func:`stream_groups` and :func:`map_cogroups`.
    """
    arrow_schema = _prepare_arrow_schema(df.sparkSession, schema)
    return _group_by_keys(df, keys, n_groups).applyInArrow(
        lambda group: pa.Table.from_batches(
            _to_record_batches(func(group), arrow_schema), arrow_schema
        ),
        schema,
    )


def stream_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[Iterator[pa.RecordBatch]], Parts],
    schema: str,
    n_groups: int = 0,
) -> DataFrame:
    """Apply ``func`` to each group's iterator of record batches. A group does not need to fit in memory."""
    arrow_schema = _prepare_arrow_schema(df.sparkSession, schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(func(batches), arrow_schema)

    return _group_by_keys(df, keys, n_groups).applyInArrow(apply, schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], Parts],
    schema: str,
    n_groups: int = 0,
) -> DataFrame:
    """Apply ``func`` to the left and right groups of each key. Either side may be empty."""
    arrow_schema = _prepare_arrow_schema(left.sparkSession, schema)
    cogroups = _group_by_keys(left, keys, n_groups).cogroup(
        _group_by_keys(right, keys, n_groups)
    )
    return cogroups.applyInArrow(
        lambda lhs, rhs: pa.Table.from_batches(
            _to_record_batches(func(lhs, rhs), arrow_schema), arrow_schema
        ),
        schema,
    )


def _group_by_keys(df: DataFrame, keys: Sequence[str], n_groups: int) -> GroupedData:
    n_tasks = n_groups // _GROUPS_PER_TASK
    if n_tasks > get_shuffle_partitions(df.sparkSession):
        df = df.repartition(n_tasks, *keys)
    return df.groupBy(*keys)


def _to_record_batches(parts: Parts, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for part in parts:
        if len(part) and len(part[0]):
            columns = [
                _to_arrow_array(values, field.type)
                for values, field in zip(part, schema, strict=True)
            ]
            yield pa.record_batch(columns, schema=schema)


def _to_arrow_array(values, dtype: pa.DataType) -> pa.Array:
    return (
        unchunked(values).cast(dtype)
        if isinstance(values, pa.Array | pa.ChunkedArray)
        else pa.array(values, dtype)
    )


def _prepare_arrow_schema(spark: SparkSession, schema: str) -> pa.Schema:
    ship_package(spark)
    use_large_types = (
        spark.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    return to_arrow_schema(
        StructType.fromDDL(schema), prefers_large_types=use_large_types
    )
