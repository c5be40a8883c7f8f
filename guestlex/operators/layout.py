"""Partitioning and join utilities: size-checked broadcasts, salted joins and distributed running totals."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from guestlex.functions.columns import null_to_zero, total
from guestlex.session import default_setting
from guestlex.storage import checkpoint

MAX_BROADCAST_BYTES = 16 << 20
# Word lists and fixed-width tables with files up to this size are assumed small, without a job to measure them.
TRUSTED_FILE_BYTES = 2 << 20

# Spark's minimum input split size.
_SMALLEST_SPLIT_BYTES = 4 << 20
# Below this size, processing the text on one core is faster than shuffling it.
_WORTH_SPREADING_BYTES = 1 << 20
# Size of a field or row header in Spark's row format.
_SLOT_BYTES = 8
_OF_ANY_SIZE = StringType | BinaryType | ArrayType | MapType | StructType


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, based on its input files. Does not trigger a job."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def has_small_files(df: DataFrame) -> bool:
    return estimate_size_bytes(df) <= TRUSTED_FILE_BYTES


def total_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the in-memory size of ``df`` in bytes."""
    field_sizes = (
        _estimate_value_bytes(df[field.name], field.dataType) for field in df.schema
    )
    return total(sum(field_sizes, F.lit(_SLOT_BYTES)))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast.

    Variable-length columns such as strings and arrays can be 1000x larger in memory than on disk,
    so a table that has any is always measured.
    """
    has_variable_length_fields = any(
        isinstance(field.dataType, _OF_ANY_SIZE) for field in df.schema
    )
    if not has_variable_length_fields and has_small_files(df):
        return True
    return df.agg(total_bytes(df)).first()[0] <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` fits. Otherwise the join shuffles, so its keys should not be skewed."""
    return F.broadcast(df) if fits_broadcast(df) else df


def join_skewed(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    by: str,
    how: str = "inner",
    n_bytes: int | None = None,
) -> DataFrame:
    """Join ``rows``, which may be heavily skewed on ``keys``, to a lookup table with few rows per key.

    A small lookup table is broadcast. Otherwise ``rows`` is salted with a hash of column ``by``, and
    each lookup row is replicated only for the salt values that occur with its key. Both inputs are
    read twice. Pass the lookup table's size as ``n_bytes`` if it has already been measured.
    """
    if fits_broadcast(lookup_df) if n_bytes is None else n_bytes <= MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup_df), list(keys), how)
    salted_rows = rows.withColumn(
        "salt", F.pmod(F.xxhash64(by), F.lit(get_shuffle_partitions(rows.sparkSession)))
    )
    salted_lookup = (
        salted_rows.select(*keys, "salt").distinct().join(lookup_df, list(keys))
    )
    return salted_rows.join(salted_lookup, [*keys, "salt"], how).drop("salt")


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def min_shuffle_partitions(
    spark: SparkSession, count: int
) -> AbstractContextManager[None]:
    """Return a context in which AQE starts shuffles with ``count`` partitions, if the session has fewer."""
    count = max(count, get_shuffle_partitions(spark))
    return default_setting(
        spark, "spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(count)
    )


def repartition_by_review(reviews: DataFrame) -> DataFrame:
    """Repartition by ``review_id`` before tokenizing, for operations that need a review's tokens co-located.

    The raw text is much smaller than its exploded token rows, so it is cheaper to shuffle.
    """
    return reviews.repartition("review_id")


def spread(texts: DataFrame, key: str = "review_id") -> DataFrame:
    """Repartition across all cores if the input files yield too few splits to use most of them.

    A later aggregation by ``key`` reuses this partitioning. Large inputs are returned unchanged, so
    their text is never shuffled.
    """
    n_cores = texts.sparkSession.sparkContext.defaultParallelism
    has_few_splits = (
        _WORTH_SPREADING_BYTES
        < estimate_size_bytes(texts)
        < n_cores * _SMALLEST_SPLIT_BYTES / 2
    )
    return (
        texts.repartition(n_cores, key)
        if has_few_splits and texts.inputFiles()
        else texts
    )


def join_review_columns(
    subset_df: DataFrame, reviews: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Join ``columns`` from ``reviews`` onto a subset of reviews. A small subset is broadcast to avoid shuffling text."""
    subset_df = checkpoint(subset_df)
    return reviews.select("review_id", *columns).join(
        broadcast_if_small(subset_df), "review_id"
    )


def with_exclusive_running_total(
    df: DataFrame, value_col: str, order: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``total_before``, the sum of ``value_col`` over the group's preceding rows, sorted by ``order``.

    Rows are range-partitioned into blocks that are summed in parallel, and only the block totals are
    combined in a single task. ``order`` must be unique within a group. The ``by`` columns must be
    low-cardinality and non-null.
    """

    def sum_preceding(
        column: str, partition_cols: Sequence[str], order_col: str
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return null_to_zero(F.sum(column).over(window))

    # Range boundaries are sampled, so checkpoint to ensure both reads see the same blocks.
    blocks = checkpoint(
        df.repartitionByRange(*by, order).withColumn("block", F.spark_partition_id())
    )
    block_keys = [*by, "block"]
    offsets = (
        blocks.groupBy(*block_keys)
        .agg(F.sum(value_col).alias("block_total"))
        .select(
            *block_keys, sum_preceding("block_total", by, "block").alias("block_offset")
        )
    )
    # Safe to broadcast: there is one offset per partition and group, regardless of row count.
    return (
        blocks.join(F.broadcast(offsets), block_keys)
        .withColumn(
            "total_before",
            F.col("block_offset") + sum_preceding(value_col, block_keys, order),
        )
        .drop("block", "block_offset")
    )


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    slot_bytes = F.lit(_SLOT_BYTES).cast("long")
    if isinstance(kind, StringType | BinaryType):
        return slot_bytes + null_to_zero(F.octet_length(value))
    if isinstance(kind, ArrayType):
        return F.coalesce(
            F.aggregate(
                value,
                slot_bytes,
                lambda acc, x: acc + _estimate_value_bytes(x, kind.elementType),
            ),
            slot_bytes,
        )
    if isinstance(kind, MapType):
        entry_type = StructType().add("key", kind.keyType).add("value", kind.valueType)
        return _estimate_value_bytes(F.map_entries(value), ArrayType(entry_type))
    if isinstance(kind, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            slot_bytes,
        )
    return slot_bytes
