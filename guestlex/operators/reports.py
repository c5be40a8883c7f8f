"""Aggregation and reshaping helpers for report tables."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from guestlex.functions.columns import array_of_structs


def count_by(frame: DataFrame, *keys: Column | str) -> DataFrame:
    """Count rows per key as ``n``, including null keys. With no keys, count all rows."""
    return frame.groupBy(*keys).agg(F.count("*").alias("n"))


def aggregate_to_rows(
    frame: DataFrame, rows: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Compute several rows of aggregates in one pass. All rows are returned even if ``frame`` is empty."""
    return frame.agg(array_of_structs(rows).alias("rows")).select(F.inline("rows"))


def fill_missing_keys(
    frame: DataFrame, key: str, values: Sequence[object]
) -> DataFrame:
    """Return the rows of ``frame`` whose ``key`` is in ``values``, plus a null-filled row for each missing value."""
    expected_keys = frame.sparkSession.range(0, 1, numPartitions=1).select(
        F.explode(F.lit(list(values))).alias(key)
    )
    return expected_keys.join(frame, key, "left")


def top_per_group(
    frame: DataFrame, by: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with a 1-based row number in ``place``.

    For limits up to 1000, Spark applies the group limit within each task before the shuffle,
    so a very large group costs no more than a small one.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return frame.withColumn("place", row_number).where(F.col("place") <= limit)


def top_n(frame: DataFrame, order: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the top ``limit`` rows overall, with a 1-based row number in ``place``."""
    return (
        frame.orderBy(*order)
        .limit(limit)
        .withColumn("place", F.row_number().over(Window.orderBy(*order)))
    )


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union ``frames`` by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a local relation from a few driver-side rows, such as fitted coefficients. Reading it runs no tasks."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
