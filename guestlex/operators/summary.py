"""Per-column summary statistics, with exact quartiles at any cardinality.

Spark's exact percentile collects all distinct values in one task, which does not scale to an id
column. Instead, each pass splits the range containing a target rank into buckets and keeps only the
bucket with that rank. A pass scans one column and shuffles only bucket counts; a trillion
evenly spaced ids take four passes.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from guestlex.functions.columns import array_of_structs
from guestlex.operators.reports import aggregate_to_rows, create_local_table

QUARTILES = (0.25, 0.5, 0.75)
BUCKETS_PER_PASS = 2048

_SUMMARY_SCHEMA = (
    "column_name string, kind string, n_rows bigint, n_missing bigint, "
    "minimum double, q1 double, median double, mean double, q3 double, maximum double"
)


class _ValueRange(NamedTuple):
    """An inclusive range [``low``, ``high``] of ``column``, with the count of values below it."""

    column: str
    low: float
    high: float
    n_below: int


def summarize_columns(
    df: DataFrame, buckets_per_pass: int = BUCKETS_PER_PASS
) -> DataFrame:
    """Return one row per column with its null count and, if numeric, its min, max, quartiles and mean.

    Quartiles interpolate linearly between adjacent values, so 1, 2, 3, 10 give 1.75, 2.5 and
    4.75. Numeric values must be finite.
    """
    numeric_columns = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    df = df.withColumns({name: F.col(name).cast("double") for name in numeric_columns})
    column_stats = _collect_basic_statistics(df, numeric_columns)

    search_ranges = {}
    for stats in column_stats:
        if stats.mean is not None:
            if not math.isfinite(stats.maximum - stats.minimum):
                raise ValueError(f"column {stats.name} has values that are not finite")
            for position in _quartile_positions(stats.n_values):
                for rank in (math.floor(position), math.ceil(position)):
                    search_ranges[stats.name, rank] = _ValueRange(
                        stats.name, stats.minimum, stats.maximum, 0
                    )
    values_by_rank = _find_values_at_ranks(df, search_ranges, buckets_per_pass)

    def interpolate(name: str, position: float) -> float:
        lower = values_by_rank[name, math.floor(position)]
        upper = values_by_rank[name, math.ceil(position)]
        return lower + (upper - lower) * (position % 1)

    rows = []
    for name, n_rows, n_values, minimum, mean, maximum in column_stats:
        q1, median, q3 = (
            None if mean is None else interpolate(name, pos)
            for pos in _quartile_positions(n_values)
        )
        kind = "numeric" if name in numeric_columns else "text"
        rows.append(
            (
                name,
                kind,
                n_rows,
                n_rows - n_values,
                minimum,
                q1,
                median,
                mean,
                q3,
                maximum,
            )
        )
    return create_local_table(df.sparkSession, rows, _SUMMARY_SCHEMA)


def _quartile_positions(n_values: int) -> list[float]:
    return [(n_values - 1) * quantile for quantile in QUARTILES]


def _collect_basic_statistics(
    df: DataFrame, numeric_columns: Sequence[str]
) -> list[Row]:
    def build_aggregates(name: str) -> dict[str, object]:
        value = F.col(name) if name in numeric_columns else F.lit(None).cast("double")
        return {
            "name": name,
            "n_rows": F.count("*"),
            "n_values": F.count(name),
            "minimum": F.min(value),
            "mean": F.avg(value),
            "maximum": F.max(value),
        }

    return aggregate_to_rows(df, map(build_aggregates, df.columns)).collect()


def _find_values_at_ranks(
    df: DataFrame, search_ranges: dict[tuple[str, int], _ValueRange], n_buckets: int
) -> dict[tuple[str, int], float]:
    """Narrow the search range of each (column, zero-based rank) until it contains one distinct value."""
    search_ranges = dict(search_ranges)
    while unresolved := sorted(
        {bounds for bounds in search_ranges.values() if bounds.low < bounds.high}
    ):
        buckets = _split_ranges(df, unresolved, n_buckets)
        for (column, rank), bounds in search_ranges.items():
            if bounds in buckets:
                search_ranges[column, rank] = next(
                    bucket
                    for bucket in reversed(buckets[bounds])
                    if bucket.n_below <= rank
                )
    return {key: bounds.low for key, bounds in search_ranges.items()}


def _split_ranges(
    df: DataFrame, ranges: Sequence[_ValueRange], n_buckets: int
) -> dict[_ValueRange, list[_ValueRange]]:
    """Split each range into equal-width buckets and return the non-empty ones in ascending order."""
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    candidates = array_of_structs(
        {
            "span": index,
            "value": F.col(bounds.column),
            "low": bounds.low,
            "high": bounds.high,
        }
        for index, bounds in enumerate(ranges)
    )
    histogram = (
        df.select(F.inline(candidates))
        .filter(value.between(low, high))
        .groupBy("span", F.floor((value - low) / (high - low) * n_buckets))
        .agg(F.min(value), F.max(value), F.count("*"))
    )
    buckets = defaultdict(list)
    n_below = {bounds: bounds.n_below for bounds in ranges}
    for index, _, bucket_min, bucket_max, n in sorted(histogram.collect()):
        bounds = ranges[index]
        buckets[bounds].append(
            _ValueRange(bounds.column, bucket_min, bucket_max, n_below[bounds])
        )
        n_below[bounds] += n
    return buckets
