"""Equal-width histogram bins and counts for charts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guestlex.functions.columns import null_to_zero
from guestlex.methods import STARS
from guestlex.operators.reports import count_by
from guestlex.storage import checkpoint

N_BINS = 30
_CONSTANT_VALUE_BIN_WIDTH = 0.1
# Keeps a value within floating-point error of a bin edge in the lower bin.
_EDGE_TOLERANCE = 1e-8


def score_histogram(scores: DataFrame) -> DataFrame:
    """Return the :func:`histogram` of the unrounded scores."""
    return histogram(scores, F.col("score"))


def error_histogram(scores: DataFrame) -> DataFrame:
    """Return the :func:`histogram` of errors: signed for label methods, absolute for star ratings."""
    error = F.col("error").cast("double")
    return histogram(
        scores, F.when(F.col("method") == STARS.name, F.abs(error)).otherwise(error)
    )


def histogram(scores: DataFrame, value: Column, n_bins: int = N_BINS) -> DataFrame:
    """Bin non-null ``value`` per ``method``, returning a 0-based ``bin``, edges ``lo`` and ``hi``, and count ``n``.

    Bins are centred on multiples of their width and closed on the right. Empty bins are included.
    """
    x = F.col("x")
    width = F.col("width")
    origin = F.col("origin")
    bin_index = F.col("bin")
    # Computing bin edges and assigning bins take two passes. Checkpoint the counts so neither rescans the reviews.
    value_counts = checkpoint(
        count_by(scores, "method", value.cast("double").alias("x")).filter(
            x.isNotNull()
        )
    )

    value_range = F.max(x) - F.min(x)
    bin_width = F.when(value_range > 0, value_range / (n_bins - 1)).otherwise(
        _CONSTANT_VALUE_BIN_WIDTH
    )
    bin_specs = (
        value_counts.groupBy("method")
        .agg(F.min(x).alias("lowest"), bin_width.alias("width"))
        .withColumn(
            "origin", width / 2 + F.floor((F.col("lowest") - width / 2) / width) * width
        )
    )
    bin_counts = (
        value_counts.join(F.broadcast(bin_specs), "method")
        .withColumn(
            "bin",
            F.greatest(
                F.ceil((x - origin) / width - _EDGE_TOLERANCE) - 1, F.lit(0)
            ).cast("int"),
        )
        .groupBy("method", "origin", "width", "bin")
        .agg(F.sum("n").alias("n"))
    )
    lo = origin + bin_index * width
    return (
        bin_counts.groupBy("method", "origin", "width")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias("filled"),
            F.max("bin").alias("last"),
        )
        .withColumn("bin", F.explode(F.sequence(F.lit(0), "last")))
        .select(
            "method",
            "bin",
            lo.alias("lo"),
            (lo + width).alias("hi"),
            null_to_zero(F.col("filled")[bin_index]).alias("n"),
        )
    )
