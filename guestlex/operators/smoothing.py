"""LOESS smoothing: local quadratic regression with tricube weights (Cleveland, 1979).

Spark pre-aggregates the reviews to one weighted point per distinct x, which does not change the fit.
The aggregated size depends on the rating scale or the longest review, not on the number of reviews,
and each series is then fitted within a single task.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guestlex.functions.columns import array_of_structs

N_STEPS = 80
DEFAULT_SPAN = 0.75

_N_COEFFICIENTS = 3
_MIN_DEGREES_OF_FREEDOM = 1e-9


def rating_trends(lengths: DataFrame) -> DataFrame:
    """Smooth the mean ``word_count`` (series "mean_words") and the review count ("reviews") over ratings.

    Uses a span of 1: with so few distinct ratings, a smaller span leaves too few points for a quadratic fit.
    """
    rating = F.col("rating")
    per_rating = (
        _drop_incomplete_rows(lengths)
        .groupBy(rating)
        .agg(F.avg("word_count").alias("mean"), F.count("*").alias("n"))
    )
    points = array_of_structs(
        {"series": series, "x": rating, "y": F.col(y).cast("double")}
        for series, y in (("mean_words", "mean"), ("reviews", "n"))
    )
    return smooth(per_rating.select(F.inline(points)), span=1.0, standard_errors=True)


def rating_by_length(lengths: DataFrame) -> DataFrame:
    """Smooth the rating over log ``word_count``, with one observation per review."""
    points = _drop_incomplete_rows(lengths).select(
        F.lit("rating").alias("series"),
        F.log("word_count").alias("x"),
        F.col("rating").alias("y"),
    )
    return smooth(points).select("step", "x", "fit")


def smooth(
    points: DataFrame,
    span: float = DEFAULT_SPAN,
    n_steps: int = N_STEPS,
    standard_errors: bool = False,
) -> DataFrame:
    """Fit each ``series`` of points (``x``, ``y``) on an evenly spaced grid from its minimum to its maximum x.

    Each local fit uses the nearest ``span`` fraction of the points, and is null unless at least three
    distinct x values have nonzero weight. If ``standard_errors`` is set, ``se`` holds the standard
    error, at the cost of one extra fit per distinct x.
    """

    def compute_smoother_weights(x0: float, x: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the weight of each distinct x's mean y in the fit at ``x0``, or NaNs if it is underdetermined."""
        distance = np.abs(x - x0)
        sort_order = np.argsort(distance)
        bandwidth = distance[
            sort_order[
                np.searchsorted(n[sort_order].cumsum(), np.floor(span * n.sum()))
            ]
        ]
        is_neighbor = distance < bandwidth
        if is_neighbor.sum() < _N_COEFFICIENTS:
            return np.full(len(x), np.nan)
        offset = (x[is_neighbor] - x0) / bandwidth
        sqrt_weight = np.sqrt(n[is_neighbor] * (1 - np.abs(offset) ** 3) ** 3)
        design_matrix = (
            np.vander(offset, _N_COEFFICIENTS, increasing=True) * sqrt_weight[:, None]
        )
        weights = np.zeros(len(x))
        weights[is_neighbor] = np.linalg.pinv(design_matrix, rcond=0)[0] * sqrt_weight
        return weights

    def estimate_residual_variance(
        x: np.ndarray, y: np.ndarray, n: np.ndarray, y_variance: np.ndarray
    ) -> float:
        squared_residuals = n @ y_variance
        degrees_of_freedom = n.sum()
        for index, x0 in enumerate(x):
            weights = compute_smoother_weights(x0, x, n)
            squared_residuals += n[index] * (y[index] - weights @ y) ** 2
            degrees_of_freedom += n[index] * (weights**2 / n).sum() - 2 * weights[index]
        return (
            squared_residuals / degrees_of_freedom
            if degrees_of_freedom >= _MIN_DEGREES_OF_FREEDOM
            else np.nan
        )

    def fit_series(series: pa.Table) -> pa.Table:
        series = series.sort_by("x")
        x, y, n, y_variance = (
            series[name].to_numpy().astype(float) for name in ("x", "y", "n", "scatter")
        )
        grid = np.linspace(x[0], x[-1], n_steps)
        weights = np.array([compute_smoother_weights(x0, x, n) for x0 in grid])
        residual_variance = (
            estimate_residual_variance(x, y, n, y_variance)
            if standard_errors
            else np.nan
        )
        return pa.table(
            {
                "series": pa.repeat(series["series"][0], n_steps),
                "step": np.arange(n_steps, dtype=np.int32),
                "x": grid,
                "fit": pa.array(weights @ y, from_pandas=True),
                "se": pa.array(
                    np.sqrt(residual_variance * (weights**2 / n).sum(axis=1)),
                    from_pandas=True,
                ),
            }
        )

    if not 0 < span <= 1:
        raise ValueError(f"span must be above 0 and at most 1, not {span}")
    return (
        points.groupBy("series", "x")
        .agg(
            F.count("*").alias("n"),
            F.avg("y").alias("y"),
            F.var_pop("y").alias("scatter"),
        )
        .groupBy("series")
        .applyInArrow(
            fit_series, "series string, step int, x double, fit double, se double"
        )
    )


def _drop_incomplete_rows(lengths: DataFrame) -> DataFrame:
    return lengths.dropna(subset=["rating", "word_count"])
