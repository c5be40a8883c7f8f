"""Reproducible sampling: stratified samples for manual review and bootstrap confidence intervals for accuracy."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guestlex.operators.evaluation import accuracy
from guestlex.operators.reports import count_by, create_local_table, top_per_group
from guestlex.storage import stage

SEED = 20240101
SAMPLE_SIZE = 100
N_RESAMPLES = 10_000


def stratified_sample(
    scores: DataFrame, per_group: int = SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Sample up to ``per_group`` rated reviews from each (label, prediction) stratum.

    Reviews are ordered by a seeded hash of their ID, so the sample is independent of input order and
    partitioning. ``weight`` is the sampling weight: the stratum size ``n_group`` divided by its sample size.
    """
    strata_cols = ["label", "prediction"]
    rated_reviews = stage(
        scores.dropna(subset="label").select("review_id", *strata_cols, "score")
    )
    sample = top_per_group(
        rated_reviews,
        strata_cols,
        [F.xxhash64(F.lit(seed), "review_id"), "review_id"],
        per_group,
    )
    strata_sizes = count_by(rated_reviews, *strata_cols).withColumnRenamed(
        "n", "n_group"
    )
    weight = F.col("n_group") / F.least("n_group", F.lit(per_group))
    return sample.join(strata_sizes, strata_cols).select(
        "review_id", *strata_cols, "score", "n_group", weight.alias("weight")
    )


def bootstrap_accuracy(
    scores: DataFrame,
    confidence: float = 0.95,
    n_resamples: int = N_RESAMPLES,
    seed: int = SEED,
) -> DataFrame:
    """Return the accuracy of each ``method`` with a percentile bootstrap interval from ``ci_low`` to ``ci_high``.

    Each resample draws n of the n reviews with replacement, and each prediction is either correct or
    incorrect. The number correct is therefore exactly binomial and can be sampled directly, so any
    number of resamples needs only one pass over the reviews.
    """
    tail_prob = (1 - confidence) / 2
    rows = []
    for method, n_scored, observed_accuracy in (
        accuracy(scores, "method").select("method", "n_scored", "accuracy").collect()
    ):
        resampled_accuracies = (
            np.random.default_rng(seed).binomial(
                n_scored, observed_accuracy, n_resamples
            )
            / n_scored
        )
        rows.append(
            (
                method,
                n_scored,
                observed_accuracy,
                *np.quantile(resampled_accuracies, [tail_prob, 1 - tail_prob]),
            )
        )
    schema = (
        "method string, n_scored bigint, accuracy double, ci_low double, ci_high double"
    )
    return create_local_table(scores.sparkSession, rows, schema)
