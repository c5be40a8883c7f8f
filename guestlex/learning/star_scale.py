"""Fit the mapping from valence to star value."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guestlex.functions.votes import STARS_BY_VALENCE, is_valid_rating
from guestlex.methods import STARS
from guestlex.operators.reports import create_local_table
from guestlex.operators.scoring import category_counts
from guestlex.sources.word_lists import WordLists

_SCHEMA = "valence int, n_matches bigint, given_value double, fitted_value double"


def fit_star_scale(reviews: DataFrame, word_lists: WordLists) -> DataFrame:
    """Fit star values by least squares, so that their mean over a review's words approximates its rating.

    Each default value acts as a prior, adding one pseudo-observation of its valence. This keeps the solution
    unique and rare valences close to their defaults. The eleven normal equations are aggregated in one pass.
    """
    valences = list(STARS_BY_VALENCE)
    prior_values = np.array(list(STARS_BY_VALENCE.values()), dtype=float)
    rating = F.col("rating")
    n_matches = F.col("n_matches")
    fraction = F.col("n") / n_matches
    normal_equations = (
        category_counts(
            reviews.filter(is_valid_rating(rating)), word_lists, STARS, valences
        )
        .select("*", F.posexplode("counts").alias("index", "n"))
        .filter(F.col("n") > 0)
        .groupBy("index")
        .agg(
            F.sum("n"),
            F.sum(fraction * rating),
            F.array(
                *(
                    F.sum(fraction * F.col("counts")[j] / n_matches)
                    for j in range(len(valences))
                )
            ),
        )
    )
    match_counts = [0] * len(valences)
    gram_matrix = np.eye(len(valences))
    rhs = prior_values.copy()
    for index, n, weighted_rating_sum, gram_row in normal_equations.collect():
        match_counts[index] = n
        gram_matrix[index] += gram_row
        rhs[index] += weighted_rating_sum
    rows = zip(
        valences,
        match_counts,
        prior_values,
        np.linalg.solve(gram_matrix, rhs),
        strict=True,
    )
    return create_local_table(reviews.sparkSession, rows, _SCHEMA)
