"""Blend the four methods' scores into one prediction with L2-regularized logistic regression.

With five coefficients, Newton's method converges to the exact minimum in about six passes over the data,
whereas gradient descent needs dozens. Each pass computes the gradient and Hessian in a single aggregation.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guestlex.functions.columns import total
from guestlex.methods import ALL_METHODS
from guestlex.operators.reports import create_local_table
from guestlex.operators.scoring import prediction_columns, tally, with_label
from guestlex.sources.word_lists import WordLists
from guestlex.storage import checkpoint

L2_PENALTY = 0.0005
SCORE_TERMS = tuple(method.name for method in ALL_METHODS)

_SCHEMA = "term string, coefficient double, n_train bigint"
_MAX_ITERATIONS = 100
# Newton's method converges quadratically, so no further iteration is needed after a step this small.
_STEP_TOLERANCE = 1e-6
# Loss increases below this threshold are floating-point noise from the summation order.
_LOSS_TOLERANCE = 1e-12


def blend_coefficients(
    reviews: DataFrame, word_lists: WordLists, l2_penalty: float = L2_PENALTY
) -> DataFrame:
    """Fit an intercept and one coefficient per method on the rated reviews scored by all four methods.

    Minimizes the mean log loss plus ``l2_penalty`` times the sum of squared coefficients, excluding
    the intercept. Returns an empty DataFrame unless both labels are present.
    """
    vote_totals = with_label(
        tally(reviews.dropna(subset="rating"), word_lists, ALL_METHODS)
    )
    score_cols = (
        prediction_columns(method)["score"].alias(method.name) for method in ALL_METHODS
    )
    train_df = checkpoint(vote_totals.select("label", *score_cols).dropna())
    n_train, n_positive = train_df.agg(F.count("*"), total("label")).first()
    if n_positive in (0, n_train):
        return create_local_table(reviews.sparkSession, [], _SCHEMA)

    initial_coefs = np.array(
        [np.log(n_positive / (n_train - n_positive)), *(0.0 for _ in SCORE_TERMS)]
    )
    fitted = zip(
        ("intercept", *SCORE_TERMS),
        _minimize_loss(train_df, initial_coefs, l2_penalty),
        strict=True,
    )
    return create_local_table(
        reviews.sparkSession,
        [(term, value, n_train) for term, value in fitted],
        _SCHEMA,
    )


def _minimize_loss(
    train_df: DataFrame, initial_coefs: np.ndarray, l2_penalty: float
) -> np.ndarray:
    best_coefs = initial_coefs
    best_loss = np.inf
    step = np.zeros_like(initial_coefs)
    for _ in range(_MAX_ITERATIONS):
        loss, gradient, hessian = _evaluate_objective(
            train_df, best_coefs + step, l2_penalty
        )
        if loss > best_loss + _LOSS_TOLERANCE:
            step = step / 2
            continue
        best_coefs, best_loss = best_coefs + step, loss
        step = -np.linalg.solve(hessian, gradient)
        if np.abs(step).max() < _STEP_TOLERANCE:
            return best_coefs + step
    raise RuntimeError(f"the blend did not converge in {_MAX_ITERATIONS} passes")


def _evaluate_objective(
    train_df: DataFrame, coefs: np.ndarray, l2_penalty: float
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the regularized loss, gradient and Hessian at ``coefs``."""
    terms = [F.lit(1.0), *(F.col(name) for name in SCORE_TERMS)]
    z = F.col("z")
    probability = F.col("chance")
    label = F.col("label")
    residual = probability - label
    curvature = probability * (1 - probability)
    upper_indices = np.triu_indices(len(terms))
    loss, gradient, hessian_upper = (
        train_df.withColumn(
            "z",
            sum(term * float(value) for term, value in zip(terms, coefs, strict=True)),
        )
        .withColumn("chance", 1 / (1 + F.exp(-z)))
        .agg(
            F.avg(F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z))) - label * z),
            F.array(*(F.avg(residual * term) for term in terms)),
            F.array(
                *(
                    F.avg(curvature * terms[i] * terms[j])
                    for i, j in zip(*upper_indices, strict=True)
                )
            ),
        )
        .first()
    )
    hessian = np.zeros((len(terms), len(terms)))
    hessian[upper_indices] = hessian.T[upper_indices] = hessian_upper
    penalties = np.array([0.0, *(l2_penalty for _ in SCORE_TERMS)])
    return (
        loss + penalties @ coefs**2,
        gradient + 2 * penalties * coefs,
        hessian + np.diag(2 * penalties),
    )
