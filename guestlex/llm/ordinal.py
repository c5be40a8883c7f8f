"""Cumulative-link (proportional odds) regression on sparse features (McCullagh, 1980).

A single weight vector produces a score, and P(grade > k) = sigmoid(score - threshold[k]) for ascending thresholds.
"""

import warnings
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_MIN_THRESHOLD_GAP = 1e-3


class CooMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format: the row, column and value of each nonzero entry."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


@dataclass(frozen=True)
class OrdinalModel:
    grades: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def exceedances(self, features: CooMatrix) -> np.ndarray:
        """Return P(grade > k) for each row and each k in ``grades`` except the last."""
        return sigmoid(features.times(self.weights)[:, None] - self.thresholds)

    def expected_grades(self, exceedances: np.ndarray) -> np.ndarray:
        return self.grades[0] + exceedances @ np.diff(self.grades)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def fit_ordinal(
    features: CooMatrix,
    grades: np.ndarray,
    l1: float,
    l2: float,
    tolerance: float = 1e-3,
    max_steps: int = 20_000,
) -> OrdinalModel:
    """Fit by maximum likelihood with an elastic-net penalty and non-negative weights.

    Runs accelerated projected gradient descent until no component of the projected gradient exceeds
    ``tolerance``. With one distinct grade, or none (treated as 0), returns a constant model with no thresholds.
    """
    levels, ranks, counts = np.unique(grades, return_inverse=True, return_counts=True)
    n_weights = features.shape[1]
    if len(levels) < 2:
        return OrdinalModel(
            levels if len(levels) else np.zeros(1, np.int64),
            np.zeros(n_weights),
            np.zeros(0),
        )

    def compute_loss_and_gradient(
        params: np.ndarray,
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the loss, gradient and per-row curvature at ``params`` (weights, first threshold, threshold gaps)."""
        weights = params[:n_weights]
        gaps = params[n_weights + 1 :]
        cutpoints = np.concatenate([[-np.inf], np.cumsum(params[n_weights:]), [np.inf]])
        scores = features.times(weights)
        logit_above = scores - cutpoints[ranks + 1]
        logit_below = cutpoints[ranks] - scores
        prob_above = sigmoid(logit_above)
        prob_below = sigmoid(logit_below)
        loss = (
            np.logaddexp(0, logit_above).sum()
            + np.logaddexp(0, logit_below).sum()
            - counts[1:-1] @ np.log(-np.expm1(-gaps))
        )
        threshold_grad = (
            np.bincount(ranks, prob_below)[1:] - np.bincount(ranks, prob_above)[:-1]
        )
        gap_grad = np.cumsum(threshold_grad[::-1])[::-1]
        gap_grad[1:] += counts[1:-1] * np.exp(-gaps) / np.expm1(-gaps)
        weight_grad = (
            features.transposed_times(prob_above - prob_below) + l1 + l2 * weights
        )
        curvature = prob_above * (1 - prob_above) + prob_below * (1 - prob_below)
        return (
            loss + l1 * weights.sum() + l2 * weights @ weights / 2,
            np.concatenate([weight_grad, gap_grad]),
            curvature,
        )

    def compute_preconditioner(curvature: np.ndarray) -> np.ndarray:
        """Approximate the Hessian with a diagonal so that rare and common features converge at similar rates."""
        weight_diagonal = (
            features.transposed_times(curvature * features.times(np.ones(n_weights)))
            + l2
        )
        return (
            np.concatenate([weight_diagonal, np.full(len(levels) - 1, curvature.sum())])
            + 0.01
        )

    cumulative_counts = np.cumsum(counts)[:-1]
    params = np.concatenate(
        [
            np.zeros(n_weights),
            np.diff(
                np.log(cumulative_counts / (len(grades) - cumulative_counts)), prepend=0
            ),
        ]
    )
    lower_bounds = np.concatenate(
        [np.zeros(n_weights), [-np.inf], np.full(len(levels) - 2, _MIN_THRESHOLD_GAP)]
    )
    lookahead = params
    momentum_steps = 0
    step_size = 1.0
    for _ in range(max_steps):
        loss, gradient, curvature = compute_loss_and_gradient(lookahead)
        if (
            np.abs(gradient[(lookahead > lower_bounds) | (gradient < 0)]).max()
            <= tolerance
        ):
            break
        scale = compute_preconditioner(curvature)
        while True:
            update = (
                np.maximum(lookahead - step_size * gradient / scale, lower_bounds)
                - lookahead
            )
            if (
                compute_loss_and_gradient(lookahead + update)[0]
                <= loss + gradient @ update + scale @ update**2 / (2 * step_size) + 1e-9
            ):
                break
            step_size /= 2
        velocity, params = lookahead + update - params, lookahead + update
        momentum_steps = 0 if (scale * update) @ velocity < 0 else momentum_steps + 1
        lookahead = np.maximum(
            params + momentum_steps / (momentum_steps + 3) * velocity, lower_bounds
        )
        step_size = step_size * 1.05
    else:
        warnings.warn(
            f"the ordinal regression did not converge in {max_steps} steps",
            stacklevel=2,
        )
    return OrdinalModel(levels, lookahead[:n_weights], np.cumsum(lookahead[n_weights:]))
