"""Gradient-boosted decision trees for binary classification (Friedman, 2001), with score calibration.

Trees are stored as plain arrays, so a text's candidates can be scored in the same task that generates them.
"""

from typing import NamedTuple

import numpy as np

from guestlex.llm.ordinal import sigmoid

_N_BINS = 64


class BoostedTrees(NamedTuple):
    """Complete binary trees in heap order: a row goes right at node ``i`` if its ``features[i]`` exceeds ``cuts[i]``."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Return the log-odds of each row."""
        n_trees, n_internal_nodes = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(rows), n_trees), np.int64)
        for _ in range(n_internal_nodes.bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (
                    np.take_along_axis(rows, self.features[trees, nodes], 1)
                    > self.cuts[trees, nodes]
                )
            )
        return self.leaves[trees, nodes - n_internal_nodes].sum(axis=1)


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 60,
    depth: int = 5,
    learning_rate: float = 0.25,
    l2: float = 1.0,
) -> BoostedTrees:
    """Grow each tree level by level from histograms of the logistic loss's negative gradient and Hessian."""
    n_features = rows.shape[1]
    bin_edges = np.array([_compute_bin_edges(column) for column in rows.T])
    bins = np.column_stack(
        [np.searchsorted(*pair) for pair in zip(bin_edges, rows.T, strict=True)]
    )
    flat_bins = bins + np.arange(n_features) * _N_BINS
    trees = BoostedTrees(
        np.zeros((n_trees, 2**depth - 1), np.int64),
        np.zeros((n_trees, 2**depth - 1)),
        np.zeros((n_trees, 2**depth)),
    )
    margins = np.zeros(len(rows))
    for features, thresholds, leaves in zip(*trees, strict=True):
        probabilities = sigmoid(margins)
        derivatives = labels - probabilities, probabilities * (1 - probabilities)
        hist_weights = [np.repeat(derivative, n_features) for derivative in derivatives]
        nodes = np.zeros(len(rows), np.int64)
        for width in 2 ** np.arange(depth):
            hist_indices, hist_size = (
                nodes[:, None] * n_features * _N_BINS + flat_bins
            ).ravel(), width * n_features * _N_BINS
            grad, hess = (
                np.bincount(hist_indices, weights, hist_size)
                .reshape(width, -1, _N_BINS)
                .cumsum(2)
                for weights in hist_weights
            )
            gains = grad**2 / (hess + l2) + (grad[..., -1:] - grad) ** 2 / (
                hess[..., -1:] - hess + l2
            )
            best_features, best_bins = divmod(
                gains.reshape(width, -1).argmax(axis=1), _N_BINS
            )
            level = slice(width - 1, 2 * width - 1)
            features[level], thresholds[level] = (
                best_features,
                bin_edges[best_features, best_bins],
            )
            nodes = 2 * nodes + (
                bins[np.arange(len(rows)), best_features[nodes]] > best_bins[nodes]
            )
        grad, hess = (
            np.bincount(nodes, derivative, len(leaves)) for derivative in derivatives
        )
        leaves[:] = learning_rate * grad / (hess + l2)
        margins += leaves[nodes]
    return trees


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the slope and intercept that map held-out margins to calibrated log-odds (Platt, 1999)."""
    n_positive = labels.sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (len(labels) - n_positive + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    step = np.ones(2)

    def loss(params: np.ndarray) -> float:
        return np.logaddexp(0, inputs @ params).sum() - targets @ inputs @ params

    while np.abs(step).max() > 1e-6:
        probabilities = sigmoid(inputs @ coefficients)
        hessian = inputs.T * (
            probabilities * (1 - probabilities)
        ) @ inputs + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (targets - probabilities))
        while (
            loss(coefficients + step) >= loss(coefficients)
            and np.abs(step).max() > 1e-6
        ):
            step /= 2
        coefficients += step
    return float(coefficients[0]), float(coefficients[1])


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return the midpoints between distinct values, or between quantiles if there are too many. The last bin is unbounded."""
    values = np.unique(column)
    if len(values) > _N_BINS:
        values = np.unique(
            np.quantile(column, np.linspace(0, 1, _N_BINS), method="nearest")
        )
    midpoints = (values[1:] + values[:-1]) / 2
    return np.append(midpoints, np.full(_N_BINS - len(midpoints), np.inf))
