"""A softmax classifier that predicts which partitions contain the neighbours of an L2-normalized vector."""

from dataclasses import dataclass

import numpy as np

from guestlex.llm import arrays

_STEPS = 400
_BATCH_SIZE = 512
_LEARNING_RATE = 0.05
# Adam's exponential decay rates for the first and second moment estimates.
_ADAM_BETAS = 0.9, 0.99
_BALANCING_ITERATIONS = 30


@dataclass(frozen=True)
class Router:
    weights: np.ndarray
    biases: np.ndarray

    @property
    def n_partitions(self) -> int:
        return len(self.biases)

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        """Return the unnormalized log-probability of each partition, one row per vector."""
        return (
            l2_normalize(arrays.pad_or_truncate(vectors, len(self.weights)))
            @ self.weights
            + self.biases
        )

    def preferences(self, vectors: np.ndarray) -> np.ndarray:
        """Return all partitions ranked by descending probability, one row per vector."""
        return np.argsort(-self.logits(vectors), axis=1, kind="stable")


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit length, avoiding overflow and underflow. Zero rows stay zero."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True, initial=0)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1)
    return (
        scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)
    ).astype(np.float32)


def fit_router(
    points: np.ndarray,
    neighbour_partitions: np.ndarray,
    n_partitions: int,
    seed: int = 0,
) -> Router:
    """Train a router to predict the distribution of ``neighbour_partitions`` for each normalized vector in ``points``.

    These soft labels teach the model to rank the lower partitions as well as the top one. The biases are
    then adjusted so that each partition is assigned roughly the same number of points.
    """
    mean = points.mean(axis=0)
    scale = max(float((points - mean).std()), 1e-3)
    inputs = np.column_stack(
        [(points - mean) / scale, np.ones(len(points), np.float32)]
    )
    weights, first_moment, second_moment = np.zeros(
        (3, inputs.shape[1], n_partitions), np.float32
    )
    rng = np.random.default_rng(seed)
    row_indices = np.arange(_BATCH_SIZE)
    for step in range(1, _STEPS + 1):
        batch = rng.integers(len(points), size=_BATCH_SIZE)
        errors = _softmax(inputs[batch] @ weights)
        for partition_ids in neighbour_partitions[batch].T:
            errors[row_indices, partition_ids] -= 1 / neighbour_partitions.shape[1]
        gradient = inputs[batch].T @ errors / _BATCH_SIZE
        first_moment += (1 - _ADAM_BETAS[0]) * (gradient - first_moment)
        second_moment += (1 - _ADAM_BETAS[1]) * (gradient**2 - second_moment)
        step_size = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * (1 - _ADAM_BETAS[1] ** step) ** 0.5
            / (1 - _ADAM_BETAS[0] ** step)
        )
        weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    coefficients = weights[:-1] / scale
    return Router(
        coefficients,
        weights[-1] + _compute_balancing_biases(inputs @ weights) - mean @ coefficients,
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _compute_balancing_biases(logits: np.ndarray) -> np.ndarray:
    biases = np.zeros(logits.shape[1], np.float32)
    for step in range(1, _BALANCING_ITERATIONS + 1):
        partition_sizes = (
            np.bincount((logits + biases).argmax(axis=1), minlength=len(biases)) + 1
        )
        biases -= 0.5 * np.log(partition_sizes / partition_sizes.mean()) / step**0.5
    return biases
