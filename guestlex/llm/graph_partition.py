"""Balanced partitioning of a neighbour graph with a small edge cut.

Recursive spectral bisection produces the initial partitions. Balanced label propagation (Ugander and
Backstrom, 2013) then moves nodes to the partition with most of their neighbours, subject to its capacity.
"""

import numpy as np

from guestlex.llm import arrays

_POWER_ITERATIONS = 40
_PROPAGATION_ITERATIONS = 12


def balanced_partition(
    neighbours: np.ndarray, n_partitions: int, slack: float = 0.1, seed: int = 0
) -> np.ndarray:
    """Assign each node (a row of ``neighbours``) to a partition, with sizes at most ``slack`` above the mean."""
    n_nodes, degree = neighbours.shape
    sources = np.repeat(np.arange(n_nodes), degree)
    targets = neighbours.ravel()
    edges = np.stack(
        [np.concatenate([sources, targets]), np.concatenate([targets, sources])]
    )
    rng = np.random.default_rng(seed)
    labels = _bisect(edges, n_nodes, n_partitions, rng)
    capacity = int(np.ceil((1 + slack) * n_nodes / n_partitions))
    for _ in range(_PROPAGATION_ITERATIONS):
        _propagate_labels(edges, labels, n_partitions, capacity, rng)
    return labels


def _bisect(
    edges: np.ndarray, n_nodes: int, n_partitions: int, rng: np.random.Generator
) -> np.ndarray:
    labels = np.zeros(n_nodes, np.int64)
    stack = [(np.arange(n_nodes), edges, 0, n_partitions)]
    while stack:
        nodes, edges, first_label, count = stack.pop()
        labels[nodes] = first_label
        if count == 1 or len(nodes) < 2:
            continue
        is_left = np.zeros(len(nodes), bool)
        is_left[
            np.argsort(_approximate_fiedler_vector(edges, len(nodes), rng))[
                : len(nodes) * (count // 2) // count
            ]
        ] = True
        for mask, *label_range in (
            (is_left, first_label, count // 2),
            (~is_left, first_label + count // 2, count - count // 2),
        ):
            subgraph_edges = edges[:, mask[edges].all(axis=0)]
            stack.append(
                (nodes[mask], (np.cumsum(mask) - 1)[subgraph_edges], *label_range)
            )
    return labels


def _approximate_fiedler_vector(
    edges: np.ndarray, n_nodes: int, rng: np.random.Generator
) -> np.ndarray:
    """Approximate the Fiedler vector by power iteration. Its values differ mainly across sparse cuts."""
    weights = np.bincount(edges[0], minlength=n_nodes) + 1
    vector = rng.normal(size=n_nodes)
    for _ in range(_POWER_ITERATIONS):
        vector = (vector + np.bincount(edges[0], vector[edges[1]], n_nodes)) / weights
        vector -= np.average(vector, weights=weights)
        vector /= np.abs(vector).max() or 1
    return vector


def _propagate_labels(
    edges: np.ndarray,
    labels: np.ndarray,
    n_partitions: int,
    capacity: int,
    rng: np.random.Generator,
):
    """Move a random half of the nodes to the partition with most of their edges. Free capacity goes to the top gains."""
    pairs, counts = np.unique(
        edges[0] * n_partitions + labels[edges[1]], return_counts=True
    )
    nodes, targets = divmod(pairs, n_partitions)
    gains = (
        counts
        - np.bincount(nodes, counts * (targets == labels[nodes]), len(labels))[nodes]
    )
    free_capacity = capacity - np.bincount(labels, minlength=n_partitions)
    moves = np.flatnonzero(
        (gains > 0)
        & (free_capacity[targets] > 0)
        & (rng.random(len(labels)) < 0.5)[nodes]
    )
    moves = moves[np.lexsort([-gains[moves], nodes[moves]])]
    moves = moves[arrays.row_change_mask(nodes[moves])]
    moves = moves[np.lexsort([-gains[moves], targets[moves]])]
    moves = moves[
        arrays.concat_ranges(0, arrays.runs(targets[moves])[1])
        < free_capacity[targets[moves]]
    ]
    labels[nodes[moves]] = targets[moves]
