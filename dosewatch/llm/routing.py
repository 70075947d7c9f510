"""Learn partitions of a vector space from the nearest-neighbour graph of a bounded sample."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from dosewatch.llm.arrays import rank_in_run
from dosewatch.llm.vectors import l2_normalize

_MAX_IMBALANCE = 0.05
_REFINEMENT_STEPS = 30
_TRAINING_STEPS = 300
_BATCH_ROWS = 512
_LEARNING_RATE = 0.05


@dataclass(frozen=True)
class Router:
    """A softmax classifier that predicts the partitions of a normalized vector's neighbours."""

    weights: np.ndarray
    bias: np.ndarray

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        return l2_normalize(vectors) @ self.weights + self.bias

    def likeliest_first(self, vectors: np.ndarray) -> np.ndarray:
        return np.argsort(-self.logits(vectors), axis=1, kind="stable")


def partition_graph(
    vectors: np.ndarray,
    neighbours: np.ndarray,
    num_partitions: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Assign each node to a partition, keeping sizes balanced within 5% and the edge cut small.

    Starts from median splits, then moves nodes to the partition holding most of their neighbours
    while the size limits allow (size-constrained label propagation).
    """
    labels = _partition_by_median(l2_normalize(vectors), num_partitions)
    source_nodes = np.repeat(np.arange(len(labels)), neighbours.shape[1])
    src = np.append(source_nodes, neighbours)
    dst = np.append(neighbours, source_nodes)
    min_size = max(1, np.floor(len(labels) / num_partitions * (1 - _MAX_IMBALANCE)))
    max_size = np.ceil(len(labels) / num_partitions * (1 + _MAX_IMBALANCE))
    for _ in range(_REFINEMENT_STEPS):
        pairs, votes = np.unique(src * num_partitions + labels[dst], return_counts=True)
        nodes, targets = np.divmod(pairs, num_partitions)
        internal_degree = np.bincount(
            src[labels[src] == labels[dst]], minlength=len(labels)
        )
        gains = votes - internal_degree[nodes]
        # Only a random half of the nodes may move, so that neighbours do not swap indefinitely.
        moves = np.flatnonzero((gains > 0) & (rng.random(len(labels)) < 0.5)[nodes])
        sizes = np.bincount(labels, minlength=num_partitions)
        for group, capacity in (
            (nodes, np.ones(len(labels))),
            (targets, max_size - sizes),
            (labels[nodes], sizes - min_size),
        ):
            moves = moves[np.lexsort((-gains[moves], group[moves]))]
            moves = moves[rank_in_run(group[moves]) < capacity[group[moves]]]
        labels[nodes[moves]] = targets[moves]
    return labels


def fit_router(
    vectors: np.ndarray,
    soft_labels: np.ndarray,
    num_partitions: int,
    rng: np.random.Generator,
) -> Router:
    """Fit a router with Adam to the partition distribution in each vector's `soft_labels` row."""
    normalized = l2_normalize(vectors)
    mean = normalized.mean(axis=0)
    std = max((normalized - mean).std(), 1e-6)
    inputs = np.column_stack([(normalized - mean) / std, np.ones(len(vectors))])
    weights, momentum, variance = np.zeros((3, inputs.shape[1], num_partitions))
    for step in range(1, _TRAINING_STEPS + 1):
        batch = rng.integers(len(inputs), size=_BATCH_ROWS)
        logits = inputs[batch] @ weights
        errors = np.exp(logits - logits.max(axis=1, keepdims=True))
        errors /= errors.sum(axis=1, keepdims=True)
        for labels in soft_labels[batch].T:
            errors[np.arange(_BATCH_ROWS), labels] -= 1 / soft_labels.shape[1]
        gradient = inputs[batch].T @ errors / _BATCH_ROWS
        momentum += (gradient - momentum) / min(step, 10)
        variance += (gradient**2 - variance) / min(step, 100)
        weights -= (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * momentum
            / (np.sqrt(variance) + 1e-9)
        )
    return Router(weights[:-1] / std, weights[-1] - mean @ weights[:-1] / std)


def _partition_by_median(points: np.ndarray, num_partitions: int) -> np.ndarray:
    """Split points into equal partitions by recursive bisection on the first principal component."""
    labels = np.zeros(len(points), np.int64)
    if num_partitions > 1:
        centred = points - points.mean(axis=0)
        order = np.argsort(
            centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1], kind="stable"
        )
        half = num_partitions // 2
        low, high = np.split(order, [len(points) * half // num_partitions])
        labels[low] = _partition_by_median(points[low], half)
        labels[high] = half + _partition_by_median(points[high], num_partitions - half)
    return labels
