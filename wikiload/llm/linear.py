"""Sparse linear classifiers trained with follow-the-regularised-leader."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class Sparse:
    """Rows of a sparse matrix: row ``i`` has ``values[starts[i]:starts[i + 1]]`` at ``columns``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.starts) - 1

    def dot(self, weights: np.ndarray) -> np.ndarray:
        products = self.values[:, None] * weights[self.columns]
        sums = np.concatenate([np.zeros((1, weights.shape[1])), np.cumsum(products, axis=0, dtype=np.float64)])
        return sums[self.starts[1:]] - sums[self.starts[:-1]]

    def take(self, rows: np.ndarray) -> Sparse:
        lengths = np.diff(self.starts)[rows]
        starts = np.concatenate([[0], np.cumsum(lengths)])
        places = np.arange(starts[-1]) + np.repeat(self.starts[:-1][rows] - starts[:-1], lengths)
        return Sparse(starts, self.columns[places], self.values[places])


def stack(rows: list[tuple[list[int], list[float]]]) -> Sparse:
    """Sparse rows from (columns, values) pairs."""
    starts = np.concatenate([[0], np.cumsum([len(c) for c, _ in rows], dtype=np.int64)]).astype(np.int64)
    join = lambda i, kind: np.concatenate([np.asarray(r[i], kind) for r in rows]) if rows else np.empty(0, kind)
    return Sparse(starts, join(0, np.int64), join(1, np.float64))


def train(
    rows: Sparse,
    labels: np.ndarray,
    classes: int,
    features: int,
    l1: float = 0.01,
    l2: float = 0.01,
    rate: float = 0.5,
    epochs: int = 8,
    batch: int = 16,
    seed: int = 7,
) -> np.ndarray:
    """Weights (features + 1, classes) of a multinomial logistic regression.

    FTRL-proximal with per-coordinate rates: ``l1`` keeps weights that never
    earn their cost at exactly zero, ``l2`` shrinks the rest. The last row is
    the intercept, which is not penalised.
    """
    z = np.zeros((features + 1, classes))
    n = np.zeros((features + 1, classes))
    weights = np.zeros((features + 1, classes))
    gradient = np.zeros((features + 1, classes))
    penalties = np.append(np.ones(features), 0)[:, None]
    l1, l2 = l1 * penalties, l2 * penalties
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for i in range(0, len(order), batch):
            chosen = order[i : i + batch]
            part = rows.take(chosen)
            error = softmax(part.dot(weights) + weights[-1])
            error[np.arange(len(chosen)), labels[chosen]] -= 1
            lengths = np.diff(part.starts)
            for c in range(classes):
                gradient[:-1, c] = np.bincount(part.columns, part.values * np.repeat(error[:, c], lengths), features)
            gradient[-1] = error.sum(axis=0)
            grown = n + gradient**2
            root = np.sqrt(grown)
            z += gradient - (root - np.sqrt(n)) / rate * weights
            n = grown
            weights = (np.clip(z, -l1, l1) - z) / ((0.1 + root) / rate + l2)
    return weights


def temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of ``logits`` that makes held-out labels most likely; 1 without any."""
    if not len(labels):
        return 1.0
    options = np.geomspace(0.05, 20, 121)
    loss = [-np.log(softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in options]
    return float(options[int(np.argmin(loss))])
