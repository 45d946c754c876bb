"""Cumulative-link regression: P(grade > j) = sigmoid(x . weights - thresholds[j])."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from lossloom.llm.arrays import lengths_to_offsets, sigmoid

_LBFGS_HISTORY_SIZE = 8
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in a CSR-like layout. Every row must have at least one entry."""

    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with ``weights``."""
        return np.add.reduceat(
            weights[self.columns] * self.values, lengths_to_offsets(self.lengths)[:-1]
        )

    def summed(self, row_weights: np.ndarray, num_features: int) -> np.ndarray:
        """Return the weighted sum of the rows as a dense vector."""
        return np.bincount(
            self.columns,
            np.repeat(row_weights, self.lengths) * self.values,
            num_features,
        )


def _thresholds(raw_thresholds: np.ndarray) -> np.ndarray:
    """Decode thresholds from the first threshold and the log gaps, which guarantees their order."""
    return np.cumsum(np.append(raw_thresholds[:1], np.exp(raw_thresholds[1:])))


def penalised_loss(
    params: np.ndarray,
    features: SparseRows,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    penalty: float,
) -> tuple[float, np.ndarray]:
    """Return the L2-penalised negative log-likelihood and its gradient.

    ``params`` holds the feature weights followed by the unconstrained threshold parameters.
    """
    num_thresholds = labels.max()
    weights = params[:-num_thresholds]
    raw_thresholds = params[-num_thresholds:]
    edges = np.concatenate([[-np.inf], _thresholds(raw_thresholds), [np.inf]])
    margins = features.times(weights)
    p_at_least = sigmoid(margins - edges[labels])
    p_above = sigmoid(margins - edges[labels + 1])
    likelihoods = np.maximum(p_at_least - p_above, 1e-12)
    loss = penalty / 2 * weights @ weights - sample_weights @ np.log(likelihoods)

    grad_lower = sample_weights * p_at_least * (1 - p_at_least) / likelihoods
    grad_upper = -sample_weights * p_above * (1 - p_above) / likelihoods
    grad_edges = np.bincount(labels, grad_lower, num_thresholds + 2) + np.bincount(
        labels + 1, grad_upper, num_thresholds + 2
    )
    grad_raw_thresholds = np.cumsum(grad_edges[-2:0:-1])[::-1] * np.append(
        1, np.exp(raw_thresholds[1:])
    )
    grad_weights = (
        features.summed(-grad_lower - grad_upper, len(weights)) + penalty * weights
    )
    return loss, np.concatenate([grad_weights, grad_raw_thresholds])


def _minimise(objective: Callable, params: np.ndarray, iterations: int) -> np.ndarray:
    """Minimise ``objective`` using L-BFGS with a backtracking line search."""
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(params)
    for _ in range(iterations):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction *= step @ grad_diff / (grad_diff @ grad_diff)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step

        while (
            not (trial := objective(params + direction))[0]
            <= loss + 1e-4 * gradient @ direction
        ):
            direction /= 2
        if direction @ (trial[1] - gradient) > 0:
            history.append((direction, trial[1] - gradient))
        params, improvement, (loss, gradient) = (
            params + direction,
            loss - trial[0],
            trial,
        )
        if improvement < _TOLERANCE:
            break
    return params


def fit_cumulative_link(
    features: SparseRows,
    labels: np.ndarray,
    row_weights: np.ndarray,
    num_features: int,
    penalty: float,
    iterations: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the model and return its feature weights and ascending thresholds.

    Labels must cover every integer from 0 to their maximum, with at least two classes.
    """
    sample_weights = row_weights / row_weights.sum()
    cumulative_probs = np.cumsum(np.bincount(labels, sample_weights))[:-1]
    thresholds = np.log(cumulative_probs / (1 - cumulative_probs))
    initial = np.concatenate(
        [np.zeros(num_features), thresholds[:1], np.log(np.diff(thresholds))]
    )
    fitted = _minimise(
        lambda x: penalised_loss(x, features, labels, sample_weights, penalty),
        initial,
        iterations,
    )
    return fitted[:num_features], _thresholds(fitted[num_features:])
