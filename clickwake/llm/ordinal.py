"""Cumulative-link ordinal regression (McCullagh, 1980) on a sparse matrix.

A single weight vector scores each row, and ordered thresholds map the scores to grades:
``P(grade > k) = sigmoid(score - threshold[k])``.
"""

from dataclasses import dataclass

import numpy as np

_NUM_ITERATIONS = 600
_INITIAL_LEARNING_RATE = 0.4


@dataclass(frozen=True)
class CooMatrix:
    """A sparse matrix in coordinate (COO) format: the row, column and value of each entry."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply by a vector with one value per column."""
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the transpose by a vector with one value per row."""
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


def fit_cumulative_link(
    features: CooMatrix, labels: np.ndarray, sparsity: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds to ordinal labels 0, 1, ..., all of which must be present.

    Minimizes the negative log-likelihood plus an L1 penalty of strength ``sparsity`` on the
    weights, using proximal gradient steps with Adam scaling. To keep the thresholds ordered, they
    are parameterized as the first threshold followed by the logs of successive gaps.
    """
    n_weights = features.shape[1]
    cumulative_probs = np.cumsum(np.bincount(labels))[:-1] / len(labels)
    logits = np.log(cumulative_probs / (1 - cumulative_probs))
    parameters = np.concatenate(
        [np.zeros(n_weights), logits[:1], np.log(np.diff(logits))]
    )
    weights = parameters[:n_weights]
    threshold_params = parameters[n_weights:]

    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, _NUM_ITERATIONS + 1):
        gradient = _gradient(features, labels, weights, threshold_params)
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        learning_rate = _INITIAL_LEARNING_RATE * (1 - step / (_NUM_ITERATIONS + 1))
        step_sizes = learning_rate / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8)
        parameters -= step_sizes * first_moment / (1 - 0.9**step)
        soft_thresholded = np.maximum(
            np.abs(weights) - sparsity * step_sizes[:n_weights], 0
        )
        weights[:] = np.sign(weights) * soft_thresholded
    return weights, _thresholds(threshold_params)


def _thresholds(threshold_params: np.ndarray) -> np.ndarray:
    return np.cumsum(
        np.concatenate([threshold_params[:1], np.exp(threshold_params[1:])])
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _gradient(
    features: CooMatrix,
    labels: np.ndarray,
    weights: np.ndarray,
    threshold_params: np.ndarray,
) -> np.ndarray:
    """Compute the gradient of sum(-log(sigmoid(upper - score) - sigmoid(lower - score)))."""
    bounds = np.concatenate([[-np.inf], _thresholds(threshold_params), [np.inf]])
    lower = bounds[labels]
    upper = bounds[labels + 1]
    scores = features.times(weights)
    gap_term = 1 / np.expm1(upper - lower)
    grad_lower = _sigmoid(lower - scores) + gap_term
    grad_upper = -_sigmoid(scores - upper) - gap_term

    grad_bounds = np.bincount(labels, grad_lower, len(bounds))
    grad_bounds += np.bincount(labels + 1, grad_upper, len(bounds))
    grad_params = np.cumsum(grad_bounds[-2:0:-1])[::-1]
    grad_params[1:] *= np.exp(threshold_params[1:])
    return np.concatenate(
        [features.transposed_times(-grad_lower - grad_upper), grad_params]
    )
