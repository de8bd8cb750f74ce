"""Cumulative-link ordinal regression on sparse features.

The model is ``P(grade > k) = sigmoid(features @ weights - thresholds[k])``: one weight vector for
all grades, and ascending thresholds. See McCullagh, "Regression Models for Ordinal Data" (1980).
"""

from dataclasses import dataclass

import numpy as np

_N_STEPS = 400
_INITIAL_STEP_SIZE = 0.5


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format."""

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
    """An ordinal model over ascending ``grades``. ``thresholds[k]`` separates grades k and k + 1."""

    grades: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(
        cls, features: SparseMatrix, labels: np.ndarray, l1: float, l2: float
    ) -> "OrdinalModel":
        """Maximise the likelihood with an elastic-net penalty, using full-batch proximal Adam."""
        grades, ranks, counts = np.unique(
            labels, return_inverse=True, return_counts=True
        )
        cum_counts = np.cumsum(counts)[:-1]
        n_weights = features.shape[1]
        params = np.append(
            np.zeros(n_weights), np.log(cum_counts / (len(labels) - cum_counts))
        )
        weights = params[:n_weights]
        thresholds = params[n_weights:]
        first_moment = np.zeros_like(params)
        second_moment = np.zeros_like(params)
        for step in range(_N_STEPS if len(grades) > 1 else 0):
            score_grad, threshold_grad = loss_gradients(
                features.times(weights), thresholds, ranks
            )
            gradient = np.append(
                features.transposed_times(score_grad) + l2 * weights, threshold_grad
            )
            first_moment += 0.2 * (gradient - first_moment)
            second_moment += max(0.02, 1 / (step + 1)) * (gradient**2 - second_moment)
            step_sizes = (
                _INITIAL_STEP_SIZE
                * (1 - step / _N_STEPS)
                / (np.sqrt(second_moment) + 1e-6)
            )
            params -= step_sizes * first_moment
            weights -= np.clip(
                weights, -l1 * step_sizes[:n_weights], l1 * step_sizes[:n_weights]
            )
            spacing = 1e-3 * np.arange(len(thresholds))
            thresholds[:] = np.maximum.accumulate(thresholds - spacing) + spacing
        return cls(grades, weights, thresholds)

    def probabilities(self, features: SparseMatrix) -> np.ndarray:
        """Return the predicted probabilities, with shape ``(n_rows, n_grades)``."""
        exceedance = _exceedance_probability(
            features.times(self.weights)[:, None], _pad_thresholds(self.thresholds)
        )
        return exceedance[:, :-1] - exceedance[:, 1:]


def loss_gradients(
    scores: np.ndarray, thresholds: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative log-likelihood gradients with respect to the scores and thresholds."""
    cutpoints = _pad_thresholds(thresholds)
    p_at_least = _exceedance_probability(scores, cutpoints[ranks])
    p_above = _exceedance_probability(scores, cutpoints[ranks + 1])
    gap_term = 1 / np.expm1(np.diff(cutpoints))[ranks]
    lower_grad = np.bincount(ranks, 1 - p_at_least + gap_term, len(cutpoints))
    upper_grad = np.bincount(ranks + 1, -p_above - gap_term, len(cutpoints))
    return p_at_least + p_above - 1, (lower_grad + upper_grad)[1:-1]


def _exceedance_probability(scores: np.ndarray, cutpoints: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh((scores - cutpoints) / 2)


def _pad_thresholds(thresholds: np.ndarray) -> np.ndarray:
    return np.concatenate([[-np.inf], thresholds, [np.inf]])
