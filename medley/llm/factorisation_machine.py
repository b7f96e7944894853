"""A second-order factorisation machine (Rendle, 2010) for binary classification."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

_LEARNING_RATE = 0.3
_L2_PENALTY = 1e-4

# Initial value of the Adagrad accumulators, which damps the updates of rare features.
_INITIAL_ACCUMULATOR = 1e-2


class SparseRows(NamedTuple):
    """A COO sparse matrix with ``size`` rows and ``values[i]`` at ``(rows[i], features[i])``.

    Each (row, feature) pair appears at most once.
    """

    size: int
    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.features] * self.values, self.size)

    def transposed_times(self, weights: np.ndarray, width: int) -> np.ndarray:
        return np.bincount(self.features, weights[self.rows] * self.values, width)

    def squared(self) -> "SparseRows":
        return self._replace(values=self.values**2)


class FactorisationMachine(NamedTuple):
    """Model parameters. Features i and j interact with weight ``factors[:, i] @ factors[:, j]``."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def chances(self, rows: SparseRows) -> np.ndarray:
        """Predict the probability of the positive class for each row."""
        return self._forward(rows)[0]

    def gradients(self, rows: SparseRows, labels: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the gradients of the mean logistic loss for the bias, weights and factors."""
        num_features = len(self.weights)
        probabilities, factor_sums = self._forward(rows)
        errors = (probabilities - labels) / rows.size
        factor_gradients = np.stack(
            [
                rows.transposed_times(errors * total, num_features)
                for total in factor_sums
            ]
        )
        factor_gradients -= self.factors * rows.squared().transposed_times(
            errors, num_features
        )
        return (
            errors.sum(keepdims=True),
            rows.transposed_times(errors, num_features),
            factor_gradients,
        )

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted probabilities and the per-factor sums.

        Pairwise interactions are computed in linear time as (square of sum - sum of squares) / 2.
        """
        factor_sums = np.stack([rows.times(factor) for factor in self.factors])
        sum_of_squares = rows.squared().times((self.factors**2).sum(axis=0))
        logits = (
            self.bias
            + rows.times(self.weights)
            + ((factor_sums**2).sum(axis=0) - sum_of_squares) / 2
        )
        return (1 + np.tanh(logits / 2)) / 2, factor_sums


def fit_factorisation_machine(
    batches: Iterable[tuple[SparseRows, np.ndarray]], width: int, rank: int
) -> FactorisationMachine:
    """Train with one Adagrad step per (rows, labels) batch. With no batches, predictions are 0.5."""
    factors = np.random.default_rng(0).normal(0, 0.02, (rank, width))
    model = FactorisationMachine(np.zeros(1), np.zeros(width), factors)
    accumulators = [np.full(param.shape, _INITIAL_ACCUMULATOR) for param in model]
    seen = np.zeros(width, bool)
    for rows, labels in batches:
        seen[rows.features] = True
        for param, gradient, accumulator in zip(
            model, model.gradients(rows, labels), accumulators
        ):
            gradient += _L2_PENALTY * param
            accumulator += gradient**2
            param -= _LEARNING_RATE * gradient / np.sqrt(accumulator)
    # Zero the factors of unseen features, whose random initialisation would only add noise.
    return model._replace(factors=factors * seen)
