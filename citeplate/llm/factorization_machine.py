"""A second-order factorization machine for binary classification (Rendle, "Factorization machines", ICDM 2010).

Each feature has a weight and a latent factor vector, and each pairwise interaction is weighted by the dot
product of the two vectors. The sum over all pairs equals half of (square of the sum - sum of the squares),
so the cost per row is linear rather than quadratic in its number of features.
"""

from dataclasses import dataclass

import numpy as np

from citeplate.llm.odds import prior_log_odds, probability
from citeplate.llm.words import lengths_to_offsets, concat_ranges


@dataclass(frozen=True)
class SparseRows:
    """A feature matrix in CSR format. Every row has at least one feature and no duplicate features."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        lengths = self.offsets[row_indices + 1] - self.offsets[row_indices]
        entry_indices = concat_ranges(self.offsets[row_indices], lengths)
        return SparseRows(
            lengths_to_offsets(lengths),
            self.features[entry_indices],
            self.values[entry_indices],
        )

    def totals(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum the entry values of each row, along the last axis."""
        return np.add.reduceat(entry_values, self.offsets[:-1], axis=-1)

    def each(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each row's value for its entries, along the last axis."""
        return np.repeat(row_values, np.diff(self.offsets), axis=-1)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training with AdaGrad on the logistic loss, over shuffled mini-batches."""

    rank: int = 8
    epochs: int = 3
    min_steps: int = 200
    batch_rows: int = 64
    learning_rate: float = 0.2
    factor_learning_rate: float = 0.02
    regularization: float = 1e-4


@dataclass(frozen=True)
class FactorizationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray
    """Latent factor matrix of shape ``(rank, n_features)``."""

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        n_features: int,
        config: TrainingConfig,
    ) -> "FactorizationMachine":
        """Fit a model to binary (0/1) ``labels``. All parameters of unseen features remain 0."""
        rng = np.random.default_rng(0)
        factors = np.zeros((config.rank, n_features), np.float32)
        model = cls(prior_log_odds(labels), np.zeros(n_features, np.float32), factors)
        if not len(labels):
            return model
        seen_features = np.flatnonzero(np.bincount(rows.features))
        factors[:, seen_features] = rng.normal(
            0, 0.01, (config.rank, len(seen_features))
        )

        n_steps = max(
            config.min_steps, config.epochs * len(labels) // config.batch_rows
        )
        shuffled_indices = np.concatenate(
            [rng.permutation(len(labels)) for _ in range(config.epochs)]
        )
        parameters = model.weights, model.factors
        learning_rates = config.learning_rate, config.factor_learning_rate
        accumulators = [np.full_like(param, 1e-3) for param in parameters]
        for batch in np.resize(shuffled_indices, (n_steps, config.batch_rows)):
            active_features, gradients = model.gradients(
                rows.take(batch), labels[batch]
            )
            for param, learning_rate, accumulator, gradient in zip(
                parameters, learning_rates, accumulators, gradients
            ):
                gradient += config.regularization * param[..., active_features]
                accumulator[..., active_features] = sum_squares = (
                    accumulator[..., active_features] + gradient**2
                )
                param[..., active_features] -= (
                    learning_rate * gradient / np.sqrt(sum_squares)
                )
        return model

    def log_odds(self, rows: SparseRows) -> np.ndarray:
        return self._forward(rows)[0]

    def gradients(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]:
        """Return the features in ``rows`` and the mean loss gradients with respect to their weights and factors."""
        log_odds, scaled_factors, factor_sums = self._forward(rows)
        entry_gradients = (
            rows.each((probability(log_odds) - labels) / len(labels)) * rows.values
        )
        active_features, inverse = np.unique(rows.features, return_inverse=True)
        factor_gradients = np.array(
            [
                np.bincount(inverse, entry_gradients * other_sums)
                for other_sums in rows.each(factor_sums) - scaled_factors
            ]
        )
        return active_features, (
            np.bincount(inverse, entry_gradients),
            factor_gradients,
        )

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        scaled_factors = self.factors.take(rows.features, axis=1) * rows.values
        factor_sums = rows.totals(scaled_factors)
        interactions = 0.5 * (factor_sums**2 - rows.totals(scaled_factors**2)).sum(
            axis=0
        )
        return (
            self.bias
            + rows.totals(self.weights[rows.features] * rows.values)
            + interactions,
            scaled_factors,
            factor_sums,
        )
