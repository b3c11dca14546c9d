"""A second-order factorization machine over sparse features (Rendle, ICDM 2010)."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

import numpy as np


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters. L2 penalties are divided by the example count, so more data weakens them."""

    factors: int = 8
    steps: int = 1000
    batch_size: int = 256
    learning_rate: float = 0.1
    weight_penalty: float = 0.3
    factor_penalty: float = 10.0
    seed: int = 0


@dataclass(frozen=True)
class SparseRows:
    """CSR-style matrix: row ``i`` has the next ``sizes[i]`` entries of ``columns`` and ``values``."""

    sizes: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    # Make NumPy defer ``array @ rows`` to ``__rmatmul__``.
    __array_ufunc__ = None

    def __pow__(self, exponent: int) -> SparseRows:
        return replace(self, values=self.values**exponent)

    def leading(self, width: int) -> SparseRows:
        """Return the submatrix of the first ``width`` columns."""
        indices = np.flatnonzero(self.columns < width)
        sizes = np.diff(np.searchsorted(indices, np.cumsum(self.sizes)), prepend=0)
        return SparseRows(sizes, self.columns[indices], self.values[indices], width)

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        if dense.ndim == 2:
            result_columns = [self @ column for column in dense.T]
            return np.reshape(result_columns, (dense.shape[1], len(self.sizes))).T
        sums = np.zeros(len(self.sizes))
        is_nonempty = self.sizes > 0
        row_offsets = (np.cumsum(self.sizes) - self.sizes)[is_nonempty]
        sums[is_nonempty] = np.add.reduceat(
            dense.take(self.columns) * self.values, row_offsets
        )
        return sums

    def __rmatmul__(self, dense: np.ndarray) -> np.ndarray:
        if dense.ndim == 2:
            result_rows = np.array([row @ self for row in dense], np.float32)
            return result_rows.reshape(len(dense), self.width)
        products = dense.repeat(self.sizes) * self.values
        return np.bincount(self.columns, products, self.width).astype(np.float32)


Matrix = np.ndarray | SparseRows


@dataclass(frozen=True)
class FactorizationMachine:
    """Binary classifier whose log-odds sum a bias, linear terms and pairwise interactions.

    ``factors`` may cover only the leading features; the rest are excluded from interactions.
    """

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, features: Matrix) -> np.ndarray:
        """Predict the probability of label 1 for each row of the feature matrix."""
        return self._forward(features)[0]

    def _forward(self, features: Matrix) -> tuple[np.ndarray, Matrix, np.ndarray]:
        width = len(self.factors)
        pair_features = (
            features.leading(width)
            if isinstance(features, SparseRows)
            else features[:, :width]
        )
        # Compute all pairwise interactions in linear time: (square of sum - sum of squares) / 2.
        factor_sums = pair_features @ self.factors
        interactions = np.square(factor_sums).sum(
            axis=1
        ) - pair_features**2 @ np.square(self.factors).sum(axis=1)
        log_odds = self.bias + features @ self.weights + interactions / 2
        return (1 + np.tanh(log_odds / 2)) / 2, pair_features, factor_sums

    def _gradients(self, features: Matrix, labels: np.ndarray) -> list[np.ndarray]:
        """Compute gradients of the mean log loss with respect to the bias, weights and factors."""
        predictions, pair_features, factor_sums = self._forward(features)
        errors = (predictions - labels) / len(labels)
        factor_grads = (errors * factor_sums.T) @ pair_features - (
            errors @ pair_features**2
        ) * self.factors.T
        return [errors.sum(), errors @ features, factor_grads.T]

    @classmethod
    def fit(
        cls,
        batches: Iterable[tuple[Matrix, np.ndarray]],
        n_features: int,
        n_pair_features: int,
        n_examples: int,
        n_positive: int,
        config: TrainingConfig,
    ) -> FactorizationMachine:
        """Train with Adam, one step per ``(features, labels)`` batch sampled from ``n_examples``.

        Only the first ``n_pair_features`` of the ``n_features`` get latent factors.
        """
        rng = np.random.default_rng(config.seed)
        positive_rate = (n_positive + 0.5) / (n_examples + 1)
        params = [
            np.array(np.log(positive_rate / (1 - positive_rate)), np.float32),
            np.zeros(n_features, np.float32),
            rng.normal(0, 0.01, (config.factors, n_pair_features)).astype(np.float32).T,
        ]
        model = cls(*params)
        penalties = (0, config.weight_penalty, config.factor_penalty)
        # Factors use a lower learning rate because each update affects hundreds of interactions.
        learning_rates = (
            config.learning_rate,
            config.learning_rate,
            config.learning_rate / 10,
        )
        exp_avgs, exp_avg_sqs = (
            [np.zeros_like(param) for param in params] for _ in range(2)
        )

        for step, (features, labels) in zip(range(1, config.steps + 1), batches):
            grads = model._gradients(features, labels)
            lr_scale = (
                (1 - step / config.steps) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
            )
            for i, param in enumerate(params):
                grad = grads[i] + penalties[i] / n_examples * param
                exp_avgs[i] += 0.1 * (grad - exp_avgs[i])
                exp_avg_sqs[i] += 0.001 * (grad * grad - exp_avg_sqs[i])
                param -= (
                    lr_scale
                    * learning_rates[i]
                    * exp_avgs[i]
                    / (np.sqrt(exp_avg_sqs[i]) + 1e-8)
                )
        return model
