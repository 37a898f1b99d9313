"""A second-order factorisation machine for sparse rows (Rendle, ICDM 2010)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BATCH_ROWS = 64
_LEARNING_RATE = 0.15
_INIT_SCALE = 0.02
# Initial AdaGrad accumulator value, so that a feature's first small gradient gives a small step.
_DAMPING = 1e-4


@dataclass(frozen=True)
class FactorizationMachine:
    """A binary classifier with log-odds bias + sum_i w_i x_i + sum_{i<j} <v_i, v_j> x_i x_j.

    Column i of ``factors`` is v_i. Input rows are lists of (``index``, ``value``) structs.
    """

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, rows: pa.ListArray) -> np.ndarray:
        """Predict the probability of label 1 for each row."""
        return self._forward(len(rows), *_to_coo(rows))[0]

    def gradients(self, rows: pa.ListArray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the mean log loss gradients with respect to the bias, weights and factors."""
        row_indices, col_indices, values = _to_coo(rows)
        probabilities, terms, sums = self._forward(
            len(rows), row_indices, col_indices, values
        )
        errors = (probabilities - labels) / len(rows)
        entry_grads = errors[row_indices] * values
        n_features = len(self.weights)
        factor_grads = [
            np.bincount(
                col_indices,
                entry_grads * (factor_sums[row_indices] - factor_terms),
                n_features,
            )
            for factor_sums, factor_terms in zip(sums, terms)
        ]
        return [
            errors.sum(keepdims=True),
            np.bincount(col_indices, entry_grads, n_features),
            np.array(factor_grads),
        ]

    def _forward(
        self,
        n_rows: int,
        row_indices: np.ndarray,
        col_indices: np.ndarray,
        values: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the probabilities, the per-entry factor terms and their per-row sums.

        Pairwise interactions are computed in linear time as (square of sum - sum of squares) / 2.
        """
        terms = self.factors.take(col_indices, axis=1) * values
        sums = np.array(
            [np.bincount(row_indices, factor_terms, n_rows) for factor_terms in terms]
        )
        entry_scores = self.weights[col_indices] * values - 0.5 * np.square(terms).sum(
            axis=0
        )
        logits = (
            self.bias
            + np.bincount(row_indices, entry_scores, n_rows)
            + 0.5 * np.square(sums).sum(0)
        )
        return 0.5 + 0.5 * np.tanh(logits / 2), terms, sums


def fit_factorization_machine(
    rows: pa.ListArray,
    labels: np.ndarray,
    n_features: int,
    rank: int,
    steps: int,
    penalty: float,
) -> FactorizationMachine:
    """Fit using seeded mini-batch AdaGrad with an L2 penalty. With no rows, every score is 0.5."""
    rng = np.random.default_rng(0)
    factors = rng.normal(0, _INIT_SCALE if len(rows) else 0, (rank, n_features))
    model = FactorizationMachine(np.zeros(1), np.zeros(n_features), factors)
    parameters = model.bias, model.weights, model.factors
    accumulators = [np.full_like(parameter, _DAMPING) for parameter in parameters]
    for _ in range(steps if len(rows) else 0):
        batch_indices = rng.integers(len(rows), size=_BATCH_ROWS)
        gradients = model.gradients(rows.take(batch_indices), labels[batch_indices])
        for parameter, gradient, accumulator in zip(
            parameters, gradients, accumulators
        ):
            gradient = gradient + penalty * parameter
            accumulator += np.square(gradient)
            parameter -= _LEARNING_RATE * gradient / np.sqrt(accumulator)
    return model


def _to_coo(rows: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert sparse rows to COO format: row indices, column indices and values."""
    col_indices, values = (field.to_numpy() for field in rows.flatten().flatten())
    row_indices = np.repeat(np.arange(len(rows)), rows.value_lengths().to_numpy())
    return row_indices, col_indices.astype(np.intp), values
