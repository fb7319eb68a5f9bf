"""A second-order factorisation machine for binary classification (Rendle, 2010)."""

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np

from panelfolio.llm.kernels.text_features import SparseRows

BATCH_ROWS = 64
EPOCHS = 4
# Small training sets run extra epochs to reach this many gradient steps.
MIN_STEPS = 200
WEIGHT_RATE, FACTOR_RATE = 0.15, 0.025
WEIGHT_DECAY, FACTOR_DECAY = 0.0005, 0.01
# Damps the first AdaGrad updates so that a rare word cannot overfit a single document's label.
INITIAL_ACCUMULATOR = 0.01

# A non-empty set of feature rows and their labels.
Examples = tuple[SparseRows, np.ndarray]


@dataclass(frozen=True)
class FactorisationMachine:
    """A bias, per-feature weights, and latent factors whose inner products model pairwise interactions."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls, rows: SparseRows, labels: np.ndarray, n_features: int, rank: int
    ) -> "FactorisationMachine":
        """Minimise the logistic loss with AdaGrad. With no training examples, the model always predicts 0.5."""
        return cls.fit_in_parts(
            lambda: [(rows, labels)] if len(labels) else [], n_features, rank
        )

    @classmethod
    def fit_in_parts(
        cls, read_chunks: Callable[[], Iterable[Examples]], n_features: int, rank: int
    ) -> "FactorisationMachine":
        """Like :meth:`fit`, but with one chunk in memory at a time. Each epoch calls ``read_chunks`` again."""
        is_seen = np.zeros(n_features, bool)
        n_rows = 0
        n_positive = 0
        n_batches = 0
        for rows, labels in read_chunks():
            is_seen[rows.features] = True
            n_rows = n_rows + len(labels)
            n_positive = n_positive + labels.sum()
            n_batches += math.ceil(len(labels) / BATCH_ROWS)
        rng = np.random.default_rng(0)
        params = np.zeros((n_features, 1 + rank), np.float32)
        model = cls(
            math.log((n_positive + 1) / (n_rows - n_positive + 1)),
            params[:, 0],
            params[:, 1:],
        )
        if not n_rows:
            return model
        model.factors[is_seen] = rng.normal(0, 0.01, (is_seen.sum(), rank))
        accumulators = np.full_like(params, INITIAL_ACCUMULATOR)
        learning_rates = np.array([WEIGHT_RATE] + [FACTOR_RATE] * rank)
        decays = np.array([WEIGHT_DECAY] + [FACTOR_DECAY] * rank)
        n_epochs = max(EPOCHS, math.ceil(MIN_STEPS / n_batches))
        for rows, labels in (chunk for _ in range(n_epochs) for chunk in read_chunks()):
            for batch in np.array_split(
                rng.permutation(len(labels)), math.ceil(len(labels) / BATCH_ROWS)
            ):
                feature_ids, gradient = model.gradient(rows.take(batch), labels[batch])
                gradient += decays * params[feature_ids]
                accumulators[feature_ids] += gradient**2
                params[feature_ids] -= (
                    learning_rates * gradient / np.sqrt(accumulators[feature_ids])
                )
        return cls(model.bias, model.weights.copy(), model.factors.copy())

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return the predicted probability of the positive class for each row."""
        return self._forward(rows)[0]

    def gradient(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the active feature ids and the mean loss gradient for each: weight first, then factors."""
        probabilities, sums, terms = self._forward(rows)
        weight_grads = (
            np.repeat((probabilities - labels) / len(labels), rows.lengths)
            * rows.values
        )
        columns = [
            weight_grads,
            *((np.repeat(sums, rows.lengths, axis=0) - terms).T * weight_grads),
        ]
        feature_ids, inverse = np.unique(rows.features, return_inverse=True)
        return feature_ids, np.stack(
            [np.bincount(inverse, column) for column in columns], axis=1
        )

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the forward pass, summing interactions in linear time as (squared sum - sum of squares) / 2."""
        terms = self.factors.take(rows.features, axis=0) * rows.values[:, None].astype(
            np.float64
        )
        sums = np.add.reduceat(terms, rows.starts)
        squares = np.add.reduceat(np.einsum("ij,ij->i", terms, terms), rows.starts)
        linear = np.add.reduceat(
            self.weights[rows.features] * rows.values, rows.starts, dtype=np.float64
        )
        logits = self.bias + linear + ((sums * sums).sum(axis=1) - squares) / 2
        return (1 + np.tanh(logits / 2)) / 2, sums, terms
