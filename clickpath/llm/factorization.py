"""A factorization machine for binary classification (Rendle, "Factorization Machines").

Each feature has a linear weight and a short vector of latent factors. Each pair of features in an
example adds the dot product of their factors to the score, so an interaction can contribute even
when neither feature does on its own.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from clickpath.llm import arrays

_INIT_SCALE = 0.02
_BATCH_EXAMPLES = 16


@dataclass(frozen=True)
class SparseExamples:
    """Sparse examples in CSR format. ``bounds`` holds the row offsets; no row may be empty."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def take(self, rows: np.ndarray) -> SparseExamples:
        """Select examples by row index, in the given order."""
        counts = self.bounds[rows + 1] - self.bounds[rows]
        indices = arrays.concat_ranges(self.bounds[rows], counts)
        return SparseExamples(
            self.features[indices], self.values[indices], np.append(0, counts.cumsum())
        )


def init_parameters(n_features: int, n_factors: int) -> np.ndarray:
    """Initialize one row per feature: a zero weight, then small random factors (fixed seed)."""
    parameters = np.random.default_rng(0).standard_normal(
        (n_features, 1 + n_factors), np.float32
    )
    parameters *= _INIT_SCALE
    parameters[:, 0] = 0
    return parameters


def predict(parameters: np.ndarray, examples: SparseExamples) -> np.ndarray:
    """Return the positive-class probability for each example."""
    return _forward(parameters, examples)[0]


def train(
    parameters: np.ndarray,
    examples: SparseExamples,
    labels: np.ndarray,
    epochs: int,
    learning_rate: float,
    l2_penalty: float,
) -> None:
    """Minimize L2-regularized logistic loss by mini-batch AdaGrad, updating parameters in place."""
    grad_sq_sums = np.ones_like(parameters)
    rng = np.random.default_rng(0)
    order = np.concatenate([rng.permutation(len(labels)) for _ in range(epochs)])
    for start in range(0, len(order), _BATCH_EXAMPLES):
        rows = order[start : start + _BATCH_EXAMPLES]
        feature_ids, gradient = _gradient(parameters, examples.take(rows), labels[rows])
        active_params = parameters.take(feature_ids, axis=0)
        gradient += l2_penalty * active_params
        sq_sums = grad_sq_sums[feature_ids] = (
            grad_sq_sums.take(feature_ids, axis=0) + gradient**2
        )
        parameters[feature_ids] = active_params - learning_rate * gradient / np.sqrt(
            sq_sums
        )


def _forward(
    parameters: np.ndarray, examples: SparseExamples
) -> tuple[np.ndarray, ...]:
    """Return the predicted probabilities, value-scaled parameters and their per-example sums.

    Pairwise interactions are computed in linear time as (squared sum - sum of squares) / 2.
    """
    scaled = parameters.take(examples.features, axis=0) * examples.values[:, None]
    starts = examples.bounds[:-1]
    sums = np.add.reduceat(scaled, starts)
    sq_sums = np.add.reduceat(
        np.einsum("ij,ij->i", scaled[:, 1:], scaled[:, 1:]), starts
    )
    logits = sums[:, 0] + ((sums[:, 1:] ** 2).sum(axis=1) - sq_sums) / 2
    return (1 + np.tanh(logits.astype(np.float64) / 2)) / 2, scaled, sums


def _gradient(
    parameters: np.ndarray, examples: SparseExamples, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the active feature ids and the loss gradient for each one's parameter row."""
    probs, scaled, sums = _forward(parameters, examples)
    counts = np.diff(examples.bounds)
    grads = sums.repeat(counts, axis=0) - scaled
    grads[:, 0] = 1
    grads *= ((probs - labels).astype(np.float32).repeat(counts) * examples.values)[
        :, None
    ]
    order = np.argsort(examples.features)
    starts = arrays.run_bounds(examples.features[order])[:-1]
    return examples.features[order[starts]], np.add.reduceat(
        grads.take(order, axis=0), starts
    )
