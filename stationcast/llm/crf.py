"""A linear-chain conditional random field with the labels bad (0) and good (1), vectorized over many chains."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# Log-odds are clipped to this magnitude, which keeps every product of potentials positive.
MAX_LOG_ODDS = 60.0


def _compute_messages(potentials: np.ndarray, max_length: int) -> np.ndarray:
    """Return the normalized column sums of the prefix products of 2 x 2 x n matrices, using recursive doubling."""
    products, stride = potentials.copy(), 1
    while stride < max_length:
        left = products[:, :, :-stride]
        right = products[:, :, stride:]
        combined = left[:, :1] * right[:1] + left[:, 1:] * right[1:]
        products[:, :, stride:] = combined / combined.sum(axis=(0, 1))
        stride *= 2
    return products.sum(axis=0) / products.sum(axis=(0, 1))


def forward_backward(
    log_odds: np.ndarray, transitions: np.ndarray, is_first: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return pairwise marginals indexed by (previous label, label, position), and the total log partition function.

    ``log_odds`` is the emission score of the good label at each position. Chains are concatenated, with ``is_first``
    marking the start of each. No transition is scored there, which makes the chains independent.
    """
    max_length = np.diff(np.flatnonzero(is_first), append=len(log_odds)).max()
    potentials = np.where(
        is_first,
        1.0,
        np.exp(np.clip(transitions, -MAX_LOG_ODDS, MAX_LOG_ODDS))[:, :, None],
    )
    potentials[:, 1] *= np.exp(np.clip(log_odds, -MAX_LOG_ODDS, MAX_LOG_ODDS))
    uniform = np.full((2, 1), 0.5)
    forward = np.hstack([uniform, _compute_messages(potentials, max_length)[:, :-1]])
    reversed_potentials = potentials.transpose(1, 0, 2)[:, :, ::-1]
    backward = np.hstack(
        [_compute_messages(reversed_potentials, max_length)[:, -2::-1], uniform]
    )
    forward_scores = forward[:, None] * potentials
    joint = forward_scores * backward
    return joint / joint.sum(axis=(0, 1)), float(
        np.log(forward_scores.sum(axis=(0, 1))).sum()
    )


def _minimize_bfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    num_params: int,
    max_iter: int,
) -> np.ndarray:
    """Minimize ``objective`` using BFGS with a backtracking line search, starting from zero."""
    x = np.zeros(num_params)
    inv_hessian = np.eye(num_params)
    value, gradient = objective(x)
    for _ in range(max_iter):
        step = -inv_hessian @ gradient
        while (trial := objective(x + step))[
            0
        ] > value + 1e-4 * gradient @ step and np.abs(step).max() > 1e-9:
            step /= 2
        grad_delta = trial[1] - gradient
        x, (value, gradient) = x + step, trial
        if np.abs(gradient).max() < 1e-5 or grad_delta @ step <= 0:
            break
        projection = np.eye(num_params) - np.outer(step, grad_delta) / (
            grad_delta @ step
        )
        inv_hessian = projection @ inv_hessian @ projection.T + np.outer(step, step) / (
            grad_delta @ step
        )
    return x


@dataclass(frozen=True)
class LinearChainCRF:
    weights: np.ndarray
    bias: float
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        is_first: np.ndarray,
        penalty: float,
        max_iter: int = 150,
    ) -> LinearChainCRF:
        """Maximize the conditional log-likelihood minus the L2 term, ``penalty / 2`` times the squared parameters."""
        mean = features.mean(axis=0, dtype=float)
        std = np.maximum(features.std(axis=0, dtype=float), 0.05)
        design = np.column_stack([(features - mean) / std, np.ones(len(labels))])
        has_previous = ~is_first
        transition_counts = np.bincount(
            (2 * np.roll(labels, 1) + labels)[has_previous], minlength=4
        )

        def loss(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            log_odds = np.clip(design @ parameters[4:], -MAX_LOG_ODDS, MAX_LOG_ODDS)
            transitions = parameters[:4]
            joint, log_partition = forward_backward(
                log_odds, transitions.reshape(2, 2), is_first
            )
            nll = log_partition - log_odds @ labels - transitions @ transition_counts
            nll_gradients = (joint @ has_previous).ravel() - transition_counts, (
                joint[:, 1].sum(axis=0) - labels
            ) @ design
            gradient = np.concatenate(nll_gradients) + penalty * parameters
            return (nll + penalty / 2 * parameters @ parameters) / len(
                labels
            ), gradient / len(labels)

        fitted = _minimize_bfgs(loss, 4 + design.shape[1], max_iter)
        weights = fitted[4:-1] / std
        return cls(
            weights, float(fitted[-1] - weights @ mean), fitted[:4].reshape(2, 2)
        )

    def marginals(self, features: np.ndarray, is_first: np.ndarray) -> np.ndarray:
        """Return the marginal probability of the good label at each position, given its whole chain."""
        if not len(features):
            return np.empty(0)
        joint, _ = forward_backward(
            features @ self.weights + self.bias, self.transitions, is_first
        )
        return joint[:, 1].sum(axis=0)
