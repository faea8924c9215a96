"""Linear-chain conditional random field (CRF) with binary labels 0 and 1.

See Lafferty, McCallum and Pereira, "Conditional random fields" (2001). A label sequence scores
``features[i] @ weights`` for each item labelled 1, plus ``transitions[p, q]`` for each transition
from label ``p`` to ``q``. Sequences are concatenated into one array and processed as a batch.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class LinearChainCRF:
    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each item's marginal probability of label 1, given its full sequence."""
        # Unlike a matrix product, this rounds identically regardless of a row's position in the batch.
        emissions = (features * self.weights).sum(axis=1)
        forward, backward = _forward_backward(emissions, self.transitions, lengths)
        return _sigmoid(forward + backward)


def fit(
    features: np.ndarray, labels: np.ndarray, lengths: np.ndarray, penalty: float = 1.0
) -> LinearChainCRF:
    """Fit a CRF to ``labels`` by maximum likelihood, with an L2 ``penalty`` on its parameters."""

    def build_model(parameters: np.ndarray) -> LinearChainCRF:
        return LinearChainCRF(parameters[4:], parameters[:4].reshape(2, 2))

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = loss_and_gradient(
            build_model(parameters), features, labels, lengths
        )
        return (
            loss + penalty * parameters @ parameters / 2,
            gradient + penalty * parameters,
        )

    return build_model(_minimise_lbfgs(objective, np.zeros(4 + features.shape[1])))


def loss_and_gradient(
    model: LinearChainCRF, features: np.ndarray, labels: np.ndarray, lengths: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the negative log-likelihood and its gradient (transitions first, then weights)."""
    transitions = model.transitions
    emissions = features @ model.weights
    forward, backward = _forward_backward(emissions, transitions, lengths)
    last_idx = np.cumsum(lengths[lengths > 0]) - 1
    prev_idx = np.delete(np.arange(len(labels)), last_idx)
    next_idx = prev_idx + 1

    log_partition = np.logaddexp(0, forward[last_idx]).sum()
    log_partition += np.logaddexp(
        transitions[0, 0], transitions[1, 0] + forward[prev_idx]
    ).sum()
    observed_counts = np.bincount(2 * labels[prev_idx] + labels[next_idx], minlength=4)
    loss = log_partition - emissions @ labels - transitions.ravel() @ observed_counts

    pair_scores = transitions.ravel() + np.outer(forward[prev_idx], [0, 0, 1, 1])
    pair_scores += np.outer((emissions + backward)[next_idx], [0, 1, 0, 1])
    pair_scores = np.exp(pair_scores - pair_scores.max(axis=1, keepdims=True))
    expected_counts = (pair_scores / pair_scores.sum(axis=1, keepdims=True)).sum(axis=0)
    weight_gradient = (_sigmoid(forward + backward) - labels) @ features
    return loss, np.concatenate([expected_counts - observed_counts, weight_gradient])


def _forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return forward and backward log-odds of label 1. Only forward includes the current item."""

    def propagate(log_odds: np.ndarray, scores: np.ndarray) -> np.ndarray:
        positive_score = np.logaddexp(scores[0, 1], scores[1, 1] + log_odds)
        return positive_score - np.logaddexp(scores[0, 0], scores[1, 0] + log_odds)

    forward = emissions.astype(float)
    backward = np.zeros(len(emissions))
    fwd_idx = np.cumsum(lengths) - lengths
    bwd_idx = np.cumsum(lengths) - 1
    for step in range(1, lengths.max(initial=0)):
        active = lengths > step
        lengths = lengths[active]
        fwd_idx = fwd_idx[active] + 1
        bwd_idx = bwd_idx[active] - 1
        forward[fwd_idx] += propagate(forward[fwd_idx - 1], transitions)
        backward[bwd_idx] = propagate(
            emissions[bwd_idx + 1] + backward[bwd_idx + 1], transitions.T
        )
    return forward, backward


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    point: np.ndarray,
    max_steps: int = 100,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Minimise a strictly convex ``objective`` using L-BFGS with a backtracking line search."""
    history = deque(maxlen=20)
    value, gradient = objective(point)
    for _ in range(max_steps):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction *= step @ grad_diff / (grad_diff @ grad_diff)
        else:
            direction /= 1 + np.linalg.norm(gradient)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = (
                direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
            )

        if -gradient @ direction <= tolerance * (1 + value):
            break
        while (trial := objective(point + direction))[
            0
        ] > value + 1e-4 * gradient @ direction:
            direction /= 2
        history.append((direction, trial[1] - gradient))
        point, (value, gradient) = point + direction, trial
    return point
