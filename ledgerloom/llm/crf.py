"""Batched inference and optimization for a linear-chain conditional random field (CRF).

Tokens are packed in time-major order: the first token of every sequence, longest sequence first,
then the second token of each, and so on. One array operation advances all sequences by a time step.
Emission scores are matrices with a row per label and a column per token, and ``transitions[i, j]``
is the score of label j following label i.
"""

from collections import deque
from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np

_LBFGS_HISTORY_SIZE = 10

# Training stops when the relative improvement in the objective falls below this threshold.
_TOLERANCE = 1e-3


class Chains(NamedTuple):
    """The packed, time-major layout of a batch of sequences.

    ``token`` maps each column to its original token index; ``steps`` has a column slice per step.
    """

    token: np.ndarray
    steps: list[slice]

    @classmethod
    def of(cls, is_start: np.ndarray) -> "Chains":
        """Build the layout from a mask marking the first token of each sequence."""
        starts = np.flatnonzero(is_start)
        lengths = np.diff(starts, append=len(is_start))
        starts = starts[np.argsort(-lengths, kind="stable")]
        batch_sizes = len(starts) - np.cumsum(np.bincount(lengths))[:-1]
        offsets = np.r_[0, np.cumsum(batch_sizes)]
        time_steps = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
        token_indices = (
            starts[np.arange(len(is_start)) - offsets[time_steps]] + time_steps
        )
        return cls(token_indices, [slice(*pair) for pair in pairwise(offsets.tolist())])

    def links(self) -> list[tuple[slice, slice]]:
        """Return aligned (previous, current) column slices for each time step after the first."""
        return [
            (slice(prev.start, prev.start + curr.stop - curr.start), curr)
            for prev, curr in pairwise(self.steps)
        ]


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, chains: Chains
) -> np.ndarray:
    """Return each column's label on its sequence's best path. Ties resolve to the lower label."""
    # Path scores grow with sequence length, so float32 could not distinguish close paths.
    path_scores = emissions.astype(np.float64)
    step_pairs = chains.links()
    for prev, curr in step_pairs:
        path_scores[:, curr] += (
            path_scores[:, None, prev] + transitions[:, :, None]
        ).max(axis=0)
    labels = np.empty(path_scores.shape[1], np.intp)
    for prev, curr in reversed(step_pairs):
        labels[curr] = path_scores[:, curr].argmax(axis=0)
        path_scores[:, prev] += transitions[:, labels[curr]]
    for first_step in chains.steps[:1]:
        labels[first_step] = path_scores[:, first_step].argmax(axis=0)
    return labels


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, chains: Chains
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the total log partition function, label marginals and expected transition counts."""
    max_scores = emissions.max(axis=0)
    transition_weights = np.exp(transitions)
    step_pairs = chains.links()
    emission_weights = np.exp(emissions - max_scores)
    scales = emission_weights.sum(axis=0)
    forward = emission_weights / scales
    backward = np.ones_like(emission_weights)
    for prev, curr in step_pairs:
        unnormalized = (
            transition_weights.T @ forward[:, prev] * emission_weights[:, curr]
        )
        scales[curr] = unnormalized.sum(axis=0)
        forward[:, curr] = unnormalized / scales[curr]
    expected_counts = np.zeros_like(transition_weights)
    for prev, curr in reversed(step_pairs):
        weighted_backward = emission_weights[:, curr] * backward[:, curr] / scales[curr]
        expected_counts += forward[:, prev] @ weighted_backward.T * transition_weights
        backward[:, prev] = transition_weights @ weighted_backward
    return (max_scores + np.log(scales)).sum(), forward * backward, expected_counts


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Run L-BFGS from ``params`` on a convex ``objective`` that returns (loss, gradient)."""
    (loss, gradient), history = objective(params), deque(maxlen=_LBFGS_HISTORY_SIZE)
    while True:
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 2
        if loss - trial[0] <= _TOLERANCE * loss:
            return params + step
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ gradient / (step @ grad_diff))
        gradient = gradient - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    gradient *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        gradient += (alphas.pop() - grad_diff @ gradient / (step @ grad_diff)) * step
    return gradient
