"""The scaled forward-backward algorithm, vectorised over a batch of sequences.

Weights need not be probabilities, so this supports both hidden Markov models and linear-chain CRFs.
Arrays have shape (n_states, n_items), so every operation runs along the long axis.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from termtrail.llm.batches import lengths_to_offsets


class PackedSequences:
    """Sequences packed in time-major order, longest first, so each time step is a contiguous array slice.

    ``items`` holds each packed item's index in the concatenated input, and ``owners`` holds its sequence index.
    """

    def __init__(self, lengths: np.ndarray) -> None:
        self.n_sequences = len(lengths)
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        self._bounds = lengths_to_offsets(batch_sizes)
        step = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
        self.owners = np.argsort(-lengths, kind="stable")[
            np.arange(len(step)) - self._bounds[step]
        ]
        self.items = lengths_to_offsets(lengths)[self.owners] + step

    def steps(self) -> Iterator[slice]:
        return (slice(start, end) for start, end in pairwise(memoryview(self._bounds)))

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum packed values by sequence."""
        return np.bincount(self.owners, values, self.n_sequences).astype(np.float64)


class Posteriors(NamedTuple):
    """State posteriors per packed item, expected start and transition counts, and log weights per sequence."""

    states: np.ndarray
    starts: np.ndarray
    moves: np.ndarray
    log_weights: np.ndarray


def log_weights(
    sequences: PackedSequences,
    initial: np.ndarray,
    transition: np.ndarray,
    emission_fn: Callable[[slice], np.ndarray],
) -> np.ndarray:
    """Return the natural log of each sequence's total path weight, keeping one time step in memory at a time."""
    scales = np.empty(len(sequences.items))
    for step, _, scale in _forward_pass(sequences, initial, transition, emission_fn):
        scales[step] = scale
    return sequences.totals(np.log(scales))


def compute_posteriors(
    sequences: PackedSequences,
    initial: np.ndarray,
    transition: np.ndarray,
    emissions: np.ndarray,
) -> Posteriors:
    """Run the forward-backward algorithm on packed ``emissions``."""
    state_probs = np.empty_like(emissions)
    scales = np.empty_like(emissions[0])
    for step, alpha, scale in _forward_pass(
        sequences, initial, transition, lambda step: emissions[:, step]
    ):
        state_probs[:, step], scales[step] = alpha, scale
    transition_sums = np.zeros(transition.shape)
    scaled_emissions = emissions / scales
    step = slice(0)
    weighted_beta = scaled_emissions[:, step]
    for step in reversed(list(sequences.steps())):
        n_continuing = weighted_beta.shape[1]
        forward = state_probs[:, step][:, :n_continuing]
        backward = transition @ weighted_beta
        transition_sums += forward @ weighted_beta.T
        forward *= backward
        weighted_beta = scaled_emissions[:, step]
        weighted_beta[:, :n_continuing] *= backward
    return Posteriors(
        state_probs,
        state_probs[:, step].sum(axis=1),
        transition_sums * transition,
        sequences.totals(np.log(scales)),
    )


def _forward_pass(
    sequences: PackedSequences,
    initial: np.ndarray,
    transition: np.ndarray,
    emission_fn: Callable[[slice], np.ndarray],
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each time step's slice, forward weights normalised to sum to 1, and scaling factors."""
    predicted = initial[:, None]
    sum_states = np.ones_like(initial).dot
    apply_transition = transition.T.dot
    for step in sequences.steps():
        alpha = predicted[:, : step.stop - step.start] * emission_fn(step)
        scale = sum_states(alpha)
        alpha /= scale
        yield step, alpha, scale
        predicted = apply_transition(alpha)
