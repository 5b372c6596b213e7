"""Forward and forward-backward algorithms for hidden Markov models, vectorized over sequences.

Sequences are sorted by descending length, so the active sequences at any step form a leading slice
and each step is one matrix product. Probabilities are rescaled at every step to prevent underflow.
See Rabiner, "A Tutorial on Hidden Markov Models" (1989).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from sectorcast.llm import ragged


@dataclass(frozen=True)
class HiddenMarkovModel:
    """HMM parameters or expected counts, with one column per state.

    ``entry`` holds the initial state distributions: one row for the start of a sequence, and one
    for a training segment that starts mid-sequence. ``transition`` has one row per previous state,
    and ``emission`` has one row per symbol.
    """

    entry: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    def stacked(self) -> np.ndarray:
        """Stack the three matrices vertically into one."""
        return np.vstack([self.entry, self.transition, self.emission])

    @staticmethod
    def from_stacked(matrix: np.ndarray) -> HiddenMarkovModel:
        return HiddenMarkovModel(*np.split(matrix, [2, 2 + matrix.shape[1]]))


def initialize_model(
    symbol_counts: np.ndarray, num_states: int, seed: int = 0
) -> HiddenMarkovModel:
    """Initialize a model with randomly perturbed symbol frequencies and sticky transitions.

    High self-transition probabilities let states specialise in languages and text types within a
    few iterations.
    """
    noise = np.random.default_rng(seed).lognormal(
        sigma=0.7, size=(len(symbol_counts), num_states)
    )
    emission = (symbol_counts[:, None] + 1) * noise
    transition = 0.95 * np.eye(num_states) + 0.05 / num_states
    entry = np.full((2, num_states), 1 / num_states)
    return HiddenMarkovModel(entry, transition, emission / emission.sum(0))


def reestimate(counts: HiddenMarkovModel) -> HiddenMarkovModel:
    """Normalize expected counts into a model (M-step), smoothing with one pseudocount per row."""
    occupancy = counts.emission.sum(0) + 1
    entry, transition, emission = (
        matrix + occupancy / occupancy.sum()
        for matrix in (counts.entry, counts.transition, counts.emission)
    )
    return HiddenMarkovModel(
        entry / entry.sum(1, keepdims=True),
        transition / transition.sum(1, keepdims=True),
        emission / emission.sum(0),
    )


def compute_log10_likelihoods(
    model: HiddenMarkovModel, symbols: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Compute the exact log10 likelihood of each full sequence with the forward algorithm."""
    order, active_counts = _order_by_length_desc(np.diff(bounds))
    starts = bounds[order]
    log_likelihoods = np.zeros(len(order))
    predicted = np.tile(model.entry[0], (len(order), 1))
    ones = np.ones(len(model.transition))
    for step, num_active in enumerate(active_counts.tolist()):
        alpha = model.emission.take(symbols[starts[:num_active] + step], axis=0)
        alpha *= predicted[:num_active]
        scale = alpha @ ones
        log_likelihoods[:num_active] += np.log10(scale)
        alpha /= scale[:, None]
        predicted = alpha @ model.transition
    return log_likelihoods[np.argsort(order)]


def compute_expected_counts(
    model: HiddenMarkovModel, symbols: np.ndarray, bounds: np.ndarray, segment_len: int
) -> HiddenMarkovModel:
    """Compute Baum-Welch expected counts (E-step) in segments of up to ``segment_len`` symbols."""
    num_segments = -(-np.diff(bounds) // segment_len)
    seq_idx = ragged.parent_indices(num_segments)
    segment_idx = ragged.concat_ranges(np.zeros_like(num_segments), num_segments)
    starts = bounds[seq_idx] + segment_idx * segment_len
    order, active_counts = _order_by_length_desc(
        np.minimum(bounds[seq_idx + 1] - starts, segment_len)
    )
    starts, is_continuation = starts[order], (segment_idx[order] > 0).astype(np.intp)
    step_symbols = [
        symbols[starts[:num_active] + step]
        for step, num_active in enumerate(active_counts)
    ]
    step_symbols, offsets = np.concatenate(step_symbols).astype(
        np.intp
    ), ragged.lengths_to_bounds(active_counts)
    step_slices = [slice(*pair) for pair in zip(offsets.tolist(), offsets[1:].tolist())]

    # Use one row per state here so that every operation runs on long contiguous vectors.
    transition = model.transition.astype(np.float32)
    likelihoods = np.ascontiguousarray(model.emission.T, np.float32).take(
        step_symbols, axis=1
    )
    posteriors = np.empty_like(likelihoods)
    predicted = model.entry.T.astype(np.float32)[:, is_continuation]
    for step_slice, num_active in zip(step_slices, active_counts):
        alpha = np.multiply(
            predicted[:, :num_active],
            likelihoods[:, step_slice],
            out=posteriors[:, step_slice],
        )
        inv_scale = 1 / alpha.sum(0)
        alpha *= inv_scale
        likelihoods[:, step_slice] *= inv_scale
        predicted = transition.T @ alpha

    transition_weights = np.zeros(transition.shape)
    for step in range(len(step_slices) - 1, 0, -1):
        weighted_beta = likelihoods[:, step_slices[step]]
        prev_slice = slice(offsets[step - 1], offsets[step - 1] + active_counts[step])
        transition_weights += posteriors[:, prev_slice] @ weighted_beta.T
        beta = transition @ weighted_beta
        posteriors[:, prev_slice] *= beta
        likelihoods[:, prev_slice] *= beta

    entry = [
        np.bincount(is_continuation, posterior[step_slices[0]], 2)
        for posterior in posteriors
    ]
    emission = [
        np.bincount(step_symbols, posterior, len(model.emission))
        for posterior in posteriors
    ]
    return HiddenMarkovModel(
        np.transpose(entry), transition_weights * transition, np.transpose(emission)
    )


def viterbi_decode(
    log_start: np.ndarray, log_transition: np.ndarray, log_emissions: np.ndarray
) -> list[int]:
    """Return the most likely state path from log probabilities. Ties go to the lowest state index."""
    scores = log_start + log_emissions[0]
    backpointers = []
    for log_emission in log_emissions[1:]:
        candidates = scores[:, None] + log_transition
        backpointers.append(candidates.argmax(0))
        scores = candidates.max(0) + log_emission
    path = [int(scores.argmax())]
    for prev_states in reversed(backpointers):
        path.append(int(prev_states[path[-1]]))
    return path[::-1]


def _order_by_length_desc(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sequence indices by descending length, and the number of active sequences per step."""
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    return np.argsort(-lengths, kind="stable"), active_counts
