"""A hidden Markov model with the scaled forward and backward recursions of Rabiner (1989).

Sequences are batched, so each time step is one small matrix product for the whole batch. Long
sequences are split into segments that are batched in the same way. The result is still exact,
because the boundary conditions are first computed from products of the segments' transfer matrices.
"""

import itertools
from dataclasses import dataclass

import numpy as np

from pulsefold.llm.batches import lengths_to_offsets, lengths_to_segment_ids, ranges

_SEGMENT = 4096
_RESCALE_INTERVAL = 8


class PackedSequences:
    """A batch of non-empty sequences, split into segments and stored in time-major order.

    Each segment occupies one lane, its position within a time step. Non-final segments come first,
    followed by the rest in descending order of length. `cuts` holds the pair of lanes at each
    segment boundary.
    """

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray):
        segment_counts = -(-lengths // _SEGMENT)
        sequence_ids = lengths_to_segment_ids(segment_counts)
        segment_starts = ranges(0, segment_counts) * _SEGMENT
        remaining = lengths[sequence_ids] - segment_starts
        segment_lengths = np.minimum(remaining, _SEGMENT)
        order = np.argsort(-remaining, kind="stable")
        lane_ids = np.argsort(order)
        time_steps = ranges(0, segment_lengths)
        step_offsets = lengths_to_offsets(np.bincount(time_steps))

        self.steps = list(
            itertools.starmap(slice, itertools.pairwise(step_offsets.tolist()))
        )
        self.symbols = np.empty(len(symbols), np.intp)
        self.symbols[
            step_offsets[time_steps] + np.repeat(lane_ids, segment_lengths)
        ] = symbols
        self.lanes = len(lane_ids)
        self.first_lanes = lane_ids[segment_starts == 0]
        self.cuts = [
            (lane_ids[i - 1], lane_ids[i]) for i in np.flatnonzero(segment_starts)
        ]
        self._sequence_of_lane = sequence_ids[order]
        self.widths = np.diff(step_offsets)

    def sum_per_sequence(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` per sequence. They must have the same layout as `symbols`."""
        return np.bincount(
            self._sequence_of_lane, np.bincount(ranges(0, self.widths), values)
        )


@dataclass(frozen=True)
class HiddenMarkovModel:
    """HMM probabilities: `start[state]`, `transition[state, next]`, `emission[symbol, state]`."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def initial(
        cls, unigram: np.ndarray, states: int, seed: int
    ) -> "HiddenMarkovModel":
        """Initialize a model with randomly perturbed `unigram` emissions and sticky transitions.

        Sticky states specialise in a language or a topic within a few iterations.
        """
        noise = np.random.default_rng(seed).lognormal(
            sigma=0.5, size=(len(unigram), states)
        )
        emission = unigram[:, None] * noise
        transition = 0.99 * np.eye(states) + 0.01 / states
        return cls(
            np.full(states, 1 / states), transition, emission / emission.sum(axis=0)
        )

    @classmethod
    def from_counts(cls, counts: np.ndarray, prior: np.ndarray) -> "HiddenMarkovModel":
        """Re-estimate from summed `expected_counts`, adding `prior` pseudocounts per symbol."""
        n_states = counts.shape[1]
        state_probs = counts[: n_states + 1] + 1 / n_states
        state_probs /= state_probs.sum(axis=1, keepdims=True)
        emission = counts[n_states + 1 :] + prior[:, None] / n_states
        return cls(state_probs[0], state_probs[1:], emission / emission.sum(axis=0))

    def log10_likelihoods(self, sequences: PackedSequences) -> np.ndarray:
        """Return the log10 likelihood of each sequence, marginalized over all state paths."""
        start_probs, _ = self._at_cuts(sequences)
        _, scales = self._forward(sequences, start_probs)
        return sequences.sum_per_sequence(np.log10(scales[:, 0]))

    def expected_counts(self, sequences: PackedSequences) -> np.ndarray:
        """Return the expected counts for `start`, `transition` and `emission`, stacked as rows."""
        start_probs, weighted_beta = self._at_cuts(sequences)
        state_probs, scales = self._forward(sequences, start_probs)
        transition_weights = np.zeros_like(self.transition)
        transition_transposed = np.ascontiguousarray(self.transition.T)
        for step in reversed(sequences.steps):
            alpha = state_probs[step.start : step.start + len(weighted_beta)]
            transition_weights += alpha.T.dot(weighted_beta)
            beta = weighted_beta.dot(transition_transposed)
            alpha *= beta
            weighted_beta = self.emission.take(sequences.symbols[step], axis=0)
            weighted_beta /= scales[step]
            weighted_beta[: len(beta)] *= beta
        emission_counts = [
            np.bincount(sequences.symbols, posterior, len(self.emission))
            for posterior in state_probs.T
        ]
        start_counts = state_probs[sequences.first_lanes].sum(axis=0)
        return np.vstack(
            [
                start_counts,
                transition_weights * self.transition,
                np.column_stack(emission_counts),
            ]
        )

    def _forward(
        self, sequences: PackedSequences, prior_probs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the filtered state distribution and conditional probability for each symbol."""
        alphas = self.emission.take(sequences.symbols, axis=0)
        scales = np.empty((len(alphas), 1))
        ones = np.ones((len(self.start), 1))
        for step in sequences.steps:
            alpha = alphas[step]
            alpha *= prior_probs[: len(alpha)]
            alpha /= alpha.dot(ones, out=scales[step])
            prior_probs = alpha.dot(self.transition)
        return alphas, scales

    def _at_cuts(self, sequences: PackedSequences) -> tuple[np.ndarray, np.ndarray]:
        """Return start distributions for all segments and backward messages for non-final ones.

        A backward message is the scaled probability of the rest of the sequence, given the first
        state after the segment boundary.
        """
        start_probs = np.tile(self.start, (sequences.lanes, 1))
        weighted_beta = np.ones_like(start_probs)
        transfer = self._transfer_matrices(sequences) if sequences.cuts else {}
        for prev_lane, next_lane in sequences.cuts:
            forward_message = start_probs[prev_lane] @ transfer[prev_lane]
            start_probs[next_lane] = forward_message / forward_message.sum()
        for prev_lane, next_lane in reversed(sequences.cuts):
            backward_message = transfer[next_lane] @ weighted_beta[next_lane]
            weighted_beta[prev_lane] = backward_message / (
                start_probs[next_lane] @ backward_message
            )
        return start_probs, weighted_beta[: len(sequences.cuts)]

    def _transfer_matrices(self, sequences: PackedSequences) -> dict[int, np.ndarray]:
        """Return path weights, by first state and following state, for each lane at a boundary."""
        lanes = np.unique(sequences.cuts)
        n_states = len(self.start)
        matrices = np.tile(np.eye(n_states), (len(lanes), 1, 1))
        active_counts = lanes.searchsorted(sequences.widths).tolist()
        for step_idx, (step, n_active) in enumerate(
            zip(sequences.steps, active_counts)
        ):
            emission_probs = self.emission.take(
                sequences.symbols[step].take(lanes[:n_active]), axis=0
            )
            weighted = (matrices[:n_active] * emission_probs[:, None]).reshape(
                -1, n_states
            )
            weighted.dot(self.transition, out=matrices[:n_active].reshape(-1, n_states))
            if step_idx % _RESCALE_INTERVAL == 0:
                matrices /= matrices.sum(axis=(1, 2), keepdims=True)
        return dict(zip(lanes, matrices))
