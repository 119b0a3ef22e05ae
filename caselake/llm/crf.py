"""Batched forward-backward algorithm for a linear-chain conditional random field (CRF).

Sequences are sorted by length and packed in time-major order: all first words, then all second words, and so on.
Each time step is then a single small matrix product over all sequences that are still active.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from caselake.llm.arrays import expand_ranges, lengths_to_offsets

# Clip label scores to this many nats below each word's maximum, to keep every product within float32 range.
MAX_SCORE_MAGNITUDE = 30


class ForwardBackward:
    """CRF posterior for a batch of concatenated sequences.

    Args:
        emission_scores: Score matrix with one row per distinct word and one column per label.
        word_ids: The concatenated sequences, as row indices into ``emission_scores``.
        lengths: The number of words in each sequence.
        transitions: Transition scores from the current label (row) to the next label (column).
    """

    def __init__(
        self,
        emission_scores: np.ndarray,
        word_ids: np.ndarray,
        lengths: np.ndarray,
        transitions: np.ndarray,
    ):
        rank = np.argsort(np.argsort(-lengths, kind="stable"))
        step_starts = lengths_to_offsets(
            len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        )
        self._step_starts = step_starts.tolist()
        self._places = step_starts[
            expand_ranges(np.zeros_like(lengths), lengths)
        ] + np.repeat(rank, lengths)
        packed_ids = np.empty_like(word_ids)
        packed_ids[self._places] = word_ids
        self._moves = _potentials(transitions.reshape(1, -1)).reshape(transitions.shape)
        self._potentials = _potentials(emission_scores).take(packed_ids, axis=0)
        # Both messages include the word's emission potential and are normalized to sum to 1 at every step.
        self._forward, self._backward = self._potentials.copy(), self._potentials.copy()
        links = list(self._links())
        _propagate(self._forward, links, self._moves)
        _propagate(
            self._backward,
            (link[::-1] for link in reversed(links)),
            self._moves.T.copy(),
        )

    def marginals(self) -> np.ndarray:
        """Return the marginal label probabilities for each word, in input order."""
        joint = self._backward / self._potentials
        joint *= self._forward
        joint /= _row_sums(joint)
        return joint.take(self._places, axis=0)

    def expected_transitions(self) -> np.ndarray:
        """Return the expected transition count for each pair of labels."""
        total = np.zeros(self._moves.shape)
        for source, target in self._links():
            forward = self._forward[source]
            backward = self._backward[target]
            total += (
                forward / _row_sums(forward @ self._moves * backward)
            ).T @ backward
        return total * self._moves

    def _links(self) -> Iterator[tuple[slice, slice]]:
        """Yield a pair of slices per time step: the words that have a successor, and their successors."""
        for prev_start, (start, end) in zip(
            self._step_starts, pairwise(self._step_starts[1:])
        ):
            yield slice(prev_start, prev_start + end - start), slice(start, end)


def _potentials(scores: np.ndarray) -> np.ndarray:
    return np.exp(
        np.maximum(scores - scores.max(1, keepdims=True), -MAX_SCORE_MAGNITUDE),
        dtype=np.float32,
    )


def _row_sums(matrix: np.ndarray) -> np.ndarray:
    return matrix @ np.ones((matrix.shape[1], 1), matrix.dtype)


def _propagate(
    messages: np.ndarray,
    links: Iterator[tuple[slice, slice]],
    transition_potentials: np.ndarray,
) -> None:
    ones = np.ones_like(transition_potentials)
    for source, target in links:
        step_messages = messages[target]
        step_messages *= messages[source].dot(transition_potentials)
        step_messages /= step_messages.dot(ones)
