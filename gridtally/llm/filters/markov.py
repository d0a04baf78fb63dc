"""A discrete hidden Markov model, with the algorithms of Rabiner (1989) vectorised over sequences.

Sequences are sorted by length and processed as a batch, so each time step is one matrix product.
Arrays have one row per hidden state.
"""

import math
from dataclasses import dataclass

import numpy as np

from gridtally.llm.core.ragged import lengths_to_offsets, concat_ranges

# Start types: a sequence starts either at the beginning of a text or partway through it.
OPENING, RESUMING = 0, 1
_NUM_NEIGHBOUR_CLASSES = 32
_CLUSTERING_STEPS = 20
# Below this batch size, per-step overhead dominates, so remaining sequences are scored one by one.
_MIN_BATCH_SEQUENCES = 16


@dataclass(frozen=True)
class HiddenMarkovModel:
    """Initial, transition and emission probabilities of an HMM.

    Indexed as ``initial[start_type, state]``, ``moves[state, next]`` and ``emits[state, symbol]``.
    """

    initial: np.ndarray
    moves: np.ndarray
    emits: np.ndarray

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each sequence's log10 likelihood, computed with the scaled forward algorithm."""
        order, batch_sizes = _sort_by_length_desc(np.diff(offsets))
        starts = offsets[order]
        log_probs = np.zeros(len(order))
        state_probs = np.repeat(self.initial[OPENING][:, None], len(order), axis=1)
        large_batch_sizes = batch_sizes[batch_sizes >= _MIN_BATCH_SEQUENCES].tolist()
        for step, batch_size in enumerate(large_batch_sizes):
            joint = state_probs[:, :batch_size] * self.emits.take(
                symbols[starts[:batch_size] + step], axis=1
            )
            scale = joint.sum(axis=0)
            log_probs[:batch_size] += np.log10(scale)
            state_probs = self.moves.T @ (joint / scale)
        tail_starts = starts + len(large_batch_sizes)
        stops = offsets[order + 1]
        for i in np.flatnonzero(tail_starts < stops):
            log_probs[i] += self._finish_alone(
                state_probs[:, i], symbols[tail_starts[i] : stops[i]]
            )
        return log_probs[np.argsort(order)]

    def _finish_alone(self, state_probs: np.ndarray, symbols: np.ndarray) -> float:
        """Return the log10 probability of a sequence's last n symbols in about 2 * sqrt(n) steps.

        The forward recursion is linear in the state probabilities, so the sequence is split into
        chunks whose transfer matrices are computed as a batch and then applied in order.
        """
        chunk_size = math.isqrt(len(symbols))
        log_prob = 0.0
        transfers = np.tile(
            np.eye(len(state_probs)), (len(symbols[::chunk_size]), 1, 1)
        )
        for step in range(chunk_size):
            emission_probs = self.emits.T[symbols[step::chunk_size]]
            active_transfers = transfers[: len(emission_probs)]
            scale = np.einsum("sij,sj->s", active_transfers, emission_probs)
            log_prob += np.log10(scale).sum()
            active_transfers[:] = (
                active_transfers
                * (emission_probs / scale[:, None])[:, None]
                @ self.moves
            )
        for transfer in transfers:
            joint = state_probs @ transfer
            log_prob += math.log10(joint.sum())
            state_probs = joint / joint.sum()
        return log_prob

    def expected_counts(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        start_types: np.ndarray,
    ) -> np.ndarray:
        """Return the Baum-Welch expected counts (E-step), flattened in the model's field order."""
        order, batch_sizes = _sort_by_length_desc(lengths)
        step_offsets = lengths_to_offsets(batch_sizes).tolist()
        symbols_by_step = symbols[
            starts[order][concat_ranges(np.zeros_like(batch_sizes), batch_sizes)]
            + np.repeat(np.arange(len(batch_sizes)), batch_sizes)
        ].astype(np.intp)
        transitions = self.moves.astype(np.float32)
        emissions = self.emits.astype(np.float32)

        forward, scaled_emissions = [], []
        state_probs = self.initial[start_types[order]].T.astype(np.float32)
        for start, stop in zip(step_offsets, step_offsets[1:]):
            emission_probs = emissions.take(symbols_by_step[start:stop], axis=1)
            joint = state_probs[:, : stop - start] * emission_probs
            inv_scale = 1 / joint.sum(axis=0)
            forward.append(joint * inv_scale)
            scaled_emissions.append(emission_probs * inv_scale)
            state_probs = transitions.T @ forward[-1]

        transition_counts = np.zeros_like(self.moves)
        for step in reversed(range(len(batch_sizes) - 1)):
            next_message = scaled_emissions[step + 1]
            active_slice = np.s_[:, : next_message.shape[1]]
            transition_counts += forward[step][active_slice] @ next_message.T
            backward = transitions @ next_message
            forward[step][active_slice] *= backward
            scaled_emissions[step][active_slice] *= backward

        initial_counts = np.eye(len(self.initial))[start_types[order]].T @ forward[0].T
        emission_counts = [
            np.bincount(symbols_by_step, row, emissions.shape[1])
            for row in np.hstack(forward)
        ]
        return np.concatenate(
            [
                initial_counts.ravel(),
                (transition_counts * transitions).ravel(),
                *emission_counts,
            ]
        )

    def reestimated(
        self, counts: np.ndarray, emission_prior: np.ndarray
    ) -> "HiddenMarkovModel":
        """Return a model re-estimated from counts (M-step), smoothed to avoid zero probabilities."""
        initial, transitions, emissions = np.split(
            counts, np.cumsum([self.initial.size, self.moves.size])
        )
        return HiddenMarkovModel(
            _normalise_rows(initial.reshape(self.initial.shape) + 1),
            _normalise_rows(transitions.reshape(self.moves.shape) + 0.1),
            _normalise_rows(emissions.reshape(self.emits.shape) + emission_prior),
        )


def count_neighbours(symbols: np.ndarray, n_symbols: int) -> np.ndarray:
    """Count each symbol's left and right neighbours by class, and return a flat array."""
    row_offsets = symbols.astype(np.intp) * 2 * _NUM_NEIGHBOUR_CLASSES
    classes = symbols % _NUM_NEIGHBOUR_CLASSES
    indices_by_side = (
        row_offsets + np.roll(classes, 1),
        row_offsets + np.roll(classes, -1) + _NUM_NEIGHBOUR_CLASSES,
    )
    return sum(
        np.bincount(indices, minlength=n_symbols * 2 * _NUM_NEIGHBOUR_CLASSES)
        for indices in indices_by_side
    )


def initialise_model(
    frequencies: np.ndarray, neighbour_counts: np.ndarray, n_states: int
) -> HiddenMarkovModel:
    """Initialise each state to favour one cluster of symbols with similar neighbours.

    With random initialisation, Baum-Welch would need many corpus passes just to break symmetry.
    """
    counts = neighbour_counts.reshape(len(frequencies), -1)
    clusters = _k_means(np.sqrt(_normalise_rows(counts + 0.1)), frequencies, n_states)
    emission_weights = (clusters == np.arange(n_states)[:, None]) + 0.02
    return HiddenMarkovModel(
        _normalise_rows(np.ones((2, n_states))),
        _normalise_rows(np.ones((n_states, n_states))),
        _normalise_rows(frequencies * emission_weights),
    )


def split_into_segments(
    offsets: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split sequences into segments and return their start offsets, lengths and start types."""
    n_segments = -(-np.diff(offsets) // max_length)
    segment_indices = concat_ranges(np.zeros_like(n_segments), n_segments)
    starts = np.repeat(offsets[:-1], n_segments) + max_length * segment_indices
    lengths = np.minimum(np.repeat(offsets[1:], n_segments) - starts, max_length)
    return starts, lengths, np.where(segment_indices == 0, OPENING, RESUMING)


def _k_means(points: np.ndarray, weights: np.ndarray, n_clusters: int) -> np.ndarray:
    """Return each point's cluster, using weighted k-means with farthest-first initialisation."""
    centroids = np.zeros((n_clusters, points.shape[1]))
    distances = np.full(len(points), 4.0)
    for centroid in centroids:
        centroid[:] = points[np.argmax(weights * distances)]
        distances = np.minimum(distances, np.sum((points - centroid) ** 2, axis=1))
    for _ in range(_CLUSTERING_STEPS):
        clusters = np.argmax(
            2 * points @ centroids.T - np.sum(centroids**2, axis=1), axis=1
        )
        member_weights = weights * (clusters == np.arange(n_clusters)[:, None])
        centroids = (
            member_weights
            @ points
            / np.maximum(member_weights.sum(axis=1, keepdims=True), 1e-9)
        )
    return clusters


def _sort_by_length_desc(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the longest-first sort order and the number of active sequences at each time step."""
    return (
        np.argsort(-lengths, kind="stable"),
        len(lengths) - np.cumsum(np.bincount(lengths))[:-1],
    )


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
