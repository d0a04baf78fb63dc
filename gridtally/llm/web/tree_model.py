"""A tree-structured conditional random field with exact inference by sum-product message passing.

Each node is labelled as a *wrapper* around the main content, *content*, or *boilerplate*. Each edge
has a potential for every (parent, child) state pair. For transitions that lead to content, the
potential is log-linear in the child's features. For a boilerplate child it is fixed at 1, so that
adverts, however many, cannot outweigh the enclosing article. All other transitions are disallowed.

A root is always a wrapper. All trees in a batch are processed together, level by level.
"""

from itertools import pairwise

import numpy as np

from gridtally.llm.core.fitting import minimise
from gridtally.llm.core.ragged import lengths_to_offsets

WRAPPER, CONTENT, BOILERPLATE = range(3)
NUM_STATES = 3
# Parent and child states of the transitions whose potentials are learned.
_PARENT_STATES = [WRAPPER, WRAPPER, CONTENT]
_CHILD_STATES = [WRAPPER, CONTENT, CONTENT]


class Trees:
    """The structure of a batch of trees. Roots have depth 0."""

    def __init__(self, parents: np.ndarray, depths: np.ndarray) -> None:
        self.parents, self.depths = parents, depths
        # Sort nodes by depth for message passing, so that each level is a contiguous slice.
        self._order = np.argsort(depths, kind="stable")
        self._ranks = np.argsort(self._order)
        self._above = self._ranks[parents[self._order]]
        self._levels = [
            slice(*bounds)
            for bounds in pairwise(lengths_to_offsets(np.bincount(depths)).tolist())
        ]

    def sum_product(self, log_potentials: np.ndarray) -> tuple[np.ndarray, float]:
        """Compute the edge marginals and the log partition function.

        Potentials and marginals are indexed by (parent state, child state, child node).
        The upward pass marginalises each node's subtree for every parent state. The downward pass
        combines the result with the parent's marginal, which accounts for the rest of the tree.
        """
        edges = log_potentials.take(self._order, axis=2)
        upward_messages = np.zeros(edges.shape[1:])
        for parent_level, level in reversed(list(pairwise(self._levels))):
            log_joint = edges[:, :, level] + upward_messages[:, level]
            log_max = log_joint.max(axis=1, keepdims=True)
            unnormalised = np.exp(log_joint - log_max)
            totals = unnormalised.sum(axis=1, keepdims=True)
            edges[:, :, level] = unnormalised / totals
            parent_indices = self._above[level] - parent_level.start
            for state, (message,) in enumerate(log_max + np.log(totals)):
                upward_messages[state, parent_level] = np.bincount(
                    parent_indices, message, parent_level.stop - parent_level.start
                )
        roots, *levels = self._levels
        edges[:, :, roots] = 0
        edges[WRAPPER, WRAPPER, roots] = 1
        for parent_level, level in zip(self._levels, levels):
            marginals = edges[:, :, parent_level].sum(axis=0)
            edges[:, :, level] *= marginals.take(
                self._above[level] - parent_level.start, axis=1
            )[:, None]
        return edges.take(self._ranks, axis=2), upward_messages[WRAPPER, roots].sum()


def content_marginals(
    trees: Trees, features: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the marginal probability that each node is content."""
    chunks = np.array_split(features, len(features) // 2**14 + 1)
    scores = np.hstack([weights @ chunk.astype(float).T for chunk in chunks])
    edge_marginals, _ = trees.sum_product(_log_potentials(scores))
    return edge_marginals[:, CONTENT].sum(axis=0)


def fit_weights(
    trees: Trees,
    features: np.ndarray,
    states: np.ndarray,
    l2_penalty: float = 2.0,
    steps: int = 100,
) -> np.ndarray:
    """Fit the weights by maximising the L2-regularised log-likelihood of the given states."""
    # Many nodes have identical features, so compute potentials once per unique feature row.
    packed_rows = np.array([row.tobytes() for row in np.packbits(features, axis=1)])
    _, first_indices, inverse = np.unique(
        packed_rows, return_index=True, return_inverse=True
    )
    unique_features = features[first_indices].astype(float)
    non_roots = np.flatnonzero(trees.depths)
    observed_edges = np.zeros((NUM_STATES, NUM_STATES, len(states)))
    observed_edges[states[trees.parents[non_roots]], states[non_roots], non_roots] = 1

    def count_features(edge_marginals: np.ndarray) -> np.ndarray:
        transition_probs = edge_marginals[_PARENT_STATES, _CHILD_STATES] * (
            trees.depths > 0
        )
        return (
            np.array([np.bincount(inverse, probs) for probs in transition_probs])
            @ unique_features
        )

    observed_counts = count_features(observed_edges)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_potentials = _log_potentials(
            (weights @ unique_features.T).take(inverse, axis=1)
        )
        edge_marginals, log_partition = trees.sum_product(log_potentials)
        loss = (
            log_partition
            - np.sum(weights * observed_counts)
            + l2_penalty / 2 * np.sum(weights**2)
        )
        return (
            loss,
            count_features(edge_marginals) - observed_counts + l2_penalty * weights,
        )

    return minimise(objective, np.zeros_like(observed_counts), steps)


def _log_potentials(scores: np.ndarray) -> np.ndarray:
    log_potentials = np.full((NUM_STATES, NUM_STATES, scores.shape[1]), -np.inf)
    log_potentials[:, BOILERPLATE] = 0
    log_potentials[_PARENT_STATES, _CHILD_STATES] = scores
    return log_potentials
