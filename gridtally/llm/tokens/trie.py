"""An array-backed byte trie for vectorised vocabulary lookups."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

from gridtally.llm.core.ragged import lengths_to_offsets

ROOT = 0
NONE = -1


@dataclass(frozen=True)
class ByteTrie:
    """A compact trie in which each node's row spans only its minimum to maximum child byte."""

    row_starts: np.ndarray
    cells: np.ndarray
    parents: np.ndarray
    # The id of the token that ends at each node, or NONE.
    tokens: np.ndarray

    def step(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return each node's child for the corresponding byte, or NONE if it has no such child."""
        children = self.cells.take(self.row_starts[nodes] + next_bytes)
        return np.where(self.parents[children] == nodes, children, NONE)


def build_trie(vocabulary: Mapping[bytes, int]) -> ByteTrie:
    """Build a trie from a mapping of token bytes to token ids. Tokens must be non-empty."""
    prefixes = sorted(
        {token[:stop] for token in vocabulary for stop in range(len(token) + 1)}
    )
    prefix_to_node = {prefix: node for node, prefix in enumerate(prefixes)}
    parents = np.array(
        [prefix_to_node[prefix[:-1]] for prefix in prefixes[1:]], np.int32
    )
    last_bytes = np.array([prefix[-1] for prefix in prefixes[1:]])
    min_byte = np.full(len(prefixes), 255)
    max_byte = np.zeros(len(prefixes), np.int64)
    np.minimum.at(min_byte, parents, last_bytes)
    np.maximum.at(max_byte, parents, last_bytes)
    row_offsets = lengths_to_offsets(np.maximum(max_byte - min_byte + 1, 0)) + 256
    row_starts = (row_offsets[:-1] - min_byte).astype(np.int32)
    cells = np.full(row_offsets[-1] + 256, ROOT, np.int32)
    cells[row_starts[parents] + last_bytes] = np.arange(1, len(prefixes))
    tokens = np.array([vocabulary.get(prefix, NONE) for prefix in prefixes], np.int32)
    return ByteTrie(row_starts, cells, np.insert(parents, ROOT, NONE), tokens)
