"""A deterministic finite automaton (DFA) that accepts exactly the token sequences BPE produces.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA"
(2024). It starts from a single state that accepts all bytes. Each merge of ``u`` and ``v`` then
adds a gadget: a transition ``uv`` from every state with a transition ``u``, to the target of ``v``,
and a new state after ``u`` with no transition ``v``. Every word corresponds to exactly one path,
whose labels are its tokens.

A dense transition table would need states x tokens entries. However, all transitions with the same
label share a target state, and labels are ordered so that each gadget removes one contiguous range,
so each row is stored as a few range boundaries.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from gridtally.llm.core.ragged import lengths_to_offsets, segment_sums
from gridtally.llm.tokens.trie import NONE, ROOT, ByteTrie, build_trie

# Longer words are encoded individually so that one outlier cannot prolong the vectorised loop.
_LONG_WORD_BYTES = 256


@dataclass(frozen=True)
class MergeAutomaton:
    """A compiled BPE DFA. Per-token arrays are indexed by id; the last entry is the start state."""

    trie: ByteTrie
    lengths: np.ndarray
    # For each token, the longest token that is a proper prefix of it.
    shorter: np.ndarray
    # Flat transition index = row offset of the state after a token + column of the next label.
    rows: np.ndarray
    columns: np.ndarray
    # Sorted start and stop indices of the ranges of missing transitions.
    gaps: np.ndarray

    def has_arc(self, previous: np.ndarray, labels: np.ndarray) -> np.ndarray:
        cells = self.rows[previous] + self.columns[labels]
        return np.searchsorted(self.gaps, cells, "right") % 2 == 0

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty words and return their token ids and per-word offsets.

        The search is vectorised across words. Each takes the longest label with a valid transition
        and backtracks at a dead end. Only one path reaches any position, so the cost is linear in
        the number of bytes.
        """
        longest = np.append(self._longest_labels(data, offsets), NONE)
        ending_at = np.full(len(data), NONE, np.int32)
        is_long = np.diff(offsets) > _LONG_WORD_BYTES
        for start, stop in zip(offsets[:-1][is_long], offsets[1:][is_long]):
            path = self._walk_alone(longest[start : stop + 1].tolist())
            ending_at[start + np.cumsum(self.lengths[path]) - 1] = path
        starts, stops = offsets[:-1][~is_long], offsets[1:][~is_long]
        pos, labels = starts, longest[starts]
        while len(pos):
            previous = np.where(pos > starts, ending_at[pos - 1], NONE)
            backtrack = labels == NONE
            advance = ~backtrack & self.has_arc(previous, labels)
            ending_at[pos[backtrack] - 1] = NONE
            pos = (
                pos
                + advance * self.lengths[labels]
                - backtrack * self.lengths[previous]
            )
            ending_at[pos[advance] - 1] = labels[advance]
            labels = np.where(
                advance,
                longest[pos],
                self.shorter[np.where(backtrack, previous, labels)],
            )
            if (finished := pos == stops).any():
                pos, labels, starts, stops = (
                    x[~finished] for x in (pos, labels, starts, stops)
                )
        is_token_end = ending_at != NONE
        return ending_at[is_token_end], lengths_to_offsets(
            segment_sums(is_token_end, offsets)
        )

    def _walk_alone(self, longest: list[int]) -> list[int]:
        """Encode a single word, given the longest label at each of its bytes and at its end."""
        tables = self.lengths, self.shorter, self.rows, self.columns, self.gaps
        lengths, shorter, rows, columns, gaps = map(memoryview, tables)
        path, pos, label = [NONE], 0, longest[0]
        while pos < len(longest) - 1:
            if label == NONE:
                pos -= lengths[path[-1]]
                label = shorter[path.pop()]
            elif bisect_right(gaps, rows[path[-1]] + columns[label]) % 2:
                label = shorter[label]
            else:
                path.append(label)
                pos += lengths[label]
                label = longest[pos]
        return path[1:]

    def _longest_labels(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the longest token starting at each byte that does not cross a word boundary."""
        longest = np.full(len(data), NONE, np.int32)
        starts = np.arange(len(data))
        nodes = np.full(len(data), ROOT, np.int32)
        remaining_bytes = np.repeat(offsets[1:], np.diff(offsets)) - starts
        depth = 0
        while len(starts):
            nodes = self.trie.step(nodes, data[starts + depth])
            starts = starts[nodes != NONE]
            nodes = nodes[nodes != NONE]
            tokens = self.trie.tokens[nodes]
            longest[starts[tokens != NONE]] = tokens[tokens != NONE]
            depth += 1
            is_active = remaining_bytes[starts] > depth
            starts = starts[is_active]
            nodes = nodes[is_active]
        return longest


def compile_merges(
    ids: Mapping[bytes, int], merges: Sequence[tuple[bytes, bytes]]
) -> MergeAutomaton:
    """Build the DFA with one gadget per merge, in rank order. ``ids`` must cover all 256 bytes."""
    columns, gaps_by_token = _apply_gadgets(merges)
    size = max(ids.values()) + 2
    width = 256 + len(merges) + 1
    # Tokens with the same target state share one gap array, so deduplicate by identity.
    states = {id(gaps): gaps for gaps in (array("I"), *gaps_by_token.values())}
    row_offsets = {state: index * width for index, state in enumerate(states)}
    index_dtype = np.min_scalar_type(len(states) * width)
    all_gaps = np.frombuffer(b"".join(states.values()), np.uint32).astype(index_dtype)
    all_gaps += np.repeat(
        np.array(list(row_offsets.values()), index_dtype),
        list(map(len, states.values())),
    )

    def index_by_id(values: list[int], dtype: np.dtype, default: int) -> np.ndarray:
        table = np.full(size, default, dtype)
        table[[ids[token] for token in gaps_by_token]] = values
        return table

    def find_longest_prefix(token: bytes) -> int:
        prefixes = (token[:stop] for stop in range(len(token) - 1, 0, -1))
        return next(
            (ids[prefix] for prefix in prefixes if prefix in gaps_by_token), NONE
        )

    return MergeAutomaton(
        build_trie({token: ids[token] for token in gaps_by_token}),
        index_by_id([len(token) for token in gaps_by_token], np.int32, 0),
        index_by_id(
            [find_longest_prefix(token) for token in gaps_by_token], np.int32, NONE
        ),
        index_by_id(
            [row_offsets[id(gaps)] for gaps in gaps_by_token.values()], index_dtype, 0
        ),
        index_by_id([columns[token] for token in gaps_by_token], index_dtype, 0),
        all_gaps,
    )


def _apply_gadgets(merges: Sequence[tuple[bytes, bytes]]) -> tuple[dict, dict]:
    """Return each label's column and the missing-transition ranges of its target state.

    Each token reserves the columns after its own for later merges in which it is the left operand,
    and allocates them from the end of that range. Removing a token's column together with its
    unallocated columns therefore also removes every transition that would be derived from it.
    """
    subtree_sizes = defaultdict(lambda: 1)
    for left, right in reversed(merges):
        subtree_sizes[left] += subtree_sizes[left + right]
    byte_tokens = [bytes([value]) for value in range(256)]
    bounds = lengths_to_offsets(
        [subtree_sizes[token] for token in byte_tokens]
    ).tolist()
    columns = dict(zip(byte_tokens, bounds))
    free_until = dict(zip(byte_tokens, bounds[1:]))
    gaps_by_token = dict.fromkeys(byte_tokens, array("I"))

    for left, right in merges:
        merged = left + right
        if left not in columns or right not in columns or merged in columns:
            raise ValueError(
                f"{merged!r} must be made by one merge, of tokens made before it."
            )
        gap = columns[right], free_until[right]
        free_until[merged] = free_until[left]
        columns[merged] = free_until[left] = free_until[left] - subtree_sizes[merged]
        if (
            left in gaps_by_token
            and right in gaps_by_token
            and bisect_right(gaps_by_token[left], gap[0]) % 2 == 0
        ):
            gaps_by_token[merged] = gaps_by_token[right]
            gaps_by_token[left] = _with_gap(gaps_by_token[left], *gap)
    return columns, gaps_by_token


def _with_gap(gaps: array, start: int, stop: int) -> array:
    lo = bisect_left(gaps, start)
    hi = bisect_right(gaps, stop)
    new_bounds = [bound for bound, index in ((start, lo), (stop, hi)) if index % 2 == 0]
    return gaps[:lo] + array("I", new_bounds) + gaps[hi:]
