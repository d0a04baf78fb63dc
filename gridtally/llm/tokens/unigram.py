"""Count tokens under a unigram vocabulary (Kudo, 2018) without materialising them.

Each task builds a trie of its distinct pre-tokens and traverses it breadth-first. A node's forward
scores depend only on its prefix, so they are computed once for all words that share it. A word's
terminal node holds its token count, which is then mapped back to every occurrence.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from gridtally.llm.core.ragged import (
    lengths_to_offsets,
    pack_bytes,
    concat_ranges,
    segment_sums,
    unpack_bytes,
)
from gridtally.llm.core.tasks import MEGABYTE, with_arrow_columns, broadcast_model
from gridtally.llm.tokens.trie import NONE, ROOT, ByteTrie, build_trie

# An out-of-vocabulary byte scores this much below the rarest piece.
FALLBACK_PENALTY = 10.0
# Scores are quantised to this step so that sums are exact and ties are unaffected by rounding.
SCORE_STEP = 2.0**-20
# Longer pre-tokens are scored individually: they share few prefixes and would add trie levels
# that hold a single node.
_LONG_WORD_BYTES = 256


def load_piece_scores(path: str) -> dict[str, float]:
    """Load the log probability of each non-special piece in a SentencePiece model.

    Whitespace markers are replaced with plain spaces. BPE models store ranks instead of
    probabilities, so their pieces are assigned probabilities from Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    piece_ids = [
        i
        for i in range(model.get_piece_size())
        if not any(check(i) for check in special_checks)
    ]
    scores = [model.get_score(piece_id) for piece_id in piece_ids]
    if all(score.is_integer() for score in scores):
        harmonic = sum(1 / rank for rank in range(1, len(piece_ids) + 1))
        scores = [-math.log(rank * harmonic) for rank in range(1, len(piece_ids) + 1)]
    return {
        model.id_to_piece(i).replace("▁", " "): score
        for i, score in zip(piece_ids, scores)
    }


def count_tokens(docs: DataFrame, piece_scores: Mapping[str, float]) -> DataFrame:
    """Count the pieces in the most likely (Viterbi) segmentation of each full ``text``.

    As in SentencePiece, a leading space is added and any byte not covered by a piece counts as one
    token. Text is not normalised. It is split into pre-tokens between bytes that are never adjacent
    in a piece, which does not affect the result. Ties go to the segmentation with fewest tokens.

    Adds or replaces ``n_tokens``, ``best_log_prob`` (of that segmentation) and ``log_prob``
    (marginalised over all segmentations). All are 0 for null or empty text. Rows are processed
    independently without a shuffle, and empty input returns an empty DataFrame.
    """
    model_broadcast = broadcast_model(docs.sparkSession, _build_model(piece_scores))

    def score_batch(texts: pa.Array) -> list:
        pretokens, offsets = model_broadcast.value.split(texts)
        distinct = pretokens.dictionary_encode()
        word_indices = distinct.indices.to_numpy()
        word_stats = model_broadcast.value.score_words(distinct.dictionary)
        return [segment_sums(values[word_indices], offsets) for values in word_stats]

    schema = "n_tokens long, best_log_prob double, log_prob double"
    return with_arrow_columns(
        docs, score_batch, schema, "text", piece_bytes=4 * MEGABYTE
    )


@dataclass(frozen=True)
class _UnigramModel:
    pieces: ByteTrie
    # The score of the piece that ends at each trie node, or -inf if there is none.
    scores: np.ndarray
    # Whether each ordered pair of bytes is adjacent in any piece.
    neighbours: np.ndarray

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into pre-tokens and return them with per-text offsets."""
        raw_data, raw_offsets = unpack_bytes(texts)
        is_non_empty = np.diff(raw_offsets) > 0
        data = np.insert(raw_data, raw_offsets[:-1][is_non_empty], ord(" "))
        offsets = raw_offsets + lengths_to_offsets(is_non_empty)
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = ~self.neighbours[data[:-1], data[1:]]
        is_word_start[offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        return pack_bytes(data, word_offsets), np.searchsorted(word_offsets, offsets)

    def score_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token count, best score and total score at each word's terminal node.

        Each node in the current level tracks its *matches*: the piece prefixes that end there. A
        match is stored as its start node in the word trie and its current node in the piece trie.
        """
        data, offsets = unpack_bytes(words)
        counts = np.zeros(len(data) + 1, np.int64)
        best = np.zeros(len(counts))
        total = np.zeros(len(counts))
        word_nodes = np.zeros(len(words), np.int64)
        active = pc.sort_indices(words).to_numpy().astype(np.intp)
        is_long = np.diff(offsets) > _LONG_WORD_BYTES
        active = active[~is_long[active]]
        start_nodes = np.array([0])
        piece_nodes = np.array([ROOT])
        match_offsets = np.array([0, 1])
        level, depth = np.array([0]), 0
        while len(active := active[offsets[active] + depth < offsets[active + 1]]):
            edges = word_nodes[active] * 256 + data[offsets[active] + depth]
            is_new_edge = np.concatenate([[True], edges[1:] != edges[:-1]])
            parents, last_bytes = np.divmod(edges[is_new_edge] - level[0] * 256, 256)
            word_nodes[active] = level[-1] + np.cumsum(is_new_edge)
            level = word_nodes[active[is_new_edge]]
            depth = depth + 1

            n_inherited = match_offsets[parents + 1] - match_offsets[parents]
            inherited = concat_ranges(match_offsets[parents], n_inherited)
            segment_ids = np.repeat(np.arange(len(level)), n_inherited)
            piece_nodes = self.pieces.step(
                piece_nodes[inherited], last_bytes[segment_ids]
            )
            valid = piece_nodes != NONE
            start_nodes = start_nodes[inherited[valid]]
            piece_nodes = piece_nodes[valid]
            segment_ids = segment_ids[valid]

            segment_starts = np.searchsorted(segment_ids, np.arange(len(level)))
            scores = self.scores[piece_nodes]
            path_scores = best[start_nodes] + scores
            best[level] = np.maximum.reduceat(path_scores, segment_starts)
            lengths = np.where(
                path_scores == best[level][segment_ids], counts[start_nodes], len(data)
            )
            counts[level] = np.minimum.reduceat(lengths, segment_starts) + 1
            total[level] = np.logaddexp.reduceat(
                total[start_nodes] + scores, segment_starts
            )

            start_nodes = np.insert(start_nodes, segment_starts, level)
            piece_nodes = np.insert(piece_nodes, segment_starts, ROOT)
            match_offsets = np.append(
                segment_starts + np.arange(len(level)), len(start_nodes)
            )
        counts = counts[word_nodes]
        best = best[word_nodes]
        total = total[word_nodes]
        for i in np.flatnonzero(is_long):
            counts[i], best[i], total[i] = self._score_alone(words[i].as_py())
        return counts, best, total

    def _score_alone(self, word: bytes) -> tuple[int, float, float]:
        """Score a single word using the same recurrence as ``score_words``."""
        tables = (
            self.pieces.row_starts,
            self.pieces.cells,
            self.pieces.parents,
            self.scores,
        )
        row_starts, cells, parents, scores = map(memoryview, tables)
        matches, cost, count, total = [], 0.0, 0, 0.0
        for byte in word:
            matches = [
                (child, *start_state)
                for node, *start_state in (*matches, (ROOT, cost, count, total))
                if parents[child := cells[row_starts[node] + byte]] == node
            ]
            cost, count = min(
                [
                    (start_cost - scores[node], n + 1)
                    for node, start_cost, n, _ in matches
                ]
            )
            terms = [start_total + scores[node] for node, _, _, start_total in matches]
            max_term = max(terms)
            total = max_term + math.log(
                sum([math.exp(term - max_term) for term in terms])
            )
        return count, -cost, total


def _build_model(piece_scores: Mapping[str, float]) -> _UnigramModel:
    fallback_score = min(piece_scores.values(), default=0.0) - FALLBACK_PENALTY
    vocab_scores = {bytes([value]): fallback_score for value in range(256)}
    vocab_scores.update(
        (piece.encode(), score) for piece, score in piece_scores.items() if piece
    )
    trie = build_trie({piece: piece_id for piece_id, piece in enumerate(vocab_scores)})
    scores = (
        np.round(np.array([*vocab_scores.values(), -np.inf]) / SCORE_STEP) * SCORE_STEP
    )
    neighbours = np.zeros((256, 256), bool)
    for pair in {pair for piece in vocab_scores for pair in pairwise(piece)}:
        neighbours[pair] = True
    return _UnigramModel(trie, scores[trie.tokens], neighbours)
