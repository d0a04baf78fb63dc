import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from gridtally.llm.core.ragged import lengths_to_offsets
from gridtally.llm.filters.language_model import score_documents
from gridtally.llm.filters.markov import HiddenMarkovModel, split_into_segments
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_df,
    collect_sorted,
    reference_tokenise,
    prose,
    with_conflicting_columns,
)

SEQUENCES = [[0, 1, 2, 3, 1], [2], [3, 3, 0], [1, 0, 0, 2]]


def unigram_scores(texts, is_held_out):
    """Return (n_tokens, n_known, train_tokens, smoothed unigram score) for each text."""
    tokens = [[*reference_tokenise(text), None] for text in texts]
    counts = Counter(
        token
        for seq, held_out in zip(tokens, is_held_out)
        if not held_out
        for token in seq
    )
    total = counts.total() + 0.1 * (len(counts) + 1)
    return [
        (
            len(seq),
            sum(token in counts for token in seq),
            counts.total(),
            pytest.approx(
                sum(math.log10((counts[token] + 0.1) / total) for token in seq),
                abs=1e-6,
            ),
        )
        for seq in tokens
    ]


@pytest.fixture
def model():
    rng = np.random.default_rng(3)
    return HiddenMarkovModel(
        *(rng.dirichlet(np.ones(n), rows) for rows, n in [(2, 3), (3, 3), (3, 4)])
    )


def path_probabilities(model, sequence, initial_row=0):
    return {
        path: model.initial[initial_row, path[0]]
        * model.moves[path[:-1], path[1:]].prod()
        * model.emits[path, sequence].prod()
        for path in product(range(3), repeat=len(sequence))
    }


def test_forward_algorithm_matches_path_enumeration(model):
    actual = model.log10_likelihoods(
        np.concatenate(SEQUENCES), lengths_to_offsets(list(map(len, SEQUENCES)))
    )
    expected = [
        math.log10(sum(path_probabilities(model, seq).values())) for seq in SEQUENCES
    ]
    assert actual == pytest.approx(expected)


def test_expected_counts_match_path_enumeration(model):
    symbols = np.concatenate(SEQUENCES)
    segments = split_into_segments(lengths_to_offsets(list(map(len, SEQUENCES))), 4)
    assert [column.tolist() for column in segments] == [
        [0, 4, 5, 6, 9],
        [4, 1, 1, 3, 4],
        [0, 1, 0, 0, 0],
    ]
    initial = np.zeros((2, 3))
    transitions = np.zeros((3, 3))
    emissions = np.zeros((3, 4))
    for start, length, initial_row in zip(*segments):
        paths = path_probabilities(model, symbols[start : start + length], initial_row)
        for path, probability in paths.items():
            weight = probability / sum(paths.values())
            initial[initial_row, path[0]] += weight
            for step, state in enumerate(path):
                emissions[state, symbols[start + step]] += weight
                transitions[path[step - 1], state] += weight * (step > 0)
    expected = np.concatenate([initial.ravel(), transitions.ravel(), emissions.ravel()])
    assert model.expected_counts(symbols, *segments) == pytest.approx(
        expected, rel=1e-4
    )


@pytest.mark.parametrize("frequent_words", [0, 100])
def test_counts_are_exact_regardless_of_broadcast_size(spark, frequent_words):
    rng = random.Random(2)
    texts = [
        *(prose(rng, 80).title() for _ in range(40)),
        *EDGE_CASE_TEXTS * 2,
        prose(rng, 30_000),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, texts), "row", "symbols", "score", "held_out"
    )
    result = score_documents(
        docs, col("doc_id") % 4 == 0, iterations=1, frequent_words=frequent_words
    )
    expected = unigram_scores(texts, [doc_id % 4 == 0 for doc_id in range(len(texts))])
    assert (
        collect_sorted(result, "n_tokens", "n_known", "train_tokens", "base_score")
        == expected
    )
    assert all(-math.inf < score < 0 for score in collect_sorted(result, "score"))


def test_learns_word_order_and_beats_unigrams_on_held_out_text(spark):
    rng = random.Random(4)
    word_classes = [
        [f"{prefix}{i}" for i in range(8)] for prefix in ("the", "cat", "sat")
    ]
    texts = [[rng.choice(words) for words in word_classes * 20] for _ in range(300)]
    texts[1] = rng.sample(texts[0], len(texts[0]))
    result = score_documents(
        make_documents(spark, map(" ".join, texts)), col("doc_id") < 2
    )
    (ordered, baseline), (shuffled, shuffled_baseline) = collect_sorted(
        result, "score", "base_score"
    )[:2]
    assert baseline == pytest.approx(shuffled_baseline)
    assert ordered > baseline + 10 and shuffled < baseline


def test_rows_with_null_and_duplicate_ids_are_scored_independently(spark):
    df = make_df(spark, [(1, "a b"), (1, "a b"), (None, "a b")])
    result = score_documents(
        df, col("doc_id") == 9, iterations=1, frequent_words=0
    ).collect()
    assert [row[1:5] for row in result] == [(False, 3, 3, 9)] * 3
    assert [row.score for row in result] == pytest.approx([result[0].score] * 3)


def test_without_training_rows(spark):
    (row,) = score_documents(
        make_documents(spark, ["a b"]), lit(True), iterations=1
    ).collect()
    assert row[2:6] == unigram_scores(["a b"], [True])[0] and row.score < 0
    assert score_documents(make_documents(spark, []), iterations=1).collect() == []


@pytest.mark.parametrize(
    "lengths", [[*range(40), 99, 100, 101, 5000], [1], [2, 3000], [7] * 20]
)
def test_variable_length_sequences_match_log_space_forward_algorithm(lengths):
    rng = np.random.default_rng(5)
    initial, transitions, emissions = (
        rng.dirichlet(np.full(width, 0.2), rows)
        for rows, width in [(2, 4), (4, 4), (4, 9)]
    )
    sequences = [rng.integers(9, size=length) for length in rng.permutation(lengths)]

    def reference_log10_likelihood(sequence):
        forward = np.log(initial[0])
        for symbol in sequence:
            joint = forward + np.log(emissions[:, symbol])
            forward = np.logaddexp.reduce(joint[:, None] + np.log(transitions))
        return np.logaddexp.reduce(forward) / np.log(10)

    actual = HiddenMarkovModel(initial, transitions, emissions).log10_likelihoods(
        np.concatenate(sequences), np.cumsum([0, *map(len, sequences)])
    )
    assert actual == pytest.approx(
        list(map(reference_log10_likelihood, sequences)), rel=1e-10
    )
