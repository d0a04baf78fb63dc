import math
import random

import numpy as np
import pytest
from tokenizers.models import Unigram

from gridtally.llm.tokens.unigram import (
    FALLBACK_PENALTY,
    count_tokens,
    load_piece_scores,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_df,
    collect_sorted,
    get_executed_plan,
    prose,
    vocabulary_path,
    with_conflicting_columns,
)


def reference_forward(text, piece_scores):
    """Compute the full text's token count, Viterbi score and total log probability byte by byte."""
    scores = {
        bytes([value]): min(piece_scores.values()) - FALLBACK_PENALTY
        for value in range(256)
    }
    scores.update({piece.encode(): score for piece, score in piece_scores.items()})
    data = f" {text}".encode() if text else b""
    best, total = [(0.0, 0)], [0.0]
    for stop in range(1, len(data) + 1):
        arcs = [
            (start, scores[data[start:stop]])
            for start in range(max(stop - 9, 0), stop)
            if data[start:stop] in scores
        ]
        best.append(
            max((best[start][0] + score, best[start][1] - 1) for start, score in arcs)
        )
        total.append(
            np.logaddexp.reduce([total[start] + score for start, score in arcs])
        )
    return -best[-1][1], pytest.approx(best[-1][0]), pytest.approx(total[-1])


def test_matches_reference_forward_pass_with_tied_scores(spark):
    rng = random.Random(3)
    pieces = {
        "a": -1,
        "b": -2,
        " ": -1,
        "ab": -3,
        "aba": -4,
        " a": -2,
        "  ": -2,
        "bbbb": -5,
        "aé": -1,
    }
    texts = [
        "".join(rng.choices("aaabbb é\n", k=rng.randrange(40))) for _ in range(300)
    ] + EDGE_CASE_TEXTS
    texts += ["ab" * 400, "a" + "b" * 999]
    result = count_tokens(
        with_conflicting_columns(make_documents(spark, texts), "n_tokens"), pieces
    )
    actual = collect_sorted(result, "n_tokens", "best_log_prob", "log_prob")
    assert actual == [reference_forward(text, pieces) for text in texts]
    assert "Exchange" not in get_executed_plan(result)


def test_counts_match_tokenizers_library(spark):
    rng = random.Random(4)
    scores = load_piece_scores(vocabulary_path("piece_bpe_32k.model"))
    assert sum(map(math.exp, scores.values())) == pytest.approx(1)
    texts = [prose(rng, words).title() for words in (1, 5, 300, 50_000)]
    model = Unigram([("<unk>", 0.0), *scores.items()], 0)
    expected = [len(model.tokenize(f" {text}")) for text in texts]
    assert (
        collect_sorted(count_tokens(make_documents(spark, texts), scores), "n_tokens")
        == expected
    )


def test_nulls_duplicates_and_empty_table(spark):
    df = make_df(spark, [(None, None), (None, None), (1, "é"), (1, "é")])
    assert [row.n_tokens for row in count_tokens(df, {}).collect()] == [0, 0, 3, 3]
    assert count_tokens(make_documents(spark, []), {"a": -1.0}).collect() == []
