import random

import pytest

from gridtally.llm.filters.quality import fit_quality_model, score_quality
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_df,
    collect_sorted,
    get_executed_plan,
    prose,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"


def junk(chance, words):
    """Generate synthetic spam: uppercase text with exclamation marks, or symbol-separated words."""
    text = prose(chance, words)
    return (
        text.upper().replace(" ", "!! ")
        if chance.random() < 0.5
        else text.replace(" ", "### $$ ")
    )


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(5)
    return [
        (junk if doc_id % 5 == 0 else prose)(rng, rng.randint(20, 400))
        for doc_id in range(400)
    ]


@pytest.fixture(scope="module")
def model(spark, corpus):
    labels = [(doc_id, int(doc_id % 5 > 0)) for doc_id in range(300)]
    labels += [(None, 1), (1, None), (2, 7), (3, 1), (4, 0), (10**6, 0)]
    docs = with_conflicting_columns(make_documents(spark, corpus), "quality", "so_far")
    return fit_quality_model(
        docs,
        with_conflicting_columns(make_df(spark, labels, LABEL_SCHEMA), "text"),
        sample_rows=100,
    )


def test_held_out_predictions_are_correct_and_calibrated(spark, corpus, model):
    scored = score_quality(make_documents(spark, corpus[300:]), model)
    assert collect_sorted(scored, "predicted") == [
        int(doc_id % 5 > 0) for doc_id in range(100)
    ]
    assert sum(collect_sorted(scored, "score")) == pytest.approx(80, abs=3)
    assert "Exchange" not in get_executed_plan(scored)


def test_prediction_uses_full_text(spark, model):
    rng = random.Random(6)
    texts = [
        f"{prose(rng, 500)} {junk(rng, 50_000)}",
        f"{junk(rng, 500)} {prose(rng, 50_000)}",
    ]
    assert collect_sorted(
        score_quality(make_documents(spark, texts), model), "predicted"
    ) == [0, 1]


def test_edge_case_and_duplicate_rows(spark, model):
    df = with_conflicting_columns(
        make_df(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2]),
        "score",
        "Predicted",
    )
    scores = [row.score for row in score_quality(df, model).collect()]
    assert all(0 <= score <= 1 for score in scores)
    assert (
        scores[0] == scores[1]
        and scores[: len(EDGE_CASE_TEXTS)] == scores[len(EDGE_CASE_TEXTS) :]
    )
    assert score_quality(make_documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "labels, score", [([], 0.5), ([(0, 1), (1, 1)], 0.75), ([(0, 0), (1, 1)], 0.5)]
)
def test_score_equals_prior_for_uninformative_training_data(spark, labels, score):
    docs = make_documents(spark, [None, "", "some text"])
    scored = score_quality(
        docs, fit_quality_model(docs, make_df(spark, labels, LABEL_SCHEMA))
    )
    assert collect_sorted(scored, "score") == pytest.approx([score] * 3)
