import random
from unittest import mock

import numpy as np
import pytest

from gridtally.llm.filters import decontamination
from gridtally.llm.filters.decontamination import decontaminate, find_contamination
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_df,
    collect_sorted,
    reference_tokenise,
    get_executed_plan,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, text string"
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def reference_contamination(text, items, window_words):
    words = reference_tokenise(text, WORD_PATTERN)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item_words = reference_tokenise(item, WORD_PATTERN)
        n = min(len(item_words), window_words)
        ngrams = {
            tuple(item_words[i : i + n])
            for i in range(len(item_words) - n + 1)
            if item_words
        }
        for i in range(len(words)):
            if tuple(words[i : i + n]) in ngrams:
                hit_positions.update(range(i, i + n))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
        bool(hit_positions),
    )


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(8)

    def make_text(max_words):
        pairs = (
            (rng.choice("aBcéÉ7"), rng.choice([" ", ", ", "_"]))
            for _ in range(rng.randint(2, max_words))
        )
        return "".join(map("".join, pairs))

    items = [(i % 14, make_text(8)) for i in range(16)] + [
        (None, "one"),
        (50, None),
        (51, "?!"),
    ]
    return [make_text(30) for _ in range(150)] + EDGE_CASE_TEXTS + [
        make_text(20_000)
    ], items + items[:2]


@pytest.mark.parametrize("shard_bytes", [10**6, 100])
def test_matches_brute_force_ngram_search(spark, tables, shard_bytes):
    texts, items = tables
    docs = with_conflicting_columns(
        make_documents(spark, texts), "n_hit", "item_id", "hit_words"
    )
    result = find_contamination(
        docs,
        with_conflicting_columns(make_df(spark, items, ITEM_SCHEMA), "doc_id"),
        4,
        shard_bytes,
    )
    actual = collect_sorted(result, "n_words", "n_hit", "item_ids", "contaminated")
    assert actual == [reference_contamination(text, items, 4) for text in texts]
    assert "Exchange" not in get_executed_plan(result)


def test_hash_collisions_cause_no_false_positives(spark, tables):
    texts, items = tables
    with mock.patch.object(decontamination, "_MULTIPLIER", np.uint64(1)):
        result = find_contamination(
            make_documents(spark, texts), make_df(spark, items, ITEM_SCHEMA), 4
        )
        actual = collect_sorted(result, "n_words", "n_hit", "item_ids", "contaminated")
    assert actual == [reference_contamination(text, items, 4) for text in texts]


def test_removes_spans_or_documents(spark):
    contaminated = "Été: SECRET answer, or secret-answer"
    rows = [
        (1, contaminated),
        (2, "a secret"),
        (3, "answer b"),
        (4, None),
        (None, ""),
        (None, ""),
    ]
    docs = with_conflicting_columns(make_df(spark, rows), "spans")
    items = make_df(spark, [(1, "secret answer")], ITEM_SCHEMA)
    assert find_contamination(docs, items).first().spans == [(5, 18), (23, 36)]
    assert [row[:2] for row in decontaminate(docs, items).collect()] == rows[1:]
    cleaned = decontaminate(docs, items, remove="spans")
    assert cleaned.schema == docs.schema
    assert [row[:2] for row in cleaned.collect()] == [(1, "Été: , or "), *rows[1:]]


def test_empty_tables(spark):
    empty_items = make_df(spark, [], ITEM_SCHEMA)
    assert collect_sorted(
        find_contamination(make_documents(spark, ["a b"]), empty_items),
        "n_words",
        "n_hit",
    ) == [(2, 0)]
    assert (
        decontaminate(
            make_documents(spark, []), make_df(spark, [(1, "a")], ITEM_SCHEMA)
        ).collect()
        == []
    )
