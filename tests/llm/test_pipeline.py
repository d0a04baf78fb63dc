"""End-to-end pipeline tests on a synthetic corpus with one injected test case per stage."""

import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_df,
    prose,
    vocabulary_path,
    with_conflicting_columns,
)
from tests.llm.test_quality import junk

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def make_numbered_documents(spark, id_text_pairs):
    rows = [
        (doc_id, text, "en", None, text and len(text) or 0)
        for doc_id, text in id_text_pairs
    ]
    return make_df(spark, rows, DOCUMENT_SCHEMA)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Write the input tables and return their directory and the expected output texts by ID."""
    rng = random.Random(11)
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = {
        n: (prose if n % 4 else junk)(rng, rng.randint(60, 300)) for n in range(120)
    }
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in texts]
    passage, item, unique_text, short_text = (
        prose(rng, words) for words in (60, 20, 80, 40)
    )
    clean = {doc_id: text for doc_id, text in texts.items() if doc_id % 4} | {
        200: passage,
        203: short_text,
    }
    injected = {
        201: f"{unique_text}\n{passage}",
        202: texts[1],
        204: short_text.replace(" ", "  ", 1),
        205: f"{prose(rng, 50)} {item} {prose(rng, 50)}",
    }
    make_numbered_documents(spark, (texts | clean | injected).items()).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    make_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    make_df(spark, [(1, item)], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir), clean | {201: unique_text}


def test_removes_injected_cases_and_keeps_clean_documents(spark, corpus):
    data_dir, expected = corpus
    library = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    encoded = corpus_pipeline.run(spark, data_dir).collect()
    assert {row.doc_id: library.decode(row.ids) for row in encoded} == expected
    assert all(row.lossless for row in encoded)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_conflicting_columns_and_empty_input(
    spark, corpus, name, stage
):
    long_text = prose(random.Random(1), 30_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (99, long_text),
    ]
    docs = with_conflicting_columns(
        make_numbered_documents(spark, rows),
        "score",
        "n_removed_lines",
        "n_hit",
        "ids",
        "node",
    )
    result = stage(spark, docs, corpus[0])
    (long_row,) = (row for row in result.collect() if row.doc_id == 99)
    if stage is corpus_pipeline.encode_documents:
        assert long_row.lossless
    else:
        assert result.dtypes == docs.dtypes
        assert long_row == (99, long_text, "en", None, len(long_text), *["clutter"] * 6)
    assert stage(spark, make_numbered_documents(spark, []), corpus[0]).collect() == []
