"""Test the built-in queries on the sample tables against reference implementations."""

import hashlib
import struct
import zlib

import pytest
from tokenizers import Tokenizer

from gridtally.llm import queries, queries_sql
from tests.llm.support import (
    collect_sorted,
    reference_connected_components,
    vocabulary_path,
)
from tests.llm.test_language_model import unigram_scores
from tests.llm.test_lines import reference_deduplicate_lines
from tests.llm.test_simhash import brute_force_close_pairs, plain_simhash
from tests.support import assert_matches_sql, sample_folder


@pytest.fixture(scope="module")
def sample():
    return sample_folder("sf0.001")


@pytest.fixture(scope="module")
def texts(sample):
    """Return the document texts sorted by ID. IDs are consecutive and start at 0."""
    return [
        doc["text"]
        for doc in sorted(sample.rows("documents"), key=lambda doc: doc["doc_id"])
    ]


def is_held_out(doc_id, num_buckets):
    return zlib.crc32(str(doc_id).encode()) % num_buckets == 0


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def test_repeated_lines(spark, sample, texts):
    actual = collect_sorted(queries.remove_repeated_lines(spark, sample.path), "text")
    assert actual == list(reference_deduplicate_lines(texts)) != texts


def test_likelihood(spark, sample, texts):
    held_out = [is_held_out(doc_id, 10) for doc_id in range(len(texts))]
    result = queries.score_likelihood(spark, sample.path)
    assert collect_sorted(result, "held_out") == held_out
    counts = collect_sorted(result, "n_tokens", "n_known", "train_tokens", "base_score")
    assert counts == unigram_scores(texts, held_out)
    assert (
        result.filter("held_out").selectExpr("sum(score - base_score)").first()[0] > 0
    )


def test_encoding(spark, sample, texts):
    library = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    expected = [
        (
            len(enc.ids),
            sha256(struct.pack(f"<{len(enc.ids)}I", *enc.ids)),
            sha256(text.encode()),
        )
        for text, enc in zip(
            texts, library.encode_batch(texts, add_special_tokens=False)
        )
    ]
    result = queries.encode_and_decode(spark, sample.path)
    assert (
        collect_sorted(result, "n_tokens", "ids_sha256", "decoded_sha256") == expected
    )


def test_quality_classifier_accuracy_on_held_out_documents(spark):
    dataset = sample_folder("sf0.01")
    scored = {
        row.doc_id: row
        for row in queries.classify_quality(spark, dataset.path).collect()
    }
    assert all(row.held_out == is_held_out(doc_id, 5) for doc_id, row in scored.items())
    held_out_labels = [
        label for label in dataset.rows("labels") if is_held_out(label["doc_id"], 5)
    ]
    correct = [
        scored[label["doc_id"]].predicted == label["quality"]
        for label in held_out_labels
    ]
    assert sum(correct) >= 0.95 * len(correct)


def test_benchmark_passages(spark, sample):
    result = queries.find_benchmark_passages(spark, sample.path)
    assert_matches_sql(result, sample, queries_sql.BENCHMARK_PASSAGES_SQL)
    assert not result.filter("contaminated").isEmpty()


def test_near_duplicates(spark, sample, texts):
    fingerprints = list(map(plain_simhash, texts))
    components = reference_connected_components(
        range(len(texts)), brute_force_close_pairs(fingerprints, 4)
    )
    actual = collect_sorted(
        queries.group_near_copies(spark, sample.path), "fingerprint", "component_id"
    )
    assert actual == [
        (f"{value:016x}", components[i]) for i, value in enumerate(fingerprints)
    ]


def test_archives(spark, sample):
    payloads = {page["page_id"]: page["html"].encode() for page in sample.rows("pages")}
    actual = {
        row.page_id: row[1:5]
        for row in queries.archive_pages(spark, sample.path).collect()
    }
    assert actual == {
        key: (len(payload), sha256(payload), "response", None)
        for key, payload in payloads.items()
    }
