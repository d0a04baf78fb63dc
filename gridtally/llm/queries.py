"""Predefined queries over a directory containing the ``documents``, ``labels``, ``benchmark``,
``pages`` and ``embeddings`` tables. Each query applies one operator to a whole table.
"""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
)

from gridtally.llm.dedup import embeddings, lines, simhash
from gridtally.llm.filters import decontamination, language_model, quality
from gridtally.llm.tokens import bpe, unigram
from gridtally.llm.web import warc
from gridtally.sources.tables import input_path
from gridtally.store.scratch import new_folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(input_path(data_dir, name))


def held_out(n_buckets: int) -> Column:
    """Flag about one in ``n_buckets`` documents as held out, based only on a hash of ``doc_id``."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_buckets == 0, lit(False))


def load_bpe_tokenizer(tokenizer_dir: str | None = None) -> bpe.BytePairTokenizer:
    """Load the 50,257-token byte-level BPE tokenizer, by default from ``$TOKENIZER_DIR``."""
    return bpe.load_tokenizer(_get_vocabulary_path(tokenizer_dir, "byte_bpe_50k.json"))


def train_quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train the quality classifier on the labelled documents, excluding the 20% held-out set."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return quality.fit_quality_model(docs, labels.filter(~held_out(5)))


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of three lines or fifty words, keeping the first occurrence."""
    return lines.remove_repeated_runs(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def score_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a hidden Markov model trained on 90% of the corpus."""
    return language_model.score_documents(
        read_table(spark, data_dir, "documents"), held_out(10)
    )


def encode_and_decode(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    tokenizer = load_bpe_tokenizer(tokenizer_dir)
    encoded_df = bpe.encode_texts(
        read_table(spark, data_dir, "documents"), tokenizer, packed=True
    )
    return bpe.decode_ids(encoded_df, tokenizer).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is good and whether it meets the threshold."""
    docs = read_table(spark, data_dir, "documents")
    scored_df = quality.score_quality(docs, train_quality_model(spark, data_dir))
    return scored_df.select(
        "doc_id", held_out(5).alias("held_out"), "score", "predicted", "margin"
    )


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's matched words and benchmark items, using ten-word windows."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        array_size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and cluster, linked at Hamming distance <= 4."""
    clusters_df = simhash.cluster_near_duplicates(
        read_table(spark, data_dir, "documents")
    )
    return clusters_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def count_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens in each document's most likely segmentation (32k SentencePiece vocabulary)."""
    scores = unigram.load_piece_scores(
        _get_vocabulary_path(tokenizer_dir, "piece_bpe_32k.model")
    )
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return unigram.count_tokens(docs, scores).drop("text")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files in shared storage, then read them back and index them."""
    archive_dir = new_folder(spark, "archives")
    warc.write_archives(
        read_table(spark, data_dir, "pages"), archive_dir, datetime.now(UTC)
    )
    index_df, quarantine_df = warc.index_archives(
        warc.read_archives(spark, archive_dir)
    )
    quarantine_df.write.parquet(f"{archive_dir}/quarantine")
    return index_df.drop("path", "offset", "length")


def group_near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings by linking those with the same label and cosine similarity >= 0.98."""
    return embeddings.cluster_embeddings(read_table(spark, data_dir, "embeddings"))


def _get_vocabulary_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
