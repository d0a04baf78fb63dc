"""Prepare raw documents for LLM training: filter, deduplicate, decontaminate and tokenise.

Each stage takes the session, the previous stage's output, and the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All but the last stage preserve their input
columns, whatever their names. Every stage processes full texts and returns no rows for empty input.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, xxhash64

from gridtally.llm.core.tasks import apply_text_transform
from gridtally.llm.dedup import lines, simhash
from gridtally.llm.filters import decontamination, quality
from gridtally.llm.queries import load_bpe_tokenizer, train_quality_model, read_table
from gridtally.llm.tokens import bpe
from gridtally.session import build_session
from gridtally.store.files import ManagedFolder
from gridtally.store.scratch import get_checkpoint_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the compression-based quality classifier.

    Rows are scored on text alone, so duplicates get the same prediction. Null is treated as empty.
    """
    model = train_quality_model(spark, sf_dir)
    return apply_text_transform(
        docs, lambda df: quality.score_quality(df, model).filter("predicted = 1")
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate runs of lines and drop documents that become blank as a result.

    Texts that were already null or blank are kept, as are exact duplicate rows. ``n_chars`` is
    recomputed if present.
    """
    became_blank = (col("n_removed_lines") > 0) & ~col("text").rlike(r"\S")
    deduped_df = apply_text_transform(
        docs, lambda df: lines.remove_repeated_runs(df).filter(~became_blank)
    )
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn("n_chars", coalesce(length("text"), "n_chars"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group (SimHash Hamming distance <= 4).

    Duplicate rows collapse to one, as do all texts with no words. Null ids sort last.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with a benchmark item.

    Rows are checked independently. Null and empty texts never match.
    """
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as BPE token ids and flag whether they round-trip to its text.

    Every row is encoded, regardless of ``doc_id``. Null and empty texts produce no tokens.
    """
    tokenizer = load_bpe_tokenizer()
    texts_df = docs.select(
        "doc_id", "text", xxhash64(coalesce("text", lit(""))).alias("expected")
    )
    decoded_df = bpe.decode_ids(bpe.encode_texts(texts_df, tokenizer), tokenizer)
    return decoded_df.selectExpr(
        "doc_id", "ids", "n_tokens", "xxhash64(decoded) = expected AS lossless"
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each output as Parquet in shared storage."""
    checkpoint_dir = ManagedFolder(spark, get_checkpoint_dir(spark), "corpus")
    docs = read_table(spark, sf_dir, "documents")
    previous_stage = None
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{checkpoint_dir.path}/{name}")
        if previous_stage:
            checkpoint_dir.remove(previous_stage)
        docs = spark.read.parquet(f"{checkpoint_dir.path}/{name}")
        previous_stage = name
    return docs


def main() -> None:
    parser = ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "data_dir", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("to", help="a new folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.to)


if __name__ == "__main__":
    main()
