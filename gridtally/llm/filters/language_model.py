"""Score texts with a hidden Markov language model trained on the corpus itself.

Each hidden state emits a *symbol*: the end-of-text marker, one of the most frequent words, or a
suffix-based class for any other word. A class then emits a word in proportion to its count. This
keeps the model's matrices at a fixed size, while the vocabulary table grows with the corpus.
Counts of frequent words are broadcast, and the rest are looked up with a join. This keeps most
tokens and all hot keys out of the shuffle.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    when,
)

from gridtally.llm.core.ragged import (
    lengths_to_offsets,
    pack_bytes,
    pack_lists,
    segment_sums,
    unpack_bytes,
)
from gridtally.llm.core.tasks import (
    MEGABYTE,
    with_arrow_columns,
    pieces,
    broadcast_model,
)
from gridtally.llm.core.words import split_words
from gridtally.llm.filters.markov import (
    HiddenMarkovModel,
    split_into_segments,
    initialise_model,
    count_neighbours,
)
from gridtally.store.scratch import materialise, staging

SMOOTHING = 0.1
# Symbol ids are assigned in order: word classes, end-of-text, then the most frequent words.
_NUM_WORD_CLASSES = 509
_END_SYMBOL = _NUM_WORD_CLASSES
_SYMBOL_DTYPE = np.dtype("<u2")
_MAX_FREQUENT_WORD_LENGTH = 64
_SEGMENT_TOKENS = 256
_TOKENS_PER_BATCH = 2**18
# Total emission pseudocount per state, distributed according to corpus frequencies.
_PRIOR_TOKENS = 1000


def score_documents(
    docs: DataFrame,
    held_out: Column | None = None,
    n_states: int = 16,
    iterations: int = 5,
    n_word_symbols: int = 4096,
    frequent_words: int = 2**19,
) -> DataFrame:
    """Train on the rows of ``(doc_id, text)`` that are not ``held_out``, and score all rows.

    Tokens are lower-cased, whitespace-separated words, followed by an end-of-text token. Each of
    the Baum-Welch ``iterations`` reads all training tokens in segments of 256, while scoring uses
    whole texts. The top ``n_word_symbols`` words get a dedicated symbol, and at most
    ``frequent_words`` words are broadcast.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability under a unigram model with add-0.1
    smoothing) and ``score`` (log10 probability under the HMM). Both give unseen words a count
    of 0.1.

    Null or empty text contains only the end-of-text token. A null ``held_out`` is treated as
    false. Rows are counted and scored independently, regardless of id. With no training rows, all
    symbols are equally likely. Extra columns are ignored, and empty input produces empty output.
    """
    if (
        n_states < 1
        or not 0 <= n_word_symbols < np.iinfo(_SYMBOL_DTYPE).max - _END_SYMBOL
    ):
        raise ValueError(
            "The model needs a state, and its symbols must fit in 16 bits."
        )
    is_held_out = lit(False) if held_out is None else coalesce(held_out, lit(False))
    input_df = docs.select("doc_id", is_held_out.alias("held_out"), "text")
    train_df = input_df.filter("NOT held_out")
    with staging(docs.sparkSession) as stage:
        vocabulary_df = stage(_count_words(train_df))
        lexicon = _build_lexicon(
            vocabulary_df, train_df.count(), n_word_symbols, frequent_words
        )
        encoded_df = stage(_encode_documents(input_df, lexicon))
        model = train(
            encoded_df.filter("NOT held_out"), lexicon.masses, n_states, iterations
        )
        scored_df = _with_log_likelihood(
            encoded_df.drop("rare_words"), model, lexicon.masses
        )
        joined_df = scored_df.join(
            _rare_word_totals(encoded_df, vocabulary_df), "row", "left"
        )
        log_counts = col("log_counts") + coalesce("rare_log_counts", lit(0.0))
        return materialise(
            joined_df.select(
                "doc_id",
                "held_out",
                "n_tokens",
                (col("n_known") + coalesce("rare_known", lit(0))).alias("n_known"),
                lit(lexicon.tokens).cast("long").alias("train_tokens"),
                (log_counts - col("n_tokens") * lexicon.log_total).alias("base_score"),
                (log_counts + col("log_per_count")).alias("score"),
            )
        )


def train(
    sequences_df: DataFrame, frequencies: np.ndarray, n_states: int, iterations: int
) -> HiddenMarkovModel:
    """Train an HMM with Baum-Welch on the packed ``symbols`` column."""

    def count_batch_neighbours(symbols: np.ndarray, _: np.ndarray) -> np.ndarray:
        return count_neighbours(symbols, len(frequencies))

    model = initialise_model(
        frequencies, _aggregate_counts(sequences_df, count_batch_neighbours), n_states
    )
    for _ in range(iterations):
        counts = _aggregate_counts(sequences_df, partial(_expected_counts, model))
        model = model.reestimated(
            counts, _PRIOR_TOKENS * frequencies / frequencies.sum()
        )
    return model


@dataclass(frozen=True)
class _Lexicon:
    """Frequent words in descending order of count, with totals for the full vocabulary."""

    words: pa.Array
    counts: np.ndarray
    # Total smoothed count of the tokens mapped to each symbol.
    masses: np.ndarray
    texts: int
    tokens: int
    log_total: float

    def encode(self, texts: pa.Array) -> list:
        words = split_words(texts)
        ranks = pc.index_in(words.values, self.words).fill_null(-1).to_numpy()
        is_rare = ranks < 0
        word_symbols = _END_SYMBOL + 1 + ranks
        use_class = is_rare | (word_symbols >= len(self.masses))
        symbols = np.where(use_class, _word_classes(words.values), word_symbols).astype(
            _SYMBOL_DTYPE
        )
        n_tokens = np.diff(words.offsets) + 1
        n_rare = segment_sums(is_rare, words.offsets)
        log_counts = np.append(np.log10(self.counts + SMOOTHING), 0)[ranks]
        return [
            pack_bytes(
                np.insert(symbols, words.offsets[1:], _END_SYMBOL),
                lengths_to_offsets(n_tokens),
            ),
            pack_lists(words.values.filter(is_rare), lengths_to_offsets(n_rare)),
            n_tokens,
            n_tokens - n_rare - (self.texts == 0),
            segment_sums(log_counts, words.offsets)
            + math.log10(self.texts + SMOOTHING),
        ]


def _count_words(train_df: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for (texts,) in pieces(batch.columns, 8 * MEGABYTE):
                words, counts = split_words(texts).values.value_counts().flatten()
                columns = [words.cast(pa.binary()), _word_classes(words), counts]
                yield pa.record_batch(columns, ["word", "word_class", "uses"])

    partial_counts_df = train_df.select("text").mapInArrow(
        count_partition, "word binary, word_class int, uses long"
    )
    return partial_counts_df.groupBy("word", "word_class").agg(
        F.sum("uses").alias("uses")
    )


def _build_lexicon(
    vocabulary_df: DataFrame, n_texts: int, n_word_symbols: int, frequent_words: int
) -> _Lexicon:
    """Build the lexicon, selecting words by whole frequency bands to avoid a global sort."""
    is_short = octet_length("word") <= _MAX_FREQUENT_WORD_LENGTH
    banded_df = vocabulary_df.withColumn(
        "band", when(is_short, floor(4 * log2("uses")) + 1).otherwise(0)
    )
    histogram = (
        banded_df.groupBy("band", "word_class").agg(count("*"), F.sum("uses")).toArrow()
    )
    bands, classes, n_words, token_counts = (
        column.to_numpy() for column in histogram.columns
    )
    n_words_at_or_above = np.cumsum(np.bincount(bands, n_words)[::-1])[::-1]
    min_band = max(1, int(np.sum(n_words_at_or_above > frequent_words)))
    top_words = banded_df.filter(col("band") >= min_band).drop("band").toArrow()
    top_words = top_words.sort_by([("uses", "descending"), ("word", "ascending")])

    counts = top_words["uses"].to_numpy()
    word_symbol_masses = counts[:n_word_symbols] + SMOOTHING
    word_symbol_classes = top_words["word_class"].to_numpy()[:n_word_symbols]
    class_masses = (
        np.bincount(classes, token_counts + SMOOTHING * n_words, _NUM_WORD_CLASSES)
        + SMOOTHING
    )
    class_masses -= np.bincount(
        word_symbol_classes, word_symbol_masses, _NUM_WORD_CLASSES
    )
    n_tokens = int(token_counts.sum()) + n_texts
    vocabulary_size = int(n_words.sum()) + (n_texts > 0)
    return _Lexicon(
        top_words["word"].combine_chunks().cast(pa.large_binary()),
        counts,
        np.concatenate([class_masses, [n_texts + SMOOTHING], word_symbol_masses]),
        n_texts,
        n_tokens,
        math.log10(n_tokens + SMOOTHING * (vocabulary_size + 1)),
    )


def _encode_documents(docs: DataFrame, lexicon: _Lexicon) -> DataFrame:
    """Encode each text as symbols, with partial scores for frequent words and a rare word list."""
    broadcast_lexicon = broadcast_model(docs.sparkSession, lexicon)
    schema = "symbols binary, rare_words array<binary>, n_tokens long, n_known long, log_counts double"
    encoded_df = with_arrow_columns(
        docs,
        lambda texts: broadcast_lexicon.value.encode(texts),
        schema,
        "text",
        piece_bytes=4 * MEGABYTE,
    )
    return encoded_df.drop("text").withColumn("row", monotonically_increasing_id())


def _aggregate_counts(
    sequences_df: DataFrame, count_fn: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum ``count_fn(symbols, offsets)`` within each partition, then merge with a shuffle."""
    size = len(count_fn(np.zeros(1, _SYMBOL_DTYPE), np.arange(2)))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(size)
        for batch in batches:
            for (packed,) in pieces(
                batch.columns, _TOKENS_PER_BATCH * _SYMBOL_DTYPE.itemsize
            ):
                totals += count_fn(*_unpack_symbols(packed))
        indices = np.flatnonzero(totals)
        yield pa.record_batch([indices, totals[indices]], ["cell", "total"])

    partial_counts_df = sequences_df.select("symbols").mapInArrow(
        aggregate_partition, "cell long, total double"
    )
    indices, totals = partial_counts_df.groupBy("cell").sum("total").toArrow().columns
    return np.bincount(indices.to_numpy(), totals.to_numpy(), size)


def _expected_counts(
    model: HiddenMarkovModel, symbols: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    return model.expected_counts(
        symbols, *split_into_segments(offsets, _SEGMENT_TOKENS)
    )


def _with_log_likelihood(
    encoded_df: DataFrame, model: HiddenMarkovModel, masses: np.ndarray
) -> DataFrame:
    """Add each text's log10 probability, excluding the term contributed by its word counts."""

    def score_batch(packed: pa.Array) -> list:
        symbols, offsets = _unpack_symbols(packed)
        return [
            model.log10_likelihoods(symbols, offsets)
            - segment_sums(np.log10(masses)[symbols], offsets)
        ]

    return with_arrow_columns(
        encoded_df,
        score_batch,
        "log_per_count double",
        "symbols",
        piece_bytes=8 * MEGABYTE,
    )


def _rare_word_totals(encoded_df: DataFrame, vocabulary_df: DataFrame) -> DataFrame:
    tokens_df = encoded_df.select("row", explode("rare_words").alias("word"))
    grouped = tokens_df.join(vocabulary_df, "word", "left").groupBy("row")
    return grouped.agg(
        count("uses").alias("rare_known"),
        F.sum(log10(coalesce("uses", lit(0)) + SMOOTHING)).alias("rare_log_counts"),
    )


def _word_classes(words: pa.Array) -> np.ndarray:
    """Bucket words by their last two bytes, which indicate language, inflection and punctuation."""
    data, offsets = unpack_bytes(words)
    last = offsets[1:] - 1
    return (
        data[np.maximum(last - 1, offsets[:-1])].astype(np.int32) * 131 + data[last]
    ) % _NUM_WORD_CLASSES


def _unpack_symbols(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = unpack_bytes(packed)
    return data.view(_SYMBOL_DTYPE), offsets // _SYMBOL_DTYPE.itemsize
