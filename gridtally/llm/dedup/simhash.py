"""Cluster near-duplicate texts by their SimHash fingerprints (Charikar, 2002)."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gridtally.llm.core.ragged import (
    lengths_to_offsets,
    pack_lists,
    concat_ranges,
    segment_sums,
)
from gridtally.llm.core.tasks import with_arrow_columns, document_key, temp_column_name
from gridtally.llm.core.words import split_words
from gridtally.llm.dedup.tiles import with_component_ids
from gridtally.llm.dedup.vantage import FINGERPRINT_BITS, find_hamming_links
from gridtally.store.scratch import materialise, staging

# Matches the seed of Spark's built-in xxhash64.
_SEED = 42


def with_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Add or replace ``fingerprint``, the 64-bit SimHash of ``text`` as a long.

    A bit is set if it is set in more than half of the shingle hashes. Shingles are lower-cased
    word n-grams joined by spaces, including duplicates. A text shorter than ``shingle_words`` is
    a single shingle, and a null, empty or blank text has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")
    return with_arrow_columns(
        docs, lambda texts: [_simhash(texts, shingle_words)], "fingerprint long", "text"
    )


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    shard_rows: int = 1024,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each ``(doc_id, text)`` row.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``; the
    search is exact. ``component_id`` is the minimum id in the connected component. Fingerprints
    are deduplicated before the search. ``shard_rows`` is the target shard size and does not affect
    the result.

    Texts are not truncated, and those without words form one cluster. Each input row produces an
    output row, so duplicate rows are preserved. ``component_id`` is null only if all ids in the
    cluster are null. Extra columns are ignored, and empty input produces empty output.
    """
    clusters_df = _cluster_by_fingerprint(docs, shingle_words, max_distance, shard_rows)
    return clusters_df.select(
        "doc.doc_id", col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    shard_rows: int = 1024,
) -> DataFrame:
    """Keep one row with the minimum id from each cluster found by ``cluster_near_duplicates``.

    All columns are preserved. Ties between different texts with that id are broken by text hash.
    """
    clusters_df = _cluster_by_fingerprint(docs, shingle_words, max_distance, shard_rows)
    key_col = temp_column_name()
    rank_col = temp_column_name()
    min_id_df = clusters_df.filter(col("doc.doc_id").eqNullSafe(col("component_id")))
    canonical_keys_df = (
        min_id_df.groupBy("component_id")
        .agg(F.min("doc").alias(key_col))
        .select(key_col)
    )
    # Cast the join keys to exactly the same type so the window can reuse the join's shuffle.
    keyed_df = docs.withColumn(
        key_col, document_key().cast(canonical_keys_df.schema[key_col].dataType)
    )
    canonical_df = keyed_df.join(canonical_keys_df, key_col)
    row_number = F.row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    return (
        canonical_df.withColumn(rank_col, row_number)
        .filter(col(rank_col) == 1)
        .drop(key_col, rank_col)
    )


def _cluster_by_fingerprint(
    docs: DataFrame, shingle_words: int, max_distance: int, shard_rows: int
) -> DataFrame:
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"The distance must be from 0 to {FINGERPRINT_BITS - 1} bits.")
    keyed_df = docs.select(document_key().alias("doc"), "text")
    fingerprinted_df = with_fingerprints(keyed_df, shingle_words)
    with staging(docs.sparkSession) as stage:
        nodes_df = stage(
            fingerprinted_df.select("doc", col("fingerprint").alias("node"))
        )
        links_df = find_hamming_links(
            stage(nodes_df.select("node").distinct()), max_distance, shard_rows
        )
        return materialise(with_component_ids(nodes_df, links_df, "doc.doc_id"))


def _simhash(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = split_words(texts)
    all_words = pack_lists(words.values, np.array([0, len(words.values)]))
    joined = pc.binary_join(all_words, pa.scalar(b" ", pa.large_binary()))[0].as_py()
    word_starts = lengths_to_offsets(words.stops - words.starts + 1)

    n_words = np.diff(words.offsets)
    widths = np.clip(n_words, 1, shingle_words)
    n_shingles = n_words - widths + 1
    first_word_indices = concat_ranges(words.offsets[:-1], n_shingles)
    starts = word_starts[first_word_indices].tolist()
    stops = (
        word_starts[first_word_indices + np.repeat(widths, n_shingles)] - 1
    ).tolist()
    shingles = map(joined.__getitem__, map(slice, starts, stops))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )

    signed_hashes = hashes.view(np.int64)
    offsets = lengths_to_offsets(n_shingles)
    bit_counts = np.column_stack(
        [
            segment_sums((signed_hashes >> bit) & 1, offsets)
            for bit in range(FINGERPRINT_BITS)
        ]
    )
    majority_bits = 2 * bit_counts > n_shingles[:, None]
    return np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
