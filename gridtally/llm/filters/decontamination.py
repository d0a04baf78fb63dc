"""Detect and remove benchmark contamination in training documents.

The hashes of the benchmark's word windows (n-grams) are broadcast. Tasks hash a sliding window over
each document and verify every candidate match word by word, so documents are never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from gridtally.llm.core.ragged import (
    parent_indices,
    pack_lists,
    concat_ranges,
    segment_sums,
    unpack_bytes,
    unpack_lists,
)
from gridtally.llm.core.tasks import (
    MEGABYTE,
    with_arrow_columns,
    broadcast_model,
    temp_column_name,
    sanitise_text,
)
from gridtally.llm.core.words import ASCII_NON_ALPHANUMERIC, Words, split_words
from gridtally.store.scratch import materialise

# An odd number close to 2^64 divided by the golden ratio, which mixes well as a hash multiplier.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CONTAMINATION_FIELDS = {
    "n_words": "long",
    "n_hit": "long",
    "item_ids": "array<string>",
    "hit_words": "array<int>",
    "spans": "array<struct<start: int, stop: int>>",
    "shortened": "string",
}


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shard_bytes: int = 16 * MEGABYTE,
) -> DataFrame:
    """Flag the words in ``text`` that match a window from the ``(item_id, text)`` benchmark.

    Words are lower-cased runs of ASCII letters, digits and non-ASCII characters. A window is
    ``window_words`` consecutive words of an item, or the whole item if it is shorter. A benchmark
    larger than ``shard_bytes`` is broadcast in shards of about that size, each requiring one pass
    over the documents.

    Adds or replaces ``n_words``, ``n_hit``, ``item_ids`` (sorted, as strings), ``spans`` (0-based
    character offsets of runs of matched words, stop exclusive) and ``contaminated``. Texts are not
    truncated, and null text is treated as empty in both tables. Rows are processed independently.
    Item ids are deduplicated. Null item ids are omitted, but their words still count as matches.
    An empty benchmark produces no matches.
    """
    scanned_df, temp_names = _scan_benchmark_shards(
        docs, benchmark, window_words, shard_bytes
    )
    output_cols = {
        name: col(temp_names[name])
        for name in ("n_words", "n_hit", "item_ids", "spans")
    }
    return scanned_df.withColumns(
        {**output_cols, "contaminated": output_cols["n_hit"] > 0}
    ).drop(*temp_names.values())


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: str = "documents",
    window_words: int = 10,
    shard_bytes: int = 16 * MEGABYTE,
) -> DataFrame:
    """Remove the ``"documents"`` or the ``"spans"`` that ``find_contamination`` reports.

    The schema is unchanged. Separators around a removed span are kept so words do not merge.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"Cannot remove {remove!r}; choose 'documents' or 'spans'.")
    scanned_df, temp_names = _scan_benchmark_shards(
        docs, benchmark, window_words, shard_bytes
    )
    if remove == "documents":
        return scanned_df.filter(col(temp_names["n_hit"]) == 0).drop(
            *temp_names.values()
        )
    return scanned_df.withColumn(
        "text", coalesce(temp_names["shortened"], "text")
    ).drop(*temp_names.values())


def _scan_benchmark_shards(
    docs: DataFrame, benchmark: DataFrame, window_words: int, shard_bytes: int
) -> tuple[DataFrame, dict[str, str]]:
    """Return the documents with matches from all shards, and each field's temporary column name."""
    if window_words < 1:
        raise ValueError("A window needs at least one word.")
    items_df = benchmark.select(
        col("item_id").cast("string"), sanitise_text("text").alias("text")
    )
    total_bytes = items_df.select(
        F.sum(octet_length(concat_ws(" ", "item_id", "text")))
    ).first()[0]
    n_shards = max(1, math.ceil((total_bytes or 0) / shard_bytes))
    temp_names = {name: temp_column_name() for name in _CONTAMINATION_FIELDS}
    schema = ", ".join(
        f"{temp_names[name]} {data_type}"
        for name, data_type in _CONTAMINATION_FIELDS.items()
    )
    state_cols = {
        temp_names[name]: array().cast(_CONTAMINATION_FIELDS[name])
        for name in ("item_ids", "hit_words")
    }

    def scan_shard(df: DataFrame, shard: int) -> DataFrame:
        shard_df = items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(n_shards)) == shard
        )
        index = broadcast_model(
            docs.sparkSession,
            _build_benchmark_index(shard_df.distinct().toArrow(), window_words),
        )
        return with_arrow_columns(
            df,
            lambda *arrays: index.value.scan(*arrays),
            schema,
            sanitise_text("text"),
            *state_cols,
        )

    scanned_df = scan_shard(docs.withColumns(state_cols), 0)
    for shard in range(1, n_shards):
        scanned_df = scan_shard(materialise(scanned_df), shard)
    return scanned_df, temp_names


@dataclass(frozen=True)
class _WindowSet:
    """Distinct windows of a single length, sorted by hash, with their source benchmark items."""

    length: int
    hashes: np.ndarray
    # Prefilter indexed by a hash's leading bits. Lets most windows skip the binary search.
    sieve: np.ndarray
    item_words: np.ndarray
    starts: np.ndarray
    item_offsets: np.ndarray
    items: np.ndarray

    def occurrences(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and window index of each match in ``word_ids``."""
        hashes = _window_hashes(word_ids, self.length)
        positions = np.flatnonzero(
            self.sieve[_prefilter_slots(hashes, len(self.sieve))]
        )
        lower_bounds = np.searchsorted(self.hashes, hashes[positions], "left")
        n_candidates = (
            np.searchsorted(self.hashes, hashes[positions], "right") - lower_bounds
        )
        positions = np.repeat(positions, n_candidates)
        windows = concat_ranges(lower_bounds, n_candidates)
        for step in range(self.length):
            is_match = (
                word_ids[positions + step]
                == self.item_words[self.starts[windows] + step]
            )
            positions = positions[is_match]
            windows = windows[is_match]
        return positions, windows


@dataclass(frozen=True)
class _BenchmarkIndex:
    vocabulary: pa.Array
    item_ids: list[str | None]
    window_sets: list[_WindowSet]

    def scan(
        self, texts: pa.Array, prev_item_ids: pa.Array, prev_hits: pa.Array
    ) -> list:
        """Return the contamination columns for a batch, merged with previous shards' matches."""
        words = split_words(texts, ASCII_NON_ALPHANUMERIC)
        doc_indices = parent_indices(words.offsets)
        item_ids = list(map(set, prev_item_ids.to_pylist()))
        hit_mask = np.zeros(len(doc_indices), bool)
        prev_positions, prev_offsets = unpack_lists(prev_hits)
        hit_mask[
            words.offsets[parent_indices(prev_offsets)] + prev_positions.to_numpy()
        ] = True

        word_ids = pc.index_in(words.values, self.vocabulary).fill_null(-1).to_numpy()
        for window_set in self.window_sets:
            positions, windows = window_set.occurrences(word_ids)
            within_doc = (
                doc_indices[positions] == doc_indices[positions + window_set.length - 1]
            )
            positions = positions[within_doc]
            windows = windows[within_doc]
            for step in range(window_set.length):
                hit_mask[positions + step] = True
            for doc, window in set(
                zip(doc_indices[positions].tolist(), windows.tolist())
            ):
                items = window_set.items[
                    window_set.item_offsets[window] : window_set.item_offsets[
                        window + 1
                    ]
                ]
                item_ids[doc].update(self.item_ids[item] for item in items)

        positions = np.flatnonzero(hit_mask)
        positions_in_doc = (positions - words.offsets[doc_indices[positions]]).astype(
            np.int32
        )
        return [
            np.diff(words.offsets),
            segment_sums(hit_mask, words.offsets),
            [sorted(ids - {None}) for ids in item_ids],
            pack_lists(positions_in_doc, np.searchsorted(positions, words.offsets)),
            *zip(*_remove_spans(texts, words, hit_mask)),
        ]


def _build_benchmark_index(items: pa.Table, window_words: int) -> _BenchmarkIndex:
    words = split_words(items["text"].combine_chunks(), ASCII_NON_ALPHANUMERIC)
    encoded = words.values.dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    item_indices = parent_indices(words.offsets).astype(np.int32)
    n_words = np.diff(words.offsets)
    lengths = np.minimum(n_words, window_words)
    window_sets = []
    for length in np.unique(lengths[lengths > 0]).tolist():
        item_mask = lengths == length
        starts = concat_ranges(
            words.offsets[:-1][item_mask], n_words[item_mask] - length + 1
        ).astype(np.int32)
        hashes = _window_hashes(word_ids, length)
        starts = starts[np.argsort(hashes[starts], kind="stable")]
        differs_from_prev = [
            np.diff(word_ids[starts + step], prepend=-1) != 0 for step in range(length)
        ]
        first_indices = np.flatnonzero(np.any(differs_from_prev, axis=0))
        prefilter = np.zeros(2 ** min(26, len(first_indices).bit_length() + 5), bool)
        prefilter[_prefilter_slots(hashes[starts], len(prefilter))] = True
        item_offsets = np.append(first_indices, len(starts)).astype(np.int32)
        distinct_starts = starts[first_indices]
        window_sets.append(
            _WindowSet(
                length,
                hashes[distinct_starts],
                prefilter,
                word_ids,
                distinct_starts,
                item_offsets,
                item_indices[starts],
            )
        )
    return _BenchmarkIndex(
        encoded.dictionary, items["item_id"].to_pylist(), window_sets
    )


def _window_hashes(word_ids: np.ndarray, length: int) -> np.ndarray:
    """Compute a polynomial hash for each window of ``length`` consecutive word ids."""
    values = word_ids.astype(np.uint64)
    hashes = np.zeros(max(len(word_ids) - length + 1, 0), np.uint64)
    for step in range(length):
        hashes += values[step : step + len(hashes)]
        hashes *= _MULTIPLIER
    return hashes


def _prefilter_slots(hashes: np.ndarray, n_slots: int) -> np.ndarray:
    return (hashes >> np.uint64(65 - n_slots.bit_length())).view(np.int64)


def _remove_spans(
    texts: pa.Array, words: Words, hit_mask: np.ndarray
) -> Iterator[tuple[list, str | None]]:
    """Yield each text's matched spans and the text without them (None if nothing matched)."""
    data, text_offsets = unpack_bytes(texts)
    for doc, n_hit in enumerate(segment_sums(hit_mask, words.offsets).tolist()):
        if not n_hit:
            yield [], None
            continue
        word_start, word_stop = words.offsets[doc : doc + 2]
        run_bounds = word_start + np.flatnonzero(
            np.diff(hit_mask[word_start:word_stop], prepend=False, append=False)
        )
        split_offsets = np.column_stack(
            [words.starts[run_bounds[::2]], words.stops[run_bounds[1::2] - 1]]
        ).ravel()
        start, stop = text_offsets[doc : doc + 2]
        parts = [
            part.tobytes().decode()
            for part in np.split(data[start:stop], split_offsets - start)
        ]
        char_offsets = np.cumsum([len(part) for part in parts]).tolist()
        yield list(zip(char_offsets[::2], char_offsets[1::2])), "".join(parts[::2])
