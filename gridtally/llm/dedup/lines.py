"""Remove duplicate runs of lines using winnowing.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the minimum hash in each window of lines
as a fingerprint. Here a window is a minimal run that qualifies for removal, so two occurrences of
such a run are guaranteed to share a fingerprint. Positions are joined on fingerprint, and those
with a match (anchors) are extended in both directions.

Extensions are matched by digest rather than pairwise: each is compared with the first occurrence
of its digest. The cost is therefore linear, not quadratic, in the number of occurrences, and a
common line cannot mask a match by first appearing in a different context.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, inline, struct, when

from gridtally.llm.core.tasks import (
    with_arrow_columns,
    document_key,
    temp_column_name,
    sanitise_text,
)
from gridtally.operators.skew import aggregate_for_skew_join
from gridtally.store.scratch import materialise, staging

_DIGEST_BYTES = 16
_RUNS_TYPE = "array<struct<start: int, stop: int>>"


def remove_repeated_runs(
    docs: DataFrame, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """Remove from ``text`` every run of lines that duplicates one starting earlier.

    A run qualifies if it has at least ``min_lines`` lines or ``min_words`` words. Occurrences are
    ordered by ``doc_id``, then by line, so duplicates within a document are also removed, and the
    first occurrence of every line is kept. Lines are split on line feeds and trimmed before
    comparison. Blank lines are ignored, and are removed only from between two removed lines.

    Returns all rows and columns, adding or replacing ``removed_runs`` (zero-based line numbers,
    stop exclusive) and ``n_removed_lines``. Null and empty texts are unchanged, and long texts are
    not truncated. Null ids sort first. Different texts with the same id are ordered by hash; rows
    with the same id and text are treated as one document and get the same result.
    Empty input produces empty output.
    """
    if min_lines < 1 or min_words < 1:
        raise ValueError("A run needs at least one line and one word.")
    winnowing = _Winnowing(min_lines, min_words)
    with staging(docs.sparkSession) as stage:
        hashed_df = stage(_hash_lines(docs, winnowing))
        extensions_df = stage(
            _extend_anchors(hashed_df, _find_anchor_positions(hashed_df), winnowing)
        )
        duplicates_df = materialise(_find_duplicate_runs(extensions_df))

    key_col = temp_column_name()
    runs_col = temp_column_name()
    deduped_col = temp_column_name()
    joined_df = docs.join(
        duplicates_df.toDF(key_col, runs_col), document_key() == col(key_col), "left"
    )
    affected_text = when(col(runs_col).isNotNull(), sanitise_text("text"))
    schema_ddl = (
        f"{deduped_col} string, removed_runs {_RUNS_TYPE}, n_removed_lines long"
    )
    return (
        with_arrow_columns(
            joined_df, _remove_runs_from_batch, schema_ddl, affected_text, runs_col
        )
        .withColumn("text", coalesce(deduped_col, "text"))
        .drop(key_col, runs_col, deduped_col)
    )


@dataclass(frozen=True)
class _Winnowing:
    min_lines: int
    min_words: int

    def hash_text(self, text: str) -> tuple[bytes, list[int], list[tuple[int, int]]]:
        """Return the digests, word counts and selected fingerprints of the non-blank lines."""
        lines = [line for line in map(str.strip, text.split("\n")) if line]
        digests = b"".join(xxhash.xxh3_128_digest(line.encode()) for line in lines)
        word_counts = [len(line.split(None, self.min_words)) for line in lines]
        hashes = _unpack_line_hashes(digests)
        anchors = {anchor for _, _, anchor in self._windows(hashes, word_counts)}
        return digests, word_counts, [(hashes[line], line) for line in sorted(anchors)]

    def extend(
        self, digests: bytes, word_counts: list[int], anchors: list[int]
    ) -> list[tuple]:
        """Return ``(digest, start, stop)`` for each window whose anchor is in ``anchors``."""
        anchor_set = set(anchors)
        return [
            (
                xxhash.xxh3_128_digest(
                    digests[start * _DIGEST_BYTES : stop * _DIGEST_BYTES]
                ),
                start,
                stop,
            )
            for start, stop, anchor in self._windows(
                _unpack_line_hashes(digests), word_counts
            )
            if anchor in anchor_set
        ]

    def _windows(
        self, hashes: list[int], word_counts: list[int]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the shortest qualifying runs that start or end at each line.

        Each window is ``(start, stop, anchor)``, where ``anchor`` is the line with the minimum
        hash. Every qualifying run is covered by the windows it contains.
        """
        n_lines = len(word_counts)
        word_offsets = [0, *accumulate(word_counts)]
        windows = set()
        for boundary, offset in enumerate(word_offsets):
            stop = min(
                boundary + self.min_lines,
                bisect_left(word_offsets, offset + self.min_words),
            )
            start = max(
                boundary - self.min_lines,
                bisect_right(word_offsets, offset - self.min_words) - 1,
            )
            windows.update([(boundary, stop), (start, boundary)])
        for start, stop in windows:
            if start >= 0 and stop <= n_lines:
                yield start, stop, hashes.index(min(hashes[start:stop]), start)


def _hash_lines(docs: DataFrame, winnowing: _Winnowing) -> DataFrame:
    def hash_batch(texts: pa.Array) -> list:
        return list(zip(*map(winnowing.hash_text, texts.to_pylist())))

    schema_ddl = "digests binary, words array<int>, chosen array<struct<fingerprint: long, line: int>>"
    keyed_df = docs.select(document_key().alias("doc"), "text")
    return with_arrow_columns(
        keyed_df, hash_batch, schema_ddl, sanitise_text("text")
    ).drop("text")


def _find_anchor_positions(hashed_df: DataFrame) -> DataFrame:
    """Collect, per document, the lines whose fingerprint was also selected at another position."""
    positions_df = hashed_df.select("doc", inline("chosen"))
    repeated_df = (
        positions_df.groupBy("fingerprint")
        .count()
        .filter("count > 1")
        .hint("rebalance")
    )
    matched_df = positions_df.join(repeated_df, "fingerprint", "left_semi")
    return aggregate_for_skew_join(
        matched_df, ["doc"], collect_set("line").alias("anchors")
    )


def _extend_anchors(
    hashed_df: DataFrame, anchors_df: DataFrame, winnowing: _Winnowing
) -> DataFrame:
    def extend_batch(*columns: pa.Array) -> list:
        return [
            list(map(winnowing.extend, *(column.to_pylist() for column in columns)))
        ]

    schema_ddl = "grown array<struct<digest: binary, start: int, stop: int>>"
    extended_df = with_arrow_columns(
        hashed_df.join(anchors_df, "doc"),
        extend_batch,
        schema_ddl,
        "digests",
        "words",
        "anchors",
    )
    return extended_df.select("doc", inline("grown"))


def _find_duplicate_runs(extensions_df: DataFrame) -> DataFrame:
    """Collect, per document, the extensions that are not the first occurrence of their digest."""
    position = struct("doc", "start")
    first_seen_df = aggregate_for_skew_join(
        extensions_df, ["digest"], F.min(position).alias("first")
    )
    duplicates_df = extensions_df.join(first_seen_df, "digest").filter(
        position > col("first")
    )
    return duplicates_df.groupBy("doc").agg(collect_set(struct("start", "stop")))


def _remove_runs_from_batch(texts: pa.Array, runs: pa.Array) -> list:
    return list(zip(*map(_remove_runs_from_text, texts.to_pylist(), runs.to_pylist())))


def _remove_runs_from_text(
    text: str | None, runs: list[dict] | None
) -> tuple[str | None, list, int]:
    if runs is None:
        return None, [], 0
    merged = []
    for start, stop in sorted((run["start"], run["stop"]) for run in runs):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], stop)
        else:
            merged.append([start, stop])
    lines = text.split("\n")
    non_blank_indices = [index for index, line in enumerate(lines) if line.strip()]
    removed_runs = [
        (non_blank_indices[start], non_blank_indices[stop - 1] + 1)
        for start, stop in merged
    ]
    removed_indices = {
        index for start, stop in removed_runs for index in range(start, stop)
    }
    remaining_lines = (
        line for index, line in enumerate(lines) if index not in removed_indices
    )
    return "\n".join(remaining_lines), removed_runs, len(removed_indices)


def _unpack_line_hashes(digests: bytes) -> list[int]:
    return np.frombuffer(digests, "<i8")[:: _DIGEST_BYTES // 8].tolist()
