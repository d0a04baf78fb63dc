"""Skew-tolerant pairwise comparison of the rows within each bucket.

A bucket that is too large for one task is hash-partitioned, and each pair of partitions forms a
*tile*. A tile emits a spanning forest of its links, so its output is never larger than its
input.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridtally.llm.core.tasks import to_record_batch
from gridtally.operators.components import connected_components
from gridtally.operators.skew import aggregate_for_skew_join
from gridtally.store.scratch import broadcast_if_small

TILE_COLUMNS = ("low_part", "high_part")
_OUTPUT_BATCH_ROWS = 10_000

Tile = dict[str, np.ndarray]


def assign_tiles(
    df: DataFrame,
    bucket_cols: Sequence[str],
    part_rows: int,
    clique_expr: str = "int(NULL)",
) -> DataFrame:
    """Assign each row a ``part`` by hashing ``node``, and replicate it to that partition's tiles.

    Rows with the same ``clique_expr`` value need not be compared. If an oversized bucket has
    exactly one clique, its members get dedicated partitions (``settled_parts``), which are paired
    only with the partitions of the remaining rows (``open_parts``), not with each other.
    """
    sizes_df = df.groupBy(*bucket_cols).agg(
        count("*").alias("size"),
        expr(
            f"IF(min({clique_expr}) = max({clique_expr}), count({clique_expr}), 0) AS settled"
        ),
    )
    oversized_df = sizes_df.where(col("size") > part_rows).selectExpr(
        *bucket_cols,
        f"ceil((size - settled) / {part_rows}) AS open_parts",
        f"ceil(settled / {part_rows}) AS settled_parts",
    )
    n_open_parts = coalesce("open_parts", lit(1))
    n_clique_parts = coalesce("settled_parts", lit(0))
    in_clique_part = expr(clique_expr).isNotNull() & (n_clique_parts > 0)
    node_hash = xxhash64("node")
    part = when(
        in_clique_part, n_open_parts + pmod(node_hash, n_clique_parts)
    ).otherwise(pmod(node_hash, n_open_parts))
    n_tiles = when(in_clique_part, n_open_parts).otherwise(
        n_open_parts + n_clique_parts
    )
    return (
        df.join(broadcast_if_small(oversized_df), list(bucket_cols), "left")
        .where(n_tiles > 0)
        .withColumn("part", part)
        .withColumn("facing", explode(sequence(lit(0), n_tiles - 1)))
        .withColumn("low_part", least("part", "facing"))
        .withColumn("high_part", greatest("part", "facing"))
        .drop("open_parts", "settled_parts", "facing")
    )


def map_tiles(
    tiled_df: DataFrame,
    bucket_cols: Sequence[str],
    tile_fn: Callable[[Tile], Sequence],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``tile_fn`` to each tile with at least two rows.

    ``tile_fn`` takes the tile's columns and returns one NumPy array per output field. Tiles are
    numerous and mostly tiny, so each task reads them from a single sorted stream.
    """
    key_cols = [*bucket_cols, *TILE_COLUMNS]
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results, n_buffered = [], 0
        for result in map(tile_fn, _iter_complete_tiles(batches, key_cols)):
            if len(result[0]):
                results.append(result)
                n_buffered += len(result[0])
            if n_buffered >= _OUTPUT_BATCH_ROWS:
                yield to_record_batch(
                    list(map(np.concatenate, zip(*results))), arrow_schema
                )
                results, n_buffered = [], 0
        if results:
            yield to_record_batch(
                list(map(np.concatenate, zip(*results))), arrow_schema
            )

    return (
        tiled_df.repartition(*key_cols)
        .sortWithinPartitions(*key_cols, "node")
        .mapInArrow(process_partition, schema)
    )


def with_component_ids(df: DataFrame, links_df: DataFrame, id_column: str) -> DataFrame:
    """Add ``component_id``, the minimum id in the connected component of each row's ``node``."""
    components_df = connected_components(links_df)
    labelled_df = df.join(components_df, "node", "left").withColumn(
        "leader", coalesce("leader", "node")
    )
    min_ids_df = aggregate_for_skew_join(
        labelled_df, ["leader"], F.min(id_column).alias("component_id")
    )
    return labelled_df.join(min_ids_df, "leader").drop("leader")


class UnionFind:
    """Disjoint sets over a tile's rows. ``root`` holds the lowest row index in each row's set."""

    def __init__(self, size: int) -> None:
        self.root = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while (roots_differ := self.root[left] != self.root[right]).any():
            left = self.root[left[roots_differ]]
            right = self.root[right[roots_differ]]
            np.minimum.at(self.root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparents := self.root[self.root], self.root):
                self.root = grandparents


def _iter_complete_tiles(
    batches: Iterator[pa.RecordBatch], key_cols: Sequence[str]
) -> Iterator[Tile]:
    partial_tile = None
    for batch in batches:
        columns = {
            name: batch[name].to_numpy(zero_copy_only=False)
            for name in batch.schema.names
        }
        if partial_tile:
            columns = {
                name: np.concatenate([partial_tile[name], columns[name]])
                for name in columns
            }
        key_changed = np.any(
            [columns[name][1:] != columns[name][:-1] for name in key_cols], axis=0
        )
        starts = [0, *(np.flatnonzero(key_changed) + 1).tolist()]
        for start, stop in pairwise(starts):
            if stop - start > 1:
                yield {name: values[start:stop] for name, values in columns.items()}
        partial_tile = {name: values[starts[-1] :] for name, values in columns.items()}
    if partial_tile and len(partial_tile["node"]) > 1:
        yield partial_tile
