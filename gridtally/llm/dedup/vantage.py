"""Exact Hamming-distance self-join of 64-bit fingerprints using vantage-point trees.

Each node of a VP-tree (Yianilos, 1993) splits points at their median distance from a vantage
point. By the triangle inequality, two points within ``r`` bits of each other are separated only if
both lie within ``r`` of that boundary.

The top levels partition fingerprints into shards that overlap at the boundaries: a point just
outside a boundary is replicated to the inner shard and flagged as ``guest``. Each shard then builds
the rest of the tree in memory.

Distances over all 64 bits concentrate around 32, so with the full radius most points would be
replicated at every level, and the replicas would multiply. Several trees are used instead, each
measuring distance on its own block of bits. A close pair differs in at most one bit of some block,
and each level uses different bits of that block, so a replica only has to cross one boundary, by a
distance of one. Replication then grows with tree depth, which is logarithmic in the input size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    concat,
    inline,
    lit,
    min_by,
    posexplode,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from gridtally.llm.dedup.tiles import UnionFind, Tile, assign_tiles, map_tiles

FINGERPRINT_BITS = 64
_SHARD_COLUMNS = ("tree", "shard")
_LEAF_ROWS = 32
# A shard may reach this multiple of its target size before it is split into tiles.
_REPLICATION_HEADROOM = 16


def find_hamming_links(
    points_df: DataFrame, max_distance: int, shard_rows: int
) -> DataFrame:
    """Return ``(node, other)`` links that connect fingerprints within ``max_distance`` bits.

    The links give the same connected components as the full set of matching pairs.
    ``points_df`` holds distinct fingerprints in ``node`` and is scanned several times.
    """
    count, vantage_point = points_df.select(
        F.count("*"), min_by("node", xxhash64("node"))
    ).first()
    depth = max(1, math.ceil(math.log2(max(count, 1) / shard_rows)))
    trees = _fit_trees(points_df, vantage_point or 0, depth, max_distance)
    shard_assignments = concat(
        *(tree.visits(tree_id) for tree_id, tree in enumerate(trees))
    )
    sharded_df = points_df.select("node", inline(shard_assignments)).filter(
        "shard IS NOT NULL"
    )

    def search_tile(tile: Tile) -> list[np.ndarray]:
        nodes = tile["node"]
        forest = UnionFind(len(tile["node"]))
        for left, right in find_close_pairs(
            nodes.view(np.uint64), ~tile["guest"], max_distance
        ):
            forest.link(left, right)
        is_non_root = nodes != nodes[forest.root]
        return [nodes[is_non_root], nodes[forest.root[is_non_root]]]

    tiled_df = assign_tiles(
        sharded_df, _SHARD_COLUMNS, _REPLICATION_HEADROOM * shard_rows
    ).drop("part")
    return map_tiles(tiled_df, _SHARD_COLUMNS, search_tile, "node long, other long")


def find_close_pairs(
    points: np.ndarray, is_member: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Query a VP-tree of the members with all points, yielding each leaf's matching index pairs."""
    stack = [(np.flatnonzero(is_member), np.arange(len(points)))]
    while stack:
        members, queries = stack.pop()
        if len(members) <= _LEAF_ROWS:
            within_radius = (
                np.bitwise_count(points[members, None] ^ points[queries]) <= radius
            )
            left, right = np.divmod(np.flatnonzero(within_radius), len(queries))
            yield members[left], queries[right]
            continue
        vantage_point = points[members[len(members) // 2]]
        distances = np.bitwise_count(points[members] ^ vantage_point)
        boundary = _histogram_median(np.bincount(distances))
        query_distances = np.bitwise_count(points[queries] ^ vantage_point).astype(
            np.int16
        )
        stack.append(
            (
                members[distances <= boundary],
                queries[query_distances - radius <= boundary],
            )
        )
        stack.append(
            (
                members[distances > boundary],
                queries[query_distances + radius > boundary],
            )
        )


@dataclass(frozen=True)
class _TopLevels:
    """The top levels of a VP-tree, which assign points to shards.

    Each level has a distance from the vantage point and an inclusive bound for its inner branch.
    """

    distances: list[Column]
    boundaries: list[int]
    overlaps: bool

    def visits(self, tree_id: int) -> Column:
        """Return a point's primary shard and, if shards overlap, a replica shard or null per level."""
        levels = list(enumerate(zip(self.distances, self.boundaries)))
        primary_shard = sum(
            shiftleft((distance > boundary).cast("long"), level)
            for level, (distance, boundary) in levels
        )
        shards = [primary_shard]
        if self.overlaps:
            shards += [
                when(distance == boundary + 1, primary_shard - 2**level)
                for level, (distance, boundary) in levels
            ]
        return array(
            *(
                struct(
                    lit(tree_id).alias("tree"),
                    shard.alias("shard"),
                    lit(i > 0).alias("guest"),
                )
                for i, shard in enumerate(shards)
            )
        )


def _fit_trees(
    points_df: DataFrame, vantage_point: int, depth: int, max_distance: int
) -> list[_TopLevels]:
    """Fit the top levels of each tree using each level's median distance over all points.

    A tree with overlapping shards can miss a pair only if it differs in at least two bits of the
    tree's block; without overlap, one bit is enough. The trees are chosen so that a pair missed by
    all of them must differ in at least ``max_distance + 1`` bits.
    """
    differing_bits = col("node").bitwiseXOR(lit(vantage_point).cast("long"))
    bit_blocks = np.array_split(np.arange(FINGERPRINT_BITS), max_distance // 2 + 1)
    distances = [
        [
            bit_count(differing_bits.bitwiseAND(mask))
            for mask in _level_masks(bit_block, depth)
        ]
        for bit_block in bit_blocks
    ]
    levels = [distance for tree in distances for distance in tree]
    distances_df = points_df.select(
        posexplode(array(*levels)).alias("level", "distance")
    )
    histograms = np.zeros((len(levels), FINGERPRINT_BITS + 1), np.int64)
    for level, distance, count in (
        distances_df.groupBy("level", "distance").count().collect()
    ):
        histograms[level, distance] = count
    medians = map(_histogram_median, histograms)
    return [
        _TopLevels(
            tree, [next(medians) for _ in tree], overlaps=2 * tree_id < max_distance
        )
        for tree_id, tree in enumerate(distances)
    ]


def _level_masks(bit_block: np.ndarray, depth: int) -> Iterator[Column]:
    """Split a bit block into odd-width masks, since only those give a balanced median split."""
    depth = min(depth, len(bit_block))
    extra_bit_pairs = (len(bit_block) - depth) // 2
    start_bit = int(bit_block[0])
    for level in range(depth):
        width = 1 + 2 * len(range(level, extra_bit_pairs, depth))
        yield shiftleft(lit(2**width - 1).cast("long"), start_bit)
        start_bit += width


def _histogram_median(histogram: np.ndarray) -> int:
    """Return the distance whose cumulative count is closest to half the total."""
    return int(np.abs(2 * np.cumsum(histogram) - histogram.sum()).argmin())
