"""Cluster near-duplicate embeddings: retrieve by binary code, then rerank by cosine similarity.

The hash tables hold only compact codes. A full vector is joined back only for the buckets that
contain another code close to its own.

Large, dense clusters skip pairwise comparison. Their centroids are estimated from a sample, and
vectors within half the threshold angle of a centroid form a clique, whose links can be counted
directly.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    first,
    isnotnull,
    lit,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from gridtally.llm.core.ragged import pack_bytes, pack_lists, segment_sums, unpack_lists
from gridtally.llm.core.tasks import with_arrow_columns, broadcast_model
from gridtally.llm.dedup.quantiser import (
    SIGNATURE_WORDS,
    Quantiser,
    fit_quantiser,
    l2_normalise,
)
from gridtally.llm.dedup.tiles import (
    TILE_COLUMNS,
    UnionFind,
    Tile,
    assign_tiles,
    map_tiles,
    with_component_ids,
)
from gridtally.operators.skew import aggregate_for_skew_join
from gridtally.store.scratch import materialise, staging

_BUCKET_COLUMNS = ("scope", "hash_table", "key")
_TILE_ASSIGNMENT_COLUMNS = (*_BUCKET_COLUMNS, *TILE_COLUMNS, "part")
_SIGNATURE_COLUMNS = [f"signature_{word}" for word in range(SIGNATURE_WORDS)]
# Minimum cluster size for a centroid, and the number of sampled vectors searched for centroids.
_CENTRE_SUPPORT, _CENTRE_SAMPLE = 4, 1024


def cluster_embeddings(
    vectors: DataFrame,
    threshold: float = 0.98,
    recall: float = 0.999,
    sample_rows: int = 4096,
    part_rows: int = 1024,
) -> DataFrame:
    """Cluster ``(vec_id, embedding, label)`` rows by cosine similarity within each label.

    Returns one row per input row with ``vec_id``, ``n_links`` (the number of other rows linked to
    it), ``component_id`` (the minimum id in its connected component) and ``kept`` (whether it has
    that id). Pairs below ``threshold`` are never linked. A pair at the threshold is found with a
    probability of about ``recall``, closer pairs with a higher one, and identical vectors always.
    The quantiser is fitted on at most ``sample_rows`` distinct vectors, but all are indexed.
    Buckets larger than ``part_rows`` are split across tasks and still searched exhaustively.

    A row has no links if its label is null, or its vector is null, empty, all zeros, or contains
    a null or non-finite value. Vectors of different dimensions are never linked. Duplicate rows
    count as linked to each other. A null id never identifies a component and is never kept. Extra
    columns are ignored, and empty input produces empty output.
    """
    if not (0 < threshold <= 1 and 0 < recall <= 1):
        raise ValueError("The threshold and the recall must be above 0 and at most 1.")
    keyed_df = _with_scope_and_node(vectors)
    with staging(vectors.sparkSession) as stage:
        ids_df = stage(keyed_df.select("vec_id", "node"))
        distinct_df = stage(_deduplicate_vectors(keyed_df))
        n_vectors = max(distinct_df.count(), 1)
        sample = _sample_unit_vectors(distinct_df, n_vectors, sample_rows)
        quantiser = fit_quantiser(sample, n_vectors, threshold, recall)
        codes_df = stage(
            _quantise_vectors(
                distinct_df,
                quantiser,
                _find_dense_centroids(sample, threshold),
                threshold,
            )
        )
        candidates_df = (
            _retrieve_candidates(codes_df, quantiser.radius, part_rows)
            .join(codes_df.select("node", "keys", "clique", "copies"), "node")
            .join(distinct_df.select("node", "embedding"), "node")
        )
        links_df = stage(
            _rerank_candidates(candidates_df, threshold).union(
                _link_duplicates_and_cliques(codes_df)
            )
        )
        return materialise(_assign_components(ids_df, links_df))


def _with_scope_and_node(vectors: DataFrame) -> DataFrame:
    """Add the blocking key ``scope`` and the vector digest ``node``, null for invalid rows."""

    def hash_vectors(embeddings: pa.Array, scopes: pa.Array) -> list:
        elements, offsets = unpack_lists(embeddings)
        values = elements.to_numpy(zero_copy_only=False).astype(np.float64)
        is_valid = (segment_sums(~np.isfinite(values), offsets) == 0) & (
            segment_sums(values != 0, offsets) > 0
        )
        is_valid &= scopes.is_valid().to_numpy(zero_copy_only=False)
        seeds = scopes.fill_null(0).to_numpy().view(np.uint64).tolist()
        nodes = map(
            xxhash.xxh3_128_digest, pack_bytes(values, offsets).to_pylist(), seeds
        )
        return [pa.array(list(nodes), mask=~is_valid)]

    scope = when(isnotnull("label"), xxhash64("label", array_size("embedding")))
    scoped_df = vectors.select("vec_id", "embedding", scope.alias("scope"))
    return with_arrow_columns(
        scoped_df, hash_vectors, "node binary", "embedding", "scope"
    )


def _deduplicate_vectors(keyed_df: DataFrame) -> DataFrame:
    grouped = keyed_df.filter("node IS NOT NULL").groupBy("node", "scope")
    return grouped.agg(
        first("embedding").alias("embedding"), count("*").alias("copies")
    )


def _sample_unit_vectors(
    distinct_df: DataFrame, n_vectors: int, sample_rows: int
) -> np.ndarray:
    """Sample the vectors and return those of the most common dimension, L2-normalised."""
    oversampled_df = distinct_df.filter(
        pmod(xxhash64("node"), lit(n_vectors)) < 2 * sample_rows
    )
    sample = (
        oversampled_df.orderBy("node").limit(sample_rows).select("embedding").toArrow()
    )
    by_dimension = (
        vectors
        for _, vectors in _unit_vectors_by_dimension(
            sample["embedding"].combine_chunks()
        )
    )
    return max(by_dimension, key=len, default=np.ones((1, 1)))


def _find_dense_centroids(sample: np.ndarray, threshold: float) -> np.ndarray:
    """Return the normalised centroids of the largest clusters of similar vectors in the sample."""
    unit_vectors = sample[:_CENTRE_SAMPLE]
    centroids = []
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) | np.eye(
        len(unit_vectors), dtype=bool
    )
    while (
        in_cluster := adjacency[adjacency.sum(axis=1).argmax()].copy()
    ).sum() >= _CENTRE_SUPPORT:
        centroids.append(unit_vectors[in_cluster].mean(axis=0))
        adjacency[adjacency[in_cluster].any(axis=0)] = False
    return l2_normalise(np.reshape(centroids, (-1, sample.shape[1])))


def _quantise_vectors(
    distinct_df: DataFrame,
    quantiser: Quantiser,
    centroids: np.ndarray,
    threshold: float,
) -> DataFrame:
    """Replace each embedding with its hash table ``keys``, signature and ``clique``, if any."""
    model_broadcast = broadcast_model(distinct_df.sparkSession, (quantiser, centroids))
    # The margin covers rounding error, so that no pair in a clique is below the threshold.
    clique_threshold = math.cos(math.acos(threshold) / 2) + 1e-9

    def quantise_batch(embeddings: pa.Array) -> list:
        local_quantiser, local_centroids = model_broadcast.value
        codes = np.zeros((len(embeddings), local_quantiser.words), np.uint64)
        cliques = np.ma.masked_all(len(embeddings), np.int32)
        for indices, unit_vectors in _unit_vectors_by_dimension(embeddings):
            codes[indices] = local_quantiser.codes(unit_vectors)
            if unit_vectors.shape[1] == local_centroids.shape[1]:
                members, centroid_ids = np.nonzero(
                    unit_vectors @ local_centroids.T >= clique_threshold
                )
                cliques[indices[members]] = centroid_ids
        keys = local_quantiser.keys(codes)
        key_lists = pack_lists(keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1])
        return [key_lists, cliques, *codes.view(np.int64).T[:SIGNATURE_WORDS]]

    schema_ddl = ", ".join(
        [
            "keys array<int>",
            "clique int",
            *(f"{name} long" for name in _SIGNATURE_COLUMNS),
        ]
    )
    return with_arrow_columns(
        distinct_df, quantise_batch, schema_ddl, "embedding"
    ).drop("embedding")


def _retrieve_candidates(codes_df: DataFrame, radius: int, part_rows: int) -> DataFrame:
    """Return the tile assignments where a vector has a neighbour within the Hamming radius."""

    def filter_by_signature(tile: Tile) -> list[np.ndarray]:
        left, right, pair_mask = _get_tile_pairs(tile)
        words = (tile[name].view(np.uint64) for name in _SIGNATURE_COLUMNS)
        pair_mask &= (
            sum(np.bitwise_count(word[left, None] ^ word[right]) for word in words)
            <= radius
        )
        candidates = np.union1d(
            left[pair_mask.any(axis=1)], right[pair_mask.any(axis=0)]
        )
        return [tile[name][candidates] for name in ("node", *_TILE_ASSIGNMENT_COLUMNS)]

    hash_keys = posexplode("keys").alias("hash_table", "key")
    entries_df = codes_df.select(
        "node", "scope", "clique", *_SIGNATURE_COLUMNS, hash_keys
    )
    tiled_df = assign_tiles(entries_df, _BUCKET_COLUMNS, part_rows, "clique")
    schema_ddl = ", ".join(
        ["node binary", *(f"{name} long" for name in _TILE_ASSIGNMENT_COLUMNS)]
    )
    return map_tiles(tiled_df, _BUCKET_COLUMNS, filter_by_signature, schema_ddl)


def _rerank_candidates(candidates_df: DataFrame, threshold: float) -> DataFrame:
    """Verify candidate pairs by exact cosine similarity.

    Returns a spanning forest edge and a count of linked rows for each matched vector in each
    tile. A pair is counted only in the first hash table in which its keys collide.
    """

    def verify_pairs(tile: Tile) -> list[np.ndarray]:
        left, right, pair_mask = _get_tile_pairs(tile)
        for keys in np.stack(tile["keys"]).T[: tile["hash_table"][0]]:
            pair_mask &= keys[left, None] != keys[right]
        if pair_mask.any():
            unit_vectors = l2_normalise(np.stack(tile["embedding"]))
            pair_mask &= unit_vectors[left] @ unit_vectors[right].T >= threshold
        src, dst = (
            side[indices] for side, indices in zip((left, right), np.nonzero(pair_mask))
        )
        nodes, copies = tile["node"], tile["copies"]
        forest = UnionFind(len(nodes))
        forest.link(src, dst)
        n_links = np.bincount(src, copies[dst], len(nodes))
        n_links = (n_links + np.bincount(dst, copies[src], len(nodes))).astype(np.int64)
        return [column[n_links > 0] for column in (nodes, nodes[forest.root], n_links)]

    return map_tiles(
        candidates_df,
        _BUCKET_COLUMNS,
        verify_pairs,
        "node binary, other binary, n_links long",
    )


def _link_duplicates_and_cliques(codes_df: DataFrame) -> DataFrame:
    """Link exact duplicates and members of the same clique without comparing them.

    The output columns match those of ``_rerank_candidates`` by position.
    """
    duplicates_df = codes_df.filter("copies > 1").selectExpr(
        "node", "node AS other", "copies - 1"
    )
    members_df = codes_df.filter("clique IS NOT NULL")
    join_keys = ["scope", "clique"]
    totals_df = aggregate_for_skew_join(
        members_df,
        join_keys,
        F.min("node").alias("other"),
        F.sum("copies").alias("size"),
    )
    return (
        members_df.join(totals_df, join_keys)
        .selectExpr("node", "other", "size - copies")
        .union(duplicates_df)
    )


def _assign_components(ids_df: DataFrame, links_df: DataFrame) -> DataFrame:
    link_counts_df = aggregate_for_skew_join(
        links_df, ["node"], F.sum("n_links").alias("n_links")
    )
    valid_df = ids_df.filter("node IS NOT NULL")
    clustered_df = with_component_ids(valid_df, links_df, "vec_id").join(
        link_counts_df, "node", "left"
    )
    invalid_df = ids_df.filter("node IS NULL").withColumn("component_id", col("vec_id"))
    return clustered_df.unionByName(invalid_df, allowMissingColumns=True).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "component_id",
        "coalesce(vec_id = component_id, false) AS kept",
    )


def _get_tile_pairs(tile: Tile) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the left and right row indices of a tile, and a mask of the pairs to compare."""
    left, right = (np.flatnonzero(tile["part"] == tile[side]) for side in TILE_COLUMNS)
    is_off_diagonal = tile["low_part"][0] != tile["high_part"][0]
    # A null clique becomes NaN, which is unequal to itself, so those rows are always compared.
    needs_comparison = tile["clique"][left, None] != tile["clique"][right]
    return left, right, needs_comparison & (is_off_diagonal | (left[:, None] < right))


def _unit_vectors_by_dimension(
    embeddings: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and unit vectors for each distinct embedding dimension."""
    elements, offsets = unpack_lists(embeddings)
    values = elements.to_numpy()
    dims = np.diff(offsets)
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        yield indices, l2_normalise(values[offsets[indices, None] + np.arange(dim)])
