from collections import Counter

import numpy as np
import pytest

from gridtally.llm.dedup.embeddings import cluster_embeddings
from gridtally.llm.dedup.quantiser import fit_quantiser, learn_rotation, l2_normalise
from gridtally.llm.dedup.tiles import assign_tiles
from tests.llm.support import (
    make_df,
    collect_sorted,
    reference_connected_components,
    with_conflicting_columns,
)

VECTOR_SCHEMA = "vec_id long, embedding array<float>, label int"


def make_clustered_vectors(rng, count, dim, offset, min_noise):
    """Generate clusters with cosine similarity near the threshold; the first holds a third of the rows."""
    centres = l2_normalise(rng.standard_normal((count // 4, dim)) + offset)
    cluster_ids = np.where(
        rng.random(count) < 1 / 3, 0, rng.integers(len(centres), size=count)
    )
    noise = (
        rng.standard_normal((count, dim))
        * rng.uniform(min_noise, 0.14, (count, 1))
        / dim**0.5
    )
    return ((centres[cluster_ids] + noise) * rng.uniform(0.1, 9, (count, 1))).astype(
        np.float32
    )


@pytest.mark.parametrize(
    "length, offset, least_noise",
    [(64, 0, 0.14), (64, 0, 0), (200, 3, 0.14), (3, 0, 0.14)],
)
def test_recall_against_brute_force(spark, length, offset, least_noise):
    rng = np.random.default_rng(length)
    vectors = make_clustered_vectors(rng, 800, length, offset, least_noise)
    vectors[700:] = vectors[rng.integers(50, size=100)]
    labels = (rng.random(len(vectors)) < 0.2).astype(int)
    unit_vectors = l2_normalise(vectors)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )
    expected = reference_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )

    df = make_df(
        spark,
        zip(range(len(unit_vectors)), vectors.tolist(), labels.tolist()),
        VECTOR_SCHEMA,
    )
    result = cluster_embeddings(df, sample_rows=300, part_rows=64)
    n_links, components, is_kept = np.array(
        collect_sorted(result, "n_links", "component_id", "kept")
    ).T
    assert (n_links <= adjacency.sum(axis=1)).all()
    assert n_links.sum() >= 0.99 * adjacency.sum() > 1000
    assert np.mean(components == list(expected.values())) >= 0.99
    assert (is_kept == (components == np.arange(len(unit_vectors)))).all()


def test_tiling_pairs_clique_members_only_with_non_members(spark):
    df = spark.range(1003).selectExpr(
        "id AS node", "0 AS bucket", "IF(id < 3, NULL, 7) AS clique"
    )
    tiled = assign_tiles(df, ["bucket"], 10, "clique")
    assert dict(tiled.groupBy("clique").count().collect()) == {7: 1000, None: 3 * 101}


def test_edge_case_rows(spark):
    valid = [1.0, 2.0, 3.0]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan")],
        [float("inf")],
    ]
    rows = [
        (1, valid, 0),
        (1, valid, 0),
        (None, valid, 0),
        (2, [1e30, 2e30, 3e30], 0),
        (3, valid, 1),
    ]
    rows += [
        (4, valid, None),
        (5, valid, None),
        (6, [*valid, 0.0], 0),
        (7, [1.0] * 5000, 0),
        (8, [2.0] * 5000, 0),
    ]
    rows += [(10 + i, vector, 0) for i, vector in enumerate(invalid_vectors * 2)]
    result = cluster_embeddings(
        with_conflicting_columns(
            make_df(spark, rows, VECTOR_SCHEMA), "node", "scope", "kept"
        )
    )
    expected = [(1, 3, 1, True), (1, 3, 1, True), (None, 3, 1, False), (2, 3, 1, False)]
    expected += [
        (7, 1, 7, True),
        (8, 1, 7, False),
        *((n, 0, n, True) for n in (3, 4, 5, 6, *range(10, 22))),
    ]
    assert Counter(map(tuple, result.collect())) == Counter(expected)


def test_empty_table(spark):
    assert cluster_embeddings(make_df(spark, [], VECTOR_SCHEMA)).collect() == []


def test_learned_rotation_is_orthogonal_and_reduces_quantisation_loss():
    rng = np.random.default_rng(0)
    points = rng.standard_normal((2000, 64)) * np.geomspace(3, 0.1, 64)
    learned = learn_rotation(points, rng)
    baseline = np.linalg.qr(rng.standard_normal((64, 64))).Q
    losses = [
        np.sum((np.sign(points @ rotation) - points @ rotation) ** 2)
        for rotation in (learned, baseline)
    ]
    assert np.allclose(learned @ learned.T, np.eye(64))
    assert losses[0] < 0.9 * losses[1]


def test_bits_are_balanced_for_uncentred_vectors():
    unit_vectors = l2_normalise(
        np.random.default_rng(0).standard_normal((2000, 64)) + 1
    )
    codes = fit_quantiser(unit_vectors, len(unit_vectors), 0.98, 0.99).codes(
        unit_vectors
    )
    assert (
        np.abs(np.unpackbits(codes.view(np.uint8), axis=1).mean(axis=0) - 0.5).max()
        < 0.06
    )
