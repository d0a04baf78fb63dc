import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from gridtally.llm.dedup.simhash import drop_near_duplicates, cluster_near_duplicates
from gridtally.llm.dedup.vantage import find_close_pairs, find_hamming_links
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_df,
    collect_sorted,
    reference_connected_components,
    reference_tokenise,
    get_executed_plan,
    prose,
    with_conflicting_columns,
)


def plain_simhash(text):
    words = reference_tokenise(text)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_close_pairs(points, radius):
    pairs = combinations(enumerate(points), 2)
    return {
        (i, j) for (i, a), (j, b) in pairs if ((a ^ b) % 2**64).bit_count() <= radius
    }


def make_fingerprints(rng, count, radius):
    """Generate chains of fingerprints about `radius` bits apart, plus one dense cluster."""
    points = {rng.getrandbits(64)} | {
        rng.getrandbits(9) << 30 for _ in range(count // 3)
    }
    point = 0
    while len(points) < count:
        flipped_bits = rng.sample(
            range(64), rng.choice([radius, radius, radius + 1, 1])
        )
        point = (
            point ^ sum(1 << bit for bit in flipped_bits)
            if rng.random() < 0.7
            else rng.getrandbits(64)
        )
        points.add(point)
    return sorted(points)


def test_clusters_match_brute_force(spark):
    rng = random.Random(1)
    originals = [prose(rng, 300) for _ in range(12)]
    edited = [
        f"{text.upper()} {prose(rng, n)}"
        for text in originals
        for n in (0, 2, 5, 9, 30)
    ]
    texts = [
        *originals,
        *edited,
        *EDGE_CASE_TEXTS,
        "a b c",
        "a b c d",
        "a b c d e",
        prose(rng, 20_000),
    ]
    fingerprints = [plain_simhash(text) for text in texts]
    components = reference_connected_components(
        range(len(texts)), brute_force_close_pairs(fingerprints, 4)
    )
    result = cluster_near_duplicates(
        with_conflicting_columns(
            make_documents(spark, texts), "node", "fingerprint", "doc"
        )
    )
    actual = collect_sorted(result, "fingerprint", "component_id")
    assert [(value % 2**64, component) for value, component in actual] == list(
        zip(fingerprints, components.values())
    )


@pytest.mark.parametrize(
    "radius, shard_rows", [(4, 4), (4, 200), (3, 16), (0, 16), (6, 16)]
)
def test_overlapping_shards_preserve_connected_components(spark, radius, shard_rows):
    points = [
        point - 2**63 for point in make_fingerprints(random.Random(radius), 900, radius)
    ]
    nodes = make_df(spark, [(point,) for point in points], "node long")
    edges = find_hamming_links(nodes, radius, shard_rows).collect()
    expected = [
        (points[i], points[j]) for i, j in brute_force_close_pairs(points, radius)
    ]
    assert reference_connected_components(
        points, edges
    ) == reference_connected_components(points, expected)


def test_vantage_point_tree_matches_brute_force():
    points = make_fingerprints(random.Random(2), 1200, 4)
    leaves = find_close_pairs(
        np.array(points, np.uint64), np.ones(len(points), bool), 4
    )
    actual = {(i, j) for left, right in leaves for i, j in zip(left, right) if i < j}
    assert actual == brute_force_close_pairs(points, 4)


def test_keeps_one_row_per_cluster(spark):
    rows = [
        (5, "a b"),
        (4, "A  B"),
        (4, "A  B"),
        (None, "a b"),
        (None, "c"),
        (None, "c"),
        (7, None),
        (8, ""),
    ]
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(make_df(spark, rows), "component_id")
    )
    assert Counter(row[:3] for row in deduplicated.collect()) == Counter(
        [(4, "A  B", "clutter"), (None, "c", "clutter"), (7, None, "clutter")]
    )


def test_texts_are_shuffled_only_once(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = get_executed_plan(drop_near_duplicates(make_documents(session, ["a", "b"])))
    assert "Exchange" not in plan.partition("SortMergeJoin")[0]


def test_empty_table(spark):
    assert cluster_near_duplicates(make_documents(spark, [])).collect() == []
