"""Tests that the SimHash index finds the same components as all-pairs search, even in dense clusters."""

from __future__ import annotations

from random import Random

import pytest

from mazorca.llm.simhash import drop_near_duplicates, find_spanning_edges
from mazorca.operators.columns import create_literal_table
from tests.comparison import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import random_prose


def flip_bits(value: int, bits: list[int]) -> int:
    return value ^ sum(1 << bit for bit in bits)


def collect_links(spark, fingerprints: set[int], **options) -> list[tuple[int, int]]:
    signed_rows = [(value - (value >> 63 << 64),) for value in fingerprints]
    edges = find_spanning_edges(
        create_literal_table(spark, signed_rows, "fingerprint long"), **options
    )
    return [(a % 2**64, b % 2**64) for a, b in edges.collect()]


def connected_components(
    nodes: set[int], edges: list[tuple[int, int]]
) -> dict[int, frozenset[int]]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


@pytest.mark.parametrize(
    ("max_distance", "shard_size"),
    [(3, 256), (3, 4), (0, 256), (1, 8), (6, 256), (7, 200)],
)
def test_connected_components_match_brute_force(spark, max_distance, shard_size):
    rng = Random(max_distance)
    fingerprints = {0, 2**64 - 1, 2**63}
    for _ in range(300):
        centre, distance = rng.getrandbits(64), max_distance + rng.randint(0, 1)
        # Worst case: flipping each bit in a different byte leaves the fewest bytes to match a pair on.
        bits = [8 * byte + rng.randrange(8) for byte in rng.sample(range(8), distance)]
        fingerprints |= {centre, flip_bits(centre, bits)}
    fingerprints |= {
        flip_bits(centre, rng.sample(range(40, 64), 5)) for _ in range(150)
    }
    edges = collect_links(
        spark, fingerprints, max_distance=max_distance, shard_size=shard_size
    )
    assert connected_components(fingerprints, edges) == brute_force.hamming_groups(
        fingerprints, max_distance
    )


def test_dense_cluster_produces_few_edges_per_node(spark):
    cluster = {
        flip_bits(0, [5 * bit for bit in range(12) if n >> bit & 1])
        for n in range(4096)
    }
    edges = collect_links(spark, cluster)
    assert len({node for edge in edges for node in edge}) == len(cluster)
    # Each fingerprint is within Hamming distance 3 of 298 others.
    assert len(edges) < 20 * len(cluster)


def test_deduplication_keeps_exactly_one_row_per_cluster(spark):
    first, second, third = (random_prose(Random(seed), 3000) for seed in range(3))
    rows = [(5, first, "a"), (3, first.upper() + " more", "b"), (None, first, "c")]
    rows += [(7, second, "e"), (7, second, "d"), (7, second, "d"), (None, third, "f")]
    rows += [(None, third, "g"), (9, "", "h"), (8, None, "i")]
    docs = create_literal_table(spark, rows, "doc_id long, text string, source string")
    deduplicated = drop_near_duplicates(docs).select("doc_id", "source")
    assert collect_sorted_rows(deduplicated) == [
        (None, "f"),
        (3, "b"),
        (7, "d"),
        (8, "i"),
    ]
