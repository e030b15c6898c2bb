"""Find the connected components of a graph stored as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, min_by, xxhash64

from mazorca.scratch import stage, stage_with_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the undirected edges ``(a, b)`` to a representative node, ``component``.

    Uses local contraction (Łącki, Mirrokni and Włodarczyk, 2018). Each iteration draws a new
    pseudo-random order and merges every node into the first node within two hops. A star collapses
    in one iteration, and even a long chain takes a logarithmic number. Neighbours are only
    aggregated, never collected, so high-degree nodes need no extra memory.
    """
    remaining_edges, n_edges = stage_with_count(edges.select("a", "b"))
    mappings: list[DataFrame] = []
    while n_edges:
        mapping = stage(_choose_merge_targets(remaining_edges, seed=len(mappings)))
        remaining_edges, n_edges = stage_with_count(
            _contract_edges(remaining_edges, mapping)
        )
        mappings.append(mapping)

    components = (
        mappings.pop() if mappings else remaining_edges.toDF("node", "component")
    )
    for mapping in reversed(mappings):
        final_labels = components.toDF("component", "final")
        components = mapping.join(final_labels, "component", "left").selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return components


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    adjacency = edges.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, component)"
    )
    min_hash_node = min_by("component", xxhash64(lit(seed), "component")).alias(
        "component"
    )
    one_hop_targets = (
        adjacency.groupBy("node").agg(min_hash_node).toDF("neighbour", "component")
    )
    candidates = adjacency.toDF("node", "neighbour").join(one_hop_targets, "neighbour")
    return candidates.groupBy("node").agg(min_hash_node)


def _contract_edges(edges: DataFrame, targets: DataFrame) -> DataFrame:
    relabelled = edges.join(targets.toDF("a", "new_a"), "a").join(
        targets.toDF("b", "new_b"), "b"
    )
    return (
        relabelled.filter("new_a != new_b")
        .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
        .distinct()
    )
