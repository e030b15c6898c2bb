"""Fuzzy matching of strings at edit distance 1, without pairwise comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

CHUNK_LENGTH = 64


def find_one_edit_edges(
    df: DataFrame, node_col: str, text_col: str, chunk_length: int = CHUNK_LENGTH
) -> DataFrame:
    """Return edges ``(a, b)`` between distinct strings at Levenshtein distance 1.

    Each string is indexed by itself and by each of its single-character deletion variants. Strings
    that share a variant and a deletion position differ by a substitution, and if the variant is
    itself an input string, it is one deletion away from all the others. One edge to a
    representative node is therefore enough to give the same connected components as all pairs.

    Only 128-bit hashes of the variants are shuffled. To limit the cost of long strings, a chunk's
    prefix and suffix are hashed once for all deletions within that chunk. This also bounds the
    number of strings per hash by the chunk length times the alphabet size.
    """
    chunk_start = f"chunk_no * {chunk_length}"
    chunks = (
        df.selectExpr(f"`{node_col}` AS node", f"`{text_col}` AS text")
        .selectExpr(
            "*", f"explode(sequence(0, length(text) div {chunk_length})) AS chunk_no"
        )
        .selectExpr("*", "explode(array(0, 1)) AS n_deleted")
    )
    prefix_and_suffix = f"left(text, {chunk_start}), substr(text, {chunk_start} + {chunk_length} + n_deleted + 1)"
    chunks_with_context = chunks.selectExpr(
        "node",
        "n_deleted",
        f"substr(text, {chunk_start} + 1, {chunk_length} + n_deleted) AS piece",
        *(
            f"xxhash64({seed}, chunk_no, {prefix_and_suffix}) AS around_{seed}"
            for seed in (1, 2)
        ),
    )
    # Position 0 represents the original string: no character is deleted.
    deletion_positions = chunks_with_context.filter(
        "n_deleted = 0 OR piece != ''"
    ).selectExpr(
        "*", "explode(sequence(n_deleted, n_deleted * length(piece))) AS position"
    )
    variant_expr = "concat(left(piece, position - 1), substr(piece, position + 1))"
    variant_hashes = deletion_positions.selectExpr(
        "node",
        "position",
        *(f"xxhash64(around_{seed}, {variant_expr}) AS hash_{seed}" for seed in (1, 2)),
    )

    variant_window = Window.partitionBy("hash_1", "hash_2").orderBy("position")
    deletion_match = F.min(expr("if(position = 0, node, NULL)")).over(variant_window)
    substitution_match = F.min("node").over(variant_window.rangeBetween(0, 0))
    edges = variant_hashes.select(
        col("node").alias("a"), coalesce(deletion_match, substitution_match).alias("b")
    )
    return edges.filter("a != b")
