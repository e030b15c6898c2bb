"""Near-duplicate detection using SimHash fingerprints and a byte-position inverted index.

Two 64-bit fingerprints within Hamming distance d match in at least 8 - d of their 8 bytes. The
index maps each (position, byte) to a posting list of fingerprints. Scanning the lists counts the
matching bytes per pair. Pairs with at least 8 - d become candidates, and their distance is verified.

Each posting list holds 1/256 of all fingerprints, so the index is sharded by the first bytes on
which a pair can match: two bytes, or more for oversized shards. Fingerprints are deduplicated before
indexing, and each task emits a spanning forest instead of all its edges.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    greatest,
    isnull,
    least,
    min_by,
    struct,
    to_json,
)
from xxhash import xxh64_intdigest

from mazorca.llm.ragged import concat_ranges, find_run_boundaries, slice_by_budget
from mazorca.llm.tables import row_key, drop_rows_by_key
from mazorca.llm.tasks import make_batched_udf, prepare_workers
from mazorca.llm.words import LOWER_CASE_TABLE, Words
from mazorca.operators.components import connected_components
from mazorca.operators.joins import broadcast_if_small
from mazorca.scratch import stage, stage_with_count

_SEED = 42
_SHARD_KEYS = ["mask", "masked"]
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are clustered transitively, and
    ``component_id`` is the minimum document ID in the cluster. Texts without words have fingerprint
    0 and so share a cluster. A null ID is chosen only if the cluster has no non-null ID.
    """
    members = _cluster_near_duplicates(docs, shingle_words, max_distance)
    return members.select(
        "key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the minimum ID in each ``near_duplicate_groups`` cluster, unchanged.

    Among tied or duplicate rows, one is kept, using row content as the tiebreaker.
    """
    members = _cluster_near_duplicates(docs, shingle_words, max_distance)
    key_counts = members.groupBy("key", expr("key = leader AS leads")).count()
    duplicate_keys = stage(key_counts.filter("NOT leads OR count > 1"))
    unique_docs = drop_rows_by_key(docs, duplicate_keys)
    tied_keys = duplicate_keys.filter("leads")
    if tied_keys.isEmpty():
        return unique_docs
    tied_docs = docs.join(tied_keys, row_key(docs) == tied_keys["key"], "left_semi")
    packed = tied_docs.select(row_key(tied_docs).alias("key"), struct("*").alias("row"))
    deduplicated = packed.groupBy("key").agg(min_by("row", to_json("row")).alias("row"))
    return unique_docs.union(deduplicated.select("row.*"))


def compute_simhash(
    spark: SparkSession, text: Column | str, shingle_words: int = 3
) -> Column:
    """Compute the SimHash of a text as a signed long.

    Words are split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the XXH64
    hashes of more than half of the shingles, including duplicates. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def simhash(texts: pa.Array) -> pa.Array:
        words = Words(texts, LOWER_CASE_TABLE)
        shingle_counts, starts, widths = words.windows_or_whole(shingle_words)
        shingles = words.phrases(starts, widths)
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8", shingle_counts.sum()
        )
        return pa.array(_majority_bits(hashes, shingle_counts))

    return make_batched_udf(spark, simhash, "long")(text)


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int = 3, shard_size: int = 256
) -> DataFrame:
    """Return edges ``(a, b)`` that span each near-duplicate cluster of distinct fingerprints.

    ``shard_size`` bounds how many fingerprints a task compares at a time. It does not affect the
    connected components.
    """
    if not 0 <= max_distance < 8:
        raise ValueError(
            "eight bytes guarantee a shared one only up to a distance of 7"
        )
    prepare_workers(fingerprints.sparkSession)

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["members"].value_lengths().to_numpy().astype(np.int64)
            for chunk in slice_by_budget(sizes**2, 1 << 18):
                a, b = _build_spanning_forest(
                    *_find_close_pairs(batch[chunk], max_distance)
                )
                yield pa.record_batch({"a": a.view(np.int64), "b": b.view(np.int64)})

    shards = _build_candidate_shards(fingerprints, max_distance, shard_size)
    return shards.mapInArrow(generate_edges, "a long, b long").distinct()


def _cluster_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    simhash = compute_simhash(
        docs.sparkSession, docs["text"].cast("string"), shingle_words
    )
    fingerprints = stage(
        docs.select(row_key(docs).alias("key"), simhash.alias("fingerprint"))
    )

    def select_leader(key_col: str) -> Column:
        return min_by(key_col, struct(isnull(f"{key_col}.doc_id"), key_col)).alias(
            "leader"
        )

    unique_fingerprints = stage(
        fingerprints.groupBy("fingerprint").agg(select_leader("key"))
    )
    edges = find_spanning_edges(unique_fingerprints.select("fingerprint"), max_distance)
    components = connected_components(edges).toDF("fingerprint", "root")
    members = stage(components.join(unique_fingerprints, "fingerprint"))
    leaders = (
        members.groupBy("root")
        .agg(select_leader("leader"))
        .toDF("root", "group_leader")
    )
    with_leaders = unique_fingerprints.join(
        members.drop("leader").join(leaders, "root"), "fingerprint", "left"
    )
    leader = coalesce("group_leader", "leader").alias("leader")
    return fingerprints.join(
        stage(with_leaders.select("fingerprint", leader)), "fingerprint"
    )


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    histogram_offsets = np.repeat(256 * np.arange(len(counts)), counts)
    histograms = (
        np.bincount(histogram_offsets + byte, minlength=256 * len(counts)).reshape(
            -1, 256
        )
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    )
    bit_counts = np.hstack([histogram @ _BYTE_TO_BITS for histogram in histograms])
    majority = 2 * bit_counts > counts[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def _build_candidate_shards(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    # A shard holds the fingerprints that match on the bytes in its mask, the last of which is at
    # `position`. It covers the pairs whose first matching bytes are exactly those bytes.
    entries = fingerprints.selectExpr(
        "fingerprint", "0L AS mask", "0L AS masked", "-1 AS position"
    )
    finalized, max_depth = [], 7 - max_distance
    for depth in range(max_depth + 1):
        if depth >= min(2, max_depth):
            sizes = entries.groupBy(*_SHARD_KEYS).count()
            oversized, n_oversized = stage_with_count(
                sizes.filter(col("count") > shard_size)
            )
            with_sizes = entries.join(
                broadcast_if_small(oversized, n_oversized), _SHARD_KEYS, "left"
            )
            if not n_oversized or depth == max_depth:
                finalized.append(with_sizes)
                break
            finalized.append(with_sizes.filter("count IS NULL"))
            entries = stage(with_sizes.filter("count IS NOT NULL").drop("count"))
        entries = _split_by_next_byte(entries, last_position=depth + max_distance)

    # Hash any remaining oversized shards into buckets, with one tile per pair of buckets.
    n_buckets = f"coalesce(ceil(count / {shard_size}), 1)"
    bucket_id = f"pmod(xxhash64(fingerprint), {n_buckets})"
    replicated = reduce(DataFrame.unionByName, finalized).selectExpr(
        "*", f"{bucket_id} AS own", f"explode(sequence(0, {n_buckets} - 1)) AS other"
    )
    tiles = replicated.groupBy(
        *_SHARD_KEYS, "position", least("own", "other"), greatest("own", "other")
    )
    members = tiles.agg(collect_list("fingerprint").alias("members"))
    return members.filter("size(members) > 1").select("mask", "position", "members")


def _split_by_next_byte(entries: DataFrame, last_position: int) -> DataFrame:
    exploded = entries.selectExpr(
        "fingerprint",
        "mask",
        f"explode(sequence(position + 1, {last_position})) AS position",
    )
    extended_mask = "(mask | shiftleft(255L, 8 * position))"
    return exploded.selectExpr(
        "fingerprint",
        f"{extended_mask} AS mask",
        f"fingerprint & {extended_mask} AS masked",
        "position",
    )


def _find_close_pairs(
    shards: pa.RecordBatch, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    fingerprints = shards["members"].flatten().to_numpy().view(np.uint64)
    shard_ids = np.repeat(
        np.arange(len(shards)), shards["members"].value_lengths().to_numpy()
    )
    last_mask_position = shards["position"].to_numpy()[shard_ids]
    n_mask_bytes = (
        np.bitwise_count(shards["mask"].to_numpy().view(np.uint64))[shard_ids] // 8
    )

    pair_keys = []
    for position in range(8):
        members = np.flatnonzero(last_mask_position < position)
        terms = shard_ids[members] << 8 | (
            fingerprints[members] >> 8 * position
        ).astype(np.uint8)
        order = np.argsort(terms, kind="stable")
        postings = members[order]
        bounds = find_run_boundaries(terms[order])
        candidate_starts = np.arange(1, len(postings) + 1)
        n_candidates = np.repeat(bounds[1:], np.diff(bounds)) - candidate_starts
        candidates = postings[concat_ranges(candidate_starts, n_candidates)]
        pair_keys.append(
            np.repeat(postings, n_candidates) * len(fingerprints) + candidates
        )

    pairs, match_counts = np.unique(np.concatenate(pair_keys), return_counts=True)
    a, b = np.divmod(pairs, len(fingerprints))
    has_min_matches = n_mask_bytes[a] + match_counts >= 8 - max_distance
    a = fingerprints[a[has_min_matches]]
    b = fingerprints[b[has_min_matches]]
    within_distance = np.bitwise_count(a ^ b) <= max_distance
    return a[within_distance], b[within_distance]


def _build_spanning_forest(
    a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = np.split(endpoints, 2)
    root = np.arange(len(nodes))
    while (unmerged := root[a] != root[b]).any():
        a, b = root[a[unmerged]], root[b[unmerged]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
    is_child = root != np.arange(len(nodes))
    return nodes[is_child], nodes[root[is_child]]
