"""Remove substrings that already occur in an earlier document, using a count-min sketch prefilter.

Most word windows are unique, and an exact group-by over all of them would shuffle many times the
corpus size. Instead, documents are hash-partitioned into blocks, the window hash space is split
into shards, and the two exchange messages in two rounds:

1. Each block sends its count-min sketch, and each shard merges its part of all sketches. The merged
   sketch never underestimates, so a window with an estimated count of one is not a duplicate.
2. Each block sends a 128-bit digest of every remaining window, with its minimum document id. The
   shards group by digest and flag the windows that also occur in an earlier document.

The required sketch width grows with the corpus, so the full sketch is never materialized in one
place: block sketches are sparse, and each block receives only the estimates for its own windows.
Windows are also deduplicated within a block, which limits skew: even a passage that makes up a
third of the corpus adds at most one entry per block to its shard. The texts are shuffled once and
read three times.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

from mazorca.llm.ragged import (
    sizes_to_offsets,
    concat_ranges,
    find_run_boundaries,
    segment_sums,
)
from mazorca.llm.tasks import prepare_workers, release_memory
from mazorca.llm.words import CASE_SENSITIVE_TABLE, Words, mix64
from mazorca.scratch import stage

MIN_BLOCK_BYTES = 3 << 20
MAX_BLOCK_BYTES = 64 << 20

# These settings give a false positive rate of about 1% for unique windows.
_SKETCH_DEPTH, _COUNTERS_PER_ENTRY = 3, 4

_MAX_ID = np.iinfo(np.int64).max

# Each message between a block and a shard covers the block's n_entries entries in that shard.
_ROUTING_SCHEMA = "shard long, block long, n_entries long"
_SKETCH_SCHEMA = f"{_ROUTING_SCHEMA}, keys binary, in_several binary"
_ESTIMATES_SCHEMA = f"{_ROUTING_SCHEMA}, repeated binary"
_CANDIDATES_SCHEMA = (
    f"{_ESTIMATES_SCHEMA}, n_digests long, digests binary, first_ids binary"
)
_DUPLICATE_FLAGS_SCHEMA = f"{_ESTIMATES_SCHEMA}, n_digests long, seen_earlier binary"


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, block_bytes: int | None = None
) -> DataFrame:
    """Remove from ``text`` each span of ``window`` words that occurs in a document with a lower id.

    Words are split on ASCII whitespace and compared exactly. Duplicates are detected on the
    original input, and each word is removed together with its trailing whitespace. Everything else
    is preserved, including null texts. Adds ``n_words``, the input word count, and ``n_removed``,
    the number of words removed.

    Duplicates within a document, or between rows with the same id, are kept. Null ids sort last.
    ``block_bytes`` is the amount of text a task processes at a time; memory usage is about 40 times
    that. It does not affect the result and defaults to ``choose_block_bytes`` of the corpus size.
    """
    deduped = _remove_duplicate_substrings(docs, window, block_bytes)
    names = (
        name for name in docs.columns if name.lower() not in ("n_words", "n_removed")
    )
    return deduped.select(
        *_restore_columns(names, {"text": deduped["text"]}), "n_words", "n_removed"
    )


def without_repeated_passages(
    docs: DataFrame, window: int = 50, block_bytes: int | None = None
) -> DataFrame:
    """Apply ``remove_repeated_passages`` and return only the columns of ``docs``.

    Documents with all their words removed are dropped. For those with only some words removed,
    ``n_chars`` is recomputed if the column exists.
    """
    deduped = _remove_duplicate_substrings(docs, window, block_bytes).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    n_chars = expr("if(n_removed > 0, length(text), rest.n_chars)")
    return deduped.select(
        *_restore_columns(docs.columns, {"text": deduped["text"], "n_chars": n_chars})
    )


def choose_block_bytes(corpus_bytes: int) -> int:
    """Return a block size that puts roughly 16 or more windows in each block-to-shard message.

    Larger blocks spread more windows over fewer shards, so the size only needs to grow with the
    square root of the corpus size: 3 MB up to 200 GB of text, 7 MB for 1 TB, and the 64 MB cap
    from about 100 TB.
    """
    return min(max(7 * isqrt(corpus_bytes), MIN_BLOCK_BYTES), MAX_BLOCK_BYTES)


def _restore_columns(
    names: Iterable[str], overrides: dict[str, Column]
) -> list[Column]:
    return [
        overrides.get(name.lower(), col("rest")[name]).alias(name) for name in names
    ]


def _remove_duplicate_substrings(
    docs: DataFrame, window: int, block_bytes: int | None
) -> DataFrame:
    if window < 1:
        raise ValueError("a window needs at least one word")
    prepare_workers(docs.sparkSession)
    blocks, n_blocks = _assign_blocks(docs, block_bytes)
    processor = _BlockProcessor(window, n_shards=n_blocks // 2)

    def group_by_block() -> GroupedData:
        return blocks.toDF(*blocks.columns).groupBy("block")

    sketches = group_by_block().applyInArrow(
        lambda rows: processor.sketch(rows), _SKETCH_SCHEMA
    )
    estimates = sketches.groupBy("shard").applyInArrow(
        _merge_sketches, _ESTIMATES_SCHEMA
    )
    with_estimates = group_by_block().cogroup(estimates.groupBy("block"))
    digests = with_estimates.applyInArrow(
        lambda rows, mail: processor.digest(rows, mail), _CANDIDATES_SCHEMA
    )
    duplicate_flags = digests.groupBy("shard").applyInArrow(
        _flag_duplicate_digests, _DUPLICATE_FLAGS_SCHEMA
    )
    result_schema = StructType.fromDDL("text string, n_words long, n_removed long")
    with_flags = group_by_block().cogroup(duplicate_flags.groupBy("block"))
    return with_flags.applyInArrow(
        lambda rows, mail: processor.cut(rows, mail),
        result_schema.add(blocks.schema["rest"]),
    )


def _assign_blocks(docs: DataFrame, block_bytes: int | None) -> tuple[DataFrame, int]:
    # Assign blocks by content hash so that the assignment is deterministic across task retries.
    rows = docs.select(
        coalesce(col("doc_id").cast("long"), lit(_MAX_ID)).alias("id"),
        col("text").cast("string").alias("text"),
        struct("*").withField("text", lit(True)).alias("rest"),
        xxhash64("doc_id", "text").alias("lot"),
    )
    # A fixed per-row overhead keeps blocks bounded even when all texts are empty.
    size = F.sum(zeroifnull(octet_length("text")) + 16).alias("size")
    key_stats = stage(rows.groupBy("lot").agg(size, count("*").alias("copies")))
    duplicate_bytes = expr("if(copies > 1, size, 0)")
    total_bytes, max_duplicate_bytes = key_stats.agg(
        zeroifnull(F.sum("size")), zeroifnull(F.max(duplicate_bytes))
    ).first()
    block_bytes = block_bytes or choose_block_bytes(total_bytes)
    if max_duplicate_bytes > block_bytes:
        # Spread skewed keys (rows with the same id and text) by hashing the row position instead.
        # Staging materializes these non-deterministic keys so they cannot change on recomputation.
        skewed_keys = stage(key_stats.filter(duplicate_bytes > block_bytes))
        skewed_rows = rows.join(skewed_keys, "lot", "left_semi")
        salted_rows = stage(
            skewed_rows.withColumn("lot", xxhash64(monotonically_increasing_id()))
        )
        rows = rows.join(skewed_keys, "lot", "left_anti").unionByName(salted_rows)
    n_blocks = max(
        total_bytes // block_bytes + 1,
        4 * docs.sparkSession.sparkContext.defaultParallelism,
    )
    return rows.withColumn("block", pmod("lot", lit(n_blocks))).drop("lot"), n_blocks


def estimate_counts(keys: np.ndarray, counts: np.ndarray, width: int) -> np.ndarray:
    """Build a count-min sketch from sparse entries and return the estimated count of each key.

    Estimates are capped at 2, since only the distinction between unique and repeated matters here.
    """
    estimates = np.full(len(keys), 2, np.uint32)
    for row in range(_SKETCH_DEPTH):
        buckets = (mix64(keys.astype(np.uint64), row) % width).view(np.int64)
        counters = np.zeros(width, np.uint32)
        np.add.at(counters, buckets, counts.astype(np.uint32))
        np.minimum(estimates, counters[buckets], out=estimates)
    return estimates


def _merge_sketches(mail: pa.Table) -> pa.Table:
    keys = _unpack_numbers(mail["keys"], np.uint32)
    counts = 1 + _unpack_bits(mail["in_several"], mail["n_entries"])
    repeated = estimate_counts(keys, counts, _COUNTERS_PER_ENTRY * len(keys)) > 1
    bitmaps = _pack_segments(repeated, sizes_to_offsets(mail["n_entries"].to_numpy()))
    return mail.drop_columns(["keys", "in_several"]).append_column("repeated", bitmaps)


def _flag_duplicate_digests(mail: pa.Table) -> pa.Table:
    digests = _unpack_numbers(mail["digests"], np.uint64).reshape(-1, 2)
    ids = _unpack_numbers(mail["first_ids"], np.int64)
    groups = _SortedGroups(*digests.T)
    seen_earlier = groups.reduce(np.minimum, ids)[groups.of_row()] < ids
    bitmaps = _pack_segments(
        seen_earlier, sizes_to_offsets(mail["n_digests"].to_numpy())
    )
    return mail.drop_columns(["digests", "first_ids"]).append_column(
        "seen_earlier", bitmaps
    )


class _SortedGroups:
    """Sort-based group-by over the given key columns, with groups in ascending key order."""

    def __init__(self, *columns: np.ndarray) -> None:
        self._order = (
            np.lexsort(columns[::-1]) if columns[1:] else np.argsort(columns[0])
        )
        self._bounds = find_run_boundaries(*(column[self._order] for column in columns))
        self.one_row = self._order[self._bounds[:-1]]

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        return ufunc.reduceat(values[self._order], self._bounds[:-1])

    def of_row(self) -> np.ndarray:
        group_ids = np.empty_like(self._order)
        group_ids[self._order] = np.repeat(
            np.arange(len(self.one_row)), np.diff(self._bounds)
        )
        return group_ids


class _BlockWindows:
    """The word windows of a block. Entries are sorted so shards can reply with bitmaps alone."""

    def __init__(self, rows: pa.Table, width: int, n_shards: int) -> None:
        release_memory()
        self.width = width
        self.words = Words(rows["text"].combine_chunks(), CASE_SENSITIVE_TABLE)
        text_indices, self.first_words = self.words.windows(width)
        self.ids = rows["id"].to_numpy()[text_indices]
        # The high 32 bits hold the shard, and the low 32 bits the sketch key within that shard.
        self.addresses = self.words.window_hashes(self.first_words, width) % (
            n_shards << 32
        )
        self.entries = _SortedGroups(self.addresses)

    def candidates(
        self, mail: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, _SortedGroups]:
        """Return the indices, digests and (shard, digest) groups of candidate duplicate windows."""
        repeated = _unpack_bits(mail["repeated"], mail["n_entries"])
        indices = np.flatnonzero(repeated[self.entries.of_row()])
        phrases = self.words.phrases(self.first_words[indices], self.width)
        digests = np.fromiter(map(xxh3_128_digest, phrases), "V16", len(indices))
        digests = digests.view(np.uint64).reshape(-1, 2)
        return (
            indices,
            digests,
            _SortedGroups(self.addresses[indices] >> 32, *digests.T),
        )


@dataclass(frozen=True)
class _BlockProcessor:
    """The per-block steps that run before, between and after the two exchange rounds."""

    window: int
    n_shards: int

    def sketch(self, rows: pa.Table) -> pa.Table:
        windows = _BlockWindows(rows, self.window, self.n_shards)
        addresses = windows.addresses[windows.entries.one_row]
        min_ids, max_ids = (
            windows.entries.reduce(f, windows.ids) for f in (np.minimum, np.maximum)
        )
        shards = (addresses >> 32).astype(np.int64)
        bounds = find_run_boundaries(shards)
        return pa.table(
            {
                "shard": shards[bounds[:-1]],
                "block": pa.repeat(rows["block"][0], len(bounds) - 1),
                "n_entries": np.diff(bounds),
                "keys": _pack_segments(addresses.astype(np.uint32), bounds),
                "in_several": _pack_segments(min_ids != max_ids, bounds),
            }
        )

    def digest(self, rows: pa.Table, estimates: pa.Table) -> pa.Table:
        windows = _BlockWindows(rows, self.window, self.n_shards)
        messages = estimates.sort_by("shard")
        candidates, digests, groups = windows.candidates(messages)
        shards = (windows.addresses[candidates[groups.one_row]] >> 32).astype(np.int64)
        bounds = np.searchsorted(
            shards, np.append(messages["shard"].to_numpy(), self.n_shards)
        )
        first_ids = groups.reduce(np.minimum, windows.ids[candidates])
        return (
            messages.append_column("n_digests", pa.array(np.diff(bounds)))
            .append_column("digests", _pack_segments(digests[groups.one_row], bounds))
            .append_column("first_ids", _pack_segments(first_ids, bounds))
        )

    def cut(self, rows: pa.Table, duplicate_flags: pa.Table) -> pa.Table:
        windows = _BlockWindows(rows, self.window, self.n_shards)
        messages = duplicate_flags.sort_by("shard")
        candidates, _, groups = windows.candidates(messages)
        doc_ids = windows.ids[candidates]
        group_ids = groups.of_row()
        duplicate_across_blocks = _unpack_bits(
            messages["seen_earlier"], messages["n_digests"]
        )[group_ids]
        duplicate_in_block = groups.reduce(np.minimum, doc_ids)[group_ids] < doc_ids
        starts = windows.first_words[
            candidates[duplicate_across_blocks | duplicate_in_block]
        ]

        words = windows.words
        coverage_deltas = np.zeros(len(words.starts) + 1, np.int64)
        coverage_deltas[starts] += 1
        coverage_deltas[starts + self.window] -= 1
        is_removed = coverage_deltas.cumsum()[:-1] > 0
        return pa.table(
            {
                "text": _remove_words(rows["text"], words, is_removed),
                "n_words": words.counts,
                "n_removed": segment_sums(is_removed, words.first),
                "rest": rows["rest"],
            }
        )


def _remove_words(
    texts: pa.ChunkedArray, words: Words, is_removed: np.ndarray
) -> pa.Array:
    contents = texts.cast(pa.large_binary()).to_pylist()
    for text_index in np.flatnonzero(segment_sums(is_removed, words.first)):
        word_slice, content = (
            slice(*words.first[text_index : text_index + 2]),
            contents[text_index],
        )
        offsets = np.append(
            words.starts[word_slice] - words.text_offsets[text_index], len(content)
        )
        runs = (
            run
            for run in pairwise(find_run_boundaries(is_removed[word_slice]))
            if not is_removed[word_slice][run[0]]
        )
        retained_spans = (content[offsets[start] : offsets[end]] for start, end in runs)
        contents[text_index] = content[: offsets[0]] + b"".join(retained_spans)
    return (
        pa.array(contents, pa.large_binary()).view(pa.large_string()).cast(texts.type)
    )


def _pack_segments(values: np.ndarray, bounds: Iterable[int]) -> pa.Array:
    encode = np.packbits if values.dtype == bool else np.asarray
    return pa.array(
        [encode(values[a:b]).tobytes() for a, b in pairwise(bounds)], pa.binary()
    )


def _unpack_numbers(packed: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), dtype)


def _unpack_bits(packed: pa.ChunkedArray, counts: pa.ChunkedArray) -> np.ndarray:
    sizes = counts.to_numpy()
    starts = 8 * sizes_to_offsets((sizes + 7) // 8)[:-1]
    return np.unpackbits(_unpack_numbers(packed, np.uint8))[
        concat_ranges(starts, sizes)
    ].view(bool)
