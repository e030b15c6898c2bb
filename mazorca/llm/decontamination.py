"""Detect benchmark contamination in documents with a prefix-filtered set similarity join.

Each window of a benchmark item is a set of shingles. A passage that contains ``needed`` of its n
shingles must contain one of any ``n - needed + 1``, so only that many of the rarest (the prefix)
are joined with the corpus (Chaudhuri, Ganti and Kaushik, 2006). For full containment, the prefix is
a single shingle.

The corpus is scanned twice and never shuffled: once to count the frequency of benchmark shingles,
and once to locate prefix shingles. Size-bounded Bloom filters prune other shingles before both
joins. The benchmark is an ordinary table and can be any size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    ceil,
    collect_list,
    collect_set,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    sha2,
    size,
    sort_array,
)

from mazorca.llm.bloom import BloomFilter
from mazorca.llm.ragged import to_list_array, concat_ranges
from mazorca.llm.tables import row_key, drop_rows_by_key
from mazorca.llm.tasks import make_batched_udf, sanitize_text
from mazorca.llm.words import ALPHANUMERIC_TABLE, Words
from mazorca.scratch import stage, stage_with_count

_PROBE_SCHEMA = "struct<shingle: long, position: long, n_before: long, context: string>"


@dataclass(frozen=True)
class OverlapRules:
    """Criteria for matching a document passage to a benchmark item.

    Items are split into windows of ``window`` words, and windows into shingles of ``shingle``
    words. A passage matches if it has at least the fraction ``containment`` of a window's shingles
    at the same offsets; 1 requires a word-for-word match. An item shorter than a window is treated
    as one window, and an item shorter than a shingle as one shingle.
    """

    window: int = 10
    shingle: int = 3
    containment: float = 1.0

    def __post_init__(self) -> None:
        if not (1 <= self.shingle <= self.window and 0 < self.containment <= 1):
            raise ValueError("need 1 <= shingle <= window and 0 < containment <= 1")


def find_benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, rules: OverlapRules = OverlapRules()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit`` (matched words) and ``item_ids`` per document.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are runs of ASCII letters,
    digits and non-ASCII characters, with A-Z lower-cased. A document or item without words never
    matches. Item ids are deduplicated; an item with a null id adds to ``n_hit`` but is not listed.
    """
    scanned, passages, items = _find_passages(docs, benchmark, rules)
    hit_positions = "flatten(collect_set(sequence(start, start + length - 1)))"
    hits = passages.groupBy("key").agg(
        expr(f"size(array_distinct({hit_positions})) AS n_hit"),
        sort_array(collect_set("phrase")).alias("phrases"),
    )
    hits = stage(hits.withColumn("finding", sha2(array_join("phrases", ","), 256)))

    # A phrase, such as shared instructions, can occur in many items and many documents. To limit
    # join fan-out, aggregate item ids once per distinct phrase set and join them back last.
    phrase_sets = hits.select("finding", explode("phrases").alias("phrase")).distinct()
    item_ids = sort_array(collect_set("item_id")).alias("item_ids")
    matched_items = phrase_sets.join(items, "phrase").groupBy("finding").agg(item_ids)
    contaminated = scanned.join(hits, "key").join(matched_items, "finding", "left")
    clean = scanned.join(hits, "key", "left_anti")
    return contaminated.unionByName(clean, allowMissingColumns=True).selectExpr(
        "key.doc_id",
        "n_words",
        "coalesce(n_hit, 0L) AS n_hit",
        "coalesce(item_ids, array()) AS item_ids",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: OverlapRules = OverlapRules()
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_benchmark_overlap`` flags; keep the rest unchanged."""
    _, passages, _ = _find_passages(docs, benchmark, rules)
    return drop_rows_by_key(docs, passages.select("key").distinct())


def _find_passages(
    docs: DataFrame, benchmark: DataFrame, rules: OverlapRules
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all scanned documents, their verified passages, and the phrase-to-item mapping."""
    item_windows, n_windows = stage_with_count(_build_item_windows(benchmark, rules))
    windows = item_windows.drop("item_id").distinct()
    shingles = windows.selectExpr(
        "phrase", "length", "posexplode(shingles) AS (offset, shingle)"
    )
    item_widths = item_windows.select(least("length", lit(rules.shingle))).distinct()
    widths = sorted({rules.shingle, *(width for (width,) in item_widths.collect())})

    all_shingles = item_windows.select(explode("shingles").alias("shingle"))
    bloom = BloomFilter.build(all_shingles, "shingle", 2 * n_windows)
    shingle_counts = shingles.join(
        _count_corpus_shingles(docs, bloom, widths), "shingle", "left"
    )
    prefixes, n_prefixes = stage_with_count(_build_prefix_index(shingle_counts, rules))

    bloom = BloomFilter.build(prefixes, "shingle", n_prefixes)
    scanned = stage(_build_probes(docs, bloom, widths, rules))
    probes = scanned.select("key", "n_words", inline("probes"))
    verified = _verify_candidates(probes.join(prefixes, "shingle"), rules)
    return (
        scanned.drop("probes"),
        verified,
        item_windows.select("phrase", "item_id").distinct(),
    )


def _build_item_windows(benchmark: DataFrame, rules: OverlapRules) -> DataFrame:
    def extract_windows(texts: pa.Array) -> pa.Array:
        words = Words(texts, ALPHANUMERIC_TABLE)
        n_windows, starts, lengths = words.windows_or_whole(rules.window)
        widths = np.minimum(lengths, rules.shingle)
        counts = lengths - widths + 1
        hashes = words.window_hashes(
            concat_ranges(starts, counts), np.repeat(widths, counts)
        )
        fields = {
            "phrase": pa.array(words.phrases(starts, lengths), pa.string()),
            "length": lengths,
            "shingles": to_list_array(hashes.view(np.int64), counts),
        }
        return to_list_array(pa.record_batch(fields).to_struct_array(), n_windows)

    result_type = "array<struct<phrase: string, length: long, shingles: array<long>>>"
    windows_udf = make_batched_udf(benchmark.sparkSession, extract_windows, result_type)
    return benchmark.select("item_id", inline(windows_udf(sanitize_text("text"))))


def _find_shingle_occurrences(
    words: Words, bloom: BloomFilter, widths: list[int]
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, text index, start word and width of each shingle that passes the filter."""

    def iter_hits_by_width() -> Iterator[tuple[np.ndarray, ...]]:
        for width in widths:
            text_idx, starts = words.windows(width)
            hashes = words.window_hashes(starts, width)
            hit = bloom.select(hashes)
            yield hashes[hit].view(np.int64), text_idx[hit], starts[hit], np.full(
                len(hit), width
            )

    hashes, text_idx, starts, width = map(
        np.concatenate, zip(*iter_hits_by_width(), strict=True)
    )
    order = np.argsort(starts, kind="stable")
    return hashes[order], text_idx[order], starts[order], width[order]


def _count_corpus_shingles(
    docs: DataFrame, bloom: BloomFilter, widths: list[int]
) -> DataFrame:
    bloom_bc = docs.sparkSession.sparkContext.broadcast(bloom)

    def extract_benchmark_shingles(texts: pa.Array) -> pa.Array:
        hashes, text_idx, _, _ = _find_shingle_occurrences(
            Words(texts, ALPHANUMERIC_TABLE), bloom_bc.value, widths
        )
        return to_list_array(hashes, np.bincount(text_idx, minlength=len(texts)))

    shingles_udf = make_batched_udf(
        docs.sparkSession, extract_benchmark_shingles, "array<long>"
    )
    shingles = docs.select(
        explode(shingles_udf(sanitize_text("text"))).alias("shingle")
    )
    return shingles.groupBy("shingle").count()


def _build_prefix_index(counts: DataFrame, rules: OverlapRules) -> DataFrame:
    entry = expr("struct(coalesce(count, 0) AS count, shingle, offset)")
    rarest_first = sort_array(collect_list(entry)).alias("ordered")
    min_overlap = greatest(ceil(size("ordered") * rules.containment - 1e-9), lit(1))
    prefix = "inline(slice(ordered, 1, int(size(ordered) - needed + 1)))"
    windows = (
        counts.groupBy("phrase", "length")
        .agg(rarest_first)
        .withColumn("needed", min_overlap)
    )
    return windows.selectExpr("phrase", "length", "needed", prefix).drop("count")


def _build_probes(
    docs: DataFrame, bloom: BloomFilter, widths: list[int], rules: OverlapRules
) -> DataFrame:
    bloom_bc = docs.sparkSession.sparkContext.broadcast(bloom)

    def extract_probes(texts: pa.Array) -> pa.Array:
        words = Words(texts, ALPHANUMERIC_TABLE)
        hashes, text_idx, starts, width = _find_shingle_occurrences(
            words, bloom_bc.value, widths
        )
        # Each probe includes enough context words to cover any window containing its shingle.
        margin = np.where(width == rules.shingle, rules.window - width, 0)
        position = starts - words.first[text_idx]
        n_before = np.minimum(margin, position)
        n_context = n_before + np.minimum(
            width + margin, words.counts[text_idx] - position
        )
        context = pa.array(words.phrases(starts - n_before, n_context), pa.string())
        fields = {
            "shingle": hashes,
            "position": position,
            "n_before": n_before,
            "context": context,
        }
        probes = pa.record_batch(fields).to_struct_array()
        probe_lists = to_list_array(probes, np.bincount(text_idx, minlength=len(texts)))
        return pa.record_batch(
            {"n_words": words.counts, "probes": probe_lists}
        ).to_struct_array()

    result_type = f"struct<n_words: long, probes: array<{_PROBE_SCHEMA}>>"
    scan = make_batched_udf(docs.sparkSession, extract_probes, result_type)(
        sanitize_text("text")
    )
    return docs.select(row_key(docs).alias("key"), scan.alias("scan")).select(
        "key", "scan.*"
    )


def _verify_candidates(candidates: DataFrame, rules: OverlapRules) -> DataFrame:
    length_check = "length <= n_words"
    bounds_check = "start >= 0 AND start + length <= n_words"
    aligned = candidates.withColumn("start", expr("position - offset"))
    compared = aligned.filter(f"{length_check} AND {bounds_check}").withColumn(
        "same_word",
        expr("""zip_with(
                   slice(split(context, ' '), int(greatest(n_before - offset, 0) + 1), int(length)),
                   split(phrase, ' '),
                   (found, wanted) -> found <=> wanted)"""),
    )
    width = f"int(least(length, {rules.shingle}))"
    n_matches = f"""size(filter(sequence(1, int(length) - {width} + 1),
                                at -> NOT array_contains(slice(same_word, at, {width}), false)))"""
    return compared.filter(f"{n_matches} >= needed").select(
        "key", "phrase", "start", "length"
    )
