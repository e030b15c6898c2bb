"""Tests for benchmark decontamination: document boundaries, short items and fuzzy matches."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from mazorca.llm import bloom
from mazorca.llm.decontamination import (
    OverlapRules,
    drop_contaminated,
    find_benchmark_overlap,
)
from tests.comparison import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import make_documents


def collect_overlap(spark, texts, items, **rules):
    benchmark = make_documents(spark, *items).toDF("item_id", "text")
    overlap = find_benchmark_overlap(
        make_documents(spark, *texts), benchmark, OverlapRules(**rules)
    )
    return [row[1:] for row in collect_sorted_rows(overlap)]


def test_overlap_matches_hand_computed_counts(spark):
    items = ["a b c d e", "Short one", "b c d e", "..."]
    texts = ["A-B,c_d", "x a b c d e x b c d e", "a b c", "b c d a"]
    texts += ["short ONE! short", "shorté one"]
    assert collect_overlap(spark, texts, items, window=4) == [
        (4, 4, [0]),
        (11, 9, [0, 2]),
        (3, 0, []),
        (4, 0, []),
        (3, 2, [1]),
        (2, 0, []),
    ]


def test_lower_containment_threshold_tolerates_any_single_word_substitution(spark):
    words = list("abcdefghij")
    texts = [" ".join([*words[:pos], "x", *words[pos + 1 :]]) for pos in range(10)]
    texts += ["a b x d e x g h x j", "c d e f g h i j"]
    actual = collect_overlap(spark, texts, [" ".join(words)], containment=0.6)
    assert [n_hit for _, n_hit, _ in actual] == [10] * 10 + [0, 0]


@pytest.mark.parametrize("shingle", [1, 3])
def test_overlap_matches_brute_force_without_rare_shingles(spark, shingle):
    random = Random(shingle)
    texts = [
        " ".join(random.choices("abc", k=random.randint(0, 25))) for _ in range(200)
    ]
    items = [" ".join(random.choices("abc", k=size)) for size in (2, 4, 5, 6, 9, 14)]
    expected = brute_force.benchmark_overlap(
        list(enumerate(texts)), list(enumerate(items)), 6
    )
    actual = collect_overlap(spark, texts, items, window=6, shingle=shingle)
    assert [(n_words, n_hit, len(ids)) for n_words, n_hit, ids in actual] == [
        row[1:4] for row in expected
    ]


def test_handles_boilerplate_shared_by_many_items_and_documents(scattered_spark):
    items = [f"pick the best answer below q{number}" for number in range(200)] + [
        "one odd item"
    ]
    texts = [
        "so pick the best answer below, pick the best answer",
        "nothing to see here",
    ] * 50
    texts += ["pick the best answer: one odd item"]
    boilerplate_match = (10, 9, [*range(200)])
    no_match = (4, 0, [])
    all_items_match = (7, 7, [*range(201)])
    assert collect_overlap(scattered_spark, texts, items, window=4) == [
        boilerplate_match,
        no_match,
    ] * 50 + [all_items_match]

    benchmark = make_documents(scattered_spark, *items).toDF("item_id", "text")
    clean_docs = drop_contaminated(
        make_documents(scattered_spark, *texts), benchmark, OverlapRules(window=4)
    )
    assert collect_sorted_rows(clean_docs) == list(enumerate(texts))[1::2]


def test_empty_benchmark_produces_no_overlap(spark):
    assert collect_overlap(spark, ["a b c", None], []) == [(3, 0, []), (0, 0, [])]


@pytest.mark.parametrize(("most_bits", "most_strangers"), [(1 << 28, 10), (64, 10_000)])
def test_bloom_filter_has_no_false_negatives_at_any_size(
    spark, monkeypatch, most_bits, most_strangers
):
    monkeypatch.setattr(bloom, "_MOST_BITS", most_bits)
    hashed = spark.range(12_000).select("id", xxhash64("id").alias("hash"))
    bloom_filter = bloom.BloomFilter.build(hashed.filter("id < 2000"), "hash", 2000)
    matches = bloom_filter.select(
        hashed.orderBy("id").toArrow()["hash"].to_numpy().view(np.uint64)
    )
    assert 8 * len(bloom_filter.bitmap) <= most_bits
    assert (
        matches[:2000].tolist() == list(range(2000))
        and len(matches) <= 2000 + most_strangers
    )
