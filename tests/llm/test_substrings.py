"""Tests for substring deduplication: removed words, output text and no prefilter false negatives."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from mazorca.llm import substrings
from mazorca.operators.columns import create_literal_table
from tests.comparison import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import make_documents, sort_rows


def test_keeps_passage_in_first_document_and_preserves_whitespace(spark):
    texts = [
        "a b c x a b c",
        " é\ta  b\nc  y\n",
        "z a b c",
        "a b C",
        "b c y",
        "a b",
        None,
    ]
    assert collect_sorted_rows(
        substrings.remove_repeated_passages(make_documents(spark, *texts), window=3)
    ) == [
        (0, "a b c x a b c", 7, 0),
        (1, " é\ty\n", 5, 3),
        (2, "z ", 4, 3),
        (3, "a b C", 3, 0),
        (4, "", 3, 3),
        (5, "a b", 2, 0),
        (6, None, 0, 0),
    ]


def test_drops_emptied_documents_and_recomputes_length_of_shortened_ones(spark):
    rows = [
        (1, "a b", None),
        (1, "a b", 9),
        (2, "a b", 3),
        (None, "a b ñu", 6),
        (3, "", 0),
    ]
    docs = create_literal_table(spark, rows, "doc_id long, text string, n_chars long")
    result = substrings.without_repeated_passages(docs, window=2)
    assert collect_sorted_rows(result) == [
        (None, "ñu", 2),
        (1, "a b", None),
        (1, "a b", 9),
        (3, "", 0),
    ]


@pytest.mark.parametrize(("window", "block_bytes"), [(1, 1 << 20), (6, 500)])
def test_matches_brute_force_with_small_vocabulary_and_blocks(
    scattered_spark, window, block_bytes
):
    rng = Random(window)
    texts = [" ".join(rng.choices("abcd", k=rng.randint(0, 60))) for _ in range(300)]
    texts += ["the same in a third of all rows"] * 150
    docs = make_documents(scattered_spark, *texts)
    rows = substrings.remove_repeated_passages(docs, window, block_bytes).collect()
    actual = [
        (i, n, n_removed, brute_force.sha256(" ".join(text.split())))
        for i, text, n, n_removed in rows
    ]
    assert sort_rows(actual) == brute_force.repeated_passages(
        list(enumerate(texts)), window
    )


def test_duplicate_rows_do_not_skew_block_sizes(spark):
    duplicates = spark.range(3000).selectExpr("5L AS doc_id", "'a b c' AS text")
    docs = make_documents(spark, "x a b").union(duplicates)
    blocks, _ = substrings._assign_blocks(docs, block_bytes=2000)
    assert blocks.groupBy("block").count().filter("count > 200").isEmpty()
    result = substrings.remove_repeated_passages(docs, window=2, block_bytes=2000)
    assert collect_sorted_rows(result) == [(0, "x a b", 3, 0)] + [(5, "c", 3, 2)] * 3000


def test_block_size_scales_with_sqrt_of_corpus_size_within_bounds():
    sizes = [
        substrings.choose_block_bytes(size)
        for size in (0, 10**11, 10**12, 25 * 10**12, 10**15)
    ]
    assert sizes == [3 << 20, 3 << 20, 7_000_000, 35_000_000, 64 << 20]


@pytest.mark.parametrize(("width", "most_overestimated"), [(10, 1.0), (400_000, 0.02)])
def test_sketch_never_underestimates_and_rarely_overestimates(
    width, most_overestimated
):
    keys = np.random.default_rng(0).integers(0, 1_000_000, 100_000).astype(np.uint32)
    counts = np.where(keys % 50 == 0, 2, 1)
    true_counts = np.minimum(np.bincount(keys, counts)[keys], 2)
    estimates = substrings.estimate_counts(keys, counts, width)
    assert (estimates >= true_counts).all()
    assert (estimates > true_counts).mean() <= most_overestimated


def test_texts_are_shuffled_only_once(spark, sample_data, capsys):
    docs = spark.read.parquet(f"{sample_data}/documents.parquet")
    result = substrings.remove_repeated_passages(docs)
    result.collect()
    result.explain()
    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert (final_plan.count("FileScan"), final_plan.count("ReusedExchange")) == (1, 2)
