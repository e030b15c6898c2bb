"""Tests for the Feistel permutation, shard balance and shard output files."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from mazorca.llm.queries import shard_assignment
from mazorca.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import sort_rows, read_texts


@given(size=st.integers(0, 1100), seed=st.integers(-5, 2**70))
def test_permutation_is_invertible_for_any_size(size, seed):
    permutation = FeistelPermutation(size, seed)
    indices = np.arange(size)
    permuted = permutation.forward(indices)
    assert (
        sorted(permuted) == permutation.backward(permuted).tolist() == indices.tolist()
    )


def test_permutes_large_range_without_materialising_it():
    permutation = FeistelPermutation(10**15 + 7)
    indices = np.array([0, 1, 10**15 + 6])
    assert (
        permutation.backward(permutation.forward(indices)).tolist() == indices.tolist()
    )
    with pytest.raises(ValueError, match="can be permuted"):
        permutation.forward(indices + 1)


def test_permutation_is_uncorrelated_across_adjacent_indices_and_seeds():
    indices = np.arange(20_000)
    first, second = (
        FeistelPermutation(len(indices), seed).forward(indices) for seed in (0, 1)
    )
    correlations = np.corrcoef([indices, first, second, np.roll(first, 1)])
    assert np.abs(correlations - np.eye(4)).max() < 0.03


def test_shards_are_balanced_contiguous_and_independent_of_partitioning(
    spark, scattered_spark, odd_corpus
):
    assignments = collect_sorted_rows(shard_assignment(spark, odd_corpus))
    encoded_docs = [
        (doc_id, (text or "").encode()) for doc_id, text in read_texts(odd_corpus)
    ]
    expected = [
        (doc_id, len(data) + 16, zlib.crc32(data), "rows")
        for doc_id, data in encoded_docs
    ]
    assert [row[:4] for row in assignments] == sort_rows(expected)
    assert sorted(40 * slot + shard for *_, shard, slot, _ in assignments) == list(
        range(len(assignments))
    )
    assert (
        collect_sorted_rows(shard_assignment(scattered_spark, odd_corpus))
        == assignments
    )


def test_written_shards_follow_permutation_order(scattered_spark, tmp_path):
    docs = scattered_spark.range(100).toDF("doc_id")
    write_shards(assign_shards(docs, 3, seed=7), str(tmp_path / "shards"))
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("part-*"))
        stored_ids = [
            doc_id
            for file in files
            for doc_id in pq.read_table(file)["doc_id"].to_pylist()
        ]
        assert (
            stored_ids
            == FeistelPermutation(100, 7).backward(np.arange(shard, 100, 3)).tolist()
        )
