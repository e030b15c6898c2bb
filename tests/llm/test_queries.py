"""Tests for whole-table queries against brute-force and SQL references, and on empty or null input."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

from mazorca import plain_sql
from mazorca.llm import queries
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import SCHEMAS, sort_rows, read_texts

BRUTE_FORCE = {
    "quality_verdicts": brute_force.text_measures,
    "repeated_passages": brute_force.repeated_passages,
    "token_counts": brute_force.token_counts,
    "token_round_trip": brute_force.token_round_trip,
    "near_duplicates": brute_force.near_duplicates,
}
OTHER_QUERIES = [
    "benchmark_overlap",
    "toxicity_scores",
    "shard_assignment",
    "licence_findings",
]


@pytest.mark.parametrize("data", ["sample_data", "odd_corpus"])
@pytest.mark.parametrize("name", BRUTE_FORCE)
def test_query_matches_brute_force(request, spark, name, data):
    data_dir = request.getfixturevalue(data)
    expected = sort_rows(BRUTE_FORCE[name](read_texts(data_dir)))
    result = getattr(queries, name)(spark, data_dir)
    assert (
        collect_sorted_rows(result.select(result.columns[: len(expected[0])]))
        == expected
    )


def test_benchmark_overlap_matches_brute_force_without_broadcasts(
    scattered_spark, odd_corpus
):
    benchmark_items = read_texts(odd_corpus, "benchmark")
    expected = brute_force.benchmark_overlap(read_texts(odd_corpus), benchmark_items)
    assert collect_sorted_rows(
        queries.benchmark_overlap(scattered_spark, odd_corpus)
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    ("name", "data"),
    [
        ("repeated_passages", "sample_data"),
        ("benchmark_overlap", "sample_data"),
        ("url_verdicts", "sample_data"),
        ("url_verdicts", "odd_corpus"),
    ],
)
def test_query_matches_reference_sql(request, spark, name, data):
    data_dir = request.getfixturevalue(data)
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(
                str(Path(data_dir, f"{table}.parquet"))
            ).create_view(table)
        expected = pa.table(connection.sql(plain_sql.statement(name)))
    assert_same_rows(getattr(queries, name)(spark, data_dir), expected)


@pytest.mark.parametrize("name", [*BRUTE_FORCE, *OTHER_QUERIES, "url_verdicts"])
def test_query_preserves_row_count_for_empty_and_null_tables(
    spark, empty_corpus, null_corpus, name
):
    empty_result, null_result = (
        getattr(queries, name)(spark, d) for d in (empty_corpus, null_corpus)
    )
    assert empty_result.dtypes == null_result.dtypes
    assert (len(empty_result.collect()), len(null_result.collect())) == (0, 2)
