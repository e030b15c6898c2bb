"""Tests that operators handle name collisions between input columns and their own columns."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import expr, lit

from mazorca.llm import (
    byte_bpe,
    decontamination,
    quality,
    queries,
    simhash,
    substrings,
    toxicity,
)
from mazorca.llm.licence_catalogue import build_default_catalogue
from mazorca.llm.licences import scan_licences
from mazorca.llm.sharding import assign_shards
from mazorca.llm.tables import read_table
from mazorca.llm.token_counts import count_tokens
from mazorca.llm.url_filter import judge_urls
from mazorca.operators.columns import create_literal_table
from tests.comparison import collect_sorted_rows

CONFLICTING_COLUMNS = """block bucket count decoded digest fingerprint fitting host id ids item_id kept key
    leader limits lines n_removed N_WORDS n_tokens number order path phrase place rest row rule scan
    score shard shingle slot string terms token_ids toxic turn verdict with.dot""".split()


@pytest.fixture(scope="module")
def operators(spark, odd_corpus):
    benchmark, labels = (
        read_table(spark, odd_corpus, name) for name in ("benchmark", "labels")
    )
    codec = byte_bpe.ByteBpe.from_file(queries.ENCODING_RANKS)
    rules = create_literal_table(
        spark, queries.URL_RULES, "host string, path string, verdict string"
    )

    def fit_model(docs):
        return toxicity.fit_toxicity(docs, labels)

    return {
        "judge_quality": quality.judge_quality,
        "keep_good_quality": quality.keep_good_quality,
        "remove_repeated_passages": substrings.remove_repeated_passages,
        "without_repeated_passages": substrings.without_repeated_passages,
        "count_tokens": lambda docs: count_tokens(docs, queries.COUNTING_TOKENIZER),
        "find_overlap": lambda docs: decontamination.find_benchmark_overlap(
            docs, benchmark
        ),
        "drop_contaminated": lambda docs: decontamination.drop_contaminated(
            docs, benchmark
        ),
        "score_toxicity": lambda docs: toxicity.score_toxicity(docs, fit_model(docs)),
        "drop_toxic": lambda docs: toxicity.drop_toxic(docs, fit_model(docs)),
        "assign_shards": lambda docs: assign_shards(docs, 3, ["doc_id", "text"]),
        "scan_licences": lambda docs: scan_licences(
            docs, build_default_catalogue(spark)
        ),
        "encode_and_decode": lambda docs: byte_bpe.encode_and_decode(docs, codec),
        "near_duplicate_groups": simhash.near_duplicate_groups,
        "drop_near_duplicates": simhash.drop_near_duplicates,
        "judge_urls": lambda pages: judge_urls(pages, rules),
        "judge_urls_by_join": lambda pages: judge_urls(pages, rules, max_index_bytes=0),
    }


@pytest.fixture(scope="module")
def plain(spark, odd_corpus):
    url = expr("'http://a.net/' || if(lang = 'en', 'es', lang) || '/'")
    return read_table(spark, odd_corpus, "documents").withColumn("url", url)


@pytest.fixture(scope="module")
def crowded(plain):
    return plain.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


@pytest.mark.parametrize(
    "name",
    """judge_quality remove_repeated_passages count_tokens find_overlap score_toxicity assign_shards
    scan_licences encode_and_decode near_duplicate_groups judge_urls judge_urls_by_join""".split(),
)
def test_output_columns_overwrite_conflicting_input_columns(
    operators, plain, crowded, name
):
    expected = operators[name](plain)
    result = operators[name](crowded)
    assert len({column.lower() for column in result.columns}) == len(result.columns)
    assert collect_sorted_rows(result.select(*expected.columns)) == collect_sorted_rows(
        expected
    )


@pytest.mark.parametrize(
    "name",
    """keep_good_quality without_repeated_passages drop_contaminated drop_toxic
    drop_near_duplicates""".split(),
)
def test_filters_pass_all_columns_through(operators, plain, crowded, name):
    expected = collect_sorted_rows(operators[name](plain))
    result = operators[name](crowded)
    assert 0 < len(expected) < plain.count()
    assert result.dtypes == crowded.dtypes
    assert collect_sorted_rows(result) == [
        (*row, *CONFLICTING_COLUMNS) for row in expected
    ]
