"""Tests that each pipeline stage removes its injected cases and preserves clean documents."""

from __future__ import annotations

from random import Random

import pytest

import corpus_pipeline
from mazorca.llm.tables import read_table
from mazorca.scratch import stage
from tests.llm import brute_force
from tests.llm.corpus import INSULTS, random_prose, read_texts, write_corpus


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    random = Random(3)
    item = random_prose(random, 25)
    passage = random_prose(random, 60)
    texts = {doc_id: random_prose(random, 150) for doc_id in range(100)}
    texts[0] = random_prose(random, 4000)
    texts[1] += f" {passage}"
    labels = [(doc_id, 1, int(doc_id >= 100)) for doc_id in [*texts, *range(100, 130)]]
    for doc_id in range(100, 135):
        texts[doc_id] = (
            f"{random_prose(random, 70)} {' '.join(random.sample(INSULTS, 3))}"
        )
    texts |= {200: texts[2], 201: f"{texts[0]} postscript"}
    texts |= {300: f"{passage}\n{random_prose(random, 90)}", 301: passage}
    texts |= {400: f"{random_prose(random, 80)} {item.title()}"}
    docs = [(doc_id, text, "en", "web", len(text)) for doc_id, text in texts.items()]
    folder = tmp_path_factory.mktemp("planted")
    return (
        write_corpus(folder, documents=docs, labels=labels, benchmark=[(1, item)]),
        passage,
    )


def test_each_stage_removes_only_its_injected_cases(spark, planted):
    folder, passage = planted
    docs = read_table(spark, folder, "documents")
    expected, expected_dtypes = dict(read_texts(folder)), docs.dtypes
    removed_ids_by_stage = [range(100, 135), [200, 201], [301], [400]]
    for (name, transform), removed_ids in zip(
        corpus_pipeline.STAGES[:-1], removed_ids_by_stage, strict=True
    ):
        docs = stage(transform(spark, docs, folder))
        expected = {
            doc_id: text
            for doc_id, text in expected.items()
            if doc_id not in removed_ids
        }
        if name == "substring_dedup":
            expected[300] = expected[300].removeprefix(f"{passage}\n")
        expected_rows = [
            (doc_id, text, "en", "web", len(text)) for doc_id, text in expected.items()
        ]
        assert (docs.dtypes, sorted(map(tuple, docs.collect()))) == (
            expected_dtypes,
            expected_rows,
        ), name

    encode = brute_force.load_reference_encoding().encode_ordinary
    tokens = corpus_pipeline.run(spark, folder).select("doc_id", "token_ids")
    assert dict(tokens.collect()) == {
        doc_id: encode(text) for doc_id, text in expected.items()
    }


@pytest.mark.parametrize(("data", "n_rows"), [("empty_corpus", 0), ("null_corpus", 1)])
def test_pipeline_handles_empty_or_all_null_corpus(request, spark, data, n_rows):
    tokens = corpus_pipeline.run(spark, request.getfixturevalue(data))
    assert [row.token_ids for row in tokens.collect()] == [[]] * n_rows


def test_pipeline_deduplicates_edge_case_corpus(spark, odd_corpus):
    digests = [
        row.decoded_sha256 for row in corpus_pipeline.run(spark, odd_corpus).collect()
    ]
    assert len(digests) == len(set(digests)) > 120
