"""Tests for the toxicity model: held-out accuracy, pairwise term interactions and score invariance."""

from __future__ import annotations

import zlib
from itertools import combinations
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from mazorca.llm.factorization import FactorizationMachine, FitSettings, TermSets
from mazorca.llm.queries import train_toxicity_model, toxicity_scores
from mazorca.llm.tables import read_table
from mazorca.llm.toxicity import fit_toxicity, hash_terms, score_toxicity
from mazorca.operators.columns import create_literal_table
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    INSULTS,
    make_documents,
    make_edge_case_tables,
    random_prose,
    write_corpus,
)


def test_held_out_documents_are_classified_accurately(spark, large_data):
    scores = toxicity_scores(spark, large_data).where("held_out")
    labelled = scores.join(read_table(spark, large_data, "labels"), "doc_id").toPandas()
    positive_rates = labelled.groupby("toxic")["predicted"].mean()
    assert labelled["score"].between(0, 1).all()
    assert positive_rates[1] > 0.85 and positive_rates[0] < 0.02


def test_learns_pairwise_interactions_that_linear_model_cannot():
    # Synthetic XOR-style data: each epithet is toxic with one fictional group and harmless with the other.
    rng = Random(0)
    filler = random_prose(Random(0), 100).split()
    cases = [(rng.randrange(2), rng.randrange(2)) for _ in range(2000)]
    labels = np.array([epithet == group for epithet, group in cases], int)
    texts = (
        [("rats", "pigs")[epithet], ("zorbs", "quels")[group], *rng.sample(filler, 12)]
        for epithet, group in cases
    )
    terms = hash_terms(pa.array(map(" ".join, texts)))
    train_idx, test_idx = np.split(np.arange(len(cases)), [1500])

    def compute_accuracy(settings):
        model = FactorizationMachine.fit(
            terms.take(train_idx), labels[train_idx], settings
        )
        return np.mean(
            (model.probabilities(terms.take(test_idx)) >= 0.5) == labels[test_idx]
        )

    assert compute_accuracy(FitSettings()) > 0.98
    assert compute_accuracy(FitSettings(factor_rate=0, min_evidence=0)) < 0.8


def test_log_odds_sum_linear_and_pairwise_terms():
    rng = np.random.default_rng(0)
    weights = rng.random(4)
    factors = rng.normal(size=(4, 3))
    model = FactorizationMachine(-1.0, pd.Index([50, 60, 70, 80]), weights, factors)
    term_sets = TermSets(np.array([50, 70, 99, 80, 60]), np.array([0, 4, 0, 1, 0]))
    pairwise_sum = sum(factors[a] @ factors[b] for a, b in combinations([0, 2, 3], 2))
    log_odds = (
        np.array([0, weights[[0, 2, 3]].sum() + pairwise_sum / 3, 0, weights[1], 0]) - 1
    )
    assert model.probabilities(term_sets) == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_detects_insults_at_end_of_long_text(spark, odd_corpus):
    long_text = random_prose(Random(5), 50_000)
    docs = make_documents(
        spark, f"{long_text} {' '.join(INSULTS[:2]).upper()}!", long_text, "", None
    )
    scored = score_toxicity(docs, train_toxicity_model(spark, odd_corpus))
    toxic_score, clean_score, empty_score, null_score = (
        row[-1] for row in collect_sorted_rows(scored)
    )
    assert (
        toxic_score > 0.5 > max(clean_score, empty_score) and empty_score == null_score
    )


def test_scores_do_not_depend_on_held_out_labels_metadata_or_partitioning(
    spark, scattered_spark, odd_corpus, tmp_path
):
    tables = make_edge_case_tables()
    docs = [
        (doc_id, text, "xx", "other", 1)
        for doc_id, text, *_ in reversed(tables["documents"])
    ]
    labels = [
        (
            doc_id,
            1,
            int(not toxic) if zlib.crc32(str(doc_id).encode()) % 5 == 0 else toxic,
        )
        for doc_id, _, toxic in tables["labels"]
    ]
    data_dir = write_corpus(tmp_path, documents=docs, labels=labels)
    scores = toxicity_scores(scattered_spark, data_dir)
    assert collect_sorted_rows(scores) == collect_sorted_rows(
        toxicity_scores(spark, odd_corpus)
    )


@pytest.mark.parametrize(
    ("labels", "is_toxic"), [([], False), ([0, 0], False), ([1, 1], True)]
)
def test_scores_are_constant_with_fewer_than_two_classes(spark, labels, is_toxic):
    docs = make_documents(spark, "one", "two", "three")
    model = fit_toxicity(
        docs, create_literal_table(spark, enumerate(labels), "doc_id long, toxic int")
    )
    (score,) = {row.score for row in score_toxicity(docs, model).collect()}
    assert (score >= 0.5) == is_toxic


def test_fit_handles_empty_and_null_texts(spark):
    docs = make_documents(spark, "", None)
    model = fit_toxicity(
        docs, create_literal_table(spark, [(0, 0), (1, 1)], "doc_id long, toxic int")
    )
    assert all(0 <= row.score <= 1 for row in score_toxicity(docs, model).collect())


@pytest.mark.parametrize(
    ("bound", "n_texts"), [({"max_examples": 6}, 6), ({"max_terms": 8}, 4)]
)
def test_training_sample_respects_size_limits(spark, monkeypatch, bound, n_texts):
    monkeypatch.setattr(
        FactorizationMachine, "fit", lambda examples, labels, _: labels.tolist()
    )
    docs = make_documents(spark, *(f"a{n} b{n}" for n in range(30)))
    labels = docs.selectExpr("doc_id", "doc_id % 2 AS toxic")
    assert fit_toxicity(docs.union(docs), labels, **bound) == sorted(
        [0, 1] * (n_texts // 2)
    )
