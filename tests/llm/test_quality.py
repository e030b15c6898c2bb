"""Tests for quantile sketches and quality thresholds by language and source."""

from __future__ import annotations

import re
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from mazorca.llm import quality, quantile_sketch
from mazorca.llm.queries import quality_verdicts
from mazorca.llm.tables import read_table
from mazorca.operators.columns import create_literal_table
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import make_documents, random_prose

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"


def prose_with_symbols(rng: Random, n_symbols: int) -> str:
    return f"{random_prose(rng, 100)}{'#' * n_symbols}"


def test_text_measures_match_hand_computed_values(spark):
    text = "a b c A\n\na b c A\n \n \n<é> a b c"
    measures = (
        make_documents(spark, text)
        .select(quality.compute_text_measures(col("text")))
        .first()[0]
    )
    assert measures.asDict() == {
        "n_words": 12,
        "word_chars": 14,
        "n_symbols": 2,
        "n_dup_lines": 1,
        "n_repeat_words": 11,
        "n_capitals": 2,
        "n_lines": 3,
    }


def test_merged_sketches_match_single_sketch_and_meet_error_bound(spark):
    values = [0.0] * 300 + np.random.default_rng(0).lognormal(0, 4, 2700).tolist()
    rows = [(i % 7, "all", value) for i, value in enumerate([*values, None])]
    df = create_literal_table(spark, rows, "part int, name string, x double")
    partial_sketches = quantile_sketch.build_sketches(df, ["name", "part"], "x")
    merged = quantile_sketch.merge_sketches(partial_sketches, ["name"])
    assert collect_sorted_rows(merged) == collect_sorted_rows(
        quantile_sketch.build_sketches(df, ["name"], "x")
    )

    quantiles = {"low": 0.05, "middle": 0.5, "high": 0.99, "top": 1.0}
    _, n_values, *estimates = quantile_sketch.sketch_quantiles(
        merged, ["name"], quantiles
    ).first()
    exact = np.quantile(values, list(quantiles.values()), method="inverted_cdf")
    assert n_values == len(values)
    assert estimates == pytest.approx(exact, rel=quantile_sketch.RELATIVE_ERROR)


def test_thresholds_use_peer_group_or_fall_back_to_broader_group(spark):
    rng = Random(0)
    peers = [(prose_with_symbols(rng, 0), "en", "news") for _ in range(300)]
    peers += [
        (prose_with_symbols(rng, rng.randint(30, 50)), "xx", "code") for _ in range(60)
    ]
    groups = [
        ("xx", "code"),
        ("xx", "rare"),
        ("en", "news"),
        ("en", "rare"),
        (None, None),
    ]
    probes = [(prose_with_symbols(Random(1), 40), *group) for group in groups]
    docs = create_literal_table(
        spark, [(i, *row) for i, row in enumerate(probes + peers)], DOCUMENT_SCHEMA
    )
    verdicts = collect_sorted_rows(
        quality.judge_quality(docs).select("doc_id", "kept", "outliers")
    )
    assert [row[1:] for row in verdicts[:5]] == [(True, [])] * 2 + [
        (False, ["symbols"])
    ] * 3
    assert all(kept for _, kept, _ in verdicts[5:])


def test_verdicts_do_not_depend_on_partitioning(spark, scattered_spark, odd_corpus):
    verdicts = collect_sorted_rows(quality_verdicts(spark, odd_corpus))
    assert (
        collect_sorted_rows(quality_verdicts(scattered_spark, odd_corpus)) == verdicts
    )
    assert not any(base_failed and kept for *_, base_failed, kept, _ in verdicts)


def test_verdicts_agree_with_quality_labels(spark, sample_data):
    verdicts = quality_verdicts(spark, sample_data).filter("NOT base_failed")
    labelled = verdicts.join(read_table(spark, sample_data, "labels"), "doc_id")
    retention_rates = dict(
        labelled.groupBy("quality").agg(expr("avg(int(kept))")).collect()
    )
    assert retention_rates[0] < 0.05 and retention_rates[1] > 0.98


def test_text_measures_need_no_python_udf_or_shuffle(spark, sample_data, capsys):
    docs = read_table(spark, sample_data, "documents")
    docs.select(quality.compute_text_measures(col("text")).alias("measures")).explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
