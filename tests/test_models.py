"""Test fitted values against reference solutions and model predictions against held-out data."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from mazorca.models.market_index import fit_market_index, market_price_index
from mazorca.models.price_forecast import forecast_weekly_prices
from mazorca.models.product_categories import (
    fit_category_model,
    learn_product_categories,
    predict_categories,
)
from mazorca.models.production_estimates import impute_missing_production
from mazorca.models.sender_segments import FEATURES, segment_senders, with_log_features
from mazorca.models.trade_matrix import balance_trade_matrix
from mazorca.models.volume_forecast import forecast_destination_volumes
from mazorca.operators.columns import create_literal_table
from tests.comparison import assert_same_rows, collect_sorted_rows, run_named_query
from tests.inputs import (
    make_edge_case_inputs,
    make_price_file,
    make_product_file,
    write_inputs,
)


@pytest.fixture(params=["sample_data", "awkward_data"])
def folder(request):
    return request.getfixturevalue(request.param)


def facts_with_positive_weight(folder):
    facts = run_named_query("export_facts", folder).merge(
        run_named_query("period_calendar", folder)
    )
    return facts[facts.peso_t_miles > 0]


def test_market_index_matches_least_squares_solution(spark, folder):
    quotes = run_named_query("upsert_weekly_prices", folder).query("id_grado == 1")
    weeks = pd.get_dummies(quotes.week_start)
    senders = pd.get_dummies(quotes.sender_id)
    effects = np.linalg.lstsq(
        np.hstack([weeks, senders]) * 1.0, np.log(quotes.valor_fob)
    )[0]
    week_effects, sender_effects = np.split(effects, [weeks.shape[1]])
    result = market_price_index(spark, folder).toPandas().sort_values("week_start")
    assert (
        dict(zip(result.week_start, result.n_senders, strict=True))
        == weeks.sum().to_dict()
    )
    np.testing.assert_allclose(
        result.market_price, np.exp(week_effects + sender_effects.mean())
    )


def test_disconnected_weeks_have_independent_price_levels(spark):
    weeks = [date(2025, 1, 6) + timedelta(weeks=n) for n in range(3)]
    quotes = [
        (1, weeks[0], 10.0),
        (2, weeks[0], 40.0),
        (2, weeks[1], 80.0),
        (3, weeks[2], 7.0),
    ]
    schema = "sender_id long, week_start date, valor_fob double"
    result = fit_market_index(create_literal_table(spark, quotes, schema))
    prices = [row[2:] for row in collect_sorted_rows(result)]
    np.testing.assert_allclose(prices, [(20, 20), (80, 40), (7, 7)])


def test_market_index_fits_ten_thousand_weeks_and_raises_if_not_converged(spark):
    # Three senders quote 0.75, 1 and 1/0.75 times the market price over overlapping week ranges.
    spans = {0.75: range(4000), 1.0: range(3000, 7000), 1 / 0.75: range(6000, 10_000)}
    market = [100 + 50 * math.sin(week) for week in range(10_000)]
    quotes = [
        (sender, date(1900, 1, 1) + timedelta(weeks=week), market[week] * factor)
        for sender, (factor, weeks) in enumerate(spans.items())
        for week in weeks
    ]
    df = create_literal_table(
        spark, quotes, "sender_id long, week_start date, valor_fob double"
    )
    np.testing.assert_allclose(
        [row[-1] for row in collect_sorted_rows(fit_market_index(df))], market, 1e-9
    )
    with pytest.raises(ArithmeticError, match="not converged"):
        fit_market_index(df, max_steps=1)


def test_balancing_matches_ten_proportional_fitting_iterations_in_pandas(spark, folder):
    keys = ["anio", "sender_id", "id_pais"]
    actual = (
        facts_with_positive_weight(folder)
        .groupby(keys)
        .peso_t_miles.sum()
        .reset_index(name="actual_t")
    )
    routes = actual.assign(anio=actual.anio + 1).rename(
        columns={"actual_t": "previous_t"}
    )
    for dimension in keys[1:]:
        totals = actual.groupby(["anio", dimension]).actual_t.sum()
        routes = routes.merge(totals.reset_index(name=f"{dimension}_t"))
    routes["expected_t"] = routes.previous_t
    for dimension in keys[1:] * 10:
        fitted_totals = routes.groupby(["anio", dimension]).expected_t.transform("sum")
        routes.expected_t *= routes[f"{dimension}_t"] / fitted_totals
    expected = (
        routes.merge(actual, how="left").fillna(0).sort_values(keys, ignore_index=True)
    )
    result = (
        balance_trade_matrix(spark, folder)
        .toPandas()
        .sort_values(keys, ignore_index=True)
    )
    pd.testing.assert_frame_equal(result, expected[result.columns], rtol=1e-9)


def test_price_forecasts_beat_previous_price_baseline(spark, sample_data):
    result = forecast_weekly_prices(spark, sample_data).toPandas()
    errors = (
        result[["predicted_price", "previous_price"]].div(result.valor_fob, axis=0) - 1
    ).abs()
    assert len(result) > 1000
    assert errors.predicted_price.median() < 0.9 * errors.previous_price.median()


def test_price_forecasts_cover_all_held_out_quotes_without_lookahead(
    spark, awkward_data, tmp_path, store
):
    quotes = run_named_query("upsert_weekly_prices", awkward_data).sort_values(
        "week_start"
    )
    quotes["previous_price"] = quotes.groupby(
        ["sender_id", "id_grado"]
    ).valor_fob.shift()
    forecasts = forecast_weekly_prices(spark, awkward_data, store.root)
    expected = quotes.query("anio >= 2025").dropna()[forecasts.columns[:-1]]
    assert [row[:-1] for row in collect_sorted_rows(forecasts)] == sorted(
        expected.itertuples(index=False)
    )
    assert all(0 < row[-1] < math.inf for row in collect_sorted_rows(forecasts))

    revision = make_price_file(
        9999, 1, "2026-01-01", *(f"2025;x;{w};9;9;9" for w in range(6, 53))
    )
    revised_data = write_inputs(
        tmp_path, price_files=[*make_edge_case_inputs(1)["price_files"], revision]
    )
    original = forecasts.where("week_start <= DATE '2025-02-03'").drop("valor_fob")
    recomputed = forecast_weekly_prices(spark, revised_data, store.root).drop(
        "valor_fob"
    )
    assert_same_rows(
        recomputed.join(original, original.columns[:3], "left_semi"), original
    )


def test_volume_forecasts_beat_prior_year_monthly_average(spark, large_data):
    result = forecast_destination_volumes(spark, large_data).toPandas()
    errors = (
        result[["forecast_t", "baseline_t"]].sub(result.actual_t, axis=0).abs().sum()
    )
    assert errors.forecast_t < 0.9 * errors.baseline_t


def test_volume_forecasts_are_complete_and_ignore_forecast_year_data(
    spark, awkward_data, tmp_path
):
    facts = facts_with_positive_weight(awkward_data)
    forecasts = forecast_destination_volumes(spark, awkward_data)
    assert forecasts.count() == 12 * facts[facts.anio < 2025].id_pais.nunique()
    for country, month, actual, baseline, forecast in forecasts.collect():
        country_facts = facts[facts.id_pais == country]
        assert actual == pytest.approx(
            country_facts.peso_t_miles[country_facts.month_start == month].sum()
        )
        assert baseline == pytest.approx(
            country_facts.peso_t_miles[country_facts.anio == 2024].sum() / 12
        )
        assert 0 <= forecast < math.inf

    inputs = make_edge_case_inputs(1)
    test_periods = set(facts.id_periodo[facts.anio >= 2025])
    inputs["export_rows"] = [
        row for row in inputs["export_rows"] if row[2] not in test_periods
    ]
    train_only_forecasts = forecast_destination_volumes(
        spark, write_inputs(tmp_path, **inputs)
    )
    assert_same_rows(train_only_forecasts.drop("actual_t"), forecasts.drop("actual_t"))


def test_segment_inertia_is_close_to_best_of_many_kmeans_restarts(spark, folder, store):
    segments = segment_senders(spark, folder, store.root)
    result = segments.toPandas().set_index("sender_id").sort_index()
    features = (
        run_named_query("unit_values", folder)
        .groupby("sender_id")
        .agg({"peso_t_miles": "median", "unit_value": "median", "id_pais": "nunique"})
    )
    np.testing.assert_allclose(result[list(FEATURES)], features)
    logs = np.log(features)
    points = (
        ((logs - logs.mean()) / logs.std().where(logs.nunique() > 1))
        .fillna(0)
        .to_numpy()
    )

    def compute_inertia(labels):
        return sum(
            points[labels == n].var(axis=0).sum() * (labels == n).sum()
            for n in set(labels)
        )

    def run_kmeans(seed):
        centroids = np.random.default_rng(seed).choice(points, 4, replace=False)
        for _ in range(15):
            labels = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == n].mean(axis=0) for n in set(labels)]
            )
        return labels

    assert set(result.segment) == {1, 2, 3, 4}
    assert compute_inertia(result.segment.to_numpy()) <= 1.15 * min(
        compute_inertia(run_kmeans(n)) for n in range(300)
    )
    predictions = PipelineModel.load(store.location("segment_model")).transform(
        with_log_features(segments)
    )
    assert predictions.where("prediction + 1 != segment").isEmpty()


def test_identical_senders_share_one_segment(spark, tmp_path):
    rows = [(n, 1, 1, "2", "6", n, datetime(2025, 1, 1)) for n in range(5)]
    result = segment_senders(spark, write_inputs(tmp_path, export_rows=rows))
    assert collect_sorted_rows(result) == [(n, 2.0, 3.0, 1, 1) for n in range(5)]


def test_production_estimates_beat_overall_yield_baseline(spark, sample_data):
    result = impute_missing_production(spark, sample_data).toPandas()
    train, test = (result[result.row_role == role] for role in ("train", "test"))
    baseline = (
        test.sup_cosechada_ha * train.produccion_tm.sum() / train.sup_cosechada_ha.sum()
    )
    error = (test.predicted_tm - test.produccion_tm).abs().mean()
    assert len(test) > 200
    assert error < 0.7 * (baseline - test.produccion_tm).abs().mean()


def test_every_harvested_detail_line_gets_an_estimate(spark, awkward_data):
    lines = run_named_query("read_production_reports", awkward_data)
    lines = lines[
        lines.provincia.notna() & lines.row_label.isna() & (lines.sup_cosechada_ha > 0)
    ]
    is_held_out = lines.anio.astype(float) >= 2025
    roles = np.select(
        [lines.produccion_tm.isna(), is_held_out], ["impute", "test"], "train"
    )
    result = collect_sorted_rows(impute_missing_production(spark, awkward_data))
    expected = zip(lines.file_id, lines.line_no, roles, strict=True)
    assert [row[:3] for row in result] == sorted(expected)
    assert all(0 <= row[-1] < math.inf for row in result)


def test_held_out_production_and_sales_do_not_leak_into_estimates(spark, tmp_path):
    reports = {2024: b"Sur;Brezo;Solo;9;8;4;999", 2025: b"Norte;Olmo;;9;6;777;1"}
    lines = [
        (year, line_no, year, line)
        for year, detail in reports.items()
        for line_no, line in enumerate([b"", b"", b"Cabecera", detail])
    ]
    result = impute_missing_production(
        spark, write_inputs(tmp_path, production_lines=lines)
    )
    assert [row[-1] for row in collect_sorted_rows(result)] == pytest.approx([4, 3])


def test_predicted_categories_beat_keyword_baseline(spark, sample_data):
    result = learn_product_categories(spark, sample_data).toPandas()
    labelled = result.dropna(subset="reviewed_category")
    accuracy = labelled.eq(labelled.reviewed_category, axis=0).mean()
    assert len(labelled) > 200
    assert accuracy.predicted_category > accuracy.keyword_category + 0.1


def test_every_product_gets_a_category_and_conflicting_labels_are_ignored(
    spark, awkward_data
):
    result = collect_sorted_rows(learn_product_categories(spark, awkward_data))
    facts = run_named_query("product_facts", awkward_data)
    products = set(zip(facts.nombre_producto, facts.categoria, strict=True))
    assert [row[:2] for row in result] == sorted(products)
    labels = {name: label for name, _, label, _ in result if label}
    assert labels == {"": "Otros", "Café verde": "Café", "Coliflor": "Otros"}
    assert all(predicted for *_, predicted in result)


@pytest.mark.parametrize("own_label", ["Café", "Madera", "Inventada"])
def test_product_label_does_not_leak_into_its_own_prediction(
    spark, tmp_path, own_label
):
    labels = {
        "Café molido": "Café",
        "Teca": "Madera",
        "Café verde": own_label,
        "Xyzzy": own_label,
    }
    files = [make_product_file(1, "2025-01-01", "Café verde", "Xyzzy")]
    folder = write_inputs(
        tmp_path, product_files=files, product_labels=list(labels.items())
    )
    result = collect_sorted_rows(learn_product_categories(spark, folder))
    assert [predicted for *_, predicted in result] == ["Café", "Otros"]


def test_predictions_match_leave_one_out_refits(spark):
    # Random labels on similar names give near-tied scores, so label leakage would flip predictions.
    rng = Random(5)
    names = ("".join(rng.choices("ab", k=rng.randint(5, 14))) for _ in range(40))
    labels = {name: rng.choice(["Cacao", "Flores", "Otros"]) for name in names}
    ngrams = {
        name: {f" {name} "[i : i + 4] for i in range(len(name) - 1)} for name in labels
    }

    def predict_leave_one_out(name):
        train = [
            (ngram, labels[other])
            for other in labels
            if other != name
            for ngram in ngrams[other]
        ]
        pair_counts, (ngram_counts, category_counts) = Counter(train), map(
            Counter, zip(*train, strict=True)
        )

        def score(category):
            prior = category_counts[category] / len(train)
            shares = (
                pair_counts[ngram, category] / (ngram_counts[ngram] + 20)
                for ngram in ngrams[name]
            )
            return math.log(prior) + sum(math.log1p(share / prior) for share in shares)

        return max(category_counts, key=score)

    df = create_literal_table(
        spark, labels.items(), "nombre_producto string, reviewed_category string"
    )
    predicted = dict(predict_categories(fit_category_model(df), df).collect())
    assert predicted == {name: predict_leave_one_out(name) for name in labels}
