"""Test sketch-based estimates against exact results."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from mazorca import plain_sql
from mazorca.reports import sketches
from tests.comparison import collect_sorted_rows, run_sql, run_named_query
from tests.inputs import make_product_file, write_inputs


@pytest.mark.parametrize("data", ["large_data", "awkward_data"])
def test_distinct_counts_are_within_five_percent(request, spark, data):
    folder = request.getfixturevalue(data)
    exact = run_sql(plain_sql.statement("distinct_exports"), folder).to_pylist()
    estimates = {
        row[:2]: row
        for row in sketches.approx_distinct_exports(spark, folder).collect()
    }
    assert len(estimates) == len(exact)
    for group in exact:
        estimate = estimates[group["id_pais"], group["id_periodo"]]
        assert estimate.n_rows == group["n_rows"]
        assert estimate.approx_exports == pytest.approx(group["n_exports"], rel=0.05)


def test_distinct_counts_ignore_duplicates_and_partitioning(spark):
    def estimate_distinct_counts(df):
        return collect_sorted_rows(
            sketches.roll_up_sketches(sketches.sketch_export_ids(df)).drop("n_rows")
        )

    ids = spark.range(0, 150_000, numPartitions=1).selectExpr(
        "id AS id_exportacion", "least(id % 12, 2) AS id_pais", "1L AS id_periodo"
    )
    assert estimate_distinct_counts(ids) == estimate_distinct_counts(
        ids.union(ids).repartition(7)
    )


@pytest.mark.parametrize("data", ["large_data", "awkward_data"])
def test_percentile_rank_error_is_within_half_a_percent(request, spark, data):
    folder = request.getfixturevalue(data)
    facts = run_named_query("unit_values", folder)
    groups = {
        None: facts.unit_value,
        **dict(list(facts.groupby("id_periodo").unit_value)),
    }
    result = sketches.approx_unit_value_percentiles(spark, folder).collect()
    assert {row.id_periodo: row.n_facts for row in result} == {
        k: len(v) for k, v in groups.items()
    }
    for period, n, *estimates in result:
        values = np.sort(groups[period])
        assert estimates == sorted(estimates)
        for p, estimate in zip((0.05, 0.5, 0.95, 0.99), estimates, strict=True):
            low = max(math.floor((p - 0.005) * n), 1)
            high = min(math.ceil((p + 0.005) * n) + 1, n)
            assert values[low - 1] <= estimate <= values[high - 1]


def test_frequent_names_are_found_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    n_lines, n_files = 200_000, 20
    exact_counts = {"": 60_000, "Cacao": 1000, "Justo": 400, "Raro": 299}
    names = list(Counter(exact_counts).elements())
    names += [f"Único {number}" for number in range(n_lines - len(names))]
    files = [
        make_product_file(n, "2025-01-01", *names[n::n_files]) for n in range(n_files)
    ]
    folder = write_inputs(tmp_path, product_files=files)
    result = collect_sorted_rows(sketches.approx_frequent_products(spark, folder))
    assert [name for name, _, _ in result] == ["", "Cacao", "Justo"]
    assert {total for _, _, total in result} == {n_lines}
    assert all(
        abs(estimate - exact_counts[name]) <= 0.00025 * n_lines
        for name, estimate, _ in result
    )
