"""Test the output of the data quality jobs, including those with no SQL reference query."""

from __future__ import annotations

import math
import re
import unicodedata
from itertools import combinations

import pytest
from mazorca.quality.product_names import cluster_product_names
from mazorca.quality.sampling import sample_exports_for_audit, stratified_sample
from mazorca.sources.landing import read_input
from tests.brute_force import groups_of, is_within_one_edit
from tests.comparison import collect_sorted_rows, run_named_query


@pytest.mark.parametrize("data", ["sample_data", "awkward_data"])
def test_name_clusters_match_brute_force(request, spark, data):
    def normalize_name(name):
        decomposed = unicodedata.normalize("NFD", name.lower())
        return re.sub(
            r"\s+",
            " ",
            "".join(c for c in decomposed if unicodedata.category(c)[0] != "M"),
        )

    folder = request.getfixturevalue(data)
    n_facts = (
        run_named_query("product_facts", folder)
        .nombre_producto.value_counts()
        .to_dict()
    )
    normalized = {name: normalize_name(name) for name in n_facts}
    edges = [
        (a, b)
        for a, b in combinations(normalized, 2)
        if is_within_one_edit(normalized[a], normalized[b])
    ]
    expected = [
        (
            name,
            n_facts[name],
            min(cluster, key=lambda n: (-n_facts[n], n)),
            len(cluster),
        )
        for cluster in groups_of(normalized, edges)
        for name in cluster
    ]
    assert collect_sorted_rows(cluster_product_names(spark, folder)) == sorted(expected)


def test_stratified_sample_depends_on_seed_but_not_row_order(spark):
    df = spark.range(3000).selectExpr("id", "least(id % 5, 2) AS stratum")
    sample = collect_sorted_rows(stratified_sample(df, "stratum", "id", 50))
    assert sample == collect_sorted_rows(
        stratified_sample(df.repartition(3), "stratum", "id", 50)
    )
    assert sample != collect_sorted_rows(
        stratified_sample(df, "stratum", "id", 50, seed=1)
    )
