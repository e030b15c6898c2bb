"""Test the distributed operators on multi-partition inputs against plain Python references."""

from __future__ import annotations

from collections import defaultdict
from itertools import accumulate, combinations, dropwhile, product
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from mazorca.operators import columns, ordering
from mazorca.operators.columns import create_literal_table
from mazorca.operators.components import connected_components
from mazorca.operators.dimensions import (
    look_up_key,
    look_up_label,
    get_distinct_members,
    number_members,
)
from mazorca.operators.merged_cells import Header, fill_down
from mazorca.operators.quantiles import exact_quantiles
from mazorca.operators.similarity import find_one_edit_edges
from mazorca.operators.versions import get_latest_per_key, build_scd2_history
from tests.brute_force import groups_of, is_within_one_edit
from tests.comparison import assert_same_rows, collect_sorted_rows


@pytest.fixture
def scattered(scattered_spark):
    def create_partitioned_df(rows, schema):
        shuffled = Random(0).sample(rows, len(rows))
        return create_literal_table(scattered_spark, shuffled, schema).repartition(7)

    return create_partitioned_df


def test_cast_by_position_applies_schema_and_converts_nan_to_null(spark):
    df = create_literal_table(
        spark, [("7", float("nan")), ("x", 1.5)], "b string, a double"
    )
    result = columns.cast_by_position(df, StructType.fromDDL("a int, b double"))
    assert result.dtypes == [("a", "int"), ("b", "double")]
    assert result.collect() == [(7, None), (None, 1.5)]
    with pytest.raises(ValueError, match="expected 1 columns, found 2"):
        columns.cast_by_position(df, StructType.fromDDL("a int"))


def test_rows_are_numbered_without_gaps_across_partitions(scattered):
    keys = [(2**62 if n % 3 == 0 else n % 50 - 25, n) for n in range(3000)]
    numbered = ordering.number_rows(scattered(keys, "a bigint, b int"), ["a", "b"], "n")
    assert collect_sorted_rows(numbered) == [
        (*key, n) for n, key in enumerate(sorted(keys), start=1)
    ]


def test_numbering_restarts_in_each_group(scattered):
    rows = [
        (group, n)
        for group, size in ((None, 3), ("hot", 900), ("x", 1))
        for n in range(size)
    ]
    numbered = ordering.number_rows_within(
        scattered(rows, "g string, v int"), ["g"], ["v"], "n"
    )
    assert collect_sorted_rows(numbered) == [(group, n, n + 1) for group, n in rows]


def test_running_totals_accumulate_across_partitions(scattered):
    amounts = [float(n % 7) for n in range(2000)]
    df = scattered(list(enumerate(amounts)), "k int, amount double")
    totals = ordering.running_total(df, ["k"], "amount", "n", "total")
    assert collect_sorted_rows(totals.select("n", "total")) == list(
        enumerate(accumulate(amounts), start=1)
    )


@pytest.mark.parametrize("header", [None, Header(title_rows=2, has_text="t")])
@pytest.mark.parametrize("block_rows", [2, 16, None])
def test_fill_down_crosses_blocks_but_not_sheets_or_headers(
    scattered, block_rows, header
):
    rng, rows, expected = Random(1), [], []
    for sheet in range(40):
        positions = sorted(rng.sample(range(-50, 150), rng.choice([1, 3, 100])))
        sheet_rows = [
            (sheet, p, rng.choice([*[None] * 5, p]), rng.random() < 0.5)
            for p in positions
        ]
        rows += sheet_rows
        if header:
            sheet_rows = list(dropwhile(lambda row: not row[-1], sheet_rows[2:]))[1:]
        last_value = None
        for _, position, value, has_text in sheet_rows:
            last_value = last_value if value is None else value
            expected.append((sheet, position, last_value, has_text))
    df = scattered(rows, "sheet int, p int, v int, t boolean")
    assert (
        collect_sorted_rows(fill_down(df, ["v"], "sheet", "p", header, block_rows))
        == expected
    )


def test_surrogate_keys_follow_first_appearance_and_treat_null_as_a_member(scattered):
    df = scattered(
        list(enumerate(["b", None, "a", "b", None])), "position int, name string"
    )
    members = number_members(get_distinct_members(df, ["name"], "position"))
    keyed = look_up_key(df, members, ["name"], "member_no")
    assert [member_no for *_, member_no in collect_sorted_rows(keyed)] == [
        1,
        2,
        3,
        1,
        2,
    ]


def test_duplicate_dimension_keys_do_not_cause_join_fanout(spark):
    names = create_literal_table(spark, [(1, "b"), (1, "a")], "id int, name string")
    labelled = look_up_label(
        create_literal_table(spark, [(1,), (2,)], "id int"), names, "id", "name"
    )
    assert collect_sorted_rows(labelled) == [(1, "a"), (2, None)]


@pytest.mark.parametrize("fanout", [8, 8192])
def test_quantiles_are_exact_regardless_of_distribution(scattered, fanout):
    rng = Random(2)
    groups = {
        None: [5.0],
        "close": [1 + rng.random() * 1e-6 for _ in range(600)],
        "equal": [2.5] * 300 + [9.0],
        "signed": [rng.gauss(0, 1e-3) for _ in range(101)] + [0.0, -0.0],
        "wide": [10 ** rng.uniform(-200, 200) for _ in range(200)],
    }
    rows = [
        (name, v, rng.randint(1, 9)) for name, values in groups.items() for v in values
    ]
    probabilities = {"least": 0.0, "p10": 0.1, "median": 0.5, "greatest": 1.0}
    df = scattered([*rows, ("wide", None, 1)], "g string, v double, w bigint")
    result = collect_sorted_rows(
        exact_quantiles(df, ["g"], "v", probabilities, col("w"), fanout)
    )
    assert [row[:2] for row in result] == [
        (name, len(values)) for name, values in groups.items()
    ]
    for name, _, *quantiles, weighted_median in result:
        expected = np.quantile(groups[name], list(probabilities.values()))
        np.testing.assert_allclose(quantiles, expected, rtol=1e-12)
        values, weights = zip(
            *sorted(row[1:] for row in rows if row[0] == name), strict=True
        )
        assert (
            weighted_median
            == values[np.searchsorted(np.cumsum(weights), sum(weights) / 2)]
        )


def test_weights_of_any_magnitude_are_summed_as_exact_decimals(spark):
    medians = {
        (1e17, 3e17): 2,
        (1e-13, 3e-13): 2,
        (0.3, 0.1, 0.2): 1,
        (0.1, 0.7, 0.8): 2,
        (1e300, 1e-300, 1e300): 2,
        (1e300, 1e300, 1e-300): 2,
        (1e18, 9.99999999999999e17, 999.5, 0.5): 1,
        (1e18, 9.99999999999999e17, 999.5, 0.5000000000000001): 2,
    }
    rows = [
        (g, v, w)
        for g, weights in enumerate(medians)
        for v, w in enumerate(weights, start=1)
    ]
    df = create_literal_table(spark, rows, "g int, v int, w double")
    result = collect_sorted_rows(exact_quantiles(df, ["g"], "v", {}, col("w")))
    assert [row[-1] for row in result] == list(medians.values())


def test_latest_row_per_key_preserves_nulls(spark):
    df = create_literal_table(
        spark, [(1, 1, "old"), (1, 2, None)], "id int, at int, v string"
    )
    assert collect_sorted_rows(get_latest_per_key(df, ["id"], ["at"])) == [(1, 2, None)]


def test_scd2_history_adds_a_version_only_on_change(spark):
    updates = [(1, 1, "a"), (1, 2, "a"), (1, 3, None), (1, 4, None), (1, 4, "a")]
    df = create_literal_table(spark, updates, "id int, at int, v string")
    history = build_scd2_history(df, "id", "at", ["v"])
    assert collect_sorted_rows(history) == [
        (1, 1, "a", 1, 3, False),
        (1, 2, None, 3, 4, False),
        (1, 3, "a", 4, None, True),
    ]


def test_scd2_history_with_skewed_keys_matches_plain_window(scattered):
    rng = Random(3)
    keys = [rng.choice([1, 2, rng.randrange(200)]) for _ in range(1200)]
    rows = [(key, rng.randrange(300), rng.choice([1, 2, None])) for key in keys]
    df = scattered(rows, "id int, at int, v int")
    blockwise_history = build_scd2_history(df, "id", "at", ["v"], block_rows=8)
    assert_same_rows(blockwise_history, build_scd2_history(df, "id", "at", ["v"]))


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    edges = (
        [(n, n + 1) for n in range(400)]
        + [(1000, 1000 + n) for n in range(300)]
        + [(-1, -1)]
    )
    nodes_by_component = defaultdict(set)
    graph = create_literal_table(spark, edges, "a long, b long")
    for node, component in connected_components(graph).collect():
        nodes_by_component[component].add(node)
    assert set(map(frozenset, nodes_by_component.values())) == groups_of([], edges)


@pytest.mark.parametrize("chunk_length", [1, 3, 64])
def test_one_edit_edges_yield_same_components_as_brute_force(scattered, chunk_length):
    words = [
        "".join(w) for size in range(8) for w in product("ab\N{TULIP}", repeat=size)
    ]
    texts = list(dict.fromkeys(["", "a", "xy", "yx", *Random(4).sample(words, 250)]))
    df = scattered(list(enumerate(texts)), "id long, text string")
    edges = find_one_edit_edges(df, "id", "text", chunk_length).collect()
    nodes = range(len(texts))
    pairs = [
        (a, b)
        for a, b in combinations(nodes, 2)
        if is_within_one_edit(texts[a], texts[b])
    ]
    assert all(is_within_one_edit(texts[a], texts[b]) for a, b in edges)
    assert groups_of(nodes, edges) == groups_of(nodes, pairs)
