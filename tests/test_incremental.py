"""Tests for incremental loads with out-of-order, replayed or partially failed batches."""

from __future__ import annotations

from datetime import datetime
from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from mazorca import jobs, plain_sql
from mazorca.incremental import prices, products
from mazorca.operators import joins
from mazorca.operators.columns import create_literal_table
from mazorca.sources.landing import SCHEMAS, read_input
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql
from tests.inputs import make_price_file, make_product_file


def record(record_id, country, fob, day):
    return record_id, country, 1, "1", fob, 9, datetime(2025, 1, day)


@pytest.fixture
def batch(spark):
    return lambda name, *rows: create_literal_table(spark, rows, SCHEMAS[name])


@pytest.mark.parametrize(
    ("apply", "input_name", "table", "sql"),
    [
        (prices.apply_quotes, "price_files", prices.QUOTES, "upsert_weekly_prices"),
    ],
)
def test_batches_are_idempotent_and_order_independent(
    spark, awkward_data, store, apply, input_name, table, sql
):
    df = read_input(spark, awkward_data, input_name)
    for batch_id, bucket in enumerate([2, 0, 2, 1]):
        apply(store, df.filter(pmod(F.hash(*df.columns), 3) == bucket), str(batch_id))
    expected = run_sql(plain_sql.statement(sql), awkward_data)
    assert_same_rows(store.read(table).select(*expected.column_names), expected)


@pytest.mark.parametrize(
    "name",
    [
        "upsert_weekly_prices",
        "replace_price_years",
        "stream_delivery_sessions",
        "stream_latest_prices",
    ],
)
def test_merging_into_many_files_without_broadcasts(
    spark, awkward_data, monkeypatch, name
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", -1)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    expected = run_sql(plain_sql.statement(name), awkward_data)
    assert_same_rows(jobs.JOBS_BY_NAME[name](session, awkward_data), expected)


def test_edition_overwrites_only_matching_sender_and_year(batch, store):
    first_batch = [
        make_price_file(1, 1, "2025-01-01", "2023;x;1;5", "2024;x;1;10", "2024;x;2;11"),
        make_price_file(2, 2, "2025-01-01", "2024;x;1;20"),
    ]
    second_batch = [
        make_price_file(3, 1, "2025-02-01", "2024;x;3;12", "2024;x;3;13"),
        make_price_file(4, 2, "2025-02-01", "2024;x;1;0"),
        make_price_file(5, 2, "2024-06-01", "2024;x;9;19"),
    ]
    prices.apply_editions(store, batch("price_files", *first_batch), "a")
    files_before = set(store.read(prices.YEARLY_PRICES).inputFiles())
    prices.apply_editions(store, batch("price_files", *second_batch), "b")
    yearly_prices = store.read(prices.YEARLY_PRICES)
    assert collect_sorted_rows(
        yearly_prices.select("sender_id", "anio", "semana", "valor_fob")
    ) == [
        (1, 2023, 1, 5.0),
        (1, 2024, 3, 13.0),
        (2, 2024, 1, 20.0),
    ]
    unchanged_files = files_before & set(yearly_prices.inputFiles())
    assert {file.split("/")[-2] for file in unchanged_files} == {"anio=2023"}


def test_incremental_loads_continue_product_key_sequence(batch, store):
    loads = {
        1: make_product_file(9, "2024-01-01"),
        2: make_product_file(8, "2024-02-01", "b", "a"),
        3: make_product_file(1, "2024-03-01", "d", "a", "c"),
    }
    for load_no in (1, 2, 3, 3):
        products.apply_product_files(
            store, batch("product_files", loads[load_no]), str(load_no)
        )
    keys = store.read(products.PRODUCTS).select("producto_id", "nombre_producto")
    assert collect_sorted_rows(keys) == [
        ("P001", "b"),
        ("P002", "a"),
        ("P003", "d"),
        ("P004", "c"),
    ]
    facts = store.read(products.FACTS).join(
        store.read(products.ORIGINS), "id_exportacion"
    )
    assert collect_sorted_rows(
        facts.select("id_exportacion", "producto_id", "load_no")
    ) == [
        *[(1, "P001", 2), (2, "P002", 2)],
        *[(3, "P003", 3), (4, "P002", 3), (5, "P004", 3)],
    ]
