"""Test the physical plan properties that determine whether jobs scale to large inputs."""

from __future__ import annotations

import re
from dataclasses import replace

import pyarrow as pa
import pytest
from pyspark.sql.functions import arrow_udf

from mazorca import jobs
from mazorca.sources import files, landing, price_sheets, product_sheets
from mazorca.sources.exports import (
    read_export_facts,
    scan_export_files,
    with_unit_value,
)
from mazorca.sources.production_reports import read_production_reports


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def reads(spark):
    """Return an accumulator and a function that instruments a column to count each value read."""
    counter = spark.sparkContext.accumulator(0)

    def count(values: pa.Array) -> pa.Array:
        counter.add(len(values))
        return values

    def track_reads(df, column):
        counting_udf = arrow_udf(count, df.schema[column].dataType).asNondeterministic()
        return df.withColumn(column, counting_udf(column))

    return counter, track_reads


@pytest.mark.parametrize(
    ("job", "name", "column", "n_passes"),
    [
        ("load_products_star", "product_files", "file_bytes", 1),
        ("market_price_index", "price_files", "file_text", 1),
        ("stream_delivery_sessions", "export_rows", "fob", 1),
        # One pass computes each block's carry-over state; the other fills and numbers the lines.
        ("load_production_star", "production_lines", "line_bytes", 2),
    ],
)
def test_job_scans_input_expected_number_of_times(
    spark, awkward_data, monkeypatch, reads, job, name, column, n_passes
):
    (counter, track_reads), df = reads, landing.read_input(spark, awkward_data, name)
    monkeypatch.setattr(landing, "_read", lambda *_: track_reads(df, column))
    jobs.JOBS_BY_NAME[job](spark, awkward_data).collect()
    assert counter.value == n_passes * df.count()


def test_export_files_are_validated_and_read_in_one_pass(
    spark, tmp_path, monkeypatch, reads
):
    (counter, track_reads), original_scan = reads, files._scan

    def scan_with_tracking(*args):
        result = original_scan(*args)
        return replace(result, rows=track_reads(result.rows, "value"))

    monkeypatch.setattr(files, "_scan", scan_with_tracking)
    (tmp_path / "exports.csv").write_text("a;b;c;d;e\n" + "1;2;3;4;5\n" * 99)
    assert len(scan_export_files(spark, [str(tmp_path)]).collect()) == 99
    assert counter.value == 100


def test_filter_on_parsed_measures_does_not_reparse_them(spark, sample_data, plan_of):
    facts = read_export_facts(spark, sample_data)
    filtered_plan = plan_of(with_unit_value(facts).filter("sender_id = 3"))
    assert filtered_plan.count("RLIKE") == plan_of(facts).count("RLIKE")
    assert "EqualTo(sender_id,3)" in filtered_plan


@pytest.mark.parametrize(
    ("parse", "name"),
    [
        (product_sheets.product_facts, "product_files"),
        (price_sheets.dated_rows, "price_files"),
    ],
)
def test_sheets_are_split_once_and_without_a_shuffle(
    spark, sample_data, plan_of, parse, name
):
    plan = plan_of(parse(spark.read.parquet(f"{sample_data}/{name}.parquet")))
    assert plan.count(r", \r?\n, -1)") == 1
    assert not re.search("Exchange|Join|Python", plan)


def test_report_lines_are_shuffled_by_block_even_without_broadcasts(
    scattered_spark, sample_data, plan_of
):
    plan = plan_of(read_production_reports(scattered_spark, sample_data))
    partition_keys = re.findall(
        r"hashpartitioning\((.*), \d+\)", re.sub(r"#\w+", "", plan)
    )
    # The first shuffle moves the lines; the other three move one summary row per block.
    assert partition_keys == [
        "file_id, _block",
        "file_id, _block",
        "file_id",
        "file_id, _block",
    ]
    assert "SinglePartition" not in plan
