"""Approximate aggregates from bounded-size sketches, for dashboards that need no exact values."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from mazorca.operators.columns import zero_fill
from mazorca.sources.exports import read_export_facts, with_unit_value
from mazorca.sources.landing import Source, read_input
from mazorca.sources.product_sheets import explode_data_lines, parse_sheets
from mazorca.storage.tables import Output, open_store

ID_SKETCHES = "export_id_sketches"

# The theta sketch retains the 2**13 smallest hashes. It is exact up to that many ids, and has a
# standard error of 1.1% at higher cardinalities.
_LOG_ID_SKETCH_SIZE = 13

# A KLL sketch of this size has a rank error below 0.1% with 99% confidence.
_QUANTILE_SKETCH_SIZE = 4096

_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

_TASKS_PER_MERGE = 1024


def sketch_export_ids(records: DataFrame) -> DataFrame:
    """Compute the row count and a theta sketch of the record ids per destination and period.

    Unlike Spark's HyperLogLog sketches, a theta sketch gives an estimate that depends only on the
    set of ids, regardless of ordering, duplicates or partitioning.
    """
    group_cols = ["id_pais", "id_periodo"]
    valid_df = _with_merge_group(
        zero_fill(records.filter("id_exportacion IS NOT NULL"), group_cols)
    )
    partial_sketches = valid_df.groupBy(*group_cols, "merge_group").agg(
        count("*").alias("n_rows"),
        theta_sketch_agg("id_exportacion", _LOG_ID_SKETCH_SIZE).alias("ids"),
    )
    return partial_sketches.groupBy(*group_cols).agg(
        F.sum("n_rows").alias("n_rows"),
        theta_union_agg("ids", _LOG_ID_SKETCH_SIZE).alias("ids"),
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct records over a cube of destination and period; a null key means "all"."""
    merged_sketch = theta_union_agg("ids", _LOG_ID_SKETCH_SIZE)
    return sketches.cube("id_pais", "id_periodo").agg(
        F.sum("n_rows").alias("n_rows"),
        theta_sketch_estimate(merged_sketch).alias("approx_exports"),
    )


def approx_distinct_exports(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Write sketches to ``export_id_sketches`` and estimate distinct records from that table."""
    sketches = sketch_export_ids(read_input(spark, source, "export_rows"))
    return roll_up_sketches(open_store(spark, output).replace(ID_SKETCHES, sketches))


def approx_unit_value_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate quantiles of value per tonne for each period and overall (null period)."""
    facts = _with_merge_group(with_unit_value(read_export_facts(spark, source)))
    partial_sketches = facts.groupBy("id_periodo", "merge_group").agg(
        count("*").alias("n_facts"),
        kll_sketch_agg_double("unit_value", _QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    merged = kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE)
    period_quantiles = partial_sketches.rollup("id_periodo").agg(
        F.sum("n_facts").alias("n_facts"),
        kll_sketch_get_quantile_double(merged, lit(list(_QUANTILES.values()))).alias(
            "bands"
        ),
    )
    return period_quantiles.selectExpr(
        "id_periodo",
        "n_facts",
        *(f"bands[{index}] AS {name}" for index, name in enumerate(_QUANTILES)),
    )


def approx_frequent_products(
    spark: SparkSession, source: Source, min_share: float = 0.002
) -> DataFrame:
    """Find products on at least ``min_share`` of all product lines, using a frequent-items sketch.

    Counts are never underestimated, and are overestimated by at most a ninth of that share. There
    are no false negatives, but a product just below the threshold may be included. Each task keeps
    a fixed number of counters regardless of cardinality.
    """
    lines = explode_data_lines(parse_sheets(read_input(spark, source, "product_files")))
    top_k = math.ceil(2 / min_share)
    n_counters = math.ceil(24 / min_share)
    partial_sketches = (
        _with_merge_group(lines.select("producto"))
        .groupBy("merge_group")
        .agg(
            count("*").alias("n_lines"),
            expr(f"approx_top_k_accumulate(producto, {n_counters}) AS sketch"),
        )
    )
    # Group by a constant so that empty input yields no rows rather than an unusable sketch.
    summary = partial_sketches.groupBy(lit(True)).agg(
        F.sum("n_lines").alias("total_lines"),
        expr(f"approx_top_k_combine(sketch, {n_counters}) AS sketch"),
    )
    top_products = summary.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (producto, approx_lines)",
        "total_lines",
    )
    return top_products.filter(col("approx_lines") / col("total_lines") >= min_share)


def _with_merge_group(df: DataFrame) -> DataFrame:
    """Add ``merge_group`` for two-stage aggregation, so no single task merges every sketch."""
    return df.withColumn(
        "merge_group", expr(f"spark_partition_id() div {_TASKS_PER_MERGE}")
    )
