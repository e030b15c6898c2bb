"""Reproducible stratified sampling of export records for audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, xxhash64

from mazorca.incremental.exports import current_versions, identified_facts
from mazorca.operators.ordering import number_rows_within
from mazorca.scratch import stage
from mazorca.sources.landing import Source, read_input

# The top 8 bits of a row's hash split each stratum into 256 buckets of roughly equal size.
_HASH_BUCKET = "shiftright(_draw, 56)"


def stratified_sample(
    df: DataFrame, stratum: str, key: str, one_in: int, seed: int = 0
) -> DataFrame:
    """Sample exactly ``ceil(n / one_in)`` of each stratum's ``n`` rows.

    ``key`` must be a unique integer column. The rows with the smallest hashes of ``key`` are
    selected, so the result is independent of row order and partitioning. A histogram of the hashes
    prunes most rows before ranking. Adds ``stratum_size`` and ``sample_weight``, the number of
    rows that each sampled row represents.
    """
    population = stage(df).withColumn("_draw", xxhash64(lit(seed), key))
    stratum_window = Window.partitionBy(stratum)
    histogram = (
        population.groupBy(stratum, expr(f"{_HASH_BUCKET} AS _band"))
        .count()
        .withColumn("_so_far", F.sum("count").over(stratum_window.orderBy("_band")))
        .withColumn("stratum_size", F.sum("count").over(stratum_window))
        .withColumn("_quota", expr(f"(stratum_size + {one_in} - 1) div {one_in}"))
    )
    quotas = stage(
        histogram.filter("_so_far >= _quota")
        .groupBy(stratum, "stratum_size", "_quota")
        .agg(F.min("_band").alias("_last_band"))
    )
    candidates = population.join(quotas, stratum).filter(
        f"{_HASH_BUCKET} <= _last_band"
    )
    ranked = number_rows_within(candidates, [stratum], ["_draw", key], "_rank")
    return ranked.filter("_rank <= _quota").selectExpr(
        *df.columns, "stratum_size", "stratum_size / _quota AS sample_weight"
    )


def sample_exports_for_audit(
    spark: SparkSession, source: Source, one_in: int = 50, seed: int = 0
) -> DataFrame:
    """Sample one in every ``one_in`` current export records per destination, and at least one."""
    current = current_versions(
        identified_facts(read_input(spark, source, "export_rows"))
    )
    records = current.select("id_exportacion", "id_pais", "id_periodo", "fob_usd_miles")
    return stratified_sample(records, "id_pais", "id_exportacion", one_in, seed)
