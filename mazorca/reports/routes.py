"""Reports on export routes. A route is a (sender, destination) pair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lag,
    min_by,
    product,
    row_number,
    struct,
    when,
)

from mazorca.functions.dates import month_index
from mazorca.plans.calendar import read_dated_facts
from mazorca.scratch import stage
from mazorca.sources.exports import VALUE, WEIGHT, with_unit_value
from mazorca.sources.landing import Source

ROUTE = ("sender_id", "id_pais")


def destination_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Compute top destination shares and the Herfindahl-Hirschman index per sender and year."""
    routes = (
        _read_sales(spark, source)
        .groupBy("anio", *ROUTE)
        .agg(F.sum(VALUE).alias("value"))
    )
    sender_year_window = Window.partitionBy("sender_id", "anio")
    rank_window = sender_year_window.orderBy(F.round("value", 4).desc(), "id_pais")
    shares = routes.withColumns(
        {
            "rank_no": row_number().over(rank_window),
            "share": col("value") / F.sum("value").over(sender_year_window),
        }
    )
    return shares.groupBy("sender_id", "anio").agg(
        F.sum("value").alias(VALUE),
        count("*").alias("n_countries"),
        expr("sum(share * share) AS hhi"),
        min_by("id_pais", "rank_no").alias("top_pais"),
        min_by("share", "rank_no").alias("top_share"),
        expr("sum(share) FILTER (WHERE rank_no <= 3) AS top3_share"),
    )


def trade_spells(spark: SparkSession, source: Source) -> DataFrame:
    """Find each route's runs of consecutive active months, to show market entry, exit and return."""
    monthly_sales = stage(
        _read_sales(spark, source)
        .groupBy(*ROUTE, "month_start")
        .agg(F.sum(VALUE).alias(VALUE))
        .withColumn("month", month_index("month_start"))
    )
    route_window = Window.partitionBy(*ROUTE).orderBy("month")
    # Gaps and islands: month index minus row number is constant within a spell and identifies it.
    with_spell_ids = monthly_sales.withColumns(
        {
            "spell": col("month") - row_number().over(route_window),
            "empty_before": col("month") - lag("month").over(route_window) - 1,
        }
    )
    spells = with_spell_ids.groupBy(*ROUTE, "spell").agg(
        F.min("month_start").alias("first_month"),
        F.max("month_start").alias("last_month"),
        expr("int(count(*)) AS n_months"),
        F.sum(VALUE).alias(VALUE),
        min_by("empty_before", "month").alias("months_away"),
    )
    latest_month = monthly_sales.select(F.max("month_start")).scalar()
    return spells.withColumn("is_open", col("last_month") == latest_month).drop("spell")


def export_price_index(spark: SparkSession, source: Source) -> DataFrame:
    """Compute a chained monthly Fisher index of unit values, with the first month set to 100.

    Each month is compared with the most recent prior month that has facts, using only routes
    present in both, so a changing mix of senders and destinations does not affect the index.
    """
    routes = (
        with_unit_value(read_dated_facts(spark, source))
        .groupBy(*ROUTE, "month_start")
        .agg(F.sum(WEIGHT).alias("q1"), expr(f"sum({VALUE}) / sum({WEIGHT}) AS p1"))
    )
    route_window = Window.partitionBy(*ROUTE).orderBy("month_start")
    lag_columns = {"base_month": "month_start", "p0": "p1", "q0": "q1"}
    lagged = routes.withColumns(
        {name: lag(column).over(route_window) for name, column in lag_columns.items()}
    )
    comparisons = lagged.groupBy("month_start", "base_month").agg(
        count("*").alias("n_routes"),
        expr("try_divide(sum(p1 * q0), sum(p0 * q0)) AS laspeyres"),
        expr("try_divide(sum(p1 * q1), sum(p0 * q1)) AS paasche"),
    )
    # Keep the comparison with the latest base month, as only it can match the preceding month.
    latest_comparisons = comparisons.groupBy("month_start").agg(
        F.max(struct(*comparisons.columns[1:])).alias("latest")
    )
    # An unpartitioned window is safe here because there is only one row per month.
    month_window = Window.orderBy("month_start")
    is_adjacent = col("latest.base_month") == lag("month_start").over(month_window)
    links = latest_comparisons.withColumn(
        "link", when(is_adjacent, col("latest"))
    ).selectExpr(
        "month_start",
        "coalesce(link.n_routes, 0) AS n_routes",
        "coalesce(link.laspeyres, 1) AS laspeyres",
        "coalesce(link.paasche, 1) AS paasche",
    )
    chained = product(expr("sqrt(laspeyres * paasche)")).over(month_window)
    return links.withColumn("chained_index", chained * 100)


def _read_sales(spark: SparkSession, source: Source) -> DataFrame:
    return read_dated_facts(spark, source, [VALUE]).filter(
        f"{VALUE} > 0 AND id_pais != 0"
    )
