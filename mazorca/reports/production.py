"""Reports on farm production by region and province."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit, try_divide

from mazorca.functions.text import normalize_label
from mazorca.plans.stars import build_production_facts
from mazorca.sources.landing import Source, read_input
from mazorca.sources.production_reports import (
    IS_DETAIL,
    MEASURES,
    read_production_reports,
)


def regional_totals(facts: DataFrame) -> DataFrame:
    """Roll up denormalized facts into totals and yield by province, by region and overall.

    The yield includes only facts with a positive harvested area. ``row_level`` distinguishes a
    null region from the grand total.
    """
    area_filter = "FILTER (WHERE sup_cosechada_ha > 0)"
    totals = facts.rollup("region", "nombre_provincia").agg(
        count("*").alias("n_facts"),
        *(F.sum(name).alias(name) for name in MEASURES),
        expr(
            f"sum(produccion_tm) {area_filter} / sum(sup_cosechada_ha) {area_filter} yield_tm_ha"
        ),
        expr(
            "CASE grouping_id() WHEN 0 THEN 'province' WHEN 1 THEN 'region' ELSE 'total' END"
        ).alias("row_level"),
    )
    return totals.selectExpr("row_level", "* EXCEPT (row_level)")


def production_by_region(spark: SparkSession, source: Source) -> DataFrame:
    """Return area, production, sales and yield by province, with regional and grand totals."""
    return regional_totals(
        build_production_facts(read_input(spark, source, "production_lines"))
    )


def province_yields(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each province's yield per crop type with its region's and its own prior-year yield.

    Only detail rows are included, and names are matched ignoring case and surrounding whitespace.
    """
    details = read_production_reports(spark, source).filter(
        f"{IS_DETAIL} AND anio IS NOT NULL AND produccion_tm >= 0 AND sup_cosechada_ha > 0"
    )
    keys = ("region", "provincia", "tipo_cultivo")
    yields = (
        details.withColumns(
            {name: coalesce(normalize_label(name), lit("")) for name in keys}
        )
        .groupBy("anio", *keys)
        .agg(
            *(F.sum(name).alias(name) for name in ("sup_cosechada_ha", "produccion_tm"))
        )
        .withColumn("yield_tm_ha", expr("produccion_tm / sup_cosechada_ha"))
    )
    region_window = Window.partitionBy("anio", "region", "tipo_cultivo")
    region_yield = F.sum("produccion_tm").over(region_window) / F.sum(
        "sup_cosechada_ha"
    ).over(region_window)
    prior_year_window = (
        Window.partitionBy(*keys).orderBy(expr("bigint(anio)")).rangeBetween(-1, -1)
    )
    return yields.withColumns(
        {
            "region_index": try_divide("yield_tm_ha", region_yield),
            "previous_index": try_divide(
                "yield_tm_ha", F.max("yield_tm_ha").over(prior_year_window)
            ),
        }
    )
