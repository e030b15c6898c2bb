"""Extracts for external consumers: a denormalized mart partitioned by year, and the product sheet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, expr, isnull

from mazorca.functions.numbers import sum_or_zero
from mazorca.operators.dimensions import look_up_label
from mazorca.plans.calendar import read_all_facts_with_dates
from mazorca.plans.model import FACT_COUNTRIES
from mazorca.plans.stars import build_country_dimension
from mazorca.scratch import stage
from mazorca.sources.landing import Source, read_input
from mazorca.sources.product_sheets import DEFAULT_RULES, read_product_facts
from mazorca.storage.catalog import Database, open_database
from mazorca.storage.spreadsheets import write_sheets
from mazorca.storage.tables import Output, open_store

MART = "export_mart"
PRODUCT_SHEETS = "product_sheets"

# The second header line of a product sheet repeats these labels under every year.
_METRIC_LABELS = ("Peso (t)", "FOB (USD miles)")


def publish_export_mart(
    spark: SparkSession, source: Source, database: Database | str | None = None
) -> DataFrame:
    """Write all export facts with their country and month to ``export_mart``, partitioned by year.

    Undated facts go to year 0. Returns control totals per year, read back from the written
    partitions. The table can be queried with SQL through the database, or read by other tools at
    ``database.store.location("export_mart")``.
    """
    countries = build_country_dimension(read_input(spark, source, "country_list"))
    facts = read_all_facts_with_dates(spark, source)
    denormalized = look_up_label(facts, countries, "id_pais", "nombre_pais").selectExpr(
        *FACT_COUNTRIES.columns, "nombre_pais", "month_start", "anio"
    )
    mart = open_database(spark, database).replace(
        MART, denormalized, partition_by="anio"
    )
    # Pre-aggregate, because multiple distinct counts make Spark replicate each input row.
    pre_aggregated = mart.groupBy("anio", "id_pais", "month_start").agg(
        count("*").alias("n_rows"),
        count_if(isnull("nombre_pais")).alias("n_unnamed"),
        F.sum("peso_t_miles").alias("peso_t_miles"),
        F.sum("fob_usd_miles").alias("fob_usd_miles"),
    )
    return pre_aggregated.groupBy("anio").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_unnamed").alias("n_unnamed"),
        count_distinct("id_pais").alias("n_countries"),
        count_distinct("month_start").alias("n_months"),
        sum_or_zero("peso_t_miles").alias("peso_t_miles"),
        sum_or_zero("fob_usd_miles").alias("fob_usd_miles"),
    )


def pivot_products_by_year(
    facts: DataFrame, years: Sequence[int] = DEFAULT_RULES.years
) -> DataFrame:
    """Pivot to one row per product with ``peso_<year>`` and ``fob_<year>``, null if no facts exist."""
    agg_exprs = (
        expr(f"sum(if(anio = {year}, {measure}, NULL)) AS {prefix}_{year}")
        for year in years
        for prefix, measure in (
            ("peso", "peso_toneladas"),
            ("fob", "valor_fob_miles_usd"),
        )
    )
    return facts.groupBy("nombre_producto").agg(*agg_exprs)


def publish_product_crosstab(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Write the product totals as sheets in the input format of the products load.

    The latest output is at the store's ``location("product_sheets")``.
    """
    years = DEFAULT_RULES.years
    crosstab = stage(pivot_products_by_year(read_product_facts(spark, source), years))
    header_lines = [
        ["Producto", *(str(year) for year in years for _ in _METRIC_LABELS)],
        ["", *(_METRIC_LABELS * len(years))],
    ]
    open_store(spark, output).replace_folder(
        PRODUCT_SHEETS,
        lambda folder: write_sheets(crosstab, folder, header_lines, "\t"),
    )
    return crosstab
