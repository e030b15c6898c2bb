"""Reports on yearly exports by product. Names are compared exactly, as the load stores them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, expr, first, struct

from mazorca.operators.ordering import number_rows_within, running_total
from mazorca.sources.landing import Source
from mazorca.sources.product_sheets import DEFAULT_RULES, read_product_facts

_MEASURES = ("peso_toneladas", "valor_fob_miles_usd")


def category_totals(facts: DataFrame) -> DataFrame:
    """Aggregate denormalized facts into weight, value and value per tonne by category and year."""
    return facts.groupBy("categoria", "anio").agg(
        count("*").alias("n_facts"),
        count_distinct("nombre_producto").alias("n_products"),
        *(F.sum(name).alias(name) for name in _MEASURES),
        expr(
            "try_divide(sum(valor_fob_miles_usd), sum(peso_toneladas)) AS fob_per_tonne"
        ),
    )


def exports_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Return export weight, value and value per tonne by product category and year."""
    return category_totals(read_product_facts(spark, source))


def top_products(spark: SparkSession, source: Source, top: int = 20) -> DataFrame:
    """Return each year's top products by value, with their prior-year rank among all products."""
    yearly = _yearly_totals(read_product_facts(spark, source))
    sort_keys = [F.round("valor_fob_miles_usd", 4).desc(), "nombre_producto"]
    ranked = number_rows_within(yearly, ["anio"], sort_keys, "rank_no")
    year_totals = ranked.groupBy("anio").agg(
        F.sum("valor_fob_miles_usd").alias("year_total")
    )
    prior_ranks = ranked.selectExpr(
        "nombre_producto", "anio + 1 AS anio", "rank_no previous_rank"
    )
    top_ranked = (
        ranked.filter(col("rank_no") <= top)
        .join(year_totals, "anio")
        .join(prior_ranks, ["nombre_producto", "anio"], "left")
    )
    return top_ranked.withColumn(
        "categoria", DEFAULT_RULES.category_of("nombre_producto")
    ).selectExpr(
        "anio",
        "rank_no",
        "nombre_producto",
        "categoria",
        *_MEASURES,
        "try_divide(valor_fob_miles_usd, year_total) AS fob_share",
        "previous_rank",
    )


def product_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Decompose each product's year-over-year change in value into volume and price factors.

    ``yearly_factor`` is the compound annual growth factor since the product's first year.
    """
    facts = read_product_facts(spark, source)
    yearly = _yearly_totals(
        facts.filter("peso_toneladas > 0 AND valor_fob_miles_usd > 0")
    )
    product_window = Window.partitionBy("nombre_producto").orderBy("anio")
    year_measures = struct("anio", *_MEASURES)
    with_baselines = yearly.withColumns(
        {
            "prior": first(year_measures).over(product_window.rangeBetween(-1, -1)),
            "earliest": first(year_measures).over(product_window),
        }
    )
    return with_baselines.selectExpr(
        *yearly.columns,
        "valor_fob_miles_usd / prior.valor_fob_miles_usd AS value_factor",
        "peso_toneladas / prior.peso_toneladas AS volume_factor",
        "try_divide(value_factor, volume_factor) AS price_factor",
        """pow(valor_fob_miles_usd / earliest.valor_fob_miles_usd,
               try_divide(1, anio - earliest.anio)) AS yearly_factor""",
    )


def product_pareto_classes(
    spark: SparkSession, source: Source, class_a: float = 0.8, class_b: float = 0.95
) -> DataFrame:
    """Rank products by descending value and assign ABC classes.

    A product's class depends on the cumulative value share of the products ranked above it.
    """
    value = "valor_fob_miles_usd"
    products = (
        read_product_facts(spark, source)
        .groupBy("nombre_producto")
        .agg(F.round(F.sum(value), 4).alias(value))
        .filter(f"{value} > 0")
    )
    ranked = running_total(
        products, [desc(value), "nombre_producto"], value, "rank_no", "so_far"
    )
    # Use the final running total instead of a separate sum, so cumulative shares end at exactly 1.
    shares = ranked.withColumn("whole", ranked.select(F.max("so_far")).scalar())
    return shares.selectExpr(
        "nombre_producto",
        value,
        "rank_no",
        "so_far / whole AS cumulative_share",
        f"""CASE WHEN (so_far - {value}) / whole < {class_a} THEN 'A'
                 WHEN (so_far - {value}) / whole < {class_b} THEN 'B' ELSE 'C' END AS abc_class""",
    )


def _yearly_totals(facts: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in _MEASURES)
    return facts.groupBy("nombre_producto", "anio").agg(*sums)
