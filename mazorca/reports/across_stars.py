"""Reports across star schemas. With no conformed dimensions, they join on sender, month or year."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    covar_pop,
    expr,
    last,
    ln,
    stddev_pop,
)

from mazorca.functions.dates import month_of_week
from mazorca.plans.calendar import read_calendar, read_dated_facts
from mazorca.reports.destinations import monthly_tonnage
from mazorca.scratch import stage
from mazorca.sources.exports import VALUE, WEIGHT, export_facts, with_unit_value
from mazorca.sources.landing import Source, read_input
from mazorca.sources.price_sheets import read_top_grade_quotes
from mazorca.sources.product_sheets import read_product_facts
from mazorca.sources.production_reports import IS_DETAIL, read_production_reports

# Prices are quoted in USD per quintal, and thousands of USD per tonne are USD per kilogram.
KILOGRAMS_PER_QUINTAL = 45.36

# Treat a series as constant if it varies only by floating-point error from summation order.
_ZERO_VARIANCE_TOLERANCE = 1e-12


def realised_vs_quoted_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each sender's monthly realised price per quintal with its mean grade 1 quote."""
    realised = (
        with_unit_value(read_dated_facts(spark, source))
        .groupBy("sender_id", "month_start")
        .agg(
            count("*").alias("n_facts"),
            expr(
                f"{KILOGRAMS_PER_QUINTAL} * sum({VALUE}) / sum({WEIGHT}) AS realised_price"
            ),
        )
    )
    quoted = (
        read_top_grade_quotes(spark, source)
        .groupBy("sender_id", month_of_week("week_start").alias("month_start"))
        .agg(count("*").alias("n_quotes"), avg("valor_fob").alias("quoted_price"))
    )
    return realised.join(quoted, ["sender_id", "month_start"], "full").selectExpr(
        "sender_id",
        "month_start",
        "coalesce(n_facts, 0) AS n_facts",
        "coalesce(n_quotes, 0) AS n_quotes",
        "realised_price",
        "quoted_price",
        "realised_price / quoted_price AS ratio",
    )


def value_exports_at_last_quote(spark: SparkSession, source: Source) -> DataFrame:
    """Value each export record at its sender's latest grade 1 quote as of the end of its month.

    The as-of lookup runs once per sender and period, so the window size is bounded by the
    calendar. The export records then only need an equi-join to the result.
    """
    records = read_input(spark, source, "export_rows")
    month_ends = (
        records.select("sender_id", "id_periodo")
        .distinct()
        .join(read_calendar(spark, source), "id_periodo")
        .selectExpr("sender_id", "id_periodo", "last_day(month_start) AS day")
    )
    quotes = read_top_grade_quotes(spark, source).selectExpr(
        "sender_id",
        "week_start AS day",
        "struct(week_start AS quote_week, valor_fob AS quote_price) AS quote",
    )
    # The default range frame includes same-day rows, so a week starting on the month end counts.
    as_of_window = Window.partitionBy("sender_id").orderBy("day")
    latest_quotes = stage(
        month_ends.unionByName(quotes, allowMissingColumns=True)
        .withColumn("quote", last("quote", ignorenulls=True).over(as_of_window))
        .filter("id_periodo IS NOT NULL")
        .select("sender_id", "id_periodo", "quote.*")
    )
    enriched = export_facts(records).join(
        latest_quotes, ["sender_id", "id_periodo"], "left"
    )
    return enriched.selectExpr(
        "id_exportacion",
        "sender_id",
        "id_periodo",
        WEIGHT,
        VALUE,
        "quote_week",
        "quote_price",
        f"{WEIGHT} * quote_price / {KILOGRAMS_PER_QUINTAL} AS quoted_usd_miles",
    )


def yearly_supply_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Return yearly production, sales, country and product export totals, and the mean price.

    Facts from the four star schemas are unioned and aggregated once to avoid join fan-out.
    """
    details = read_production_reports(spark, source).filter(
        f"{IS_DETAIL} AND anio IS NOT NULL"
    )
    cocoa_exports = read_product_facts(spark, source).filter("categoria = 'Cacao'")
    fact_dfs = (
        details.select("anio", "produccion_tm", "ventas_tm"),
        read_dated_facts(spark, source, [WEIGHT]).select("anio", WEIGHT),
        cocoa_exports.select("anio", "peso_toneladas"),
        read_top_grade_quotes(spark, source).select("anio", "valor_fob"),
    )
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), fact_dfs
    )
    yearly_totals = unioned.groupBy("anio").agg(
        F.sum("produccion_tm").alias("produced_tm"),
        F.sum("ventas_tm").alias("sold_tm"),
        F.sum(WEIGHT).alias("country_exports_t"),
        F.sum("peso_toneladas").alias("product_exports_t"),
        avg("valor_fob").alias("mean_price"),
    )
    return yearly_totals.selectExpr(
        "*",
        "try_divide(country_exports_t, produced_tm) AS export_share",
        "try_divide(product_exports_t, country_exports_t) AS product_to_country",
    )


def price_volume_correlation(
    spark: SparkSession, source: Source, max_lag: int = 6, min_months: int = 12
) -> DataFrame:
    """Correlate each destination's monthly tonnage with the lagged market price.

    Both are log-transformed, so the regression slope is an elasticity.
    """
    prices = (
        read_top_grade_quotes(spark, source)
        .groupBy(month_of_week("week_start").alias("price_month"))
        .agg(ln(avg("valor_fob")).alias("x"))
        .selectExpr("*", f"explode(sequence(0, {max_lag})) AS lag_months")
        .withColumn("month_start", add_months("price_month", "lag_months"))
    )
    tonnage = monthly_tonnage(spark, source).withColumn("y", ln("tonnes"))
    observations = tonnage.join(prices, "month_start")
    regression_stats = observations.groupBy("id_pais", "lag_months").agg(
        count("*").alias("n_months"),
        covar_pop("x", "y").alias("covariance"),
        stddev_pop("x").alias("spread_x"),
        stddev_pop("y").alias("spread_y"),
    )
    has_variance = f"least(spread_x, spread_y) > {_ZERO_VARIANCE_TOLERANCE}"
    return regression_stats.filter(col("n_months") >= min_months).selectExpr(
        "id_pais",
        "lag_months",
        "n_months",
        f"if({has_variance}, covariance / (spread_x * spread_x), NULL) AS elasticity",
        f"if({has_variance}, covariance / (spread_x * spread_y), NULL) AS correlation",
    )
