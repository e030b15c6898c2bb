"""Estimate tonnage per route, assuming only sender and destination totals change between years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from mazorca.operators.joins import broadcast_if_small
from mazorca.plans.calendar import read_dated_facts
from mazorca.scratch import stage
from mazorca.sources.exports import WEIGHT
from mazorca.sources.landing import Source

_CELL_KEYS = ["anio", "sender_id", "id_pais"]
_SENDER = ["anio", "sender_id"]
_COUNTRY = ["anio", "id_pais"]


def balance_routes(tonnage: DataFrame, n_iterations: int = 10) -> DataFrame:
    """Scale each year's route ``tonnes`` to next year's totals by iterative proportional fitting.

    Each iteration scales routes to the sender totals, then to the country totals. An estimate is
    always the previous tonnage times a sender factor and a country factor, so only the country
    factors carry over between iterations. Routes are shuffled by sender once; the shuffle is reused.
    """
    tonnage = stage(tonnage)
    sender_totals = tonnage.groupBy(*_SENDER).agg(F.sum("tonnes").alias("sender_t"))
    country_totals = tonnage.groupBy(*_COUNTRY).agg(F.sum("tonnes").alias("country_t"))
    n_factors = country_totals.count()
    prior_year = tonnage.selectExpr(
        "anio + 1 AS anio", "sender_id", "id_pais", "tonnes previous_t"
    )
    routes = stage(
        prior_year.join(broadcast_if_small(country_totals, n_factors), _COUNTRY).join(
            sender_totals, _SENDER
        )
    ).repartition(*_SENDER)

    # Window partitions stay small because a sender has at most one route per destination.
    sender_sum = F.sum(expr("previous_t * factor")).over(Window.partitionBy(*_SENDER))
    sender_scaled = expr("previous_t * sender_t") / sender_sum
    country_factor = expr("max(country_t) / sum(scaled_t) AS factor")
    weighted = routes.withColumn("factor", lit(1.0))
    for _ in range(n_iterations):
        scaled = weighted.withColumn("scaled_t", sender_scaled).drop("factor")
        factors = broadcast_if_small(
            scaled.groupBy(*_COUNTRY).agg(country_factor), n_factors
        )
        weighted = routes.join(factors, _COUNTRY)

    balanced = scaled.join(factors, _COUNTRY).join(tonnage, _CELL_KEYS, "left")
    return balanced.selectExpr(
        *_CELL_KEYS,
        "previous_t",
        "scaled_t * factor AS expected_t",
        "coalesce(tonnes, 0) AS actual_t",
    )


def balance_trade_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Compare expected and actual route tonnage to separate trade shifts from overall growth."""
    facts = read_dated_facts(spark, source, [WEIGHT]).filter(f"{WEIGHT} > 0")
    return balance_routes(facts.groupBy(*_CELL_KEYS).agg(F.sum(WEIGHT).alias("tonnes")))
