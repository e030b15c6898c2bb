"""Forecast a year of tonnage per destination as a trend-adjusted level times a seasonal profile."""

from __future__ import annotations

from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, struct

from mazorca.reports.destinations import monthly_tonnage
from mazorca.scratch import stage
from mazorca.sources.landing import Source
from mazorca.storage.tables import Output, open_store


@dataclass(frozen=True)
class VolumeModelSettings:
    """Hyperparameters for the volume model.

    One delivery recorded in quintals can inflate a monthly total, so the fit caps each month at
    ``spike`` times the third-highest month of its year. ``decay``, below 1, is a year's weight
    relative to the next year. A few low-volume years can exaggerate a trend, so annual log growth
    is clamped to +/- ``max_growth``. Use ``math.inf`` to disable either limit.
    """

    spike: float = 1.5
    decay: float = 0.5
    max_growth: float = 0.3


def fit_volume_model(
    history: DataFrame, year: int, settings: VolumeModelSettings = VolumeModelSettings()
) -> DataFrame:
    """Estimate each destination's ``level`` for ``year`` and its twelve monthly shares, ``season``.

    ``history`` holds ``tonnes`` per destination and month before that year. A destination's growth
    is the mean of its own trend and the tonnage-weighted trend across all destinations.
    """
    spike, decay, max_growth = (f"double('{value}')" for value in astuple(settings))
    monthly_sums = ", ".join(
        f"sum(if(month(month_start) = {n}, tonnes, 0))" for n in range(1, 13)
    )
    yearly_tonnage = (
        history.groupBy("id_pais", expr(f"{year} - year(month_start) AS age"))
        .agg(expr(f"array({monthly_sums}) AS raw"))
        .withColumn("ceiling", expr(f"{spike} * nullifzero(sort_array(raw, false)[2])"))
        .withColumn("months", expr("transform(raw, tonnes -> least(tonnes, ceiling))"))
        .withColumn(
            "tonnes", expr("aggregate(months, 0D, (so_far, tonnes) -> so_far + tonnes)")
        )
    )
    monthly_shares = ", ".join(
        f"sum(months[{index}]) / sum(tonnes)" for index in range(12)
    )
    country_stats = yearly_tonnage.groupBy("id_pais").agg(
        expr(f"array({monthly_shares}) AS shares"),
        expr("-regr_slope(ln(tonnes), age) AS own_growth"),
        F.sum("tonnes").alias("all_tonnes"),
        collect_list(struct("age", "tonnes")).alias("years"),
        expr(
            f"{decay} * (1 - pow({decay}, max(age))) / (1 - {decay}) AS weight_of_years"
        ),
    )
    pooled_growth = country_stats.filter("own_growth IS NOT NULL").selectExpr(
        "coalesce(sum(own_growth * all_tonnes) / sum(all_tonnes), 0)"
    )
    growth = f"""greatest(-{max_growth}, least({max_growth},
        (coalesce(own_growth, pooled_growth) + pooled_growth) / 2))"""
    weighted_projection = f"past.tonnes * pow({decay} * exp({growth}), past.age)"
    weighted_sum = (
        f"aggregate(years, 0D, (so_far, past) -> so_far + {weighted_projection})"
    )
    smoothed_share = (
        "share / 2 + (shares[(index + 11) % 12] + shares[(index + 1) % 12]) / 4"
    )
    return country_stats.withColumn("pooled_growth", pooled_growth.scalar()).selectExpr(
        "id_pais",
        f"{weighted_sum} / weight_of_years AS level",
        f"transform(shares, (share, index) -> {smoothed_share}) AS season",
    )


def forecast_destination_volumes(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    year: int = 2025,
    settings: VolumeModelSettings = VolumeModelSettings(),
) -> DataFrame:
    """Forecast monthly tonnage for ``year`` from prior years and save it as ``volume_forecasts``.

    Each row includes the actual tonnage and, as a baseline, the previous year's monthly average.
    """
    tonnage = stage(monthly_tonnage(spark, source))
    model = fit_volume_model(
        tonnage.filter(F.year("month_start") < year), year, settings
    )
    forecasts = model.selectExpr(
        "*", "posexplode_outer(season) AS (index, share)"
    ).selectExpr(
        "id_pais",
        f"make_date({year}, index + 1, 1) AS month_start",
        "level * share AS forecast_t",
    )
    baselines = (
        tonnage.filter(F.year("month_start") == year - 1)
        .groupBy("id_pais")
        .agg(expr("sum(tonnes) / 12 AS baseline_t"))
    )
    comparison = (
        forecasts.join(tonnage, ["id_pais", "month_start"], "left")
        .join(baselines, "id_pais", "left")
        .selectExpr(
            "id_pais", "month_start", "tonnes AS actual_t", "baseline_t", "forecast_t"
        )
        .fillna(0.0, ["actual_t", "baseline_t"])
    )
    return open_store(spark, output).replace("volume_forecasts", comparison)
