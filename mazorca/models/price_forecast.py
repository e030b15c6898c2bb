"""Forecast each sender's next weekly price.

Log price is modelled as the market level plus a per-series offset plus noise. Last week's market
level and the median of recent offsets give a baseline, ``anchor``, that filters out the noise in
the series' latest quote. A linear regression predicts the deviation from that baseline.

Data entry errors are not removed. Instead, market changes and the regression use a Cauchy loss,
which keeps every quote but downweights outliers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    lag,
    lit,
    sort_array,
    zeroifnull,
)

from mazorca.operators.columns import create_literal_table
from mazorca.reports.prices import SERIES
from mazorca.scratch import stage
from mazorca.sources.landing import Source
from mazorca.sources.price_sheets import read_quotes
from mazorca.storage.tables import Output, open_store

MODEL_NAME = "price_model"
FEATURES = ("last_deviation", "market_momentum")


@dataclass(frozen=True)
class PriceModelSettings:
    """Hyperparameters for the price model.

    ``memory`` is the number of preceding quotes in a series' rolling median offset.
    ``error_scale`` is the Cauchy scale: a log error of this size gets half weight.
    ``refits`` is the number of reweighting iterations after the initial fit.
    """

    memory: int = 13
    error_scale: float = 0.2
    refits: int = 1

    def weight_of(self, error_sql: str) -> str:
        """Return a SQL expression for the Cauchy weight of an error."""
        return f"(1 / (1 + pow(({error_sql}) / {self.error_scale}, 2)))"


def build_price_features(quotes: DataFrame, settings: PriceModelSettings) -> DataFrame:
    """Build ``anchor`` and features from earlier weeks only, dropping each series' first quote."""
    series_window = Window.partitionBy(*SERIES).orderBy("week_start")
    history = stage(
        quotes.select(
            *SERIES,
            "week_start",
            "anio",
            "valor_fob",
            lag("valor_fob").over(series_window).alias("previous_price"),
            lag("week_start").over(series_window).alias("previous_week"),
        )
    )
    offsets = history.join(
        stage(_compute_market_trend(history, settings)), "week_start"
    ).withColumn("offset", expr("ln(valor_fob) - market_before - market_move"))
    recent_offsets = sort_array(
        collect_list("offset").over(series_window.rowsBetween(-settings.memory, -1))
    )
    last_offset = lag("offset").over(series_window)
    lagged = offsets.withColumns({"recent": recent_offsets, "last_offset": last_offset})
    median_offset = (
        "(get(recent, (size(recent) - 1) div 2) + get(recent, size(recent) div 2)) / 2"
    )
    return (
        lagged.filter("previous_price IS NOT NULL")
        .selectExpr(
            *history.columns,
            f"market_before + {median_offset} AS anchor",
            f"last_offset - {median_offset} AS raw_deviation",
            f"raw_deviation * {settings.weight_of('raw_deviation')} AS last_deviation",
            "market_momentum",
        )
        .drop("previous_week", "raw_deviation")
    )


def fit_price_model(
    features: DataFrame, settings: PriceModelSettings
) -> LinearRegressionModel:
    """Regress log price minus ``anchor`` on ``FEATURES`` by iteratively reweighted least squares."""
    training_df = features.selectExpr(*FEATURES, "ln(valor_fob) - anchor AS surprise")
    # An all-zero row allows fitting with no history, in which case the forecast is the baseline.
    zero_row = create_literal_table(
        features.sparkSession, [[0.0] * len(training_df.columns)], training_df.schema
    )
    training_df = _with_feature_vector(training_df.union(zero_row))
    regression = LinearRegression(
        labelCol="surprise", weightCol="weight", solver="normal", regParam=1e-6
    )

    def fit_reweighted(predictions: DataFrame) -> LinearRegressionModel:
        weight = expr(settings.weight_of("surprise - prediction"))
        return regression.fit(
            predictions.withColumn("weight", weight).drop("prediction")
        )

    model = fit_reweighted(training_df.withColumn("prediction", lit(0.0)))
    for _ in range(settings.refits):
        model = fit_reweighted(model.transform(training_df))
    return model


def forecast_weekly_prices(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    test_year: int = 2025,
    settings: PriceModelSettings = PriceModelSettings(),
) -> DataFrame:
    """Fit on the years before ``test_year``, save the model, and predict from that year onward."""
    features = stage(build_price_features(read_quotes(spark, source), settings))
    model = fit_price_model(features.filter(col("anio") < test_year), settings)
    model_path = open_store(spark, output).replace_folder(MODEL_NAME, model.save)
    test_df = _with_feature_vector(features.filter(col("anio") >= test_year))
    predictions = LinearRegressionModel.load(model_path).transform(test_df)
    # Clamp so that exp() stays within the range of a double; this only affects extreme quotes.
    log_price = "least(greatest(anchor + prediction, -700), 700)"
    return predictions.selectExpr(
        *SERIES,
        "week_start",
        "valor_fob",
        "previous_price",
        f"exp({log_price}) AS predicted_price",
    )


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(array(*FEATURES)))


def _compute_market_trend(
    history: DataFrame, settings: PriceModelSettings
) -> DataFrame:
    """Compute the weekly weighted mean log price change, its lag and its sum over prior weeks."""
    log_change = "ln(valor_fob) - ln(previous_price)"
    weight = f"if(datediff(week_start, previous_week) = 7, {settings.weight_of(log_change)}, NULL)"
    weekly_changes = history.groupBy("week_start").agg(
        expr(
            f"coalesce(sum({weight} * ({log_change})) / sum({weight}), 0) AS market_move"
        )
    )
    # An unpartitioned window is safe here because there is only one row per calendar week.
    week_window = Window.orderBy("week_start")
    preceding_window = week_window.rowsBetween(Window.unboundedPreceding, -1)
    return weekly_changes.withColumns(
        {
            "market_before": zeroifnull(F.sum("market_move").over(preceding_window)),
            "market_momentum": lag("market_move", default=0.0).over(week_window),
        }
    )
