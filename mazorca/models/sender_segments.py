"""Segment senders by lot size, price level and number of destination countries."""

from __future__ import annotations

from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, lit, ln

from mazorca.operators.quantiles import exact_medians
from mazorca.scratch import stage
from mazorca.session import run_concurrently
from mazorca.sources.exports import WEIGHT, read_export_facts, with_unit_value
from mazorca.sources.landing import Source
from mazorca.storage.tables import Output, open_store

MODEL_NAME = "segment_model"
FEATURES = ("median_weight", "median_unit_value", "n_countries")

# k-means converges to a local optimum, so run it with this many seeds and keep the best model.
_N_STARTS = 8


def build_sender_features(facts: DataFrame) -> DataFrame:
    """Compute each sender's exact median lot weight and unit value, and its destination count."""
    lots = stage(
        with_unit_value(facts).select("sender_id", "id_pais", WEIGHT, "unit_value")
    )
    median_cols = {"median_weight": WEIGHT, "median_unit_value": "unit_value"}
    country_counts = lots.groupBy("sender_id").agg(
        count_distinct("id_pais").alias("n_countries")
    )
    return exact_medians(lots, ["sender_id"], median_cols).join(
        country_counts, "sender_id"
    )


def with_log_features(senders: DataFrame) -> DataFrame:
    """Add the ``log_<feature>`` model inputs, so that equal ratios become equal distances."""
    return senders.withColumns({f"log_{feature}": ln(feature) for feature in FEATURES})


def fit_segments(senders: DataFrame, n_segments: int) -> PipelineModel:
    """Standardise the log features and fit k-means, keeping the lowest-cost model."""
    assembler = VectorAssembler(
        inputCols=[f"log_{feature}" for feature in FEATURES], outputCol="logs"
    )
    scaler = StandardScaler(inputCol="logs", outputCol="features", withMean=True)
    preprocessor = Pipeline(stages=[assembler, scaler]).fit(senders)
    scaled_df = stage(preprocessor.transform(senders).select("features"))
    fit_tasks = (
        partial(KMeans(k=n_segments, seed=seed).fit, scaled_df)
        for seed in range(_N_STARTS)
    )
    models = run_concurrently(senders.sparkSession, *fit_tasks)
    return PipelineModel(
        [*preprocessor.stages, min(models, key=lambda m: m.summary.trainingCost)]
    )


def segment_senders(
    spark: SparkSession, source: Source, output: Output = None, n_segments: int = 4
) -> DataFrame:
    """Return each sender's features and 1-based ``segment``, and save the fitted pipeline."""
    features = stage(build_sender_features(read_export_facts(spark, source)))
    if features.isEmpty():
        return features.withColumn("segment", lit(None).cast("int"))
    senders = with_log_features(features)
    model = fit_segments(senders, n_segments)
    open_store(spark, output).replace_folder(MODEL_NAME, model.save)
    return model.transform(senders).selectExpr(
        *features.columns, "prediction + 1 AS segment"
    )
