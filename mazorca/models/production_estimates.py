"""Impute missing production values in report lines from the harvested area.

Log yield is modelled as a yearly trend plus effects for crop type, region and province. Effects are
fitted in sequence, each as the mean residual of the preceding terms, and shrunk towards zero for
small samples. An unseen province therefore falls back to the yield of its region.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnull,
    least,
    lit,
    ln,
    regexp_replace,
    regr_slope,
    when,
    zeroifnull,
)

from mazorca.functions.text import normalize_label
from mazorca.scratch import stage
from mazorca.sources.landing import Source
from mazorca.sources.production_reports import IS_DETAIL, read_production_reports
from mazorca.storage.tables import Draft, Output, TableStore, open_store

FACTORS = ("tipo_cultivo", "region", "provincia")

_FOOTNOTE_PATTERN = r"\s+[0-9]+/\z"


@dataclass(frozen=True)
class YieldModelSettings:
    """Hyperparameters for the yield model.

    Each effect is shrunk as if there were ``prior_lines`` extra lines with zero residual. The trend
    extends at most ``trend_reach`` years from the mean training year. Non-positive production has
    no logarithm, so those lines use ``failed_yield`` tonnes per hectare. If that is ``None`` they
    are excluded, and the estimates assume the crop did not fail.
    """

    prior_lines: float = 2
    trend_reach: float = 10
    failed_yield: float | None = None


def fit_yield_model(
    store: TableStore,
    report_lines: DataFrame,
    settings: YieldModelSettings = YieldModelSettings(),
) -> None:
    """Fit on lines with area and production values; save ``yield_trend`` and a table per factor."""
    failed_log_yield = ln(lit(settings.failed_yield))
    observed = coalesce(
        expr("ln(produccion_tm) - ln(sup_cosechada_ha)"), failed_log_yield
    )
    training_df = report_lines.withColumn("observed", observed).dropna(
        subset="observed"
    )
    trend = training_df.agg(
        avg("observed").alias("level"),
        avg("anio").alias("middle_year"),
        regr_slope("observed", "anio").alias("slope"),
        lit(float(settings.trend_reach)).alias("reach"),
    )
    draft = store.draft()
    draft.replace("yield_trend", trend)
    group_stats = stage(
        training_df.groupBy("anio", *FACTORS).agg(
            count("*").alias("n"), avg("observed").alias("observed")
        )
    )
    fitted = _with_trend(group_stats, draft)
    for factor in FACTORS:
        effect = expr("sum(n * (observed - log_yield))") / (
            F.sum("n") + settings.prior_lines
        )
        draft.replace(
            f"yield_by_{factor}", fitted.groupBy(factor).agg(effect.alias("effect"))
        )
        fitted = _with_effect(fitted, draft, factor)
    draft.publish()


def predict_production(store: TableStore, report_lines: DataFrame) -> DataFrame:
    """Add ``predicted_tm`` from the saved model; it is 0 if the training set was empty."""
    model = store.draft()
    predictions = _with_trend(report_lines, model)
    for factor in FACTORS:
        predictions = _with_effect(predictions, model, factor)
    tonnes_sql = (
        "if(log_yield IS NULL, 0, exp(least(ln(sup_cosechada_ha) + log_yield, 700)))"
    )
    return predictions.selectExpr(
        *report_lines.columns, f"{tonnes_sql} AS predicted_tm"
    )


def impute_missing_production(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    test_year: int = 2025,
    settings: YieldModelSettings = YieldModelSettings(),
) -> DataFrame:
    """Estimate production for every detail line with a positive harvested area.

    ``row_role`` is ``impute`` where production is null, ``test`` for held-out lines from
    ``test_year`` onward, and ``train`` for the lines used to fit the model.
    """
    details = read_production_reports(spark, source).filter(
        f"{IS_DETAIL} AND sup_cosechada_ha > 0"
    )
    role = (
        when(isnull("produccion_tm"), "impute")
        .when(col("anio") >= test_year, "test")
        .otherwise("train")
    )
    report_lines = stage(
        details.drop("row_label", "sup_plantada_ha", "ventas_tm").withColumns(
            {
                "row_role": role,
                **{factor: _normalize_name(factor) for factor in FACTORS},
            }
        )
    )
    store = open_store(spark, output)
    fit_yield_model(store, report_lines.filter("row_role = 'train'"), settings)
    return predict_production(store, report_lines).selectExpr(
        "file_id",
        "line_no",
        "row_role",
        "sup_cosechada_ha",
        "produccion_tm",
        "predicted_tm",
    )


def _normalize_name(col_name: str) -> Column:
    return coalesce(
        regexp_replace(normalize_label(col_name), _FOOTNOTE_PATTERN, ""), lit("")
    )


def _with_trend(df: DataFrame, model: Draft) -> DataFrame:
    level, mean_year, slope, max_offset = map(lit, model.read("yield_trend").first())
    year_offset = zeroifnull(col("anio") - mean_year)
    clamped_offset = greatest(-max_offset, least(max_offset, year_offset))
    return df.withColumn("log_yield", level + zeroifnull(slope * clamped_offset))


def _with_effect(df: DataFrame, model: Draft, factor: str) -> DataFrame:
    joined = df.join(model.read(f"yield_by_{factor}"), factor, "left")
    return joined.withColumn("log_yield", expr("log_yield + coalesce(effect, 0)")).drop(
        "effect"
    )
