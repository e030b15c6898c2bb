"""Mergeable quantile sketches stored as DataFrames (DDSketch: Masson, Rim and Lee, 2019).

A sketch counts non-negative values in buckets whose bounds grow geometrically, so each quantile is
accurate to within ``RELATIVE_ERROR``. Sketches are merged by summing their counts. Unlike KLL or
Greenwald-Khanna summaries, the results are therefore deterministic and independent of partitioning,
so reruns produce the same thresholds. Twenty orders of magnitude require about 2,300 buckets.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, log, when, zeroifnull

RELATIVE_ERROR = 0.01

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketches(df: DataFrame, group_by: Sequence[str], value_col: str) -> DataFrame:
    """Build one sketch per group, as a count ``n`` per ``bucket``. Zeros go in the null bucket."""
    bucket = ceil(log(value_col) / math.log(_BUCKET_GROWTH_FACTOR)).alias("bucket")
    non_null = df.filter(col(value_col).isNotNull())
    return non_null.groupBy(*group_by, bucket).agg(count("*").alias("n"))


def merge_sketches(sketches: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Merge sketches by group. The result equals a sketch built from the combined values."""
    return sketches.groupBy(*group_by, "bucket").agg(F.sum("n").alias("n"))


def sketch_quantiles(
    sketches: DataFrame, group_by: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each group's value count ``n`` and one quantile column per named probability."""
    window = Window.partitionBy(*group_by)
    cdf = sketches.withColumns(
        {
            "share": F.sum("n").over(window.orderBy("bucket"))
            / F.sum("n").over(window),
            "value": zeroifnull(
                F.pow(_BUCKET_GROWTH_FACTOR, "bucket") * (1 - RELATIVE_ERROR)
            ),
        }
    )
    quantiles = (
        F.min(when(col("share") >= probability, col("value"))).alias(name)
        for name, probability in probabilities.items()
    )
    return cdf.groupBy(*group_by).agg(F.sum("n").alias("n"), *quantiles)
