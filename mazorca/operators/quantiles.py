"""Exact quantiles for groups of any size, using iterative histogram refinement.

Spark's ``percentile`` holds all values of a group in one task's memory, and ranking them in a
window sorts them in one task. Here each pass over the values builds a histogram per group, mostly
on the map side. Only the few ranges that contain a target rank are kept, and the next pass splits
them further, until they are small enough for one bucket per distinct value. Two passes suffice
for groups of a few hundred thousand values, three for a billion.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from mazorca.operators.exact_sums import non_negative_sql, split_into_limbs
from mazorca.operators.joins import join_null_safe
from mazorca.scratch import stage

# Ranges with at most this many values are enumerated; larger ones are split into this many buckets.
FANOUT = 8192

# The first histogram has no known bounds, so it uses log-scale buckets, 1.6% wide at any magnitude.
# The offset makes the logarithm of the smallest double positive, so opposite signs never collide.
_LOG_BUCKET_EXPR = (
    "if(_value = 0, 0, floor(signum(_value) * (ln(abs(_value)) + 746) * 64))"
)


def exact_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    weight: Column | None = None,
    fanout: int = FANOUT,
) -> DataFrame:
    """Return one row per group with ``n_values`` and a column per named quantile of ``value_col``.

    Quantile ``p`` interpolates the sorted non-null values at position ``p * (n - 1)``. Passing a
    non-negative ``weight`` adds ``weighted_median``: the smallest value whose cumulative weight
    reaches half of the group's total, summed as exact decimals. ``df`` is scanned once per pass,
    so stage it first if it is expensive to compute or nondeterministic.
    """
    numeric_df = df.withColumns({"_value": col(value_col).cast("double"), "_n": lit(1)})
    values = numeric_df.filter("_value IS NOT NULL AND NOT isnan(_value)")
    limbs = {}
    if weight is not None:
        weighted_df = values.select(*group_by, "_value", "_n", weight.alias("_w"))
        values, limbs = split_into_limbs(weighted_df, "_w")
    sum_cols = ["_n", *limbs.values()]
    predicates = [
        _contains_rank_sql(round_fn, p)
        for p in quantiles.values()
        for round_fn in ("floor", "ceil")
    ]
    agg_exprs = [f"{_interpolate_sql(p)} AS `{name}`" for name, p in quantiles.items()]
    if weight is not None:
        predicates.append(_contains_weighted_median_sql(limbs))
        agg_exprs.append(f"min(if({predicates[-1]}, _low, NULL)) AS weighted_median")
    contains_target = " OR ".join(predicates)

    ranges = _build_initial_ranges(values, group_by, sum_cols)
    is_last_pass = False
    while not is_last_pass:
        target_ranges = stage(ranges.filter(contains_target))
        is_last_pass = target_ranges.filter(f"_n > {fanout} AND _low < _high").isEmpty()
        ranges = _split_ranges(values, target_ranges, group_by, sum_cols, fanout)
    return (
        ranges.filter(contains_target)
        .groupBy(*group_by)
        .agg(F.max("_n_total").alias("n_values"), *map(expr, agg_exprs))
    )


def exact_medians(
    df: DataFrame, group_by: Sequence[str], medians: Mapping[str, str]
) -> DataFrame:
    """Compute exact medians of several columns; ``medians`` maps output name to input column."""
    stack_args = ", ".join(
        f"{index}, `{column}`" for index, column in enumerate(medians.values())
    )
    stacked = df.selectExpr(
        *group_by, f"stack({len(medians)}, {stack_args}) AS (_column, _cell)"
    )
    medians_df = exact_quantiles(
        stacked, [*group_by, "_column"], "_cell", {"_median": 0.5}
    )
    return medians_df.groupBy(*group_by).agg(
        *(
            expr(f"max(if(_column = {index}, _median, NULL)) AS `{name}`")
            for index, name in enumerate(medians)
        )
    )


def _build_initial_ranges(
    values: DataFrame, group_by: Sequence[str], sum_cols: list[str]
) -> DataFrame:
    """Build log-scale ranges with their bounds, sums, preceding sums and group totals."""
    group_window = Window.partitionBy(*group_by)
    return _build_histogram(values, group_by, _LOG_BUCKET_EXPR, sum_cols).select(
        "*",
        *(
            _exclusive_running_sum(column, group_by).alias(f"{column}_before")
            for column in sum_cols
        ),
        *(
            F.sum(column).over(group_window).alias(f"{column}_total")
            for column in sum_cols
        ),
    )


def _split_ranges(
    values: DataFrame,
    ranges: DataFrame,
    group_by: Sequence[str],
    sum_cols: list[str],
    fanout: int,
) -> DataFrame:
    inherited_cols = [
        f"{column}_{suffix}" for column in sum_cols for suffix in ("before", "total")
    ]
    parent_ranges = ranges.selectExpr(
        *group_by,
        *inherited_cols,
        "_low AS _from",
        "_high AS _to",
        f"_n <= {fanout} OR _low = _high AS _listed",
    )
    values_in_range = join_null_safe(values, parent_ranges, group_by).filter(
        "_value BETWEEN _from AND _to"
    )
    bucket_expr = (
        f"if(_listed, _value, floor((_value - _from) / (_to - _from) * {fanout}))"
    )
    subranges = _build_histogram(
        values_in_range, [*group_by, "_from", *inherited_cols], bucket_expr, sum_cols
    )
    preceding_sums = {
        f"{column}_before": col(f"{column}_before")
        + _exclusive_running_sum(column, [*group_by, "_from"])
        for column in sum_cols
    }
    return subranges.repartition(*group_by).withColumns(preceding_sums).drop("_from")


def _build_histogram(
    values: DataFrame, keys: Sequence[str], bucket_expr: str, sum_cols: list[str]
) -> DataFrame:
    return (
        values.groupBy(*keys, expr(f"{bucket_expr} AS _bucket"))
        .agg(
            F.min("_value").alias("_low"),
            F.max("_value").alias("_high"),
            *(F.sum(column).alias(column) for column in sum_cols),
        )
        .drop("_bucket")
    )


def _exclusive_running_sum(column: str, keys: Sequence[str]) -> Column:
    return F.sum(column).over(Window.partitionBy(*keys).orderBy("_low")) - col(column)


def _contains_weighted_median_sql(limbs: Mapping[int, str]) -> str:
    def reaches_half_weight_sql(weight_template: str) -> str:
        excess_template = f"({weight_template}) * 2 - {{0}}_total"
        return non_negative_sql(
            {position: excess_template.format(limb) for position, limb in limbs.items()}
        )

    reached_at_start = reaches_half_weight_sql("{0}_before")
    reached_at_end = reaches_half_weight_sql("{0}_before + {0}")
    return f"({reached_at_end} AND (NOT {reached_at_start} OR _n_before = 0))"


def _quantile_position_sql(p: float) -> str:
    return f"double({p!r}) * (_n_total - 1)"


def _contains_rank_sql(round_fn: str, p: float) -> str:
    return f"({round_fn}({_quantile_position_sql(p)}) BETWEEN _n_before AND _n_before + _n - 1)"


def _interpolate_sql(p: float) -> str:
    lower, upper = (
        f"max(if({_contains_rank_sql(round_fn, p)}, _low, NULL))"
        for round_fn in ("floor", "ceil")
    )
    fraction = f"max({_quantile_position_sql(p)} - floor({_quantile_position_sql(p)}))"
    return f"if({lower} = {upper}, {lower}, {lower} + ({upper} - {lower}) * {fraction})"
