"""Order-dependent operators that avoid moving a whole table or group into a single task.

A window over a whole table, or over a heavily skewed key, runs in a single task. These operators
split the ordered rows into partitions instead, process each one independently, and propagate
only one summary per partition (a count, a sum, a boundary row) to the subsequent partitions.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    from_json,
    get,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from mazorca.operators.joins import join_null_safe
from mazorca.scratch import stage

Order = Sequence[Column | str]

# Maximum number of consecutive row numbers per window partition.
BLOCK_ROWS = 8192


def index_in_partition() -> Column:
    """Return the 0-based row index in a partition (low 33 bits of ``monotonically_increasing_id``)."""
    return monotonically_increasing_id().bitwiseAND((1 << 33) - 1)


def number_rows(df: DataFrame, order_by: Order, output_col: str) -> DataFrame:
    """Add consecutive row numbers 1..n as ``output_col``. ``order_by`` must be unique per row.

    The result is staged, so downstream steps can reuse it without recomputation.
    """
    sorted_df = _stage_sorted_partitions(df.repartitionByRange(*order_by), order_by)
    row_offset = _partition_offset(sorted_df, count("*"), "bigint")
    return sorted_df.withColumn(output_col, row_offset + expr("_index + 1")).drop(
        "_slice", "_index"
    )


def number_colocated_rows(
    df: DataFrame, group_by: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Number rows globally by ``group_by``, then ``order_by``, when each group is colocated.

    Each group must already be in a single partition, like the lines parsed from one file. The
    input is computed once, with no range sampling pass, and staged without repartitioning; only
    the per-group counts are sorted globally.
    """
    sorted_df = _stage_sorted_partitions(df, [*group_by, *order_by])
    group_stats = sorted_df.groupBy(*group_by).agg(
        count("*").alias("_n"), F.max("_index").alias("_last")
    )
    cumulative_counts = running_total(group_stats, group_by, "_n", "_run_no", "_end")
    offsets = cumulative_counts.selectExpr(*group_by, "bigint(_end) - _last AS _shift")
    numbered = sorted_df.join(offsets, list(group_by), "left").withColumn(
        output_col, expr("_index + _shift")
    )
    return numbered.drop("_slice", "_index", "_shift")


def number_rows_within(
    df: DataFrame, group_by: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Compute ``row_number`` per group, for groups of any size."""
    numbered = number_rows(df, [*group_by, *order_by], output_col)
    group_starts = stage(
        numbered.groupBy(*group_by).agg(F.min(output_col).alias("_start"))
    )
    joined = join_null_safe(numbered, group_starts, group_by)
    return joined.withColumn(output_col, col(output_col) - expr("_start - 1")).drop(
        "_start"
    )


def running_total(
    df: DataFrame, order_by: Order, value_col: str, row_number_col: str, total_col: str
) -> DataFrame:
    """Add a row number and the inclusive cumulative sum of the double column ``value_col``."""
    sorted_df = _stage_sorted_partitions(df.repartitionByRange(*order_by), order_by)
    running_window = Window.partitionBy("_slice").orderBy("_index")
    row_offset = _partition_offset(sorted_df, count("*"), "bigint")
    sum_offset = _partition_offset(sorted_df, F.sum(value_col), "double")
    return sorted_df.withColumns(
        {
            row_number_col: row_offset + expr("_index + 1"),
            total_col: sum_offset + zeroifnull(F.sum(value_col).over(running_window)),
        }
    ).drop("_slice", "_index")


def with_lag_and_lead(
    df: DataFrame,
    group_col: str,
    row_number_col: str,
    value: Column,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add ``lag`` and ``lead`` of ``value`` as ``previous`` and ``following``, for any group size.

    ``row_number_col`` must number each group's rows consecutively from 1. The first and last row
    of each block are replicated to the adjacent block, so each window only needs its own block.
    """
    prev_row_block, row_block, next_row_block = (
        f"(`{row_number_col}` + {offset}) div {block_rows}" for offset in (-1, 0, 1)
    )
    replicated = df.selectExpr(
        "*", f"explode(sequence({prev_row_block}, {next_row_block})) AS _block"
    )
    block_window = Window.partitionBy(group_col, "_block").orderBy(row_number_col)
    return (
        replicated.withColumns(
            {
                "previous": lag(value).over(block_window),
                "following": lead(value).over(block_window),
            }
        )
        .filter(f"_block = {row_block}")
        .drop("_block")
    )


def _stage_sorted_partitions(df: DataFrame, order_by: Order) -> DataFrame:
    # Range boundaries are sampled and may differ between runs of the same plan. Staging pins them,
    # so the per-partition totals stay consistent with the rows, even after an executor is lost.
    position_cols = {"_slice": spark_partition_id(), "_index": index_in_partition()}
    return stage(df.sortWithinPartitions(*order_by).withColumns(position_cols))


def _partition_offset(
    sorted_df: DataFrame, aggregate: Column, data_type: str
) -> Column:
    if len(sorted_df.inputFiles()) == 1:
        return lit(0).cast(data_type)
    # Collects only one value per shuffle partition, regardless of the row count.
    totals = dict(sorted_df.groupBy("_slice").agg(aggregate).collect())
    ordered_totals = (
        totals.get(partition_id) or 0 for partition_id in range(max(totals, default=0))
    )
    offsets = json.dumps(list(accumulate(ordered_totals, initial=0)))
    return get(from_json(lit(offsets), f"array<{data_type}>"), "_slice")
