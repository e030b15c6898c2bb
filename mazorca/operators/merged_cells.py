"""Forward-fill merged cells in sheets of any length.

Each sheet is split into blocks of consecutive row positions. A map-side aggregation summarises each
block, and a window over the summaries computes the values carried into each one. The rows are
shuffled once, by sheet and block, so even a single large sheet is spread across all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    get,
    greatest,
    last,
    lit,
    when,
    zeroifnull,
)

from mazorca.operators.ordering import BLOCK_ROWS


@dataclass(frozen=True)
class Header:
    """Header detection rule: the first row after ``title_rows`` whose ``has_text`` column is true."""

    title_rows: int
    has_text: str


def fill_down(
    df: DataFrame,
    columns: Sequence[str],
    sheet_col: str,
    position_col: str,
    header: Header | None = None,
    block_rows: int | None = None,
) -> DataFrame:
    """Forward-fill nulls in ``columns`` with the last non-null value in the same sheet.

    ``sheet_col`` must be non-null. ``position_col`` must hold integers unique within each sheet;
    gaps are allowed. With a ``header``, only the rows below it are returned or supply fill values.
    """
    block_size = block_rows or choose_block_rows(df)
    blocks = df.withColumn("_block", expr(f"`{position_col}` div {block_size}"))
    carryover = _compute_block_carryover(
        blocks, columns, sheet_col, position_col, header
    )
    joined = blocks.repartition(sheet_col, "_block").join(
        carryover, [sheet_col, "_block"]
    )
    fill_window = Window.partitionBy(sheet_col, "_block").orderBy(position_col)
    fill_window = fill_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    fill_exprs = {
        name: coalesce(
            last(name, ignorenulls=True).over(fill_window), f"_inherited_{name}"
        )
        for name in columns
    }
    data_rows = joined.filter(_is_data_row(f"`{position_col}`", header))
    return data_rows.withColumns(fill_exprs).selectExpr(
        *(f"`{name}`" for name in df.columns)
    )


def choose_block_rows(df: DataFrame) -> int:
    """Return the block size: how many consecutive positions ``fill_down`` keeps in one partition."""
    # The shuffle partition count is proportional to the data size. Scaling the block size with it
    # keeps the number of block summaries bounded, even for the longest sheet.
    return max(
        BLOCK_ROWS, 8 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )


def _compute_block_carryover(
    blocks: DataFrame,
    columns: Sequence[str],
    sheet_col: str,
    position_col: str,
    header: Header | None,
) -> DataFrame:
    """For each block, find the last non-null values in preceding blocks and the header position."""
    last_values = [
        expr(
            f"max(struct(`{position_col}` AS at, `{name}` AS value)) "
            f"FILTER (WHERE `{name}` IS NOT NULL) AS `{name}`"
        )
        for name in columns
    ]
    header_aggs = _header_aggregates(position_col, header) if header else []
    summaries = blocks.groupBy(sheet_col, "_block").agg(*last_values, *header_aggs)

    sheet_window = Window.partitionBy(sheet_col).orderBy("_block")
    preceding_window = sheet_window.rowsBetween(Window.unboundedPreceding, -1)
    carryover = summaries.withColumns(
        {name: F.max(name).over(preceding_window) for name in columns}
    )
    if header:
        n_preceding = zeroifnull(F.sum("_n").over(preceding_window))
        rows_to_skip = greatest(header.title_rows - n_preceding, lit(0))
        carryover = carryover.withColumn(
            "_header_at", get("_first_text", rows_to_skip.cast("int"))
        )
        carryover = carryover.withColumn(
            "_header_at", F.min("_header_at").over(sheet_window)
        )
    return carryover.withColumns(
        {
            f"_inherited_{name}": when(
                _is_data_row(f"`{name}`.at", header), col(f"`{name}`.value")
            )
            for name in columns
        }
    ).drop(*columns, "_n", "_first_text")


def _header_aggregates(position_col: str, header: Header) -> list[Column]:
    """Build aggregates for a block's row count and first text row after 0, 1, ... title rows."""
    sorted_rows = f"sort_array(collect_list(struct(`{position_col}` AS at, `{header.has_text}` AS text)))"
    candidates = ", ".join(
        f"get(filter({sorted_rows}, (row, index) -> index >= {rows_to_skip} AND row.text), 0).at"
        for rows_to_skip in range(header.title_rows + 1)
    )
    return [count("*").alias("_n"), expr(f"array({candidates}) AS _first_text")]


def _is_data_row(position_sql: str, header: Header | None) -> Column:
    return expr(f"{position_sql} > _header_at") if header else lit(True)
