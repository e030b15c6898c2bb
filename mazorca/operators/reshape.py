"""Operators that unpivot crosstabs and explode arrays into rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import inline_outer, isnotnull

from mazorca.functions.delimited import cell_at


def unnest(df: DataFrame, array_col: str) -> DataFrame:
    """Explode an array of structs into one row per struct. The first field must never be null."""
    # For a plain `inline`, Catalyst infers a filter on the array's size and pushes it down, which
    # would evaluate the array and all of its input expressions several times.
    first_field = df.schema[array_col].dataType.elementType.names[0]
    return (
        df.select("*", inline_outer(array_col))
        .filter(isnotnull(first_field))
        .drop(array_col)
    )


def unpivot_numbered(
    df: DataFrame, columns: Sequence[str], index_col: str, value_col: str
) -> DataFrame:
    """Unpivot ``columns`` into one row each, numbered from 1 in the given order. Nulls are kept."""
    stack_args = ", ".join(
        f"{index}, `{name}`" for index, name in enumerate(columns, start=1)
    )
    id_cols = [f"`{name}`" for name in df.columns if name not in columns]
    return df.selectExpr(
        *id_cols,
        f"stack({len(columns)}, {stack_args}) AS (`{index_col}`, `{value_col}`)",
    )


def unpivot_cells(
    df: DataFrame, cells_col: str, layout_col: str, measures: Mapping[str, str]
) -> DataFrame:
    """Unpivot several measures at once from lines whose column order differs by file.

    ``layout_col`` is an array with one struct per output row. ``measures`` maps each measure to
    the struct field holding its index in ``cells_col``. All other struct fields become columns.
    """
    measure_cols = {
        measure: cell_at(cells_col, index_field)
        for measure, index_field in measures.items()
    }
    return (
        unnest(df, layout_col)
        .withColumns(measure_cols)
        .drop(cells_col, *measures.values())
    )
