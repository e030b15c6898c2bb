"""Column helpers for applying schemas, filling missing values and other row-level operations."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructType


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so the planner knows its exact size."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def select_first_columns(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename the leading columns to ``names`` and drop the rest."""
    if len(rows.columns) < len(names):
        raise ValueError(
            f"expected at least {len(names)} columns, found {len(rows.columns)}"
        )
    extra_cols = [f"_surplus_{index}" for index in range(len(names), len(rows.columns))]
    return rows.toDF(*names, *extra_cols).drop(*extra_cols)


def rename_by_position(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename columns by position, raising ``ValueError`` if the column count differs."""
    if len(rows.columns) != len(names):
        raise ValueError(f"expected {len(names)} columns, found {len(rows.columns)}")
    return rows.toDF(*names)


def cast_by_position(rows: DataFrame, schema: StructType) -> DataFrame:
    """Rename and cast columns to ``schema`` by position, like an ``INSERT`` with no column list.

    NaN and values that cannot be cast to the target type become null.
    """
    casts = []
    for field in schema:
        cast_sql = f"try_cast(`{field.name}` AS {field.dataType.simpleString()})"
        if field.dataType == DoubleType():
            cast_sql = f"nanvl({cast_sql}, NULL)"
        casts.append(f"{cast_sql} AS `{field.name}`")
    return rename_by_position(rows, schema.names).selectExpr(*casts)


def zero_fill(rows: DataFrame, names: Collection[str]) -> DataFrame:
    """Replace nulls and empty strings with 0 in the named columns."""
    fill_exprs = {
        name: expr(
            f"if(`{name}` != '', `{name}`, '0')"
            if dtype == "string"
            else f"coalesce(`{name}`, 0)"
        )
        for name, dtype in rows.dtypes
        if name in names
    }
    return rows.withColumns(fill_exprs)


def require_columns(present: Collection[str], required: Iterable[str]) -> None:
    """Raise ``ValueError`` naming the first required column that is not present."""
    for name in required:
        if name not in present:
            raise ValueError(f"required column is missing: {name}")


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, but block predicate pushdown on them.

    Catalyst inlines a projected expression into every predicate it pushes down, so an expensive
    expression would be evaluated several times. A single-row generator acts as a pushdown barrier.
    Predicates on other columns still reach the scan.
    """
    struct_col = F.struct(
        *(column.alias(f"_new_{name}") for name, column in columns.items())
    )
    names = dict.fromkeys([*rows.columns, *columns])
    return rows.select("*", inline(array(struct_col))).selectExpr(
        *(
            f"`_new_{name}` AS `{name}`" if name in columns else f"`{name}`"
            for name in names
        )
    )
