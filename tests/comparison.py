"""Helpers for comparing Spark results with DuckDB reference results."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from mazorca import plain_sql
from mazorca.sources.landing import SCHEMAS


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query with the input tables in ``folder`` registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(folder, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return pa.table(connection.sql(sql))


def run_named_query(name: str, folder: str) -> pd.DataFrame:
    """Run the named ``plain_sql`` statement and return the result as a pandas DataFrame."""
    return run_sql(plain_sql.statement(name), folder).to_pandas(
        integer_object_nulls=True
    )


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in ascending order, nulls first."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is not None, v) for v in row]
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Floating-point columns are compared with a tolerance because summation order may differ.
    """
    left, right = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in left.schema] == [
        (f.name, f.type) for f in right.schema
    ]
    assert left.num_rows == right.num_rows
    left, right = _sort_table(left), _sort_table(right)
    for name in left.column_names:
        if pa.types.is_floating(left[name].type):
            assert (
                left[name].is_null().equals(right[name].is_null())
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                left[name].to_numpy(),
                right[name].to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        elif not left[name].equals(right[name]):
            pairs = zip(left.to_pylist(), right.to_pylist(), strict=True)
            actual_row, expected_row = next(
                pair for pair in pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(f"{name} differs: {actual_row} != {expected_row}")


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
