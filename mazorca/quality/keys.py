"""Audit the warehouse's primary and foreign keys, which are declared but not enforced."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnull

from mazorca.operators.columns import create_literal_table
from mazorca.operators.joins import join_null_safe
from mazorca.plans.model import Table
from mazorca.plans.warehouse import TABLES, loaded_database, read_table_or_empty
from mazorca.scratch import stage
from mazorca.sources.landing import Source
from mazorca.storage.catalog import Database

AUDIT_TABLE = "audit_bad_keys"

_KEY_AND_VALUE = ["key_no", "number", "text"]


class _KeyColumn(NamedTuple):
    """The column of ``table`` that holds primary keys of ``owner``."""

    key_no: int
    table: Table
    owner: Table

    @property
    def kind(self) -> str:
        """The key type: ``primary`` or ``foreign``."""
        return "primary" if self.table == self.owner else "foreign"


def count_key_values(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Count each key's null rows, valid rows and rows per invalid ``key_value`` in one pass."""
    keys = _declared_keys(tables)
    foreign_keys = [key for key in keys if key.kind == "foreign"]

    def count_by_value(key_columns: Iterable[_KeyColumn]) -> DataFrame:
        return _union_key_values(tables, key_columns).groupBy(*_KEY_AND_VALUE).count()

    parent_counts = count_by_value(
        key._replace(table=key.owner) for key in foreign_keys
    ).toDF(*_KEY_AND_VALUE, "known")
    fk_counts = join_null_safe(
        count_by_value(foreign_keys), parent_counts, _KEY_AND_VALUE, "left"
    )
    pk_counts = count_by_value(key for key in keys if key.kind == "primary")
    flagged = pk_counts.selectExpr("*", "count > 1 AS is_bad").union(
        fk_counts.withColumn("known", isnull("known"))
    )
    key_counts = flagged.groupBy(
        "key_no",
        expr("number IS NULL AND text IS NULL AS is_null"),
        expr("if(is_bad, coalesce(text, string(number)), NULL) AS key_value"),
    ).agg(F.sum("count").alias("n_rows"))
    # Add a placeholder row with null counts per key, so that keys of empty tables still appear.
    metadata = _key_names(key_counts.sparkSession, keys)
    return (
        stage(key_counts)
        .join(metadata, "key_no")
        .unionByName(metadata, allowMissingColumns=True)
    )


def find_bad_key_values(key_counts: DataFrame) -> DataFrame:
    """Return each duplicate primary key and orphan foreign key as a string, with its ``n_rows``."""
    return key_counts.select(
        "table_name", "column_name", "key_value", "n_rows"
    ).dropna()


def summarize_keys(key_counts: DataFrame) -> DataFrame:
    """Return null and invalid value counts per declared key, including keys of empty tables."""
    summary = key_counts.groupBy("table_name", "column_name", "key_kind").agg(
        F.sum("n_rows").alias("n_rows"),
        expr("sum(n_rows) FILTER (WHERE is_null) AS n_null"),
        count("key_value").alias("n_bad_values"),
        expr("sum(n_rows) FILTER (WHERE key_value IS NOT NULL) AS n_bad_rows"),
    )
    return summary.fillna(0)


def audit_keys(database: Database) -> DataFrame:
    """Write a loaded warehouse's invalid key values to ``audit_bad_keys`` and return a summary."""
    key_counts = count_key_values(
        {table: read_table_or_empty(database, table) for table in TABLES}
    )
    database.replace(AUDIT_TABLE, find_bad_key_values(key_counts))
    return summarize_keys(key_counts)


def audit_star_keys(
    spark: SparkSession, source: Source, database: Database | str | None = None
) -> DataFrame:
    """Load the warehouse, then report duplicate, null and orphan keys without failing the load."""
    return audit_keys(loaded_database(spark, source, database))


def _declared_keys(tables: Iterable[Table]) -> list[_KeyColumn]:
    pairs = ((table, owner) for table in tables for owner in (table, *table.dimensions))
    return [_KeyColumn(key_no, *pair) for key_no, pair in enumerate(pairs)]


def _key_names(spark: SparkSession, keys: Iterable[_KeyColumn]) -> DataFrame:
    return create_literal_table(
        spark,
        [(key.key_no, key.table.name, key.owner.key, key.kind) for key in keys],
        "key_no int, table_name string, column_name string, key_kind string",
    )


def _union_key_values(
    tables: Mapping[Table, DataFrame], keys: Iterable[_KeyColumn]
) -> DataFrame:
    """Union the values of all keys so that they share a shuffle. Numeric keys stay numeric."""

    def select_key_values(key: _KeyColumn) -> DataFrame:
        df, column = tables[key.table], key.owner.key
        number, text = (
            ("NULL", column) if (column, "string") in df.dtypes else (column, "NULL")
        )
        return df.selectExpr(
            f"{key.key_no} AS key_no",
            f"bigint({number}) AS number",
            f"string({text}) AS text",
        )

    return reduce(DataFrame.union, map(select_key_values, keys))
