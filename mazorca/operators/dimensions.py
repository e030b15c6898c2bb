"""Build dimensions from fact rows, assigning surrogate keys in order of first appearance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mazorca.operators.joins import join_null_safe
from mazorca.operators.ordering import number_rows


def get_distinct_members(
    df: DataFrame, attributes: Sequence[str], position_col: Column | str
) -> DataFrame:
    """Return distinct ``attributes`` combinations with their minimum position as ``first_seen``."""
    return df.groupBy(*attributes).agg(F.min(position_col).alias("first_seen"))


def number_members(members: DataFrame) -> DataFrame:
    """Assign ``member_no`` 1..n to the output of ``get_distinct_members``, by ``first_seen``."""
    return number_rows(members, ["first_seen"], "member_no").drop("first_seen")


def look_up_key(
    df: DataFrame, dimension: DataFrame, attributes: Sequence[str], key: str
) -> DataFrame:
    """Look up ``key`` by the natural key ``attributes``, without dropping or duplicating rows."""
    return join_null_safe(df, dimension.select(key, *attributes), attributes, "left")


def look_up_label(
    df: DataFrame, dimension: DataFrame, key: str, label_col: str
) -> DataFrame:
    """Left-join a label from a dimension, taking the minimum label for duplicate keys."""
    return df.join(
        dimension.groupBy(key).agg(F.min(label_col).alias(label_col)), key, "left"
    )
