"""Null-safe joins and size-based broadcast hints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

# Half a million rows with a few fixed-width columns produce a hash table of tens of megabytes.
BROADCAST_ROWS = 500_000


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns.

    No join strategy is forced: Spark broadcasts a side that it measures to be small, and otherwise
    shuffles and splits skewed partitions.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    join_condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(aliases), expr(join_condition), how)
    return joined.drop(*aliases.values())


def broadcast_if_small(rows: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if ``n_rows`` is at most ``BROADCAST_ROWS``.

    Intended for aggregates, whose size the planner cannot know in advance. Above the threshold the
    DataFrame is returned unchanged, and the join shuffles.
    """
    return broadcast(rows) if n_rows <= BROADCAST_ROWS else rows
