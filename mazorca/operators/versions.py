"""Latest-record deduplication and SCD Type 2 history for records delivered more than once."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, row_number, struct

from mazorca.operators.ordering import BLOCK_ROWS, number_rows_within, with_lag_and_lead
from mazorca.scratch import stage


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the entire last row per key, ordered by ``order_by`` ascending with nulls first.

    This uses an aggregation, so skewed keys are partially reduced on the map side.
    """
    other_cols = [name for name in rows.columns if name not in {*keys, *order_by}]
    latest_df = rows.groupBy(*keys).agg(
        F.max(struct(*order_by, *other_cols)).alias("_last")
    )
    return latest_df.selectExpr(
        *(f"`{name}`" if name in keys else f"_last.`{name}`" for name in rows.columns)
    )


def build_scd2_history(
    rows: DataFrame,
    key: str,
    time: str,
    tracked: Sequence[str],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Build an SCD Type 2 history with one row per interval in which a key's values are unchanged.

    Rows with the same key and ``time`` are deduplicated to the greatest by ``tracked``. The result
    has ``key``, ``version_no``, the tracked columns, ``valid_from``, ``valid_to`` and ``is_current``.

    Keys with at most ``block_rows`` rows need one shuffle and a window each. Skewed keys are
    detected by an initial count and handled separately, using a distributed sort.
    """
    rows = rows.select(key, time, *tracked)
    skewed_keys = stage(
        rows.groupBy(key).count().filter(f"count > {block_rows}").select(key)
    )
    build_versions = partial(_build_versions, key=key, time=time, tracked=tracked)
    if skewed_keys.isEmpty():
        return build_versions(rows.repartition(key), _sequence_in_window)
    non_skewed_rows = rows.join(skewed_keys, key, "left_anti").repartition(key)
    skewed_rows = rows.join(skewed_keys, key, "left_semi")
    sequence_in_blocks = partial(_sequence_in_blocks, block_rows=block_rows)
    return build_versions(non_skewed_rows, _sequence_in_window).union(
        build_versions(skewed_rows, sequence_in_blocks)
    )


def _build_versions(
    rows: DataFrame,
    sequence: Callable[[DataFrame, str, str, Column], DataFrame],
    key: str,
    time: str,
    tracked: Sequence[str],
) -> DataFrame:
    tracked_values = struct(*tracked)
    sequenced = sequence(
        get_latest_per_key(rows, [key, time], tracked), key, time, tracked_values
    )
    changes = sequenced.filter(~tracked_values.eqNullSafe(col("previous"))).select(
        *rows.columns
    )
    return sequence(changes, key, time, col(time)).selectExpr(
        key,
        "int(number) AS version_no",
        *tracked,
        f"`{time}` AS valid_from",
        "following AS valid_to",
        "following IS NULL AS is_current",
    )


def _sequence_in_window(
    rows: DataFrame, key: str, time: str, value: Column
) -> DataFrame:
    key_window = Window.partitionBy(key).orderBy(time)
    return rows.withColumns(
        {
            "number": row_number().over(key_window),
            "previous": lag(value).over(key_window),
            "following": lead(value).over(key_window),
        }
    )


def _sequence_in_blocks(
    rows: DataFrame, key: str, time: str, value: Column, block_rows: int
) -> DataFrame:
    numbered = number_rows_within(rows, [key], [time], "number")
    return with_lag_and_lead(numbered, key, "number", value, block_rows)
