"""Partitioning helpers that ensure enough parallelism for high fan-out transformations."""

from __future__ import annotations

from pyspark.sql import DataFrame


def get_task_count(scan_df: DataFrame) -> int:
    """Return the larger of a file scan's partition count and the default parallelism."""
    return max(
        scan_df.rdd.getNumPartitions(),
        scan_df.sparkSession.sparkContext.defaultParallelism,
    )


def ensure_min_parallelism(scan_df: DataFrame, key: str) -> DataFrame:
    """Repartition a file scan by a unique key if it has fewer partitions than there are cores.

    Parsing files or tokenizing names costs far more per byte than input split sizes assume.
    A scan with so few partitions is cheap to shuffle; a larger one is returned unchanged.
    """
    parallelism = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df.repartition(parallelism, key)
        if scan_df.rdd.getNumPartitions() < parallelism
        else scan_df
    )
