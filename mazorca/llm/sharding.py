"""Deterministic shuffling of a table into shards balanced by row count.

Rows are numbered in a given sort order, and a keyed Feistel permutation maps each row number to a
shuffled position. The shard and slot are derived from that position by integer division. This
avoids sorting by a random key, and the permutation can be inverted to look up the row in a slot.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    monotonically_increasing_id,
    struct,
    to_json,
    xxhash64,
)

from mazorca.llm.tasks import prepare_workers
from mazorca.llm.words import mix64
from mazorca.operators.ordering import number_rows
from mazorca.scratch import stage

_FEISTEL_ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudo-random permutation of ``0 .. size - 1`` that needs no lookup table.

    The network's domain is rounded up to a power of four. Out-of-range outputs are fed back through
    the network until they are below ``size`` (cycle walking; Black and Rogaway, 2002), which takes
    fewer than four iterations on average.
    """

    size: int
    seed: int = 0

    def forward(self, indices: np.ndarray) -> np.ndarray:
        """Map each index to its permuted position."""
        return self._walk(indices, range(_FEISTEL_ROUNDS))

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Map each permuted position back to its original index."""
        return self._walk(positions, range(_FEISTEL_ROUNDS)[::-1])

    def _walk(self, indices: np.ndarray, rounds: range) -> np.ndarray:
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only 0 to {self.size - 1} can be permuted")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = self._network(values[pending], rounds)
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)

    def _network(self, values: np.ndarray, rounds: range) -> np.ndarray:
        half_bits = ((self.size - 1).bit_length() + 1) // 2
        mask = (1 << half_bits) - 1
        left, right = values >> half_bits, values & mask
        for round_idx in rounds:
            left, right = right, left ^ (
                mix64(right, self.seed * _FEISTEL_ROUNDS + round_idx) & mask
            )
        return right << half_bits | left


def assign_shards(
    df: DataFrame,
    n_shards: int,
    order_by: Sequence[Column | str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` columns, with contiguous slots within each shard.

    Shard sizes differ by at most one row. The result depends on the data, ``order_by`` and
    ``seed``, not on partitioning. Nulls sort first. Ties are broken by a hash of the full row, and
    duplicate rows each get their own slot. With fewer rows than shards, the last shards are empty.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    packed = df.select(struct(*order_by).alias("order"), struct("*").alias("row"))
    # Order among duplicates is irrelevant. A unique ID spreads them across tasks to avoid skew.
    tiebreakers = {
        "content": xxhash64(to_json("row")),
        "copy": monotonically_increasing_id(),
    }
    numbered = number_rows(
        stage(packed.withColumns(tiebreakers)), ["order", *tiebreakers], "number"
    )

    permutation = FeistelPermutation(numbered.count(), seed)
    prepare_workers(df.sparkSession)

    @arrow_udf("long")
    def permute_row_numbers(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(row_numbers.to_numpy() - 1))

    passthrough_cols = (
        name for name in df.columns if name.lower() not in ("shard", "slot")
    )
    return numbered.withColumn("place", permute_row_numbers("number")).select(
        *(col("row")[name].alias(name) for name in passthrough_cols),
        expr(f"int(place % {n_shards}) AS shard"),
        expr(f"place div {n_shards} AS slot"),
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new directory, partitioned by shard.

    Reading a shard's Parquet files in filename order yields its rows in slot order. Large shards
    are written by multiple tasks.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
