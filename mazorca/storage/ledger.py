"""Track what each table has ingested, in a ledger committed atomically with the table.

Files are tracked per delivery. Export records are tracked individually by hash, because they have
no unique key and may be added to a delivery that was already loaded.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from mazorca.operators.ordering import BLOCK_ROWS
from mazorca.scratch import stage
from mazorca.sources.landing import DELIVERY, RECORD_HASH
from mazorca.storage.tables import Draft


@dataclass(frozen=True)
class Ledger:
    """Ingestion ledger for one table. Methods expect DataFrames from ``read_deliveries``."""

    table: str

    @property
    def name(self) -> str:
        """The name of the ledger table."""
        return f"_ledger_{self.table}"

    def restart(self, draft: Draft, df: DataFrame) -> None:
        """Reset the ledger so that only these rows are marked as ingested."""
        draft.replace(self.name, _distinct_deliveries(df))

    def record(self, draft: Draft, df: DataFrame) -> None:
        """Append ledger entries marking these rows as ingested."""
        draft.append_compactly(self.name, _distinct_deliveries(df))

    def unseen(self, draft: Draft, df: DataFrame) -> DataFrame:
        """Return rows not yet ingested, including duplicates in excess of the recorded count."""
        if not draft.has(self.name):
            return df
        seen_df = draft.read(self.name)
        if RECORD_HASH not in df.columns:
            return stage(df.join(seen_df, DELIVERY, "left_anti").select(*df.columns))

        # Most deliveries are unchanged, so compare checksums to avoid shuffling their records.
        changed_df = stage(
            _delivery_checksums(df)
            .subtract(_delivery_checksums(seen_df))
            .select(DELIVERY)
        )
        counts_df = (
            df.join(changed_df, DELIVERY).groupBy(*df.columns).agg(expr("count(*) n"))
        )
        seen_counts_df = (
            seen_df.join(changed_df, DELIVERY)
            .groupBy(*seen_df.columns)
            .agg(expr("count(*) n_seen"))
        )
        count_diff_df = counts_df.join(
            seen_counts_df, seen_df.columns, "left"
        ).withColumn("n", expr("n - coalesce(n_seen, 0)"))
        return stage(
            _replicate_rows(count_diff_df.filter("n > 0"), "n").select(*df.columns)
        )


def drop_ledger_columns(df: DataFrame) -> DataFrame:
    """Drop the columns used only by the ledger."""
    return df.drop(DELIVERY, RECORD_HASH)


def _distinct_deliveries(df: DataFrame) -> DataFrame:
    if RECORD_HASH in df.columns:
        return df.select(DELIVERY, RECORD_HASH)
    return df.select(DELIVERY).distinct()


def _delivery_checksums(df: DataFrame) -> DataFrame:
    return df.groupBy(DELIVERY).agg(
        count("*"), F.sum(col(RECORD_HASH).cast("decimal(20)"))
    )


def _replicate_rows(df: DataFrame, count_col: str) -> DataFrame:
    # Explode in two steps to avoid building one huge array for a heavily duplicated record.
    blocks_df = df.selectExpr(
        "*", f"explode(sequence(1, {count_col}, {BLOCK_ROWS})) AS first_copy"
    )
    block_end = f"least(first_copy + {BLOCK_ROWS - 1}, {count_col})"
    return blocks_df.hint("rebalance").selectExpr(
        "*", f"explode(sequence(first_copy, {block_end}))"
    )
