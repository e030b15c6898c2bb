"""Load price files incrementally by upserting weekly quotes or replacing a sender's whole year."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, struct

from mazorca.incremental.batches import apply_labelled, apply_unseen
from mazorca.incremental.merge import MergedTable
from mazorca.operators.versions import get_latest_per_key
from mazorca.scratch import stage
from mazorca.sources.landing import Source, read_deliveries
from mazorca.sources.price_sheets import QUOTE_KEY, QUOTE_PRECEDENCE, weekly_quotes
from mazorca.storage.ledger import Ledger
from mazorca.storage.tables import Draft, Output, TableStore, open_store

QUOTES = "weekly_quotes"
YEARLY_PRICES = "yearly_prices"


def winning_quotes(quotes: DataFrame) -> DataFrame:
    """Return the most recently delivered quote for each sender, grade and week."""
    return get_latest_per_key(quotes, QUOTE_KEY, QUOTE_PRECEDENCE)


def get_latest_editions(quotes: DataFrame) -> DataFrame:
    """Return the quotes from the latest file that has prices for each sender and year."""
    # Quotes are deduplicated first, so a window partition has at most 53 weeks of three grades.
    file_version = struct("received_at", "file_id")
    latest_version = F.max(file_version).over(Window.partitionBy("sender_id", "anio"))
    flagged_quotes = winning_quotes(quotes).withColumn(
        "is_newest", file_version == latest_version
    )
    return flagged_quotes.filter("is_newest").drop("is_newest")


def merge_quotes(draft: Draft, price_files: DataFrame) -> None:
    """Upsert price files into ``weekly_quotes``. Blank or invalid cells never overwrite a price."""
    # Each input file covers one sender and year, so with this sort order it touches ~1 data file.
    quotes_table = MergedTable(QUOTES, QUOTE_KEY, ("anio", "sender_id"), winning_quotes)
    quotes_table.merge(draft, weekly_quotes(price_files))


def replace_editions(draft: Draft, price_files: DataFrame) -> None:
    """Overwrite each sender's year in ``yearly_prices``, unless the incoming file is older.

    Only the affected year partitions are rewritten, and other senders' rows are preserved.
    """
    if not draft.has(YEARLY_PRICES):
        draft.replace(
            YEARLY_PRICES, get_latest_editions(weekly_quotes(price_files)), "anio"
        )
        return
    quotes = stage(weekly_quotes(price_files))
    join_keys = ["sender_id", "anio"]
    batch_keys = stage(quotes.select(*join_keys).distinct())
    years = [year for (year,) in batch_keys.select("anio").distinct().collect()]
    existing = draft.read(YEARLY_PRICES).filter(col("anio").isin(years))
    latest = get_latest_editions(
        quotes.unionByName(existing.join(batch_keys, join_keys, "left_semi"))
    )
    unchanged = existing.join(batch_keys, join_keys, "left_anti")
    draft.replace_partitions(YEARLY_PRICES, latest.unionByName(unchanged), "anio")


def apply_quotes(store: TableStore, price_files: DataFrame, label: str) -> None:
    """Apply ``merge_quotes`` exactly once per batch label."""
    apply_labelled(store, merge_quotes, price_files, label)


def apply_editions(store: TableStore, price_files: DataFrame, label: str) -> None:
    """Apply ``replace_editions`` exactly once per batch label."""
    apply_labelled(store, replace_editions, price_files, label)


def upsert_weekly_prices(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    cutoffs: Sequence[date] = (date(2025, 1, 15),),
) -> DataFrame:
    """Upsert unprocessed price files and return the current quote per sender, grade and week."""
    store = open_store(spark, output)
    files = read_deliveries(spark, source, "price_files")
    apply_unseen(store, Ledger(QUOTES), merge_quotes, files, cutoffs)
    return store.read(QUOTES).selectExpr(
        *QUOTE_KEY, "anio", "semana", "valor_fob", "file_id"
    )


def replace_price_years(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    cutoffs: Sequence[date] = (date(2025, 1, 15),),
) -> DataFrame:
    """Load new price files as full-year snapshots and summarize the latest per sender and year."""
    store = open_store(spark, output)
    files = read_deliveries(spark, source, "price_files")
    apply_unseen(store, Ledger(YEARLY_PRICES), replace_editions, files, cutoffs)
    prices_by_file = store.read(YEARLY_PRICES).groupBy("sender_id", "anio", "file_id")
    return prices_by_file.agg(
        count("*").alias("n_quotes"),
        F.min("semana").alias("first_week"),
        F.max("semana").alias("last_week"),
        avg("valor_fob").alias("mean_price"),
    )
