"""Streaming jobs that ingest whole files into the latest-price table and product star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, expr, inline_outer, sort_array, struct

from mazorca.incremental import products
from mazorca.incremental.merge import MergedTable
from mazorca.sources.landing import Source
from mazorca.sources.price_sheets import QUOTE_PRECEDENCE, weekly_quotes
from mazorca.storage.tables import Draft, Output, TableStore
from mazorca.streaming.inbox import StreamJob, replayed_tables, stepwise_job

PRICE_BOARD = "price_board"


def price_board(quotes: DataFrame) -> DataFrame:
    """Return one row per sender and grade, with the prices for its two latest weeks.

    Each series has only a few quotes per calendar week. The ``quotes`` column retains the two
    selected quotes and their lineage, which is all the state needed to merge two results.
    """
    quote = struct("week_start", *QUOTE_PRECEDENCE, "valor_fob")
    series = quotes.groupBy("sender_id", "id_grado").agg(
        sort_array(collect_list(quote), asc=False).alias("ranked")
    )
    is_first_in_week = (
        "(quote, index) -> NOT quote.week_start <=> get(ranked, index - 1).week_start"
    )
    latest = series.withColumn(
        "quotes", expr(f"slice(filter(ranked, {is_first_in_week}), 1, 2)")
    )
    return latest.selectExpr(
        "sender_id",
        "id_grado",
        "quotes[0].week_start AS week_start",
        "quotes[0].valor_fob AS valor_fob",
        "quotes[0].file_id AS file_id",
        "get(quotes, 1).week_start AS previous_week",
        "get(quotes, 1).valor_fob AS previous_price",
        "quotes[0].valor_fob / get(quotes, 1).valor_fob AS change_factor",
        "quotes",
    )


def price_board_job(price_files: DataFrame, store: TableStore) -> StreamJob:
    """Build the job that upserts the latest prices into ``price_board``.

    A late-arriving file may correct a price but never overwrites a newer week.
    """

    def merge_latest_prices(prices: DataFrame) -> DataFrame:
        return price_board(
            prices.select("sender_id", "id_grado", inline_outer("quotes"))
        )

    key_columns = ("sender_id", "id_grado")
    target_table = MergedTable(
        PRICE_BOARD, key_columns, key_columns, merge_latest_prices
    )

    def upsert_batch(draft: Draft, batch: DataFrame) -> None:
        target_table.merge(draft, price_board(weekly_quotes(batch)))

    return stepwise_job(price_files, store, PRICE_BOARD, upsert_batch)


def products_star_job(product_files: DataFrame, store: TableStore) -> StreamJob:
    """Build the job that loads product files incrementally, keeping surrogate keys stable."""
    return stepwise_job(
        product_files, store, products.FACTS, products.add_product_files
    )


def stream_latest_prices(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Replay the price files as a stream and return the latest price per sender and grade."""
    store = replayed_tables(spark, source, "price_files", price_board_job, output)
    return store.read(PRICE_BOARD).drop("quotes")


def stream_product_star(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Replay the product files as a stream and return facts joined to the product dimension."""
    store = replayed_tables(spark, source, "product_files", products_star_job, output)
    facts_with_lineage = store.read(products.FACTS).join(
        store.read(products.ORIGINS), "id_exportacion"
    )
    enriched_facts = facts_with_lineage.join(
        store.read(products.PRODUCTS), "producto_id", "left"
    )
    return enriched_facts.selectExpr(
        "file_id",
        "line_no",
        "anio",
        "producto_id",
        "nombre_producto",
        "categoria",
        "peso_toneladas",
        "valor_fob_miles_usd",
    )
