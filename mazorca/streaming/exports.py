"""Streaming jobs for export records: totals, deduplication, arrival rates and sessionization."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, window
from pyspark.sql.streaming import DataStreamWriter

from mazorca.functions.numbers import plain_number, sum_or_zero
from mazorca.incremental.merge import MergedTable
from mazorca.operators.dimensions import look_up_label
from mazorca.operators.partitions import get_task_count
from mazorca.plans.calendar import read_calendar
from mazorca.plans.stars import build_country_dimension
from mazorca.scratch import stage
from mazorca.sources.exports import VALUE, WEIGHT, export_facts
from mazorca.sources.landing import EXPORT_FILE_COLUMNS, Source, read_input
from mazorca.storage.tables import Draft, Output, TableStore, open_store
from mazorca.streaming.inbox import (
    StreamJob,
    batch_writer,
    replay,
    replayed_tables,
    stepwise_job,
)

MONTHLY_TOTALS = "monthly_totals"
ARRIVAL_WINDOWS = "arrival_windows"
DELIVERIES = "deliveries"
DISTINCT_RECORDS = "distinct_records"

WINDOW_DAYS = 7
DELIVERY_GAP = "30 minutes"

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Keep unbounded state on disk in RocksDB. Disable row counting, which costs a read per write.
_LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_RECORD_COLUMNS = ("sender_id", *EXPORT_FILE_COLUMNS)


def monthly_totals_job(
    records: DataFrame, store: TableStore, calendar: DataFrame, countries: DataFrame
) -> StreamJob:
    """Maintain ``monthly_totals`` by destination and month; undated facts have a null month.

    The state has one row per destination and month, regardless of the number of records.
    """
    facts_df = export_facts(records).join(calendar, "id_periodo", "left")
    totals_df = facts_df.groupBy("id_pais", "month_start").agg(
        count("*").alias("n_facts"),
        sum_or_zero(WEIGHT).alias(WEIGHT),
        sum_or_zero(VALUE).alias(VALUE),
        F.max("received_at").alias("last_received"),
    )
    columns = ["id_pais", "month_start", "nombre_pais", *totals_df.columns[2:]]

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        enriched_df = look_up_label(batch_df, countries, "id_pais", "nombre_pais")
        store.replace(MONTHLY_TOTALS, enriched_df.selectExpr(*columns))

    writer = batch_writer(totals_df, store, MONTHLY_TOTALS, write_batch).outputMode(
        "complete"
    )
    return _build_small_state_job(records.sparkSession, writer)


def distinct_records_job(
    records: DataFrame, folder: str, state_partitions: int
) -> StreamJob:
    """Deduplicate records and append them to the Parquet sink ``<folder>/records``.

    Duplicates can arrive arbitrarily late, so state is never evicted. Its partition count is fixed
    on the first run. Streaming deduplication has no map-side combine and would send all copies of
    a record to one task, so each Arrow batch is deduplicated first to reduce skew.
    """
    columns = list(_RECORD_COLUMNS)

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(columns, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    projected_df = records.select(*columns)
    distinct_df = projected_df.mapInArrow(
        deduplicate_batches, projected_df.schema
    ).dropDuplicates()
    writer = distinct_df.writeStream.format("parquet").options(
        path=f"{folder}/records", checkpointLocation=f"{folder}/_progress"
    )
    conf = {**_LARGE_STATE_CONF, _SHUFFLE_PARTITIONS_KEY: str(state_partitions)}
    return StreamJob(records.sparkSession, writer, conf)


def arrival_windows_job(records: DataFrame, store: TableStore) -> StreamJob:
    """Maintain ``arrival_windows``: volume and error counts over seven-day sliding windows.

    A window starts every midnight. The state has one row per day, rolled up into windows at write
    time, so each record is aggregated once rather than copied into seven windows.
    """
    parsed_df = records.withColumns(
        {name: plain_number(name) for name in ("peso", "fob")}
    )
    has_null_key = "id_exportacion IS NULL OR id_pais IS NULL OR id_periodo IS NULL"
    daily_df = parsed_df.groupBy(expr("date(received_at) AS day")).agg(
        count("*").alias("n_rows"),
        expr(f"count_if({has_null_key}) AS n_missing_key"),
        expr("count_if(peso IS NULL OR fob IS NULL) AS n_bad_measure"),
        sum_or_zero("fob").alias(VALUE),
    )

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        exploded_df = batch_df.selectExpr(
            "*", f"explode(sequence(0, {WINDOW_DAYS - 1})) AS days_back"
        )
        windows_df = exploded_df.groupBy(
            expr("date_sub(day, days_back) AS window_start")
        ).agg(*(F.sum(name).alias(name) for name in batch_df.columns[1:]))
        store.replace(ARRIVAL_WINDOWS, windows_df)

    writer = batch_writer(daily_df, store, ARRIVAL_WINDOWS, write_batch).outputMode(
        "complete"
    )
    return _build_small_state_job(records.sparkSession, writer)


def merge_deliveries(pieces: DataFrame) -> DataFrame:
    """Merge each sender's partial sessions that overlap or are at most ``DELIVERY_GAP`` apart."""
    sender_window = Window.partitionBy("sender_id").orderBy(
        "first_received", "last_received"
    )
    prior_rows = sender_window.rowsBetween(Window.unboundedPreceding, -1)
    session_end = F.max("last_received").over(prior_rows) + expr(
        f"INTERVAL {DELIVERY_GAP}"
    )
    numbered_df = pieces.withColumn(
        "starts_anew", col("first_received") > session_end
    ).withColumn("delivery_no", count_if("starts_anew").over(sender_window))
    merged_df = numbered_df.groupBy("sender_id", "delivery_no").agg(
        F.min("first_received").alias("first_received"),
        F.max("last_received").alias("last_received"),
        F.sum("n_rows").alias("n_rows"),
        F.sum(VALUE).alias(VALUE),
    )
    return merged_df.drop("delivery_no")


def deliveries_job(records: DataFrame, store: TableStore) -> StreamJob:
    """Maintain ``deliveries`` by sessionizing each sender's records on inactivity gaps.

    Spark's session windows would either need a watermark, which drops late records, or emit all
    sessions on every batch. Instead, each batch is pre-aggregated by sender and half hour, which
    leaves few rows even for the busiest sender, and then merged into the stored deliveries.
    The table is sorted by time, so a batch without late data touches only the newest files.
    """
    gap = f"INTERVAL {DELIVERY_GAP}"
    within_gap = f"""stored.first_received <= batch.last_received + {gap}
        AND batch.first_received <= stored.last_received + {gap}"""
    sort_columns = ("last_received", "sender_id")
    deliveries = MergedTable(
        DELIVERIES, ("sender_id",), sort_columns, merge_deliveries, within_gap
    )

    def merge_batch(draft: Draft, batch_df: DataFrame) -> None:
        windowed_df = batch_df.groupBy(
            "sender_id", window("received_at", DELIVERY_GAP)
        ).agg(
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
            count("*").alias("n_rows"),
            sum_or_zero(VALUE).alias(VALUE),
        )
        deliveries.merge(draft, merge_deliveries(windowed_df))

    parsed_df = records.select(
        "sender_id", "received_at", plain_number("fob").alias(VALUE)
    )
    return stepwise_job(parsed_df, store, DELIVERIES, merge_batch)


def stream_export_totals(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Replay export records as a stream and return totals by destination and month."""
    calendar = stage(read_calendar(spark, source))
    countries = build_country_dimension(read_input(spark, source, "country_list"))
    job = partial(monthly_totals_job, calendar=calendar, countries=countries)
    return replayed_tables(spark, source, "export_rows", job, output).read(
        MONTHLY_TOTALS
    )


def stream_distinct_exports(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Replay export records as a stream and return them without duplicates or resends."""
    n_tasks = get_task_count(read_input(spark, source, "export_rows"))

    def replay_into(folder: str) -> None:
        job = partial(distinct_records_job, folder=folder, state_partitions=n_tasks)
        replay(spark, source, "export_rows", job)

    folder = open_store(spark, output).replace_folder(DISTINCT_RECORDS, replay_into)
    return spark.read.parquet(f"{folder}/records")


def stream_arrival_windows(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Replay export records as a stream and return seven-day volume and error counts."""
    store = replayed_tables(spark, source, "export_rows", arrival_windows_job, output)
    return store.read(ARRIVAL_WINDOWS)


def stream_delivery_sessions(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Replay export records as a stream and return the delivery sessions."""
    return replayed_tables(spark, source, "export_rows", deliveries_job, output).read(
        DELIVERIES
    )


def _build_small_state_job(spark: SparkSession, writer: DataStreamWriter) -> StreamJob:
    # Every state partition writes files on every batch. This state is bounded by the calendar
    # and the country list, so use fewer partitions than for the input records.
    n_partitions = max(2, int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)) // 64)
    return StreamJob(spark, writer, {_SHUFFLE_PARTITIONS_KEY: str(n_partitions)})
