"""Load unprocessed deliveries into the warehouse incrementally, preserving existing keys."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mazorca.functions.text import extract_key_number, format_prefixed_key
from mazorca.incremental.batches import received_before
from mazorca.operators.dimensions import look_up_key
from mazorca.operators.joins import join_null_safe
from mazorca.operators.ordering import number_rows
from mazorca.plans import model
from mazorca.plans.stars import GENERATED_DIMENSIONS
from mazorca.plans.warehouse import (
    JOBS,
    Job,
    compute_control_totals,
    read_job_inputs,
    write_star,
)
from mazorca.scratch import staging_scope
from mazorca.session import run_concurrently, in_background
from mazorca.sources.landing import Source, require_inputs
from mazorca.storage.catalog import Database, open_database
from mazorca.storage.ledger import drop_ledger_columns
from mazorca.storage.tables import Draft


def extend_stars(
    database: Database,
    source: Source,
    jobs: Sequence[Job] = JOBS,
    until: date | None = None,
) -> None:
    """Load unprocessed deliveries of any age, optionally limited to those before ``until``.

    Star schemas are loaded concurrently and committed one at a time, each atomically. Having no
    files or facts is not an error, and a star schema that does not exist yet is created.
    """
    require_inputs(
        database.spark, source, [name for job in jobs for name in job.inputs]
    )
    database.require_replaceable(table.name for job in jobs for table in job.tables)
    load_tasks = (partial(_extend_star, database, source, job, until) for job in jobs)
    with in_background(database.spark, *load_tasks) as futures:
        for future in futures:
            future.result().publish()
    database.register()


def append_star(draft: Draft, star: model.Star, compact: bool = False) -> None:
    """Append a star schema built only from new deliveries to the existing one.

    Existing dimension members keep their keys. New members and facts continue the key sequence,
    preserving their relative order. With ``compact``, small recent fact appends may be compacted.
    """
    if not any(draft.has(table.name) for table in star):
        write_star(draft, star)
        return
    (fact_table,) = (table for table in star if table.dimensions)
    facts = star[fact_table]
    tasks = (
        partial(_append_new_members, draft, table, star[table])
        for table in fact_table.dimensions
    )
    run_concurrently(facts.sparkSession, *tasks)

    generated_dims = [
        table for table in fact_table.dimensions if table in GENERATED_DIMENSIONS
    ]
    for table in generated_dims:
        batch_dim = star[table].withColumnRenamed(table.key, "provisional")
        attributes = GENERATED_DIMENSIONS[table].attributes
        key_mapping = look_up_key(
            batch_dim, draft.read(table.name), attributes, table.key
        )
        renamed = facts.withColumnRenamed(table.key, "provisional")
        rekeyed = renamed.join(
            key_mapping.select("provisional", table.key), "provisional", "left"
        )
        facts = rekeyed.drop("provisional")
    if generated_dims:
        facts = facts.withColumn(
            fact_table.key, col(fact_table.key) + draft.read(fact_table.name).count()
        )
    if not star[fact_table].isEmpty():
        append = draft.append_compactly if compact else draft.append
        append(fact_table.name, fact_table.bind(facts.select(*fact_table.columns)))


def extend_warehouse(
    spark: SparkSession,
    source: Source,
    database: Database | str | None = None,
    cutoffs: Sequence[date] = (date(2025, 1, 1),),
) -> DataFrame:
    """Load the warehouse up to each cutoff, then up to date; return control totals for each load.

    A final load replays all inputs to show that nothing was missed or is loaded twice.
    """
    database = open_database(spark, database)
    control_totals = []
    for load_no, until in enumerate([*sorted(cutoffs), None, None], start=1):
        extend_stars(database, source, until=until)
        control_totals.append(
            compute_control_totals(database).selectExpr(f"{load_no} AS load_no", "*")
        )
    return reduce(DataFrame.union, control_totals)


def _extend_star(
    database: Database, source: Source, job: Job, until: date | None
) -> Draft:
    draft = database.store.draft()
    with staging_scope(database.spark):
        *lookups, incoming = read_job_inputs(database.spark, source, job)
        new_rows = job.ledger.unseen(
            draft, _filter_delivered_before(incoming, until) if until else incoming
        )
        has_new_rows = not new_rows.isEmpty()
        if has_new_rows or lookups or not draft.has(job.fact.name):
            append_star(
                draft, job.build(*lookups, drop_ledger_columns(new_rows), guarded=False)
            )
        if has_new_rows:
            job.ledger.record(draft, new_rows)
    return draft


def _filter_delivered_before(df: DataFrame, cutoff: date) -> DataFrame:
    if "received_at" in df.columns:
        return df.filter(received_before(cutoff))
    # Production reports have no arrival timestamp, so filter on the reporting year instead.
    earlier_file_ids = df.filter(col("anio") < cutoff.year).select("file_id").distinct()
    return df.join(earlier_file_ids, "file_id", "left_semi")


def _append_new_members(draft: Draft, table: model.Table, offered: DataFrame) -> None:
    if not draft.has(table.name):
        write_star(draft, {table: offered})
        return
    existing = draft.read(table.name)
    if table in GENERATED_DIMENSIONS:
        prefix, attributes = GENERATED_DIMENSIONS[table]
        unmatched = join_null_safe(
            offered, existing.select(*attributes), attributes, "left_anti"
        )
        numbered = number_rows(unmatched, [extract_key_number(table.key)], "member_no")
        key = format_prefixed_key(prefix, col("member_no") + existing.count())
        new_members = table.bind(
            numbered.withColumn(table.key, key).select(*table.columns)
        )
    else:
        new_members = table.bind(offered).exceptAll(existing)
    if not new_members.isEmpty():
        draft.append_compactly(table.name, new_members)
