"""Load star schemas into a database: one job or all four, with support for resuming failed runs."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, length, lit

from mazorca.functions.numbers import sum_or_zero
from mazorca.functions.text import extract_key_number
from mazorca.operators.columns import create_literal_table
from mazorca.operators.dimensions import look_up_label
from mazorca.plans import model, stars
from mazorca.scratch import staging_scope
from mazorca.session import run_concurrently, in_background
from mazorca.sources.landing import Source, read_deliveries, read_input, require_inputs
from mazorca.sources.product_sheets import DEFAULT_RULES, ProductRules
from mazorca.storage.catalog import Database, open_database
from mazorca.storage.ledger import Ledger, drop_ledger_columns
from mazorca.storage.tables import Draft, MissingTableError

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Job:
    """A job that loads one star schema.

    ``build`` takes the named inputs in order: any lookup tables, then the deliveries.
    ``companions`` are metadata tables for the stored facts, which a full load invalidates.
    """

    name: str
    inputs: tuple[str, ...]
    build: Callable[..., model.Star]
    fact: model.Table
    control_measure: str
    companions: tuple[str, ...] = ()

    @property
    def tables(self) -> tuple[model.Table, ...]:
        """The dimension and fact tables written exclusively by this job."""
        return (*self.fact.dimensions, self.fact)

    @property
    def ledger(self) -> Ledger:
        """The ledger that tracks the deliveries loaded into this star schema."""
        return Ledger(self.fact.name)


PRODUCTS = Job(
    "products",
    ("product_files",),
    stars.products_star,
    model.FACT_PRODUCTS,
    "valor_fob_miles_usd",
    (model.PRODUCT_LINEAGE_TABLE,),
)
COUNTRIES = Job(
    "countries",
    ("country_list", "period_list", "export_rows"),
    stars.countries_star,
    model.FACT_COUNTRIES,
    "fob_usd_miles",
)
PRICES = Job(
    "prices", ("price_files",), stars.prices_star, model.FACT_PRICES, "valor_fob"
)
PRODUCTION = Job(
    "production",
    ("production_lines",),
    stars.production_star,
    model.FACT_PRODUCTION,
    "produccion_tm",
)
JOBS = (PRODUCTS, COUNTRIES, PRICES, PRODUCTION)
TABLES = tuple(table for job in JOBS for table in job.tables)


def run_jobs(
    database: Database,
    source: Source,
    jobs: Sequence[Job] = JOBS,
    run_id: str | None = None,
) -> None:
    """Overwrite the tables of each job. Missing inputs fail before anything is written.

    Star schemas are built concurrently but published in order, each one atomically. The first
    job that fails stops the run, leaving its tables and those of later jobs unchanged.
    Retrying with the same ``run_id`` skips the jobs that this run has already published.
    """
    applied = database.store.manifest().applied
    pending = [job for job in jobs if _job_label(run_id, job) not in applied]
    require_inputs(
        database.spark, source, [name for job in pending for name in job.inputs]
    )
    database.require_replaceable(table.name for job in pending for table in job.tables)

    attempt = _record_attempt(database, run_id) if run_id else 1
    build_tasks = (partial(_load_star_schema, database, source, job) for job in pending)
    with in_background(database.spark, *build_tasks) as futures:
        draft_futures = dict(zip(pending, futures, strict=True))
        for job in jobs:
            if job in draft_futures:
                draft_futures[job].result().publish(
                    _job_label(run_id, job), attempt=attempt
                )
            else:
                log.info("skipping %s: run %s has already loaded it", job.name, run_id)
            database.register(table.name for table in job.tables)


def require_tables(database: Database) -> None:
    """Raise ``MissingTableError`` for the first warehouse table that has not been loaded."""
    stored_tables = database.store.manifest().tables
    for table in TABLES:
        if table.name not in stored_tables:
            raise MissingTableError(
                f"table {table.name} is missing from database {database.name}"
            )


def read_job_inputs(spark: SparkSession, source: Source, job: Job) -> list[DataFrame]:
    """Read a job's inputs concurrently. The last input includes the ledger columns."""
    *lookup_names, delivery_name = job.inputs
    reads = [partial(read_input, spark, source, name) for name in lookup_names]
    return run_concurrently(
        spark, *reads, partial(read_deliveries, spark, source, delivery_name)
    )


def write_star(draft: Draft, star: model.Star) -> None:
    """Overwrite the tables of a star schema concurrently, with their declared types and keys."""

    def write_table(table: model.Table) -> None:
        draft.replace(table.name, table.bind(star[table]), properties=table.properties)

    run_concurrently(draft.spark, *(partial(write_table, table) for table in star))


def read_table_or_empty(database: Database, table: model.Table) -> DataFrame:
    """Read a table, or return an empty DataFrame with its schema if it was never written."""
    draft = database.store.draft()
    if draft.has(table.name):
        return draft.read(table.name)
    return create_literal_table(database.spark, [], table.ddl)


def read_denormalized_facts(database: Database, fact: model.Table) -> DataFrame:
    """Read a fact table and left join its dimension attributes on their surrogate keys."""
    df = read_table_or_empty(database, fact)
    columns = fact.columns
    for dimension in fact.dimensions:
        df = df.join(read_table_or_empty(database, dimension), dimension.key, "left")
        columns += dimension.columns[1:]
    return df.selectExpr(*columns)


def count_table_rows(database: Database, jobs: Sequence[Job] = JOBS) -> DataFrame:
    """Return the stored row count of each table written by the given jobs."""
    counts = (
        read_table_or_empty(database, table).selectExpr(
            f"'{job.name}' AS job",
            f"'{table.name}' AS table_name",
            "count(*) AS n_rows",
        )
        for job in jobs
        for table in job.tables
    )
    return reduce(DataFrame.union, counts)


def compute_control_totals(database: Database) -> DataFrame:
    """Compute control totals for all eleven stored tables, for reconciling two warehouses.

    Each table reports ``n_rows``, the sum of an amount, and that sum weighted by the numeric part
    of the row's key. The amount is the control measure for facts and the length of the first
    non-key string column for dimensions.
    """

    def read_amounts(job: Job, table: model.Table) -> DataFrame:
        df = read_table_or_empty(database, table)
        string_columns = (
            column for column, dtype in df.dtypes[1:] if dtype == "string"
        )
        amount = (
            col(job.control_measure)
            if table is job.fact
            else length(next(string_columns))
        )
        table_name = lit(table.name).alias("table_name")
        return df.select(
            table_name,
            amount.cast("double").alias("amount"),
            extract_key_number(table.key),
        )

    amounts = reduce(
        DataFrame.union,
        (read_amounts(job, table) for job in JOBS for table in job.tables),
    )
    grouped = amounts.toDF("table_name", "amount", "number").groupBy("table_name")
    totals = grouped.agg(
        count("*").alias("n_rows"),
        F.sum("amount").alias("control_total"),
        expr("sum(amount * number) AS id_weighted_total"),
    )
    tables = create_literal_table(
        database.spark, [(table.name,) for table in TABLES], "table_name string"
    )
    return tables.join(totals, "table_name", "left").fillna(0)


def run_report(database: Database, run_id: str) -> DataFrame:
    """Report each fact table's control totals and the run attempt that published it."""
    applied = database.store.manifest().applied
    reports = (
        read_table_or_empty(database, job.fact).agg(
            lit(job.fact.name).alias("table_name"),
            lit(applied.get(_job_label(run_id, job), {}).get("attempt"))
            .cast("int")
            .alias("attempt"),
            count("*").alias("n_rows"),
            count_distinct(job.fact.key).alias("n_ids"),
            sum_or_zero(job.control_measure).alias("control_total"),
        )
        for job in JOBS
    )
    return reduce(DataFrame.union, reports)


def loaded_database(
    spark: SparkSession,
    source: Source,
    database: Database | str | None = None,
    jobs: Sequence[Job] = JOBS,
) -> Database:
    """Run the jobs against the given or named database, or a new one, and return it."""
    database = open_database(spark, database)
    run_jobs(database, source, jobs)
    return database


def load_warehouse(
    spark: SparkSession,
    source: Source,
    database: Database | str | None = None,
    job: str | None = None,
) -> DataFrame:
    """Load all four star schemas, or the one named by ``job``, and return row counts per table."""
    jobs = [candidate for candidate in JOBS if job in (None, candidate.name)]
    if not jobs:
        raise ValueError(
            f"unknown job {job}; choose from {', '.join(j.name for j in JOBS)}"
        )
    return count_table_rows(loaded_database(spark, source, database, jobs), jobs)


def load_products_star(
    spark: SparkSession,
    source: Source,
    database: Database | str | None = None,
    rules: ProductRules = DEFAULT_RULES,
) -> DataFrame:
    """Load yearly exports by product, and return the stored facts with product attributes."""
    job = replace(PRODUCTS, build=partial(stars.products_star, rules=rules))
    return read_denormalized_facts(
        loaded_database(spark, source, database, [job]), job.fact
    )


def load_countries_star(
    spark: SparkSession, source: Source, database: Database | str | None = None
) -> DataFrame:
    """Load exports by destination, and return the stored facts with country and month names."""
    loaded_db = loaded_database(spark, source, database, [COUNTRIES])
    facts = read_table_or_empty(loaded_db, COUNTRIES.fact)
    for dimension in COUNTRIES.fact.dimensions:
        facts = look_up_label(
            facts, read_table_or_empty(loaded_db, dimension), *dimension.columns
        )
    return facts.selectExpr(*COUNTRIES.fact.columns, "nombre_pais", "descripcion")


def load_prices_star(
    spark: SparkSession, source: Source, database: Database | str | None = None
) -> DataFrame:
    """Load weekly prices, and return the stored facts with period and grade attributes."""
    return read_denormalized_facts(
        loaded_database(spark, source, database, [PRICES]), PRICES.fact
    )


def load_production_star(
    spark: SparkSession, source: Source, database: Database | str | None = None
) -> DataFrame:
    """Load farm production, and return the stored facts with location and crop type attributes."""
    return read_denormalized_facts(
        loaded_database(spark, source, database, [PRODUCTION]), PRODUCTION.fact
    )


def _load_star_schema(database: Database, source: Source, job: Job) -> Draft:
    spark = database.spark
    draft = database.store.draft()
    with staging_scope(spark):
        *lookups, deliveries = read_job_inputs(spark, source, job)
        if star := job.build(*lookups, drop_ledger_columns(deliveries)):
            reset_ledger = partial(job.ledger.restart, draft, deliveries)
            run_concurrently(spark, partial(write_star, draft, star), reset_ledger)
            for name in job.companions:
                draft.clear(name)
    if log.isEnabledFor(logging.INFO):
        for table in star:
            log.info(
                "%s: %d rows in %s",
                job.name,
                draft.read(table.name).count(),
                table.name,
            )
    return draft


def _record_attempt(database: Database, run_id: str) -> int:
    label = f"run {run_id}"
    attempt = database.store.manifest().applied.get(label, {}).get("attempt", 0) + 1
    database.store.draft().publish(label, attempt=attempt)
    return attempt


def _job_label(run_id: str | None, job: Job) -> str | None:
    return f"run {run_id}: {job.name}" if run_id else None
