"""Command-line interface to load, extend, refresh and audit the warehouse, or run a job by name."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from mazorca import jobs
from mazorca.incremental.stars import extend_stars
from mazorca.plans import warehouse
from mazorca.quality.keys import audit_keys
from mazorca.reports.dashboards import refresh_reports, refresh_tiles, starter_queries
from mazorca.session import build_session
from mazorca.sources.landing import (
    EXPORT_LAYOUT,
    SCHEMAS,
    Source,
    SourceFiles,
    read_input,
)
from mazorca.sources.semicolon_files import SemicolonFiles
from mazorca.storage.catalog import Database


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, and print its result or write it to ``--output``."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in jobs.JOBS_BY_NAME.items():
            print(f"{name:32}{job.__doc__.splitlines()[0]}")
        return
    if spark is None:
        logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
        logging.getLogger("mazorca").setLevel(logging.INFO)
        spark = build_session()
    result = args.action(spark, args)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=60)


def _run_load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    database = Database(spark, args.database, args.location)
    warehouse.run_jobs(
        database, _build_source(args), _get_selected_jobs(args), args.run_id
    )
    return warehouse.count_table_rows(database, _get_selected_jobs(args))


def _run_extend(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    database = Database(spark, args.database, args.location)
    extend_stars(database, _build_source(args), _get_selected_jobs(args))
    return warehouse.count_table_rows(database, _get_selected_jobs(args))


def _run_check(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    file_statuses = SemicolonFiles(spark, args.paths, EXPORT_LAYOUT).verdicts
    return file_statuses.orderBy("n_records", "file_id").select(
        "file_path", "status", "n_records"
    )


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    database = Database(spark, args.database, args.location)
    source = (
        SourceFiles(saved_queries=args.saved_queries)
        if args.saved_queries
        else args.landed
    )
    queries = (
        read_input(spark, source, "saved_queries") if source else starter_queries(spark)
    )
    refresh_tiles(database, queries)
    return refresh_reports(database)


def _run_audit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return audit_keys(Database(spark, args.database, args.location))


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    Database(spark, args.database, args.location).register()
    return spark.sql(args.statement)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = jobs.JOBS_BY_NAME[args.name]
    destination_kwargs = {}
    parameters = inspect.signature(job).parameters
    database = Database(spark, args.database, args.location) if args.database else None
    if database and "database" in parameters:
        destination_kwargs = {"database": database}
    elif (database or args.store) and "output" in parameters:
        destination_kwargs = {"output": database.store if database else args.store}
    elif database or args.store or args.location:
        sink_params = {"database", "output"} & set(parameters)
        raise SystemExit(
            f"{args.name} {'needs --database' if sink_params else 'stores nothing'}"
        )
    return job(spark, _build_source(args), **destination_kwargs)


def _get_selected_jobs(args: argparse.Namespace) -> list[warehouse.Job]:
    return [job for job in warehouse.JOBS if not args.job or job.name in args.job]


def _build_source(args: argparse.Namespace) -> Source:
    files = {name: getattr(args, name) for name in SCHEMAS if getattr(args, name)}
    if bool(files) == bool(args.landed):
        raise SystemExit("give either --landed or the delivered files")
    sender_options = {
        "sender_id": args.sender_id,
        "sender_pattern": args.sender_pattern,
    }
    return args.landed or SourceFiles(**files, **sender_options)


def _build_parser() -> argparse.ArgumentParser:
    result = argparse.ArgumentParser(add_help=False)
    result.add_argument("--output", help="write the result to this new Parquet folder")
    result.add_argument(
        "--rows", type=int, default=40, help="else print this many of its rows"
    )

    source = argparse.ArgumentParser(add_help=False)
    source.add_argument(
        "--landed", metavar="FOLDER", help="read each input from <input>.parquet"
    )
    for name in SCHEMAS:
        source.add_argument(f"--{name.replace('_', '-')}", nargs="+", metavar="PATH")
    sender = source.add_mutually_exclusive_group()
    sender.add_argument(
        "--sender-id", type=int, default=0, help="who delivered all the files"
    )
    sender.add_argument(
        "--sender-pattern", help="a regex whose group finds the sender in a path"
    )

    job_filter = argparse.ArgumentParser(add_help=False)
    job_filter.add_argument(
        "--job", nargs="+", choices=[job.name for job in warehouse.JOBS]
    )

    database = argparse.ArgumentParser(add_help=False)
    database.add_argument("--database", default="cacao")
    database.add_argument(
        "--location", help="the database's folder, if not the session's default"
    )

    parser = argparse.ArgumentParser(prog="mazorca", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="name and describe all jobs")

    load_parents = [source, job_filter, database, result]
    load = commands.add_parser("load", parents=load_parents, help="load the stars")
    load.add_argument("--run-id", help="repeat a run's id to resume it after a failure")
    load.set_defaults(action=_run_load)

    extend = commands.add_parser(
        "extend", parents=load_parents, help="add unseen deliveries to them"
    )
    extend.set_defaults(action=_run_extend)

    check = commands.add_parser(
        "check", parents=[result], help="find unreadable export files"
    )
    check.add_argument("paths", nargs="+", metavar="PATH")
    check.set_defaults(action=_run_check)

    refresh = commands.add_parser(
        "refresh", parents=[database, result], help="refresh dashboards"
    )
    queries = refresh.add_mutually_exclusive_group()
    queries.add_argument(
        "--saved-queries", nargs="+", metavar="PATH", help="<dashboard>/<tile>.sql"
    )
    queries.add_argument(
        "--landed", metavar="FOLDER", help="the folder of saved_queries.parquet"
    )
    refresh.set_defaults(action=_run_refresh)

    audit = commands.add_parser(
        "audit", parents=[database, result], help="audit the stored keys"
    )
    audit.set_defaults(action=_run_audit)

    sql = commands.add_parser(
        "sql", parents=[database, result], help="query the stored tables"
    )
    sql.add_argument("statement")
    sql.set_defaults(action=_run_sql)

    run = commands.add_parser("run", parents=[source, result], help="run one job")
    run.add_argument("name", choices=jobs.JOBS_BY_NAME, metavar="name")
    destination = run.add_mutually_exclusive_group()
    destination.add_argument(
        "--store", metavar="FOLDER", help="keep the job's tables here"
    )
    destination.add_argument(
        "--database", help="or in this database, where SQL finds them"
    )
    run.add_argument(
        "--location", help="the database's folder, if not the session's default"
    )
    run.set_defaults(action=_run_job)
    return parser
