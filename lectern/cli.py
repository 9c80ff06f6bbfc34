"""Command-line interface to load a warehouse, run its daily job, and run built-in queries."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame

from lectern import catalog
from lectern.plans import backfill, corrections, daily, ingest, publish, transfers
from lectern.session import build_session
from lectern.sources.crm import CrmExport
from lectern.sources.database import Database
from lectern.sources.layout import CORE_TABLES, RAW_ENROLLMENTS, RAW_USERS
from lectern.sources.warehouse import Warehouse
from lectern.streaming import jobs, runner

STREAM_JOBS: dict[str, Callable[[ingest.Dimensions, date], runner.StreamJob]] = {
    "feed": lambda *_: jobs.feed_job(),
    "registration": lambda *_: jobs.registration_job(),
    "payments": lambda dimensions, _: jobs.payments_job(
        dimensions.courses, dimensions.calendar
    ),
    "statuses": lambda *_: jobs.statuses_job(),
    "funnel": lambda dimensions, _: jobs.funnel_job(dimensions.sources),
    "retention": lambda *_: jobs.retention_job(),
    "quick_enrollments": lambda *_: jobs.quick_enrollments_job(),
    "sessions": lambda *_: jobs.sessions_job(),
    "lapsed_trials": lambda _, day: jobs.lapsed_trials_job(day),
}
LOAD_OPTIONS = ("staged", "clear_since", "clear_all")


def _build_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(options.master), options.warehouse)


def _build_database(options: argparse.Namespace) -> Database:
    properties = (
        json.loads(options.properties.read_text()) if options.properties else {}
    )
    load_options = {
        name: value for name, value in vars(options).items() if name in LOAD_OPTIONS
    }
    return Database(
        build_session(options.master), options.url, properties, **load_options
    )


def _write_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def list_queries(_: argparse.Namespace) -> None:
    """List the built-in queries with their descriptions."""
    for area in catalog.AREAS:
        print(f"{area}:")
        for name, query in catalog.queries(area).items():
            print(f"  {name:<32} {inspect.getdoc(query).splitlines()[0]}")


def run_query(options: argparse.Namespace) -> None:
    """Run a built-in query on a CRM export."""
    _write_or_show(
        catalog.queries()[options.name](build_session(options.master), options.data),
        options,
    )


def run_sql(options: argparse.Namespace) -> None:
    """Run Spark SQL on the warehouse's core tables, such as raw_users and cdm_payments."""
    warehouse = _build_warehouse(options)
    warehouse.create_views(CORE_TABLES)
    _write_or_show(warehouse.spark.sql(options.statement), options)


def export_database(options: argparse.Namespace) -> None:
    """Write a database's raw and dimension tables to a new directory as a CRM export."""
    transfers.export_crm(_build_database(options), options.data, options.day)


def import_export(options: argparse.Namespace) -> None:
    """Load a CRM export into a new warehouse, or replace only the dimensions of an existing one."""
    warehouse = _build_warehouse(options)
    crm = CrmExport(warehouse.spark, options.data)
    if not options.dimensions_only:
        if RAW_USERS.name in warehouse.snapshot().folders:
            raise SystemExit(
                f"{warehouse.root} already has raw tables; use --dimensions-only"
            )
        ingest.import_history(warehouse, crm.users, crm.enrollments)
    ingest.import_dimensions(warehouse, crm)


def refresh(options: argparse.Namespace) -> None:
    """Run the daily job for one day and show the control totals. The job is idempotent."""
    warehouse = _build_warehouse(options)
    batches = (
        ingest.Batches.of(CrmExport(warehouse.spark, options.data))
        if options.data
        else None
    )
    database = _build_database(options) if options.url else None
    daily.refresh_warehouse(
        warehouse.spark, warehouse.root, options.day, batches, database=database
    )
    daily.control_totals(warehouse).show()


def pull(options: argparse.Namespace) -> None:
    """Incrementally load new days from a database's raw tables into the warehouse."""
    transfers.pull_new_days(
        _build_warehouse(options), _build_database(options), options.day
    )


def backfill_days(options: argparse.Namespace) -> None:
    """Backfill the batches for missed days before the run date, and update all marts."""
    warehouse = _build_warehouse(options)
    backfill.backfill(
        warehouse,
        ingest.Batches.of(CrmExport(warehouse.spark, options.data)),
        options.day,
    )
    daily.control_totals(warehouse).show()


def catch_up(options: argparse.Namespace) -> None:
    """Publish the stored payments mart for each unpublished run date in a range."""
    publish.catch_up_payments(
        _build_warehouse(options), options.first, options.last
    ).orderBy("as_of").show()


def repair(options: argparse.Namespace) -> None:
    """Update the marts with late-arriving sign-ups and payments that the daily loads skipped."""
    warehouse = _build_warehouse(options)
    calendar, courses, _ = ingest.stored_dimensions(warehouse)
    signups = corrections.repair_registration(warehouse, warehouse.read(RAW_USERS))
    payments = corrections.repair_payments(
        warehouse, warehouse.read(RAW_ENROLLMENTS), courses, calendar
    )
    print(
        f"repaired {signups.count()} registration cells and {payments.count()} payment cells"
    )


def mirror(options: argparse.Namespace) -> None:
    """Copy the serving tables into existing database tables with the same names."""
    publish.mirror_serving_tables(
        _build_warehouse(options), _build_database(options), options.day
    )


def stream(options: argparse.Namespace) -> None:
    """Start or resume a streaming job on the files that land in an inbox directory."""
    warehouse = _build_warehouse(options)
    job = STREAM_JOBS[options.job](ingest.stored_dimensions(warehouse), options.day)
    runner.start(warehouse, job, options.inbox, options.every).awaitTermination()


def list_unused(options: argparse.Namespace) -> None:
    """List warehouse directories that no table references, for cleanup by a retention policy."""
    for folder in _build_warehouse(options).unused_folders():
        print(folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lectern", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    shared_arguments = {
        "--warehouse": {"required": True, "help": "the warehouse folder"},
        "--data": {"required": True, "help": "the folder of the CRM export"},
        "--day": {"required": True, "type": date.fromisoformat, "help": "the run day"},
        "--output": {
            "help": "a new folder for the result; without it, its first rows are shown"
        },
        "--url": {"required": True, "help": "the JDBC URL"},
        "--properties": {
            "type": Path,
            "help": "a JSON file of JDBC connection properties",
        },
        "--no-staging": {
            "dest": "staged",
            "action": "store_false",
            "help": "load the database without transactions or staging tables",
        },
        "--clear-since": {
            "default": Database.clear_since,
            "help": "the statement that deletes a window",
        },
        "--clear-all": {
            "default": Database.clear_all,
            "help": "the statement that empties a table",
        },
    }
    load_flags = ("--properties", "--no-staging", "--clear-since", "--clear-all")

    def add_command(
        name: str, action: Callable, *flags: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for flag in flags:
            subparser.add_argument(flag, **shared_arguments[flag])
        return subparser

    add_command("list", list_queries)
    query_parser = add_command("query", run_query, "--data", "--output")
    query_parser.add_argument("name", choices=catalog.queries(), metavar="NAME")
    add_command("sql", run_sql, "--warehouse", "--output").add_argument("statement")

    add_command("export", export_database, "--url", "--properties", "--data", "--day")
    import_parser = add_command("import", import_export, "--warehouse", "--data")
    import_parser.add_argument(
        "--dimensions-only",
        action="store_true",
        help="leave the raw tables as they are",
    )

    refresh_parser = add_command(
        "refresh", refresh, "--warehouse", "--day", *load_flags
    )
    refresh_parser.add_argument(
        "--url", help="the JDBC URL of a database to deliver the serving tables to"
    )
    refresh_parser.add_argument(
        "--data",
        help="the export with the waiting batches; without it none is ingested",
    )
    catch_up_parser = add_command("catch-up", catch_up, "--warehouse")
    catch_up_parser.add_argument(
        "--first", required=True, type=date.fromisoformat, help="the first run day"
    )
    catch_up_parser.add_argument(
        "--last", required=True, type=date.fromisoformat, help="the last run day"
    )
    add_command("repair", repair, "--warehouse")
    add_command("mirror", mirror, "--warehouse", "--url", "--day", *load_flags)
    add_command("pull", pull, "--warehouse", "--url", "--properties", "--day")
    add_command("backfill", backfill_days, "--warehouse", "--data", "--day")

    stream_parser = add_command("stream", stream, "--warehouse", "--day")
    stream_parser.add_argument("job", choices=STREAM_JOBS)
    stream_parser.add_argument(
        "--inbox", required=True, help="a folder with one subfolder per input"
    )
    stream_parser.add_argument(
        "--every",
        help="an interval such as '5 minutes'; without it, stop when caught up",
    )

    add_command("unused", list_unused, "--warehouse")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    options.action(options)
