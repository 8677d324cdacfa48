"""The command line: one command per job, for a scheduler or a person to run."""

import argparse
import inspect
import logging
import tomllib
from collections.abc import Sequence
from datetime import UTC, date, datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook.models.books import Books
from tillbook.plans import assurance, entities, publishing, queries, views
from tillbook.registry import QUERIES
from tillbook.session import create_session
from tillbook.settings import Settings
from tillbook.sources.raw import RawTables
from tillbook.sources.storage import store_table
from tillbook.streaming import (
    duplicate_charges,
    failures,
    fx_rates,
    ledger,
    payment_methods,
    reports,
)

Arguments = argparse.Namespace

MAX_DISPLAY_ROWS = 50


def query(books: Books, args: Arguments) -> DataFrame:
    """Run one of the named queries."""
    result = QUERIES[args.name](books.spark, books)
    return store_table(result, args.output, args.name) if args.output else result


def sql(books: Books, args: Arguments) -> DataFrame:
    """Answer SQL on the views plans, subscriptions, events, status and ledger."""
    result = views.query_finance_views(books, args.text, args.region)
    return store_table(result, args.output, "answer") if args.output else result


def refresh_models(books: Books, args: Arguments) -> DataFrame:
    """Rebuild the five modelled tables."""
    return queries.finance_models_refresh(books.spark, books, args.target)


def build_entities(books: Books, args: Arguments) -> None:
    """Rebuild the flat tables of a configuration's entities and catalogue."""
    environment = entities.Environment.load(args.entities, args.environment)
    read = books.spark.table if args.from_catalog else books.raw.read_named
    entities.build_entities(books.spark, environment, read, args.target, args.only)
    if environment.catalog_tables and not args.only:
        entities.build_flat_catalog(environment, read, args.target)


def assurance_controls(books: Books, args: Arguments) -> DataFrame:
    """Run the eight revenue-assurance controls and add their exceptions to the history."""
    run_time = args.run_time or datetime.now(UTC)
    assurance.run_assurance_controls(books, args.target, run_time, args.reset)
    return assurance.describe_control_runs(books.spark, args.target).orderBy(
        "run_timestamp", "control", ascending=[False, True]
    )


def launch_checks(books: Books, args: Arguments) -> DataFrame:
    """Deliver the launch and billing checks by region."""
    return queries.launch_controls_run(books.spark, books, args.target).orderBy(
        "check_name", "region"
    )


def finance_reports(books: Books, args: Arguments) -> DataFrame:
    """Deliver the month's finance reports by region."""
    return queries.finance_reports_run(books.spark, books, args.target).orderBy(
        "report", "region"
    )


def ingest_reports(books: Books, args: Arguments) -> None:
    """Load a folder's CSV reports into a table; with a stage, read all files again."""
    files = (books.spark, args.folder, args.pattern)
    hints = StructType.fromDDL(args.types) if args.types else None
    if args.stage:
        reports.ingest_reports_staged(
            *files, args.stage, args.target, args.checkpoint, hints
        )
    else:
        reports.ingest_reports(*files, args.target, args.checkpoint, hints)


def load_fx_rates(books: Books, args: Arguments) -> None:
    """Write the rate files of new days and append them to the rate history."""
    payloads = books.raw.read("fx_payloads")
    source_name = books.settings.fx_source_name
    fx_rates.load_fx_rates(
        payloads, args.landing, args.target, args.checkpoint, source_name
    )


def publish(books: Books, args: Arguments) -> DataFrame:
    """Bring the feeds, models and control histories of a catalog database up to date."""
    run_time = args.run_time or datetime.now(UTC)
    publishing.publish_finance_catalog(
        books, args.reports, args.database, args.progress, run_time
    )
    return publishing.describe_catalog(books.spark, args.database).orderBy(
        "table_kind", "table_name"
    )


def stream(books: Books, args: Arguments) -> None:
    """Bring a table up to date with what has arrived, once or continuously."""
    jobs = {
        "ledger": partial(ledger.append_ledger, books),
        "duplicate-charges": partial(duplicate_charges.track_duplicate_charges, books),
        "failures": partial(failures.monitor_failures, books.raw),
        "payment-methods": partial(payment_methods.upsert_payment_methods, books.raw),
    }
    jobs[args.table](args.target, args.checkpoint, every=args.every).awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    """The options that all commands share, and each command's own."""
    top = argparse.ArgumentParser(prog="tillbook", description=__doc__)
    top.add_argument("--data", help="folder of the raw tables, each as <name>.parquet")
    top.add_argument(
        "--config", type=Path, help="TOML file with [sources] and [settings]"
    )
    top.add_argument(
        "--models", help="folder or table:<database> of stored models to use"
    )
    top.add_argument(
        "--as-of", type=date.fromisoformat, help="the day to take as today"
    )
    commands = top.add_subparsers(required=True, metavar="command")
    commands.add_parser("list", help="List the named queries.").set_defaults(run=None)

    def command(run, *positional: str) -> argparse.ArgumentParser:
        own = commands.add_parser(run.__name__.replace("_", "-"), help=run.__doc__)
        own.set_defaults(run=run)
        for name in positional:
            own.add_argument(name)
        return own

    own = command(query)
    own.add_argument("name", choices=QUERIES, metavar="name")
    own.add_argument("--output", help="folder in which to store the whole result")

    own = command(sql, "text")
    own.add_argument("--region", help="show the views for this region only")
    own.add_argument("--output", help="folder in which to store the whole result")

    command(refresh_models, "target")

    own = command(build_entities, "target")
    own.add_argument(
        "--entities", default=entities.DEFAULT_CONFIGURATION, help="TOML file"
    )
    own.add_argument("--environment", default=entities.DEFAULT_ENVIRONMENT)
    own.add_argument("--only", nargs="+", help="the entities to build")
    own.add_argument(
        "--from-catalog", action="store_true", help="table names are catalog tables"
    )

    own = command(assurance_controls, "target")
    own.add_argument(
        "--run-time", type=datetime.fromisoformat, help="give the same one to retry"
    )
    own.add_argument(
        "--reset", action="store_true", help="empty the history tables first"
    )

    command(launch_checks, "target")
    command(finance_reports, "target")

    own = command(ingest_reports, "folder", "pattern", "target", "checkpoint")
    own.add_argument("--stage", help="folder for the typed copy of all files")
    own.add_argument(
        "--types", help="types not to infer, such as 'Units int, Order_Ref string'"
    )

    command(load_fx_rates, "landing", "target", "checkpoint")

    own = command(publish, "reports", "database", "progress")
    own.add_argument(
        "--run-time", type=datetime.fromisoformat, help="give the same one to retry"
    )

    own = command(stream)
    own.add_argument(
        "table", choices=("ledger", "duplicate-charges", "failures", "payment-methods")
    )
    own.add_argument("target")
    own.add_argument("checkpoint")
    own.add_argument("--every", help="keep running at an interval such as '1 minute'")
    return top


def build_books_from_args(spark: SparkSession, args: Arguments) -> Books:
    """The books that the shared options describe. Options win over the configuration file."""
    config = tomllib.loads(args.config.read_text("utf-8")) if args.config else {}
    locations = dict(config.get("sources", {}))
    folder = locations.pop("folder", None)
    settings = Settings(as_of=datetime.now(UTC).date()).updated(
        config.get("settings", {})
    )
    if args.as_of:
        settings = settings.updated({"as_of": args.as_of})
    books = Books(RawTables(spark, args.data or folder, locations), settings)
    return books.stored_in(args.models) if args.models else books


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, and show the start of its result if it has one."""
    args = build_parser().parse_args(argv)
    if args.run is None:
        for name, function in QUERIES.items():
            print(f"{name:32}{inspect.getdoc(function)}")
        return
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    result = args.run(build_books_from_args(spark or create_session(), args), args)
    if result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=40)
