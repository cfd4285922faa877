"""Command-line interface: ``python -m feedhouse --warehouse FOLDER COMMAND``. Can be run from any scheduler."""

from __future__ import annotations

import argparse
import json
import logging
import os
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import functions as F

from feedhouse.plans import lifecycle, reports
from feedhouse.plans.extract import extract
from feedhouse.plans.feeds import FEEDS, Feed, get_feed
from feedhouse.plans.ingest import ingest
from feedhouse.session import build_session
from feedhouse.sources.datasets import has_table
from feedhouse.sources.http import HttpOptions
from feedhouse.sources.jdbc import Database
from feedhouse.sources.statements import run_sql
from feedhouse.streaming.coins import COIN_DAILY_VIEW, DAILY_PARTIAL_AGGREGATES
from feedhouse.warehouse import ledger
from feedhouse.warehouse.store import Warehouse
from feedhouse.warehouse.tables import RAW_PAGES, STANDARD_TABLES, get_backing_table
from feedhouse.warehouse.views import publish_views

Command = Callable[[Warehouse, argparse.Namespace], None]

_TABLES = {table.name: table for table in STANDARD_TABLES}
_REPORTS = {"market": reports.market_report, "library": reports.library_report}


def _parse_text_assignment(argument: str) -> tuple[str, str]:
    name, separator, value = argument.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{argument!r} is not NAME=VALUE")
    return name, value


def _parse_json_assignment(argument: str) -> tuple[str, Any]:
    """Parse NAME=VALUE, decoding the value as JSON and falling back to the raw string."""
    name, value = _parse_text_assignment(argument)
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _require_env_var(name: str) -> str:
    if name not in os.environ:
        raise argparse.ArgumentTypeError(f"the environment has no variable {name}")
    return os.environ[name]


def _resolve_feed(
    name: str,
    assignments: Sequence[tuple[str, Any]],
    target_store: Warehouse | Database,
) -> Feed:
    """Return a feed with overrides applied. ``target`` can name any table in the warehouse or database."""
    overrides = dict(assignments)
    if "target" in overrides or isinstance(target_store, Database):
        overrides["target"] = target_store.definition(
            str(overrides.get("target", FEEDS[name].target.label))
        )
    return get_feed(name, **overrides)


def _run_init(warehouse: Warehouse, arguments: argparse.Namespace) -> None:
    lifecycle.create_tables(warehouse)
    if arguments.data:
        available_tables = [
            table
            for table in STANDARD_TABLES
            if has_table(warehouse.spark, arguments.data, table.name)
        ]
        empty_tables = [
            table
            for table in available_tables
            if warehouse.table(get_backing_table(table)).is_empty()
        ]
        lifecycle.import_tables(warehouse, arguments.data, empty_tables)
    publish_views(warehouse)
    lifecycle.get_table_inventory(
        warehouse, (table.label for table in STANDARD_TABLES)
    ).show(truncate=False)


def _run_extract(warehouse: Warehouse, arguments: argparse.Namespace) -> None:
    options = HttpOptions(arguments.api_key, dict(arguments.header))
    for feed in arguments.feeds:
        print(
            f"{feed.name}: landed {extract(warehouse, feed, arguments.base_url, options)} pages"
        )


def _run_ingest(warehouse: Warehouse, arguments: argparse.Namespace) -> None:
    pages = warehouse.table(RAW_PAGES).read()
    ingest(
        warehouse,
        pages,
        *arguments.feeds,
        retry_failed=arguments.retry_failed,
        database=arguments.database,
    )
    runs = ledger.entries(warehouse).filter(
        F.col("job_name").isin([feed.name for feed in arguments.feeds])
    )
    totals = runs.groupBy("job_name", "status").agg(
        F.count("*").alias("runs"), F.sum("records_loaded").alias("loaded")
    )
    totals.orderBy("job_name", "status").show(truncate=False)


def _run_refresh(warehouse: Warehouse, arguments: argparse.Namespace) -> None:
    print(f"added {lifecycle.daily_refresh(warehouse, since=arguments.since)} facts")


def _run_report(warehouse: Warehouse, arguments: argparse.Namespace) -> None:
    write_report = _REPORTS[arguments.report]
    summary = write_report(
        lambda name: lifecycle.read_current_rows(warehouse, _TABLES[name]),
        arguments.folder,
    )
    summary.show(truncate=False, vertical=True)


def _run_query(warehouse: Warehouse, arguments: argparse.Namespace) -> None:
    # Register the tables, since each process starts with an empty catalog when there is no metastore.
    for table in warehouse.definitions():
        warehouse.table(table)
    publish_views(warehouse, find_hot_coins=False)
    if warehouse.exists(DAILY_PARTIAL_AGGREGATES.label):
        COIN_DAILY_VIEW.publish(warehouse)
    run_sql(warehouse.spark, arguments.statement, dict(arguments.param)).show(
        arguments.rows, truncate=False
    )


def _add_key_value_option(
    parser: argparse.ArgumentParser, flag: str, help_text: str, as_json: bool = True
) -> None:
    converter = _parse_json_assignment if as_json else _parse_text_assignment
    parser.add_argument(
        flag,
        type=converter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=help_text,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="feedhouse", description="Turn paginated JSON feeds into a warehouse."
    )
    parser.add_argument(
        "--warehouse", required=True, help="the warehouse's root folder"
    )
    parser.add_argument(
        "--prefix", default="", help="prefix of the warehouse's catalog databases"
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of the environment"
    )
    parser.set_defaults(feeds=(), jdbc_url=None)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Command, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(run=handler)
        return subparser

    init_parser = add_command(
        "init",
        _run_init,
        "create the tables, the calendar and the views, and find the hot coins",
    )
    init_parser.add_argument(
        "--data",
        help="folder of <table>.parquet files to import into tables that are still empty",
    )

    extract_parser = add_command(
        "extract", _run_extract, "fetch feeds and land their pages"
    )
    extract_parser.add_argument("feeds", nargs="+", choices=FEEDS)
    extract_parser.add_argument("--base-url", required=True)
    extract_parser.add_argument(
        "--api-key-variable",
        dest="api_key",
        type=_require_env_var,
        metavar="NAME",
        help="the environment variable that holds the bearer token",
    )
    _add_key_value_option(extract_parser, "--header", "a request header", as_json=False)
    _add_key_value_option(extract_parser, "--set", "override a parameter of the feed")

    ingest_parser = add_command("ingest", _run_ingest, "load landed pages into staging")
    ingest_parser.add_argument("feeds", nargs="+", choices=FEEDS)
    ingest_parser.add_argument(
        "--retry-failed",
        action="store_true",
        help="also take up the runs that failed before",
    )
    ingest_parser.add_argument(
        "--jdbc-url-variable",
        dest="jdbc_url",
        type=_require_env_var,
        metavar="NAME",
        help="the environment variable with the URL of a database that holds the targets",
    )
    _add_key_value_option(ingest_parser, "--set", "override a parameter of the feeds")

    refresh_parser = add_command(
        "refresh",
        _run_refresh,
        "ingest the coin feeds, then bring the dimension and the facts up to date",
    )
    refresh_parser.add_argument(
        "--since",
        type=_parse_timestamp,
        help="take only snapshots staged since this ISO date or time",
    )

    report_parser = add_command(
        "report", _run_report, "write the tables of an analysis to a new folder"
    )
    report_parser.add_argument("report", choices=_REPORTS)
    report_parser.add_argument("folder")

    sql_parser = add_command(
        "sql", _run_query, "run Spark SQL over the tables and views"
    )
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to print"
    )
    _add_key_value_option(
        sql_parser, "--param", "the value of a :name in the statement"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    warehouse = Warehouse(
        build_session(arguments.master), arguments.warehouse, arguments.prefix
    )
    arguments.database = (
        Database(warehouse.spark, arguments.jdbc_url) if arguments.jdbc_url else None
    )
    try:
        arguments.feeds = [
            _resolve_feed(name, arguments.set, arguments.database or warehouse)
            for name in arguments.feeds
        ]
    except (TypeError, ValueError) as error:
        parser.error(str(error))
    arguments.run(warehouse, arguments)
