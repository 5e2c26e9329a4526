"""Read-only commands: predefined queries, SQL and search."""

import re
from argparse import ArgumentParser, Namespace
from datetime import UTC, date, datetime

from gaugeflow.catalogue import discover_queries
from gaugeflow.cli.commands import (
    Commands,
    add_lake_locations,
    add_optional_locations,
    deployment,
    write_or_show,
    session,
    summary,
)
from gaugeflow.plans.dates import REPORT_DATE_CONF
from gaugeflow.plans.search import hits
from gaugeflow.schemas import READING_COLUMNS
from gaugeflow.sources.files import Folder
from gaugeflow.streaming.followers import STREAMING_VIEWS

FLEET_VIEWS = (
    "raw_messages",
    "reading_messages",
    "telemetry",
    "index_docs",
    "device_settings",
    "fault_labels",
    "variable_ranges",
)


def add_commands(commands: Commands) -> None:
    commands.add("list", list_queries)

    command = commands.add("query", run_query)
    command.add_argument("name", choices=discover_queries(), metavar="name")
    command.add_argument(
        "snapshot", nargs="?", help="folder to read instead of the deployment"
    )
    command.add_argument("--date", type=date.fromisoformat, help="to look back from")
    _add_output_option(command)

    command = commands.add("sql", run_sql)
    command.add_argument(
        "statement", help=f"views: {', '.join([*FLEET_VIEWS, *STREAMING_VIEWS])}"
    )
    add_optional_locations(add_lake_locations(command), "indexes", "outputs")
    _add_output_option(command)

    command = commands.add("search", search, "indexes")
    command.add_argument("--pattern", default="*", help="of the index names")
    command.add_argument(
        "--term", nargs=2, action="append", default=[], metavar=("FIELD", "TEXT")
    )
    command.add_argument("--since", type=datetime.fromisoformat)
    command.add_argument("--before", type=datetime.fromisoformat)
    command.add_argument("--at-least", type=float)
    command.add_argument("--below", type=float)
    command.add_argument("--limit", type=int, default=50)
    _add_output_option(command)


def list_queries(arguments: Namespace) -> None:
    """List the predefined queries."""
    for name, query in discover_queries().items():
        print(f"{name:30}{summary(query)}")


def run_query(arguments: Namespace) -> None:
    """Run a predefined query on the deployment as of today, or on a snapshot directory."""
    location = arguments.snapshot or arguments.deployment
    if not location:
        raise SystemExit("give a snapshot folder or --deployment")
    spark = session()
    if arguments.date or not arguments.snapshot:
        spark.conf.set(
            REPORT_DATE_CONF, str(arguments.date or datetime.now(UTC).date())
        )
    write_or_show(discover_queries()[arguments.name](spark, location), arguments.output)


def run_sql(arguments: Namespace) -> None:
    """Run Spark SQL on the deployment's tables and streaming views."""
    sources = deployment(arguments)
    sql_tokens = set(re.findall(r"\w+", arguments.statement.lower()))
    for name in sql_tokens.intersection(FLEET_VIEWS):
        getattr(sources, name)().createOrReplaceTempView(name)
    if arguments.outputs:
        available_views = Folder(sources.spark, arguments.outputs).matching("*")
        for name in sql_tokens.intersection(STREAMING_VIEWS, available_views):
            view = STREAMING_VIEWS[name](sources, f"{arguments.outputs}/{name}")
            view.result().createOrReplaceTempView(name)
    write_or_show(sources.spark.sql(arguments.statement), arguments.output)


def search(arguments: Namespace) -> None:
    """Search the daily indexes with exact-term and range filters, newest first."""
    ranges = {
        "event_time": (arguments.since, arguments.before),
        "double_val": (arguments.at_least, arguments.below),
    }
    range_filters = {
        field: bounds for field, bounds in ranges.items() if bounds != (None, None)
    }
    docs_df = deployment(arguments).index_docs()
    terms = dict(arguments.term)
    hits_df = hits.search(
        docs_df,
        arguments.pattern,
        terms,
        range_filters,
        arguments.limit,
        shown=READING_COLUMNS,
    )
    write_or_show(hits_df, arguments.output)


def _add_output_option(command: ArgumentParser) -> None:
    command.add_argument(
        "--output", help="new folder for the result, instead of showing its start"
    )
