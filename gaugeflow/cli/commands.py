"""Shared helpers for CLI commands."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from dataclasses import asdict
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.sources.deployment import Deployment, Locations
from gaugeflow.sources.search_cluster import SearchCluster

PREVIEW_ROWS = 50


class Commands:
    """Subcommand registry. Each command's help is the first line of its handler's docstring."""

    def __init__(self, parser: ArgumentParser, locations: Locations) -> None:
        self._subparsers = parser.add_subparsers(required=True, metavar="command")
        self._defaults = asdict(locations)

    def add(
        self, name: str, handler: Callable[[Namespace], None], *locations: str
    ) -> ArgumentParser:
        """Add a command with one option per location, required unless set by the deployment."""
        command = self._subparsers.add_parser(
            name, help=summary(handler), description=summary(handler)
        )
        command.set_defaults(run=handler, **self._defaults)
        for location in locations:
            required = not self._defaults.get(location)
            command.add_argument(f"--{location}", required=required, metavar="LOCATION")
        return command


def add_optional_locations(command: ArgumentParser, *locations: str) -> None:
    for location in locations:
        command.add_argument(f"--{location}", metavar="LOCATION")


def add_lake_locations(command: ArgumentParser) -> ArgumentParser:
    command.add_argument("--lake", metavar="LOCATION", help="a lake at a path")
    command.add_argument(
        "--table", help="or a lake in a catalog: [catalog.]namespace.table"
    )
    command.add_argument(
        "--warehouse", metavar="LOCATION", help="folder of the catalog's tables"
    )
    return command


def add_prefix_option(command: ArgumentParser) -> None:
    command.add_argument(
        "--prefix", help="start of the index names (default: %(default)s)"
    )


def add_cluster_options(command: ArgumentParser) -> None:
    command.add_argument("--user")
    command.add_argument("--password-file", type=Path)
    command.add_argument("--ca-file", type=Path, help="PEM certificates to trust")
    command.add_argument("--connections", type=int, default=SearchCluster.connections)


def deployment(arguments: Namespace) -> Deployment:
    """Build the deployment from its config file, with CLI options taking precedence."""
    locations = Locations(
        **{name: getattr(arguments, name) for name in Locations.names()}
    )
    return Deployment(session(), locations)


def search_cluster(arguments: Namespace) -> SearchCluster:
    return SearchCluster(
        arguments.cluster,
        arguments.user,
        (
            arguments.password_file.read_text().rstrip("\n")
            if arguments.password_file
            else ""
        ),
        arguments.ca_file.read_text() if arguments.ca_file else None,
        arguments.connections,
    )


def write_or_show(df: DataFrame, output_path: str | None = None) -> None:
    """Write ``df`` as Parquet to a new directory, or show a preview if no path is given."""
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(PREVIEW_ROWS, truncate=60)


def summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def session() -> SparkSession:
    """Get or create the Spark session, with cleanup of unreferenced checkpoints enabled."""
    conf = {"spark.cleaner.referenceTracking.cleanCheckpoints": "true"}
    return SparkSession.builder.config(map=conf).getOrCreate()
