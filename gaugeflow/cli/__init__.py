"""Command-line interface for streaming jobs, maintenance, search and reports.

Cluster settings come from spark-submit. A log location is a directory or kafka://host:port/topic.
"""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from gaugeflow.cli import products, reports, streams, upkeep
from gaugeflow.cli.commands import Commands
from gaugeflow.sources.deployment import Locations


def main(argv: Sequence[str] | None = None) -> None:
    base_parser = ArgumentParser(add_help=False, allow_abbrev=False)
    base_parser.add_argument(
        "--deployment", metavar="FILE", help="TOML file with default locations"
    )
    base_parser.add_argument(
        "--log-level", choices=["DEBUG", "INFO", "WARNING"], default="INFO"
    )
    base_options, _ = base_parser.parse_known_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gaugeflow").setLevel(base_options.log_level)

    parser = ArgumentParser(
        "gaugeflow", description=__doc__, parents=[base_parser], allow_abbrev=False
    )
    locations = (
        Locations.load(base_options.deployment)
        if base_options.deployment
        else Locations()
    )
    commands = Commands(parser, locations)
    for group in (streams, upkeep, products, reports):
        group.add_commands(commands)
    arguments = parser.parse_args(argv)
    arguments.run(arguments)
