"""Command-line interface. Exits with 0 on success, 1 if a job or check failed, and 2 on a usage error."""

import argparse
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from tillmark import __version__
from tillmark.cli import builds, inspection, loads, queries, reports, streams, workflow
from tillmark.cli.command import EXIT_FAILURE, JobContext
from tillmark.errors import TillmarkError, first_line

_MODULES = (loads, builds, workflow, streams, reports, inspection, queries)
COMMANDS = tuple(command for module in _MODULES for command in module.COMMANDS)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillmark", description="Incremental sales enrichment on Spark."
    )
    parser.add_argument("--version", action="version", version=__version__)
    parser.add_argument(
        "--warehouse",
        metavar="PATH",
        help="the folder that holds the layers of all targets",
    )
    parser.add_argument(
        "--target",
        default="dev",
        help="the environment, which prefixes the layers (default: dev)",
    )
    source_group = parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--sources",
        metavar="PATH",
        help="the source tables (default: the layer <target>_sources)",
    )
    source_group.add_argument(
        "--source-schema",
        metavar="[CATALOG.]SCHEMA",
        help="read the sources by name instead",
    )
    parser.add_argument(
        "--publish",
        action="store_true",
        help="declare what is written as <target>_<layer>.<name>",
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.name, help=command.summary, description=command.run.__doc__
        )
        subparser.set_defaults(command=command)
        for flags, kwargs in command.arguments:
            subparser.add_argument(*flags, **kwargs)
    return parser
