"""Helpers for declaring CLI commands, and the job context passed to them."""

import argparse
import json
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillmark.errors import TillmarkError
from tillmark.functions import utc
from tillmark.operators.changes import Windows, parse_windows
from tillmark.plans.catalog import TRACKS, Model, Track
from tillmark.plans.snapshot import CatalogSources, Snapshot, as_snapshot
from tillmark.session import session_builder
from tillmark.sources.schemas import MUTABLE_SOURCES
from tillmark.sources.warehouse import Warehouse

EXIT_FAILURE = 1

TRACKS_BY_NAME = {track.lookup.name: track for track in TRACKS}
SOURCES_BY_NAME = {source.name: source for source in MUTABLE_SOURCES}

Argument = tuple[tuple[str, ...], dict[str, Any]]


class JobContext:
    """The parsed ``options`` and the resources they refer to. The Spark session is created lazily."""

    def __init__(self, options: argparse.Namespace):
        self.options = options

    @cached_property
    def spark(self) -> SparkSession:
        settings = dict(setting.partition("=")[::2] for setting in self.options.conf)
        return (
            SparkSession.getActiveSession()
            or session_builder().config(map=settings).getOrCreate()
        )

    @cached_property
    def warehouse(self) -> Warehouse:
        if not self.options.warehouse:
            raise TillmarkError("this command needs --warehouse")
        return Warehouse(
            self.spark,
            self.options.warehouse,
            self.options.target,
            self.options.publish,
        )

    @cached_property
    def source_location(self) -> str:
        if self.options.source_schema:
            raise TillmarkError(
                "this command writes the sources, and those of --source-schema are only ever read"
            )
        return self.options.sources or self.warehouse.layer_path("sources")

    @cached_property
    def sources(self) -> CatalogSources | str:
        if not self.options.source_schema:
            return self.source_location
        catalog, _, schema = self.options.source_schema.rpartition(".")
        return CatalogSources(catalog or self.spark.catalog.currentCatalog(), schema)

    @cached_property
    def snapshot(self) -> Snapshot:
        return as_snapshot(self.spark, self.sources)

    @cached_property
    def run_time(self) -> datetime:
        return self.options.run_time or utc.now()

    @property
    def track(self) -> Track:
        return TRACKS_BY_NAME[self.options.lookup]

    def stored(self, model: Model) -> DataFrame:
        return model.table(self.warehouse).read()

    def emit(self, df: DataFrame) -> None:
        """Write the DataFrame to ``--output`` if set; otherwise print up to ``--rows`` rows."""
        if self.options.output:
            df.write.parquet(self.options.output)
        else:
            df.show(self.options.rows, truncate=False)


@dataclass(frozen=True)
class Command:
    """A CLI subcommand. ``run`` returns an exit code, or None on success, and its docstring is the help text."""

    name: str
    arguments: tuple[Argument, ...]
    run: Callable[[JobContext], int | None]

    @property
    def summary(self) -> str:
        return get_docstring_summary(self.run)


def get_docstring_summary(function: Callable) -> str:
    """Return the first line of a function's docstring."""
    return function.__doc__.partition("\n")[0]


def command(
    name: str, *arguments: Argument
) -> Callable[[Callable[[JobContext], int | None]], Command]:
    return lambda run: Command(name, arguments, run)


def argument(*flags: str, **kwargs: Any) -> Argument:
    """Capture the arguments for a later call to ``ArgumentParser.add_argument``."""
    return flags, kwargs


def _windows(text: str) -> Windows:
    try:
        return parse_windows(dict(json.loads(text)))
    except (TillmarkError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


RUN_TIME = argument(
    "--run-time",
    type=utc.instant,
    metavar="TIME",
    help="the run's clock, in UTC (default: now)",
)
WINDOWS = argument(
    "--windows",
    type=_windows,
    metavar="JSON",
    help='{"sales_watermark_start": TIME, "sales_watermark_end": TIME, ...}',
)
LOOKUP = argument(
    "--lookup",
    choices=TRACKS_BY_NAME,
    default="customer",
    help="whose tables (default: customer)",
)
OUTPUT = (
    argument(
        "--rows", type=int, default=50, help="how many rows to print (default: 50)"
    ),
    argument(
        "--output",
        metavar="PATH",
        help="write all rows to this new Parquet folder instead",
    ),
)
