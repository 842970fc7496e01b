"""Commands for the predefined queries, which require a data folder but no warehouse."""

from tillmark.cli.command import (
    OUTPUT,
    JobContext,
    argument,
    command,
    get_docstring_summary,
)
from tillmark.queries.index import QUERIES


@command("list-queries")
def list_queries(job: JobContext) -> None:
    """List the predefined queries and their descriptions."""
    for name, function in QUERIES.items():
        print(f"{name:35}{get_docstring_summary(function)}")


@command(
    "query",
    argument(
        "name",
        choices=QUERIES,
        metavar="name",
        help="one of those that list-queries shows",
    ),
    argument(
        "folder", help="holds the sources, their deliveries and the inherited state"
    ),
    *OUTPUT,
)
def query(job: JobContext) -> None:
    """Run a ready-made query. The tables that it stores go to a new folder below spark.checkpoint.dir."""
    job.emit(QUERIES[job.options.name](job.spark, job.options.folder))


COMMANDS = (list_queries, query)
