"""Commands for inspecting, comparing and maintaining stored tables."""

from pyspark.sql import DataFrame

from tillmark.cli.command import EXIT_FAILURE, OUTPUT, JobContext, argument, command
from tillmark.operators.compare import diff_profiles, diff_rows
from tillmark.plans.relations import register_all_temp_views
from tillmark.sources.scratch import Scratch
from tillmark.sources.tables import Table

_OUTPUT_PATH_HELP = "a stored table, or a folder of Parquet files"


@command("sql", argument("statement"), *OUTPUT)
def sql(job: JobContext) -> None:
    """Run a Spark SQL statement with every source and model registered as a view. Use DESCRIBE for column details."""
    register_all_temp_views(job.snapshot, job.warehouse)
    job.emit(job.spark.sql(job.options.statement))


@command(
    "compare",
    argument("left", help=_OUTPUT_PATH_HELP),
    argument("right", help=_OUTPUT_PATH_HELP),
    argument("--key", help="the column by which rows match (default: the first)"),
    argument(
        "--sum",
        nargs="+",
        default=(),
        metavar="COLUMN",
        help="columns whose totals to compare",
    ),
    argument(
        "--ignore",
        nargs="+",
        default=(),
        metavar="COLUMN",
        help="columns that may differ, such as load times",
    ),
    *OUTPUT,
)
def compare(job: JobContext) -> int | None:
    """Compare two outputs by profile metrics and row by row. Fails if they differ."""
    options = job.options
    left_df = _read_output(job, options.left)
    right_df = _read_output(job, options.right)
    join_key = options.key or left_df.columns[0]
    with Scratch(job.spark, "compare") as scratch:
        metrics_df = scratch.save(
            diff_profiles(left_df, right_df, join_key, options.sum, options.ignore)
        )
        diff_df = scratch.save(diff_rows(left_df, right_df, join_key, options.ignore))
        metrics_df.orderBy("is_equal", "metric").show(
            metrics_df.count(), truncate=False
        )
        job.emit(diff_df)
        return (
            None
            if diff_df.isEmpty() and metrics_df.filter("NOT is_equal").isEmpty()
            else EXIT_FAILURE
        )


@command("compact", argument("table", help="the path of a stored table"))
def compact(job: JobContext) -> None:
    """Compact a table into large files and print the path of the resulting Parquet data."""
    print(Table(job.spark, job.options.table).compact())


@command("unused-folders", argument("table", help="the path of a stored table"))
def unused_folders(job: JobContext) -> None:
    """List the data folders that a table no longer needs. They are safe to delete when no job is using the table."""
    for path in Table(job.spark, job.options.table).unused_folders():
        print(path)


def _read_output(job: JobContext, path: str) -> DataFrame:
    table = Table(job.spark, path)
    return table.read() if table.exists() else job.spark.read.parquet(path)


COMMANDS = (sql, compare, compact, unused_folders)
