"""Commands for running streaming queries over landing folders."""

from pyspark.sql import DataFrame

from tillmark.cli.command import LOOKUP, SOURCES_BY_NAME, JobContext, argument, command
from tillmark.sources.schemas import CUSTOMER, SALES, Source
from tillmark.streaming import extracts, merges, parking, screening, totals
from tillmark.streaming.runner import stream_updates

_SOURCE = argument(
    "--source", choices=SOURCES_BY_NAME, default=SALES.name, help="default: sales"
)
_STREAM_ARGUMENTS = (
    argument("folder", help="the files of each source land in <folder>/<source name>"),
    argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, e.g. '5 minutes' (default: stop when caught up)",
    ),
    argument(
        "--files-per-batch",
        type=int,
        help="spread a backlog over several micro-batches",
    ),
)


@command("stream-ingest", *_STREAM_ARGUMENTS, _SOURCE)
def ingest(job: JobContext) -> None:
    """Ingest each incoming CSV extract into its raw table once."""
    options = job.options
    source = SOURCES_BY_NAME[job.options.source]
    query = extracts.ingest_extracts(
        options.folder, source, job.warehouse, options.every, options.files_per_batch
    )
    query.awaitTermination()


@command("stream-upsert", *_STREAM_ARGUMENTS, _SOURCE)
def upsert(job: JobContext) -> None:
    """Upsert incoming Parquet updates into a replica of a source table."""
    source = SOURCES_BY_NAME[job.options.source]
    updates_df = _updates(job, source)
    initial_df = job.snapshot.raw(source)
    merges.upsert_source(
        updates_df, initial_df, source, job.warehouse, job.options.every
    ).awaitTermination()


@command("stream-enrich", *_STREAM_ARGUMENTS, LOOKUP)
def enrich(job: JobContext) -> None:
    """Enrich incoming sales, quarantining those with no matching lookup row."""
    merges.enrich_sales(
        _updates(job), job.snapshot, job.track, job.warehouse, job.options.every
    ).awaitTermination()


@command("stream-parking", *_STREAM_ARGUMENTS)
def park(job: JobContext) -> None:
    """Park sales with no matching customer, and release them when the customer record arrives."""
    streams = (_updates(job), _updates(job, CUSTOMER))
    customers_df = job.snapshot.raw(CUSTOMER)
    parking.track_parked_sales(
        *streams, customers_df, job.warehouse, job.options.every
    ).awaitTermination()


@command("stream-totals", *_STREAM_ARGUMENTS)
def product_totals(job: JobContext) -> None:
    """Maintain running totals per product, counting only the latest version of each sale."""
    totals.total_by_product(
        _updates(job), job.snapshot, job.warehouse, job.options.every
    ).awaitTermination()


@command("stream-store-changes", *_STREAM_ARGUMENTS)
def store_changes(job: JobContext) -> None:
    """Count change records per store per day."""
    totals.count_store_changes(
        _updates(job), job.warehouse, job.options.every
    ).awaitTermination()


@command("stream-checks", *_STREAM_ARGUMENTS)
def screen(job: JobContext) -> None:
    """Run row-level checks on incoming sales, and quarantine those that fail."""
    screening.validate_sales(
        _updates(job), job.warehouse, job.options.every
    ).awaitTermination()


def _updates(job: JobContext, source: Source = SALES) -> DataFrame:
    return stream_updates(
        job.spark,
        f"{job.options.folder}/{source.name}",
        source,
        job.options.files_per_batch,
    )


COMMANDS = (ingest, upsert, enrich, park, product_totals, store_changes, screen)
