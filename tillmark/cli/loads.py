"""Commands for loading and exporting source tables."""

from pathlib import Path

from pyspark.sql import DataFrame

from tillmark.cli.command import OUTPUT, SOURCES_BY_NAME, JobContext, argument, command
from tillmark.plans.history import history_table, write_history
from tillmark.reports import deliveries
from tillmark.sources import loading
from tillmark.sources.export import export_sample
from tillmark.sources.extracts import ingest_folder
from tillmark.sources.parquet import read_extract, read_updates
from tillmark.sources.schemas import (
    BATCH_COLUMN,
    MUTABLE_SOURCES,
    CUSTOMER,
    PRODUCT,
    SALES,
    SOURCES,
    Source,
)

_DELIVERY_ARGUMENTS = (
    argument(
        "folder",
        help="holds sales_updates.parquet, customer_updates.parquet and product_updates.parquet",
    ),
    argument("--batch", type=int, help="take only this delivery"),
)
_PREVIEWS = {
    "late-rows": deliveries.late_rows_by_source,
    "update-kinds": deliveries.update_kinds_by_source,
}


@command(
    "load-sources",
    argument("folder", help="holds each source as <table>.parquet"),
    *OUTPUT,
)
def load_sources(job: JobContext) -> None:
    """Create or replace the five source tables from Parquet extracts. Rows with nulls are quarantined."""
    job.emit(loading.load_sources(job.spark, job.options.folder, job.source_location))


@command("apply-deliveries", *_DELIVERY_ARGUMENTS, *OUTPUT)
def apply_deliveries(job: JobContext) -> None:
    """Upsert deliveries of new and updated rows into the source tables, in batch order."""
    job.emit(
        loading.apply_deliveries(job.spark, _read_deliveries(job), job.source_location)
    )


@command(
    "preview-deliveries",
    argument("name", choices=_PREVIEWS),
    *_DELIVERY_ARGUMENTS,
    *OUTPUT,
)
def preview_deliveries(job: JobContext) -> None:
    """Preview pending deliveries: list late-arriving rows that no window will select, or count the actual changes."""
    job.emit(_PREVIEWS[job.options.name](job.snapshot, _read_deliveries(job)))


@command(
    "ingest",
    argument("folder", help="holds the files of each source in <folder>/<source name>"),
    *OUTPUT,
)
def ingest(job: JobContext) -> None:
    """Load a folder of CSV extracts into the raw tables, and reconcile the line counts.

    The <target>_raw layer can then be passed as --sources.
    """
    job.emit(ingest_folder(job.options.folder, job.warehouse, SOURCES))


@command(
    "history",
    argument("source", choices=SOURCES_BY_NAME),
    argument("folder", help="holds the source's first extract and its updates"),
)
def history(job: JobContext) -> None:
    """Write the full version history of a source's rows."""
    source = SOURCES_BY_NAME[job.options.source]
    folder = job.options.folder
    initial_df = read_extract(job.spark, folder, source)
    updates_df = read_updates(job.spark, folder, source)
    write_history(source, initial_df, updates_df, job.warehouse)
    print(history_table(job.warehouse, source).path)


@command(
    "export-sample",
    argument("folder", help="where to write the sample"),
    argument(
        "--share",
        type=float,
        default=0.05,
        help="the share of customers to keep (default: 0.05)",
    ),
    argument(
        "--secret-file",
        type=Path,
        help="holds a key that keeps the pseudonyms stable between exports",
    ),
)
def export(job: JobContext) -> None:
    """Export a pseudonymized sample of customers, with all their sales and the products those sales reference."""
    secret = (
        job.options.secret_file
        and job.options.secret_file.read_text(encoding="utf-8").strip()
    )
    source_dfs = map(job.snapshot.raw, (SALES, CUSTOMER, PRODUCT))
    exported_dfs = export_sample(
        *source_dfs, job.options.folder, job.options.share, secret
    )
    loading.count_table_rows(
        {source.table: df for source, df in exported_dfs.items()}
    ).show(truncate=False)


def _read_deliveries(job: JobContext) -> dict[Source, DataFrame]:
    predicate = (
        "true" if job.options.batch is None else f"{BATCH_COLUMN} = {job.options.batch}"
    )
    return {
        source: read_updates(job.spark, job.options.folder, source).filter(predicate)
        for source in MUTABLE_SOURCES
    }


COMMANDS = (load_sources, apply_deliveries, preview_deliveries, ingest, history, export)
