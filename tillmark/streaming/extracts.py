"""Streaming ingestion of CSV extracts."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillmark.sources.extracts import (
    create_tables,
    load_lines,
    mark_skipped_lines,
    read_lines,
)
from tillmark.sources.schemas import Source
from tillmark.sources.scratch import Scratch
from tillmark.sources.tables import MicroBatchId
from tillmark.sources.warehouse import Warehouse
from tillmark.streaming.runner import create_file_stream_reader, start


def ingest_extracts(
    landing_dir: str,
    source: Source,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Append each new file in ``<landing_dir>/<source name>`` exactly once to the source's raw and quarantine tables.

    Files whose names start with ``_`` or a dot are treated as in-progress uploads, and are loaded once renamed.
    """

    def process_batch(batch_df: DataFrame, batch_id: MicroBatchId) -> None:
        with Scratch(batch_df.sparkSession, "headers") as scratch:
            load_lines(
                mark_skipped_lines(batch_df, scratch), source, warehouse, batch_id
            )

    lines_df = read_lines(
        create_file_stream_reader(warehouse.spark, files_per_batch), landing_dir
    )
    create_tables(lines_df, source, warehouse)
    return start(
        f"ingest_{source.name}", lines_df, warehouse, process_batch, trigger_interval
    )
