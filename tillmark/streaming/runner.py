"""File stream readers and the ``foreachBatch`` runner shared by the streaming jobs."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import input_file_name, lit, struct
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tillmark.operators.frames import persisted
from tillmark.sources.parquet import require_columns
from tillmark.sources.schemas import SOURCES, Source
from tillmark.sources.tables import MicroBatchId
from tillmark.sources.warehouse import Warehouse

LAYER = "streams"

# By default Spark ignores files a week older than the newest one, which moved, synced or restored files often are.
_MAX_FILE_AGE = "365000d"
_ORIGIN_COLUMN = "_origin"

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Checkpoint only each micro-batch's state changes, and take snapshots in the background.
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a reader for landing files of any age. ``files_per_batch`` splits a backlog into several micro-batches."""
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_updates(
    spark: SparkSession, path: str, source: Source, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a source's updates from the Parquet files at ``path``, which is a directory or a glob pattern."""
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(source.updates_schema)
        .parquet(path)
    )


def tag_for_column_validation(
    updates_df: DataFrame, source: Source, *columns: Column | str
) -> DataFrame:
    """Select ``columns`` (default: all) and tag rows with their origin so :func:`start` can reject files missing a column.

    Spark would read a missing column as nulls, which would overwrite stored values or be miscounted.
    """
    origin = struct(
        input_file_name().alias("file"), lit(source.name).alias("source_name")
    )
    return updates_df.select(
        *columns or updates_df.columns, origin.alias(_ORIGIN_COLUMN)
    )


def start(
    name: str,
    stream_df: DataFrame,
    warehouse: Warehouse,
    process_batch: Callable[[DataFrame, MicroBatchId], None],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls ``process_batch`` on each micro-batch.

    The query runs every ``trigger_interval``, such as ``5 minutes``. Without one, it processes the backlog and stops.
    After a failure, Spark replays the same micro-batch with the same :class:`MicroBatchId`.
    """

    def run_batch(batch_df: DataFrame, epoch_id: int) -> None:
        # The query id is stored in the checkpoint, so batch 0 of a new checkpoint isn't mistaken for a replay.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        # Persist the micro-batch, or a streaming aggregation would update its state again for every action on it.
        with persisted(batch_df) if output_mode == "update" else nullcontext():
            if _ORIGIN_COLUMN in batch_df.columns:
                _validate_file_columns(batch_df)
            process_batch(
                batch_df.drop(_ORIGIN_COLUMN),
                MicroBatchId(f"{name}:{query_id}", epoch_id),
            )

    return (
        stream_df.writeStream.foreachBatch(run_batch)
        .outputMode(output_mode)
        .trigger(
            **(
                {"processingTime": trigger_interval}
                if trigger_interval
                else {"availableNow": True}
            )
        )
        .start(checkpointLocation=f"{warehouse.layer_path(LAYER)}/checkpoints/{name}")
    )


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the off-heap RocksDB state store for streams started in this block. Existing session settings take precedence."""
    defaults = {
        name: value
        for name, value in _ROCKSDB_STATE_SETTINGS.items()
        if spark.conf.get(name, None) is None
    }
    for name, value in defaults.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in defaults:
            spark.conf.unset(name)


def _validate_file_columns(batch_df: DataFrame) -> None:
    origins = (
        batch_df.select(f"{_ORIGIN_COLUMN}.*").filter("file <> ''").distinct().collect()
    )
    for source in SOURCES:
        if files := [
            file for file, source_name in origins if source_name == source.name
        ]:
            require_columns(batch_df.sparkSession, files, source.updates_schema.names)
