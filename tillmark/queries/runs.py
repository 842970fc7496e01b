"""Queries that run end-to-end builds, watermark tasks and the workflow that orchestrates them."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from tillmark.errors import WatermarkError
from tillmark.functions import money, utc
from tillmark.operators.frames import from_records
from tillmark.operators.watermarks import CONTROL_KEY
from tillmark.plans.build import BuildError, BuildResult, build
from tillmark.plans.catalog import PRODUCT_PARKING, PRODUCT_SALES, Model
from tillmark.plans.control import ControlTable, publish_all_windows
from tillmark.plans.workflow import Workflow
from tillmark.queries.dataset import (
    FIRST_RUN,
    FOLLOW_UP_RUN,
    PIPELINE,
    QUARTER_RUN,
    Dataset,
    run_time_after_batch,
)
from tillmark.reports import loads
from tillmark.session import map_concurrently, run_concurrently
from tillmark.sources.loading import list_batch_numbers, upsert_batch, upsert_batches
from tillmark.sources.parquet import get_source_table
from tillmark.sources.schemas import BATCH_COLUMN, MUTABLE_SOURCES, SALES, Source

_TOTALS_COLUMNS = ("table_name", "row_count", "total_quantity", "total_amount")


def full_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial build and checks for all models, and return each table's row count and totals."""
    return _get_stored_totals(
        build(data_dir, Dataset(spark, data_dir).warehouse, FIRST_RUN)
    ).select(*_TOTALS_COLUMNS)


def incremental_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial build, then the quarter's incremental build; return totals, inserts and updates per table.

    A row counts as updated if the run rewrote its key, whether or not a value changed.
    """
    result = Dataset(spark, data_dir).build_quarter()
    report = _get_stored_totals(result).join(
        loads.count_key_changes(result.writes), "table_name"
    )
    return report.selectExpr(
        *_TOTALS_COLUMNS, "keys_new AS rows_inserted", "keys_rewritten AS rows_updated"
    )


def full_refresh_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh after the quarter's build, and count the keys dropped and added per table.

    The refresh drops resolved parking rows and stale rows left by merges, and adds late-arriving rows that merges miss.
    """
    dataset = Dataset(spark, data_dir)
    dataset.build_quarter()
    result = build(
        dataset.source_location, dataset.warehouse, FOLLOW_UP_RUN, full_refresh=True
    )
    report = _get_stored_totals(result).join(
        loads.count_key_changes(result.writes), "table_name"
    )
    return report.selectExpr(
        "table_name",
        "keys_unwritten + keys_rewritten AS rows_before",
        "row_count AS rows_after",
        "keys_unwritten AS keys_dropped",
        "keys_new AS keys_added",
        "oldest_run_time",
    )


def bootstrap_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the control table with the maximum update timestamp of each source."""
    dataset = Dataset(spark, data_dir)
    return ControlTable(dataset.warehouse).bootstrap(PIPELINE, dataset.initial)


def prepare_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture and publish watermark windows for pipelines with valid control rows; return the bounds as UTC strings."""
    dataset = Dataset(spark, data_dir)
    bounds = (
        utc.iso_format(name).alias(name)
        for name in ("watermark_start", "watermark_end")
    )
    return publish_all_windows(
        dataset.control(), dataset.initial, dataset.warehouse
    ).select(*CONTROL_KEY, *bounds)


def advance_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance each valid pipeline's watermarks to its captured window ends, and return the stored control table."""
    dataset = Dataset(spark, data_dir)
    control = ControlTable(dataset.warehouse)
    return control.advance_all(
        publish_all_windows(
            control.table.replace(dataset.control()), dataset.initial, dataset.warehouse
        )
    )


def check_watermark_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the control row status per pipeline and source, with the pending row count where valid."""
    dataset = Dataset(spark, data_dir)
    return loads.get_watermark_status(dataset.control(), dataset.initial)


def workflow_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the workflow after each batch; return each run's watermarks, merged and still-parked counts, and totals.

    Tables and watermarks persist between runs, so each window starts where the previous one ended.
    """
    dataset = Dataset(spark, data_dir)
    location = _initialize_pipeline(dataset)
    workflow = Workflow(location, dataset.warehouse, PIPELINE)
    updates = dataset.all_updates()

    def process_batch(batch_no: int) -> dict:
        map_concurrently(
            spark,
            lambda s: upsert_batch(
                get_source_table(spark, location, s), updates[s], batch_no
            ),
            updates,
        )
        result = workflow.run(run_time_after_batch(batch_no))
        watermarks = {
            f"{name}_watermark": watermark
            for name, watermark in workflow.control.watermarks(PIPELINE).items()
        }
        return {
            "batch_no": batch_no,
            **watermarks,
            **loads.summarize_run(result.writes).first().asDict(),
        }

    return from_records(
        spark,
        [process_batch(batch_no) for batch_no in list_batch_numbers(updates.values())],
        "batch_no int, sales_watermark timestamp, customer_watermark timestamp, product_watermark timestamp, "
        "customer_rows_merged bigint, product_rows_merged bigint, customer_parked bigint, product_parked bigint, "
        f"customer_total {money.REPORT_AMOUNT_TYPE}, product_total {money.REPORT_AMOUNT_TYPE}",
    )


def workflow_failure_safety(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the workflow with all checks blocking, and return each source's window and final stored watermark.

    Failures are reported in ``run_status`` instead of raised, and leave each watermark at its window start.
    """
    dataset = Dataset(spark, data_dir)
    location = _initialize_pipeline(dataset)
    _apply_batches(dataset, location, "true")
    workflow = Workflow(location, dataset.warehouse, PIPELINE, blocking="all")
    with suppress(BuildError, WatermarkError):
        workflow.run(QUARTER_RUN)
    run_state = workflow.state()
    stored_watermarks = workflow.control.watermarks(PIPELINE)
    return from_records(
        spark,
        (
            {
                "source_name": name,
                "watermark_start": start and utc.instant(start),
                "watermark_end": end and utc.instant(end),
                "run_status": run_state.status,
                "stored_watermark": stored_watermarks[name],
            }
            for name, (start, end) in run_state.bounds.items()
        ),
        "source_name string, watermark_start timestamp, watermark_end timestamp, run_status string, "
        "stored_watermark timestamp",
    )


def workflow_repair_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a run after its parking merges, apply two more batches, then repair the run.

    Returns the stored product sales and the sales watermark committed by the repair. That watermark is the
    window end captured before the interruption, so the next run's window still covers the later batches.
    """
    dataset = Dataset(spark, data_dir)
    location = _initialize_pipeline(dataset)
    _apply_batches(dataset, location, f"{BATCH_COLUMN} <= 1")
    with suppress(_BuildInterrupted):
        Workflow(
            location, dataset.warehouse, PIPELINE, on_published=_interrupt_after_parking
        ).run(run_time_after_batch(1))
    _apply_batches(dataset, location, f"{BATCH_COLUMN} > 1")

    workflow = Workflow(location, dataset.warehouse, PIPELINE)
    workflow.repair(QUARTER_RUN)
    watermark = workflow.control.watermarks(PIPELINE)[SALES.name]
    return (
        PRODUCT_SALES.table(dataset.warehouse)
        .read()
        .withColumn("sales_watermark", utc.literal(watermark))
    )


class _BuildInterrupted(Exception):
    """Raised to simulate an operator or scheduler cancelling a build task mid-run."""


def _interrupt_after_parking(published: Model) -> None:
    if published is PRODUCT_PARKING:
        raise _BuildInterrupted("stopped after merging the parking tables")


def _get_stored_totals(result: BuildResult) -> DataFrame:
    return loads.compute_table_totals(
        {model: write.after for model, write in result.writes.items()}
    )


def _initialize_pipeline(dataset: Dataset) -> str:
    """Run the initial build, bootstrap the watermarks, and return the location of the writable source tables."""
    workflow = Workflow(dataset.initial, dataset.warehouse, PIPELINE)
    _, location = run_concurrently(
        dataset.spark,
        lambda: workflow.initialize(FIRST_RUN),
        lambda: dataset.store_sources(dataset.initial),
    )
    return location


def _apply_batches(dataset: Dataset, location: str, batch_filter: str) -> None:
    def upsert(source: Source) -> None:
        upsert_batches(
            get_source_table(dataset.spark, location, source),
            dataset.updates(source).filter(batch_filter),
        )

    map_concurrently(dataset.spark, upsert, MUTABLE_SOURCES)
