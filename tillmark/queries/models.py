"""Queries for individual models, covering the initial load and the quarterly incremental run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillmark.functions.logic import any_of
from tillmark.operators.frames import union_with_label
from tillmark.operators.joins import build_key_set
from tillmark.operators.merge import apply_updates
from tillmark.plans import catalog, models
from tillmark.plans.catalog import CUSTOMER_TRACK, PRODUCT_TRACK, Model, Track
from tillmark.plans.increments import explain_affected_sales
from tillmark.plans.maintenance import (
    backfill,
    get_merge_outcomes,
    refresh_affected_summary,
)
from tillmark.plans.relations import register_temp_view
from tillmark.plans.snapshot import Snapshot, missing_flag
from tillmark.plans.writer import write_table
from tillmark.queries.dataset import (
    BACKFILL_WINDOWS,
    FIRST_RUN,
    FOLLOW_UP_RUN,
    QUARTER_RUN,
    QUARTER_WINDOWS,
    Dataset,
    run_time_after_batch,
)
from tillmark.session import run_concurrently
from tillmark.sources.loading import list_batch_numbers
from tillmark.sources.schemas import (
    BATCH_COLUMN,
    MUTABLE_SOURCES,
    CUSTOMER,
    PRODUCT,
    SALES,
    UPDATED_AT_COLUMN,
    Source,
)
from tillmark.sources.tables import Write


def stage_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the sales staging view, with columns cast to their standard types."""
    return _register_staging_view(spark, data_dir, catalog.STAGED_SALES)


def stage_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the customer staging view, with trimmed names and lowercase addresses."""
    return _register_staging_view(spark, data_dir, catalog.STAGED_CUSTOMERS)


def stage_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the product staging view, with trimmed names and categories."""
    return _register_staging_view(spark, data_dir, catalog.STAGED_PRODUCTS)


def sales_lookup_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a view of every sale with its customer and its two missing-lookup flags."""
    return register_temp_view(
        catalog.STATUS.name, models.build_status_rows(Dataset(spark, data_dir).initial)
    )


def park_missing_customer_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the parking table for sales with no matching customer."""
    return _run_initial_load(Dataset(spark, data_dir), catalog.CUSTOMER_PARKING)


def park_missing_product_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the parking table for sales with no matching product."""
    return _run_initial_load(Dataset(spark, data_dir), catalog.PRODUCT_PARKING)


def park_missing_customer_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the inherited customer parking table from the current sources."""
    dataset = Dataset(spark, data_dir)
    catalog.CUSTOMER_PARKING.table(dataset.warehouse).replace(
        dataset.inherited_parking()
    )
    return write_table(
        catalog.CUSTOMER_PARKING, dataset.current, dataset.warehouse, QUARTER_RUN
    ).after


def park_missing_product_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the product parking table, then update it incrementally after each batch."""
    dataset = Dataset(spark, data_dir)
    updates = {source: dataset.updates(source) for source in (SALES, PRODUCT)}

    def read_as_of_batch(source: Source, batch_no: int) -> DataFrame:
        return apply_updates(
            dataset.initial.raw(source),
            updates[source].filter(col(BATCH_COLUMN) <= batch_no),
            source.key,
        )

    _run_initial_load(dataset, catalog.PRODUCT_PARKING)
    for batch_no in list_batch_numbers(updates.values()):
        snapshot = Snapshot.of(
            {source: read_as_of_batch(source, batch_no) for source in updates}
        )
        write_table(
            catalog.PRODUCT_PARKING,
            snapshot,
            dataset.warehouse,
            run_time_after_batch(batch_no),
        )
    return catalog.PRODUCT_PARKING.table(dataset.warehouse).read()


def customer_sales_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all sales with a matching customer, enriched with customer attributes and the net amount."""
    return _run_initial_load(Dataset(spark, data_dir), catalog.CUSTOMER_SALES)


def product_sales_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all sales that match both lookups, enriched with product attributes and the net amount."""
    return _run_initial_load(Dataset(spark, data_dir), catalog.PRODUCT_SALES)


def changed_source_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys of sales, customers and products last updated within their source's change window."""
    snapshot = Dataset(spark, data_dir).current
    changed_keys = {
        s.name: snapshot.raw(s)
        .filter(QUARTER_WINDOWS[s.name].contains())
        .selectExpr(f"{s.key} AS source_id", UPDATED_AT_COLUMN)
        for s in MUTABLE_SOURCES
    }
    return union_with_label(changed_keys, "source_name")


def affected_customer_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales that customer enrichment must reprocess and why, given the inherited parking table."""
    dataset = Dataset(spark, data_dir)
    affected_df = explain_affected_sales(
        dataset.current, QUARTER_WINDOWS, {CUSTOMER: dataset.inherited_parking()}
    )
    return affected_df.withColumnRenamed("recovered_customer", "is_recovered")


def affected_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales that product enrichment must reprocess, flagging which of the five reasons apply."""
    dataset = Dataset(spark, data_dir)
    key_columns = [source.key for source in MUTABLE_SOURCES]
    flags = [missing_flag(lookup) for lookup in PRODUCT_TRACK.required]
    unmatched_df = dataset.scratch.save(
        dataset.initial.resolve(*PRODUCT_TRACK.required)
        .filter(any_of(flags))
        .select(*key_columns, *flags)
    )

    def get_parked_sales(lookup: Source) -> DataFrame:
        """Return the sales parked by the initial run, with their keys updated as in the next parking merge."""
        parked_df = unmatched_df.filter(missing_flag(lookup)).select(*key_columns)
        updates_df = (
            dataset.updates(SALES)
            .select(*key_columns, BATCH_COLUMN)
            .join(build_key_set(parked_df, SALES.key), SALES.key, "left_semi")
        )
        return apply_updates(parked_df, updates_df, SALES.key)

    return explain_affected_sales(
        dataset.current,
        QUARTER_WINDOWS,
        {lookup: get_parked_sales(lookup) for lookup in PRODUCT_TRACK.required},
    )


def customer_sales_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer-enriched rows that the quarterly run would upsert (dry run)."""
    return Dataset(spark, data_dir).quarter_changes(CUSTOMER_TRACK)


def product_sales_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product-enriched rows that the quarterly run would upsert (dry run)."""
    return Dataset(spark, data_dir).quarter_changes(PRODUCT_TRACK)


def customer_sales_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the affected sales into the customer sales table. Unaffected rows keep their load timestamp."""
    return _run_initial_and_incremental(Dataset(spark, data_dir), CUSTOMER_TRACK).after


def product_sales_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the affected sales into the product sales table. Unaffected rows keep their load timestamp."""
    return _run_initial_and_incremental(Dataset(spark, data_dir), PRODUCT_TRACK).after


def backfill_customer_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the previous quarter into the merged customer sales and return each written row with its outcome."""
    return _run_backfill(Dataset(spark, data_dir), CUSTOMER_TRACK)


def backfill_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the previous quarter into the merged product sales and return each written row with its outcome."""
    return _run_backfill(Dataset(spark, data_dir), PRODUCT_TRACK)


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the all-time totals per customer."""
    return _write_initial_summary(Dataset(spark, data_dir), CUSTOMER_TRACK)


def product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the all-time totals per product."""
    return _write_initial_summary(Dataset(spark, data_dir), PRODUCT_TRACK)


def customer_summary_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and write the customer summary after the quarterly merge, including stale rows."""
    return _rebuild_summary(Dataset(spark, data_dir), CUSTOMER_TRACK)


def product_summary_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and write the product summary after the quarterly merge, including stale rows."""
    return _rebuild_summary(Dataset(spark, data_dir), PRODUCT_TRACK)


def customer_summary_affected_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored customer summary after recomputing only the customers affected by the quarterly merge."""
    return _refresh_summary(Dataset(spark, data_dir), CUSTOMER_TRACK)


def product_summary_affected_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored product summary after recomputing only the products affected by the quarterly merge."""
    return _refresh_summary(Dataset(spark, data_dir), PRODUCT_TRACK)


def _register_staging_view(
    spark: SparkSession, data_dir: str, view: Model
) -> DataFrame:
    return register_temp_view(
        view.name, Snapshot.at(spark, data_dir).staged(catalog.STAGING_VIEWS[view])
    )


def _run_initial_load(dataset: Dataset, model: Model) -> DataFrame:
    return write_table(model, dataset.initial, dataset.warehouse, FIRST_RUN).written


def _run_initial_and_incremental(dataset: Dataset, track: Track) -> Write:
    _run_initial_load(dataset, track.sales)
    return write_table(
        track.sales, dataset.current, dataset.warehouse, QUARTER_RUN, QUARTER_WINDOWS
    )


def _run_backfill(dataset: Dataset, track: Track) -> DataFrame:
    _run_initial_and_incremental(dataset, track)
    return get_merge_outcomes(
        backfill(
            track, dataset.current, dataset.warehouse, FOLLOW_UP_RUN, BACKFILL_WINDOWS
        )
    )


def _write_initial_summary(dataset: Dataset, track: Track) -> DataFrame:
    return track.summary.table(dataset.warehouse).replace(dataset.first_summary(track))


def _rebuild_summary(dataset: Dataset, track: Track) -> DataFrame:
    snapshots_by_run = {FIRST_RUN: dataset.initial, QUARTER_RUN: dataset.current}
    merged_df = dataset.merged_sales(
        track, models.get_summary_input_columns(track, snapshots_by_run)
    )
    summary_df = models.build_summary_rows(
        track, merged_df, QUARTER_RUN, loaded_by=snapshots_by_run
    )
    return track.summary.table(dataset.warehouse).replace(summary_df)


def _refresh_summary(dataset: Dataset, track: Track) -> DataFrame:
    warehouse = dataset.warehouse
    _, merge_result = run_concurrently(
        dataset.spark,
        lambda: _write_initial_summary(dataset, track),
        lambda: _run_initial_and_incremental(dataset, track),
    )
    return refresh_affected_summary(track, merge_result, warehouse, QUARTER_RUN)
