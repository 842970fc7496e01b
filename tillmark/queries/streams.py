"""Queries that run each streaming job until it has processed all available source batches."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.plans.catalog import CUSTOMER_TRACK
from tillmark.queries.dataset import Dataset
from tillmark.sources.schemas import BATCH_COLUMN, CUSTOMER, SALES
from tillmark.streaming import merges, parking, screening, totals


def stream_upsert_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed sales and return the sales table, with each row's source batch number."""
    dataset = Dataset(spark, data_dir)
    merges.upsert_source(
        dataset.update_stream(SALES),
        dataset.initial.raw(SALES),
        SALES,
        dataset.warehouse,
    ).awaitTermination()
    return merges.get_current_table(dataset.warehouse, SALES).read()


def stream_customer_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich streamed sales with customer data, keeping each sale's latest version that matches a customer."""
    dataset = Dataset(spark, data_dir)
    merges.enrich_sales(
        dataset.update_stream(SALES), dataset.initial, CUSTOMER_TRACK, dataset.warehouse
    ).awaitTermination()
    *data_columns, loaded_at = CUSTOMER_TRACK.sales.columns
    return (
        merges.get_enriched_table(dataset.warehouse, CUSTOMER_TRACK)
        .read()
        .selectExpr(*data_columns, BATCH_COLUMN, loaded_at)
    )


def stream_parking_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streamed sales parked for a missing customer, with the source batch that resolved them."""
    dataset = Dataset(spark, data_dir)
    streams = dataset.update_stream(SALES), dataset.update_stream(CUSTOMER)
    parking.track_parked_sales(
        *streams, dataset.initial.raw(CUSTOMER), dataset.warehouse
    ).awaitTermination()
    return parking.read_parked_sales(dataset.warehouse)


def stream_product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals per product, counting only the latest version of each sale."""
    dataset = Dataset(spark, data_dir)
    totals.total_by_product(
        dataset.update_stream(SALES), dataset.initial, dataset.warehouse
    ).awaitTermination()
    return totals.read_product_totals(dataset.warehouse)


def stream_daily_store_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes per store and day, including late-arriving rows and ignoring redelivered duplicates."""
    dataset = Dataset(spark, data_dir)
    totals.count_store_changes(
        dataset.update_stream(SALES), dataset.warehouse
    ).awaitTermination()
    return totals.read_store_changes(dataset.warehouse)


def stream_sales_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run row-level checks on streamed sales, and count passed and quarantined rows per source batch."""
    dataset = Dataset(spark, data_dir)
    screening.validate_sales(
        dataset.update_stream(SALES), dataset.warehouse
    ).awaitTermination()
    return screening.summarize_validation(dataset.warehouse)
