"""Queries that load, update, profile and export the source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from tillmark.functions import money
from tillmark.plans.history import write_history
from tillmark.queries.dataset import Dataset
from tillmark.reports import deliveries, profiles
from tillmark.sources import loading
from tillmark.sources.export import PII_COLUMNS, export_sample
from tillmark.sources.parquet import get_source_table
from tillmark.sources.schemas import MUTABLE_SOURCES, CUSTOMER, PRODUCT, SALES, Source


def load_source_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the five sources into tables, rejecting incomplete rows, and return verified row counts per table."""
    return loading.load_sources(
        spark, data_dir, Dataset(spark, data_dir).warehouse.layer_path("sources")
    )


def source_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each source after all batches, for quick reconciliation with the upstream system."""
    return profiles.count_source_rows(Dataset(spark, data_dir).current)


def apply_source_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert batches sequentially into the source tables, and return verified counts per batch and table."""
    dataset = Dataset(spark, data_dir)
    location = dataset.store_sources(dataset.initial, MUTABLE_SOURCES)
    return loading.apply_deliveries(spark, dataset.all_updates(), location)


def upsert_sales_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all batches and return the sales table, with each sale's expected amount after enrichment."""
    return _upsert_and_read_source(Dataset(spark, data_dir), SALES).withColumn(
        "expected_sales_amount", money.sales_amount()
    )


def upsert_customer_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all batches and return the customer table."""
    return _upsert_and_read_source(Dataset(spark, data_dir), CUSTOMER)


def upsert_product_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all batches and return the product table."""
    return _upsert_and_read_source(Dataset(spark, data_dir), PRODUCT)


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late-arriving rows that no watermark window will select."""
    dataset = Dataset(spark, data_dir)
    return deliveries.late_rows_by_source(dataset.initial, dataset.all_updates())


def update_kinds_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count actual changes and no-op updates per source and batch."""
    dataset = Dataset(spark, data_dir)
    return deliveries.update_kinds_by_source(dataset.initial, dataset.all_updates())


def customer_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer version history, preserving the versions that upserts overwrite."""
    return _build_version_history(Dataset(spark, data_dir), CUSTOMER)


def product_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the product version history, preserving the versions and list prices that upserts overwrite."""
    return _build_version_history(Dataset(spark, data_dir), PRODUCT)


def approx_source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, nulls and estimated distinct values of every column of the three large sources."""
    return profiles.profile_source_columns(Dataset(spark, data_dir).initial)


def approx_dominant_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys: customers, products and stores with a disproportionate share of sales rows."""
    return profiles.find_dominant_keys(Dataset(spark, data_dir).initial)


def export_anonymized_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a pseudonymized 5% customer sample, and return those customers with their exported sales counts."""
    dataset = Dataset(spark, data_dir)
    exported = export_sample(
        *map(dataset.initial.raw, (SALES, CUSTOMER, PRODUCT)),
        dataset.warehouse.layer_path("export")
    )
    customers_with_counts = exported[CUSTOMER].join(
        exported[SALES].groupBy(CUSTOMER.key).count(), CUSTOMER.key, "left"
    )
    sales_exported = coalesce("count", lit(0)).alias("sales_exported")
    return customers_with_counts.select(
        CUSTOMER.key, *PII_COLUMNS, "region_id", "is_active", sales_exported
    )


def _upsert_and_read_source(dataset: Dataset, source: Source) -> DataFrame:
    table = get_source_table(
        dataset.spark, dataset.store_sources(dataset.initial, [source]), source
    )
    loading.upsert_batches(table, dataset.updates(source))
    return table.read()


def _build_version_history(dataset: Dataset, source: Source) -> DataFrame:
    return write_history(
        source, dataset.initial.raw(source), dataset.updates(source), dataset.warehouse
    )
