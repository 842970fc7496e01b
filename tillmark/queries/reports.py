"""Queries for sales reports, load health reports and ML models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillmark.learning.anomalies import anomaly_scores
from tillmark.learning.demand import forecast_demand
from tillmark.learning.repeat_purchase import predict_repeat_purchases
from tillmark.learning.segments import segment_customers
from tillmark.plans.catalog import CUSTOMER_TRACK, PRODUCT_TRACK
from tillmark.queries.dataset import FIRST_RUN, Dataset
from tillmark.reports import loads, sales
from tillmark.reports.duplicates import cluster_duplicate_customers
from tillmark.sources.schemas import CUSTOMER, PRODUCT, REGION, SALES, STORE

# The cutoff dates are early enough to evaluate predictions against actuals in the source data.
REPEAT_PURCHASE_FROM = date(2025, 7, 1)
FORECAST_FROM = date(2025, 10, 1)


def stale_customer_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stale customer-enriched rows whose source sale no longer matches a customer."""
    dataset = Dataset(spark, data_dir)
    return loads.find_stale_rows(
        CUSTOMER_TRACK, dataset.first_sales(CUSTOMER_TRACK), dataset.current
    )


def stale_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stale product-enriched rows whose source sale now fails the customer or product lookup."""
    dataset = Dataset(spark, data_dir)
    return loads.find_stale_rows(
        PRODUCT_TRACK, dataset.first_sales(PRODUCT_TRACK), dataset.current
    )


def sales_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile current sales with customer sales by month and outcome: loaded, outdated, parked or not loaded."""
    dataset = Dataset(spark, data_dir)
    return loads.reconcile_sales(
        CUSTOMER_TRACK,
        dataset.merged_sales(CUSTOMER_TRACK, (SALES.key, "sales_amount")),
        dataset.current,
    )


def parking_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing customers and products that block current sales from loading."""
    return loads.summarize_backlog(Dataset(spark, data_dir).current)


def parking_recovery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return resolved counts and wait times for pre-existing parked sales, by month parked."""
    return loads.compute_recovery_times(Dataset(spark, data_dir).inherited_parking())


def store_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store with its region and enriched sales totals."""
    dataset = Dataset(spark, data_dir)
    return sales.compute_store_totals(
        dataset.first_sales(PRODUCT_TRACK),
        dataset.initial.raw(STORE),
        dataset.initial.raw(REGION),
    )


def region_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales with a matching customer to customer region, country and grand total."""
    return sales.compute_region_rollup(
        *map(Dataset(spark, data_dir).initial.raw, (SALES, CUSTOMER, REGION))
    )


def monthly_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate enriched sales by category and month, with year-to-date and prior-year amounts."""
    return sales.compute_monthly_category_totals(
        Dataset(spark, data_dir).first_sales(PRODUCT_TRACK)
    )


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products in each category by sales amount."""
    return sales.get_top_products(Dataset(spark, data_dir).first_summary(PRODUCT_TRACK))


def price_variance_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the gap between each product's list amount and net sales into price variance and discounts."""
    return sales.compute_price_variance(
        *map(Dataset(spark, data_dir).initial.raw, (SALES, PRODUCT))
    )


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per category, for each month and for all time."""
    return sales.estimate_distinct_buyers(
        Dataset(spark, data_dir).initial.known_sales(
            CUSTOMER, PRODUCT, columns=["category"]
        )
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of the sale amount per category."""
    return sales.estimate_amount_quantiles(
        Dataset(spark, data_dir).first_sales(PRODUCT_TRACK)
    )


def duplicate_customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to a cluster of records linked by shared customer codes or email addresses."""
    dataset = Dataset(spark, data_dir)
    return cluster_duplicate_customers(dataset.initial.raw(CUSTOMER), dataset.scratch)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    dataset = Dataset(spark, data_dir)
    return segment_customers(
        dataset.first_summary(CUSTOMER_TRACK), FIRST_RUN.date(), dataset.scratch
    )


def repeat_purchase_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's repeat purchase probability and actual outcome for the second half of 2025."""
    dataset = Dataset(spark, data_dir)
    return predict_repeat_purchases(
        dataset.initial.raw(SALES),
        dataset.initial.raw(CUSTOMER),
        REPEAT_PURCHASE_FROM,
        dataset.scratch,
    )


def forecast_category_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual quantities per category for the last quarter of 2025."""
    return forecast_demand(
        Dataset(spark, data_dir).first_sales(PRODUCT_TRACK), FORECAST_FROM
    )


def sale_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly scores for sales that pass the business rules, to detect likely data entry errors."""
    dataset = Dataset(spark, data_dir)
    return anomaly_scores(
        dataset.initial.raw(SALES), dataset.initial.raw(PRODUCT), dataset.scratch
    )
