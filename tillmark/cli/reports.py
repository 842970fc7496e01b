"""Commands for running reports and machine learning analyses on the sources and stored tables."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from tillmark.cli.command import LOOKUP, OUTPUT, JobContext, argument, command
from tillmark.functions import utc
from tillmark.learning.anomalies import anomaly_scores
from tillmark.learning.demand import forecast_demand
from tillmark.learning.repeat_purchase import predict_repeat_purchases
from tillmark.learning.segments import segment_customers
from tillmark.plans.audit import results_table
from tillmark.plans.build import model_results_table
from tillmark.plans.catalog import (
    CUSTOMER_SUMMARY,
    PRODUCT_SALES,
    PRODUCT_SUMMARY,
    TABLES,
)
from tillmark.plans.control import ControlTable
from tillmark.plans.snapshot import LOOKUPS
from tillmark.reports import loads, profiles, sales
from tillmark.reports.duplicates import cluster_duplicate_customers
from tillmark.sources.schemas import CUSTOMER, PRODUCT, REGION, SALES, STORE
from tillmark.sources.scratch import Scratch
from tillmark.streaming import parking, screening, totals

REPORTS: dict[str, Callable[[JobContext], DataFrame]] = {
    "source-sizes": lambda job: profiles.count_source_rows(job.snapshot),
    "source-columns": lambda job: profiles.profile_source_columns(job.snapshot),
    "dominant-keys": lambda job: profiles.find_dominant_keys(job.snapshot),
    "table-totals": lambda job: loads.compute_table_totals(
        {model: job.stored(model) for model in TABLES}
    ),
    "model-results": lambda job: model_results_table(job.warehouse)
    .read()
    .sort("run_time", ascending=False),
    "check-results": lambda job: results_table(job.warehouse)
    .read()
    .sort("run_time", "failures", ascending=False),
    "watermarks": lambda job: loads.get_watermark_status(
        ControlTable(job.warehouse).read(), job.snapshot
    ),
    "backlog": lambda job: loads.summarize_backlog(job.snapshot),
    "recovery-times": lambda job: loads.compute_recovery_times(
        job.stored(job.track.parking)
    ),
    "stale-rows": lambda job: loads.find_stale_rows(
        job.track, job.stored(job.track.sales), job.snapshot
    ),
    "reconciliation": lambda job: loads.reconcile_sales(
        job.track, job.stored(job.track.sales), job.snapshot
    ),
    "stores": lambda job: sales.compute_store_totals(
        job.stored(PRODUCT_SALES), *map(job.snapshot.raw, (STORE, REGION))
    ),
    "regions": lambda job: sales.compute_region_rollup(
        *map(job.snapshot.raw, (SALES, CUSTOMER, REGION))
    ),
    "monthly-categories": lambda job: sales.compute_monthly_category_totals(
        job.stored(PRODUCT_SALES)
    ),
    "top-products": lambda job: sales.get_top_products(job.stored(PRODUCT_SUMMARY)),
    "price-variance": lambda job: sales.compute_price_variance(
        *map(job.snapshot.raw, (SALES, PRODUCT))
    ),
    "distinct-buyers": lambda job: sales.estimate_distinct_buyers(
        job.snapshot.known_sales(*LOOKUPS, columns=["category"])
    ),
    "amount-quantiles": lambda job: sales.estimate_amount_quantiles(
        job.stored(PRODUCT_SALES)
    ),
    "stream-parking": lambda job: parking.read_parked_sales(job.warehouse),
    "stream-totals": lambda job: totals.read_product_totals(job.warehouse),
    "stream-store-changes": lambda job: totals.read_store_changes(job.warehouse),
    "stream-checks": lambda job: screening.summarize_validation(job.warehouse),
}

ANALYSES: dict[str, Callable[[JobContext, date, Scratch], DataFrame]] = {
    "duplicate-customers": lambda job, as_of, scratch: cluster_duplicate_customers(
        job.snapshot.raw(CUSTOMER), scratch
    ),
    "segments": lambda job, as_of, scratch: segment_customers(
        job.stored(CUSTOMER_SUMMARY), as_of, scratch
    ),
    "repeat-buyers": lambda job, as_of, scratch: predict_repeat_purchases(
        *map(job.snapshot.raw, (SALES, CUSTOMER)), as_of, scratch
    ),
    "demand": lambda job, as_of, scratch: forecast_demand(
        job.stored(PRODUCT_SALES), as_of
    ),
    "anomalies": lambda job, as_of, scratch: anomaly_scores(
        *map(job.snapshot.raw, (SALES, PRODUCT)), scratch
    ),
}


@command("report", argument("name", choices=REPORTS), LOOKUP, *OUTPUT)
def report(job: JobContext) -> None:
    """Report on sales, pipeline health or streaming output."""
    job.emit(REPORTS[job.options.name](job))


@command(
    "analyze",
    argument("name", choices=ANALYSES),
    argument(
        "--as-of",
        type=date.fromisoformat,
        metavar="DATE",
        help="the day to look back from (default: today)",
    ),
    *OUTPUT,
)
def analyze(job: JobContext) -> None:
    """Find duplicate customers, segment customers, predict repeat purchases, forecast demand or detect anomalies."""
    with Scratch(job.spark, job.options.name) as scratch:
        job.emit(
            ANALYSES[job.options.name](
                job, job.options.as_of or utc.now().date(), scratch
            )
        )


COMMANDS = (report, analyze)
