"""Park streaming sales until their late-arriving customer appears on a second stream.

The two streams advance independently, so state can't be derived from arrival order. Instead, the job
stores each sale's version history and each new customer's first delivery, and uses them to recompute the
state of the sales affected by a micro-batch. The result matches processing the deliveries in order.

The version history is read and rewritten only in the partitions of the affected sales. Only the two
small tables are fully scanned: customer arrivals, and the states of sales that have referenced a new customer.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    explode,
    expr,
    inline,
    lead,
    least,
    struct,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillmark.operators.joins import left_join_lookup, semi_join_lookup
from tillmark.session import run_concurrently
from tillmark.sources.schemas import BATCH_COLUMN, CUSTOMER, SALES
from tillmark.sources.scratch import Scratch
from tillmark.sources.tables import MicroBatchId, Table
from tillmark.sources.warehouse import Warehouse
from tillmark.streaming.runner import LAYER, tag_for_column_validation, start

_VERSIONS_SCHEMA = f"sales_id bigint, versions array<struct<customer_id bigint, {BATCH_COLUMN} int, is_new_customer boolean>>"


def read_parked_sales(warehouse: Warehouse) -> DataFrame:
    """Return the streamed sales that have ever been parked because their customer was missing.

    Each row has the sale's latest ``customer_id``, the first delivery after which the customer was missing
    and, if ``is_resolved`` is true, the delivery that resolved the sale.
    """
    return (
        _get_state_table(warehouse)
        .read()
        .filter("parked_batch_no IS NOT NULL")
        .drop("new_customers")
    )


def track_parked_sales(
    sales_updates_df: DataFrame,
    customer_updates_df: DataFrame,
    initial_customers_df: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain the state read by :func:`read_parked_sales`, given the initially known customers. Parked sales never expire."""
    state_table = _get_state_table(warehouse)
    versions_table = warehouse.table(
        LAYER,
        "sale_versions",
        SALES.key,
        "The customer that each version of a sale names.",
    )
    arrivals_table = warehouse.table(
        LAYER,
        "customer_arrivals",
        CUSTOMER.key,
        "The first delivery of each new customer.",
    )
    versions_table.create(StructType.fromDDL(_VERSIONS_SCHEMA))
    arrivals_table.create(StructType.fromDDL(f"customer_id bigint, {BATCH_COLUMN} int"))
    known_customers_df = initial_customers_df.selectExpr(
        CUSTOMER.key, "true AS is_known"
    )

    def upsert_versions(sales_df: DataFrame, batch_id: MicroBatchId) -> None:
        combined_df = sales_df.unionByName(
            versions_table.read_matching(sales_df).select(SALES.key, inline("versions"))
        )
        version = struct(CUSTOMER.key, BATCH_COLUMN, "is_new_customer")
        versions_table.merge(
            combined_df.groupBy(SALES.key).agg(collect_set(version).alias("versions")),
            batch_id,
        )

    def upsert_arrivals(arrivals_df: DataFrame, batch_id: MicroBatchId) -> None:
        combined_df = arrivals_df.unionByName(arrivals_table.read_matching(arrivals_df))
        arrivals_table.merge(
            combined_df.groupBy(CUSTOMER.key).agg(
                F.min(BATCH_COLUMN).alias(BATCH_COLUMN)
            ),
            batch_id,
        )

    def process_batch(batch_df: DataFrame, batch_id: MicroBatchId) -> None:
        joined_df = left_join_lookup(
            batch_df.distinct(),
            known_customers_df,
            CUSTOMER.key,
            SALES.key,
            BATCH_COLUMN,
        )
        with Scratch(batch_df.sparkSession, "waiting-sales") as scratch:
            flagged_df = scratch.save(
                joined_df.selectExpr(
                    *batch_df.columns, "is_known IS NULL AS is_new_customer"
                )
            )
            sales_df = flagged_df.filter("sales_id IS NOT NULL")
            arrivals_df = flagged_df.filter(
                "sales_id IS NULL AND is_new_customer"
            ).select(CUSTOMER.key, BATCH_COLUMN)
            run_concurrently(
                warehouse.spark,
                lambda: upsert_versions(sales_df, batch_id),
                lambda: upsert_arrivals(arrivals_df, batch_id),
            )
            affected_df = scratch.save(
                _get_affected_sales(sales_df, arrivals_df, state_table)
            )
            versions_df = versions_table.read_matching(affected_df).select(
                SALES.key, inline("versions")
            )
            state_table.merge(
                compute_parking_states(
                    scratch.save(versions_df), arrivals_table.read()
                ),
                batch_id,
            )

    updates_df = tag_for_column_validation(
        sales_updates_df, SALES, SALES.key, CUSTOMER.key, BATCH_COLUMN
    ).unionByName(
        tag_for_column_validation(
            customer_updates_df, CUSTOMER, CUSTOMER.key, BATCH_COLUMN
        ),
        allowMissingColumns=True,
    )
    return start(
        "waiting_sales", updates_df, warehouse, process_batch, trigger_interval
    )


def _get_state_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        LAYER,
        "waiting_sales",
        SALES.key,
        "Streamed sales that have ever named a new customer.",
    )


def _get_affected_sales(
    sales_df: DataFrame, arrivals_df: DataFrame, state_table: Table
) -> DataFrame:
    """Return the keys of sales that are in the micro-batch or have a version referencing a customer who arrives in it."""
    affected_df = sales_df.select(SALES.key)
    if state_table.exists():
        tracked_df = state_table.read().select(
            SALES.key, explode("new_customers").alias(CUSTOMER.key)
        )
        matched_df = semi_join_lookup(
            tracked_df,
            arrivals_df.select(CUSTOMER.key).distinct(),
            CUSTOMER.key,
            SALES.key,
        )
        affected_df = affected_df.union(matched_df.select(SALES.key))
    return affected_df.distinct()


def compute_parking_states(versions_df: DataFrame, arrivals_df: DataFrame) -> DataFrame:
    """Compute the state of each sale that has referenced a new customer; ``parked_batch_no`` is null if never parked.

    A version is parked from its own delivery until its customer arrives or the next version supersedes it.
    """
    first_arrivals_df = arrivals_df.groupBy(CUSTOMER.key).agg(
        F.min(BATCH_COLUMN).alias("arrived_in")
    )
    next_batch_no = lead(BATCH_COLUMN).over(
        Window.partitionBy(SALES.key).orderBy(BATCH_COLUMN)
    )
    intervals_df = left_join_lookup(
        versions_df, first_arrivals_df, CUSTOMER.key, SALES.key
    ).withColumns(
        {
            "waits": expr(
                f"is_new_customer AND (arrived_in IS NULL OR arrived_in > {BATCH_COLUMN})"
            ),
            "until": least(next_batch_no, "arrived_in"),
        }
    )
    return (
        intervals_df.groupBy(SALES.key)
        .agg(
            expr(f"max_by(customer_id, {BATCH_COLUMN}) AS customer_id"),
            expr(f"min(if(waits, {BATCH_COLUMN}, NULL)) AS parked_batch_no"),
            expr("NOT bool_or(waits AND until IS NULL) AS is_resolved"),
            expr("max(if(waits, until, NULL)) AS last_wait_end"),
            expr("bool_or(is_new_customer) AS could_wait"),
            expr(
                "collect_set(if(is_new_customer, customer_id, NULL)) AS new_customers"
            ),
        )
        .filter("could_wait")
        .selectExpr(
            SALES.key,
            CUSTOMER.key,
            "parked_batch_no",
            "is_resolved",
            "if(is_resolved, last_wait_end, NULL) AS resolved_batch_no",
            "new_customers",
        )
    )
