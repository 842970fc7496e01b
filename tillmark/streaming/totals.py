"""Running totals over streams of sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, current_timestamp, expr, lit, struct
from pyspark.sql.streaming import StreamingQuery

from tillmark.functions import money, utc
from tillmark.operators.merge import latest_per_key
from tillmark.plans.snapshot import LOOKUPS, Snapshot
from tillmark.sources.schemas import BATCH_COLUMN, PRODUCT, SALES, UPDATED_AT_COLUMN
from tillmark.sources.scratch import Scratch
from tillmark.sources.tables import MicroBatchId, Table
from tillmark.sources.warehouse import Warehouse
from tillmark.streaming.runner import (
    LAYER,
    tag_for_column_validation,
    start,
    state_on_disk,
)


def total_by_product(
    updates_df: DataFrame,
    snapshot: Snapshot,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Incrementally maintain the totals read by :func:`read_product_totals`, seeded from the snapshot's sales.

    Only a sale's latest version counts, and only if its customer and product are in the snapshot. A second
    table stores each sale's contribution, so that a correction can retract the previous one.
    """
    totals_table = _get_product_totals_table(warehouse)
    contributions_table = warehouse.table(
        LAYER,
        "sale_shares",
        SALES.key,
        "What each sale contributes to the product totals.",
    )
    if not totals_table.exists():
        initial_df = snapshot.known_sales(*LOOKUPS).withColumn(
            BATCH_COLUMN, lit(None).cast("int")
        )
        totals_table.replace(
            _aggregate_product_totals(
                _to_signed_deltas(
                    contributions_table.replace(_get_product_contributions(initial_df)),
                    1,
                )
            )
        )

    def process_batch(batch_df: DataFrame, batch_id: MicroBatchId) -> None:
        with Scratch(batch_df.sparkSession, "product-totals") as scratch:
            incoming_df = _get_product_contributions(
                snapshot.resolve_updates(latest_per_key(batch_df, SALES.key), *LOOKUPS)
            )
            existing_df = contributions_table.read_matching(batch_df)
            changes_df = scratch.save(
                incoming_df.join(
                    existing_df.selectExpr(SALES.key, "struct(*) AS earlier"),
                    SALES.key,
                    "left",
                ).filter(
                    f"earlier.{BATCH_COLUMN} IS NULL OR earlier.{BATCH_COLUMN} < {BATCH_COLUMN}"
                )
            )
            deltas_df = _to_signed_deltas(changes_df, 1).unionByName(
                _to_signed_deltas(changes_df.select("earlier.*"), -1)
            )
            # Commit the totals first: after a failure in between, the replay skips them and still sees the old contributions.
            totals_table.merge(
                _aggregate_product_totals(
                    deltas_df.unionByName(totals_table.read_matching(deltas_df))
                ),
                batch_id,
            )
            contributions_table.merge(changes_df.drop("earlier"), batch_id)

    return start(
        "product_totals",
        tag_for_column_validation(updates_df, SALES),
        warehouse,
        process_batch,
        trigger_interval,
    )


def read_product_totals(warehouse: Warehouse) -> DataFrame:
    """Return the stored totals of products that currently have sales."""
    return _get_product_totals_table(warehouse).read().filter("total_orders > 0")


def _get_product_totals_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        LAYER,
        "product_totals",
        PRODUCT.key,
        "Running totals over each sale's latest version.",
    )


def _get_product_contributions(resolved_df: DataFrame) -> DataFrame:
    """Return each sale's contribution to its product's totals. ``product_id`` is null if a lookup is unmatched."""
    return resolved_df.select(
        SALES.key,
        BATCH_COLUMN,
        expr(
            "if(is_missing_customer OR is_missing_product, NULL, product_id) AS product_id"
        ),
        expr("coalesce(quantity, 0L) AS quantity"),
        coalesce(money.net_amount(), lit(0)).alias("amount"),
    )


def _to_signed_deltas(contributions_df: DataFrame, sign: int) -> DataFrame:
    return contributions_df.filter("product_id IS NOT NULL").selectExpr(
        "product_id",
        f"{sign}L AS total_orders",
        f"{sign} * quantity AS total_quantity",
        f"{sign} * amount AS total_sales_amount",
    )


def _aggregate_product_totals(partial_totals_df: DataFrame) -> DataFrame:
    return partial_totals_df.groupBy("product_id").agg(
        F.sum("total_orders").alias("total_orders"),
        F.sum("total_quantity").alias("total_quantity"),
        money.sum_amounts("total_sales_amount").alias("total_sales_amount"),
    )


def count_store_changes(
    updates_df: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Count distinct changes per store and UTC date of their update timestamp, for :func:`read_store_changes`.

    The state store tracks when each change was first and last seen, which distinguishes a redelivery from a
    new change. Unlike ``dropDuplicates``, this aggregation combines duplicates map-side, before the shuffle.
    There is no event-time watermark, because late changes must never be dropped.
    A file with a missing column fails the stream before any of its rows are counted.
    """
    table = _get_store_changes_table(warehouse)
    changes_df = (
        updates_df.filter(f"{UPDATED_AT_COLUMN} IS NOT NULL")
        .withColumn("batch_time", current_timestamp())
        .groupBy(SALES.key, BATCH_COLUMN, "store_id", "quantity", UPDATED_AT_COLUMN)
        .agg(expr("min(batch_time) = max(batch_time) AS is_new"))
    )
    # File names bypass the aggregation to keep them out of the state store.
    changes_df = changes_df.unionByName(
        tag_for_column_validation(updates_df, SALES, lit(False).alias("is_new")),
        allowMissingColumns=True,
    )

    def process_batch(batch_df: DataFrame, batch_id: MicroBatchId) -> None:
        with Scratch(batch_df.sparkSession, "store-changes") as scratch:
            # Materialize even a replayed micro-batch so that Spark commits its state.
            deltas_df = scratch.save(
                _aggregate_change_counts(_to_change_counts(batch_df.filter("is_new")))
            )
            table.merge(
                (
                    _aggregate_change_counts(
                        deltas_df.unionByName(table.read_matching(deltas_df))
                    )
                    if table.exists()
                    else deltas_df
                ),
                batch_id,
            )

    with state_on_disk(warehouse.spark):
        return start(
            "store_changes",
            changes_df,
            warehouse,
            process_batch,
            trigger_interval,
            "update",
        )


def read_store_changes(warehouse: Warehouse) -> DataFrame:
    """Return the stored change counts, one row per ``store_id`` and ``change_date``."""
    return (
        _get_store_changes_table(warehouse)
        .read()
        .select("store_day.*", "*")
        .drop("store_day")
    )


def _get_store_changes_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        LAYER, "store_changes", "store_day", "How many changes each store sent per day."
    )


def _to_change_counts(changes_df: DataFrame) -> DataFrame:
    # A struct key is never null, even when store_id is.
    store_day = struct("store_id", utc.date_of(UPDATED_AT_COLUMN).alias("change_date"))
    return changes_df.withColumn("store_day", store_day).selectExpr(
        "store_day",
        "1L AS change_count",
        "quantity AS total_quantity",
        f"{UPDATED_AT_COLUMN} AS latest_stamp",
    )


def _aggregate_change_counts(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy("store_day").agg(
        F.sum("change_count").alias("change_count"),
        F.sum("total_quantity").alias("total_quantity"),
        F.max("latest_stamp").alias("latest_stamp"),
    )
