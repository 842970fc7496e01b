"""Streaming upserts into keyed tables.

Each row is stored with its ``batch_no`` and is overwritten only by a row with a higher one. This makes
the upserts safe for both replayed micro-batches and out-of-order deliveries.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, explode, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillmark.functions import utc
from tillmark.functions.logic import any_of
from tillmark.operators.merge import latest_per_key, filter_newer_rows
from tillmark.plans.catalog import Track
from tillmark.plans.models import build_enriched_rows
from tillmark.plans.snapshot import Snapshot, missing_flag
from tillmark.session import run_concurrently
from tillmark.sources.schemas import BATCH_COLUMN, SALES, Source
from tillmark.sources.scratch import Scratch
from tillmark.sources.tables import MicroBatchId, Table
from tillmark.sources.warehouse import Warehouse
from tillmark.streaming.runner import LAYER, tag_for_column_validation, start


def get_current_table(warehouse: Warehouse, source: Source) -> Table:
    return warehouse.table(LAYER, source.table, source.key, source.description)


def get_enriched_table(warehouse: Warehouse, track: Track) -> Table:
    return warehouse.table(LAYER, track.sales.name, SALES.key, track.sales.description)


def get_parked_table(warehouse: Warehouse, track: Track) -> Table:
    return warehouse.table(
        LAYER,
        f"{track.sales.name}_parked",
        description="Versions of sales that lacked a lookup.",
    )


def upsert_source(
    updates_df: DataFrame,
    initial_df: DataFrame,
    source: Source,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert updates into :func:`get_current_table`. The first run seeds it from ``initial_df`` with a null ``batch_no``."""
    table = get_current_table(warehouse, source)
    if not table.exists():
        table.replace(initial_df.withColumn(BATCH_COLUMN, lit(None).cast("int")))

    def process_batch(batch_df: DataFrame, batch_id: MicroBatchId) -> None:
        table.merge(
            filter_newer_rows(
                latest_per_key(batch_df, source.key),
                table.read_matching(batch_df),
                source.key,
            ),
            batch_id,
        )

    return start(
        f"upsert_{source.name}",
        tag_for_column_validation(updates_df, source),
        warehouse,
        process_batch,
        trigger_interval,
    )


def enrich_sales(
    updates_df: DataFrame,
    lookups: Snapshot,
    track: Track,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert each sale's latest version that matches all of the track's lookups into :func:`get_enriched_table`.

    A version with an unmatched lookup leaves existing rows in place, and is appended once to :func:`get_parked_table`.
    """
    enriched_table = get_enriched_table(warehouse, track)
    parked_table = get_parked_table(warehouse, track)
    parked_batches_table = warehouse.table(
        LAYER,
        f"{track.sales.name}_parked_batches",
        SALES.key,
        "The deliveries in which each sale was set aside.",
    )
    parked_batches_table.create(
        StructType.fromDDL("sales_id bigint, batches array<int>")
    )
    missing_flags = [missing_flag(lookup) for lookup in track.required]

    def upsert_valid(
        batch_df: DataFrame, resolved_df: DataFrame, batch_id: MicroBatchId
    ) -> None:
        valid_df = latest_per_key(
            build_enriched_rows(track, resolved_df, utc.now(), also=[BATCH_COLUMN]),
            SALES.key,
        )
        if enriched_table.exists():
            valid_df = filter_newer_rows(
                valid_df, enriched_table.read_matching(batch_df), SALES.key
            )
        enriched_table.merge(valid_df, batch_id)

    def park_unmatched(resolved_df: DataFrame, batch_id: MicroBatchId) -> None:
        unmatched_df = resolved_df.filter(any_of(missing_flags)).selectExpr(
            *SALES.columns, BATCH_COLUMN, *missing_flags
        )
        seen_df = parked_batches_table.read_matching(unmatched_df).select(
            SALES.key, explode("batches").alias(BATCH_COLUMN)
        )
        unseen_df = unmatched_df.join(seen_df, seen_df.columns, "left_anti").select(
            unmatched_df.columns
        )
        # Append before updating the deduplication state: a replay skips the committed append, whatever that state holds.
        parked_table.append(unseen_df.hint("rebalance"), batch_id)
        batches_by_sale = seen_df.union(unmatched_df.select(seen_df.columns)).groupBy(
            SALES.key
        )
        parked_batches_table.merge(
            batches_by_sale.agg(collect_set(BATCH_COLUMN).alias("batches")), batch_id
        )

    def process_batch(batch_df: DataFrame, batch_id: MicroBatchId) -> None:
        joined_df = lookups.resolve_updates(
            batch_df.distinct(), *track.required, columns=track.attributes
        )
        with Scratch(batch_df.sparkSession, "enriched-sales") as scratch:
            resolved_df = scratch.save(joined_df)
            run_concurrently(
                warehouse.spark,
                lambda: upsert_valid(batch_df, resolved_df, batch_id),
                lambda: park_unmatched(resolved_df, batch_id),
            )

    return start(
        f"enrich_{track.lookup.name}_sales",
        tag_for_column_validation(updates_df, SALES),
        warehouse,
        process_batch,
        trigger_interval,
    )
