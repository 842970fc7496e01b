"""Load health reports: totals, backlogs, stale rows and pending rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, isnull, trunc, when

from tillmark.functions import money, utc
from tillmark.functions.logic import any_of
from tillmark.operators import watermarks
from tillmark.operators.compare import count_id_overlaps
from tillmark.operators.frames import group_by_frame, union_with_label, union_all
from tillmark.operators.quantiles import exact_medians
from tillmark.plans.catalog import TRACKS, Model, Track, get_track
from tillmark.plans.snapshot import Snapshot, missing_flag
from tillmark.sources.schemas import SALES
from tillmark.sources.tables import Write


def compute_table_totals(tables: Mapping[Model, DataFrame]) -> DataFrame:
    """Return ``row_count``, ``total_quantity``, ``total_amount`` and ``oldest_run_time`` for each built table.

    The amount is null for parking tables.
    """

    def select_metric_inputs(model: Model, df: DataFrame) -> DataFrame:
        track = get_track(model)
        quantity, amount, run_time = {
            track.parking: (
                "quantity",
                f"cast(NULL AS {money.SALE_AMOUNT_TYPE})",
                "parked_at",
            ),
            track.sales: ("quantity", "sales_amount", "loaded_at"),
            track.summary: ("total_quantity", "total_sales_amount", "updated_at"),
        }[model]
        return df.selectExpr(
            "1 AS one",
            f"{quantity} AS quantity",
            f"{amount} AS amount",
            f"{run_time} AS run_time",
        )

    return group_by_frame(
        {model.name: select_metric_inputs(model, df) for model, df in tables.items()},
        "table_name",
    ).agg(
        count("one").alias("row_count"),
        F.sum("quantity").alias("total_quantity"),
        money.sum_amounts("amount").alias("total_amount"),
        F.min("run_time").alias("oldest_run_time"),
    )


def count_key_changes(writes: Mapping[Model, Write]) -> DataFrame:
    """Compare the keys written by a run with each table's existing keys.

    ``keys_new`` counts inserted keys, ``keys_rewritten`` existing keys that were written again, and
    ``keys_unwritten`` existing keys that were not written, which a merge keeps and an overwrite drops.
    """
    overlaps = count_id_overlaps(
        {model.name: (write.before, write.written) for model, write in writes.items()},
        "table_name",
    )
    return overlaps.toDF("table_name", "keys_unwritten", "keys_rewritten", "keys_new")


def summarize_run(writes: Mapping[Model, Write]) -> DataFrame:
    """Summarize a build in one row: enriched rows written, unresolved parked sales and grand total per lookup."""
    metric_inputs, aggregations = [], []
    for track in TRACKS:
        merged_col, parked_col, total_col = (
            f"{track.lookup.name}_{metric}"
            for metric in ("rows_merged", "parked", "total")
        )
        metric_inputs += [
            writes[track.sales].written.selectExpr(f"1 AS {merged_col}"),
            writes[track.parking]
            .after.filter("NOT is_resolved")
            .selectExpr(f"1 AS {parked_col}"),
            writes[track.summary].after.selectExpr(
                f"total_sales_amount AS {total_col}"
            ),
        ]
        aggregations += [
            count(merged_col).alias(merged_col),
            count(parked_col).alias(parked_col),
            money.sum_amounts(total_col).alias(total_col),
        ]
    return union_all(metric_inputs, fill_missing=True).agg(*aggregations)


def find_stale_rows(
    track: Track, enriched_sales: DataFrame, snapshot: Snapshot
) -> DataFrame:
    """Return enriched rows whose source sale now fails a lookup. Merges never delete, so these rows remain in reports."""
    missing_flags = [missing_flag(lookup) for lookup in track.required]
    unmatched_sales = snapshot.resolve(*track.required).filter(any_of(missing_flags))
    current_ids = (f"{lookup.key} AS current_{lookup.key}" for lookup in track.required)
    lookup_key = track.lookup.key
    stored_sales = enriched_sales.selectExpr(
        SALES.key,
        f"{lookup_key} AS stored_{lookup_key}",
        "sales_amount AS stored_sales_amount",
    )
    return stored_sales.join(
        unmatched_sales.selectExpr(SALES.key, *current_ids, *missing_flags), SALES.key
    )


def reconcile_sales(
    track: Track, enriched_sales: DataFrame, snapshot: Snapshot
) -> DataFrame:
    """Aggregate source sales by month and ``outcome``: ``parked``, ``not_loaded``, ``amount_differs`` or ``loaded``."""
    stored_sales = enriched_sales.selectExpr(
        SALES.key, "sales_amount AS stored_amount", "true AS is_stored"
    )
    outcome = (
        when(any_of(map(missing_flag, track.required)), "parked")
        .when(isnull("is_stored"), "not_loaded")
        .when(~money.net_amount().eqNullSafe(col("stored_amount")), "amount_differs")
        .otherwise("loaded")
    )
    return (
        snapshot.resolve(*track.required)
        .join(stored_sales, SALES.key, "left")
        .groupBy(
            trunc("sales_date", "month").alias("sales_month"), outcome.alias("outcome")
        )
        .agg(
            count("*").alias("sale_count"),
            money.sum_amounts(money.net_amount()).alias("source_amount"),
            money.sum_amounts("stored_amount").alias("loaded_amount"),
        )
    )


def summarize_backlog(snapshot: Snapshot) -> DataFrame:
    """Return the count, amount and date range of unmatched sales per lookup and missing ID."""

    def summarize_unmatched_sales(track: Track) -> DataFrame:
        join_key = track.lookup.key
        totals_by_key = (
            snapshot.staged(SALES)
            .groupBy(join_key)
            .agg(
                count("*").alias("sale_count"),
                money.sum_amounts(money.net_amount()).alias("held_amount"),
                F.min("sales_date").alias("first_sale_date"),
                F.max("sales_date").alias("last_sale_date"),
            )
        )
        unmatched_totals = totals_by_key.join(
            snapshot.staged(track.lookup).select(join_key), join_key, "left_anti"
        )
        return unmatched_totals.withColumnRenamed(join_key, "missing_id")

    return union_with_label(
        {track.lookup.name: summarize_unmatched_sales(track) for track in TRACKS},
        "lookup_name",
    )


def compute_recovery_times(parked_sales: DataFrame) -> DataFrame:
    """Return parked, resolved and open row counts and days to resolution, by UTC month parked.

    Rows with null or out-of-order timestamps are counted but excluded from the wait time statistics.
    """
    wait_expr = "if(is_resolved AND resolved_at >= parked_at, unix_micros(resolved_at) - unix_micros(parked_at), NULL)"
    wait_times = parked_sales.select(
        trunc(utc.date_of("parked_at"), "month").alias("parked_month"),
        "is_resolved",
        expr(wait_expr).alias("wait"),
    )
    monthly_stats = wait_times.groupBy("parked_month").agg(
        expr("count(*) AS parked_count"),
        expr("count_if(is_resolved) AS resolved_count"),
        expr("count_if(is_resolved IS NOT TRUE) AS open_count"),
        avg("wait").alias("mean"),
        F.max("wait").alias("max"),
    )
    medians = exact_medians(wait_times, "parked_month", "wait").withColumnRenamed(
        "parked_month", "month"
    )
    wait_days_columns = (
        (col(name) / utc.MICROS_PER_DAY).alias(f"{name}_wait_days")
        for name in ("mean", "median", "max")
    )
    return monthly_stats.join(medians, expr("parked_month <=> month"), "left").select(
        "parked_month",
        "parked_count",
        "resolved_count",
        "open_count",
        *wait_days_columns,
    )


def get_watermark_status(control: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return the window validation ``status`` per pipeline and source, with ``pending_rows`` where it is ``ok``."""
    sources = snapshot.watermarked()
    return (
        watermarks.propose_windows(control, sources)
        .join(
            watermarks.pending_rows(control, sources),
            ["source_name", "watermark_start"],
            "left",
        )
        .selectExpr(
            *watermarks.CONTROL_KEY,
            "status",
            "if(status = 'ok', pending_rows, NULL) AS pending_rows",
        )
    )
