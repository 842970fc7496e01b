"""DataFrame transformations that build the models. Nothing here reads or writes storage.

``resolved_df`` always means sales joined to their lookups by ``Snapshot.resolve``.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_max, col, expr, when

from tillmark.functions import money, utc
from tillmark.functions.casts import strict_cast
from tillmark.functions.logic import any_of
from tillmark.operators.changes import Windows
from tillmark.operators.joins import fits_broadcast, match_flag_column, with_keys
from tillmark.operators.parking import build_parking_updates
from tillmark.operators.summaries import (
    MEASURE_INPUT_COLUMNS,
    MEASURE_COLUMNS,
    build_measures,
    summarize,
)
from tillmark.plans.catalog import STATUS, Track
from tillmark.plans.increments import (
    filter_affected_without_shuffle,
    parked_flag_column,
)
from tillmark.plans.snapshot import (
    LOOKUPS,
    Snapshot,
    missing_flag,
    timestamp_column,
    filter_matched_sales,
)
from tillmark.sources.schemas import SALES

# The snapshot read by each run, keyed by run time.
SnapshotsByRun = Mapping[datetime, Snapshot]


def build_status_rows(snapshot: Snapshot) -> DataFrame:
    """Return every sale with its customer attributes and both missing flags."""
    return snapshot.resolve(*LOOKUPS, columns=STATUS.columns).selectExpr(
        *STATUS.columns
    )


def build_parking_rows(
    track: Track,
    resolved_df: DataFrame,
    run_time: datetime,
    previous_df: DataFrame | None = None,
) -> DataFrame:
    """Build the rows to merge into the track's parking table. Each run evaluates all sales, with no change window."""
    parked_column = (
        parked_flag_column(track.lookup)
        if parked_flag_column(track.lookup) in resolved_df.columns
        else None
    )
    return build_parking_updates(
        resolved_df,
        SALES.columns,
        missing_flag(track.lookup),
        track.rejection_reason,
        run_time,
        previous_df,
        parked_column,
    )


def get_lookup_columns(track: Track, windowed: bool = False) -> tuple[str, ...]:
    """Return the lookup columns required by :func:`build_enriched_rows`."""
    return *track.attributes, *(
        timestamp_column(lookup) for lookup in track.required if windowed
    )


def build_enriched_rows(
    track: Track,
    resolved_df: DataFrame,
    run_time: datetime,
    windows: Windows | None = None,
    also: Sequence[str] = (),
) -> DataFrame:
    """Enrich the sales that match the track's required lookups. With ``windows``, keep only affected sales.

    A sale is affected if its timestamp, or that of one of its lookup rows, is in that source's window. This
    includes recovered sales, since the lookup row that recovers them is in the window. The join already
    provides the timestamps, so this is a filter with no extra shuffle. ``also`` lists additional
    columns to keep.
    """
    df = filter_matched_sales(resolved_df, *track.required)
    if windows is not None:
        df = df.filter(
            any_of(
                windows[s.name].contains(timestamp_column(s))
                for s in (SALES, *track.required)
            )
        )
    derived_columns = {
        "sales_amount": money.sales_amount(),
        "loaded_at": utc.literal(run_time),
    }
    return df.withColumns(derived_columns).selectExpr(*track.sales.columns, *also)


def build_enriched_from_sources(
    track: Track, snapshot: Snapshot, run_time: datetime, windows: Windows | None = None
) -> DataFrame:
    """Apply :func:`build_enriched_rows` to a snapshot. If any join shuffles, filter out unaffected sales first."""
    columns = get_lookup_columns(track, windowed=windows is not None)
    if windows is not None and any(
        snapshot.shuffles_sales(lookup, columns) for lookup in track.required
    ):
        if (
            affected_df := filter_affected_without_shuffle(
                snapshot.staged(SALES), snapshot, track.required, windows, {}
            )
        ) is not None:
            resolved_df = snapshot.resolve(
                *track.required, columns=get_lookup_columns(track), part=affected_df
            )
            return build_enriched_rows(track, resolved_df, run_time)
    resolved_df = snapshot.resolve(*track.required, columns=columns)
    return build_enriched_rows(track, resolved_df, run_time, windows)


def build_enriched_from_affected(
    track: Track,
    snapshot: Snapshot,
    affected_df: DataFrame,
    run_time: datetime,
    windows: Windows,
) -> DataFrame:
    """Apply :func:`build_enriched_rows` to the affected sales relevant to this track.

    ``affected_df`` is the result of applying ``filter_affected_without_shuffle`` to the resolved sales.
    """
    conditions = [
        windows[SALES.name].contains(),
        *(match_flag_column(lookup.key) for lookup in track.required),
    ]
    track_df = (
        filter_matched_sales(affected_df, *track.required)
        .filter(any_of(conditions))
        .drop(missing_flag(track.lookup))
    )
    return build_enriched_rows(
        track,
        snapshot.resolve(
            track.lookup, columns=get_lookup_columns(track), part=track_df
        ),
        run_time,
    )


def get_summary_input_columns(
    track: Track, snapshots_by_run: SnapshotsByRun
) -> tuple[str, ...]:
    """Return the columns that :func:`build_summary_rows` needs from the sales loaded by the given runs.

    If joining the attributes would shuffle the sales and all lookup ids are unique, ``loaded_at`` replaces the
    attributes so they can be joined after aggregation.
    """
    lookup = track.lookup
    snapshots = snapshots_by_run.values()
    requires_shuffle = any(
        snapshot.shuffles_sales(lookup, track.attributes) for snapshot in snapshots
    )
    if requires_shuffle and all(
        snapshot.has_id_bitmap(lookup) for snapshot in snapshots
    ):
        return lookup.key, "loaded_at", *MEASURE_INPUT_COLUMNS
    return lookup.key, *track.attributes, *MEASURE_INPUT_COLUMNS


def build_summary_rows(
    track: Track,
    enriched_df: DataFrame,
    run_time: datetime,
    may_have_duplicates: bool = False,
    snapshot: Snapshot | None = None,
    loaded_by: SnapshotsByRun | None = None,
) -> DataFrame:
    """Aggregate the enriched sales to one row per customer or product.

    Sales built from a single ``snapshot`` share its lookup attributes. If they are too large to broadcast and the
    lookup ids are unique, the attributes are joined after aggregation to avoid shuffling them with partial aggregates.
    If the sales have no attribute columns, these are joined in the same way from the ``loaded_by`` snapshots.
    """
    key = track.lookup.key
    if loaded_by and not set(track.attributes) <= set(enriched_df.columns):
        totals_df = _aggregate_across_runs(
            track, enriched_df, loaded_by, may_have_duplicates
        )
    elif (
        snapshot is None
        or fits_broadcast(enriched_df)
        or not snapshot.has_id_bitmap(track.lookup)
    ):
        totals_df = summarize(enriched_df, key, track.attributes, may_have_duplicates)
    else:
        joined_df = summarize(enriched_df, key, (), may_have_duplicates).join(
            snapshot.lookup(track.lookup, track.attributes), key
        )
        totals_df = joined_df.select(key, *track.attributes, *MEASURE_COLUMNS)
    return totals_df.withColumn("updated_at", utc.literal(run_time))


def build_summary_from_sources(
    track: Track, snapshot: Snapshot, run_time: datetime
) -> DataFrame:
    """Compute the same summary as an initial build, without building the enriched sales.

    Sales are aggregated before joining the track's lookup, so the join processes one row per key.
    Amounts are downcast only after the join, so a sale that it drops cannot fail the job with an overflow.
    """
    key = track.lookup.key
    other_lookups = [lookup for lookup in track.required if lookup is not track.lookup]
    totals_df = (
        snapshot.known_sales(*other_lookups)
        .withColumn("sales_amount", money.net_amount())
        .groupBy(key)
        .agg(
            *build_measures(money.REPORT_AMOUNT_TYPE),
            expr("max(abs(sales_amount)) AS largest_amount"),
        )
    )
    amounts_in_range = strict_cast(
        col("largest_amount"), money.SALE_AMOUNT_TYPE, "sales_amount"
    ).isNotNull()
    total = strict_cast(
        col("total_sales_amount"), money.SUMMARY_AMOUNT_TYPE, "total amount"
    )
    return (
        totals_df.join(snapshot.lookup(track.lookup, track.attributes), key)
        .withColumns(
            {
                "total_sales_amount": when(amounts_in_range, total),
                "updated_at": utc.literal(run_time),
            }
        )
        .selectExpr(*track.summary.columns)
    )


def _aggregate_across_runs(
    track: Track,
    sales_df: DataFrame,
    snapshots_by_run: SnapshotsByRun,
    may_have_duplicates: bool,
) -> DataFrame:
    """Aggregate measures per key, taking each attribute's maximum across the runs that still have sales for it."""
    key = track.lookup.key
    run_flags = {
        f"_in_run_{index}": run_time for index, run_time in enumerate(snapshots_by_run)
    }
    flagged_df = sales_df.withColumns(
        {
            flag: col("loaded_at") == utc.literal(run_time)
            for flag, run_time in run_flags.items()
        }
    )
    totals_df = summarize(flagged_df, key, list(run_flags), may_have_duplicates)
    for flag, run_time in run_flags.items():
        lookup_df = snapshots_by_run[run_time].lookup(track.lookup, track.attributes)
        if run_time > min(snapshots_by_run):
            # Later runs load only affected sales, so filter the lookup to their keys to reduce the shuffle.
            lookup_df = with_keys(lookup_df, flagged_df.filter(flag), key)
        totals_df = totals_df.join(
            lookup_df.withColumnsRenamed(
                {name: name + flag for name in track.attributes}
            ),
            key,
            "left",
        )
    max_attributes = (
        array_max(
            array(*(when(col(flag), col(name + flag)) for flag in run_flags))
        ).alias(name)
        for name in track.attributes
    )
    return totals_df.select(key, *max_attributes, *MEASURE_COLUMNS)
