"""Targeted backfills and summary updates that avoid a full refresh."""

from datetime import datetime

from pyspark.sql import DataFrame

from tillmark.errors import MissingTableError
from tillmark.operators.changes import Windows
from tillmark.operators.compare import classify_merge_outcomes
from tillmark.operators.joins import semi_join_lookup, with_keys, without_keys
from tillmark.operators.summaries import has_duplicate_sales
from tillmark.plans.catalog import Track
from tillmark.plans.models import build_summary_rows
from tillmark.plans.snapshot import Sources, as_snapshot
from tillmark.plans.writer import write_table
from tillmark.sources.schemas import SALES
from tillmark.sources.scratch import Scratch
from tillmark.sources.tables import Write
from tillmark.sources.warehouse import Warehouse


def backfill(
    track: Track,
    sources: Sources,
    warehouse: Warehouse,
    run_time: datetime,
    windows: Windows,
) -> Write:
    """Replay explicit windows on an enriched table to load late-arriving rows timestamped before the watermark.

    Watermarks are not advanced. The summary is updated by the next build or by :func:`refresh_affected_summary`.
    """
    if not track.sales.table(warehouse).exists():
        raise MissingTableError(
            f"{track.sales.name} must be built before it can be backfilled"
        )
    return write_table(
        track.sales, as_snapshot(warehouse.spark, sources), warehouse, run_time, windows
    )


def get_merge_outcomes(merge: Write) -> DataFrame:
    """Return the enriched sales written by a merge, each with its ``outcome``: inserted, corrected or unchanged."""
    return classify_merge_outcomes(
        merge.written, merge.before, SALES.key, ignore=["loaded_at"]
    )


def refresh_affected_summary(
    track: Track, merge: Write, warehouse: Warehouse, run_time: datetime
) -> DataFrame:
    """Recompute only the summary rows affected by a merge of enriched sales, and return the summary.

    A key is affected if a merged row references it before or after the merge. Keys with no remaining sales are removed.
    """
    key = track.lookup.key
    summary_table = track.summary.table(warehouse)
    replaced_df = with_keys(merge.before, merge.written, SALES.key)
    with Scratch(warehouse.spark, track.summary.name) as scratch:
        affected_keys_df = scratch.save(
            merge.written.select(key).union(replaced_df.select(key)).distinct()
        )
        affected_sales_df = semi_join_lookup(
            merge.after, affected_keys_df, key, SALES.key
        )
        recomputed_df = build_summary_rows(
            track, affected_sales_df, run_time, has_duplicate_sales(merge.after)
        )
        return summary_table.update(
            lambda df: without_keys(df, affected_keys_df, key).unionByName(
                recomputed_df
            )
        )
