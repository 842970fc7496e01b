"""Reports on how update batches affect the sources. Each expects a snapshot from before the batches are applied."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillmark.operators.frames import union_with_label
from tillmark.operators.versions import find_late_arriving_rows, count_update_types
from tillmark.plans.snapshot import Snapshot
from tillmark.sources.schemas import Source


def late_rows_by_source(
    snapshot: Snapshot, updates: Mapping[Source, DataFrame]
) -> DataFrame:
    """Return late-arriving rows that no watermark window will select."""
    late_rows = {
        source.name: find_late_arriving_rows(
            snapshot.staged(source), df, source.key
        ).withColumnRenamed(source.key, "source_id")
        for source, df in updates.items()
    }
    return union_with_label(late_rows, "source_name")


def update_kinds_by_source(
    snapshot: Snapshot, updates: Mapping[Source, DataFrame]
) -> DataFrame:
    """Count actual changes and no-op updates per source and batch."""
    update_counts = {
        source.name: count_update_types(
            snapshot.raw(source).selectExpr(*source.columns), df, source.key
        )
        for source, df in updates.items()
    }
    return union_with_label(update_counts, "source_name")
