"""The retail data directory and the run schedule that the queries replay against it.

The directory contains, each as ``<name>.parquet``: the five sources as of the end of 2025; subsequent
monthly update batches in ``sales_updates``, ``customer_updates`` and ``product_updates``; the inherited
parking table ``prior_parked_sales``; and the control table ``source_watermarks``.
"""

from collections.abc import Iterable, Sequence
from datetime import datetime, timezone
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from tillmark.functions import utc
from tillmark.operators.changes import ChangeWindow
from tillmark.operators.merge import apply_updates, upsert
from tillmark.plans.build import BuildResult, build
from tillmark.plans.catalog import Track
from tillmark.plans.models import (
    build_enriched_from_sources,
    build_summary_from_sources,
)
from tillmark.plans.snapshot import Snapshot
from tillmark.session import map_concurrently, once_per_item, run_concurrently
from tillmark.sources.parquet import read_with_schema, read_updates, get_source_table
from tillmark.sources.schemas import (
    MUTABLE_SOURCES,
    CONTROL_SCHEMA,
    PARKING_SCHEMA,
    SALES,
    SOURCES,
    Source,
)
from tillmark.sources.scratch import Scratch, new_scratch_path
from tillmark.sources.warehouse import Warehouse
from tillmark.streaming.runner import stream_updates

PIPELINE = "retail_sales"

FIRST_RUN = datetime(2026, 1, 1, tzinfo=timezone.utc)
QUARTER_RUN = datetime(2026, 4, 1, tzinfo=timezone.utc)
FOLLOW_UP_RUN = datetime(2026, 4, 2, tzinfo=timezone.utc)

# Change windows for the quarterly run, which processes all Q1 update batches at once.
QUARTER_WINDOWS = {
    "sales": ChangeWindow("2026-01-01", "2026-03-31"),
    "customer": ChangeWindow("2025-12-31", "2026-03-30"),
    "product": ChangeWindow("2025-12-30", "2026-03-29"),
}

# The previous quarter, reprocessed to pick up late-arriving rows.
BACKFILL_WINDOWS = dict.fromkeys(
    QUARTER_WINDOWS, ChangeWindow("2025-10-01", "2026-01-01")
)


def run_time_after_batch(batch_no: int) -> datetime:
    """Return the time of the run that follows the given monthly batch."""
    year_offset, month_index = divmod(FIRST_RUN.month - 1 + batch_no, 12)
    return FIRST_RUN.replace(year=FIRST_RUN.year + year_offset, month=month_index + 1)


class Dataset:
    """Read-only access to a data directory for a single query.

    ``initial`` is the snapshot of the original sources; ``current`` has all update batches applied.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.folder = data_dir
        self.initial = Snapshot(
            lambda source: read_with_schema(
                spark, data_dir, source.table, source.schema
            )
        )
        self.current = Snapshot(self._with_updates)
        self.updates = once_per_item(partial(read_updates, spark, data_dir))

    def all_updates(self) -> dict[Source, DataFrame]:
        return {source: self.updates(source) for source in MUTABLE_SOURCES}

    def update_stream(self, source: Source) -> DataFrame:
        """Read the update batches as a stream. The file source requires a directory or glob, hence the braces."""
        return stream_updates(
            self.spark, f"{self.folder}/{{{source.updates_table}.parquet}}", source
        )

    def inherited_parking(self) -> DataFrame:
        return read_with_schema(
            self.spark, self.folder, "prior_parked_sales", PARKING_SCHEMA
        )

    def control(self) -> DataFrame:
        return read_with_schema(
            self.spark, self.folder, "source_watermarks", CONTROL_SCHEMA
        )

    @cached_property
    def warehouse(self) -> Warehouse:
        """An initially empty warehouse for this query's tables."""
        return Warehouse(
            self.spark, new_scratch_path(self.spark, "warehouse"), "retail"
        )

    @cached_property
    def scratch(self) -> Scratch:
        """A scratch directory for intermediate results that the returned DataFrame still depends on."""
        return Scratch(self.spark, "query")

    @property
    def source_location(self) -> str:
        return self.warehouse.layer_path("sources")

    def store_sources(
        self, snapshot: Snapshot, sources: Iterable[Source] = SOURCES
    ) -> str:
        """Load sources into the warehouse so that updates can be merged into them, and return their location."""
        location = self.source_location
        map_concurrently(
            self.spark,
            lambda s: get_source_table(self.spark, location, s).load(snapshot.raw(s)),
            sources,
        )
        return location

    def build_quarter(self) -> BuildResult:
        """Run the initial build, store the updated sources at ``source_location``, then run the quarterly build."""
        warehouse = self.warehouse
        initial_build = partial(build, self.initial, warehouse, FIRST_RUN)
        run_concurrently(
            self.spark, initial_build, partial(self.store_sources, self.current)
        )
        return build(
            self.source_location, warehouse, QUARTER_RUN, windows=QUARTER_WINDOWS
        )

    def first_sales(self, track: Track) -> DataFrame:
        """Return the enriched sales for the initial run."""
        return build_enriched_from_sources(track, self.initial, FIRST_RUN)

    def first_summary(self, track: Track) -> DataFrame:
        """Return the summary for the initial run."""
        return build_summary_from_sources(track, self.initial, FIRST_RUN)

    def quarter_changes(self, track: Track) -> DataFrame:
        """Return the enriched sales that the quarterly run upserts."""
        return build_enriched_from_sources(
            track, self.current, QUARTER_RUN, QUARTER_WINDOWS
        )

    def merged_sales(self, track: Track, columns: Sequence[str] = ()) -> DataFrame:
        """Return the enriched sales after the initial and quarterly runs, optionally pruned to ``columns``."""
        track = track.narrowed(columns) if columns else track
        materialized_df = self.scratch.save(
            self.quarter_changes(track).drop("loaded_at")
        )
        changes_df = materialized_df.withColumn(
            "loaded_at", utc.literal(QUARTER_RUN)
        ).select(*track.sales.columns)
        return upsert(self.first_sales(track), changes_df, SALES.key)

    def rebuilt_sales(self, track: Track) -> DataFrame:
        """Return the enriched sales that a full refresh of the current sources would produce."""
        return build_enriched_from_sources(track, self.current, QUARTER_RUN)

    def _with_updates(self, source: Source) -> DataFrame:
        df = self.initial.raw(source)
        return (
            apply_updates(df, self.updates(source), source.key)
            if source in MUTABLE_SOURCES
            else df
        )
