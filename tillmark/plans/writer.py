"""Write the six output tables: a full load on the first run, incremental merges afterwards."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame

from tillmark.functions.logic import any_of
from tillmark.operators.changes import Windows, require_windows
from tillmark.operators.joins import match_flag_column
from tillmark.plans import models
from tillmark.plans.catalog import TRACKS, Model, Track, get_track
from tillmark.plans.increments import (
    REVISITED,
    ParkingTables,
    filter_affected_without_shuffle,
    mark_revisited,
)
from tillmark.plans.snapshot import LOOKUPS, Snapshot, missing_flag
from tillmark.sources.schemas import SALES, Source
from tillmark.sources.scratch import Scratch
from tillmark.sources.tables import Write
from tillmark.sources.warehouse import Warehouse


class TableWriter:
    """Writes a draft version of each given table for one run. The caller is responsible for publishing the drafts.

    Existing parking and enriched tables are upserted unless ``full_refresh`` is set. Upserting into
    an enriched table requires change ``windows`` for its sources. Summaries are always overwritten.
    """

    def __init__(
        self,
        tables: Collection[Model],
        warehouse: Warehouse,
        run_time: datetime,
        windows: Windows | None = None,
        full_refresh: bool = False,
    ):
        self._run_time = run_time
        self._tables = {model: model.table(warehouse) for model in tables}
        self._per_sale = [
            model for model in tables if model is not get_track(model).summary
        ]
        self._merging = [
            model
            for model in self._per_sale
            if not full_refresh and self._tables[model].exists()
        ]
        windowed_sources = {
            source
            for track in TRACKS
            if track.sales in self._merging
            for source in (SALES, *track.required)
        }
        self._windows = require_windows(windows, windowed_sources)

    def resolve(self, snapshot: Snapshot, scratch: Scratch) -> DataFrame | None:
        """Join sales once to each lookup the parking and enriched tables need; return None if there are no such tables.

        A join shared by several tables is materialized. If all are upserted, only potentially affected sales
        are materialized in full.

        If joining the lookup columns requires a shuffle but the match flags do not, only the flags are added. Each
        enriched table then joins its own columns to the sales it writes, to avoid shuffling another table's strings.
        """
        if not self._per_sale:
            return None
        columns = {
            name for model in self._per_sale for name in self._lookup_columns(model)
        }
        lookups = [
            lookup
            for lookup in LOOKUPS
            if any(lookup in _get_required_lookups(model) for model in self._per_sale)
        ]
        requires_shuffle = any(
            snapshot.shuffles_sales(lookup, columns) for lookup in lookups
        )
        if requires_shuffle and not any(map(snapshot.shuffles_sales, lookups)):
            return snapshot.resolve(*lookups)
        resolved_df = snapshot.resolve(*lookups, columns=columns)
        if len(self._per_sale) == 1:
            return resolved_df
        if self._merging == self._per_sale:
            resolved_df = mark_revisited(resolved_df, self._windows, self._parking())
        return scratch.save(resolved_df)

    def narrow(
        self, snapshot: Snapshot, resolved_df: DataFrame | None, scratch: Scratch
    ) -> DataFrame | None:
        """Filter ``resolved_df`` to the sales that :meth:`draft` needs.

        Sales with only the match flags are not yet materialized, so each table would run a full scan for a few rows.
        Instead, one scan materializes the rows that any table needs. An overwritten enriched table reads the source.
        """
        enriched_tracks = [track for track in TRACKS if track.sales in self._per_sale]
        if len(self._per_sale) <= 1 or all(
            _has_attributes(resolved_df, track) for track in enriched_tracks
        ):
            return resolved_df
        filtered_df = None
        if self._merging == self._per_sale:
            lookups = [lookup for lookup in LOOKUPS if lookup.name in self._windows]
            filtered_df = filter_affected_without_shuffle(
                resolved_df, snapshot, lookups, self._windows, self._parking()
            )
        elif not self._merging and all(
            track.parking in self._per_sale for track in TRACKS
        ):
            filtered_df = resolved_df.filter(any_of(map(missing_flag, LOOKUPS)))
        return resolved_df if filtered_df is None else scratch.save(filtered_df)

    def draft(self, model: Model, snapshot: Snapshot, resolved_df: DataFrame) -> Write:
        """Write a draft of a parking or enriched table from the output of :meth:`resolve` or :meth:`narrow`."""
        track = get_track(model)
        table = self._tables[model]
        is_incremental = model in self._merging
        windows = self._windows if is_incremental else None
        if REVISITED in resolved_df.columns:
            resolved_df = resolved_df.filter(REVISITED)
        if model is track.parking:
            existing_df = self._parked(track) if is_incremental else None
            output_df = models.build_parking_rows(
                track, resolved_df, self._run_time, existing_df
            )
        elif _has_attributes(resolved_df, track):
            output_df = models.build_enriched_rows(
                track, resolved_df, self._run_time, windows
            )
        elif match_flag_column(track.lookup.key) in resolved_df.columns:
            output_df = models.build_enriched_from_affected(
                track, snapshot, resolved_df, self._run_time, windows
            )
        else:
            output_df = models.build_enriched_from_sources(
                track, snapshot, self._run_time, windows
            )
        return (
            table.draft_merge(output_df)
            if is_incremental
            else table.draft_replacement(output_df)
        )

    def draft_summary(
        self,
        track: Track,
        snapshot: Snapshot,
        enriched_df: DataFrame,
        may_have_duplicate_ids: bool,
    ) -> Write:
        """Write a draft of a summary by aggregating its entire enriched table."""
        is_full_load = (
            track.sales in self._per_sale and track.sales not in self._merging
        )
        summary_df = models.build_summary_rows(
            track,
            enriched_df,
            self._run_time,
            may_have_duplicate_ids,
            snapshot if is_full_load else None,
        )
        return self._tables[track.summary].draft_replacement(summary_df)

    def _parked(self, track: Track) -> DataFrame:
        return self._tables[track.parking].read()

    def _parking(self) -> ParkingTables:
        return {
            track.lookup: self._parked(track)
            for track in TRACKS
            if track.parking in self._merging
        }

    def _lookup_columns(self, model: Model) -> tuple[str, ...]:
        track = get_track(model)
        return (
            models.get_lookup_columns(track, windowed=model in self._merging)
            if model is track.sales
            else ()
        )


def write_table(
    model: Model,
    snapshot: Snapshot,
    warehouse: Warehouse,
    run_time: datetime,
    windows: Windows | None = None,
) -> Write:
    """Write and publish a single parking or enriched table without running data quality checks."""
    writer = TableWriter([model], warehouse, run_time, windows)
    with Scratch(warehouse.spark, model.name) as scratch:
        return writer.draft(
            model, snapshot, writer.resolve(snapshot, scratch)
        ).publish()


def _has_attributes(resolved_df: DataFrame, track: Track) -> bool:
    return set(track.attributes) <= set(resolved_df.columns)


def _get_required_lookups(model: Model) -> tuple[Source, ...]:
    track = get_track(model)
    return track.required if model is track.sales else (track.lookup,)
