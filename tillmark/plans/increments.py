"""Identify which sales an incremental run must reprocess, and why."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillmark.functions.logic import any_of, is_true
from tillmark.operators.changes import Windows, get_changed_keys
from tillmark.operators.frames import union_all
from tillmark.operators.joins import (
    filter_without_shuffle,
    match_flag_column,
    semi_join_lookup,
)
from tillmark.plans.snapshot import LOOKUPS, Snapshot, missing_flag, timestamp_column
from tillmark.sources.schemas import MUTABLE_SOURCES, SALES, Source

REVISITED = "is_revisited"

# Maps each lookup to its parking table.
ParkingTables = Mapping[Source, DataFrame]


def parked_flag_column(lookup: Source) -> str:
    """Return the name of the column that flags sales present in the lookup's parking table.

    The column is added by :func:`filter_affected_without_shuffle`.
    """
    return match_flag_column(_parked_id_column(lookup))


def filter_affected_without_shuffle(
    sales_df: DataFrame,
    snapshot: Snapshot,
    lookups: Collection[Source],
    windows: Windows,
    parking: ParkingTables,
) -> DataFrame | None:
    """Filter to the affected sales, or return None if that would require a join.

    A sale is affected if it changed, references a changed row in ``lookups``, has no match for a lookup in
    ``parking``, or was previously parked there.

    ``sales_df`` must have the missing flag for each lookup in ``parking``. The result adds a
    :func:`parked_flag_column` for each of those, and a ``match_flag_column`` for the key of each of the
    ``lookups`` indicating whether the lookup row changed.
    """
    if not all(map(snapshot.has_id_bitmap, (*lookups, *parking))):
        return None
    changed_dfs = {
        lookup.key: snapshot.staged(lookup).filter(windows[lookup.name].contains())
        for lookup in lookups
    }
    parked_dfs = {
        _parked_id_column(lookup): df.select(SALES.key).toDF(_parked_id_column(lookup))
        for lookup, df in parking.items()
    }
    condition = any_of([windows[SALES.name].contains(), *map(missing_flag, parking)])
    keyed_df = sales_df.withColumns(dict.fromkeys(parked_dfs, col(SALES.key)))
    affected_df = filter_without_shuffle(
        keyed_df, condition, changed_dfs | parked_dfs, keep_flags=True
    )
    return None if affected_df is None else affected_df.drop(*parked_dfs)


def mark_revisited(
    resolved_df: DataFrame, windows: Windows, parking: ParkingTables
) -> DataFrame:
    """Flag sales that changed, reference a changed lookup row, lack a lookup in ``parking``, or were parked before.

    ``resolved_df`` must have the timestamp of each source in ``windows``. All rows are retained for the status model
    checks, but rows not flagged ``REVISITED`` have everything except their id and missing flags nulled to save storage.
    """
    conditions = [
        windows[s.name].contains(timestamp_column(s))
        for s in MUTABLE_SOURCES
        if s.name in windows
    ]
    df = resolved_df
    if parking:
        parked_ids_df = union_all(
            parking_df.select(SALES.key) for parking_df in parking.values()
        ).distinct()
        df = df.join(
            parked_ids_df.withColumn("_was_parked", lit(True)), SALES.key, "left"
        )
        conditions += ["_was_parked", *map(missing_flag, parking)]
    preserved_columns = {SALES.key, *map(missing_flag, LOOKUPS)}
    exprs = (
        (
            name
            if name in preserved_columns
            else f"if({REVISITED}, {name}, NULL) AS {name}"
        )
        for name in resolved_df.columns
    )
    return df.withColumn(REVISITED, is_true(any_of(conditions))).selectExpr(
        *exprs, REVISITED
    )


def explain_affected_sales(
    snapshot: Snapshot, windows: Windows, parking: ParkingTables
) -> DataFrame:
    """Return each sale that the run's enrichment must reprocess, with one flag per reason.

    - ``is_changed``: the sale's timestamp is in the sales change window.
    - ``by_<lookup>``, for each lookup in ``parking``: the sale's lookup row changed in that lookup's window.
    - ``recovered_<lookup>``: the lookup row referenced by the sale's parked row changed in that window, even if
      the sale now references another key or was deleted from the source.
    """
    sales_df = snapshot.staged(SALES).withColumn(
        "is_changed", windows[SALES.name].contains()
    )
    direct_flags, recovered_dfs = ["is_changed"], {}
    for lookup, parked_df in parking.items():
        changed_keys_df = get_changed_keys(
            snapshot.staged(lookup), lookup.key, windows[lookup.name]
        )
        flag = f"by_{lookup.name}"
        sales_df = snapshot.joiner.left_join(
            sales_df, changed_keys_df.withColumn(flag, lit(True)), lookup.key
        )
        direct_flags.append(flag)
        parked_keys_df = parked_df.select(SALES.key, lookup.key)
        recovered_dfs[f"recovered_{lookup.name}"] = semi_join_lookup(
            parked_keys_df, changed_keys_df, lookup.key, SALES.key
        )

    affected_dfs = [
        sales_df.filter(any_of(direct_flags)).select(SALES.key, *direct_flags)
    ]
    affected_dfs += [
        parked_df.selectExpr(SALES.key, f"true AS {flag}")
        for flag, parked_df in recovered_dfs.items()
    ]
    flag_aggs = (
        is_true(F.max(flag)).alias(flag) for flag in (*direct_flags, *recovered_dfs)
    )
    return union_all(affected_dfs, fill_missing=True).groupBy(SALES.key).agg(*flag_aggs)


def _parked_id_column(lookup: Source) -> str:
    """Return the sales id alias used to match against the lookup's parking table."""
    return f"id_parked_for_{lookup.name}"
