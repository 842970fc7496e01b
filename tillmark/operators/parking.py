"""Parking (quarantine) tables: one history record for every row that has ever failed a lookup.

==============  ===========  ===========  ===========  ===========
parked before   missing now  parked_at    is_resolved  resolved_at
==============  ===========  ===========  ===========  ===========
no              no           (no row)
no              yes          run time     false        null
yes             yes          unchanged    false        null
yes, open       no           unchanged    true         run time
yes, resolved   no           unchanged    true         unchanged
==============  ===========  ===========  ===========  ===========

A parked row that is no longer in the source produces no update, so a merge leaves it unchanged.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tillmark.functions import utc
from tillmark.operators.joins import filter_without_shuffle, fits_broadcast


def build_parking_updates(
    df: DataFrame,
    columns: Sequence[str],
    missing_flag: str,
    reason: str,
    run_time: datetime,
    previous: DataFrame | None = None,
    parked_flag: str | None = None,
) -> DataFrame:
    """Build parking table updates for rows that currently fail the lookup or were parked in ``previous``.

    ``columns`` are copied from ``df`` with their current values; the first is the key. If ``parked_flag``
    names a column that already marks the rows in ``previous``, it is used instead of searching for their keys.
    """
    key = columns[0]
    now = utc.literal(run_time)
    is_missing = col(missing_flag)
    if previous is None:
        candidates = df.filter(is_missing)
        parked_at = resolved_at = now
    else:
        history = previous.select(
            key, "parked_at", "resolved_at", lit(True).alias("_was_parked")
        )
        if parked_flag:
            filtered = df.filter(is_missing | col(parked_flag))
        else:
            filtered = (
                None
                if fits_broadcast(history)
                else filter_without_shuffle(df, is_missing, {key: history})
            )
        candidates = (
            (df if filtered is None else filtered)
            .join(history, key, "left")
            .filter(is_missing | col("_was_parked"))
        )
        parked_at = coalesce("parked_at", now)
        resolved_at = coalesce("resolved_at", now)
    return candidates.select(
        *columns,
        lit(reason).alias("rejection_reason"),
        parked_at.alias("parked_at"),
        (~is_missing).alias("is_resolved"),
        when(~is_missing, resolved_at).alias("resolved_at"),
    )
