"""Change tracking across update batches: version history, update types and late-arriving rows.

Exact duplicates are removed before window functions run, so each key has at most one row per batch.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lag,
    lead,
    lit,
    row_number,
    struct,
)

from tillmark.operators.joins import build_key_set
from tillmark.sources.schemas import BATCH_COLUMN, UPDATED_AT_COLUMN


def build_version_history(
    table: DataFrame, updates: DataFrame, key: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history, starting a new version whenever a key's ``tracked_columns`` change.

    Each version is the row that introduced it, plus ``version_no``, ``from_batch_no`` (0 for the base
    table row) and ``to_batch_no`` (the batch where the next version starts, or null for the latest).
    """
    window = _batch_order_window(key)
    values = struct(*tracked_columns)
    rows = table.unionByName(updates.distinct(), allowMissingColumns=True)
    versions = rows.withColumn(
        "_repeats", values.eqNullSafe(lag(values).over(window))
    ).filter("NOT _repeats")
    return versions.select(
        *table.columns,
        row_number().over(window).alias("version_no"),
        coalesce(BATCH_COLUMN, lit(0)).alias("from_batch_no"),
        lead(BATCH_COLUMN).over(window).alias("to_batch_no"),
    )


def count_update_types(table: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Count each batch's new rows, changed rows, timestamp-only updates, unchanged rows and extra duplicates."""
    window = _batch_order_window(key)
    values = struct(*(name for name in table.columns if name != UPDATED_AT_COLUMN))
    deduplicated = updates.groupBy(*updates.columns).agg(count("*").alias("_copies"))
    rows = table.join(build_key_set(updates, key), key, "left_semi").unionByName(
        deduplicated, allowMissingColumns=True
    )
    compared = rows.select(
        BATCH_COLUMN,
        "_copies",
        values.alias("now"),
        lag(values).over(window).alias("before"),
        col(UPDATED_AT_COLUMN)
        .eqNullSafe(lag(UPDATED_AT_COLUMN).over(window))
        .alias("same_stamp"),
    )
    return (
        compared.filter("_copies IS NOT NULL")
        .groupBy(BATCH_COLUMN)
        .agg(
            expr("count_if(before IS NULL) AS new_rows"),
            expr("count_if(before <> now) AS changed_rows"),
            expr("count_if(before = now AND NOT same_stamp) AS stamp_only_rows"),
            expr("count_if(before = now AND same_stamp) AS identical_rows"),
            expr("sum(_copies - 1) AS repeated_rows"),
        )
    )


def find_late_arriving_rows(
    table: DataFrame, updates: DataFrame, key: str
) -> DataFrame:
    """Return updates that incremental loads will miss because their timestamp is null or not after the ``watermark``.

    The watermark is the latest timestamp seen before the row's batch. ``is_new`` marks a key's first occurrence.
    """
    deduplicated = updates.select(key, BATCH_COLUMN, UPDATED_AT_COLUMN).distinct()
    max_ts = F.max(UPDATED_AT_COLUMN).alias("newest")
    batch_maxima = (
        updates.groupBy(BATCH_COLUMN)
        .agg(max_ts)
        .unionByName(table.agg(max_ts), allowMissingColumns=True)
    )
    prior_batches = Window.orderBy(asc_nulls_first(BATCH_COLUMN)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    batch_watermarks = broadcast(
        batch_maxima.select(
            BATCH_COLUMN, F.max("newest").over(prior_batches).alias("watermark")
        )
    )
    existing_keys = table.select(key).join(
        build_key_set(updates, key), key, "left_semi"
    )
    return (
        existing_keys.unionByName(deduplicated, allowMissingColumns=True)
        .withColumn("is_new", row_number().over(_batch_order_window(key)) == 1)
        .join(batch_watermarks, BATCH_COLUMN)
        .filter(f"{UPDATED_AT_COLUMN} IS NULL OR {UPDATED_AT_COLUMN} <= watermark")
        .select(key, BATCH_COLUMN, UPDATED_AT_COLUMN, "watermark", "is_new")
    )


def _batch_order_window(key: str) -> WindowSpec:
    """Return a window partitioned by key and ordered by batch. The base table row has a null batch and sorts first."""
    return Window.partitionBy(key).orderBy(asc_nulls_first(BATCH_COLUMN))
