"""Keyed upserts: matched rows are fully replaced, new rows are inserted, and nothing is deleted."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, isnull

from tillmark.errors import MergeError
from tillmark.operators.joins import (
    filter_without_shuffle,
    fits_broadcast,
    split_duplicate_keys,
    without_keys,
)
from tillmark.sources.schemas import BATCH_COLUMN


def upsert(target: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Return ``target`` with ``rows`` upserted by ``key``. Keys in ``rows`` must be unique."""
    return rows.unionByName(without_keys(target, rows, key))


def latest_per_key(
    versions: DataFrame, key: str, order: str = BATCH_COLUMN
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the highest ``order``.

    Spark also applies the one-row limit before the shuffle, so heavily duplicated keys don't cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(desc(order)))
    return (
        versions.withColumn("_position", row_number)
        .filter("_position = 1")
        .drop("_position")
    )


def apply_updates(table: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Apply all update batches to the table, keeping each key's highest batch regardless of timestamps.

    For large updates, only rows with potentially duplicate keys are shuffled for deduplication.
    """
    unchanged = without_keys(table, updates, key)
    if not fits_broadcast(updates) and (parts := split_duplicate_keys(updates, key)):
        unique_rows, duplicate_candidates = parts
        latest = latest_per_key(duplicate_candidates, key).unionByName(unique_rows)
    else:
        latest = latest_per_key(updates, key)
    return latest.drop(BATCH_COLUMN).unionByName(unchanged)


def filter_newer_rows(rows: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Return rows whose key is new or whose batch is higher than that of the stored row."""
    stored = stored.select(
        col(key).alias("_stored_key"), col(BATCH_COLUMN).alias("_stored_batch")
    )
    return rows.join(
        stored,
        expr(f"{key} = _stored_key AND {BATCH_COLUMN} <= _stored_batch"),
        "left_anti",
    )


def require_unique_keys(rows: DataFrame, key: str, target: str) -> None:
    """Raise ``MergeError`` on null or duplicate keys, which would make the merge ambiguous."""
    violation = (
        rows.groupBy(key)
        .count()
        .filter(f"count > 1 OR {key} IS NULL")
        .orderBy(key)
        .first()
    )
    if violation is not None:
        raise MergeError(
            f"cannot merge into {target}: {key} {violation[key]} occurs in {violation['count']} row(s)"
        )


def require_one_version_per_batch(updates: DataFrame, key: str, target: str) -> None:
    """Raise ``MergeError`` if a batch has conflicting rows for a key. Exact duplicates are allowed.

    For large updates, only rows whose key is duplicated within a batch are shuffled in full and compared.
    """
    if not fits_broadcast(updates):
        duplicate_keys = updates.groupBy(key, BATCH_COLUMN).count().filter("count > 1")
        candidates = filter_without_shuffle(updates, isnull(key), {key: duplicate_keys})
        updates = updates if candidates is None else candidates
    versions = updates.groupBy(key, BATCH_COLUMN).agg(
        expr("min(struct(*)) <=> max(struct(*)) AS agree")
    )
    conflict = versions.filter("NOT agree").orderBy(key, BATCH_COLUMN).first()
    if conflict is not None:
        raise MergeError(
            f"cannot merge into {target}: batch {conflict[BATCH_COLUMN]} has differing rows for {key} {conflict[key]}"
        )
