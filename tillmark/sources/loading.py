"""Maintain the stored source tables through an initial load and incremental batch upserts."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from tillmark.errors import TillmarkError
from tillmark.functions.logic import any_of, true_condition_names
from tillmark.operators.frames import from_records, union_all
from tillmark.operators.merge import latest_per_key, require_one_version_per_batch
from tillmark.session import map_concurrently, run_concurrently
from tillmark.sources.parquet import read_extract, get_source_table
from tillmark.sources.schemas import BATCH_COLUMN, SOURCES, Source
from tillmark.sources.tables import Table, Write


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of each table."""
    indexed = union_all(
        df.selectExpr(f"{index} AS number") for index, df in enumerate(tables.values())
    )
    counts = indexed.selectExpr(
        *(
            f"count_if(number = {index}) AS `{name}`"
            for index, name in enumerate(tables)
        )
    )
    return counts.unpivot([], None, "table_name", "row_count")


def get_rejected_table(spark: SparkSession, location: str, source: Source) -> Table:
    """Return the table of rows rejected by the last load, each with its ``null_columns``."""
    return Table(spark, f"{location}/refused/{source.table}")


def load_sources(spark: SparkSession, extract_folder: str, location: str) -> DataFrame:
    """Create or replace the five source tables at ``location`` from Parquet extracts.

    Every column is required, so rows containing nulls are rejected. Returns the counts of rows read, loaded
    and rejected per table. A table is published only if the written row counts reconcile with the input.
    """

    def load_source(source: Source) -> dict:
        extract = read_extract(spark, extract_folder, source)
        null_checks = {name: isnull(name) for name in source.columns}
        has_null = any_of(null_checks.values())
        rejected = (
            extract.filter(has_null)
            .withColumn("null_columns", true_condition_names(null_checks))
            .hint("rebalance")
        )
        rejected_write = get_rejected_table(spark, location, source).draft_replacement(
            rejected
        )
        valid_write = get_source_table(spark, location, source).draft_replacement(
            extract.filter(~has_null), try_in_place=True
        )
        counts = _collect_row_counts(
            rows_read=extract,
            rows_refused=rejected_write.written,
            rows_loaded=valid_write.written,
        )
        if counts["rows_read"] != counts["rows_loaded"] + counts["rows_refused"]:
            raise TillmarkError(f"the load of {source.table} doesn't add up: {counts}")
        rejected_write.publish()
        valid_write.publish()
        return {"table_name": source.table, **counts}

    metrics = map_concurrently(
        spark, load_source, sorted(SOURCES, key=lambda source: source.table)
    )
    return from_records(
        spark,
        metrics,
        "table_name string, rows_read bigint, rows_loaded bigint, rows_refused bigint",
    )


def list_batch_numbers(updates: Iterable[DataFrame]) -> list[int]:
    """Return the distinct batch numbers across all update tables, in ascending order."""
    batch_numbers = union_all(df.select(BATCH_COLUMN) for df in updates).distinct()
    return sorted(row[BATCH_COLUMN] for row in batch_numbers.collect())


def upsert_batch(table: Table, updates: DataFrame, batch_no: int) -> Write:
    """Upsert one batch into a source table.

    Exact duplicates are dropped, and conflicting rows for the same key fail the merge. The upsert is idempotent.
    """
    return _stage_batch_merge(table, updates, batch_no).publish()


def upsert_batches(table: Table, updates: DataFrame) -> None:
    """Upsert multiple batches in a single merge, with the same result as applying them in order."""
    _, merge = run_concurrently(
        table.spark,
        lambda: require_one_version_per_batch(updates, table.key, table.path),
        lambda: table.draft_merge(
            latest_per_key(updates, table.key).drop(BATCH_COLUMN)
        ),
    )
    merge.publish()


def apply_deliveries(
    spark: SparkSession, updates: Mapping[Source, DataFrame], location: str
) -> DataFrame:
    """Upsert each batch in order into the source tables at ``location``.

    Returns the inserted, updated and total row counts per batch and table. A merge is
    published only if the stored table grows by exactly the number of rows inserted.
    """
    batch_numbers = list_batch_numbers(updates.values())

    def apply_batches(source: Source) -> list[dict]:
        table = get_source_table(spark, location, source)
        records = []
        row_count = table.read().count()
        for batch_no in batch_numbers:
            counts = _upsert_and_verify(table, updates[source], batch_no, row_count)
            records.append({"batch_no": batch_no, "table_name": source.table, **counts})
            row_count = counts["row_count"]
        return records

    return from_records(
        spark,
        (
            record
            for records in map_concurrently(spark, apply_batches, updates)
            for record in records
        ),
        "batch_no int, table_name string, rows_inserted bigint, rows_updated bigint, row_count bigint",
    )


def _stage_batch_merge(table: Table, updates: DataFrame, batch_no: int) -> Write:
    return table.draft_merge(
        updates.filter(col(BATCH_COLUMN) == batch_no).drop(BATCH_COLUMN).distinct()
    )


def _upsert_and_verify(
    table: Table, updates: DataFrame, batch_no: int, rows_before: int
) -> dict[str, int]:
    merge = _stage_batch_merge(table, updates, batch_no)
    counts = _collect_row_counts(
        written=merge.written,
        replaced=table.read_matching(merge.written),
        after=merge.after,
    )
    rows_inserted = counts["written"] - counts["replaced"]
    if counts["after"] != rows_before + rows_inserted:
        raise TillmarkError(
            f"batch {batch_no} doesn't add up in {table.path}, which held {rows_before} rows: {counts}"
        )
    merge.publish()
    return {
        "rows_inserted": rows_inserted,
        "rows_updated": counts["replaced"],
        "row_count": counts["after"],
    }


def _collect_row_counts(**tables: DataFrame) -> dict[str, int]:
    return dict(count_table_rows(tables).collect())
