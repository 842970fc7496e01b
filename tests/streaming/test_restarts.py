"""Test each streaming job against its reference SQL, reading shuffled files one at a time across stops and crashes."""

import os
import random
import time
from contextlib import suppress

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from tests.support.duck import assert_same_rows
from tests.support.extract_files import MALFORMED, WELL_FORMED, write_extract
from tests.support.rows import (
    collect_row_counts,
    customer,
    make_df,
    collect_by_key,
    write_parquet,
)
from tillmark.queries import load_equivalent_sql
from tillmark.queries.dataset import Dataset
from tillmark.sources.extracts import quarantine_table, raw_table
from tillmark.sources.schemas import (
    BATCH_COLUMN,
    CUSTOMER,
    PRODUCT,
    SALES,
    UPDATED_AT_COLUMN,
)
from tillmark.sources.tables import Table
from tillmark.streaming import extracts, merges, parking, screening, totals
from tillmark.streaming.runner import stream_updates

# Indexes of each stream's files that land before the job's first run and before its second run.
ARRIVAL_BATCHES = ((0, 1), (2,))
FILE_COUNT = 3
MAX_RESTARTS = 6
SECONDS_PER_YEAR = 365 * 24 * 3600


def backdate_if_late(path, file_index):
    """Set the mtime of files in the second arrival batch to a year ago, simulating restored or moved files."""
    if file_index in ARRIVAL_BATCHES[1]:
        os.utime(path, (time.time() - SECONDS_PER_YEAR,) * 2)


@pytest.fixture
def catch_up(monkeypatch):
    """Run a job until it catches up, crashing once per table between the table commit and Spark's checkpoint commit."""
    original_publish, crashes = Table.publish, []

    def publish_and_crash(table, version, step=None):
        original_publish(table, version, step)
        if table.version().number == 2:
            crashes.append(table.path)
            raise RuntimeError("crashed on purpose")

    def run(start_job):
        for _ in range(MAX_RESTARTS):
            previous_crash_count = len(crashes)
            with suppress(StreamingQueryException):
                return start_job().awaitTermination()
            if len(crashes) == previous_crash_count:
                break
        return start_job().awaitTermination()

    monkeypatch.setattr(Table, "publish", publish_and_crash)
    yield run
    assert crashes


@pytest.fixture
def follow(spark, odd_folder, tmp_path, catch_up):
    """Write the source updates in arrival batches, letting the job catch up after each batch."""

    def write_update_file(source, file_index):
        updates = pq.read_table(f"{odd_folder}/{source.updates_table}.parquet")
        shuffled_indexes = random.Random(source.name).sample(
            range(len(updates)), len(updates)
        )
        (tmp_path / source.name).mkdir(exist_ok=True)
        pq.write_table(
            updates.take(shuffled_indexes[file_index::FILE_COUNT]),
            tmp_path / source.name / f"{file_index}.parquet",
        )
        backdate_if_late(tmp_path / source.name / f"{file_index}.parquet", file_index)

    def run(start_job, *sources):
        for arrival_batch in ARRIVAL_BATCHES:
            for source in sources:
                for file_index in arrival_batch:
                    write_update_file(source, file_index)
            catch_up(
                lambda: start_job(
                    *(
                        stream_updates(spark, str(tmp_path / s.name), s, 1)
                        for s in sources
                    )
                )
            )

    return run


@pytest.fixture
def initial(spark, odd_folder):
    return Dataset(spark, odd_folder).initial


def test_parked_sales_match_sql_after_restarts(follow, initial, warehouse, odd_folder):
    follow(
        lambda *update_dfs: parking.track_parked_sales(
            *update_dfs, initial.raw(CUSTOMER), warehouse
        ),
        SALES,
        CUSTOMER,
    )
    assert_same_rows(
        parking.read_parked_sales(warehouse),
        odd_folder,
        load_equivalent_sql("stream_parking_recovery"),
    )


def test_product_totals_match_sql_after_restarts(
    follow, initial, warehouse, odd_folder
):
    follow(
        lambda updates_df: totals.total_by_product(updates_df, initial, warehouse),
        SALES,
    )
    assert_same_rows(
        totals.read_product_totals(warehouse),
        odd_folder,
        load_equivalent_sql("stream_product_totals"),
    )


def test_store_changes_match_sql_after_restarts(
    follow, foreign_session, warehouse, odd_folder
):
    follow(lambda updates_df: totals.count_store_changes(updates_df, warehouse), SALES)
    assert_same_rows(
        totals.read_store_changes(warehouse),
        odd_folder,
        load_equivalent_sql("stream_daily_store_changes"),
    )


def test_sales_validation_matches_sql_after_restarts(follow, warehouse, odd_folder):
    follow(lambda updates_df: screening.validate_sales(updates_df, warehouse), SALES)
    assert_same_rows(
        screening.summarize_validation(warehouse),
        odd_folder,
        load_equivalent_sql("stream_sales_checks"),
    )


def test_each_extract_is_loaded_once(catch_up, warehouse, tmp_path):
    for arrival_batch in ARRIVAL_BATCHES:
        for file_index in arrival_batch:
            write_extract(
                tmp_path / "landing" / "product" / f"{file_index}.csv",
                [*WELL_FORMED, "", *MALFORMED],
            )
            backdate_if_late(
                tmp_path / "landing" / "product" / f"{file_index}.csv", file_index
            )
        catch_up(
            lambda: extracts.ingest_extracts(
                str(tmp_path / "landing"), PRODUCT, warehouse, files_per_batch=1
            )
        )

    for get_table, lines in (raw_table, WELL_FORMED), (quarantine_table, MALFORMED):
        assert collect_row_counts(
            get_table(warehouse, PRODUCT).read(), "file_name"
        ) == {(f"{n}.csv",): len(lines) for n in range(FILE_COUNT)}


def test_file_with_missing_column_fails_stream_and_leaves_table_unchanged(
    spark, warehouse, tmp_path
):
    incomplete_schema = StructType(
        [column for column in CUSTOMER.updates_schema if column.name != "is_active"]
    )
    for file_index, schema in enumerate(
        (CUSTOMER.updates_schema, incomplete_schema, CUSTOMER.updates_schema)
    ):
        write_parquet(
            tmp_path / "landing" / f"{file_index}.parquet",
            schema,
            [customer(file_index, batch_no=1)],
        )
    updates_df = stream_updates(spark, str(tmp_path / "landing"), CUSTOMER)
    initial_df = make_df(spark, CUSTOMER.schema, [customer(1)])

    with pytest.raises(
        StreamingQueryException, match="1.parquet lacks the columns is_active"
    ):
        merges.upsert_source(
            updates_df, initial_df, CUSTOMER, warehouse
        ).awaitTermination()
    assert collect_by_key(
        merges.get_current_table(warehouse, CUSTOMER).read(), "is_active"
    ) == {1: True}


def test_store_changes_fail_on_missing_timestamp_column_and_recover_after_fix(
    spark, warehouse, odd_folder, tmp_path
):
    def count_changes():
        totals.count_store_changes(
            stream_updates(spark, str(landing_dir), SALES), warehouse
        ).awaitTermination()

    updates = pq.read_table(f"{odd_folder}/{SALES.updates_table}.parquet")
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    pq.write_table(updates.drop_columns(UPDATED_AT_COLUMN), landing_dir / "0.parquet")
    with pytest.raises(
        StreamingQueryException,
        match=f"0.parquet lacks the columns {UPDATED_AT_COLUMN}",
    ):
        count_changes()

    pq.write_table(updates, landing_dir / "0.parquet")
    count_changes()
    assert_same_rows(
        totals.read_store_changes(warehouse),
        odd_folder,
        load_equivalent_sql("stream_daily_store_changes"),
    )


def test_sales_validation_fails_on_missing_batch_column_and_recovers_after_fix(
    spark, warehouse, odd_folder, tmp_path
):
    def run_validation():
        screening.validate_sales(
            stream_updates(spark, str(landing_dir), SALES), warehouse
        ).awaitTermination()

    updates = pq.read_table(f"{odd_folder}/{SALES.updates_table}.parquet")
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    pq.write_table(updates.drop_columns(BATCH_COLUMN), landing_dir / "0.parquet")
    with pytest.raises(
        StreamingQueryException, match=f"0.parquet lacks the columns {BATCH_COLUMN}"
    ):
        run_validation()

    pq.write_table(updates, landing_dir / "0.parquet")
    run_validation()
    assert_same_rows(
        screening.summarize_validation(warehouse),
        odd_folder,
        load_equivalent_sql("stream_sales_checks"),
    )
