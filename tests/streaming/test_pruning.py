"""Tests for partition pruning: the cost of a micro-batch must scale with its size, not the stream's history."""

import pytest

from tests.support.rows import customer, sale, make_snapshot, write_parquet
from tillmark.plans.catalog import CUSTOMER_TRACK
from tillmark.sources.schemas import CUSTOMER, SALES
from tillmark.sources.tables import RANGE_BITS, Table
from tillmark.streaming import merges, parking, totals
from tillmark.streaming.runner import stream_updates

OLD, RECENT = 1 << RANGE_BITS, 2 << RANGE_BITS


@pytest.mark.parametrize("job", ["upsert", "enrich", "totals", "parking"])
def test_batch_of_recent_ids_prunes_older_sales_partitions(
    spark, warehouse, tmp_path, monkeypatch, job
):
    snapshot = make_snapshot(spark, [sale(OLD), sale(RECENT)])

    def run_batch(batch_no, *sales_ids):
        for source, rows in (SALES, map(sale, sales_ids)), (
            CUSTOMER,
            [customer(10 + batch_no)],
        ):
            updates = [row | {"batch_no": batch_no} for row in rows]
            write_parquet(
                tmp_path / source.name / f"{batch_no}.parquet",
                source.updates_schema,
                updates,
            )
        sales_df, customers_df = (
            stream_updates(spark, str(tmp_path / source.name), source)
            for source in (SALES, CUSTOMER)
        )
        job_launchers = {
            "upsert": lambda: merges.upsert_source(
                sales_df, snapshot.raw(SALES), SALES, warehouse
            ),
            "enrich": lambda: merges.enrich_sales(
                sales_df, snapshot, CUSTOMER_TRACK, warehouse
            ),
            "totals": lambda: totals.total_by_product(sales_df, snapshot, warehouse),
            "parking": lambda: parking.track_parked_sales(
                sales_df, customers_df, snapshot.raw(CUSTOMER), warehouse
            ),
        }
        job_launchers[job]().awaitTermination()

    run_batch(1, OLD, RECENT)
    partitions_read = set()
    original_scan = Table._scan

    def spy(table, version, folders):
        partitions_read.update(folder.partition("/")[2] for folder in folders)
        return original_scan(table, version, folders)

    monkeypatch.setattr(Table, "_scan", spy)
    run_batch(2, RECENT, RECENT + 1)

    assert partitions_read & {"key_range=1", "key_range=2"} == {"key_range=2"}
