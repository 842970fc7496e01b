"""Tests for queries on sources that exceed the broadcast threshold."""

import pytest

from tests.support.rows import (
    collect_row_counts,
    customer,
    ids,
    collect_by_key,
    get_physical_plan,
    product,
    sale,
    write_parquet,
)
from tests.support.shuffles import BITMAP_ONLY_BROADCAST, capture_writes
from tillmark.operators import merge
from tillmark.queries import checks, models
from tillmark.sources.schemas import BATCH_COLUMN, CUSTOMER, PRODUCT, SALES

LAST_QUARTER = "2025-11-01"
THIS_QUARTER = "2026-02-01"


@pytest.fixture
def folder(tmp_path):
    """Write synthetic sources and a batch that updates every third sale and every seventh customer and product."""
    tables = {
        SALES: (
            [
                sale(n, n % 610 or None, n % 607 or None, LAST_QUARTER)
                for n in range(1500)
            ],
            [
                sale(n, n % 500, n % 400, THIS_QUARTER if n % 2 else LAST_QUARTER)
                for n in range(0, 1600, 3)
            ],
        ),
        CUSTOMER: (
            map(customer, range(600)),
            [customer(n, THIS_QUARTER, first_name="Al") for n in range(0, 620, 7)],
        ),
        PRODUCT: (
            map(product, range(600)),
            [product(n, THIS_QUARTER, category="Art") for n in range(0, 620, 7)],
        ),
    }
    for source, (rows, updates) in tables.items():
        batch_rows = [row | {BATCH_COLUMN: 1} for row in updates]
        write_parquet(tmp_path / f"{source.table}.parquet", source.schema, rows)
        write_parquet(
            tmp_path / f"{source.updates_table}.parquet",
            source.updates_schema,
            batch_rows,
        )
    return str(tmp_path)


@pytest.fixture
def steps_of(spark, configure, monkeypatch, folder):
    """Run a query with only bitmaps broadcast, assert its rows are unchanged, and return its writes and result."""

    def run(query):
        expected = collect_row_counts(query(spark, folder))
        configure(*BITMAP_ONLY_BROADCAST)
        written_dfs = capture_writes(monkeypatch)
        result_df = query(spark, folder)
        assert expected and collect_row_counts(result_df) == expected
        return [*written_dfs, result_df]

    return run


def test_backfill_writes_each_replayed_sale_once(steps_of):
    *written_dfs, result_df = steps_of(models.backfill_customer_sales)
    (run_time,) = collect_row_counts(result_df, "loaded_at")
    assert (
        sum(collect_row_counts(df, "loaded_at")[run_time] for df in written_dfs)
        == result_df.count()
    )


@pytest.mark.parametrize(
    "query", [checks.check_product_summary, checks.check_customer_summary]
)
def test_summary_reconciliation_does_not_shuffle_sales_for_lookup(steps_of, query):
    assert not any("_salt" in get_physical_plan(df) for df in steps_of(query))


def test_product_summary_rebuild_writes_only_required_columns(steps_of):
    written_columns = {
        name for df in steps_of(models.product_summary_merged) for name in df.columns
    }
    assert not written_columns & {
        "order_number",
        "store_id",
        "source_updated_at",
        "loaded_at",
    }


def test_dry_run_with_few_products_does_not_shuffle_sales_for_large_customer_lookup(
    spark, configure, tmp_path, folder
):
    write_parquet(
        tmp_path / f"{CUSTOMER.table}.parquet",
        CUSTOMER.schema,
        map(customer, range(50_000)),
    )
    write_parquet(
        tmp_path / f"{SALES.table}.parquet",
        SALES.schema,
        (sale(n, n) for n in range(50_000)),
    )
    expected = collect_row_counts(models.product_sales_changes(spark, folder))
    configure("spark.sql.autoBroadcastJoinThreshold", "100KB")

    changes_df = models.product_sales_changes(spark, folder)

    assert "_salt" not in get_physical_plan(changes_df)
    assert expected and collect_row_counts(changes_df) == expected


def test_dry_run_ranks_only_sales_with_multiple_updates(
    monkeypatch, tmp_path, steps_of
):
    updates = [sale(n, n, n, THIS_QUARTER) | {BATCH_COLUMN: 1} for n in range(600)]
    updates += [
        sale(n, n, n, THIS_QUARTER, quantity=9) | {BATCH_COLUMN: 2} for n in (7, 300)
    ]
    write_parquet(
        tmp_path / f"{SALES.updates_table}.parquet", SALES.updates_schema, updates
    )
    ranked_by_key = {}
    latest_per_key = merge.latest_per_key

    def spy(versions, key):
        ranked_by_key[key] = versions
        return latest_per_key(versions, key)

    monkeypatch.setattr(merge, "latest_per_key", spy)
    steps_of(models.product_sales_changes)

    assert ids(ranked_by_key[SALES.key]) == [7, 7, 300, 300]


def test_refresh_drops_affected_summary_rows_with_broadcast_anti_join(steps_of):
    *_, refreshed_df, _ = steps_of(models.customer_summary_affected_refresh)
    (anti_join,) = (
        line
        for line in get_physical_plan(refreshed_df).splitlines()
        if "LeftAnti" in line
    )
    assert "BroadcastHashJoin" in anti_join


def test_customer_summary_rebuild_does_not_read_order_number(configure, steps_of):
    configure("spark.sql.maxMetadataStringLength", "2000")
    assert not any(
        "order_number#" in get_physical_plan(df)
        for df in steps_of(models.customer_summary_merged)
    )


@pytest.mark.parametrize(
    "query", [models.customer_summary_merged, models.product_summary_merged]
)
def test_summary_rebuild_does_not_shuffle_sales_for_lookup(steps_of, query):
    assert not any("_salt" in get_physical_plan(df) for df in steps_of(query))


@pytest.mark.parametrize(
    "twins", [[], [customer(2, first_name="Al")]], ids=["unique", "repeated id"]
)
def test_summary_rebuild_uses_max_attribute_values_of_remaining_rows(
    tmp_path, steps_of, twins
):
    customer_updates = [
        customer(1, THIS_QUARTER, first_name="Al", email=None),
        customer(2, LAST_QUARTER, first_name="Zed"),
        customer(3, LAST_QUARTER, first_name="Al", email=None, region_id=9),
        customer(700, THIS_QUARTER),
    ]
    sales = [
        sale(1, 1),
        sale(2, 2),
        sale(3, 3),
        sale(4, 4),
        sale(5, 5),
        sale(6, 700),
        sale(7, None),
    ]
    sales_updates = [sale(4, 3, stamp=THIS_QUARTER), sale(5, 999, stamp=THIS_QUARTER)]
    for source, rows, updates in (SALES, sales, sales_updates), (
        CUSTOMER,
        [*map(customer, range(600)), *twins],
        customer_updates,
    ):
        write_parquet(tmp_path / f"{source.table}.parquet", source.schema, rows)
        batch_rows = [row | {BATCH_COLUMN: 1} for row in updates]
        write_parquet(
            tmp_path / f"{source.updates_table}.parquet",
            source.updates_schema,
            batch_rows,
        )

    *_, summary_df = steps_of(models.customer_summary_merged)

    assert collect_by_key(
        summary_df, "customer_name", "customer_email", "region_id", "total_orders"
    ) == {
        1: ("Al No1", None, 1, 1),
        2: ("Kim No2", "c2@example.test", 1, 1 + len(twins)),
        3: ("Kim No3", "c3@example.test", 9, 2),
        5: ("Kim No5", "c5@example.test", 1, 1),
        700: ("Kim No700", "c700@example.test", 1, 1),
    }
