"""Tests for report and streaming queries against hand-calculated results on a small dataset."""

from datetime import date

import pytest

from tests.support.rows import (
    collect_row_counts,
    customer,
    product,
    region,
    sale,
    store,
    write_parquet,
)
from tillmark.functions import utc
from tillmark.queries.index import QUERIES
from tillmark.sources.schemas import CUSTOMER, PRODUCT, REGION, SALES, STORE

# Sales default to 2 units at 10.00 with a 1.00 discount (19.00), in store 1 on 2025-01-01. All list prices are 10.00.
SOURCE_ROWS = {
    REGION: [region(1), region(2), region(3, country_name="Surland")],
    STORE: [store(1), store(2, region_id=3), store(3, region_id=9)],
    CUSTOMER: [customer(1), customer(2, region_id=2), customer(3, region_id=3)],
    PRODUCT: [product(1), product(2), product(3, category="Toys")],
    SALES: [
        sale(1, 1, 1, sales_date="2024-02-10"),
        sale(2, 1, 1),
        sale(3, 2, 2, sales_date="2025-02-20", quantity=5, unit_price="8.00"),
        sale(4, 3, 3, store_id=2),
        sale(5, 9, 1, sales_date="2025-03-01"),
        sale(6, 9, 8),
        sale(7, 1, None),
    ],
}
JANUARY = "2026-01-05 08:00"
FEBRUARY = "2026-02-05 08:00"
UPDATE_ROWS = {
    CUSTOMER: [customer(8, batch_no=2)],
    SALES: [
        sale(2, 1, 2, JANUARY, quantity=3, batch_no=1),
        sale(2, 1, 2, JANUARY, quantity=3, batch_no=1),
        sale(10, 8, 1, JANUARY, batch_no=1),
        sale(11, 2, 3, JANUARY, quantity=0, batch_no=1),
        sale(11, None, 3, FEBRUARY, store_id=2, batch_no=2),
    ],
}

# Maps each query name to the columns to compare (all if empty) and the expected rows.
EXPECTED = {
    "store_summary": (
        (),
        [
            (
                1,
                "Store 1",
                1,
                "Region 1",
                "Norland",
                3,
                9,
                77,
                date(2024, 2, 10),
                date(2025, 2, 20),
            ),
            (
                2,
                "Store 2",
                3,
                "Region 3",
                "Surland",
                1,
                2,
                19,
                date(2025, 1, 1),
                date(2025, 1, 1),
            ),
            (3, "Store 3", 9, None, None, 0, None, None, None, None),
        ],
    ),
    "region_sales_rollup": (
        (),
        [
            ("region", "Norland", 1, 1, 3, 6, 57),
            ("region", "Norland", 2, 1, 1, 5, 39),
            ("region", "Surland", 3, 1, 1, 2, 19),
            ("country", "Norland", None, 2, 4, 11, 96),
            ("country", "Surland", None, 1, 1, 2, 19),
            ("total", None, None, 3, 5, 13, 115),
        ],
    ),
    "monthly_category_sales": (
        (),
        [
            ("Tools", date(2024, 2, 1), 1, 2, 19, 19, None),
            ("Tools", date(2025, 1, 1), 1, 2, 19, 19, None),
            ("Tools", date(2025, 2, 1), 1, 5, 39, 58, 19),
            ("Toys", date(2025, 1, 1), 1, 2, 19, 19, None),
        ],
    ),
    "top_products_per_category": (
        (),
        [
            ("Tools", 1, 2, "Item 2", 1, 39),
            ("Tools", 2, 1, "Item 1", 2, 38),
            ("Toys", 1, 3, "Item 3", 1, 19),
        ],
    ),
    "price_variance_by_product": (
        (),
        [
            (1, 10, 3, 0, 60, 0, 3, 57),
            (2, 10, 1, 1, 50, -10, 1, 39),
            (3, 10, 1, 0, 20, 0, 1, 19),
        ],
    ),
    "parking_backlog": (
        (),
        [
            ("customer", 9, 2, 38, date(2025, 1, 1), date(2025, 3, 1)),
            ("customer", None, 1, 19, date(2025, 1, 1), date(2025, 1, 1)),
            ("product", 8, 1, 19, date(2025, 1, 1), date(2025, 1, 1)),
            ("product", None, 1, 19, date(2025, 1, 1), date(2025, 1, 1)),
        ],
    ),
    "sales_reconciliation": (
        (),
        [
            (date(2024, 2, 1), "loaded", 1, 19, 19),
            (date(2025, 1, 1), "loaded", 4, 86, 86),
            (date(2025, 1, 1), "parked", 2, 38, None),
            (date(2025, 2, 1), "loaded", 1, 39, 39),
            (date(2025, 3, 1), "parked", 1, 19, None),
        ],
    ),
    "stream_upsert_sales": (
        ("sales_id", "quantity", "batch_no"),
        [
            (2, 3, 1),
            (3, 5, None),
            (10, 2, 1),
            (11, 2, 2),
            *((n, 2, None) for n in (1, 4, 5, 6, 7)),
        ],
    ),
    "stream_customer_sales": (
        ("sales_id", "customer_name", "sales_amount", "batch_no"),
        [(2, "Kim No1", 29, 1), (11, "Kim No2", -1, 1)],
    ),
    "stream_parking_recovery": ((), [(10, 8, 1, True, 2), (11, None, 2, False, None)]),
    "stream_product_totals": ((), [(1, 1, 2, 19), (2, 2, 8, 68), (3, 1, 2, 19)]),
    "stream_daily_store_changes": (
        (),
        [
            (1, date(2026, 1, 5), 3, 5, utc.instant(JANUARY)),
            (2, date(2026, 2, 5), 1, 2, utc.instant(FEBRUARY)),
        ],
    ),
    "stream_sales_checks": (
        (),
        [(1, 4, 0, 1, 1, 3, "FAIL"), (2, 1, 1, 0, 1, 0, "FAIL")],
    ),
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("shop")
    for source, rows in SOURCE_ROWS.items():
        write_parquet(data_dir / f"{source.table}.parquet", source.schema, rows)
        write_parquet(
            data_dir / f"{source.updates_table}.parquet",
            source.updates_schema,
            UPDATE_ROWS.get(source, []),
        )
    return str(data_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, shop, name):
    columns, expected_rows = EXPECTED[name]
    assert collect_row_counts(QUERIES[name](spark, shop), *columns) == dict.fromkeys(
        expected_rows, 1
    )
