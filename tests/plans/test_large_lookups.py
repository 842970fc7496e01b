"""Tests for runs with lookup tables that fit under the broadcast threshold only as bitmaps."""

import pytest

from tests.support.rows import (
    collect_row_counts,
    customer,
    get_physical_plan,
    product,
    sale,
    make_snapshot,
    write_parquet,
)
from tests.support.shuffles import BITMAP_ONLY_BROADCAST, get_shuffle_id_columns
from tillmark.functions import utc
from tillmark.operators.changes import ChangeWindow
from tillmark.operators.checks import NotNull
from tillmark.operators.joins import LookupJoiner
from tillmark.plans import audit, models
from tillmark.plans.catalog import CUSTOMER_TRACK, PRODUCT_TRACK, STATUS, TABLES
from tillmark.plans.suite import select_checks
from tillmark.sources.schemas import CUSTOMER, PRODUCT, SALES

START, END = "2026-01-01", "2026-02-01"
WINDOWS = dict.fromkeys(("sales", "customer", "product"), ChangeWindow(START, END))
PARKING = (CUSTOMER_TRACK.parking, PRODUCT_TRACK.parking)
ENRICHED = (CUSTOMER_TRACK.sales, PRODUCT_TRACK.sales)


def sources(spark, lookup_size=200):
    def get_updated_at(row_id):
        return {0: END, 1: None}.get(row_id % 11, START)

    sales = [
        sale(n, n % 290 or None, n % 277 or None, get_updated_at(n)) for n in range(600)
    ]
    return make_snapshot(
        spark,
        sales,
        *(
            [make_row(n, get_updated_at(n)) for n in range(lookup_size)]
            for make_row in (customer, product)
        ),
    )


def write_extracts(output_dir, customer_count=200):
    rows_by_source = {
        SALES: [sale(n, n % 210, n % 207) for n in range(600)],
        CUSTOMER: [
            customer(n, START if n < 200 else END) for n in range(customer_count)
        ],
        PRODUCT: map(product, range(200)),
    }
    for source, rows in rows_by_source.items():
        write_parquet(output_dir / f"{source.table}.parquet", source.schema, rows)
    return str(output_dir)


def filter_writes_scanning_sales(written_dfs):
    return [
        df for df in written_dfs if any(SALES.table in file for file in df.inputFiles())
    ]


def test_only_affected_sales_are_joined_and_only_to_enrichment_lookup(
    spark, configure, monkeypatch
):
    expected = collect_row_counts(
        models.build_enriched_from_sources(
            PRODUCT_TRACK, sources(spark), utc.instant(END), WINDOWS
        )
    )
    join_row_counts = {}
    original_left_join = LookupJoiner.left_join

    def spy_left_join(joiner, df, lookup, key):
        join_row_counts[key] = df.count()
        return original_left_join(joiner, df, lookup, key)

    configure(*BITMAP_ONLY_BROADCAST)
    monkeypatch.setattr(LookupJoiner, "left_join", spy_left_join)

    assert (
        collect_row_counts(
            models.build_enriched_from_sources(
                PRODUCT_TRACK, sources(spark), utc.instant(END), WINDOWS
            )
        )
        == expected
    )
    assert (
        list(join_row_counts) == ["product_id"]
        and 0 < len(expected) <= join_row_counts["product_id"] < 150
    )


@pytest.mark.parametrize("copies", [1, 2])
def test_missing_flag_join_fans_out_on_duplicate_lookup_keys(spark, configure, copies):
    configure(*BITMAP_ONLY_BROADCAST)
    customers = [*map(customer, range(2, 200)), *[customer(1)] * copies]
    resolved_df = make_snapshot(
        spark, [sale(1, 1), sale(2, 0), sale(3, None)], customers
    ).resolve(CUSTOMER)
    assert collect_row_counts(resolved_df, "sales_id", "is_missing_customer") == {
        (1, False): copies,
        (2, True): 1,
        (3, True): 1,
    }


def test_audit_joins_customer_attributes_only_when_checked_or_stored(
    spark, configure, monkeypatch, warehouse
):
    def get_failure_counts(checks, **options):
        return [
            r.failures
            for r in audit.audit(
                sources(spark), warehouse, utc.instant(END), checks, **options
            )
        ]

    configure(*BITMAP_ONLY_BROADCAST)
    suite_checks = select_checks(relations=[STATUS.name])
    customer_id_check = NotNull(STATUS.name, "customer_id")
    assert get_failure_counts([NotNull(STATUS.name, "first_name")]) == [183]
    assert get_failure_counts([customer_id_check], keep_failures=True) == [3]
    assert (
        tuple(audit.failures_table(warehouse, customer_id_check).read().columns)
        == STATUS.columns
    )

    monkeypatch.delattr(LookupJoiner, "left_join")
    assert get_failure_counts([*suite_checks, customer_id_check]) == [0] * len(
        suite_checks
    ) + [3]


def test_change_detection_on_large_customer_lookup_does_not_shuffle_product_sales(
    spark, configure
):
    def build_incremental_df():
        customers = [customer(n, START if n % 11 else END) for n in range(200)]
        snapshot = make_snapshot(
            spark, [sale(n, n % 290, n % 3) for n in range(600)], customers
        )
        return models.build_enriched_from_sources(
            PRODUCT_TRACK, snapshot, utc.instant(END), WINDOWS
        )

    expected = collect_row_counts(build_incremental_df())
    configure(*BITMAP_ONLY_BROADCAST)

    assert get_shuffle_id_columns(build_incremental_df()) == set()
    assert expected and collect_row_counts(build_incremental_df()) == expected
