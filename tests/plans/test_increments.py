"""Tests for incremental loads: which rows are processed or skipped, and how tables are repaired."""

import random
from itertools import product as combinations

import pytest

from tests.support.rows import (
    collect_row_counts,
    customer,
    make_df,
    ids,
    collect_by_key,
    product,
    sale,
    make_snapshot,
)
from tillmark.errors import MergeError, MissingTableError
from tillmark.functions import utc
from tillmark.operators.changes import ChangeWindow
from tillmark.plans import maintenance, models
from tillmark.plans.catalog import (
    CUSTOMER_TRACK,
    PRODUCT_TRACK,
    CUSTOMER_PARKING,
    CUSTOMER_SALES,
    CUSTOMER_SUMMARY,
)
from tillmark.plans.increments import REVISITED, explain_affected_sales, mark_revisited
from tillmark.plans.snapshot import LOOKUPS, timestamp_column
from tillmark.plans.writer import write_table
from tillmark.reports import loads
from tillmark.sources.schemas import CUSTOMER, PRODUCT

BEFORE = "2025-12-01"
START = "2026-01-01"
END = "2026-02-01"
AFTER = "2026-02-01 00:00:00.000001"
FIRST_RUN, SECOND_RUN, THIRD_RUN = map(
    utc.instant, ("2026-01-02", "2026-02-02", "2026-02-03")
)
WINDOWS = dict.fromkeys(("sales", "customer", "product"), ChangeWindow(START, END))

# Update timestamp by lookup key. Only key 2 falls inside the change window.
LOOKUP_TIMESTAMPS = {1: START, 2: END, 3: AFTER, 4: None}


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_only_changed_orphaned_and_parked_sales_are_reprocessed(
    spark, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    foreign_keys = (*LOOKUP_TIMESTAMPS, 99, None)
    cases = dict(
        enumerate(
            combinations(foreign_keys, foreign_keys, (START, END, None), (False, True))
        )
    )
    snapshot = make_snapshot(
        spark,
        [
            sale(n, customer_id, product_id, ts)
            for n, (customer_id, product_id, ts, _) in cases.items()
        ],
        [customer(*row) for row in LOOKUP_TIMESTAMPS.items()],
        [product(*row) for row in LOOKUP_TIMESTAMPS.items()],
    )
    parked_df = make_df(
        spark,
        "sales_id bigint",
        [(n,) for n, (*_, was_parked) in cases.items() if was_parked],
    )

    resolved_df = snapshot.resolve(
        *LOOKUPS, columns=[timestamp_column(lookup) for lookup in LOOKUPS]
    )
    flagged_df = mark_revisited(
        resolved_df, WINDOWS, {CUSTOMER: parked_df, PRODUCT: parked_df}
    )

    expected = [
        n
        for n, (customer_id, product_id, ts, was_parked) in cases.items()
        if was_parked or ts == END or {customer_id, product_id} & {2, 99, None}
    ]
    assert (
        ids(flagged_df.filter(REVISITED))
        == ids(flagged_df.filter("order_number IS NOT NULL"))
        == expected
    )
    assert ids(
        flagged_df.dropna(subset=["is_missing_customer", "is_missing_product"])
    ) == list(cases)


def test_parked_sale_is_flagged_recovered_even_if_reassigned_or_deleted(spark):
    snapshot = make_snapshot(
        spark,
        [sale(1, 1), sale(2, 2), sale(3, 99, stamp=END)],
        [customer(1), customer(2, END)],
    )
    parked_df = make_df(
        spark, "sales_id bigint, customer_id bigint", [(1, 2), (4, 2), (5, 1)]
    )

    reasons_df = explain_affected_sales(snapshot, WINDOWS, {CUSTOMER: parked_df})

    assert collect_by_key(
        reasons_df, "is_changed", "by_customer", "recovered_customer"
    ) == {
        1: (False, False, True),
        2: (False, True, False),
        3: (True, False, False),
        4: (False, False, True),
    }


def test_merge_skips_late_and_stale_rows_and_backfill_loads_late_rows(spark, warehouse):
    first_snapshot = make_snapshot(
        spark, [sale(1), sale(2), sale(3), sale(4, customer_id=2)]
    )
    updated_sale = sale(2, stamp=END)
    orphaned_sale = sale(3, customer_id=99, stamp=END)
    late_sale = sale(5, stamp=START)
    sales = [
        sale(1),
        updated_sale,
        orphaned_sale,
        sale(4, customer_id=2),
        late_sale,
        sale(6, stamp=AFTER),
    ]
    second_snapshot = make_snapshot(
        spark, sales, [customer(1), customer(2, stamp=START)]
    )
    for model in CUSTOMER_PARKING, CUSTOMER_SALES:
        write_table(model, first_snapshot, warehouse, FIRST_RUN)

    parked_df = write_table(
        CUSTOMER_PARKING, second_snapshot, warehouse, SECOND_RUN
    ).after
    enriched_df = write_table(
        CUSTOMER_SALES, second_snapshot, warehouse, SECOND_RUN, WINDOWS
    ).after

    assert collect_by_key(parked_df, "is_resolved") == {3: False, 4: True}
    assert collect_by_key(enriched_df, "customer_id", "loaded_at") == {
        1: (1, FIRST_RUN),
        2: (1, SECOND_RUN),
        3: (1, FIRST_RUN),
    }
    assert ids(loads.find_stale_rows(CUSTOMER_TRACK, enriched_df, second_snapshot)) == [
        3
    ]

    backfill_windows = dict.fromkeys(WINDOWS, ChangeWindow(BEFORE, START))
    backfill_result = maintenance.backfill(
        CUSTOMER_TRACK, second_snapshot, warehouse, THIRD_RUN, backfill_windows
    )
    assert collect_by_key(
        maintenance.get_merge_outcomes(backfill_result), "outcome"
    ) == {4: "inserted", 5: "inserted"}


@pytest.mark.parametrize(
    "track", [CUSTOMER_TRACK, PRODUCT_TRACK], ids=["customer", "product"]
)
def test_merge_matches_full_refresh_without_late_rows_or_deleted_lookups(
    spark, warehouse, track
):
    rng = random.Random(4)
    sales = {}
    customers = {}
    products = {}
    for month in 2, 3, 4, 5:
        updated_at = f"2026-{month:02}-01"
        sales |= {
            n: sale(n, n % 9 or None, n % 7, updated_at, quantity=month)
            for n in rng.sample(range(60), 15)
        }
        customers |= {
            n: customer(n, updated_at, last_name=f"As of {month}")
            for n in rng.sample(range(9), 3)
        }
        products |= {
            n: product(n, updated_at, category=f"As of {month}")
            for n in rng.sample(range(7), 3)
        }
        snapshot = make_snapshot(
            spark, sales.values(), customers.values(), products.values()
        )
        windows = dict.fromkeys(
            WINDOWS, ChangeWindow(f"2026-{month - 1:02}-01", updated_at)
        )
        merged_df = write_table(
            track.sales, snapshot, warehouse, utc.instant(updated_at), windows
        ).after

    expected = collect_row_counts(
        models.build_enriched_from_sources(track, snapshot, FIRST_RUN).drop("loaded_at")
    )
    assert expected and collect_row_counts(merged_df.drop("loaded_at")) == expected


def test_duplicate_sale_fails_merge(spark, warehouse):
    write_table(CUSTOMER_SALES, make_snapshot(spark, [sale(1)]), warehouse, FIRST_RUN)
    with pytest.raises(MergeError, match="sales_id 2"):
        write_table(
            CUSTOMER_SALES,
            make_snapshot(spark, [sale(2, stamp=END)] * 2),
            warehouse,
            SECOND_RUN,
            WINDOWS,
        )
    assert ids(CUSTOMER_SALES.table(warehouse).read()) == [1]


def test_backfill_requires_existing_table(spark, warehouse):
    with pytest.raises(MissingTableError):
        maintenance.backfill(
            CUSTOMER_TRACK, make_snapshot(spark), warehouse, FIRST_RUN, WINDOWS
        )


def test_summary_refresh_deletes_empty_groups_and_preserves_unaffected_rows(
    spark, warehouse
):
    customers = [customer(n) for n in (1, 2, 3)]
    first_snapshot = make_snapshot(
        spark, [sale(1, 1), sale(2, 2), sale(3, 3)], customers
    )
    second_snapshot = make_snapshot(
        spark, [sale(1, 2, stamp=END), sale(2, 2), sale(3, 3)], customers
    )
    write_table(CUSTOMER_SALES, first_snapshot, warehouse, FIRST_RUN)
    CUSTOMER_SUMMARY.table(warehouse).replace(
        models.build_summary_from_sources(CUSTOMER_TRACK, first_snapshot, FIRST_RUN)
    )
    merge_result = write_table(
        CUSTOMER_SALES, second_snapshot, warehouse, SECOND_RUN, WINDOWS
    )

    summary_df = maintenance.refresh_affected_summary(
        CUSTOMER_TRACK, merge_result, warehouse, SECOND_RUN
    )

    assert collect_by_key(summary_df, "total_orders", "updated_at") == {
        2: (2, SECOND_RUN),
        3: (1, FIRST_RUN),
    }
