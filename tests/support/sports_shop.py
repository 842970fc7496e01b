"""A minimal retail dataset before and after one update batch. All names and addresses are synthetic.

Initially, sale 5003 has no matching customer and sale 5004 has no matching product. The batch inserts
both missing records, updates sale 5001 and inserts sale 5007.
"""

from tests.support.rows import make_df, write_parquet
from tillmark.functions import utc
from tillmark.operators.changes import ChangeWindow
from tillmark.plans.snapshot import Snapshot
from tillmark.sources.schemas import CUSTOMER, PRODUCT, REGION, SALES, STORE

FIRST_RUN, SECOND_RUN, THIRD_RUN = map(
    utc.instant, ("2026-07-07", "2026-07-08", "2026-07-09")
)

# Initial rows for each source, with values in schema order.
INITIAL_ROWS = {
    REGION: [
        (10, "CA-EAST", "Canada East", "Canada", "2026-07-01 08:00"),
        (20, "CA-WEST", "Canada West", "Canada", "2026-07-01 08:01"),
    ],
    STORE: [
        (101, "STORE-101", "Toronto Test Store", 10, True, "2026-07-01 08:10"),
        (102, "STORE-102", "Vancouver Test Store", 20, True, "2026-07-01 08:11"),
    ],
    CUSTOMER: [
        (
            1001,
            "CUST-1001",
            "Alex",
            "Morgan",
            "alex@example.test",
            10,
            True,
            "2026-07-01 08:20",
        ),
        (
            1002,
            "CUST-1002",
            "Blair",
            "Singh",
            "blair@example.test",
            20,
            True,
            "2026-07-01 08:21",
        ),
        (
            1003,
            "CUST-1003",
            "Casey",
            "Chen",
            "casey@example.test",
            10,
            False,
            "2026-07-01 08:22",
        ),
    ],
    PRODUCT: [
        (
            2001,
            "PROD-2001",
            "Training Ball",
            "Equipment",
            "25.00",
            True,
            "2026-07-01 08:30",
        ),
        (
            2002,
            "PROD-2002",
            "Practice Jersey",
            "Apparel",
            "80.00",
            True,
            "2026-07-01 08:31",
        ),
    ],
    SALES: [
        (
            5001,
            "ORD-5001",
            1001,
            2001,
            101,
            "2026-07-01",
            2,
            "25.00",
            "5.00",
            "2026-07-01 09:00",
        ),
        (
            5002,
            "ORD-5002",
            1002,
            2002,
            102,
            "2026-07-02",
            1,
            "80.00",
            "0.00",
            "2026-07-02 09:00",
        ),
        (
            5003,
            "ORD-5003",
            1999,
            2001,
            101,
            "2026-07-03",
            3,
            "25.00",
            "0.00",
            "2026-07-03 09:00",
        ),
        (
            5004,
            "ORD-5004",
            1001,
            2999,
            102,
            "2026-07-04",
            1,
            "40.00",
            "0.00",
            "2026-07-04 09:00",
        ),
        (
            5005,
            "ORD-5005",
            1003,
            2002,
            101,
            "2026-07-05",
            2,
            "80.00",
            "10.00",
            "2026-07-05 09:00",
        ),
        (
            5006,
            "ORD-5006",
            1002,
            2001,
            102,
            "2026-07-06",
            4,
            "25.00",
            "25.00",
            "2026-07-06 09:00",
        ),
    ],
}

DELIVERED_ROWS = {
    CUSTOMER: [
        (
            1999,
            "CUST-1999",
            "Drew",
            "Recovery",
            "drew@example.test",
            10,
            True,
            "2026-07-07 08:00",
        )
    ],
    PRODUCT: [
        (
            2999,
            "PROD-2999",
            "Recovered Training Product",
            "Equipment",
            "40.00",
            True,
            "2026-07-07 08:30",
        )
    ],
    SALES: [
        (
            5001,
            "ORD-5001",
            1001,
            2001,
            101,
            "2026-07-01",
            3,
            "25.00",
            "10.00",
            "2026-07-07 09:00",
        ),
        (
            5007,
            "ORD-5007",
            1002,
            2002,
            102,
            "2026-07-07",
            3,
            "80.00",
            "20.00",
            "2026-07-07 09:10",
        ),
    ],
}

# Each window runs from the source's maximum timestamp before the batch to its maximum timestamp after it.
WINDOWS = {
    "sales": ChangeWindow("2026-07-06 09:00", "2026-07-07 09:10"),
    "customer": ChangeWindow("2026-07-01 08:22", "2026-07-07 08:00"),
    "product": ChangeWindow("2026-07-01 08:31", "2026-07-07 08:30"),
}
STARTS = {name: window.start for name, window in WINDOWS.items()}
ENDS = {name: window.end for name, window in WINDOWS.items()}


def snapshot_before_delivery(spark):
    return Snapshot(
        lambda source: make_df(spark, source.schema, INITIAL_ROWS[source]).coalesce(1)
    )


def snapshot_after_delivery(spark):
    def read_source(source):
        rows_by_id = {
            row[0]: row
            for row in (*INITIAL_ROWS[source], *DELIVERED_ROWS.get(source, ()))
        }
        return make_df(spark, source.schema, rows_by_id.values()).coalesce(1)

    return Snapshot(read_source)


def write(folder):
    """Write the initial rows as Parquet extracts, and the delivered rows as update batch 1."""
    for source, rows in INITIAL_ROWS.items():
        write_parquet(folder / f"{source.table}.parquet", source.schema, rows)
    for source, rows in DELIVERED_ROWS.items():
        write_parquet(
            folder / f"{source.updates_table}.parquet",
            source.updates_schema,
            [(*row, 1) for row in rows],
        )
    return folder
