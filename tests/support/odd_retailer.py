"""A small synthetic dataset that covers the edge cases of valid input.

Any non-key column may be null, and a third of the sales are skewed to one customer and one product. IDs reach
their type's limits, batches have numbering gaps and duplicate rows, and timestamps fall on window boundaries.
"""

import random

from tests.support.rows import customer, product, sale, write_parquet
from tillmark.plans.catalog import CUSTOMER_TRACK
from tillmark.sources.schemas import (
    CONTROL_SCHEMA,
    CUSTOMER,
    PARKING_SCHEMA,
    PRODUCT,
    REGION,
    SALES,
    UPDATED_AT_COLUMN,
    STORE,
)

NULL_FRACTION = 0.08

TEXTS = (
    "Ada",
    " Ada ",
    "ADA",
    "",
    "  ",
    "\tBo",
    "Bo ",
    "Émile",
    "Дарья",
    "名前",
    "😀",
    "￮",
    'a,"b"',
    "x" * 3000,
)
OLD_TIMESTAMPS = (
    "2024-03-10 02:30",
    "2025-10-01",
    "2025-11-15 12:00:00.000001",
    "2025-12-30",
    "2025-12-31",
    "2026-01-01",
)
NEW_TIMESTAMPS = (
    "2026-01-01 00:00:00.000001",
    "2026-02-01",
    "2026-03-29",
    "2026-03-30",
    "2026-03-31",
    "2026-04-01",
)

VALUES = {
    "customer_id": (*[7] * 14, *range(-2, 26)),
    "product_id": (*[3] * 10, *range(-2, 18)),
    "store_id": range(6),
    "region_id": range(5),
    "sales_date": (
        "2024-02-29",
        "2024-11-30",
        "2025-02-01",
        "2025-06-30",
        "2025-07-01",
        "2025-11-01",
    ),
    "quantity": (-1, 0, 1, 1, 2, 3, 40),
    "unit_price": ("-1.00", "0.00", "0.01", "9.99", "9.99", "120.50", "999999.99"),
    "discount_amount": ("-0.50", "0.00", "0.00", "0.00", "9.99", "500.00"),
    "customer_code": ("", " ", *(f"C{n}" for n in range(30))),
    "email": (
        " ",
        *(f"{name}{n}@Example.test" for name in ("a", " A") for n in range(20)),
    ),
    "category": ("Tools", " Tools ", "TOOLS", ""),
    "country_name": ("Norland", "Sudland"),
    "is_active": (True, False),
    "is_resolved": (True, False),
    "rejection_reason": (*[CUSTOMER_TRACK.rejection_reason] * 4, "", "other"),
    "parked_at": OLD_TIMESTAMPS,
    "resolved_at": OLD_TIMESTAMPS,
    UPDATED_AT_COLUMN: OLD_TIMESTAMPS,
}

# Per source: the initial IDs, the candidate IDs for updates, and the batch numbers it appears in.
IDS = {
    SALES: ((-(2**63), 2**63 - 1, *range(-70, 200)), range(-70, 270), (1, 2, 5)),
    CUSTOMER: (range(-2, 16), range(-2, 22), (1, 3, 5)),
    PRODUCT: (range(-2, 12), range(-2, 16), (1, 2)),
    STORE: (range(1, 8), (), ()),
    REGION: (range(1, 5), (), ()),
}

CONTROL_ROWS = (
    *(
        (name, source, "2025-10-01")
        for name in ("good", "Good", "good ", "", None)
        for source in ("sales", "customer")
    ),
    *(
        (name, "product", "2024-03-10 02:30")
        for name in ("good", "good ", "", None, "twice", "twice")
    ),
    ("good", "other", None),
    ("twice", "sales", None),
    ("twice", "customer", "2030-01-01"),
    ("line\n", "sales", "2025-11-15 12:00"),
    ("nowhere", None, "2025-10-01"),
)


def write(folder):
    rng = random.Random(20)

    def generate_row(schema, key, timestamps=OLD_TIMESTAMPS):
        choices = VALUES | {UPDATED_AT_COLUMN: timestamps}
        values = {name: rng.choice(choices.get(name, TEXTS)) for name in schema.names}
        return {
            n: None if rng.random() < NULL_FRACTION else v for n, v in values.items()
        } | {schema.names[0]: key}

    def generate_batch(source, candidate_ids, batch_no):
        timestamps = OLD_TIMESTAMPS[2:] + NEW_TIMESTAMPS[: batch_no + 1] * 2
        rows = [
            generate_row(source.schema, key, timestamps)
            for key in rng.sample(candidate_ids, len(candidate_ids) // 4)
        ]
        # This row is never overwritten, so the source's maximum timestamp cannot decrease.
        latest_row = {SALES: sale, CUSTOMER: customer, PRODUCT: product}[source](
            1000 + batch_no, stamp=timestamps[-1]
        )
        return [
            values | {"batch_no": batch_no}
            for values in (*rows, *rows[:3], *rows[:1] * 20, latest_row)
        ]

    for source, (initial_ids, candidate_ids, batches) in IDS.items():
        _write_table(
            folder,
            source.table,
            source.schema,
            [generate_row(source.schema, key) for key in initial_ids],
        )
        if batches:
            updates = [
                values
                for batch_no in batches
                for values in generate_batch(source, candidate_ids, batch_no)
            ]
            _write_table(
                folder,
                source.updates_table,
                source.updates_schema,
                rng.sample(updates, len(updates)),
            )
    _write_table(
        folder,
        "prior_parked_sales",
        PARKING_SCHEMA,
        [generate_row(PARKING_SCHEMA, key) for key in range(100, 300, 2)],
    )
    _write_table(folder, "source_watermarks", CONTROL_SCHEMA, CONTROL_ROWS)
    return folder


def _write_table(folder, name, schema, rows):
    for part in (0, 1):
        write_parquet(
            folder / f"{name}.parquet" / f"part-{part}.parquet", schema, rows[part::2]
        )
