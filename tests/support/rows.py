"""Helpers for building test rows and collecting results. All names and addresses are synthetic."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, DecimalType, StructType, TimestampType

from tillmark.functions import utc
from tillmark.operators.frames import from_records
from tillmark.plans.snapshot import Snapshot
from tillmark.sources.schemas import CUSTOMER, PRODUCT, REGION, SALES, STORE

DEFAULT_TIMESTAMP = "2025-01-01"

_PARSERS = {
    DateType: date.fromisoformat,
    DecimalType: Decimal,
    TimestampType: utc.instant,
}


def sale(sales_id, customer_id=1, product_id=1, stamp=DEFAULT_TIMESTAMP, **others):
    values = (
        sales_id,
        f"O-{sales_id}",
        customer_id,
        product_id,
        1,
        "2025-01-01",
        2,
        "10.00",
        "1.00",
        stamp,
    )
    return dict(zip(SALES.columns, values)) | others


def customer(customer_id, stamp=DEFAULT_TIMESTAMP, **others):
    values = (
        customer_id,
        f"C-{customer_id}",
        "Kim",
        f"No{customer_id}",
        f"c{customer_id}@example.test",
        1,
        True,
        stamp,
    )
    return dict(zip(CUSTOMER.columns, values)) | others


def product(product_id, stamp=DEFAULT_TIMESTAMP, **others):
    values = (
        product_id,
        f"P-{product_id}",
        f"Item {product_id}",
        "Tools",
        "10.00",
        True,
        stamp,
    )
    return dict(zip(PRODUCT.columns, values)) | others


def store(store_id, **others):
    return (
        dict(
            zip(
                STORE.columns,
                (
                    store_id,
                    f"S-{store_id}",
                    f"Store {store_id}",
                    1,
                    True,
                    DEFAULT_TIMESTAMP,
                ),
            )
        )
        | others
    )


def region(region_id, **others):
    return (
        dict(
            zip(
                REGION.columns,
                (
                    region_id,
                    f"R-{region_id}",
                    f"Region {region_id}",
                    "Norland",
                    DEFAULT_TIMESTAMP,
                ),
            )
        )
        | others
    )


def make_df(spark, schema, rows):
    """Create a DataFrame from dicts or tuples. Dates, timestamps and decimals may be given as strings."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return from_records(spark, _coerce_rows(schema, rows), schema)


def write_parquet(path, schema, rows):
    """Write rows to Parquet with timezone-naive timestamps, as a source system does."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            _coerce_rows(schema, rows), to_arrow_schema(schema, timestamp_utc=False)
        ),
        path,
    )


def make_snapshot(spark, sales=(), customers=(customer(1),), products=(product(1),)):
    tables = {
        SALES: sales,
        CUSTOMER: customers,
        PRODUCT: products,
        STORE: [store(1)],
        REGION: [region(1)],
    }
    return Snapshot(lambda source: make_df(spark, source.schema, tables[source]))


def collect_records(df):
    """Collect a DataFrame as a list of dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_row_counts(df, *columns):
    """Count the occurrences of each row, as a tuple of the given columns (all by default)."""
    return Counter(
        tuple(record.values())
        for record in collect_records(df.select(*columns or ["*"]))
    )


def collect_by_key(df, *columns):
    """Map the first column, which must be unique, to the given column's value, or to a tuple if given several."""
    records = collect_records(df)
    values = {
        r[df.columns[0]]: (
            tuple(r[c] for c in columns) if len(columns) > 1 else r[columns[0]]
        )
        for r in records
    }
    assert len(values) == len(records)
    return values


def ids(df):
    """Return the values of the first column in ascending order."""
    return sorted(row[0] for row in df.select(df.columns[0]).collect())


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _coerce_rows(schema, rows):
    def coerce_value(field, value):
        parse = _PARSERS.get(type(field.dataType))
        return parse(value) if parse and isinstance(value, str) else value

    records = (
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    )
    return [
        {field.name: coerce_value(field, row[field.name]) for field in schema}
        for row in records
    ]
