from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from tests.support.rows import (
    collect_row_counts,
    customer,
    make_df,
    ids,
    collect_by_key,
    product,
    region,
    sale,
    write_parquet,
)
from tillmark.errors import MergeError, SchemaError
from tillmark.functions import utc
from tillmark.sources import loading
from tillmark.sources.parquet import (
    conform_to_schema,
    read_source,
    read_updates,
    get_source_table,
)
from tillmark.sources.schemas import (
    CUSTOMER,
    PRODUCT,
    REGION,
    SALES,
    UPDATED_AT_COLUMN,
    STORE,
)

STRING_SCHEMA = ", ".join(f"{name.upper()} string" for name in PRODUCT.columns)


@pytest.fixture
def sales_table(spark, tmp_path):
    table = get_source_table(spark, str(tmp_path), SALES)
    table.replace(make_df(spark, SALES.schema, [sale(1), sale(2)]))
    return table


def test_columns_are_cast_to_declared_types(spark, foreign_session):
    df = conform_to_schema(
        make_df(
            spark,
            STRING_SCHEMA,
            [("7", "P", "n", "c", "1.5", "1", "2025-03-09 02:30:00")],
        ),
        PRODUCT,
    )
    assert df.schema.simpleString() == PRODUCT.schema.simpleString()
    assert collect_by_key(df, "unit_price", "is_active", UPDATED_AT_COLUMN) == {
        7: (Decimal("1.5"), True, utc.instant("2025-03-09 02:30"))
    }


def test_invalid_cast_fails_job(spark, foreign_session):
    with pytest.raises(
        PySparkException, match="source_updated_at does not fit timestamp: never"
    ):
        conform_to_schema(
            make_df(spark, STRING_SCHEMA, [("7", "P", "n", "c", "1.5", "1", "never")]),
            PRODUCT,
        ).collect()


def test_extract_with_missing_column_is_rejected(spark, tmp_path):
    write_parquet(tmp_path / "sales_source.parquet", SALES.schema[:-1], [sale(1)])
    with pytest.raises(SchemaError, match=UPDATED_AT_COLUMN):
        read_source(spark, str(tmp_path), SALES)


@pytest.mark.parametrize(
    ("name", "whole", "too_fine"),
    [
        ("quantity", "2.0D", "2.7D"),
        ("quantity", "2.0", "2.7"),
        ("unit_price", "1.1F", "1.239F"),
        ("unit_price", "'1.10'", "'1.239'"),
    ],
)
def test_numeric_casts_must_be_lossless(spark, foreign_session, name, whole, too_fine):
    df = make_df(spark, SALES.schema, [sale(1)]).drop(name)
    assert conform_to_schema(df.selectExpr("*", f"{whole} AS {name}"), SALES).first()[
        name
    ] in (2, Decimal("1.10"))
    with pytest.raises(PySparkException, match=f"{name} does not fit"):
        conform_to_schema(df.selectExpr("*", f"{too_fine} AS {name}"), SALES).collect()


@pytest.mark.parametrize("lacking_file", [0, 2])
def test_batch_with_missing_column_fails_and_leaves_table_unchanged(
    spark, tmp_path, sales_table, lacking_file
):
    def write_batch(batch_no, schema, discount):
        rows = [sale(1, discount_amount=discount, batch_no=batch_no)]
        write_parquet(
            tmp_path / "in put" / "sales_updates.parquet" / f"[{batch_no}].parquet",
            schema,
            rows,
        )

    def apply_updates():
        loading.apply_deliveries(
            spark,
            {SALES: read_updates(spark, str(tmp_path / "in put"), SALES)},
            str(tmp_path),
        )

    write_batch(1, SALES.updates_schema, None)
    write_batch(
        lacking_file,
        StructType([c for c in SALES.updates_schema if c.name != "discount_amount"]),
        "5.00",
    )
    with pytest.raises(SchemaError, match="lacks the columns discount_amount"):
        apply_updates()
    assert collect_by_key(sales_table.read(), "discount_amount") == {1: 1, 2: 1}

    write_batch(lacking_file, SALES.updates_schema, None)
    apply_updates()
    assert collect_by_key(sales_table.read(), "discount_amount") == {1: None, 2: 1}


def test_load_rejects_incomplete_rows_and_overwrites_existing_rows(
    spark, tmp_path, sales_table
):
    extracts = {
        SALES: [sale(5, 99, order_number=""), sale(6, None, quantity=None)],
        CUSTOMER: [customer(1)],
        PRODUCT: [product(1)],
        STORE: [],
        REGION: [region(1)],
    }
    for source, rows in extracts.items():
        write_parquet(
            tmp_path / "extracts" / f"{source.table}.parquet", source.schema, rows
        )

    report_df = loading.load_sources(spark, str(tmp_path / "extracts"), str(tmp_path))

    assert [tuple(row) for row in report_df.collect()][-2:] == [
        ("dim_store_source", 0, 0, 0),
        ("sales_source", 2, 1, 1),
    ]
    assert ids(sales_table.read()) == [5]
    rejected_df = loading.get_rejected_table(spark, str(tmp_path), SALES).read()
    assert collect_by_key(rejected_df, "null_columns") == {
        6: ["customer_id", "quantity"]
    }
    assert all(
        column.metadata["comment"]
        for column in read_source(spark, str(tmp_path), STORE).schema
    )


def test_upsert_takes_entire_row_from_latest_batch_regardless_of_timestamp(
    spark, sales_table
):
    late_arriving_row = sale(1, stamp="2020-01-01", quantity=None, batch_no=2)
    updates = [
        sale(1, stamp="2026-01-01", quantity=5, batch_no=1),
        late_arriving_row,
        late_arriving_row,
    ]

    loading.upsert_batches(sales_table, make_df(spark, SALES.updates_schema, updates))

    assert collect_by_key(sales_table.read(), "quantity") == {1: None, 2: 2}


@pytest.mark.parametrize(
    "upsert",
    [loading.upsert_batches, lambda table, df: loading.upsert_batch(table, df, 1)],
)
def test_conflicting_rows_for_same_key_in_batch_fail_merge(spark, sales_table, upsert):
    updates = [
        sale(1, quantity=5, batch_no=1),
        sale(1, quantity=None, batch_no=1),
        sale(1, quantity=7, batch_no=2),
    ]
    with pytest.raises(MergeError, match="sales_id 1"):
        upsert(sales_table, make_df(spark, SALES.updates_schema, updates))
    assert collect_by_key(sales_table.read(), "quantity") == {1: 2, 2: 2}


def test_applying_batch_is_idempotent(spark, tmp_path, sales_table):
    updates = {
        SALES: make_df(
            spark,
            SALES.updates_schema,
            [sale(n, quantity=9, batch_no=4) for n in (2, 3, 3)],
        )
    }

    assert collect_row_counts(
        loading.apply_deliveries(spark, updates, str(tmp_path))
    ) == {(4, "sales_source", 1, 1, 3): 1}
    assert collect_row_counts(
        loading.apply_deliveries(spark, updates, str(tmp_path))
    ) == {(4, "sales_source", 0, 2, 3): 1}
    assert collect_by_key(sales_table.read(), "quantity") == {1: 2, 2: 9, 3: 9}
