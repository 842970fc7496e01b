from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from tests.support.rows import make_df, collect_by_key
from tillmark.operators.summaries import MEASURE_COLUMNS, summarize, summary_mismatches

SCHEMA = "key int, sales_id int, name string, sales_date date, quantity int, sales_amount decimal(12,2)"


def test_measures_ignore_nulls_and_attributes_use_max_by_code_point(spark):
    sales = [
        (1, 1, "￮", "2025-02-01", 2, "1.10"),
        (1, 2, "😀", "2025-01-01", None, "-0.05"),
        (1, 3, None, None, 3, None),
        (2, 4, None, None, None, None),
    ]
    assert collect_by_key(
        summarize(make_df(spark, SCHEMA, sales), "key", ["name"]),
        "name",
        *MEASURE_COLUMNS
    ) == {
        1: ("😀", 3, 5, Decimal("1.05"), date(2025, 1, 1), date(2025, 2, 1)),
        2: (None, 1, None, None, None, None),
    }


def test_duplicate_sale_counts_as_one_order(spark):
    sales_df = make_df(spark, SCHEMA, [(1, 1, "a", None, 1, "1.00")] * 2)
    assert collect_by_key(
        summarize(sales_df, "key", ids_may_repeat=True), "total_orders"
    ) == {1: 1}


def test_total_amount_overflow_fails_job(spark, foreign_session):
    sales_df = make_df(
        spark, SCHEMA, [(1, n, "a", None, 1, "9999999999.99") for n in range(101)]
    )
    with pytest.raises(PySparkException, match="total amount does not fit"):
        summarize(sales_df, "key").collect()


def test_mismatches_cover_both_sides_and_ignore_null_measures(spark):
    def make_sales_df(amounts):
        return make_df(
            spark,
            SCHEMA,
            [
                (key, key, "a", "2025-01-01", 1, amount)
                for key, amount in amounts.items()
            ],
        )

    summary_df = summarize(
        make_sales_df({1: "1.00", 2: "2.00", 3: "3.00", 4: "4.00"}), "key"
    )
    mismatches_df = summary_mismatches(
        summary_df, make_sales_df({1: "1.00", 2: "2.01", 3: None, 5: "5.00"}), "key"
    )

    assert collect_by_key(mismatches_df, "problem") == {
        2: "differs",
        4: "no_sales",
        5: "not_in_summary",
    }


def test_mismatches_compare_against_distinct_order_count(spark):
    sales_df = make_df(
        spark,
        SCHEMA,
        [(1, 7, "a", None, 1, "1.00")] * 2 + [(2, 8, "b", None, 1, "1.00")],
    )
    distinct_count_df = summarize(sales_df, "key", ids_may_repeat=True)
    row_count_df = summarize(sales_df, "key")
    assert (
        collect_by_key(
            summary_mismatches(distinct_count_df, sales_df, "key"), "problem"
        )
        == {}
    )
    assert collect_by_key(
        summary_mismatches(row_count_df, sales_df, "key"), "problem"
    ) == {1: "differs"}
