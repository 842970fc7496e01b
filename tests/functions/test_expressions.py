"""Column expressions must not depend on session config, so these tests run with non-default settings."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DataType

from tests.support.rows import make_df, collect_records, sale
from tillmark.functions import money, text, utc
from tillmark.functions.casts import strict_cast
from tillmark.functions.fields import parse_field
from tillmark.functions.logic import any_of, is_true, true_condition_names
from tillmark.sources.schemas import SALES

pytestmark = pytest.mark.usefixtures("foreign_session")


@pytest.fixture
def evaluate(spark):
    """Return a function that applies an expression to each value and returns the results keyed by input."""

    def evaluate_expression(expression, values, type_name="string"):
        df = make_df(spark, f"x {type_name}", [(value,) for value in values])
        return dict(
            zip(
                values,
                (
                    row["y"]
                    for row in collect_records(
                        df.select(expression(col("x")).alias("y"))
                    )
                ),
            )
        )

    return evaluate_expression


def test_strict_cast_converts_values_and_preserves_null(evaluate):
    assert evaluate(lambda x: strict_cast(x, "int", "x"), ["12", None]) == {
        "12": 12,
        None: None,
    }


@pytest.mark.parametrize(
    "value, type_name",
    [("ten", "int"), ("3000000000", "int"), ("100000000", "decimal(10,2)")],
)
def test_strict_cast_raises_instead_of_returning_null(evaluate, value, type_name):
    with pytest.raises(PySparkException, match=f"price does not fit .*: {value}"):
        evaluate(lambda x: strict_cast(x, type_name, "price"), [value])


def test_sales_amount_is_exact_allows_negatives_and_propagates_null(spark):
    sales = [
        sale(1, quantity=3, unit_price="0.10", discount_amount="0.31"),
        sale(2, discount_amount=None),
    ]
    amounts_df = make_df(spark, SALES.schema, sales).select(
        "sales_id", money.sales_amount()
    )
    assert dict(amounts_df.collect()) == {1: Decimal("-0.01"), 2: None}


def test_sales_amount_raises_on_overflow(spark):
    sales_df = make_df(
        spark, SALES.schema, [sale(1, quantity=2**31 - 1, unit_price="99999999.99")]
    )
    with pytest.raises(PySparkException, match="sales_amount does not fit"):
        sales_df.select(money.sales_amount()).collect()


def test_clean_email_trims_only_spaces(evaluate):
    expected = {" É@X.Test ": "é@x.test", "\tA ": "\ta ", "   ": "", None: None}
    assert evaluate(text.clean_email, expected) == expected


def test_full_name_propagates_null(evaluate):
    names = evaluate(lambda x: text.full_name(x, lit("Lee")), ["Jo", "", None])
    assert names == {"Jo": "Jo Lee", "": " Lee", None: None}


def test_null_conditions_are_treated_as_false(evaluate):
    flags = evaluate(lambda x: is_true(any_of([x < 0, "x > 9"])), [-1, 5, None], "int")
    assert flags == {-1: True, 5: False, None: False}
    assert evaluate(
        lambda x: true_condition_names({"a": x > 0, "b": x > 1}), [1, None], "int"
    ) == {1: ["a"], None: []}


def test_iso_format_has_microsecond_precision_even_in_dst_gap(evaluate):
    times = ["2025-03-09 02:30:00.25", "2025-11-02 08:30", "1969-12-31 23:59:59.000001"]
    assert utc.iso_text(times[0]) == "2025-03-09T02:30:00.250000+00:00"
    assert evaluate(utc.iso_format, times, "timestamp") == {
        time: utc.iso_text(time) for time in times
    }


def test_timestamp_without_time_zone_is_parsed_as_utc(evaluate):
    times = [
        "2025-03-09 02:30:00",
        "2025-03-09",
        "2025-03-09T02:30:00+02:00",
        "2025-03-09 02:30:00.5Z",
    ]
    assert evaluate(utc.try_parse, [*times, "soon"]) == {
        time: utc.instant(time) for time in times
    } | {"soon": None}


def test_date_of_rolls_over_at_midnight(evaluate):
    expected = {
        "2025-01-02 00:00": date(2025, 1, 2),
        "2025-01-01 23:59:59.999999": date(2025, 1, 1),
    }
    assert evaluate(utc.date_of, expected, "timestamp") == expected


@pytest.mark.parametrize(
    "type_name, valid, invalid",
    [
        ("int", {"-7": -7, "2147483647": 2**31 - 1}, ["2147483648", "1.0", "two"]),
        (
            "decimal(10,2)",
            {"3": Decimal(3), "-0.5": Decimal("-0.5")},
            ["1.239", "100000000.00", "NaN"],
        ),
        (
            "boolean",
            {"1": True, "0": False, "TRUE": True, "False": False},
            ["yes", "2"],
        ),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2022", "2022-13-01"],
        ),
        (
            "timestamp",
            {"2022-03-13 02:30:00.125": utc.instant("2022-03-13 02:30:00.125")},
            ["2022-01-01 25:00:00.000"],
        ),
    ],
)
def test_parse_field_converts_valid_values_and_nulls_invalid_ones(
    evaluate, type_name, valid, invalid
):
    expected = valid | dict.fromkeys(invalid)
    assert (
        evaluate(lambda x: parse_field(x, DataType.fromDDL(type_name)), expected)
        == expected
    )
