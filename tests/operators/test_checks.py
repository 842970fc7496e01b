import random

import pytest

from tests.support.rows import (
    collect_row_counts,
    make_df,
    ids,
    collect_by_key,
    get_physical_plan,
    sale,
)
from tests.support.shuffles import BITMAP_ONLY_BROADCAST
from tillmark.operators.census import CheckAggregator
from tillmark.operators.checks import (
    AcceptedValues,
    CrossCheck,
    NotNull,
    Relationship,
    Rules,
    Unique,
)
from tillmark.operators.counting import count_failures
from tillmark.operators.summaries import summarize
from tillmark.plans.suite import SALE_RULES, select_checks
from tillmark.sources.schemas import SALES

SCHEMA = "id bigint, parent_id bigint, code string"

CHECKS = (
    *(NotNull("child", column) for column in ("id", "parent_id", "code")),
    *(
        Unique(relation, column)
        for relation in ("child", "parent")
        for column in ("id", "parent_id", "code")
    ),
    *(
        Relationship("child", column, "parent")
        for column in ("id", "parent_id", "code")
    ),
    Relationship("parent", "id", "child"),
    AcceptedValues("parent", "code", ("1", "2")),
    Rules("child", "ordered", {"backwards": "id < parent_id", "zero": "id = 0"}),
    CrossCheck(
        "child",
        "contained",
        "parent",
        lambda child_df, parent_df: child_df.exceptAll(parent_df),
    ),
)


@pytest.fixture
def relations(spark):
    rows = [
        (1, 10, "a"),
        (2, 11, "a"),
        (3, 11, "A"),
        (4, None, ""),
        (5, 10, None),
        (6, 10, None),
        (7, 10, "it's\\"),
    ]
    return {
        "child": make_df(spark, SCHEMA, rows),
        "parent": make_df(spark, "parent_id bigint", [(10,), (10,)]),
    }.get


@pytest.fixture(params=["one by one", "in blocks"])
def either_census(request, monkeypatch):
    if request.param == "in blocks":
        monkeypatch.setattr("tillmark.operators.census.SMALL_TABLE_BYTES", -1)


def test_not_null_accepts_empty_strings(relations):
    assert ids(NotNull("child", "code").violations(relations)) == [5, 6]


def test_unique_compares_exactly_and_ignores_nulls(relations):
    assert collect_by_key(
        Unique("child", "code").violations(relations), "row_count"
    ) == {"a": 2}


def test_relationship_reports_each_orphan_and_ignores_nulls(relations):
    assert ids(Relationship("child", "parent_id", "parent").violations(relations)) == [
        2,
        3,
    ]


def test_accepted_values_compares_exactly_and_ignores_nulls(relations):
    check = AcceptedValues("child", "code", ("A", "it's\\"))
    assert collect_by_key(check.bad_values(relations), "row_count") == {"a": 2, "": 1}


def test_sale_rules_allow_zero_amounts_and_ignore_null_operands(spark):
    sales = [
        sale(1, unit_price="0.00", discount_amount="0.00"),
        sale(2, discount_amount="20.00"),
        sale(3, discount_amount="20.01"),
        sale(4, quantity=None, discount_amount="-0.01"),
        sale(5, quantity=0, unit_price="-1.00", discount_amount=None),
    ]
    violations_df = Rules("sales", "rules", SALE_RULES).violations(
        lambda _: make_df(spark, SALES.schema, sales)
    )
    assert set(collect_row_counts(violations_df, "sales_id", *SALE_RULES)) == {
        (3, False, False, False, True),
        (4, False, False, True, False),
        (5, True, True, False, False),
    }


def test_counts_each_orphan_once_among_consecutive_ids(spark, either_census):
    tables = {
        "child": spark.range(200),
        "parent": spark.range(200).filter("id NOT IN (5, 70, 71)"),
    }
    check = Relationship("child", "id", "parent")
    assert count_failures(spark, [check], tables.get)[check] == 3
    assert CheckAggregator([check], tables.get).take() == {check: 3}


@pytest.mark.parametrize("rows, ids_repeat", [(0, False), (150, False), (150, True)])
def test_failure_counts_match_violation_row_counts(
    spark, either_census, rows, ids_repeat
):
    rng = random.Random(rows)
    values = [None, -(2**63), 2**63 - 1, *range(-100, 100)]

    def make_random_df():
        row_ids = (
            rng.choices(values, k=rows) if ids_repeat else rng.sample(values, rows)
        )
        return make_df(
            spark,
            SCHEMA,
            [(n, rng.choice(values), rng.choice([None, *"123456"])) for n in row_ids],
        )

    relations = {"child": make_random_df(), "parent": make_random_df()}.get
    expected = {check: check.violations(relations).count() for check in CHECKS}
    assert dict(count_failures(spark, CHECKS, relations)) == expected


def test_relationship_with_large_parent_finds_orphans_without_shuffling_child(
    spark, configure
):
    configure(*BITMAP_ONLY_BROADCAST)
    relations = {
        "child": spark.range(1003).selectExpr("id", "nullif(id, 1002) AS other_id"),
        "parent": spark.range(1000).selectExpr("id", "id AS other_id"),
    }
    for column, expected in ("id", [1000, 1001, 1002]), ("other_id", [1000, 1001]):
        orphans_df = Relationship("child", column, "parent").violations(relations.get)
        assert (
            "Exchange"
            not in get_physical_plan(orphans_df).partition("Range (0, 1003")[0]
        )
        assert ids(orphans_df) == expected


@pytest.mark.parametrize(
    "sales_ids, key_is_checked, searches, mismatches",
    [
        ([1, 2, None, None], True, 0, 0),
        ([], True, 0, 0),
        ([1, 1, 2], True, 1, 1),
        ([1, 1, 2], False, 1, 1),
    ],
)
def test_reconciliation_scans_for_duplicate_sales_unless_unique_check_passed(
    spark, monkeypatch, either_census, sales_ids, key_is_checked, searches, mismatches
):
    schema = "sales_id bigint, customer_id bigint, sales_date date, quantity int, sales_amount decimal(12,2)"
    sales_df = make_df(
        spark, schema, [(sales_id, 1, None, 1, "1.00") for sales_id in sales_ids]
    )
    (check,) = select_checks(names=["customer_summary_totals"])
    tables = {
        check.relation: summarize(sales_df, "customer_id"),
        check.other: sales_df,
        "unrelated": sales_df.limit(1),
    }
    key_check = Unique(check.other if key_is_checked else "unrelated", "sales_id")
    count_calls = []
    original_count = type(sales_df).count
    monkeypatch.setattr(
        type(sales_df),
        "count",
        lambda df: count_calls.append(df.columns) or original_count(df),
    )

    assert count_failures(spark, [check, key_check], tables.get)[check] == mismatches
    assert sum("is_repeated" in columns for columns in count_calls) == searches
