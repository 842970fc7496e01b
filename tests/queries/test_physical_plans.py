"""Tests for the physical plan properties that keep the core queries efficient on large tables."""

import re

import pytest

from tests.support.rows import get_physical_plan
from tillmark.plans.catalog import CUSTOMER_TRACK, PRODUCT_TRACK
from tillmark.plans.models import build_summary_rows
from tillmark.queries import models, reports
from tillmark.queries.dataset import FIRST_RUN, Dataset


@pytest.fixture
def data(spark, data_root, configure):
    configure("spark.sql.maxMetadataStringLength", "2000")
    return Dataset(spark, str(data_root / "sf0.001"))


def get_shuffle_keys(df):
    """Return the first partitioning key of each shuffle, from the last stage to the first."""
    return re.findall(r"Exchange hashpartitioning\((\w+)", get_physical_plan(df))


def get_scanned_columns(df):
    """Return the column names read by each scan."""
    return [
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: struct<(.*)>", get_physical_plan(df))
    ]


def test_small_lookups_do_not_shuffle_sales(data):
    assert get_shuffle_keys(data.first_sales(PRODUCT_TRACK)) == []


def test_large_lookups_broadcast_only_hot_keys(data, no_broadcast):
    plan = get_physical_plan(data.first_sales(PRODUCT_TRACK))
    assert set(re.findall(r"BroadcastExchange.*\n[ :+-]*(\w+)", plan)) == {
        "LocalTableScan"
    }


def test_summary_partially_aggregates_before_sort_or_shuffle(data):
    plan = get_physical_plan(
        build_summary_rows(CUSTOMER_TRACK, data.first_sales(CUSTOMER_TRACK), FIRST_RUN)
    )
    first_aggregate_subplan = plan[plan.rindex("HashAggregate") :]
    assert "partial_sum" in first_aggregate_subplan
    assert not [
        operator
        for operator in ("Sort", "hashpartitioning")
        if operator in first_aggregate_subplan
    ]


def test_report_prunes_unused_columns(spark, data):
    assert get_scanned_columns(reports.monthly_category_sales(spark, data.folder)) == [
        [
            "customer_id",
            "product_id",
            "sales_date",
            "quantity",
            "unit_price",
            "discount_amount",
        ],
        ["customer_id"],
        ["product_id", "category"],
    ]


def test_time_window_filters_are_pushed_down_to_all_three_sources(spark, data):
    assert (
        get_physical_plan(models.changed_source_keys(spark, data.folder)).count(
            "GreaterThan(source_updated_at"
        )
        == 3
    )


def test_rankings_apply_group_limit_before_shuffle(spark, data):
    assert re.search(
        r"WindowGroupLimit.*10, Partial",
        get_physical_plan(reports.top_products_per_category(spark, data.folder)),
    )
