"""Tests for the ML models: accuracy on held-out sales and absence of data leakage."""

from datetime import date

import numpy as np
import pytest

from tests.support.duck import assert_same_rows
from tests.support.rows import customer, make_df, collect_by_key, sale
from tillmark.learning.demand import forecast_demand
from tillmark.learning.repeat_purchase import predict_repeat_purchases
from tillmark.learning.segments import segment_customers
from tillmark.queries import load_equivalent_sql, reports
from tillmark.queries.dataset import Dataset
from tillmark.sources.schemas import CUSTOMER, SALES
from tillmark.sources.scratch import Scratch

DEMAND_SCHEMA = "category string, sales_date date, quantity int"


@pytest.fixture
def scratch(spark):
    with Scratch(spark, "test") as scratch_dir:
        yield scratch_dir


@pytest.mark.parametrize("customers", [0, 1, 4])
def test_identical_customers_share_segment_in_small_datasets(spark, scratch, customers):
    schema = "customer_id bigint, last_sale_date date, total_orders bigint, total_sales_amount decimal(14,2)"
    summary_df = make_df(
        spark,
        schema,
        [(n, "2026-05-01", 2, "-3.00") for n in range(customers)]
        + [(9, None, 1, "1.00")],
    )

    segments = collect_by_key(
        segment_customers(summary_df, date(2026, 1, 1), scratch), "segment"
    )

    assert sorted(segments) == list(range(customers)) and len(
        set(segments.values())
    ) == min(customers, 1)


def test_repeat_scores_cover_all_known_customers_with_prior_purchases(spark, data_dir):
    scores_df = reports.repeat_purchase_scores(spark, data_dir)
    assert_same_rows(
        scores_df.where("probability BETWEEN 0 AND 1").drop("probability"),
        data_dir,
        """SELECT customer_id, count(*) FILTER (sales_date < '2025-07-01') AS past_orders,
                  bool_or(sales_date BETWEEN '2025-07-01' AND '2025-12-31') AS bought_again
           FROM sales_source SEMI JOIN dim_customer_source USING (customer_id) GROUP BY ALL HAVING past_orders > 0""",
    )


def test_repeat_scores_predict_future_sales_without_leakage(spark, data_root, scratch):
    sales_df, customers_df = map(
        Dataset(spark, str(data_root / "sf0.01")).initial.raw, (SALES, CUSTOMER)
    )
    cutoff = reports.REPEAT_PURCHASE_FROM

    scores_df = predict_repeat_purchases(sales_df, customers_df, cutoff, scratch)
    history_scores_df = predict_repeat_purchases(
        sales_df.where(sales_df.sales_date < cutoff), customers_df, cutoff, scratch
    )

    assert collect_by_key(history_scores_df, "probability") == pytest.approx(
        collect_by_key(scores_df, "probability"), abs=2e-6
    )
    scores_pdf = scores_df.toPandas()
    positives = scores_pdf.bought_again.sum()
    labels = scores_pdf.bought_again.astype(float)
    roc_auc = (
        scores_pdf.probability.rank()[scores_pdf.bought_again].mean()
        - (positives + 1) / 2
    ) / (len(scores_pdf) - positives)
    assert roc_auc >= 0.75
    assert ((scores_pdf.probability - labels) ** 2).mean() <= 0.9 * labels.var(ddof=0)


def test_repeat_scores_default_to_one_half_without_training_data(spark, scratch):
    sales_df = make_df(
        spark,
        SALES.schema,
        [sale(1, sales_date="2025-06-01"), sale(2, sales_date=None), sale(3, None)],
    )
    scores_df = predict_repeat_purchases(
        sales_df,
        make_df(spark, CUSTOMER.schema, [customer(1)]),
        date(2025, 7, 1),
        scratch,
    )
    assert collect_by_key(scores_df, "past_orders", "bought_again", "probability") == {
        1: (1, False, 0.5)
    }


def test_forecast_has_three_months_for_every_category_with_history(spark, data_dir):
    forecast_df = reports.forecast_category_demand(spark, data_dir)
    assert_same_rows(
        forecast_df.where("forecast_quantity BETWEEN 0 AND 1e12").drop(
            "forecast_quantity"
        ),
        data_dir,
        f"""SELECT category, sales_month,
                   sum(if(date_trunc('month', sales_date) = sales_month, quantity, 0)) AS actual_quantity
            FROM ({load_equivalent_sql("product_sales_full")}),
                 unnest([DATE '2025-10-01', DATE '2025-11-01', DATE '2025-12-01']) months(sales_month)
            WHERE category IS NOT NULL AND quantity IS NOT NULL
            GROUP BY ALL HAVING min(sales_date) < '2025-10-01'""",
    )


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_forecast_beats_last_quarter_baseline(spark, data_root, size):
    dataset = Dataset(spark, str(data_root / size))
    last_quarter_df = dataset.first_sales(reports.PRODUCT_TRACK).where(
        "sales_date BETWEEN '2025-07-01' AND '2025-09-30'"
    )
    baseline = dict(last_quarter_df.groupBy("category").sum("quantity").collect())

    forecasts = reports.forecast_category_demand(spark, dataset.folder).collect()

    absolute_error = sum(
        abs(row.forecast_quantity - row.actual_quantity) for row in forecasts
    )
    assert absolute_error <= 0.7 * sum(
        abs(baseline.get(row.category, 0) / 3 - row.actual_quantity)
        for row in forecasts
    )


def test_forecast_learns_seasonality_and_trend_without_leakage(spark):
    history = [
        (
            "Toys",
            f"{year}-{month:02}-15",
            10_000 * 2 ** (year - 2023) * (3 if month == 12 else 1),
        )
        for year in (2023, 2024, 2025)
        for month in range(1, 13 if year < 2025 else 10)
    ]
    excluded_rows = [
        ("Toys", "2025-10-01", 10**9),
        ("New", "2025-11-01", 5),
        (None, "2025-01-01", 5),
        ("Toys", None, 5),
    ]

    forecast_df = forecast_demand(
        make_df(spark, DEMAND_SCHEMA, history + excluded_rows), date(2025, 10, 1)
    ).drop("category")

    expected = {
        date(2025, 10, 1): 40_000,
        date(2025, 11, 1): 40_000,
        date(2025, 12, 1): 120_000,
    }
    assert collect_by_key(forecast_df, "forecast_quantity") == pytest.approx(
        expected, rel=0.01
    )


def test_every_valid_sale_gets_anomaly_score(spark, data_dir):
    scored_df = (
        reports.sale_anomaly_scores(spark, data_dir)
        .where("anomaly_score BETWEEN 0 AND 1e6")
        .select("sales_id")
    )
    valid_sales_sql = f"SELECT sales_id FROM sales_source ANTI JOIN ({load_equivalent_sql('check_sales_rules')}) USING (sales_id)"
    assert_same_rows(scored_df, data_dir, valid_sales_sql)
