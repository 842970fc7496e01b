"""Tests for approximate, sampling and record linkage queries against exact brute-force results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from tests.support.duck import run_query
from tests.support.graphs import reference_component_roots
from tests.support.rows import collect_by_key, collect_records
from tillmark.queries import load_equivalent_sql, reports, sources
from tillmark.reports.sales import QUANTILES
from tillmark.sources.export import PII_COLUMNS
from tillmark.sources.schemas import MUTABLE_SOURCES


def assert_close_counts(estimates, exact_counts):
    assert estimates.keys() == exact_counts.keys()
    errors = {key: abs(estimates[key] - count) for key, count in exact_counts.items()}
    assert all(
        errors[key] <= max(0.2 * count, 4) for key, count in exact_counts.items()
    )
    assert sum(
        errors[key] <= max(0.05 * count, 2) for key, count in exact_counts.items()
    ) >= 0.9 * len(exact_counts)


def test_source_profile_has_exact_counts_and_distinct_estimates_within_tolerance(
    spark, data_dir
):
    rows_by_source = {
        source: run_query(data_dir, f"FROM {source.table}")
        for source in MUTABLE_SOURCES
    }
    column_values = {
        (s.table, name): [row[name] for row in rows]
        for s, rows in rows_by_source.items()
        for name in s.columns
    }

    profile = {
        (r["table_name"], r["column_name"]): r
        for r in collect_records(sources.approx_source_profile(spark, data_dir))
    }

    assert {
        key: (row["row_count"], row["null_count"]) for key, row in profile.items()
    } == {
        key: (len(values), values.count(None)) for key, values in column_values.items()
    }
    assert_close_counts(
        {key: row["distinct_estimate"] for key, row in profile.items()},
        {key: len(set(values) - {None}) for key, values in column_values.items()},
    )


def test_dominant_keys_include_heavy_hitters_and_exclude_rare_keys(spark, data_dir):
    sales = run_query(
        data_dir, "SELECT customer_id, product_id, store_id FROM sales_source"
    )
    exact_counts = Counter(
        item for row in sales for item in row.items() if item[1] is not None
    )

    estimates = {
        (name, key): n
        for name, key, n in sources.approx_dominant_keys(spark, data_dir).collect()
    }

    assert {
        key for key, n in exact_counts.items() if n > 0.01 * len(sales)
    } <= estimates.keys()
    assert all(
        exact_counts[key] >= 0.005 * len(sales) >= abs(n - exact_counts[key])
        for key, n in estimates.items()
    )


def test_distinct_buyers_count_returning_customer_once(spark, data_dir):
    buyers = defaultdict(list)
    for row in run_query(
        data_dir,
        """SELECT trim(category, ' ') AS category, strftime(sales_date, '%Y-%m') AS month, customer_id
           FROM sales_source SEMI JOIN dim_customer_source USING (customer_id)
           JOIN dim_product_source USING (product_id) WHERE sales_date IS NOT NULL""",
    ):
        for period in (row["month"], "all"):
            buyers[row["category"], period].append(row["customer_id"])

    actual = {
        (row.category, row.period): row
        for row in reports.approx_distinct_buyers(spark, data_dir).collect()
    }

    assert {key: row.total_orders for key, row in actual.items()} == {
        key: len(ids) for key, ids in buyers.items()
    }
    assert_close_counts(
        {key: row.buyers_estimate for key, row in actual.items()},
        {key: len(set(ids)) for key, ids in buyers.items()},
    )


def test_amount_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    amounts = defaultdict(list)
    for row in run_query(
        data_dir,
        f"{load_equivalent_sql('product_sales_full')} WHERE sales_amount IS NOT NULL",
    ):
        amounts[row["category"]].append(row["sales_amount"])

    actual = collect_by_key(
        reports.approx_amount_quantiles(spark, data_dir), "sale_count", *QUANTILES
    )

    assert actual.keys() == amounts.keys()
    for category, (count, *estimates) in actual.items():
        sorted_amounts = sorted(amounts[category])
        tolerance = 0.005 * count + 1
        assert count == len(sorted_amounts) and estimates == sorted(estimates)
        for estimate, quantile in zip(estimates, QUANTILES.values()):
            min_rank = bisect_left(sorted_amounts, estimate) + 1
            max_rank = bisect_right(sorted_amounts, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_customer_clusters_link_transitively_by_code_and_email(spark, data_dir):
    edges = run_query(
        data_dir,
        """SELECT a.customer_id AS a, b.customer_id AS b FROM dim_customer_source a, dim_customer_source b
           WHERE a.customer_id = b.customer_id
              OR a.customer_code = b.customer_code AND trim(a.customer_code, ' ') <> ''
              OR lower(trim(a.email, ' ')) = lower(trim(b.email, ' ')) AND trim(a.email, ' ') <> ''""",
    )
    clusters = reference_component_roots([(edge["a"], edge["b"]) for edge in edges])
    cluster_sizes = Counter(clusters.values())

    actual = collect_by_key(
        reports.duplicate_customer_clusters(spark, data_dir),
        "cluster_id",
        "cluster_size",
    )

    assert actual == {
        customer_id: (cluster, cluster_sizes[cluster])
        for customer_id, cluster in clusters.items()
    }
    assert max(cluster_sizes.values()) > 2


def test_sample_exports_all_sales_per_customer_and_pseudonymizes_pii(spark, data_dir):
    customers = {
        row["customer_id"]: row
        for row in run_query(data_dir, "FROM dim_customer_source")
    }
    sales_counts = Counter(
        row["customer_id"]
        for row in run_query(data_dir, "SELECT customer_id FROM sales_source")
    )

    sample = collect_records(sources.export_anonymized_sample(spark, data_dir))

    assert abs(len(sample) - 0.05 * len(customers)) <= 2 + math.sqrt(len(customers))
    for row in sample:
        original = customers[row["customer_id"]]
        assert row["sales_exported"] == sales_counts[row["customer_id"]]
        assert (row["region_id"], row["is_active"]) == (
            original["region_id"],
            original["is_active"],
        )
        assert all(
            (row[name] == original[name]) == (original[name] is None)
            for name in PII_COLUMNS
        )
