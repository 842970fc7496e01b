"""Sales reports by store, region, category and product.

Each report pre-aggregates sales, so its joins and window functions process one row per group.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    array,
    col,
    count,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    row_number,
    trunc,
    year,
)

from tillmark.functions import money
from tillmark.functions.casts import strict_cast
from tillmark.operators.summaries import MEASURE_COLUMNS, build_measures

QUANTILES = {"p50_amount": 0.5, "p90_amount": 0.9, "p99_amount": 0.99}

# A quantile's rank error is at most 1 / QUANTILE_ACCURACY of the group's row count.
QUANTILE_ACCURACY = 1000

# 2 ** 13 HyperLogLog (HLL) registers give a standard error of about 1.2%.
BUYER_SKETCH_LG_K = 13


def compute_store_totals(
    product_sales: DataFrame, stores: DataFrame, regions: DataFrame
) -> DataFrame:
    """Return each store with its region and sales totals, including stores with no sales."""
    totals = product_sales.groupBy("store_id").agg(
        *build_measures(money.REPORT_AMOUNT_TYPE)
    )
    return (
        stores.select("store_id", "store_name", "region_id")
        .join(
            regions.select("region_id", "region_name", "country_name"),
            "region_id",
            "left",
        )
        .join(totals, "store_id", "left")
        .fillna({"total_orders": 0})
        .select(
            "store_id",
            "store_name",
            "region_id",
            "region_name",
            "country_name",
            *MEASURE_COLUMNS
        )
    )


def compute_region_rollup(
    sales: DataFrame, customers: DataFrame, regions: DataFrame
) -> DataFrame:
    """Roll up sales with a matching customer to the ``region``, ``country`` and ``total`` levels.

    Each customer belongs to one region, so distinct customer counts are additive across levels.
    """
    customer_totals = sales.groupBy("customer_id").agg(
        count("*").alias("orders"),
        F.sum("quantity").alias("quantity"),
        F.sum(money.net_amount()).alias("amount"),
    )
    region_totals = (
        customer_totals.join(
            customers.select("customer_id", "region_id"), "customer_id"
        )
        .groupBy("region_id")
        .agg(
            count("*").alias("customers"),
            *(F.sum(name).alias(name) for name in ("orders", "quantity", "amount"))
        )
    )
    level = F.expr(
        "CASE grouping_id() WHEN 0 THEN 'region' WHEN 1 THEN 'country' ELSE 'total' END"
    )
    aggregations = {
        "customer_count": F.sum("customers"),
        "total_orders": F.sum("orders"),
        "total_quantity": F.sum("quantity"),
        "total_sales_amount": money.sum_amounts("amount"),
    }
    return (
        region_totals.join(
            regions.select("region_id", "country_name"), "region_id", "left"
        )
        .rollup("country_name", "region_id")
        .agg(
            level.alias("level_name"),
            *(expr.alias(name) for name, expr in aggregations.items())
        )
        .select("level_name", "country_name", "region_id", *aggregations)
    )


def compute_monthly_category_totals(product_sales: DataFrame) -> DataFrame:
    """Return totals per category and month, with amounts for the year to date and the same month of the prior year."""
    monthly_totals = (
        product_sales.filter("sales_date IS NOT NULL")
        .groupBy("category", trunc("sales_date", "month").alias("sales_month"))
        .agg(
            count("*").alias("total_orders"),
            F.sum("quantity").alias("total_quantity"),
            money.sum_amounts("sales_amount").alias("total_sales_amount"),
        )
    )
    amount_sum = F.sum("total_sales_amount")
    month_index = F.expr("12 * year(sales_month) + month(sales_month)")
    prior_year_window = (
        Window.partitionBy("category").orderBy(month_index).rangeBetween(-12, -12)
    )
    ytd_window = Window.partitionBy("category", year("sales_month")).orderBy(
        "sales_month"
    )
    report = monthly_totals.withColumn(
        "prior_year_amount", amount_sum.over(prior_year_window)
    )
    report = report.withColumn("year_to_date_amount", amount_sum.over(ytd_window))
    cast_columns = (
        strict_cast(col(name), money.REPORT_AMOUNT_TYPE, name).alias(name)
        for name in ("year_to_date_amount", "prior_year_amount")
    )
    return report.select(*monthly_totals.columns, *cast_columns)


def get_top_products(product_summary: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` products in each category by sales amount, breaking ties by lowest product ID.

    Spark applies the limit within each task before the shuffle, so a skewed category is not a bottleneck.
    """
    rank_window = Window.partitionBy("category").orderBy(
        desc("total_sales_amount"), "product_id"
    )
    return (
        product_summary.filter("total_sales_amount IS NOT NULL")
        .withColumn("sales_rank", row_number().over(rank_window))
        .filter(col("sales_rank") <= top_n)
        .select(
            "category",
            "sales_rank",
            "product_id",
            "product_name",
            "total_orders",
            "total_sales_amount",
        )
    )


def compute_price_variance(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Split the gap between each product's list amount and net sales into price variance and discounts."""
    totals_by_price = (
        sales.dropna(subset=["quantity", "unit_price", "discount_amount"])
        .groupBy("product_id", "unit_price")
        .agg(
            F.expr("count(*) AS sales"),
            F.expr("sum(quantity) AS units"),
            F.expr("sum(discount_amount) AS discount"),
        )
    )
    list_prices = products.selectExpr("product_id", "unit_price AS list_price").filter(
        "list_price IS NOT NULL"
    )
    return (
        totals_by_price.join(list_prices, "product_id")
        .groupBy("product_id", "list_price")
        .agg(
            F.expr("sum(sales) AS sale_count"),
            F.expr("sum(if(unit_price = list_price, 0, sales)) AS off_list_count"),
            money.sum_amounts(F.expr("units * list_price")).alias("list_amount"),
            money.sum_amounts(F.expr("units * (unit_price - list_price)")).alias(
                "price_variance"
            ),
            money.sum_amounts("discount").alias("total_discount"),
            money.sum_amounts(F.expr("units * unit_price - discount")).alias(
                "net_amount"
            ),
        )
    )


def estimate_distinct_buyers(sales: DataFrame) -> DataFrame:
    """Return order counts and approximate distinct customers per category, for each month and the ``all`` period.

    The ``all`` period merges the monthly HLL sketches, so a returning customer is counted only once.
    """
    month_label = F.expr(
        "substr(cast(month AS string), 1, length(cast(month AS string)) - 3)"
    )
    monthly_sketches = (
        sales.filter("sales_date IS NOT NULL")
        .groupBy("category", trunc("sales_date", "month").alias("month"))
        .agg(
            count("*").alias("orders"),
            hll_sketch_agg("customer_id", BUYER_SKETCH_LG_K).alias("buyers"),
        )
    )
    return (
        monthly_sketches.withColumn("period", explode(array(month_label, lit("all"))))
        .groupBy("category", "period")
        .agg(
            F.sum("orders").alias("total_orders"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("buyers_estimate"),
        )
    )


def estimate_amount_quantiles(
    product_sales: DataFrame, quantiles: Mapping[str, float] = QUANTILES
) -> DataFrame:
    """Return the count and approximate ``quantiles`` of non-null sales amounts per category."""
    estimates = approx_percentile(
        "sales_amount", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        product_sales.groupBy("category")
        .agg(count("sales_amount").alias("sale_count"), estimates.alias("estimates"))
        .filter("sale_count > 0")
        .select(
            "category",
            "sale_count",
            *(col("estimates")[i].alias(name) for i, name in enumerate(quantiles))
        )
    )
