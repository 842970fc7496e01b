"""Seasonal forecasting of monthly demand per category."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    explode,
    expr,
    lit,
    months_between,
    sequence,
    trunc,
    try_divide,
)

# Units added to the growth ratio's numerator and denominator, to smooth low-volume categories toward 1.
GROWTH_PRIOR = 100.0


def forecast_demand(
    product_sales: DataFrame, first_month: date, horizon_months: int = 3
) -> DataFrame:
    """Return ``forecast_quantity`` and ``actual_quantity`` from ``first_month`` on for each category with history.

    Demand is modeled as a seasonal level per calendar month with a constant annual growth factor. Both are
    fitted per category using only sales before ``first_month``: growth from all year-over-year month pairs,
    and the level from the same month in all prior years. A category with no history for that calendar
    month falls back to its monthly mean.
    """
    forecast_start = trunc(lit(first_month), "month")
    month_offset = months_between(trunc("sales_date", "month"), forecast_start).cast(
        "int"
    )
    monthly_df = (
        product_sales.dropna(subset=["category", "sales_date", "quantity"])
        .groupBy("category", month_offset.alias("month_no"))
        .agg(F.sum("quantity").alias("quantity"))
        .withColumn("first_no", F.min("month_no").over(Window.partitionBy("category")))
        .filter("first_no < 0")
        .withColumn("history", expr("if(month_no < 0, greatest(quantity, 0), 0)"))
    )

    def sum_history_with_prior(condition: str) -> Column:
        return (
            F.sum(expr(f"if({condition}, history, 0)")).over(
                Window.partitionBy("category")
            )
            + GROWTH_PRIOR
        )

    growth = sum_history_with_prior(
        "month_no >= first_no + 12"
    ) / sum_history_with_prior("month_no < -12")
    targets_df = (
        monthly_df.withColumn("growth", growth)
        .withColumn("target_no", explode(sequence(lit(0), lit(horizon_months - 1))))
        .groupBy("category", "target_no", "first_no", "growth")
        .agg(
            expr("sum(if(month_no = target_no, quantity, 0)) AS actual_quantity"),
            expr(
                "sum(if(pmod(target_no - month_no, 12) = 0, history, 0)) AS same_months"
            ),
            expr("sum(history) AS all_months"),
        )
    )
    # Demand k years earlier is growth ** -k times the target demand; `weight_sum` sums these factors over the history.
    year_lags_sql = "filter(sequence(0, (target_no - first_no) div 12), k -> target_no - 12 * k < 0)"
    weight_sum = expr(
        f"aggregate({year_lags_sql}, 0D, (total, k) -> total + pow(growth, -k))"
    )
    return targets_df.select(
        "category",
        add_months(forecast_start, "target_no").alias("sales_month"),
        "actual_quantity",
        coalesce(
            try_divide("same_months", weight_sum), expr("all_months / -first_no")
        ).alias("forecast_quantity"),
    )
