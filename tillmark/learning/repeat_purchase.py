"""Repeat-purchase propensity scoring for customers."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    lit,
    log1p,
    struct,
    when,
)

from tillmark.sources.scratch import Scratch


def predict_repeat_purchases(
    sales: DataFrame,
    customers: DataFrame,
    as_of: date,
    scratch: Scratch,
    horizon_months: int = 6,
) -> DataFrame:
    """Predict the ``probability`` of a repeat purchase within ``horizon_months`` of ``as_of``.

    Only known customers with a sale before ``as_of`` are scored. A logistic regression is trained with the
    cutoff set one horizon earlier, so data on or after ``as_of`` cannot leak into the scores.
    ``bought_again`` holds the actual outcome, for evaluation.
    """
    cutoff = lit(as_of)
    daily_orders_df = (
        sales.filter("sales_date IS NOT NULL")
        .groupBy("customer_id", "sales_date")
        .count()
    )
    features_df = scratch.save(
        daily_orders_df.groupBy("customer_id")
        .agg(
            _aggregate_features_and_label(
                add_months(cutoff, -horizon_months), horizon_months
            ).alias("earlier"),
            _aggregate_features_and_label(cutoff, horizon_months).alias("now"),
        )
        .filter("now.past_orders > 0")
        .join(customers.select("customer_id"), "customer_id", "left_semi")
    )
    training_df = features_df.select("earlier.*").filter("past_orders > 0")
    predictions_df = _predict(training_df, features_df.select("customer_id", "now.*"))
    return predictions_df.select(
        "customer_id",
        "past_orders",
        "bought_again",
        F.round("probability", 6).alias("probability"),
    )


def _aggregate_features_and_label(cutoff: Column, horizon_months: int) -> Column:
    """Aggregate a customer's daily orders into features before ``cutoff`` and a label for the following horizon."""
    sales_date = col("sales_date")
    is_before_cutoff = sales_date < cutoff

    def count_recent_purchase_days(lookback_months: int) -> Column:
        return count_if(
            is_before_cutoff & (sales_date >= add_months(cutoff, -lookback_months))
        )

    features = (
        count_if(is_before_cutoff),
        count_recent_purchase_days(horizon_months),
        count_recent_purchase_days(2 * horizon_months),
        datediff(cutoff, F.max(when(is_before_cutoff, sales_date))),
        datediff(cutoff, F.min(when(is_before_cutoff, sales_date))),
    )
    return struct(
        F.sum(when(is_before_cutoff, col("count"))).alias("past_orders"),
        array(*map(log1p, features)).alias("features"),
        bool_or(
            ~is_before_cutoff & (sales_date < add_months(cutoff, horizon_months))
        ).alias("bought_again"),
    )


def _predict(training_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    total_count, positive_count = training_df.agg(
        count("*"), count_if("bought_again")
    ).first()
    if positive_count in (0, total_count):
        # The classifier needs both classes to train, so fall back to the smoothed base rate.
        return scoring_df.withColumn(
            "probability", lit((positive_count + 1) / (total_count + 2))
        )
    feature_vector = array_to_vector(col("features"))
    model = LogisticRegression(regParam=1e-3, tol=1e-4, probabilityCol="odds").fit(
        training_df.select(
            feature_vector.alias("features"),
            col("bought_again").cast("double").alias("label"),
        )
    )
    predictions_df = model.transform(scoring_df.withColumn("features", feature_vector))
    return predictions_df.withColumn("probability", vector_to_array(col("odds"))[1])
