"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    datediff,
    expr,
    lit,
    stddev_pop,
    struct,
    when,
)

from tillmark.sources.scratch import Scratch

FEATURES = ("recency_days", "total_orders", "total_sales_amount")


def segment_customers(
    summary: DataFrame,
    as_of: date,
    scratch: Scratch,
    num_segments: int = 5,
    seed: int = 1,
) -> DataFrame:
    """Assign a k-means ``segment`` to each customer in the summary with a non-null last sale date and totals.

    Features are log-transformed and standardized so that neither differences in scale nor
    outliers dominate the distances.
    """
    customers_df = scratch.save(
        summary.withColumn("recency_days", datediff(lit(as_of), "last_sale_date"))
        .select("customer_id", *FEATURES)
        .dropna()
    )
    log_features = [expr(f"log1p(greatest({name}, 0))") for name in FEATURES]
    stats = customers_df.agg(
        *(
            struct(avg(x), when(F.min(x) < F.max(x), stddev_pop(x)))
            for x in log_features
        )
    ).first()
    standardized = [
        (x - mean) / stddev for x, (mean, stddev) in zip(log_features, stats) if stddev
    ]
    if not standardized:
        # All features are constant, and k-means needs at least two distinct points.
        return customers_df.withColumn("segment", lit(0))
    features_df = customers_df.withColumn(
        "point", array_to_vector(array(*standardized))
    )
    kmeans = KMeans(
        k=num_segments,
        seed=seed,
        tol=0.01,
        maxIter=50,
        featuresCol="point",
        predictionCol="segment",
    )
    return kmeans.fit(features_df).transform(features_df).drop("point")
