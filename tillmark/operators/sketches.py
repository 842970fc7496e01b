"""Single-scan estimates from fixed-size, mergeable sketches.

Sketches are merged in two stages, so no task has to read a sketch from every input partition.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    isnotnull,
    lit,
    spark_partition_id,
    struct,
)

MERGE_GROUPS = 256

# 2 ** 13 entries give a standard error of about 1.1%, and exact counts below that cardinality.
DISTINCT_SKETCH_BITS = 13

# These top-k sketch sizes keep the frequency error below 0.2% of the row count.
TRACKED_VALUES, REPORTED_VALUES = 3000, 1000


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute the exact ``row_count`` and ``null_count`` and a ``distinct_estimate`` for each column.

    A theta sketch keeps the smallest hashes, so the estimate is independent of row order.
    """
    names = df.columns
    partial_aggs = _group_for_partial_merge(df).agg(
        expr("count(*) AS all_rows"),
        *(expr(f"count(`{name}`) AS filled_{i}") for i, name in enumerate(names)),
        *(
            expr(
                f"theta_sketch_agg(if(`{name}` IS NULL, NULL, xxhash64(`{name}`)), {DISTINCT_SKETCH_BITS})"
            ).alias(f"sketch_{i}")
            for i, name in enumerate(names)
        ),
    )
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            expr("coalesce(sum(all_rows), 0) AS row_count"),
            expr(f"coalesce(sum(all_rows - filled_{i}), 0) AS null_count"),
            expr(
                f"theta_sketch_estimate(theta_union_agg(sketch_{i}, {DISTINCT_SKETCH_BITS})) AS distinct_estimate"
            ),
        )
        for i, name in enumerate(names)
    ]
    return partial_aggs.agg(array(*column_stats).alias("columns")).select(
        inline("columns")
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_fraction: float
) -> DataFrame:
    """Return ``column_name``, ``key_value`` and ``rows_estimate`` for non-null values in over ``min_fraction`` of rows."""
    partial_aggs = _group_for_partial_merge(df).agg(
        expr("count(*) AS group_rows"),
        *(
            expr(
                f"approx_top_k(`{name}`, {REPORTED_VALUES}, {TRACKED_VALUES}) AS `{name}`"
            )
            for name in columns
        ),
    )
    total_rows = F.sum("group_rows").over(Window.partitionBy("column_name"))
    return (
        partial_aggs.unpivot("group_rows", list(columns), "column_name", "frequent")
        .withColumn("all_rows", total_rows)
        .select("all_rows", "column_name", inline("frequent"))
        .groupBy("all_rows", "column_name", col("item").alias("key_value"))
        .agg(F.sum("count").alias("rows_estimate"))
        .filter(
            isnotnull("key_value")
            & (col("rows_estimate") > col("all_rows") * min_fraction)
        )
        .drop("all_rows")
    )


def _group_for_partial_merge(df: DataFrame) -> GroupedData:
    return df.withColumn("_merge_group", spark_partition_id() % MERGE_GROUPS).groupBy(
        "_merge_group"
    )
