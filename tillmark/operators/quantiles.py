"""Exact medians for groups too large for a single task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, expr, raise_error, when

# The sketch's relative rank error is at most 1 / ACCURACY; the median bounds add a safety margin.
ACCURACY = 10_000
MEDIAN_QUANTILE_MARGIN = 4 / ACCURACY


def exact_medians(df: DataFrame, group_column: str, value_column: str) -> DataFrame:
    """Compute the ``median`` of an integer column per group, averaging the middle two values for even counts.

    Spark's built-in median collects all of a group's values in one task. This first bounds the median with
    approximate percentiles, then only counts the values outside the bounds and sorts the few inside.
    The bounds are broadcast, so use this for low-cardinality groupings, such as calendar months.
    """
    values = df.filter(f"{value_column} IS NOT NULL").selectExpr(
        f"struct({group_column}) AS grp", f"{value_column} AS value"
    )
    bounds = values.groupBy("grp").agg(
        expr(
            f"approx_percentile(value, array({0.5 - MEDIAN_QUANTILE_MARGIN}, {0.5 + MEDIAN_QUANTILE_MARGIN}), {ACCURACY}) AS bracket"
        )
    )
    counts = (
        values.join(broadcast(bounds), "grp")
        .selectExpr(
            "grp",
            "value BETWEEN bracket[0] AND bracket[1] AS inside",
            "greatest(bracket[0] - 1, least(bracket[1] + 1, value)) AS value",
        )
        .groupBy("grp", "inside", "value")
        .count()
    )
    group_window = Window.partitionBy("grp")
    ranked = counts.withColumns(
        {
            "last_rank": F.sum("count").over(group_window.orderBy("value")),
            "n": F.sum("count").over(group_window),
        }
    )
    median_rows = ranked.filter(
        "last_rank >= (n + 1) div 2 AND last_rank - count < n div 2 + 1"
    )
    exact_value = when(col("inside"), col("value")).otherwise(
        raise_error("the median lies outside its bracket")
    )
    return (
        median_rows.groupBy("grp")
        .agg(avg(exact_value).alias("median"))
        .select(f"grp.{group_column}", "median")
    )
