"""Validation and updates for the watermark control table, applied to any number of pipelines at once."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    get,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from tillmark.operators.frames import union_with_label
from tillmark.sources.schemas import UPDATED_AT_COLUMN

# Pattern for valid pipeline names.
PIPELINE_NAME = r"[A-Za-z0-9_.-]+"

WATERMARK = "last_successful_watermark"
CONTROL_KEY = ["pipeline_name", "source_name"]

# Watermarked source DataFrames, keyed by source name.
SourceRows = Mapping[str, DataFrame]


def get_latest_timestamps(sources: SourceRows) -> DataFrame:
    """Return each ``source_name`` with its maximum timestamp as ``latest_stamp``, or null if it has none."""
    maxima = {
        name: df.selectExpr(f"max({UPDATED_AT_COLUMN}) AS latest_stamp")
        for name, df in sources.items()
    }
    return union_with_label(maxima, "source_name")


def propose_windows(control: DataFrame, sources: SourceRows) -> DataFrame:
    """Compute and validate the next incremental window for every named pipeline and source.

    A window runs from ``watermark_start``, the stored watermark, to ``watermark_end``, the source's latest
    timestamp. A source with no timestamps gets an empty window. ``status`` is the first match among
    ``bad_name``, ``missing``, ``duplicate``, ``null_watermark``, ``backwards`` and ``ok``.
    """
    source_aggs = [
        struct(
            lit(name).alias("source_name"),
            count_if(col("source_name") == name).alias("control_rows"),
            F.max(when(col("source_name") == name, col(WATERMARK))).alias(
                "watermark_start"
            ),
        )
        for name in sources
    ]
    window_starts = (
        control.filter("pipeline_name IS NOT NULL")
        .groupBy("pipeline_name")
        .agg(array(*source_aggs).alias("sources"))
        .select("pipeline_name", inline("sources"))
    )
    status = (
        when(~col("pipeline_name").rlike(rf"\A{PIPELINE_NAME}\z"), "bad_name")
        .when(expr("control_rows = 0"), "missing")
        .when(expr("control_rows > 1"), "duplicate")
        .when(expr("watermark_start IS NULL"), "null_watermark")
        .when(expr("latest_stamp < watermark_start"), "backwards")
        .otherwise("ok")
    )
    latest_timestamps = broadcast(get_latest_timestamps(sources))
    return window_starts.join(latest_timestamps, "source_name").select(
        *CONTROL_KEY,
        status.alias("status"),
        "watermark_start",
        coalesce("latest_stamp", "watermark_start").alias("watermark_end"),
    )


def filter_accepted_windows(proposed_windows: DataFrame) -> DataFrame:
    """Return the windows of pipelines whose sources all have status ``ok``."""
    all_ok = F.min(col("status") == "ok").over(Window.partitionBy("pipeline_name"))
    return (
        proposed_windows.withColumn("all_ok", all_ok)
        .filter("all_ok")
        .drop("all_ok", "status")
    )


def find_watermark_conflicts(
    control: DataFrame, captured_windows: DataFrame
) -> DataFrame:
    """Return the captured windows for which the watermark can't be advanced.

    Each window needs exactly one control row, with a watermark within the window's bounds. An earlier
    watermark would leave a gap, and a later one would be moved backwards.
    """
    stored = control.groupBy(*CONTROL_KEY).agg(
        count("*").alias("control_rows"), F.max(WATERMARK).alias(WATERMARK)
    )
    is_valid = (
        f"control_rows = 1 AND {WATERMARK} BETWEEN watermark_start AND watermark_end"
    )
    return captured_windows.join(stored, CONTROL_KEY, "left").filter(
        f"({is_valid}) IS NOT TRUE"
    )


def advance(control: DataFrame, captured_windows: DataFrame) -> DataFrame:
    """Return the control table with watermarks advanced to the captured window ends. Other rows are unchanged."""
    window_ends = captured_windows.groupBy(*CONTROL_KEY).agg(
        F.max("watermark_end").alias("watermark_end")
    )
    joined = control.join(window_ends, CONTROL_KEY, "left")
    return joined.select(
        *CONTROL_KEY, coalesce("watermark_end", WATERMARK).alias(WATERMARK)
    )


def pending_rows(control: DataFrame, sources: SourceRows) -> DataFrame:
    """Count the source rows newer than each stored watermark, which is returned as ``watermark_start``.

    A binary search assigns each row to its preceding watermark, and rows are pre-aggregated before the shuffle.
    A running total then gives the count for every watermark, however skewed the timestamps are.
    """
    watermarks = (
        control.select("source_name", col(WATERMARK).alias("watermark_start"))
        .dropna()
        .distinct()
    )
    steps = array(
        *(lit(1 << power) for power in range(watermarks.count().bit_length(), -1, -1))
    )

    def assign_preceding_watermark(name: str, df: DataFrame) -> DataFrame:
        sorted_watermarks = watermarks.filter(col("source_name") == name).select(
            sort_array(collect_list("watermark_start"))
        )
        num_preceding = aggregate(
            steps,
            lit(0),
            lambda acc, step: when(
                get("marks", acc + step - 1) < col(UPDATED_AT_COLUMN), acc + step
            ).otherwise(acc),
        )
        with_watermarks = df.select(
            UPDATED_AT_COLUMN, sorted_watermarks.scalar().alias("marks")
        )
        return with_watermarks.select(
            get("marks", num_preceding - 1).alias("watermark_start"), lit(1).alias("n")
        )

    assigned = union_with_label(
        {name: assign_preceding_watermark(name, df) for name, df in sources.items()},
        "source_name",
    )
    counts = (
        assigned.unionByName(watermarks.withColumn("n", lit(0)))
        .groupBy(*watermarks.columns)
        .agg(F.sum("n").alias("n"))
    )
    latest_first = Window.partitionBy("source_name").orderBy(desc("watermark_start"))
    return counts.dropna().select(
        *watermarks.columns, F.sum("n").over(latest_first).alias("pending_rows")
    )
