"""Detection of hot keys, which cause data skew when all their rows go to a single task."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

# A single task easily handles this many rows, so keys at or below this count are never hot, even in a small table.
MIN_HOT_KEY_ROWS = 256


def find_hot_keys(keys_df: DataFrame, row_count: int) -> list:
    """Return the keys of a single-column DataFrame that would each fill a shuffle partition.

    There are always fewer hot keys than shuffle partitions.
    """
    num_partitions = int(keys_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts_df = keys_df.toDF("value").groupBy("value").count()
    return [
        key
        for key, _ in counts_df.filter(
            col("count") > max(row_count / num_partitions, MIN_HOT_KEY_ROWS)
        ).collect()
    ]
