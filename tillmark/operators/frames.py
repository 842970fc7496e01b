"""Helpers for creating, combining and caching DataFrames."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. With ``fill_missing``, missing columns are filled with nulls."""
    return reduce(lambda left, right: left.unionByName(right, fill_missing), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union DataFrames, prepending a ``label_column`` with the name of each row's source DataFrame."""
    return union_all(
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def group_by_frame(
    dfs: Mapping[str, DataFrame], label_column: str, *columns: str
) -> GroupedData:
    """Group :func:`union_with_label` output by the label and ``columns``, to aggregate many DataFrames in one shuffle.

    A row of nulls is added for each DataFrame so that an empty one still produces a group.
    """
    union_df = union_with_label(dfs, label_column)
    labels_df = from_records(
        union_df.sparkSession,
        ({label_column: name} for name in dfs),
        f"{label_column} string",
    )
    return union_all((union_df, labels_df.coalesce(1)), fill_missing=True).groupBy(
        label_column, *columns
    )


def from_records(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from dicts. Uses Arrow to avoid starting Python workers on the executors."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame in memory for reuse in a ``with`` block. Partitions that don't fit or are lost are recomputed."""
    try:
        yield rows.persist(
            StorageLevel(
                useDisk=False, useMemory=True, useOffHeap=False, deserialized=True
            )
        )
    finally:
        rows.unpersist()
