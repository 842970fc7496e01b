"""Helpers for inspecting a job's shuffles."""

import re

from pyspark.sql import DataFrameWriter

from tests.support.rows import get_physical_plan

# A threshold too low to broadcast a few hundred IDs, but high enough to broadcast their bitmap.
BITMAP_ONLY_BROADCAST = ("spark.sql.autoBroadcastJoinThreshold", "1KB")


def get_shuffle_id_columns(df):
    """Return the ID columns used as the leading shuffle key in the physical plan."""
    return set(
        re.findall(r"Exchange hashpartitioning\((\w*id)#", get_physical_plan(df))
    )


def capture_writes(monkeypatch):
    """Return a list that records every DataFrame subsequently written to Parquet."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def spy(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy)
    return written_dfs
