"""Lightweight source data profiles, each computed in a single scan."""

from pyspark.sql import DataFrame

from tillmark.operators.frames import union_with_label
from tillmark.operators.sketches import profile_columns, find_heavy_hitters
from tillmark.plans.snapshot import Snapshot
from tillmark.sources.loading import count_table_rows
from tillmark.sources.schemas import (
    MUTABLE_SOURCES,
    CUSTOMER,
    PRODUCT,
    SALES,
    SOURCES,
    STORE,
)

# A key is dominant at 1% or more of sales rows; the threshold is slightly lower to allow for sketch error.
DOMINANT_KEY_THRESHOLD = 0.0075


def count_source_rows(snapshot: Snapshot) -> DataFrame:
    """Return the row count of each source, ordered by table name."""
    return count_table_rows(
        {source.table: snapshot.raw(source) for source in SOURCES}
    ).orderBy("table_name")


def profile_source_columns(snapshot: Snapshot) -> DataFrame:
    """Rows, nulls and estimated distinct values of every column of the three large sources."""
    return union_with_label(
        {
            source.table: profile_columns(snapshot.raw(source))
            for source in MUTABLE_SOURCES
        },
        "table_name",
    )


def find_dominant_keys(snapshot: Snapshot) -> DataFrame:
    """Find hot customer, product and store keys in sales, including keys missing from the lookup tables."""
    return find_heavy_hitters(
        snapshot.raw(SALES),
        (CUSTOMER.key, PRODUCT.key, STORE.key),
        DOMINANT_KEY_THRESHOLD,
    )
