"""History tables that preserve the source row versions overwritten by upserts."""

from pyspark.sql import DataFrame

from tillmark.operators.versions import build_version_history
from tillmark.plans.staging import clean, stage
from tillmark.sources.schemas import UPDATED_AT_COLUMN, Source
from tillmark.sources.tables import Table
from tillmark.sources.warehouse import Warehouse

LAYER = "history"


def history_table(warehouse: Warehouse, source: Source) -> Table:
    return warehouse.table(
        LAYER,
        f"{source.name}_versions",
        description=f"Every version of each {source.name} row.",
    )


def write_history(
    source: Source, initial_df: DataFrame, updates_df: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Overwrite the source's history table and return it.

    Rows are compared after staging, ignoring the update timestamp, so neither whitespace padding nor a
    redelivered record creates a new version.
    """
    tracked_columns = [
        name for name in source.columns if name not in (source.key, UPDATED_AT_COLUMN)
    ]
    versions_df = build_version_history(
        stage(initial_df, source),
        clean(updates_df, source),
        source.key,
        tracked_columns,
    )
    return history_table(warehouse, source).replace(versions_df)
