"""Resolve sources, views and stored tables by name for data quality checks and Spark SQL."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from tillmark.operators.checks import Check, RelationResolver
from tillmark.plans.catalog import MODELS, STAGING_VIEWS, STATUS, TABLES
from tillmark.plans.models import build_status_rows
from tillmark.plans.snapshot import LOOKUPS, Sources, as_snapshot, missing_flag
from tillmark.session import map_concurrently, once_per_item
from tillmark.sources.glossary import add_column_comments
from tillmark.sources.schemas import SALES, SOURCES
from tillmark.sources.warehouse import Warehouse

_SOURCE_TABLES = {source.table: source for source in SOURCES}

RELATION_NAMES = (*_SOURCE_TABLES, *MODELS)


def open_relations(sources: Sources, warehouse: Warehouse) -> RelationResolver:
    """Return a resolver that maps each name in ``RELATION_NAMES`` to a DataFrame. Tables are opened lazily."""
    snapshot = as_snapshot(warehouse.spark, sources)

    @once_per_item
    def resolve_relation(name: str) -> DataFrame:
        if name in _SOURCE_TABLES:
            return snapshot.raw(_SOURCE_TABLES[name])
        model = MODELS[name]
        if model in STAGING_VIEWS:
            return snapshot.staged(STAGING_VIEWS[model])
        return (
            build_status_rows(snapshot)
            if model is STATUS
            else model.table(warehouse).read()
        )

    return resolve_relation


def open_for_counting(
    sources: Sources, warehouse: Warehouse, checks: Collection[Check]
) -> RelationResolver:
    """Like :func:`open_relations`, but optimized for counting the violations of ``checks``.

    The status model omits customer attributes unless a check needs them, since its flags alone require no shuffle.
    """
    snapshot = as_snapshot(warehouse.spark, sources)
    resolve_relation = open_relations(snapshot, warehouse)
    checked_columns = {check.column for check in checks if STATUS.name in check.reads}
    if not checked_columns <= {*SALES.columns, *map(missing_flag, LOOKUPS)}:
        return resolve_relation
    return once_per_item(
        lambda name: (
            snapshot.resolve(*LOOKUPS)
            if name == STATUS.name
            else resolve_relation(name)
        )
    )


def register_temp_view(name: str, df: DataFrame) -> DataFrame:
    """Add column comments to the DataFrame, register it as a temporary view and return it."""
    view_df = add_column_comments(df)
    view_df.createOrReplaceTempView(name)
    return view_df


def register_all_temp_views(sources: Sources, warehouse: Warehouse) -> list[str]:
    """Register the sources, view models and existing tables as temporary views, and return their names."""
    resolve_relation = open_relations(sources, warehouse)
    missing_tables = {
        model.name for model in TABLES if not model.table(warehouse).exists()
    }
    names = [name for name in RELATION_NAMES if name not in missing_tables]
    map_concurrently(
        warehouse.spark,
        lambda name: register_temp_view(name, resolve_relation(name)),
        names,
    )
    return names
