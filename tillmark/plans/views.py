"""Persistent catalog views for the staging and status models, which reflect source changes between builds."""

from tillmark.plans.catalog import STAGING_VIEWS, STATUS, Model
from tillmark.plans.snapshot import (
    LOOKUP_COLUMN_ALIASES,
    LOOKUPS,
    CatalogSources,
    missing_flag,
)
from tillmark.plans.staging import build_staging_sql
from tillmark.sources.names import register_view
from tillmark.sources.parquet import register_source
from tillmark.sources.schemas import CUSTOMER, SALES, Source
from tillmark.sources.warehouse import Warehouse


def create_model_view(
    model: Model, sources: CatalogSources | str, warehouse: Warehouse
) -> None:
    """Create the model's catalog view. Upstream views must already exist; path-based sources are registered first."""
    if model is STATUS:
        query = _build_status_sql(warehouse)
    else:
        query = build_staging_sql(
            STAGING_VIEWS[model],
            _resolve_source_name(STAGING_VIEWS[model], sources, warehouse),
        )
    register_view(
        warehouse.spark,
        model.catalog_name(warehouse),
        model.columns,
        query,
        model.description,
    )


def _resolve_source_name(
    source: Source, sources: CatalogSources | str, warehouse: Warehouse
) -> str:
    if isinstance(sources, CatalogSources):
        return sources.name_of(source)
    name = warehouse.catalog_name("sources", source.table)
    register_source(warehouse.spark, sources, source, name)
    return name


def _build_status_sql(warehouse: Warehouse) -> str:
    view_refs = {
        source: f"{view.catalog_name(warehouse)} AS {source.name}"
        for view, source in STAGING_VIEWS.items()
    }
    exprs = {
        LOOKUP_COLUMN_ALIASES[CUSTOMER].get(name, name): f"{CUSTOMER.name}.{name}"
        for name in CUSTOMER.columns
    }
    exprs |= {name: f"{SALES.name}.{name}" for name in SALES.columns}
    exprs |= {
        missing_flag(lookup): f"{lookup.name}.{lookup.key} IS NULL"
        for lookup in LOOKUPS
    }
    joins = (
        f"LEFT JOIN {view_refs[lookup]} ON {lookup.name}.{lookup.key} = {SALES.name}.{lookup.key}"
        for lookup in LOOKUPS
    )
    columns = (f"{exprs[name]} AS {name}" for name in STATUS.columns)
    return f"SELECT {', '.join(columns)} FROM {view_refs[SALES]} {' '.join(joins)}"
