"""Builds whose sources and outputs are registered in the Spark catalog.

These jobs register the targets ``dev``, ``job`` and ``retail`` and the schema ``dim``. Run them with
Spark's default in-memory catalog unless these names should persist after the application exits.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillmark.operators.frames import from_records, union_with_label
from tillmark.plans.build import build
from tillmark.plans.catalog import MODELS
from tillmark.plans.snapshot import CatalogSources
from tillmark.plans.workflow import Workflow
from tillmark.queries.dataset import (
    FIRST_RUN,
    PIPELINE,
    QUARTER_RUN,
    QUARTER_WINDOWS,
    Dataset,
)
from tillmark.reports import relations
from tillmark.session import map_concurrently
from tillmark.sources.loading import upsert_batches
from tillmark.sources.schemas import MUTABLE_SOURCES, SOURCES, Source
from tillmark.sources.tables import Table


def publish_named_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the initial build to ``dev`` and the quarterly run to ``job``; list the columns a new session can see.

    Each target has its own copy of the sources and stores rows that fail checks in its audit schema.
    """
    dataset, schemas = Dataset(spark, data_dir), []
    for target, applies_updates in ("dev", False), ("job", True):
        warehouse = replace(dataset.warehouse, target=target, in_catalog=True)
        location = warehouse.layer_path("sources")
        tables = {
            s: warehouse.table("sources", s.table, s.key, s.description)
            for s in SOURCES
        }
        _load_initial_sources(dataset, tables)
        build(location, warehouse, FIRST_RUN, keep_failures=True)
        if applies_updates:
            _upsert_source_updates(dataset, tables)
            build(
                location,
                warehouse,
                QUARTER_RUN,
                windows=QUARTER_WINDOWS,
                keep_failures=True,
            )
        schemas += dict.fromkeys(
            warehouse.schema_name(model.layer) for model in MODELS.values()
        )
    return from_records(
        spark,
        relations.describe_schemas(spark.newSession(), schemas),
        relations.COLUMN_METADATA_SCHEMA,
    )


def catalog_source_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the workflow on schema ``dim`` and report model freshness after the build, source updates and refresh.

    Views reflect source updates immediately; tables reflect them only after the next run.
    """
    dataset = Dataset(spark, data_dir)
    warehouse, source_warehouse = (
        replace(dataset.warehouse, target=target, in_catalog=True)
        for target in ("retail", "dim")
    )
    tables = {
        s: source_warehouse.table(None, s.table, s.key, s.description) for s in SOURCES
    }
    workflow = Workflow(
        CatalogSources(spark.catalog.currentCatalog(), source_warehouse.target),
        warehouse,
        PIPELINE,
    )

    def capture_freshness() -> DataFrame:
        model_dfs = {
            name: spark.table(model.catalog_name(warehouse))
            for name, model in MODELS.items()
        }
        return dataset.scratch.save(relations.compute_freshness(model_dfs))

    _load_initial_sources(dataset, tables)
    workflow.initialize(FIRST_RUN)
    after_build_df = capture_freshness()
    _upsert_source_updates(dataset, tables)
    after_updates_df = capture_freshness()
    workflow.run(QUARTER_RUN)
    return union_with_label(
        {
            "built": after_build_df,
            "delivered": after_updates_df,
            "refreshed": capture_freshness(),
        },
        "stage",
    )


def _load_initial_sources(dataset: Dataset, tables: dict[Source, Table]) -> None:
    map_concurrently(
        dataset.spark,
        lambda source: tables[source].load(dataset.initial.raw(source)),
        tables,
    )


def _upsert_source_updates(dataset: Dataset, tables: dict[Source, Table]) -> None:
    map_concurrently(
        dataset.spark,
        lambda source: upsert_batches(tables[source], dataset.updates(source)),
        MUTABLE_SOURCES,
    )
