import pytest

from tests.support import sports_shop
from tests.support.rows import ids
from tests.support.sports_shop import FIRST_RUN, SECOND_RUN
from tillmark.errors import SelectionError
from tillmark.plans import audit, catalog
from tillmark.plans.audit import FAIL
from tillmark.plans.catalog import (
    CUSTOMER_PARKING,
    CUSTOMER_SALES,
    CUSTOMER_SUMMARY,
    PRODUCT_SALES,
    PRODUCT_SUMMARY,
)
from tillmark.plans.workflow import Workflow
from tillmark.sources.tables import Table

CUSTOMER_TABLES = (CUSTOMER_PARKING, CUSTOMER_SALES, CUSTOMER_SUMMARY)
STORE_RELATIONSHIP_CHECK = "relationships_stg_product_sales_store_id"


def get_models_with_status(result, status):
    return [
        model for model, outcome in result.models.items() if outcome.status == status
    ]


def get_existing_tables(warehouse):
    return [model for model in catalog.TABLES if model.table(warehouse).exists()]


def test_workflow_interrupted_after_parking_leaves_other_tables_unchanged_and_is_repairable(
    spark, warehouse
):
    def interrupt_after_parking(model):
        if model is catalog.PRODUCT_PARKING:
            raise InterruptedError

    Workflow(sports_shop.snapshot_before_delivery(spark), warehouse, "shop").initialize(
        FIRST_RUN
    )
    workflow = Workflow(sports_shop.snapshot_after_delivery(spark), warehouse, "shop")
    with pytest.raises(InterruptedError):
        Workflow(
            sports_shop.snapshot_after_delivery(spark),
            warehouse,
            "shop",
            on_published=interrupt_after_parking,
        ).run(SECOND_RUN)

    assert [model.table(warehouse).version().number for model in catalog.TABLES] == [
        2,
        2,
        1,
        1,
        1,
        1,
    ]
    assert (workflow.state().tasks["build"], workflow.control.watermarks("shop")) == (
        "failed",
        sports_shop.STARTS,
    )
    workflow.repair()
    assert workflow.control.watermarks("shop") == sports_shop.ENDS


def test_select_models_includes_upstream_or_downstream_models():
    name = catalog.PRODUCT_PARKING.name
    views = [*catalog.STAGING_VIEWS, catalog.STATUS]
    assert catalog.select_models([name], upstream=True) == [
        *views,
        catalog.PRODUCT_PARKING,
    ]
    assert catalog.select_models([name], downstream=True) == [
        catalog.PRODUCT_PARKING,
        PRODUCT_SALES,
        PRODUCT_SUMMARY,
    ]
    with pytest.raises(SelectionError):
        catalog.select_models(["no_such_model"])
