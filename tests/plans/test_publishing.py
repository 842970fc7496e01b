"""Tests for accessing models and sources by name through the Spark catalog."""

import uuid
from dataclasses import replace

import pytest
from tests.support.rows import make_df, ids, collect_by_key
from tillmark.plans import catalog
from tillmark.sources.tables import RANGE_BITS


@pytest.fixture
def warehouse(warehouse):
    """Return a warehouse with a unique target, since all tests share one catalog."""
    return replace(warehouse, target=f"t{uuid.uuid4().hex}", in_catalog=True)


def test_catalog_table_reflects_merges_and_overwrites(spark, warehouse):
    table = warehouse.table("layer", "things", "id")
    qualified_name = f"{warehouse.target}_layer.things"
    table.replace(spark.range(0))
    assert ids(spark.table(qualified_name)) == []
    for key in 1, 3 << RANGE_BITS:
        table.merge(spark.range(key, key + 1))
    assert (
        ids(spark.table(qualified_name))
        == ids(spark.newSession().table(qualified_name))
        == [1, 3 << RANGE_BITS]
    )
    table.replace(make_df(spark, "id bigint, text string", [(7, "wider")]))
    assert collect_by_key(spark.table(qualified_name), "text") == {7: "wider"}
