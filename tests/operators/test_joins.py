import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support.rows import collect_row_counts, get_physical_plan
from tests.support.shuffles import BITMAP_ONLY_BROADCAST
from tillmark.operators import joins
from tillmark.operators.joins import (
    LookupJoiner,
    anti_join_lookup,
    build_key_set,
    left_join_lookup,
    semi_join_lookup,
)

ROW_COUNT = 6000


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows have key 7 and a third have a null key."""
    return spark.range(ROW_COUNT).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key", "id"
    )


@pytest.fixture
def lookup(spark):
    return spark.range(ROW_COUNT // 2).selectExpr(
        "id AS key", "concat('name ', id) AS name"
    )


@pytest.mark.parametrize(
    "lookup_rows, limit",
    [(3000, "10MB"), (100_000, "200KB"), (3000, "50KB"), (3000, "-1")],
)
def test_all_join_strategies_match_plain_left_join(
    spark, configure, facts, lookup_rows, limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", limit)
    lookup = spark.range(lookup_rows).selectExpr(
        "id AS key", "concat('name ', id) AS name"
    )
    assert collect_row_counts(
        left_join_lookup(facts, lookup, "key", "id")
    ) == collect_row_counts(facts.join(lookup, "key", "left"))


def test_left_join_preserves_first_fact_column(facts, lookup):
    assert left_join_lookup(facts.select("id", "key"), lookup, "key", "id").columns == [
        "id",
        "key",
        "name",
    ]


def test_semi_and_anti_joins_match_plain_joins(no_broadcast, facts, lookup):
    assert collect_row_counts(
        semi_join_lookup(facts, lookup, "key", "id")
    ) == collect_row_counts(facts.join(lookup, "key", "left_semi"))
    assert collect_row_counts(
        anti_join_lookup(facts, lookup, "key", "id")
    ) == collect_row_counts(facts.join(lookup, "key", "left_anti"))


def test_hot_and_null_keys_are_distributed_across_partitions(
    no_broadcast, configure, facts, lookup
):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", "32")

    rows_per_partition = collect_row_counts(
        left_join_lookup(facts, lookup, "key", "id"), spark_partition_id()
    )

    assert max(rows_per_partition.values()) < 2.5 * ROW_COUNT / 32


def test_hot_keys_are_detected_from_sample(monkeypatch, facts):
    monkeypatch.setattr(joins, "PROFILE_BYTES", 10_000)
    assert LookupJoiner(facts, "id").hot_keys("key") == {7: pytest.approx(16, abs=3)}


def test_small_lookup_is_joined_without_shuffle(facts, lookup):
    assert "Exchange hashpartitioning" not in get_physical_plan(
        left_join_lookup(facts, lookup, "key", "id")
    )


def test_key_set_above_threshold_is_deduplicated_and_not_broadcast(
    no_broadcast, facts, lookup
):
    keys_df = build_key_set(facts, "key")
    assert set(collect_row_counts(keys_df).values()) == {1}
    assert "Broadcast" not in get_physical_plan(
        lookup.join(keys_df, "key", "left_semi")
    )


def test_semi_join_on_dense_keys_does_not_shuffle_facts(configure, facts, lookup):
    configure(*BITMAP_ONLY_BROADCAST)
    matched_df = semi_join_lookup(facts, lookup, "key", "id")
    assert "Exchange hashpartitioning(key" not in get_physical_plan(matched_df)
    assert collect_row_counts(matched_df) == collect_row_counts(
        facts.join(lookup, "key", "left_semi")
    )


def test_skew_handling_uses_single_left_join(no_broadcast, facts, lookup):
    assert (
        get_physical_plan(left_join_lookup(facts, lookup, "key", "id")).count(
            "LeftOuter"
        )
        == 1
    )
