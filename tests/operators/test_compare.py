import pytest

from tests.support.rows import (
    collect_row_counts,
    make_df,
    collect_by_key,
    get_physical_plan,
)
from tests.support.shuffles import get_shuffle_id_columns
from tillmark.operators.compare import (
    count_id_overlaps,
    classify_merge_outcomes,
    profile,
    diff_profiles,
    diff_rows,
)

SCHEMA = "id bigint, name string, amount int, loaded int"


@pytest.fixture
def left(spark):
    return make_df(
        spark,
        SCHEMA,
        [(1, "a", 1, 1), (2, None, None, 1), (3, "c", None, 1), (-64, None, None, 1)],
    )


@pytest.fixture
def right(spark):
    return make_df(
        spark,
        SCHEMA,
        [(1, "a", 1, 2), (2, None, None, 2), (3, "c ", 0, 2), (64, "", 5, 2)],
    )


def test_diff_reports_unmatched_rows_and_changed_columns(left, right):
    assert collect_by_key(
        diff_rows(left, right, "id", ignore=["loaded"]), "difference", "changed_columns"
    ) == {
        3: ("changed", "name,amount"),
        -64: ("only_left", None),
        64: ("only_right", None),
    }


def test_diff_of_identical_inputs_is_empty(left):
    assert diff_rows(left, left, "id").isEmpty()


def test_profile_metrics_are_zero_for_empty_input(left):
    diff_df = diff_profiles(
        left.union(left), left.limit(0), "id", sums=["amount"], ignore=["loaded"]
    )
    assert collect_by_key(diff_df, "left_value", "right_value", "is_equal") == {
        "row_count": (8, 0, False),
        "distinct_keys": (4, 0, False),
        "sum_amount": (2, 0, False),
        "nulls_id": (0, 0, True),
        "nulls_name": (4, 0, False),
        "nulls_amount": (6, 0, False),
    }


@pytest.mark.parametrize("key, distinct", [("id", 5), ("name", 4), ("amount", 3)])
def test_distinct_key_count_excludes_nulls_for_any_key_type(left, right, key, distinct):
    metrics = collect_by_key(profile(left.union(right), key), "value")
    assert (metrics["row_count"], metrics["distinct_keys"]) == (8, distinct)


def test_counts_id_overlaps_for_all_pairs_including_empty(left, right):
    overlaps_df = count_id_overlaps(
        {"both": (left, right), "none": (left.limit(0), right.limit(0))}, "pair"
    )
    assert collect_by_key(overlaps_df, "only_left", "in_both", "only_right") == {
        "both": (1, 3, 1),
        "none": (0, 0, 0),
    }


def test_classifies_merge_outcomes_as_unchanged_corrected_or_inserted(left, right):
    outcomes = collect_by_key(
        classify_merge_outcomes(right, left, "id", ignore=["loaded"]), "outcome"
    )
    assert outcomes == {1: "unchanged", 2: "unchanged", 3: "corrected", 64: "inserted"}


def test_profile_does_not_shuffle_sums_or_null_counts_by_key(spark):
    plan = get_physical_plan(
        profile(
            spark.range(100).selectExpr("id", "id % 7 AS amount"), "id", sums=["amount"]
        )
    )
    keyed_aggregates = [
        line
        for line in plan.splitlines()
        if "Aggregate(keys=[" in line and "keys=[]" not in line
    ]
    assert keyed_aggregates and not any(
        "sum(" in line or "count(" in line for line in keyed_aggregates
    )


def test_large_merge_classification_partitions_by_id_block(no_broadcast, left, right):
    outcomes_df = classify_merge_outcomes(right, left, "id", ignore=["loaded"])
    assert (
        get_physical_plan(outcomes_df).count("Exchange hashpartitioning(shiftright(")
        == 2
    )
    assert collect_by_key(outcomes_df, "outcome") == {
        1: "unchanged",
        2: "unchanged",
        3: "corrected",
        64: "inserted",
    }


def test_large_diff_partitions_by_id_block_and_joins_on_exact_id(
    spark, no_broadcast, left, right
):
    extra_df = make_df(
        spark, SCHEMA, [(key, "x", 1, 1) for key in (None, 1, -(2**63), 2**63 - 1)]
    )
    diff_df = diff_rows(
        left.union(extra_df),
        right.union(extra_df).filter("NOT id <=> 2"),
        "id",
        ignore=["loaded"],
    )
    assert get_shuffle_id_columns(diff_df) == set()
    assert collect_row_counts(diff_df) == {
        (1, "changed", "name"): 2,
        (3, "changed", "name,amount"): 1,
        **{(key, "only_left", None): 1 for key in (None, 2, -64)},
        **{(key, "only_right", None): 1 for key in (None, 64)},
    }
