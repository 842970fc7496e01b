from tests.support.rows import make_df, collect_by_key, get_physical_plan
from tests.support.shuffles import BITMAP_ONLY_BROADCAST
from tillmark.functions import utc
from tillmark.operators.parking import build_parking_updates

PARKED, RESOLVED, NOW = map(utc.instant, ("2025-01-01", "2025-02-01", "2025-03-01"))
STATE_COLUMNS = ("parked_at", "is_resolved", "resolved_at")

# Each case holds the previous (parked_at, resolved_at), whether the lookup is now missing, and the expected state.
TRANSITIONS = {
    "never missing": (None, False, None),
    "newly missing": (None, True, (NOW, False, None)),
    "still missing": ((PARKED, None), True, (PARKED, False, None)),
    "recovered": ((PARKED, None), False, (PARKED, True, NOW)),
    "still resolved": ((PARKED, RESOLVED), False, (PARKED, True, RESOLVED)),
    "reopened": ((PARKED, RESOLVED), True, (PARKED, False, None)),
    "parked at an unknown time": ((None, None), False, (NOW, True, NOW)),
}


def make_current_df(spark):
    return make_df(
        spark,
        "id string, missing boolean",
        [(name, case[1]) for name, case in TRANSITIONS.items()],
    )


def test_first_run_parks_only_rows_with_missing_lookup(spark):
    parked_df = build_parking_updates(
        make_current_df(spark), ["id"], "missing", "why", NOW
    )
    assert collect_by_key(parked_df, "rejection_reason", *STATE_COLUMNS) == {
        name: ("why", NOW, False, None)
        for name, (_, is_missing, _) in TRANSITIONS.items()
        if is_missing
    }


def test_later_runs_apply_state_transitions_and_skip_deleted_rows(spark):
    history = [
        (name, *before) for name, (before, _, _) in TRANSITIONS.items() if before
    ] + [("vanished", PARKED, None)]
    previous_df = make_df(
        spark, "id string, parked_at timestamp, resolved_at timestamp", history
    )

    parked_df = build_parking_updates(
        make_current_df(spark), ["id"], "missing", "why", NOW, previous_df
    )

    assert collect_by_key(parked_df, *STATE_COLUMNS) == {
        name: after for name, (_, _, after) in TRANSITIONS.items() if after
    }


def test_large_history_is_joined_only_to_unmatched_or_previously_parked_rows(
    spark, configure
):
    configure(*BITMAP_ONLY_BROADCAST)
    run_time = utc.instant("2026-01-01")
    previous_df = build_parking_updates(
        spark.range(200).selectExpr("id", "true AS missing"),
        ["id"],
        "missing",
        "why",
        run_time,
    )

    parked_df = build_parking_updates(
        spark.range(5000).selectExpr("id", "id >= 4990 AS missing"),
        ["id"],
        "missing",
        "why",
        run_time,
        previous_df,
    )

    assert (
        "BroadcastHashJoin"
        in get_physical_plan(parked_df).partition("Exchange hashpartitioning(id")[2]
    )
    assert collect_by_key(parked_df, "is_resolved") == dict.fromkeys(
        range(200), True
    ) | dict.fromkeys(range(4990, 5000), False)
