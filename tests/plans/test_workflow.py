"""Tests for task ordering, retries and repairs. The build is stubbed because it is tested separately."""

from types import SimpleNamespace

import pytest

from tests.support import sports_shop
from tests.support.rows import make_df, sale, make_snapshot
from tests.support.sports_shop import (
    ENDS,
    FIRST_RUN,
    SECOND_RUN,
    STARTS,
    THIRD_RUN,
    WINDOWS,
)
from tillmark.errors import (
    OverlappingRunError,
    TillmarkError,
    WatermarkError,
    WorkflowError,
)
from tillmark.operators.changes import ChangeWindow
from tillmark.plans.audit import FAIL
from tillmark.plans.control import ControlTable
from tillmark.plans.workflow import Workflow
from tillmark.sources.schemas import CONTROL_SCHEMA

STORAGE_ERROR = TillmarkError("storage is unreachable")


@pytest.fixture
def builds(monkeypatch):
    """Stub the build to record its run time and windows in ``calls`` and raise the next of ``errors``, if any."""
    recorder = SimpleNamespace(calls=[], policies=[], errors=[])

    def stub_build(
        sources,
        warehouse,
        run_time,
        blocking,
        on_published,
        windows=None,
        full_refresh=False,
    ):
        recorder.calls.append((run_time, windows))
        recorder.policies.append(blocking)
        if recorder.errors:
            raise recorder.errors.pop(0)

    monkeypatch.setattr("tillmark.plans.workflow.build", stub_build)
    return recorder


@pytest.fixture
def process(spark, warehouse, builds):
    """Return a workflow factory. Each instance sees only persisted state, simulating a new process."""
    ControlTable(warehouse).table.replace(
        make_df(spark, CONTROL_SCHEMA, [("shop", *row) for row in STARTS.items()])
    )
    snapshot = sports_shop.snapshot_after_delivery(spark)
    return lambda sources=snapshot, **settings: Workflow(
        sources, warehouse, "shop", retries=2, **settings
    )


def test_each_window_starts_at_previous_window_end(spark, warehouse, builds):
    Workflow(sports_shop.snapshot_before_delivery(spark), warehouse, "shop").initialize(
        FIRST_RUN
    )
    workflow = Workflow(sports_shop.snapshot_after_delivery(spark), warehouse, "shop")
    workflow.run(SECOND_RUN)
    workflow.run(THIRD_RUN)

    empty_windows = {name: ChangeWindow(end, end) for name, end in ENDS.items()}
    assert builds.calls == [
        (FIRST_RUN, None),
        (SECOND_RUN, WINDOWS),
        (THIRD_RUN, empty_windows),
    ]
    assert (workflow.state().run_no, workflow.state().status) == (3, "succeeded")


def test_tasks_run_once_and_in_order_across_processes(process, builds):
    with pytest.raises(WorkflowError):
        process().build()
    process().prepare(SECOND_RUN)
    with pytest.raises(WorkflowError):
        process().advance()
    with pytest.raises(OverlappingRunError):
        process().run(THIRD_RUN)
    process().build()
    with pytest.raises(WorkflowError):
        process().build()
    assert process().control.watermarks("shop") == STARTS

    process().advance()

    assert builds.calls == [(SECOND_RUN, WINDOWS)]
    assert process().control.watermarks("shop") == ENDS
    with pytest.raises(WorkflowError):
        process().repair()


def test_transient_failure_is_retried_with_same_windows(process, builds):
    builds.errors = [STORAGE_ERROR] * 2
    process().run(SECOND_RUN)
    assert builds.calls == [(SECOND_RUN, WINDOWS)] * 3
    assert process().control.watermarks("shop") == ENDS


@pytest.mark.parametrize("error, attempts, failed_checks", [(STORAGE_ERROR, 3, [])])
def test_failed_build_leaves_control_table_unchanged(
    process, builds, error, attempts, failed_checks
):
    builds.errors = [error] * 9
    with pytest.raises(type(error)):
        process().run(SECOND_RUN)

    state = process().state()
    assert state.tasks == {
        "prepare": "succeeded",
        "build": "failed",
        "advance": "skipped",
    }
    assert (state.build_attempts, state.failed_checks, state.windows) == (
        attempts,
        failed_checks,
        WINDOWS,
    )
    assert process().control.table.version().number == 1


def test_failed_capture_skips_build_and_is_not_repairable(spark, process, builds):
    with pytest.raises(WatermarkError):
        process(make_snapshot(spark, [sale(1, stamp="2020-01-01")])).run(SECOND_RUN)

    assert process().state().tasks == {
        "prepare": "failed",
        "build": "skipped",
        "advance": "skipped",
    }
    with pytest.raises(WorkflowError):
        process().repair()
    assert builds.calls == []


def test_abandoned_run_cannot_advance_watermarks(process):
    stale_workflow = process()
    state = stale_workflow.prepare(SECOND_RUN)
    stale_workflow.build(state)
    process().abandon("presumed dead")

    with pytest.raises(OverlappingRunError):
        stale_workflow.advance(state)
    assert process().control.watermarks("shop") == STARTS
