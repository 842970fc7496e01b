"""Scheduled workflow: capture change windows, run the build, then advance the watermarks on success.

Run state is persisted after every transition, so the three tasks can run in one process or in
separate ones, and any process with access to the warehouse can repair an interrupted run.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import datetime
from functools import partial

from tillmark.errors import (
    JOB_ERRORS,
    ConcurrentWriteError,
    OverlappingRunError,
    WorkflowError,
    first_line,
)
from tillmark.functions import utc
from tillmark.operators.changes import ChangeWindow
from tillmark.plans import control
from tillmark.plans.build import BuildError, BuildResult, Progress, build
from tillmark.plans.snapshot import Snapshot, Sources, as_snapshot
from tillmark.plans.suite import DEFAULT_POLICY, POLICIES
from tillmark.sources.files import FileSystem, CommitLog
from tillmark.sources.warehouse import CONTROL_LAYER, Warehouse

log = logging.getLogger(__name__)

PREPARE, BUILD, ADVANCE = TASKS = ("prepare", "build", "advance")
PENDING = "pending"
RUNNING = "running"
SUCCEEDED = "succeeded"
FAILED = "failed"
SKIPPED = "skipped"


@dataclass
class RunState:
    """Persisted run state. ``blocking`` is the check policy name; ``bounds`` holds source windows as UTC strings."""

    entry: int
    run_no: int
    run_time: str
    blocking: str
    tasks: dict[str, str] = field(default_factory=lambda: dict.fromkeys(TASKS, PENDING))
    bounds: dict[str, list[str | None]] = field(default_factory=dict)
    build_attempts: int = 0
    failed_checks: list[str] = field(default_factory=list)
    error: str | None = None

    @property
    def status(self) -> str:
        if FAILED in self.tasks.values():
            return FAILED
        return SUCCEEDED if self.tasks[ADVANCE] == SUCCEEDED else RUNNING

    @property
    def windows(self) -> dict[str, ChangeWindow]:
        return {
            name: ChangeWindow(start, end) for name, (start, end) in self.bounds.items()
        }

    @property
    def open_task(self) -> str | None:
        """The first pending or running task, if any."""
        return next(
            (task for task in TASKS if self.tasks[task] in (PENDING, RUNNING)), None
        )

    def fail(self, error: str) -> None:
        """Mark the current task as failed and its downstream tasks as skipped."""
        self.tasks[self.open_task], self.error = FAILED, error
        while self.open_task:
            self.tasks[self.open_task] = SKIPPED


class Workflow:
    """Orchestrates a pipeline's runs, retrying a failed build up to ``retries`` times with the same windows.

    Check failures are not retried, since the same rows would fail again. ``blocking`` names the check policy
    for new runs. It is persisted with each run so that a repair cannot accidentally use a more lenient policy.
    """

    def __init__(
        self,
        sources: Sources,
        warehouse: Warehouse,
        pipeline: str,
        blocking: str = DEFAULT_POLICY,
        retries: int = 2,
        on_published: Progress | None = None,
    ):
        self.pipeline = control.pipeline_name(pipeline)
        self.control = control.ControlTable(warehouse)
        self._sources = sources
        self._warehouse = warehouse
        self._blocking = _validate_policy_name(blocking)
        self._retries = retries
        self._build = partial(build, warehouse=warehouse, on_published=on_published)
        journal_dir = (
            f"{warehouse.layer_path(CONTROL_LAYER)}/runs/pipeline={self.pipeline}"
        )
        self._journal = CommitLog(FileSystem(warehouse.spark, journal_dir), journal_dir)

    def state(self) -> RunState | None:
        """Return the state of the latest run, or None if the pipeline has never run."""
        entry = self._journal.latest()
        return RunState(**entry) if entry else None

    def initialize(self, run_time: datetime) -> BuildResult:
        """Run a full refresh, then set the watermarks to the latest source timestamps in its snapshot."""
        state = self._new_run(run_time)
        snapshot = self._snapshot()
        state.tasks[PREPARE] = SKIPPED
        with self._task(state, BUILD):
            result = self._build(
                snapshot,
                run_time=run_time,
                full_refresh=True,
                blocking=POLICIES[state.blocking],
            )
        with self._task(state, ADVANCE):
            self.control.bootstrap(self.pipeline, snapshot)
        return result

    def run(self, run_time: datetime) -> BuildResult:
        """Run all three tasks. Any failure is recorded and re-raised, leaving the watermarks unchanged."""
        state = self.prepare(run_time)
        result = self.build(state)
        self.advance(state)
        return result

    def prepare(self, run_time: datetime) -> RunState:
        """Start a run: validate the control rows, then capture and persist the change windows."""
        state = self._new_run(run_time)
        with self._task(state, PREPARE):
            proposals = self.control.propose(self.pipeline, self._snapshot())
            for name, proposal in proposals.items():
                state.bounds[name] = [
                    bound and utc.iso_text(bound)
                    for bound in (proposal.start, proposal.end)
                ]
            control.validate_proposals(proposals)
        return state

    def build(self, state: RunState | None = None) -> BuildResult:
        """Build using a prepared run's change windows. Defaults to the latest persisted run."""
        state = state or self._latest_run()
        with self._task(state, BUILD):
            for _ in range(self._retries):
                try:
                    return self._attempt_build(state)
                except JOB_ERRORS as error:
                    if isinstance(error, BuildError) and error.result.failed_checks:
                        raise
                    log.warning(
                        "build attempt %d failed: %s",
                        state.build_attempts,
                        first_line(error),
                    )
            return self._attempt_build(state)

    def advance(self, state: RunState | None = None) -> None:
        """Finish a run after a successful build by advancing the watermarks to the captured window ends."""
        state = state or self._latest_run()
        with self._task(state, ADVANCE):
            self.control.advance(self.pipeline, state.windows)

    def abandon(self, reason: str) -> None:
        """Mark an unfinished run whose process was lost as failed, so that it can be repaired or replaced.

        If that process is still alive, its next state transition is rejected and it advances no watermarks.
        """
        state = self._latest_run()
        if state.status != RUNNING:
            raise WorkflowError(
                f"run {state.run_no} of {self.pipeline} has already {state.status}"
            )
        state.fail(reason)
        self._save(state)

    def repair(
        self, run_time: datetime | None = None, blocking: str | None = None
    ) -> BuildResult:
        """Rerun the failed run's build and advance tasks with its stored windows, even if newer data has arrived.

        The original run time and check policy are reused unless overridden.
        """
        state = self._latest_run()
        self._refuse_overlap(state)
        if state.status != FAILED or state.tasks[PREPARE] != SUCCEEDED:
            raise WorkflowError(
                f"run {state.run_no} of {self.pipeline} has no captured windows awaiting repair"
            )
        state.tasks |= {BUILD: PENDING, ADVANCE: PENDING}
        state.run_time = utc.iso_text(run_time or state.run_time)
        state.blocking = _validate_policy_name(blocking or state.blocking)
        state.failed_checks, state.error = [], None
        result = self.build(state)
        self.advance(state)
        return result

    def _attempt_build(self, state: RunState) -> BuildResult:
        state.build_attempts += 1
        run_time = utc.instant(state.run_time)
        blocking = POLICIES[state.blocking]
        return self._build(
            self._snapshot(),
            run_time=run_time,
            windows=state.windows,
            blocking=blocking,
        )

    def _snapshot(self) -> Snapshot:
        return as_snapshot(self._warehouse.spark, self._sources)

    def _new_run(self, run_time: datetime) -> RunState:
        last_run = self.state()
        if last_run is None:
            return RunState(0, 1, utc.iso_text(run_time), self._blocking)
        self._refuse_overlap(last_run)
        return RunState(
            last_run.entry, last_run.run_no + 1, utc.iso_text(run_time), self._blocking
        )

    def _latest_run(self) -> RunState:
        if state := self.state():
            return state
        raise WorkflowError(f"{self.pipeline} has no run yet")

    def _refuse_overlap(self, state: RunState) -> None:
        if state.status == RUNNING:
            raise OverlappingRunError(
                f"run {state.run_no} of {self.pipeline} is unfinished; abandon it if it is dead"
            )

    @contextmanager
    def _task(self, state: RunState, task: str) -> Iterator[None]:
        """Record a task as running, then as succeeded or failed. Tasks must run once, in order."""
        if state.open_task != task or state.tasks[task] != PENDING:
            raise WorkflowError(
                f"run {state.run_no} of {self.pipeline} cannot {task} now: {state.tasks}"
            )
        state.tasks[task] = RUNNING
        self._save(state)
        try:
            yield
        except BaseException as error:
            state.failed_checks = (
                error.result.failed_checks if isinstance(error, BuildError) else []
            )
            state.fail(first_line(error))
            self._save(state)
            raise
        state.tasks[task] = SUCCEEDED
        self._save(state)

    def _save(self, state: RunState) -> None:
        state.entry += 1
        try:
            self._journal.publish(state.entry, asdict(state))
        except ConcurrentWriteError as error:
            state.entry -= 1
            raise OverlappingRunError(
                f"another process has taken over {self.pipeline}"
            ) from error


def _validate_policy_name(name: str) -> str:
    if name not in POLICIES:
        raise WorkflowError(
            f"no such check policy: {name!r}; choose from {', '.join(POLICIES)}"
        )
    return name
