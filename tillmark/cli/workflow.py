"""Commands for the scheduled job: an end-to-end run, its three individual tasks, and failure recovery."""

import json
from dataclasses import asdict

from tillmark.cli.builds import BLOCKING, print_build_result
from tillmark.cli.command import RUN_TIME, JobContext, argument, command
from tillmark.functions import utc
from tillmark.operators.changes import serialize_windows
from tillmark.plans.suite import POLICIES
from tillmark.plans.workflow import Workflow

_PIPELINE = argument("pipeline", help="the job's name in the control table")
_RETRIES = argument(
    "--retries",
    type=int,
    default=2,
    help="further attempts at a build that broke down (default: 2)",
)


@command("initialize", _PIPELINE, BLOCKING, RUN_TIME)
def initialize(job: JobContext) -> None:
    """Run a full refresh and set the watermarks to the latest source timestamps it read."""
    print_build_result(_create_workflow(job).initialize(job.run_time))


@command("bootstrap", _PIPELINE)
def bootstrap(job: JobContext) -> None:
    """Set the watermarks to the latest source timestamps, for tables that are already up to date."""
    _create_workflow(job).control.bootstrap(job.options.pipeline, job.snapshot)


@command("run", _PIPELINE, BLOCKING, _RETRIES, RUN_TIME)
def run(job: JobContext) -> None:
    """Run the pipeline end to end: capture the windows, build with them, and advance the watermarks on success."""
    print_build_result(_create_workflow(job).run(job.run_time))


@command("prepare", _PIPELINE, BLOCKING, RUN_TIME)
def prepare(job: JobContext) -> None:
    """First task of a run: validate the control rows, then store the windows and print them as JSON."""
    print(
        json.dumps(
            serialize_windows(_create_workflow(job).prepare(job.run_time).windows)
        )
    )


@command("build-prepared", _PIPELINE, _RETRIES)
def build_prepared(job: JobContext) -> None:
    """Second task of a run: build with the stored windows."""
    print_build_result(_create_workflow(job).build())


@command("advance", _PIPELINE)
def advance(job: JobContext) -> None:
    """Third task of a run: advance the watermarks to the captured window ends. Requires a successful build."""
    _create_workflow(job).advance()


@command(
    "repair",
    _PIPELINE,
    argument(
        "--blocking",
        choices=POLICIES,
        help="which failed checks stop the build (default: as in the failed run)",
    ),
    _RETRIES,
    RUN_TIME,
)
def repair(job: JobContext) -> None:
    """Retry the failed run with its captured windows, then advance the watermarks."""
    print_build_result(_create_workflow(job).repair(job.run_time, job.options.blocking))


@command("abandon", _PIPELINE, argument("reason", help="recorded as the run's error"))
def abandon(job: JobContext) -> None:
    """Mark a run whose process died as failed, so that it can be repaired or a new run can start."""
    _create_workflow(job).abandon(job.options.reason)


@command("status", _PIPELINE)
def status(job: JobContext) -> None:
    """Print the watermarks and the latest run as JSON."""
    workflow = _create_workflow(job)
    state = workflow.state()
    control = workflow.control
    report = {
        "watermarks": (
            control.watermarks(workflow.pipeline) if control.table.exists() else {}
        ),
        "latest_run": state and {"status": state.status, **asdict(state)},
    }
    print(json.dumps(report, indent=2, default=utc.iso_text))


def _create_workflow(job: JobContext) -> Workflow:
    options = vars(job.options)
    settings = {
        name: options[name]
        for name in ("blocking", "retries")
        if options.get(name) is not None
    }
    return Workflow(job.sources, job.warehouse, job.options.pipeline, **settings)


COMMANDS = (
    initialize,
    bootstrap,
    run,
    prepare,
    build_prepared,
    advance,
    repair,
    abandon,
    status,
)
