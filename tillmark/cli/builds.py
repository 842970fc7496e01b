"""Commands for building models and running data quality checks."""

from collections import Counter
from collections.abc import Sequence

from tillmark.cli.command import (
    EXIT_FAILURE,
    LOOKUP,
    OUTPUT,
    RUN_TIME,
    WINDOWS,
    JobContext,
    argument,
    command,
)
from tillmark.operators.changes import require_windows
from tillmark.operators.checks import KINDS, Check
from tillmark.plans import maintenance
from tillmark.plans.audit import PASS, SKIP, CheckResult, audit
from tillmark.plans.build import BuildResult, build
from tillmark.plans.catalog import MODELS, TABLES, TRACKS, Model, select_models
from tillmark.plans.increments import explain_affected_sales
from tillmark.plans.suite import DEFAULT_POLICY, POLICIES, CHECK_SUITE, select_checks
from tillmark.sources.schemas import SALES

BLOCKING = argument(
    "--blocking",
    choices=POLICIES,
    default=DEFAULT_POLICY,
    help="which failed checks stop the build: all, or only repeated keys and wrong summaries (the default)",
)
_STORE_FAILURES = argument(
    "--store-failures",
    action="store_true",
    help="keep the violating rows in audit tables",
)
_MODEL_SELECTION = (
    argument(
        "--select", nargs="+", default=MODELS, metavar="MODEL", help="only these models"
    ),
    argument("--upstream", action="store_true", help="and all that they are made from"),
    argument(
        "--downstream", action="store_true", help="and all that is made from them"
    ),
)
_CHECK_SELECTION = (
    argument(
        "--kind",
        nargs="+",
        default=(),
        choices=KINDS,
        help="only checks of these kinds",
    ),
    argument("--name", nargs="+", default=(), help="only checks with these names"),
    argument(
        "--relation",
        nargs="+",
        default=(),
        help="only checks on these sources and models",
    ),
)


@command(
    "build",
    RUN_TIME,
    WINDOWS,
    argument(
        "--full-refresh",
        action="store_true",
        help="ignore the stored tables; this erases the parking history",
    ),
    *_MODEL_SELECTION,
    argument("--no-checks", action="store_true", help="build without checking"),
    BLOCKING,
    _STORE_FAILURES,
)
def build_models(job: JobContext) -> None:
    """Build and check the models. Requires --windows, except for the initial build or a full refresh."""
    result = build(
        job.snapshot,
        job.warehouse,
        job.run_time,
        full_refresh=job.options.full_refresh,
        windows=job.options.windows,
        select=_get_selected_models(job),
        checks=() if job.options.no_checks else CHECK_SUITE,
        blocking=POLICIES[job.options.blocking],
        keep_failures=job.options.store_failures,
    )
    print_build_result(result)


@command("check", RUN_TIME, *_CHECK_SELECTION, _STORE_FAILURES)
def check(job: JobContext) -> int | None:
    """Run data quality checks on the sources and stored tables without rebuilding them."""
    results = audit(
        job.snapshot,
        job.warehouse,
        job.run_time,
        _get_selected_checks(job),
        job.options.store_failures,
    )
    _print_checks(results)
    return EXIT_FAILURE if any(result.blocks for result in results) else None


@command("backfill", LOOKUP, WINDOWS, RUN_TIME)
def backfill(job: JobContext) -> None:
    """Backfill late-arriving rows from past windows into one enriched table and its summary. Watermarks are unchanged."""
    merge = maintenance.backfill(
        job.track, job.snapshot, job.warehouse, job.run_time, job.options.windows
    )
    maintenance.refresh_affected_summary(job.track, merge, job.warehouse, job.run_time)
    maintenance.get_merge_outcomes(merge).groupBy("outcome").count().show()


@command("affected", LOOKUP, WINDOWS, *OUTPUT)
def affected(job: JobContext) -> None:
    """List the sales that a run with these windows would reprocess for one enriched table, and why."""
    windows = require_windows(job.options.windows, (SALES, *job.track.required))
    parking_dfs = {
        track.lookup: job.stored(track.parking)
        for track in TRACKS
        if track.lookup in job.track.required
    }
    job.emit(explain_affected_sales(job.snapshot, windows, parking_dfs))


@command("list-models", *_MODEL_SELECTION)
def list_models(job: JobContext) -> None:
    """List the selected models in build order."""
    for model in _get_selected_models(job):
        print(
            f"{model.name:30}{model.layer:14}{'table' if model in TABLES else 'view':7}{model.description}"
        )


@command("list-checks", *_CHECK_SELECTION)
def list_checks(job: JobContext) -> None:
    """List the selected checks."""
    for selected_check in _get_selected_checks(job):
        print(selected_check.name)


def print_build_result(result: BuildResult) -> None:
    for model, outcome in result.models.items():
        print(
            f"{outcome.status:10}{model.name:30}{outcome.seconds:7.1f}s {outcome.message or ''}".rstrip()
        )
    _print_checks(result.checks)


def _print_checks(results: Sequence[CheckResult]) -> None:
    for result in results:
        if result.status not in (PASS, SKIP):
            details = (
                result.status,
                result.failures,
                result.check.name,
                result.failures_path,
                result.message,
            )
            print(*filter(None, details))
    status_counts = Counter(result.status for result in results)
    print(
        "checks:",
        *(f"{status}={count}" for status, count in status_counts.most_common()),
        f"TOTAL={len(results)}",
    )


def _get_selected_models(job: JobContext) -> list[Model]:
    return select_models(
        job.options.select, job.options.upstream, job.options.downstream
    )


def _get_selected_checks(job: JobContext) -> list[Check]:
    return select_checks(job.options.kind, job.options.name, job.options.relation)


COMMANDS = (build_models, check, backfill, affected, list_models, list_checks)
