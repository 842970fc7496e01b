"""Run data quality checks on sources and stored tables, and persist the results and failing rows."""

import logging
import time
import uuid
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillmark.errors import JOB_ERRORS, first_line
from tillmark.functions import utc
from tillmark.functions.logic import any_of
from tillmark.operators.checks import Check, RelationResolver, RowCheck
from tillmark.operators.counting import count_failures
from tillmark.operators.frames import from_records
from tillmark.plans.relations import open_for_counting, open_relations
from tillmark.plans.snapshot import Sources, as_snapshot
from tillmark.plans.suite import CHECK_SUITE, Policy, every_check
from tillmark.session import map_concurrently
from tillmark.sources.scratch import Scratch
from tillmark.sources.tables import Table
from tillmark.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LAYER = "audit"
PASS = "PASS"
WARN = "WARN"
FAIL = "FAIL"
ERROR = "ERROR"
SKIP = "SKIP"

_RESULT_SCHEMA = (
    "run_id string, run_time timestamp, check_name string, relation_name string, column_name string, "
    "check_type string, failures bigint, status string, seconds double, failures_path string, message string"
)


@dataclass(frozen=True)
class CheckResult:
    """The outcome of a check. Violations give FAIL if it ``blocks`` and WARN otherwise; ERROR means it couldn't run.

    Checks evaluated together all report their combined duration in ``seconds``.
    """

    check: Check
    status: str
    blocks: bool = False
    failures: int | None = None
    seconds: float = 0.0
    failures_path: str | None = None
    message: str | None = None


def results_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        LAYER, "check_results", description="The result of every check in every run."
    )


def failures_table(warehouse: Warehouse, check: Check) -> Table:
    return warehouse.table(
        LAYER,
        check.name,
        description="The violations found when this check last stored them.",
    )


def audit(
    sources: Sources,
    warehouse: Warehouse,
    run_time: datetime,
    checks: Iterable[Check] = CHECK_SUITE,
    keep_failures: bool = False,
) -> list[CheckResult]:
    """Check the sources and stored tables without rebuilding or modifying them, and record the results.

    With ``keep_failures``, each failed check's violations are written to an audit table named after the
    check, and the result's ``failures_path`` points to that table.
    """
    snapshot = as_snapshot(warehouse.spark, sources)
    checks = list(checks)
    results = run_checks(
        warehouse.spark, checks, open_for_counting(snapshot, warehouse, checks)
    )
    if keep_failures:
        results = store_failures(
            results, open_relations(snapshot, warehouse), warehouse
        )
    record_check_results(warehouse, uuid.uuid4().hex, run_time, results)
    return results


def run_checks(
    spark: SparkSession,
    checks: Sequence[Check],
    relations: RelationResolver,
    is_blocking: Policy = every_check,
) -> list[CheckResult]:
    """Run the checks and return their results in input order. A failure or error in one doesn't stop the others."""
    start_time = time.monotonic()
    try:
        failure_counts = count_failures(spark, checks, relations)
    except JOB_ERRORS as error:
        if len(set(checks)) == 1:
            log.exception("could not run %s", checks[0].name)
            return [
                CheckResult(check, ERROR, is_blocking(check), message=first_line(error))
                for check in checks
            ]
        results = {
            r.check: r
            for group in _split_check_group(checks)
            for r in run_checks(spark, group, relations, is_blocking)
        }
        return [results[check] for check in checks]
    elapsed_seconds = time.monotonic() - start_time

    def build_result(check: Check) -> CheckResult:
        status = (
            PASS if failure_counts[check] == 0 else FAIL if is_blocking(check) else WARN
        )
        return CheckResult(
            check, status, status == FAIL, failure_counts[check], elapsed_seconds
        )

    return [build_result(check) for check in checks]


def _split_check_group(checks: Sequence[Check]) -> list[list[Check]]:
    """Split checks into smaller groups to isolate an error: first by input relations, then individually."""
    groups = defaultdict(list)
    for check in checks:
        groups[check.reads].append(check)
    return list(groups.values()) if len(groups) > 1 else [[check] for check in checks]


def store_failures(
    results: Sequence[CheckResult], relations: RelationResolver, warehouse: Warehouse
) -> list[CheckResult]:
    """Overwrite each check's stored violations, and return the results with ``failures_path`` set.

    Previous violations are cleared for checks that now pass and retained for checks that didn't run.
    """
    conditions = defaultdict(list)
    for result in results:
        if result.failures and isinstance(result.check, RowCheck):
            conditions[result.check.relation].append(result.check.violated)

    def stage_failing_rows(relation: str) -> DataFrame:
        """Save the rows that fail any of the relation's row checks to scratch storage in a single scan."""
        return scratch.save(
            relations(relation).filter(any_of(conditions[relation])).hint("rebalance")
        )

    def write_violations(result: CheckResult) -> CheckResult:
        check = result.check
        table = failures_table(warehouse, result.check)
        if result.failures:
            is_staged = isinstance(check, RowCheck)
            table.replace(
                check.violations(staged.get)
                if is_staged
                else check.violations(relations).hint("rebalance")
            )
            return replace(result, failures_path=table.path)
        if result.status == PASS and table.exists():
            table.update(lambda df: df.filter("false"))
        return result

    with Scratch(warehouse.spark, "audit") as scratch:
        staged = dict(
            zip(
                conditions,
                map_concurrently(warehouse.spark, stage_failing_rows, conditions),
            )
        )
        return map_concurrently(warehouse.spark, write_violations, results)


def record_check_results(
    warehouse: Warehouse,
    run_id: str,
    run_time: datetime,
    results: Iterable[CheckResult],
) -> None:
    """Append one run's results to the results table."""
    records = (
        {
            "run_id": run_id,
            "run_time": utc.instant(run_time),
            "check_name": result.check.name,
            "relation_name": result.check.relation,
            "column_name": result.check.column,
            "check_type": result.check.kind,
            **vars(result),
        }
        for result in results
    )
    results_table(warehouse).append(
        from_records(warehouse.spark, records, _RESULT_SCHEMA).coalesce(1)
    )
