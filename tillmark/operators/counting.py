"""Count the violations of many checks in a few Spark queries."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import SparkSession

from tillmark.operators.census import CheckAggregator
from tillmark.operators.checks import Check, CrossCheck, RelationResolver
from tillmark.operators.frames import union_all
from tillmark.session import map_concurrently, run_concurrently


def count_failures(
    spark: SparkSession, checks: Sequence[Check], relations: RelationResolver
) -> Mapping[Check, int]:
    """Return the exact number of rows that each check's ``violations`` would produce.

    :class:`CheckAggregator` evaluates most checks in one batch. Only unsupported or inconclusive checks fall back to
    computing their violations. Cross checks run last so they can skip work covered by checks that already passed.
    """
    names = {name for check in checks for name in check.reads}
    resolver = dict(zip(names, map_concurrently(spark, relations, names))).__getitem__
    batched_checks = [
        check for check in checks if CheckAggregator.can_answer(check, resolver)
    ]
    other_checks = [
        check
        for check in checks
        if check not in batched_checks and not isinstance(check, CrossCheck)
    ]
    batched_counts, other_counts = run_concurrently(
        spark,
        lambda: CheckAggregator(batched_checks, resolver).take(),
        lambda: _count_violation_rows(other_checks, resolver),
    )
    counts = batched_counts | other_counts
    passed_checks = [check for check, count in counts.items() if count == 0]
    pending_checks = [check for check in checks if counts.get(check) is None]
    return counts | _count_violation_rows(pending_checks, resolver, passed_checks)


def find_failing_checks(
    spark: SparkSession, checks: Sequence[Check], relations: RelationResolver
) -> list[Check]:
    """Return the checks that have violations. This shuffles far less data than listing the violations."""
    failures = count_failures(spark, checks, relations)
    return [check for check in checks if failures[check]]


def _count_violation_rows(
    checks: Sequence[Check],
    relations: RelationResolver,
    passed_checks: Collection[Check] = (),
) -> dict[Check, int]:
    violations = [
        c.given(passed_checks).violations(relations).selectExpr(f"{i} AS number")
        for i, c in enumerate(checks)
    ]
    counts = (
        dict(union_all(violations).groupBy("number").count().collect())
        if checks
        else {}
    )
    return {check: counts.get(i, 0) for i, check in enumerate(checks)}
