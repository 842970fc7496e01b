"""Declarative data quality checks. A check passes when it finds no violating rows.

Every check can list its violations. When only counts are needed, ``tillmark.operators.counting`` batches
checks so that the cost scales with the number of relations rather than the number of checks.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, replace
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from tillmark.functions.logic import any_of, is_true
from tillmark.functions.text import quote_sql_string
from tillmark.operators.joins import anti_join_lookup, without_keys

# Resolves a relation name to its DataFrame.
RelationResolver = Callable[[str], DataFrame]

KINDS = ("not_null", "unique", "accepted_values", "relationships", "rule")

# Placeholder column name for checks that apply to whole rows.
WHOLE_ROW = "*"


class Check(ABC):
    """Base class for a data quality check on one relation."""

    kind: ClassVar[str]
    relation: str
    column: str

    @property
    def name(self) -> str:
        return f"{self.kind}_{self.relation}_{self.column}"

    @property
    def reads(self) -> tuple[str, ...]:
        """The names of the input relations, starting with the one being checked."""
        return (self.relation,)

    @abstractmethod
    def violations(self, relations: RelationResolver) -> DataFrame:
        """Return the violations. The first column identifies the failing row or value."""

    def given(self, passed_checks: Collection["Check"]) -> "Check":
        """Return an equivalent check that skips work already done by ``passed_checks`` on the same data."""
        return self


class RowCheck(Check):
    """A check that evaluates each row independently."""

    @property
    @abstractmethod
    def violated(self) -> str:
        """The SQL condition that is true for a violating row."""

    def violations(self, relations: RelationResolver) -> DataFrame:
        return relations(self.relation).filter(self.violated)


@dataclass(frozen=True)
class NotNull(RowCheck):
    """Checks that a column has no nulls. Empty strings pass."""

    kind = "not_null"
    relation: str
    column: str

    @property
    def violated(self) -> str:
        return f"{self.column} IS NULL"


@dataclass(frozen=True)
class AcceptedValues(RowCheck):
    """Checks that a column contains only the listed values. Nulls pass."""

    kind = "accepted_values"
    relation: str
    column: str
    values: tuple[str | bool | int, ...]

    @property
    def violated(self) -> str:
        return f"{self.column} NOT IN ({', '.join(map(_sql_literal, self.values))})"

    def bad_values(self, relations: RelationResolver) -> DataFrame:
        """Return each invalid value, cast to string, with its row count."""
        bad_value = col(self.column).cast("string").alias("bad_value")
        return (
            self.violations(relations)
            .groupBy(bad_value)
            .agg(count("*").alias("row_count"))
        )


@dataclass(frozen=True, eq=False)
class Rules(RowCheck):
    """Checks that no row matches any of the named SQL conditions. A condition that evaluates to null doesn't match."""

    kind = "rule"
    column = WHOLE_ROW
    relation: str
    title: str
    conditions: Mapping[str, str]

    @property
    def name(self) -> str:
        return self.title

    @property
    def violated(self) -> str:
        return " OR ".join(f"({condition})" for condition in self.conditions.values())

    def violations(self, relations: RelationResolver) -> DataFrame:
        """Return the violating rows, with a boolean column per condition indicating whether it matched."""
        invalid_df = relations(self.relation).filter(any_of(self.conditions.values()))
        return invalid_df.withColumns(
            {name: is_true(condition) for name, condition in self.conditions.items()}
        )


@dataclass(frozen=True)
class Unique(Check):
    """Checks that a column has no duplicates. Nulls pass, and each distinct duplicated value is one violation."""

    kind = "unique"
    relation: str
    column: str

    def violations(self, relations: RelationResolver) -> DataFrame:
        non_null_df = relations(self.relation).filter(f"{self.column} IS NOT NULL")
        return (
            non_null_df.groupBy(self.column)
            .agg(expr("count(*) AS row_count"))
            .filter("row_count > 1")
        )


@dataclass(frozen=True)
class Relationship(Check):
    """Checks referential integrity: every non-null value must exist in the parent's column of the same name."""

    kind = "relationships"
    relation: str
    column: str
    parent: str

    @property
    def reads(self) -> tuple[str, ...]:
        return self.relation, self.parent

    def violations(self, relations: RelationResolver) -> DataFrame:
        child_df = relations(self.relation).filter(f"{self.column} IS NOT NULL")
        parent_df = relations(self.parent)
        primary_key = child_df.columns[0]
        if self.column == primary_key:
            return without_keys(child_df, parent_df, primary_key)
        return anti_join_lookup(
            child_df, parent_df.select(self.column).distinct(), self.column, primary_key
        )


@dataclass(frozen=True, eq=False)
class CrossCheck(Check):
    """Reconciles the relation against another; ``compare`` takes both DataFrames and returns the mismatches.

    If ``takes_unique_columns`` is set, ``compare`` also accepts the other relation's columns known to be unique.
    """

    kind = "rule"
    column = WHOLE_ROW
    relation: str
    title: str
    other: str
    compare: Callable[..., DataFrame]
    takes_unique_columns: bool = False

    @property
    def name(self) -> str:
        return self.title

    @property
    def reads(self) -> tuple[str, ...]:
        return self.relation, self.other

    def violations(self, relations: RelationResolver) -> DataFrame:
        return self.compare(relations(self.relation), relations(self.other))

    def given(self, passed_checks: Collection[Check]) -> Check:
        if not self.takes_unique_columns:
            return self
        unique_columns = [
            check.column
            for check in passed_checks
            if isinstance(check, Unique) and check.relation == self.other
        ]
        return replace(
            self, compare=partial(self.compare, unique_columns=unique_columns)
        )


def _sql_literal(value: str | bool | int) -> str:
    return quote_sql_string(value) if isinstance(value, str) else str(value)
