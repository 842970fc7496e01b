"""Evaluate row, uniqueness and relationship checks with one scan per relation and a single shuffle.

Each row emits an entry for every count spec that applies to it: one per checked key column, and one per row
check it violates. The entries of all relations are then aggregated by spec (the ``topic`` column) and value:

======================  =====  =====  ======  ============================
topic                   value  sales  stores  result
======================  =====  =====  ======  ============================
``store_id``            7      900    1
``store_id``            8      40     0       40 sales of an unknown store
``store_id``            9      0      2       a duplicate store
``quantity IS NULL``           12             12 sales without a quantity
======================  =====  =====  ======  ============================

No join is needed, a parent table is read once for all its children, and partial aggregation reduces a hot key to
one row per task before the shuffle. A large table has too many distinct ids for that to help, so they are
aggregated in bitmap blocks of 64.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillmark.functions.id_blocks import bit_mask_sql, block_index_sql
from tillmark.operators.checks import (
    Check,
    RelationResolver,
    Relationship,
    RowCheck,
    Unique,
)
from tillmark.operators.frames import union_all
from tillmark.operators.joins import estimate_size_bytes
from tillmark.session import map_concurrently

# For tables up to this size, such as stores, ids are counted individually instead of in blocks.
SMALL_TABLE_BYTES = 64 * 1024

_ALWAYS, _NO_VALUE, _ONE_BIT = "true", "0L", "1L"


class _CountSpec(NamedTuple):
    """SQL expressions for counting the rows that match ``condition``, grouped by ``value``.

    An individually counted value is treated as a single-bit block.
    """

    condition: str = _ALWAYS
    value: str = _NO_VALUE
    bit: str = _ONE_BIT


class CheckAggregator:
    """Counts the violations of several checks in one query. Every check must satisfy :meth:`can_answer`.

    The ``holder`` column is a relation's index among those that share a count spec. For each spec and value,
    ``rows_n`` is the row count of the n-th relation, and ``bits_n`` is the bitmap of its ids in that block.
    """

    @staticmethod
    def can_answer(check: Check, relations: RelationResolver) -> bool:
        """Return True for row checks, and for uniqueness and relationship checks on integer columns."""
        if isinstance(check, Unique | Relationship):
            return all(
                isinstance(relations(name).schema[check.column].dataType, IntegralType)
                for name in check.reads
            )
        return isinstance(check, RowCheck)

    def __init__(self, checks: Sequence[Check], relations: RelationResolver):
        self._relations = relations
        self._topics = {check: self._topic_of(check) for check in checks}
        self._holders: dict[_CountSpec, list[DataFrame]] = defaultdict(list)
        for check, spec in self._topics.items():
            self._holders[spec] = list(
                dict.fromkeys([*self._holders[spec], *map(relations, check.reads)])
            )
        self._numbers = {spec: spec_id for spec_id, spec in enumerate(self._holders)}

    def take(self) -> dict[Check, int | None]:
        """Return each check's violation count, or None if it has violations that the bitmaps can't count exactly."""
        if not self._topics:
            return {}
        count_exprs = list(dict.fromkeys(map(self._formula, self._topics)))
        sums = (
            F.expr(f"if(every(({expr}) IS NOT NULL), sum({expr}), NULL)")
            for expr in count_exprs
        )
        spec_rows = self._holdings().groupBy("topic").agg(*sums).collect()
        totals = {
            (spec_id, expr): n
            for spec_id, *counts in spec_rows
            for expr, n in zip(count_exprs, counts)
        }
        return {
            c: totals.get((self._numbers[spec], self._formula(c)), 0)
            for c, spec in self._topics.items()
        }

    def _topic_of(self, check: Check) -> _CountSpec:
        if isinstance(check, RowCheck):
            return _CountSpec(condition=check.violated)
        id_table = check.parent if isinstance(check, Relationship) else check.relation
        if estimate_size_bytes(self._relations(id_table)) > SMALL_TABLE_BYTES:
            return _CountSpec(
                value=block_index_sql(check.column), bit=bit_mask_sql(check.column)
            )
        return _CountSpec(value=f"bigint({check.column})")

    def _formula(self, check: Check) -> str:
        """Build the SQL for the violation count of one :meth:`_holdings` row. It yields null for an ambiguous block."""
        index, *parent_indices = (
            self._holders[self._topics[check]].index(self._relations(name))
            for name in check.reads
        )
        n_rows = f"rows_{index}"
        n_ids = f"bit_count(bits_{index})"
        if isinstance(check, Unique):
            return f"CASE WHEN {n_rows} = {n_ids} THEN 0 WHEN {n_ids} = 1 THEN 1 END"
        if isinstance(check, Relationship):
            n_orphans = f"bit_count(bits_{index} & ~bits_{parent_indices[0]})"
            return f"CASE WHEN {n_orphans} = 0 OR {n_rows} = {n_ids} THEN {n_orphans} WHEN {n_orphans} = {n_ids} THEN {n_rows} END"
        return n_rows

    def _holdings(self) -> DataFrame:
        relations = list(
            dict.fromkeys(df for dfs in self._holders.values() for df in dfs)
        )
        relation_indices = range(max(map(len, self._holders.values())))
        return (
            union_all(
                map_concurrently(relations[0].sparkSession, self._entries, relations)
            )
            .filter("topic IS NOT NULL AND value IS NOT NULL")
            .groupBy("topic", "value")
            .agg(
                *(
                    F.expr(f"count_if(holder = {n}) AS rows_{n}")
                    for n in relation_indices
                ),
                *(
                    F.expr(f"bit_or(if(holder = {n}, bit, 0)) AS bits_{n}")
                    for n in relation_indices
                ),
            )
        )

    def _entries(self, df: DataFrame) -> DataFrame:
        """Explode each row into one entry per count spec. Most rows pass every row check and only need the key specs."""
        relation_indices = [
            dfs.index(df) if df in dfs else -1 for dfs in self._holders.values()
        ]
        specs = {
            spec_id: spec
            for spec, spec_id in self._numbers.items()
            if relation_indices[spec_id] >= 0
        }
        key_specs = {
            spec_id: spec
            for spec_id, spec in specs.items()
            if spec.condition == _ALWAYS
        }

        is_invalid = " OR ".join(
            f"({spec.condition})"
            for spec_id, spec in specs.items()
            if spec_id not in key_specs
        )
        matched_specs = _sql_array(
            f"if({spec.condition}, {spec_id}, NULL)" for spec_id, spec in specs.items()
        )
        exploded_df = df.selectExpr(
            "*",
            f"explode(if({is_invalid or 'false'}, {matched_specs}, {_sql_array(key_specs)})) AS _topic",
        )
        return exploded_df.selectExpr(
            "_topic AS topic",
            f"{_sql_array(relation_indices)}[_topic] AS holder",
            f"{_case_by_topic({spec_id: spec.value for spec_id, spec in key_specs.items()}, _NO_VALUE)} AS value",
            f"{_case_by_topic({spec_id: spec.bit for spec_id, spec in key_specs.items()}, _ONE_BIT)} AS bit",
        )


def _sql_array(elements: Iterable[object]) -> str:
    return f"array({', '.join(map(str, elements))})"


def _case_by_topic(exprs: Mapping[int, str], otherwise: str) -> str:
    cases = " ".join(f"WHEN {spec_id} THEN {expr}" for spec_id, expr in exprs.items())
    return f"CASE _topic {cases} ELSE {otherwise} END" if cases else otherwise
