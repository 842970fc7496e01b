"""Boolean helpers for handling SQL's three-valued logic."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, coalesce, expr, lit, when


def is_true(condition: Column | str) -> Column:
    """Evaluate a condition, given as a column or SQL expression, treating null as false."""
    return coalesce(
        expr(condition) if isinstance(condition, str) else condition, lit(False)
    )


def any_of(conditions: Iterable[Column | str]) -> Column:
    """Combine conditions, given as columns or SQL expressions, with logical OR."""
    return reduce(
        operator.or_,
        (expr(c) if isinstance(c, str) else c for c in conditions),
        lit(False),
    )


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names of the conditions that are true, in mapping order."""
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )
