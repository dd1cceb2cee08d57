"""General-purpose helpers for building column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def record(**fields: object) -> Column:
    """Build a struct from named columns or literals."""
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def all_not_null(*values: ColumnOrName) -> Column:
    """Check whether all values are non-null."""
    return all_of(F.isnotnull(value) for value in values)


def any_null(*values: ColumnOrName) -> Column:
    """Check whether any value is null."""
    return any_of(F.isnull(value) for value in values)


def holds(condition: ColumnOrName) -> Column:
    """Evaluate the condition, treating null as false."""
    return as_column(condition).eqNullSafe(True)


def differs_or_null(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Check whether the values differ or either is null."""
    return ~holds(as_column(left) == as_column(right))


def not_in(value: ColumnOrName, allowed: Iterable[str]) -> Column:
    """Check whether the value is not in ``allowed``. Null input returns null, so it violates no rule that uses this."""
    return ~as_column(value).isin(*allowed)


def first_match(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the name of the first true condition."""
    (name, condition), *remaining = conditions.items()
    case_expr = F.when(condition, name)
    for name, condition in remaining:
        case_expr = case_expr.when(condition, name)
    return case_expr if otherwise is None else case_expr.otherwise(otherwise)


def all_matches(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of all true conditions, in order, or an empty string if there are none."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )


def map_values(value: ColumnOrName, mapping: Mapping) -> Column:
    """Look up a value in a small literal map, returning null if the key is missing."""
    map_col = F.create_map(
        *(F.lit(item) for entry in mapping.items() for item in entry)
    )
    return F.try_element_at(map_col, as_column(value))
