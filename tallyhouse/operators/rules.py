"""Ordered, named validation rules. A row violates a rule when its condition is true; a null condition passes."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.common import all_matches, first_match


class RuleSet:
    """An immutable list of rules that compiles to one expression, so a table is validated in a single pass."""

    def __init__(self, rules: Mapping[str, Column]) -> None:
        if invalid_names := [name for name in rules if not name or "," in name]:
            raise ValueError(
                f"a rule name must not be empty or hold a comma: {invalid_names}"
            )
        self._rules = dict(rules)

    @property
    def names(self) -> tuple[str, ...]:
        return tuple(self._rules)

    def plus(self, name: str, is_violated: Column) -> RuleSet:
        """Return a new rule set with the given rule appended."""
        if name in self._rules:
            raise ValueError(f"there already is a rule named {name}")
        return RuleSet({**self._rules, name: is_violated})

    @cached_property
    def first_broken(self) -> Column:
        """The name of the first rule that a row violates, or null for a valid row."""
        return first_match(self._rules)

    @cached_property
    def all_broken(self) -> Column:
        """The comma-separated names of all rules that a row violates, or an empty string for a valid row."""
        return all_matches(self._rules)


def find_violations(
    df: DataFrame, rules: Mapping[str, Column], name: str = "violation"
) -> DataFrame:
    """Return each row once per rule that it violates, with the rule name in column ``name``."""
    violated_rules = F.split(F.nullif(RuleSet(rules).all_broken, F.lit("")), ",")
    return df.withColumn(name, F.explode(violated_rules))
