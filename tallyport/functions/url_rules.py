"""Rules for matching URLs by domain, path and query parameters."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, concat, lit, when

from tallyport.runtime import collect_bounded

URL_COLUMNS = ("domain", "path", "params")

# Equality checks come first because they are cheaper and short-circuit for most rows.
CONDITIONS = tuple(
    f"{column}_{op}" for op in ("equals", "like") for column in URL_COLUMNS
)

# Rules are compiled into a single scan predicate, which only scales to a manually maintained list.
MAX_RULES = 1_000


@dataclass(frozen=True)
class Condition:
    """A predicate on a single column, with a name such as ``path_equals`` or ``domain_like``."""

    name: str
    value: str

    @property
    def column(self) -> str:
        return self.name.rsplit("_", 1)[0]

    def holds(self) -> Column:
        """Build the predicate, which evaluates to null for null input.

        Patterns are case-insensitive and support ``%`` and ``_`` wildcards but not escaping.
        """
        if self.name.endswith("_equals"):
            return col(self.column) == self.value
        return col(self.column).ilike(self.value.replace("\\", "\\\\"))


@dataclass(frozen=True)
class UrlRule:
    """A rule that matches a URL when all of its conditions are true."""

    rule_id: int
    conditions: tuple[Condition, ...]

    def matches(self) -> Column:
        return reduce(
            operator.and_, (cond.holds() for cond in self.conditions), lit(True)
        )

    def without(self, condition: Condition) -> UrlRule:
        return UrlRule(
            self.rule_id, tuple(cond for cond in self.conditions if cond != condition)
        )


def read_rules(rules: DataFrame) -> list[UrlRule]:
    """Load rules from a table with a ``rule_id`` and one column per condition (null if unused)."""
    condition_cols = [name for name in CONDITIONS if name in rules.columns]
    rows = sorted(
        collect_bounded(rules, "URL rules", MAX_RULES), key=lambda row: row.rule_id
    )
    return [
        UrlRule(
            row.rule_id,
            tuple(
                Condition(name, row[name])
                for name in condition_cols
                if row[name] is not None
            ),
        )
        for row in rows
    ]


def matches_any(rules: Sequence[UrlRule]) -> Column:
    """Return true if any rule matches, else false or null. A balanced OR tree limits depth."""
    if len(rules) <= 1:
        return rules[0].matches() if rules else lit(False)
    middle = len(rules) // 2
    return matches_any(rules[:middle]) | matches_any(rules[middle:])


def is_matched(rules: Sequence[UrlRule]) -> Column:
    """Return ``matches_any`` with null coalesced to false, so it is safe to negate."""
    return coalesce(matches_any(rules), lit(False))


def matching_rule_ids(rules: Sequence[UrlRule]) -> Column:
    empty_array = array().cast("array<bigint>")
    matched_ids = (
        when(rule.matches(), lit([rule.rule_id])).otherwise(empty_array)
        for rule in rules
    )
    return concat(empty_array, *matched_ids)
