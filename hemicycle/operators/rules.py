"""Named data quality rules, each with a policy for handling violations."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemicycle.functions.columns import any_of


class ViolationPolicy(Enum):
    """How to handle a row that violates a rule. Violations are counted under every policy."""

    WARN = "keep the row"
    DROP = "leave the row out"
    QUARANTINE = "set the row aside"
    FAIL = "publish nothing of the row's load"


class RuleViolationError(Exception):
    """Raised when a load violates a rule with the ``FAIL`` policy."""


@dataclass(frozen=True)
class Rule:
    """A SQL ``condition`` that rows should satisfy. A null result counts as a violation."""

    name: str
    condition: str
    policy: ViolationPolicy = ViolationPolicy.WARN

    def under(self, policy: ViolationPolicy) -> Rule:
        """Return a copy of this rule with the given policy."""
        return Rule(self.name, self.condition, policy)

    def is_broken(self) -> Column:
        """Return true for rows that violate the rule; never null."""
        return F.expr(f"({self.condition}) IS NOT TRUE")


def _violates_any(rules: Sequence[Rule], *policies: ViolationPolicy) -> Column:
    return any_of(rule.is_broken() for rule in rules if rule.policy in policies)


def passes_rules(rules: Sequence[Rule]) -> Column:
    """Return true for rows that violate no ``DROP`` or ``QUARANTINE`` rule."""
    return ~_violates_any(rules, ViolationPolicy.DROP, ViolationPolicy.QUARANTINE)


def is_quarantined(rules: Sequence[Rule]) -> Column:
    """Return true for rows that violate a ``QUARANTINE`` rule."""
    return _violates_any(rules, ViolationPolicy.QUARANTINE)


def filter_valid_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that are neither dropped nor quarantined."""
    return df.where(passes_rules(rules))


def filter_quarantined_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the quarantined rows, listing every rule they violate in ``failed_rules``."""
    return df.where(is_quarantined(rules)).withColumn(
        "failed_rules", failed_rule_names(rules)
    )


def failed_rule_names(rules: Sequence[Rule]) -> Column:
    """Return the comma-separated names of the rules a row violates, in rule order."""
    return F.concat_ws(",", *(F.when(rule.is_broken(), rule.name) for rule in rules))


def violation_counts(rules: Sequence[Rule]) -> list[Column]:
    """Return aggregates for the input row count (``rows_in``) and each rule's violation count, aliased by rule name."""
    return [
        F.count("*").alias("rows_in"),
        *(F.count_if(rule.is_broken()).alias(rule.name) for rule in rules),
    ]
