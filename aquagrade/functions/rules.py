"""Threshold rules and the SQL expressions that evaluate them."""

from collections.abc import Sequence
from dataclasses import dataclass

from aquagrade.functions.literals import double, quoted


@dataclass(frozen=True)
class Limit:
    """Inclusive bounds on one numeric column; `None` means unbounded."""

    column: str
    lower: float | None = None
    upper: float | None = None

    def holds(self) -> str:
        """Build a predicate that is true within the bounds, false outside them and null for null input.

        Spark orders NaN above every number, so NaN must be converted to null beforehand.
        """
        value = quoted(self.column)
        bounds = [(">=", self.lower), ("<=", self.upper)]
        conditions = [
            f"{value} {operator} {double(bound)}"
            for operator, bound in bounds
            if bound is not None
        ]
        return (
            f"({' AND '.join(conditions)})"
            if conditions
            else f"IF({value} IS NULL, NULL, true)"
        )


@dataclass(frozen=True)
class Rule:
    """A grade and the limits a row must satisfy to receive it."""

    grade: int
    limits: tuple[Limit, ...]

    def verdict(self) -> str:
        """Build a predicate that is true if all limits are met, false if any is violated and otherwise null."""
        return f"({' AND '.join(limit.holds() for limit in self.limits)})"

    def matches(self) -> str:
        """Build a null-safe predicate that is true if all limits are met and otherwise false."""
        return f"coalesce({self.verdict()}, false)"


def rule_columns(rules: Sequence[Rule]) -> list[str]:
    """Return the distinct columns referenced by the rules."""
    return list(dict.fromkeys(limit.column for rule in rules for limit in rule.limits))


def best_grade(rules: Sequence[Rule]) -> str:
    """Return the highest grade among the matching rules, or 0 if none match."""
    sorted_rules = sorted(rules, key=lambda rule: rule.grade, reverse=True)
    branches = " ".join(
        f"WHEN {rule.verdict()} THEN {rule.grade}" for rule in sorted_rules
    )
    return f"CASE {branches} ELSE 0 END" if rules else "0"
