"""Builders for SQL literals, predicates and CASE expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal

Value = bool | int | float | Decimal | str | date | datetime | None

# The dollar sign is escaped because Spark substitutes ${...} before it parses an expression.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def literal(value: Value) -> str:
    """Convert a Python value to a SQL literal. A ``datetime`` becomes a TIMESTAMP_NTZ."""
    if value is None:
        return "NULL"
    if isinstance(value, bool | int):
        return str(value).lower()
    if isinstance(value, float):
        return f"{float(value)!r}D"
    if isinstance(value, Decimal):
        return f"{value:f}BD"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    raise TypeError(f"No SQL literal for a value of type {type(value).__name__}")


def is_in(expression: str, values: Iterable[Value]) -> str:
    """Build an IN predicate that evaluates to false instead of null."""
    in_list = ", ".join(map(literal, values))
    return f"coalesce({expression} IN ({in_list}), false)" if in_list else "false"


def all_not_null(expressions: Iterable[str]) -> str:
    """Build a predicate that is true when all expressions are non-null."""
    return "(" + " AND ".join(f"{expr} IS NOT NULL" for expr in expressions) + ")"


def case_when(rules: Mapping[str, Value], otherwise: Value = None) -> str:
    """Build a CASE expression that returns the value of the first matching condition."""
    branches = " ".join(
        f"WHEN {rule} THEN {literal(value)}" for rule, value in rules.items()
    )
    return (
        f"CASE {branches} ELSE {literal(otherwise)} END"
        if rules
        else literal(otherwise)
    )


def case_by_threshold(
    expression: str, operator: str, thresholds: Mapping[Value, Value], otherwise: Value
) -> str:
    """Return the value of the first matching threshold, or ``otherwise`` for null or no match."""
    rules = {
        f"{expression} {operator} {literal(bound)}": value
        for bound, value in thresholds.items()
    }
    return case_when(rules, otherwise)


def count_true(conditions: Iterable[str]) -> str:
    """Count the conditions that are true, treating null as false."""
    return "(" + " + ".join(f"IF({condition}, 1, 0)" for condition in conditions) + ")"
