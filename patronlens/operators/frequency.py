"""Operators that compute the mode (most frequent value) of each group."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from patronlens.functions.expressions import literal
from patronlens.operators.frames import aggregate_by


def most_frequent(
    df: DataFrame,
    keys: Sequence[str],
    expressions: Mapping[str, str],
    weight: str = "1",
) -> DataFrame:
    """Return the weighted mode of each named string expression per group.

    Nulls are ignored, ties resolve to the lowest value, and groups with only nulls are omitted.
    Unlike the built-in ``mode``, this supports weights and counts with a regular aggregation
    instead of holding a map of all of a group's values in memory.
    """
    exploded = df.selectExpr(
        *keys,
        f"{weight} AS _weight",
        f"posexplode(array({', '.join(expressions.values())})) AS (_ballot, _value)",
    ).filter("_value IS NOT NULL")
    weighted_counts = aggregate_by(
        exploded, [*keys, "_ballot", "_value"], _weight="sum(_weight)"
    )
    mode_exprs = {
        name: f"min(IF(_ballot = {index}, struct(-_weight, _value), NULL))._value"
        for index, name in enumerate(expressions)
    }
    return aggregate_by(weighted_counts, keys, **mode_exprs)


def most_frequent_among(expression: str, values: Iterable[str]) -> str:
    """Return SQL for the mode of an expression that always takes one of a few known values.

    It uses one counter per value, so it can be added to any aggregation without an extra shuffle.
    """
    count_exprs = (
        f"struct(-count_if({expression} = {value}) AS votes, {value} AS value)"
        for value in map(literal, values)
    )
    return f"array_min(array({', '.join(count_exprs)})).value"
