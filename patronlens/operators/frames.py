"""Helpers for projections and aggregations over named SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronlens.functions.expressions import Value, literal


def _alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    return [f"{expression} AS `{name}`" for name, expression in expressions.items()]


def project(df: DataFrame, /, *columns: str, **expressions: str) -> DataFrame:
    """Select ``columns`` followed by the named SQL expressions."""
    return df.selectExpr(*columns, *_alias_expressions(expressions))


def derive(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add computed columns."""
    return project(df, "*", **expressions)


def select_in_order(
    df: DataFrame, columns: Sequence[str], /, **expressions: str
) -> DataFrame:
    """Select exactly ``columns`` in order, computing those that have an expression."""
    return project(df, **{name: expressions.get(name, name) for name in columns})


def aggregate_by(df: DataFrame, keys: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Group by ``keys`` and aggregate. With no keys, the result is always one row."""
    return df.groupBy(*keys).agg(*map(F.expr, _alias_expressions(aggregates)))


def sort_aggregate_by(
    df: DataFrame, keys: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Aggregate like :func:`aggregate_by`, optimized for large sort-based aggregations.

    Spark uses a sort aggregate for min/max of strings or structs. Its sorter compares an 8-byte key
    prefix first, and IDs often share that prefix. Prepending a hash to the keys cuts the runtime
    by about a third.
    """
    hashed = derive(df, _hash=f"xxhash64({', '.join(keys)})")
    return aggregate_by(hashed, ["_hash", *keys], **aggregates).drop("_hash")


def explode_rows(
    df: DataFrame, columns: Sequence[str], rows: Iterable[Mapping[str, str]]
) -> DataFrame:
    """Explode each input row into one row per column-to-expression mapping in ``rows``."""
    structs = ", ".join(f"struct({', '.join(_alias_expressions(row))})" for row in rows)
    return df.selectExpr(*columns, f"inline(array({structs}))")


def derive_once(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add expensive columns via a generator so that downstream filters do not recompute them."""
    return explode_rows(df, ["*"], [expressions])


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence[Value]]
) -> DataFrame:
    """Create a small DataFrame from literals in the query plan, so no Python worker is needed."""
    structs = ", ".join(f"struct({', '.join(map(literal, row))})" for row in rows)
    array_expr = f"CAST(array({structs}) AS ARRAY<STRUCT<{schema}>>)"
    return spark.range(0, 1, 1, 1).selectExpr(f"inline({array_expr})")
