"""Skew-tolerant joins."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame

from patronlens.operators.frames import derive


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` many-to-one to ``lookup_df``, which must have one row per ``key``.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    a shuffle and nothing downstream relies on the join's partitioning. Aggregating by the join key
    immediately before or after the join silently disables this. Adding the key's hash to the join
    keys forces dedicated shuffles, which Spark can split, or replace with a broadcast if runtime
    statistics show that one side is small. The hash also speeds up sorting.
    """
    left, right = (derive(side, _hash=f"xxhash64({key})") for side in (df, lookup_df))
    return left.join(right, ["_hash", key], how).drop("_hash")


def left_join_all(base_df: DataFrame, dfs: Iterable[DataFrame], key: str) -> DataFrame:
    """Left-join DataFrames that each have one row per key.

    The joins share one partitioning, and Catalyst eliminates any join whose columns are unused.
    """
    return reduce(lambda acc, df: acc.join(df, key, "left"), dfs, base_df)
