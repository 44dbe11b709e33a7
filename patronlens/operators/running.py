"""Skew-tolerant running aggregates that avoid sending all rows of a key to one task.

A window partitioned by customer sorts the largest customer's rows on a single core. Instead, these
operators split the ordering into range slices, aggregate each slice, and compute a prefix aggregate
over the slice totals. Each slice is then accumulated independently, starting from its prefix.
As-of joins, rolling distinct counts, ranks and exact medians all build on this.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame

from patronlens.functions.dates import MICROS_PER_HOUR
from patronlens.operators.frames import explode_rows, project, aggregate_by, union_all
from patronlens.operators.joins import lookup_join

# Slice values on a log scale, which handles any magnitude without sampling the data.
_SLICES_PER_LOG_UNIT = 4096


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over all preceding positions and, if ``inclusive``, the current one."""

    function: Literal["sum", "min", "max"]
    expression: str
    inclusive: bool = True


def compute_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    slice_expr: str,
    measures: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Return one row of running aggregates per key and distinct non-null ``order_col`` value.

    ``slice_expr`` must be monotonically non-decreasing in ``order_col``. Each window partition
    contains either the distinct values of one slice or one total per slice.
    """
    partition_keys = ", ".join(keys) or "true"

    def build_window_exprs(
        partition_by: str, order_by: str, force_exclusive: bool
    ) -> dict[str, str]:
        return {
            name: (
                f"{agg.function}({name}) OVER (PARTITION BY {partition_by} "
                f"ORDER BY {order_by} NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND "
                f"{'CURRENT ROW' if agg.inclusive and not force_exclusive else '1 PRECEDING'})"
            )
            for name, agg in measures.items()
        }

    position_totals = aggregate_by(
        df.filter(f"{order_col} IS NOT NULL"),
        [*keys, order_col],
        _slice=slice_expr,
        **{name: f"{agg.function}({agg.expression})" for name, agg in measures.items()},
    )
    slice_totals = aggregate_by(
        position_totals,
        [*keys, "_slice"],
        **{name: f"{agg.function}({name})" for name, agg in measures.items()},
    )
    prefixes = project(
        slice_totals,
        *keys,
        "_slice",
        **build_window_exprs(partition_keys, "_slice", force_exclusive=True),
    )
    # Prefix rows have a null order column, so they sort first in their slice and are dropped below.
    accumulated = project(
        union_all([position_totals, prefixes]),
        *keys,
        order_col,
        **build_window_exprs(
            f"{partition_keys}, _slice", order_col, force_exclusive=False
        ),
    )
    return accumulated.filter(f"{order_col} IS NOT NULL")


def as_of_join(
    rows: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    **measures: RunningAggregate,
) -> DataFrame:
    """Join each row to the running aggregates of its key's changes as of the row's timestamp.

    Both DataFrames store their timestamp in ``micros``. Timestamps and the keys of ``rows`` must
    be non-null. A measure may reference columns from either DataFrame. Rows are never joined to
    individual changes, so the cost is linear in the number of rows and changes per key.
    """
    timeline = union_all([changes, rows])
    states = compute_running_aggregates(
        timeline, keys, "micros", f"micros div {MICROS_PER_HOUR}", measures
    )
    return rows.join(states, [*keys, "micros"])


def compute_distinct_count_deltas(
    events: DataFrame,
    keys: Sequence[str],
    value_col: str,
    order_col: str,
    window_size: int,
) -> DataFrame:
    """Return deltas whose running sum of ``change`` is each key's rolling distinct count.

    A value that occurs at integer position p in ``order_col`` is active over the half-open interval
    [p, p + ``window_size``). Positions are bucketed into blocks of ``window_size``. Within a block,
    a value is active from its first occurrence onward, and also until its last occurrence in the
    previous block expires. This needs only two numbers per value and block, and no event sorting.
    """
    block_start = f"({order_col} - pmod({order_col}, {window_size}))"
    null_bigint = "CAST(NULL AS BIGINT)"
    boundaries = explode_rows(
        events.filter(f"{value_col} IS NOT NULL"),
        [*keys, value_col],
        [
            {
                "_block": block_start,
                "_arrives": f"bigint({order_col})",
                "_expires": null_bigint,
            },
            {
                "_block": f"{block_start} + {window_size}",
                "_arrives": null_bigint,
                "_expires": f"bigint({order_col}) + {window_size}",
            },
        ],
    )
    block_bounds = aggregate_by(
        boundaries,
        [*keys, value_col, "_block"],
        _arrives="min(_arrives)",
        _expires="max(_expires)",
    )
    gaps = block_bounds.filter("coalesce(_expires < _arrives, true)")
    deltas = explode_rows(
        gaps,
        keys,
        [
            {order_col: "_arrives", "change": "1"},
            {order_col: "_expires", "change": "-1"},
        ],
    )
    return deltas.filter(f"{order_col} IS NOT NULL")


def cumulative_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return cumulative row counts per key and distinct numeric value of ``value_col``.

    ``rows_below`` excludes rows equal to the value, and ``rows_up_to`` includes them.
    """
    double_expr = f"double({value_col})"
    return compute_running_aggregates(
        df,
        keys,
        value_col,
        f"floor(signum({double_expr}) * log1p(abs({double_expr})) * {_SLICES_PER_LOG_UNIT})",
        {
            "rows_below": RunningAggregate("sum", "1", inclusive=False),
            "rows_up_to": RunningAggregate("sum", "1"),
        },
    ).fillna(0, ["rows_below"])


def exact_median(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return the exact ``median`` of a high-cardinality column for each non-null key.

    Avoids the built-in ``median()``, which holds every distinct value of a group in one task.
    """
    group_sizes = aggregate_by(df, [key], _size=f"count({value_col})")
    ranked = lookup_join(cumulative_counts(df, [key], value_col), group_sizes, key)
    middle_values = ranked.filter("2 * rows_below <= _size AND _size <= 2 * rows_up_to")
    return aggregate_by(middle_values, [key], median=f"avg(double({value_col}))")
