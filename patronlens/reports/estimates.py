"""Approximate monitoring metrics computed from mergeable, bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronlens.functions.dates import to_date_expr
from patronlens.functions.expressions import literal
from patronlens.models.catalog import read_staged
from patronlens.models.rules import (
    IS_VALID_ORDER,
    ORDER_FACT_COLUMNS,
    ORDER_NET,
    VISITOR_ID,
    is_event,
)
from patronlens.operators.frames import derive, project, aggregate_by
from patronlens.operators.joins import lookup_join
from patronlens.sources.feeds import CLICKSTREAM, CUSTOMERS, ORDERS

# 2^14 registers give a standard error of 0.8%.
_HLL_REGISTER_BITS = 14
_VISITOR_WINDOWS = (1, 7, 30)

# Bounds the rank error at 0.1%.
_QUANTILE_ACCURACY = 1000
_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9, "p99": 0.99}

# With this many counters, the count error is below 0.1% of all searches. A 0.75% reporting threshold
# therefore captures every term with a 1% share, and fewer than 200 terms can qualify.
_TRACKED_TERMS = 4096
_REPORTED_SHARE = 0.0075
_CANDIDATE_TERMS = 200


def approx_active_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors per day and over trailing 7-day and 30-day windows.

    Events are aggregated into one HLL sketch per day; only the sketches are exploded across windows.
    """
    columns = ("customer_id", "anonymous_id", "event_timestamp")
    visits = project(
        read_staged(spark, data_dir, CLICKSTREAM, *columns),
        day=to_date_expr("event_timestamp"),
        visitor=VISITOR_ID,
    )
    daily_sketches = aggregate_by(
        visits.filter("visitor != ''"),
        ["day"],
        events="count(*)",
        sketch=f"hll_sketch_agg(visitor, {_HLL_REGISTER_BITS})",
    )
    exploded = derive(
        daily_sketches, age=f"explode(sequence(0, {max(_VISITOR_WINDOWS) - 1}))"
    )
    rolling_counts = aggregate_by(
        derive(exploded, date_day="date_add(day, age)"),
        ["date_day"],
        events="sum(events) FILTER (WHERE age = 0)",
        **{
            f"visitors_{n}d": f"hll_sketch_estimate(hll_union_agg(sketch) FILTER (WHERE age < {n}))"
            for n in _VISITOR_WINDOWS
        },
    )
    return rolling_counts.filter("events > 0")


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value quantiles by customer loyalty tier and order channel."""
    orders = read_staged(
        spark, data_dir, ORDERS, *ORDER_FACT_COLUMNS, "channel"
    ).filter(IS_VALID_ORDER)
    customers = read_staged(spark, data_dir, CUSTOMERS, "loyalty_tier")
    probabilities = ", ".join(map(literal, _QUANTILES.values()))
    order_stats = aggregate_by(
        lookup_join(orders, customers, "customer_id"),
        ["loyalty_tier", "channel"],
        orders="count(*)",
        min_value=f"min({ORDER_NET})",
        max_value=f"max({ORDER_NET})",
        quantiles=f"percentile_approx(double({ORDER_NET}), array({probabilities}), {_QUANTILE_ACCURACY})",
    )
    quantile_columns = {
        name: f"quantiles[{index}]" for index, name in enumerate(_QUANTILES)
    }
    return derive(order_stats, **quantile_columns).drop("quantiles")


def approx_top_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every search term with at least 1% of searches, and none with less than 0.5%."""
    events = read_staged(spark, data_dir, CLICKSTREAM, "event_type", "search_term")
    summary = aggregate_by(
        events.filter(f"{is_event('search')} AND search_term != ''"),
        [],
        frequent=f"approx_top_k(search_term, {_CANDIDATE_TERMS}, {_TRACKED_TERMS})",
        total_searches="count(*)",
    )
    terms = summary.selectExpr(
        "inline(frequent) AS (search_term, searches)", "total_searches"
    )
    return terms.filter(f"searches >= {_REPORTED_SHARE} * total_searches")
