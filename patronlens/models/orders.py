"""Per-customer order features: recency, frequency, spend and preferences."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from patronlens.clock import start_of_day
from patronlens.functions.dates import days_until, in_last_days, is_weekend
from patronlens.functions.numbers import money_sum, ratio
from patronlens.models.rules import (
    IS_DISCOUNTED,
    IS_VALID_ORDER,
    ORDER_FACT_COLUMNS,
    ORDER_NET,
)
from patronlens.operators.frames import select_in_order, derive, aggregate_by
from patronlens.operators.frequency import most_frequent
from patronlens.operators.joins import lookup_join, left_join_all

ORDER_INPUT = (*ORDER_FACT_COLUMNS, "payment_method", "channel", "promo_code")

# Net order revenue as reported in the profile; see weight_by_line_count.
WEIGHTED_NET = f"{ORDER_NET} * weight"

_FEATURE_COLUMNS = """
    customer_id total_orders orders_last_90d orders_last_30d total_revenue revenue_last_90d
    revenue_last_30d avg_order_value max_order_value min_order_value last_order_date
    first_order_date recency_days discounted_orders discount_ratio total_discount_amount
    returned_orders return_rate preferred_channel preferred_payment_method promo_orders
    distinct_categories_purchased avg_order_hour weekend_orders weekend_order_ratio
""".split()


def _is_recent(days: int, as_of: datetime) -> str:
    return in_last_days("order_date", days, start_of_day(as_of))


def weight_by_line_count(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return valid orders with a ``weight`` equal to their line count (minimum 1).

    The published profile counts an order's revenue once per line item. Weighting reproduces those
    figures without duplicating rows. See :func:`unweighted_order_features` for unweighted totals.
    """
    line_counts = aggregate_by(items, ["order_id"], _lines="count(*)")
    valid_orders = orders.filter(IS_VALID_ORDER).join(line_counts, "order_id", "left")
    return derive(valid_orders, weight="coalesce(_lines, 1)")


def order_behaviour(orders: DataFrame, items: DataFrame, as_of: datetime) -> DataFrame:
    """Aggregate valid orders per customer. Sums, means and modes are weighted by line count."""
    weighted = weight_by_line_count(orders, items)
    discounted_weight = f"sum(IF({IS_DISCOUNTED}, weight, 0))"
    weekend_weight = f"sum(IF({is_weekend('order_date')}, weight, 0))"
    dated_weight = "sum(weight) FILTER (WHERE order_date IS NOT NULL)"
    totals = aggregate_by(
        weighted,
        ["customer_id"],
        total_orders="count(*)",
        promo_orders="count(promo_code)",
        first_order_date="min(order_date)",
        last_order_date="max(order_date)",
        recency_days=days_until("max(order_date)", as_of),
        min_order_value=f"min({ORDER_NET})",
        max_order_value=f"max({ORDER_NET})",
        total_revenue=money_sum(WEIGHTED_NET),
        avg_order_value=ratio(money_sum(WEIGHTED_NET), "sum(weight)"),
        **{f"orders_last_{n}d": f"count_if({_is_recent(n, as_of)})" for n in (90, 30)},
        **{
            f"revenue_last_{n}d": money_sum(WEIGHTED_NET, _is_recent(n, as_of))
            for n in (90, 30)
        },
        total_discount_amount=money_sum("discount_amount * weight"),
        discounted_orders=discounted_weight,
        discount_ratio=f"{discounted_weight} / sum(weight)",
        weekend_orders=weekend_weight,
        weekend_order_ratio=f"{weekend_weight} / sum(weight)",
        avg_order_hour=f"int(round(sum(hour(order_date) * weight) / {dated_weight}))",
        # Always zero, because the valid-order filter excludes returned orders.
        returned_orders="0L",
        return_rate="0D",
    )
    mode_columns = {
        "preferred_channel": "channel",
        "preferred_payment_method": "payment_method",
    }
    preferences = most_frequent(weighted, ["customer_id"], mode_columns, "weight")
    return left_join_all(totals, [preferences], "customer_id")


def purchased_lines(
    orders: DataFrame, items: DataFrame, *order_columns: str
) -> DataFrame:
    """Return the line items of valid orders, joined with the requested order columns."""
    valid_orders = orders.filter(IS_VALID_ORDER).selectExpr("order_id", *order_columns)
    return lookup_join(items, valid_orders, "order_id")


def order_features(orders: DataFrame, items: DataFrame, as_of: datetime) -> DataFrame:
    """Extend :func:`order_behaviour` with the number of distinct categories purchased."""
    category_counts = aggregate_by(
        purchased_lines(orders, items, "customer_id"),
        ["customer_id"],
        _categories="count(DISTINCT category)",
    )
    return select_in_order(
        left_join_all(
            order_behaviour(orders, items, as_of), [category_counts], "customer_id"
        ),
        _FEATURE_COLUMNS,
        distinct_categories_purchased="coalesce(_categories, 0)",
    )


def unweighted_order_features(orders: DataFrame, as_of: datetime) -> DataFrame:
    """Compute unweighted totals, which reconcile with accounting, and the actual return rate."""
    valid_count = f"count_if({IS_VALID_ORDER})"
    returned_count = "count_if(order_status = 'returned')"
    revenue = money_sum(ORDER_NET, IS_VALID_ORDER)
    totals = aggregate_by(
        orders,
        ["customer_id"],
        placed_orders="count(*)",
        returned_orders=returned_count,
        return_rate=f"{returned_count} / count(*)",
        total_orders=valid_count,
        total_revenue=revenue,
        revenue_last_90d=money_sum(
            ORDER_NET, f"{IS_VALID_ORDER} AND {_is_recent(90, as_of)}"
        ),
        revenue_last_30d=money_sum(
            ORDER_NET, f"{IS_VALID_ORDER} AND {_is_recent(30, as_of)}"
        ),
        avg_order_value=ratio(revenue, valid_count),
        discount_ratio=ratio(
            f"count_if({IS_VALID_ORDER} AND {IS_DISCOUNTED})", valid_count
        ),
    )
    preferences = most_frequent(
        orders.filter(IS_VALID_ORDER), ["customer_id"], {"preferred_channel": "channel"}
    )
    return left_join_all(totals, [preferences], "customer_id")
