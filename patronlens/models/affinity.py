"""Customer affinity for product categories, based on spend and product views."""

from __future__ import annotations

from pyspark.sql import DataFrame

from patronlens.functions.numbers import (
    capped_ratio,
    round_for_comparison,
    money_sum,
    ratio,
    divide_if_positive,
)
from patronlens.models.orders import purchased_lines
from patronlens.models.rules import IS_DISCOUNTED, LINE_NET, is_event
from patronlens.operators.frames import derive, aggregate_by

BUYER_INPUT = ("customer_id", "order_status")
LINE_INPUT = (
    "order_id",
    "quantity",
    "unit_price",
    "discount_amount",
    "line_total",
    "category",
)
VIEW_INPUT = ("customer_id", "event_type", "category")

# Affinity is a weighted sum of spend share and a browse score that reaches 1 at _SATURATING_VIEWS.
_SPEND_WEIGHT, _BROWSE_WEIGHT = 0.7, 0.3
_SATURATING_VIEWS = 50

_CUSTOMER_CATEGORY_KEY = ["customer_id", "category"]


def score_categories(
    orders: DataFrame, items: DataFrame, events: DataFrame
) -> DataFrame:
    """Score and rank each customer's purchased categories, excluding those only browsed.

    Window partitions hold one row per category, regardless of a customer's purchase volume.
    """
    category_purchases = aggregate_by(
        purchased_lines(orders, items.filter("category IS NOT NULL"), "customer_id"),
        _CUSTOMER_CATEGORY_KEY,
        orders_in_category="count(DISTINCT order_id)",
        spend_in_category=money_sum(LINE_NET),
        units_in_category="sum(quantity)",
        avg_unit_price_in_category=ratio("sum(unit_price)", "count(*)"),
        discounted_items_in_category=f"count_if({IS_DISCOUNTED})",
    )
    category_views = aggregate_by(
        events.filter(is_event("product_view")),
        _CUSTOMER_CATEGORY_KEY,
        browse_count="count(*)",
    )
    total_spend = "sum(spend_in_category) OVER (PARTITION BY customer_id)"
    category_metrics = derive(
        category_purchases.join(category_views, _CUSTOMER_CATEGORY_KEY, "left").fillna(
            0, ["browse_count"]
        ),
        category_spend_share=divide_if_positive("spend_in_category", total_spend),
        browse_score=capped_ratio("browse_count", _SATURATING_VIEWS),
    )
    score_expr = (
        f"{_SPEND_WEIGHT} * category_spend_share + {_BROWSE_WEIGHT} * browse_score"
    )
    rank_window = f"PARTITION BY customer_id ORDER BY {round_for_comparison(score_expr)} DESC, category"
    return derive(
        category_metrics,
        affinity_score=score_expr,
        category_rank=f"row_number() OVER ({rank_window})",
    )


def top_categories(orders: DataFrame, items: DataFrame, events: DataFrame) -> DataFrame:
    """Return one row per customer with top three categories, spend entropy and price metrics."""

    def value_at_rank(rank: int, column: str) -> str:
        return f"max({column}) FILTER (WHERE category_rank = {rank})"

    share = "category_spend_share"
    return aggregate_by(
        score_categories(orders, items, events),
        ["customer_id"],
        **{
            f"top_category_{rank}": value_at_rank(rank, "category")
            for rank in (1, 2, 3)
        },
        **{
            f"top_category_{rank}_score": value_at_rank(rank, "affinity_score")
            for rank in (1, 2, 3)
        },
        **{
            f"top_category_{rank}_spend": value_at_rank(rank, "spend_in_category")
            for rank in (1, 2)
        },
        distinct_categories_purchased="count(*)",
        category_entropy=f"0D - coalesce(sum({share} * ln({share})), 0D)",
        overall_discount_item_ratio=ratio(
            "sum(discounted_items_in_category)", "sum(units_in_category)"
        ),
        avg_price_point="avg(avg_unit_price_in_category)",
    )
