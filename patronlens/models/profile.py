"""The unified customer profile: all attributes, features and scores in one row per customer."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, NumericType

from patronlens.functions.expressions import Value, literal
from patronlens.models import affinity, campaigns, orders, payments, sessions
from patronlens.models.rules import MISSING_RECENCY_DAYS
from patronlens.models.scores import SCORECARDS, score
from patronlens.operators.frames import select_in_order
from patronlens.operators.joins import left_join_all
from patronlens.sources.feeds import (
    CAMPAIGNS,
    CLICKSTREAM,
    ORDER_ITEMS,
    ORDERS,
    TRANSACTIONS,
    Feed,
)

# The columns of the published profile table.
PUBLISHED_COLUMNS = """
    customer_sk customer_id full_name email age_band gender region city state acquisition_channel
    loyalty_tier loyalty_tier_rank tenure_days tenure_band signup_date is_active

    recency_days total_orders total_revenue avg_order_value max_order_value orders_last_90d
    orders_last_30d revenue_last_90d revenue_last_30d first_order_date last_order_date
    discount_ratio return_rate returned_orders promo_orders weekend_order_ratio
    distinct_categories_purchased preferred_channel preferred_payment_method

    total_sessions sessions_last_30d sessions_last_7d avg_session_duration_seconds
    avg_product_views_per_session total_product_views total_searches cart_abandon_rate
    cart_to_purchase_rate preferred_device time_of_day_preference weekday_preference
    most_browsed_category last_session_date days_since_last_session

    top_category_1 top_category_2 top_category_3 top_category_1_score top_category_2_score
    distinct_categories_browsed category_entropy overall_discount_item_ratio avg_price_point

    total_campaigns_received campaigns_opened campaigns_clicked campaigns_converted email_open_rate
    email_click_rate email_conversion_rate total_campaign_revenue preferred_campaign_type

    total_transactions total_txn_amount avg_txn_amount failed_txn_rate chargeback_rate
    chargeback_count refund_count refund_rate failed_txn_count_30d unique_cards_30d
    unique_devices_30d unique_countries_30d night_activity_ratio international_txn_count
    preferred_payment_method_txn

    fraud_signal_count risk_tier high_risk_device_flag multiple_cards_flag geo_velocity_flag
    rapid_txn_flag has_chargeback_flag high_failure_rate_flag high_night_activity_flag

    customer_value_score churn_risk_score personalization_score refreshed_at
""".split()

# Defaults for customers with no activity. Other numeric columns default to 0 and booleans to
# false; all remaining columns stay null.
_DEFAULTS: dict[str, Value] = {
    "recency_days": MISSING_RECENCY_DAYS,
    "days_since_last_session": MISSING_RECENCY_DAYS,
    "max_customers_per_device": 1,
    "risk_tier": payments.NO_RISK,
}


@dataclass(frozen=True)
class _FeatureGroup:
    """A per-customer aggregation with its staged input columns and its output columns.

    Together, the models in ``kept_in`` provide all of the output columns.
    """

    build: Callable[..., DataFrame]
    reads: Mapping[Feed, Sequence[str]]
    copied: str
    computed: Mapping[str, str] = field(default_factory=dict)
    kept_in: Sequence[str] = ()

    def gives(self, required: set[str]) -> list[str]:
        return [
            name for name in (*self.copied.split(), *self.computed) if name in required
        ]

    def is_among(self, materialized: Mapping[str, DataFrame]) -> bool:
        return bool(self.kept_in) and all(name in materialized for name in self.kept_in)

    def rows(
        self, inputs: Mapping[Feed, DataFrame], materialized: Mapping[str, DataFrame]
    ) -> DataFrame:
        if not self.is_among(materialized):
            return self.build(*(inputs[feed] for feed in self.reads))
        base, *others = (materialized[name] for name in self.kept_in)
        base_columns = set(base.columns) - {"customer_id"}
        return left_join_all(
            base, (other.drop(*base_columns) for other in others), "customer_id"
        )


def _get_feature_groups(as_of: datetime) -> list[_FeatureGroup]:
    return [
        _FeatureGroup(
            partial(orders.order_behaviour, as_of=as_of),
            {ORDERS: orders.ORDER_INPUT, ORDER_ITEMS: ["order_id"]},
            """
            recency_days total_orders total_revenue avg_order_value max_order_value
            orders_last_90d orders_last_30d revenue_last_90d revenue_last_30d first_order_date
            last_order_date discount_ratio return_rate returned_orders promo_orders
            weekend_order_ratio preferred_channel preferred_payment_method
            """,
            kept_in=["customer_order_features"],
        ),
        _FeatureGroup(
            partial(sessions.browsing_activity, as_of=as_of),
            {CLICKSTREAM: sessions.ACTIVITY_INPUT_COLUMNS},
            """
            total_sessions sessions_last_30d sessions_last_7d avg_session_duration_seconds
            avg_product_views_per_session total_product_views total_searches cart_abandon_rate
            cart_to_purchase_rate time_of_day_preference weekday_preference last_session_date
            days_since_last_session
            """,
            kept_in=["customer_session_features"],
        ),
        _FeatureGroup(
            sessions.browsing_preferences,
            {CLICKSTREAM: sessions.PREFERENCE_INPUT_COLUMNS},
            "preferred_device most_browsed_category",
            kept_in=["customer_session_features"],
        ),
        _FeatureGroup(
            affinity.top_categories,
            {
                ORDERS: affinity.BUYER_INPUT,
                ORDER_ITEMS: affinity.LINE_INPUT,
                CLICKSTREAM: affinity.VIEW_INPUT,
            },
            """
            top_category_1 top_category_2 top_category_3 top_category_1_score top_category_2_score
            top_category_1_spend top_category_2_spend distinct_categories_purchased
            category_entropy overall_discount_item_ratio avg_price_point
            """,
            {
                # Despite its published name, this column counts the categories purchased.
                "distinct_categories_browsed": "distinct_categories_purchased",
                "has_category": "true",
            },
            kept_in=["customer_top_categories"],
        ),
        _FeatureGroup(
            campaigns.campaign_engagement,
            {CAMPAIGNS: campaigns.MESSAGE_INPUT},
            """
            total_campaigns_received campaigns_opened campaigns_clicked campaigns_converted
            email_open_rate email_click_rate email_conversion_rate total_campaign_revenue
            preferred_campaign_type
            """,
        ),
        _FeatureGroup(
            partial(payments.payment_behaviour, as_of=as_of),
            {TRANSACTIONS: payments.PAYMENT_INPUT},
            """
            total_transactions total_txn_amount avg_txn_amount chargeback_rate refund_count
            refund_rate failed_txn_count_30d unique_devices_30d unique_countries_30d
            international_txn_count
            """ + " ".join(payments.FRAUD_SIGNAL_COLUMNS[1:]),
            {"preferred_payment_method_txn": "preferred_payment_method"},
            kept_in=["customer_payment_features", "customer_fraud_signals"],
        ),
    ]


def prune_profile_input(staged: DataFrame, feed: Feed) -> DataFrame:
    """Drop staged data that no feature group reads: anonymous events and the feed's key column.

    Orders keep their key because line items join on it.
    """
    filtered = (
        staged.filter("customer_id IS NOT NULL") if feed is CLICKSTREAM else staged
    )
    return filtered if feed is ORDERS else filtered.drop(feed.key)


def build_profile(
    dimension: DataFrame,
    stage_feeds: Callable[[Mapping[Feed, Sequence[str]]], Mapping[Feed, DataFrame]],
    as_of: datetime,
    columns: Sequence[str],
    materialized: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Build one row per customer in the dimension, with the requested columns.

    Only the feature groups needed for those columns are built. ``stage_feeds`` is called once with
    their combined input columns, so the groups share one staged DataFrame per feed. Every group
    produces one row per customer, so none of the joins here has a hot key. Groups available in
    the ``materialized`` models are read from there instead of being recomputed.
    """
    materialized = dict(materialized or {})
    required = set(columns).union(*(SCORECARDS.get(name, ()) for name in columns))
    groups = [group for group in _get_feature_groups(as_of) if group.gives(required)]

    columns_by_feed: dict[Feed, set[str]] = defaultdict(set)
    for group in (g for g in groups if not g.is_among(materialized)):
        for feed, names in group.reads.items():
            columns_by_feed[feed].update(names)
    inputs = stage_feeds(
        {feed: sorted(names) for feed, names in columns_by_feed.items()}
    )

    feature_dfs = [
        select_in_order(
            group.rows(inputs, materialized),
            ["customer_id", *group.gives(required)],
            **group.computed,
        )
        for group in groups
    ]
    joined = left_join_all(dimension, feature_dfs, "customer_id")
    filled = select_in_order(joined, joined.columns, **_default_fill_exprs(feature_dfs))
    scores = {name: score(name) for name in SCORECARDS}
    return select_in_order(filled, columns, **scores, refreshed_at=literal(as_of))


def _default_fill_exprs(feature_dfs: Sequence[DataFrame]) -> dict[str, str]:
    """Return SQL expressions that fill in defaults for customers missing from a feature group."""
    defaults = dict(_DEFAULTS)
    for column in (column for df in feature_dfs for column in df.schema):
        if isinstance(column.dataType, NumericType):
            defaults.setdefault(column.name, 0)
        elif isinstance(column.dataType, BooleanType):
            defaults.setdefault(column.name, False)
    return {
        name: f"coalesce({name}, {literal(value)})" for name, value in defaults.items()
    }
