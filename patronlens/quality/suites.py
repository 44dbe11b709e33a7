"""Data quality checks declared for each table.

A ``*`` suffix marks a core check. Core checks make up the per-layer reports and determine whether
a validation build passes. Most other checks cover invariants that a model guarantees by
construction. The daily build runs both kinds.
"""

from __future__ import annotations

from collections.abc import Iterable

from patronlens.functions import dates
from patronlens.models import features, payments, views
from patronlens.models.catalog import STAGING_VIEWS
from patronlens.quality.checks import ERROR, WARN, Check
from patronlens.sources.feeds import FEEDS

_SALES_CHANNELS = ("web", "mobile_app", "in_store")
_DEVICES = ("mobile", "desktop", "tablet")
_PARTS_OF_DAY = tuple(dates.PARTS_OF_DAY.values())
_MESSAGE_TYPES = ("email", "push", "sms", "display", "paid_social")

# Accepted values by column name, shared across all tables.
EXPECTED_VALUES = {
    "loyalty_tier": tuple(views.LOYALTY_RANKS),
    "loyalty_tier_rank": tuple(views.LOYALTY_RANKS.values()),
    "age_band": (*views.AGE_BANDS.values(), views.OLDEST_BAND),
    "tenure_band": (*views.TENURE_BANDS.values(), views.LONGEST_TENURE_BAND),
    "acquisition_channel": (
        "organic",
        "paid_search",
        "referral",
        "social",
        "email",
        "direct",
    ),
    "order_status": (
        "pending",
        "confirmed",
        "shipped",
        "delivered",
        "cancelled",
        "returned",
    ),
    "channel": _SALES_CHANNELS,
    "preferred_channel": _SALES_CHANNELS,
    "payment_method": ("credit_card", "debit_card", "paypal", "wallet", "bnpl"),
    "payment_status": ("authorized", "failed", "refunded", "chargeback", "pending"),
    "device_type": _DEVICES,
    "preferred_device": _DEVICES,
    "event_type": tuple("""
        page_view product_view add_to_cart remove_from_cart checkout_start checkout_complete
        purchase search login logout
        """.split()),
    "identity_type": ("authenticated", "anonymous"),
    "time_of_day": _PARTS_OF_DAY,
    "time_of_day_preference": _PARTS_OF_DAY,
    "weekday_preference": ("weekday", "weekend"),
    "campaign_type": _MESSAGE_TYPES,
    "recommended_channel": _MESSAGE_TYPES,
    "engagement_level": (*views.RESPONSES, views.NO_RESPONSE),
    "category": ("electronics", "apparel", "home", "sports", "beauty", "accessories"),
    "price_band": tuple(views.PRICE_BAND_RANKS),
    "risk_tier": (*payments.RISK_TIERS.values(), payments.NO_RISK),
    "recommended_offer_type": (*features.OFFERS, features.DEFAULT_OFFER),
    **{
        name: (*tiers.by_lower_bound.values(), tiers.lowest)
        for name, tiers in features.TIERS.items()
    },
}

SOURCE_TABLES = [feed.table for feed in FEEDS]
STAGING_TABLES = list(STAGING_VIEWS.values())
AGGREGATE_TABLES = [
    "customer_order_features",
    "customer_payment_features",
    "customer_fraud_signals",
    "customer_session_features",
    "customer_top_categories",
]
MART_TABLES = [
    "dim_customers",
    "fct_orders",
    "fct_transactions",
    "fct_campaigns",
    "fct_customer_value",
]
FEATURE_TABLES = [
    "feat_customer_segmentation",
    "feat_fraud_behavior",
    "feat_personalization",
]

# Maps each check group used below to its tests and severity.
_CHECK_GROUPS = {
    "keys": (["unique", "not_null"], ERROR),
    "unique": (["unique"], ERROR),
    "filled": (["not_null"], ERROR),
    "scaled": (["not_null", "in_range"], ERROR),
    "listed": (["accepted_values"], ERROR),
    "usually_listed": (["accepted_values"], WARN),
    "usually_known": (["relationships"], WARN),
}

_CHECKS_BY_TABLE = {
    "raw_customers": dict(
        keys="customer_id*",
        filled="email* signup_date*",
        usually_listed="loyalty_tier*",
    ),
    "raw_orders": dict(
        keys="order_id*", filled="customer_id* order_date*", listed="order_status*"
    ),
    "raw_order_items": dict(keys="order_item_id*", filled="order_id* product_id*"),
    "raw_transactions": dict(
        keys="transaction_id*", filled="customer_id*", listed="payment_status*"
    ),
    "raw_clickstream": dict(keys="event_id*", filled="event_timestamp*"),
    "raw_campaigns": dict(keys="campaign_response_id*", filled="customer_id*"),
    "raw_products": dict(keys="product_id*", filled="base_price*"),
    "stg_customers": dict(
        keys="customer_id*",
        unique="email*",
        filled="email signup_date* is_active",
        listed="loyalty_tier* tenure_band",
        usually_listed="acquisition_channel* age_band",
    ),
    "stg_orders": dict(
        keys="order_id*",
        filled="customer_id order_date* total_amount net_revenue",
        listed="order_status*",
        usually_listed="channel* payment_method*",
        usually_known="customer_id*",
    ),
    "stg_order_items": dict(
        keys="order_item_id*",
        filled="order_id product_id quantity unit_price is_discounted",
        usually_listed="category*",
    ),
    "stg_transactions": dict(
        keys="transaction_id*",
        filled="""
            customer_id transaction_date* amount is_failed is_chargeback is_night_transaction
            is_international
        """,
        listed="payment_status*",
        usually_listed="device_type*",
    ),
    "stg_events": dict(
        keys="event_id*",
        filled="event_timestamp is_product_view is_add_to_cart is_purchase",
        listed="identity_type time_of_day",
        usually_listed="event_type*",
    ),
    "stg_campaigns": dict(
        keys="campaign_response_id*",
        filled="customer_id sent_at is_opened is_clicked is_converted",
        listed="campaign_type* engagement_level",
    ),
    "stg_products": dict(
        keys="product_id*",
        filled="product_name base_price is_active",
        usually_listed="category* price_band*",
    ),
    "customer_order_features": dict(
        keys="customer_id*",
        filled="""
            total_orders total_revenue* avg_order_value recency_days* discount_ratio return_rate
        """,
        usually_listed="preferred_channel*",
    ),
    "customer_payment_features": dict(
        keys="customer_id*",
        filled="""
            total_transactions failed_txn_rate* chargeback_rate refund_rate night_activity_ratio
            unique_cards_30d unique_devices_30d unique_countries_30d
        """,
    ),
    "customer_fraud_signals": dict(
        keys="customer_id*",
        filled=" ".join(["fraud_signal_count*", "risk_tier", *payments.FRAUD_FLAGS]),
        listed="risk_tier*",
    ),
    "customer_session_features": dict(
        keys="customer_id*",
        filled="total_sessions sessions_last_30d cart_abandon_rate* cart_to_purchase_rate",
        listed="weekday_preference",
        usually_listed="preferred_device* time_of_day_preference",
    ),
    "customer_top_categories": dict(
        keys="customer_id*",
        filled="""
            top_category_1* top_category_1_score distinct_categories_purchased category_entropy
            overall_discount_item_ratio*
        """,
    ),
    "dim_customers": dict(
        keys="customer_sk* customer_id* email*",
        filled="is_active loyalty_tier_rank",
        listed="loyalty_tier* tenure_band loyalty_tier_rank",
        usually_listed="age_band",
    ),
    "fct_orders": dict(
        unique="order_sk* order_id*",
        filled="""
            order_sk order_id customer_id order_date* total_amount net_revenue
            is_cancelled_or_returned is_discounted
        """,
        listed="order_status*",
        usually_listed="channel*",
        usually_known="customer_id*",
    ),
    "fct_transactions": dict(
        unique="transaction_sk* transaction_id*",
        filled="""
            transaction_sk transaction_id customer_id transaction_date* amount is_failed
            is_chargeback is_night_transaction is_high_value
        """,
        listed="payment_status*",
        usually_listed="device_type*",
        usually_known="customer_id*",
    ),
    "fct_campaigns": dict(
        unique="campaign_response_sk* campaign_response_id*",
        filled="""
            campaign_response_sk campaign_response_id customer_id sent_at* is_opened is_clicked
            is_converted
        """,
        listed="campaign_type* engagement_level",
        usually_known="customer_id*",
    ),
    "fct_customer_value": dict(
        unique="customer_id* customer_sk*",
        filled="""
            customer_id customer_sk customer_value_score* churn_risk_score* personalization_score*
            risk_tier* fraud_signal_count recency_days total_orders total_revenue discount_ratio
            failed_txn_rate cart_abandon_rate email_open_rate email_click_rate
        """,
        listed="risk_tier",
    ),
    "feat_customer_segmentation": dict(
        keys="customer_id* customer_sk",
        filled="feature_created_at",
        scaled=" ".join(f"{name}*" for name in features.SEGMENTATION_NORMS),
        listed="risk_tier",
    ),
    "feat_fraud_behavior": dict(
        keys="customer_id* customer_sk",
        filled="""
            failed_txn_rate chargeback_rate fraud_signal_count risk_tier high_risk_device_flag
            multiple_cards_flag* geo_velocity_flag rapid_txn_flag has_chargeback_flag*
            failed_txn_rate_norm* card_velocity_norm device_velocity_norm fraud_signal_norm*
            feature_created_at
        """,
        listed="risk_tier",
    ),
    "feat_personalization": dict(
        keys="customer_id* customer_sk",
        filled="""
            recommended_channel* recommended_offer_type* recommended_send_time
            customer_value_score churn_risk_score personalization_score feature_created_at
        """,
        listed=" ".join(
            [*features.TIERS, "recommended_channel*", "recommended_offer_type"]
        ),
    ),
    "time_spine": dict(keys="date_day"),
    "snap_customer_profile": dict(keys="scd_id", filled="customer_id valid_from"),
}


def get_declared_checks(
    relations: Iterable[str], core_only: bool = False
) -> list[Check]:
    """Return the checks declared for the given tables."""
    return [
        _build_check(relation, column.rstrip("*"), test, _CHECK_GROUPS[group][1])
        for relation in relations
        for group, columns in _CHECKS_BY_TABLE.get(relation, {}).items()
        for column in columns.split()
        for test in _CHECK_GROUPS[group][0]
        if column.endswith("*") or not core_only
    ]


def _build_check(relation: str, column: str, test: str, severity: str) -> Check:
    customer_table = "stg_customers" if relation in STAGING_TABLES else "dim_customers"
    return Check(
        relation,
        column,
        test,
        severity,
        values=EXPECTED_VALUES[column] if test == "accepted_values" else (),
        parent=customer_table if test == "relationships" else None,
    )
