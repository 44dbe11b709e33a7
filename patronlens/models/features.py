"""Feature tables for segmentation, fraud detection and personalization, built from the profile.

Each function reads the profile columns in the matching ``_INPUT`` list. Each feature row takes
its timestamp from the refresh time of its profile.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from patronlens.functions.expressions import case_when, case_by_threshold, literal
from patronlens.functions.numbers import (
    capped_ratio,
    round_for_comparison,
    min_max_scale,
)
from patronlens.models.payments import FRAUD_FLAGS
from patronlens.models.views import LOYALTY_RANKS
from patronlens.operators.frames import select_in_order, derive, aggregate_by


class ScaledFeature(NamedTuple):
    """A min-max scaled column, inverted when lower values are better."""

    source: str
    invert: bool = False


SCALED_FEATURES = {
    "recency_norm": ScaledFeature("recency_days", invert=True),
    "frequency_norm": ScaledFeature("total_orders"),
    "monetary_norm": ScaledFeature("total_revenue"),
    "avg_order_value_norm": ScaledFeature("avg_order_value"),
    "email_engagement_norm": ScaledFeature("email_click_rate"),
    "session_activity_norm": ScaledFeature("sessions_last_30d"),
    "conversion_propensity_norm": ScaledFeature("cart_abandon_rate", invert=True),
    "price_sensitivity_norm": ScaledFeature("discount_ratio", invert=True),
    "category_diversity_norm": ScaledFeature("category_entropy"),
}
LOYALTY_NORM = f"loyalty_tier_rank / {max(LOYALTY_RANKS.values())}"
SEGMENTATION_NORMS = [*SCALED_FEATURES, "loyalty_norm"]
SEGMENTATION_NORM_INPUT = [
    "customer_id",
    "is_active",
    "loyalty_tier_rank",
    *(feature.source for feature in SCALED_FEATURES.values()),
]

# Each fraud feature's source column and the cap at which the feature reaches 1.
FRAUD_NORMS = {
    "failed_txn_rate_norm": ("failed_txn_rate", 1),
    "chargeback_rate_norm": ("chargeback_rate", 1),
    "night_activity_norm": ("night_activity_ratio", 1),
    "card_velocity_norm": ("unique_cards_30d", 10),
    "device_velocity_norm": ("unique_devices_30d", 5),
    "geo_velocity_norm": ("unique_countries_30d", 5),
    "rapid_txn_norm": ("rapid_repeat_txn_count", 10),
    "fraud_signal_norm": ("fraud_signal_count", len(FRAUD_FLAGS)),
    "device_sharing_norm": ("max_customers_per_device", 20),
}
# Flags that are null in the fraud table for customers with no transactions.
_NULL_WITHOUT_PAYMENTS = (
    "high_failure_rate_flag",
    "has_chargeback_flag",
    "multiple_cards_flag",
)


class Tiers(NamedTuple):
    """Tier names for a source column, keyed by inclusive lower bound."""

    source: str
    by_lower_bound: Mapping[int | float, str]
    lowest: str


TIERS = {
    "price_segment": Tiers(
        "avg_price_point", {200: "premium", 100: "mid", 50: "value"}, "budget"
    ),
    "discount_sensitivity": Tiers(
        "discount_ratio", {0.7: "high", 0.4: "medium", 0.1: "low"}, "none"
    ),
    "email_engagement_tier": Tiers(
        "email_click_rate",
        {0.3: "highly_engaged", 0.1: "engaged", 0.05: "low_engaged"},
        "unengaged",
    ),
    "purchase_frequency_tier": Tiers(
        "orders_last_90d",
        {10: "very_frequent", 5: "frequent", 2: "occasional", 1: "rare"},
        "inactive",
    ),
}

# Offers in order of precedence, each with the profile column and minimum value that trigger it.
OFFERS = {
    "discount_offer": ("discount_ratio", 0.7),
    "category_recommendation": ("top_category_1_score", 0.5),
    "cart_recovery": ("cart_abandon_rate", 0.6),
    "winback_offer": ("churn_risk_score", 70),
    "loyalty_reward": ("customer_value_score", 75),
}
DEFAULT_OFFER = "new_arrival"
DEFAULT_CHANNEL = "email"
_SEND_TIMES = {
    "morning": "07:00-10:00",
    "afternoon": "12:00-15:00",
    "evening": "18:00-21:00",
}
_DEFAULT_SEND_TIME = "10:00-12:00"

_PREFERS_PUSH = (
    f"{round_for_comparison('email_click_rate')} < 0.1 AND sessions_last_7d >= 5"
)
RECOMMENDATIONS = {
    "recommended_channel": (
        f"coalesce(preferred_campaign_type, IF({_PREFERS_PUSH}, 'push', '{DEFAULT_CHANNEL}'))"
    ),
    "recommended_send_time": case_by_threshold(
        "time_of_day_preference", "=", _SEND_TIMES, _DEFAULT_SEND_TIME
    ),
    "recommended_offer_type": case_when(
        {
            f"{round_for_comparison(source)} >= {threshold}": offer
            for offer, (source, threshold) in OFFERS.items()
        },
        DEFAULT_OFFER,
    ),
}
RECOMMENDATION_INPUT = [
    *"preferred_campaign_type email_click_rate sessions_last_7d time_of_day_preference".split(),
    *(source for source, _ in OFFERS.values()),
]

_TIMESTAMP_COLUMNS = {"feature_created_at": "refreshed_at"}

_SEGMENTATION_COLUMNS = [
    *"""
    customer_id customer_sk recency_days total_orders total_revenue avg_order_value
    orders_last_90d revenue_last_90d email_open_rate email_click_rate sessions_last_30d
    cart_abandon_rate discount_ratio category_entropy customer_value_score churn_risk_score
    personalization_score top_category_1 preferred_channel time_of_day_preference
    loyalty_tier_rank tenure_days risk_tier fraud_signal_count
    """.split(),
    *SEGMENTATION_NORMS,
    *_TIMESTAMP_COLUMNS,
]
_FRAUD_COLUMNS = [
    *"""
    customer_id customer_sk failed_txn_rate failed_txn_count_30d chargeback_rate chargeback_count
    high_failure_rate_flag has_chargeback_flag unique_cards_30d multiple_cards_flag
    unique_devices_30d max_customers_per_device high_risk_device_flag unique_countries_30d
    unique_countries_7d unique_cities_7d geo_velocity_flag night_activity_ratio
    high_night_activity_flag international_txn_count has_international_txn rapid_repeat_txn_count
    rapid_txn_flag fraud_signal_count risk_tier
    """.split(),
    *FRAUD_NORMS,
    *_TIMESTAMP_COLUMNS,
]
_PERSONALIZATION_COLUMNS = [
    *"""
    customer_id customer_sk age_band gender region loyalty_tier loyalty_tier_rank tenure_days
    tenure_band acquisition_channel top_category_1 top_category_2 top_category_3
    top_category_1_score top_category_2_score category_entropy most_browsed_category
    distinct_categories_purchased top_category_1_spend top_category_2_spend avg_price_point
    overall_discount_item_ratio discount_ratio price_segment discount_sensitivity
    preferred_channel preferred_device preferred_campaign_type preferred_payment_method
    time_of_day_preference weekday_preference sessions_last_30d sessions_last_7d
    avg_session_duration_seconds avg_product_views_per_session total_searches cart_abandon_rate
    cart_to_purchase_rate email_open_rate email_click_rate email_conversion_rate
    total_campaigns_received email_engagement_tier total_orders avg_order_value orders_last_90d
    revenue_last_90d purchase_frequency_tier customer_value_score churn_risk_score
    personalization_score
    """.split(),
    *RECOMMENDATIONS,
    *_TIMESTAMP_COLUMNS,
]


def _get_input_columns(
    columns: Sequence[str], computed: Iterable[str], *extra_columns: str
) -> list[str]:
    derived_columns = {*computed, *_TIMESTAMP_COLUMNS}
    return [
        *(name for name in columns if name not in derived_columns),
        *extra_columns,
        "refreshed_at",
    ]


SEGMENTATION_INPUT = _get_input_columns(
    _SEGMENTATION_COLUMNS, SEGMENTATION_NORMS, "is_active"
)
FRAUD_INPUT = _get_input_columns(
    _FRAUD_COLUMNS, [*FRAUD_NORMS, "has_international_txn"], "total_transactions"
)
PERSONALIZATION_INPUT = _get_input_columns(
    _PERSONALIZATION_COLUMNS, [*TIERS, *RECOMMENDATIONS], "sessions_last_7d"
)


def scale_features(rows: DataFrame, features: Mapping[str, ScaledFeature]) -> DataFrame:
    """Add feature columns min-max scaled over all rows.

    The bounds are computed eagerly and inlined as literals, so ``rows`` should be cheap to read.
    """
    min_max_exprs = {
        name: f"array(min({source}), max({source}))"
        for name, (source, _) in features.items()
    }
    bounds = aggregate_by(rows, [], **min_max_exprs).first()
    scaled_exprs = {
        name: min_max_scale(source, *map(literal, bounds[name]), invert)
        for name, (source, invert) in features.items()
    }
    return derive(rows, **scaled_exprs)


def with_segmentation_norms(profile: DataFrame) -> DataFrame:
    """Return the active customers with ten features, scaled over active customers only."""
    scaled = scale_features(profile.filter("is_active"), SCALED_FEATURES)
    return derive(scaled, loyalty_norm=LOYALTY_NORM)


def segmentation_features(profile: DataFrame) -> DataFrame:
    """Return the scaled features along with the unscaled metrics used to interpret segments."""
    return select_in_order(
        with_segmentation_norms(profile), _SEGMENTATION_COLUMNS, **_TIMESTAMP_COLUMNS
    )


def fraud_features(profile: DataFrame) -> DataFrame:
    """Build the fraud feature table.

    Uses fixed caps instead of min-max scaling so that one outlier cannot compress the other values.
    """
    return select_in_order(
        profile,
        _FRAUD_COLUMNS,
        **{
            name: capped_ratio(source, cap)
            for name, (source, cap) in FRAUD_NORMS.items()
        },
        **{
            flag: f"IF(total_transactions > 0, {flag}, NULL)"
            for flag in _NULL_WITHOUT_PAYMENTS
        },
        has_international_txn="international_txn_count > 0",
        **_TIMESTAMP_COLUMNS,
    )


def personalization_features(profile: DataFrame) -> DataFrame:
    """Return each customer's preferences, tiers and recommended channel, send time and offer."""
    tier_exprs = {
        name: case_by_threshold(
            round_for_comparison(source), ">=", bounds, default_tier
        )
        for name, (source, bounds, default_tier) in TIERS.items()
    }
    return select_in_order(
        profile,
        _PERSONALIZATION_COLUMNS,
        **tier_exprs,
        **RECOMMENDATIONS,
        **_TIMESTAMP_COLUMNS,
    )
