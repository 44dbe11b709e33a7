"""The customer dimension and the event-level fact tables, built from the staging views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from patronlens.functions.text import surrogate_key
from patronlens.operators.frames import select_in_order, project
from patronlens.operators.joins import lookup_join

_CUSTOMER_COLUMNS = """
    customer_sk customer_id first_name last_name full_name email phone date_of_birth age_years
    age_band gender signup_date tenure_days tenure_band acquisition_channel loyalty_tier
    loyalty_tier_rank region city state postal_code country is_active last_updated_at
""".split()
_ORDER_COLUMNS = """
    order_sk order_id customer_id customer_sk order_date order_date_day order_day_of_week
    order_hour order_month order_year order_status is_cancelled_or_returned is_returned
    total_amount discount_amount tax_amount shipping_amount net_revenue is_discounted has_promo
    promo_code payment_method channel shipping_city shipping_state shipping_country _loaded_at
""".split()
_TRANSACTION_COLUMNS = """
    transaction_sk transaction_id order_id customer_id customer_sk transaction_date
    transaction_date_day transaction_hour transaction_day_of_week amount currency payment_method
    card_bin payment_status failure_reason device_id device_type ip_address geo_country geo_city
    merchant_category is_international is_failed is_chargeback is_refunded is_authorized
    is_night_transaction is_high_value _loaded_at
""".split()
_CAMPAIGN_COLUMNS = """
    campaign_response_sk campaign_response_id customer_id customer_sk campaign_id campaign_name
    campaign_type sent_at opened_at clicked_at converted_at unsubscribed_at sent_date sent_month
    sent_year conversion_amount is_opened is_clicked is_converted is_unsubscribed engagement_level
    hours_to_open hours_to_click hours_to_convert _loaded_at
""".split()


def customer_dimension(customer_view: DataFrame) -> DataFrame:
    """Return one row per customer. ``full_name`` is null if the first or last name is null."""
    return select_in_order(
        customer_view,
        _CUSTOMER_COLUMNS,
        customer_sk=surrogate_key("customer_id"),
        full_name="concat(first_name, ' ', last_name)",
        last_updated_at="_loaded_at",
    )


def order_facts(order_view: DataFrame, customers: DataFrame) -> DataFrame:
    """Return one row per order, regardless of status."""
    return _build_fact_table(order_view, customers, _ORDER_COLUMNS)


def transaction_facts(transaction_view: DataFrame, customers: DataFrame) -> DataFrame:
    """Return one row per payment attempt, with its latest status."""
    return _build_fact_table(transaction_view, customers, _TRANSACTION_COLUMNS)


def campaign_facts(campaign_view: DataFrame, customers: DataFrame) -> DataFrame:
    """Return one row per marketing message sent."""
    return _build_fact_table(campaign_view, customers, _CAMPAIGN_COLUMNS)


def _build_fact_table(
    view: DataFrame, customers: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add the fact and customer surrogate keys, keeping unmatched rows with a null ``customer_sk``.

    ``customer_sk`` is derived from ``customer_id``, so the join only needs the dimension's IDs.
    """
    fact_sk, fact_id = columns[:2]
    customer_ids = project(customers, "customer_id", _known="true")
    return select_in_order(
        lookup_join(view, customer_ids, "customer_id", "left"),
        columns,
        **{fact_sk: surrogate_key(fact_id)},
        customer_sk=f"IF(_known, {surrogate_key('customer_id')}, NULL)",
    )
