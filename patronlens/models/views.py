"""Staging views that enrich each feed's staged rows with calendar fields, bands and flags."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from patronlens.functions import dates
from patronlens.functions.expressions import case_when, case_by_threshold, literal
from patronlens.models import rules
from patronlens.operators.frames import select_in_order

# Bands are keyed by upper bound, ranks by name. Unmatched or null values get the last band or rank.
AGE_BANDS = {
    25: "Gen Z (18-24)",
    35: "Millennial (25-34)",
    45: "Xennial (35-44)",
    55: "Gen X (45-54)",
}
OLDEST_BAND = "Boomer+ (55+)"
TENURE_BANDS = {30: "new", 180: "developing", 365: "established"}
LONGEST_TENURE_BAND = "loyal"
LOYALTY_RANKS = {"platinum": 4, "gold": 3, "silver": 2, "bronze": 1}
PRICE_BAND_RANKS = {"luxury": 4, "premium": 3, "mid": 2, "budget": 1}

# Campaign response types, from highest to lowest engagement.
RESPONSES = ("converted", "clicked", "opened", "unsubscribed")
NO_RESPONSE = "sent_only"

# Maps staged column names to their names in the view.
SHIPPING_COLUMN_RENAMES = {
    f"shipping_address_{part}": f"shipping_{part}"
    for part in ("city", "state", "country")
}

_CUSTOMER_COLUMNS = """
    customer_id first_name last_name email phone date_of_birth age_years age_band gender
    signup_date tenure_days tenure_band acquisition_channel loyalty_tier loyalty_tier_rank region
    city state postal_code country is_active _source_file _loaded_at
""".split()
_ORDER_COLUMNS = """
    order_id customer_id order_date order_date_day order_day_of_week order_hour order_month
    order_year order_status total_amount discount_amount tax_amount shipping_amount net_revenue
    is_discounted has_promo is_cancelled_or_returned is_returned payment_method channel promo_code
    shipping_city shipping_state shipping_country _source_file _loaded_at
""".split()
_ITEM_COLUMNS = """
    order_item_id order_id product_id quantity unit_price discount_amount line_total
    gross_line_total net_line_total is_discounted is_bulk_purchase category _source_file _loaded_at
""".split()
_TRANSACTION_COLUMNS = """
    transaction_id order_id customer_id transaction_date transaction_date_day transaction_hour
    transaction_day_of_week amount currency payment_method card_bin payment_status failure_reason
    device_id device_type ip_address geo_country geo_city merchant_category is_international
    is_failed is_chargeback is_refunded is_authorized is_night_transaction is_high_value
    _source_file _loaded_at
""".split()
_EVENT_COLUMNS = """
    event_id session_id customer_id anonymous_id resolved_user_id identity_type event_timestamp
    event_date event_hour event_day_of_week event_month time_of_day is_weekend event_type page_url
    product_id category search_term device_type channel referrer dwell_time_seconds is_product_view
    is_add_to_cart is_purchase is_search is_checkout_start _source_file _loaded_at
""".split()
_CAMPAIGN_COLUMNS = """
    campaign_response_id customer_id campaign_id campaign_name campaign_type sent_at opened_at
    clicked_at converted_at unsubscribed_at conversion_amount is_opened is_clicked is_converted
    is_unsubscribed hours_to_open hours_to_click hours_to_convert engagement_level sent_date
    sent_month sent_year _source_file _loaded_at
""".split()
_PRODUCT_COLUMNS = """
    product_id product_name category subcategory brand base_price cost_price gross_margin
    margin_pct price_band price_band_rank is_active created_at _source_file _loaded_at
""".split()


def _calendar_exprs(prefix: str, timestamp_col: str) -> dict[str, str]:
    """Return expressions for all calendar fields of a timestamp; each view selects a subset."""
    return {
        f"{prefix}_day_of_week": dates.day_of_week(timestamp_col),
        f"{prefix}_hour": f"hour({timestamp_col})",
        f"{prefix}_month": f"monthname({timestamp_col})",
        f"{prefix}_year": f"year({timestamp_col})",
    }


def customer_view(customers: DataFrame, as_of: datetime) -> DataFrame:
    """Build the customer view with age, tenure and loyalty rank.

    Age is the difference in calendar years, so it increments on January 1.
    """
    age_expr = dates.boundaries_between("year", "date_of_birth", literal(as_of))
    tenure_expr = dates.days_until("signup_date", as_of)
    return select_in_order(
        customers,
        _CUSTOMER_COLUMNS,
        age_years=age_expr,
        age_band=case_by_threshold(age_expr, "<", AGE_BANDS, OLDEST_BAND),
        tenure_days=tenure_expr,
        tenure_band=case_by_threshold(
            tenure_expr, "<=", TENURE_BANDS, LONGEST_TENURE_BAND
        ),
        loyalty_tier_rank=case_by_threshold("loyalty_tier", "=", LOYALTY_RANKS, 1),
    )


def order_view(orders: DataFrame) -> DataFrame:
    """Build the order view with calendar fields, net revenue and flags.

    Net revenue is the merchandise value after discounts, excluding tax and shipping. It can be
    negative.
    """
    return select_in_order(
        orders,
        _ORDER_COLUMNS,
        **_calendar_exprs("order", "order_date"),
        **{
            view_col: staged_col
            for staged_col, view_col in SHIPPING_COLUMN_RENAMES.items()
        },
        order_date_day=dates.truncate_to_day("order_date"),
        net_revenue=rules.ORDER_NET,
        is_discounted=rules.IS_DISCOUNTED,
        has_promo="promo_code IS NOT NULL",
        is_cancelled_or_returned=rules.IS_VOID_ORDER,
        is_returned="order_status <=> 'returned'",
    )


def item_view(items: DataFrame) -> DataFrame:
    """Build the order item view with line totals and flags.

    The gross total is computed from the unit price, the net total from the feed's line total.
    """
    return select_in_order(
        items,
        _ITEM_COLUMNS,
        gross_line_total="CAST(unit_price * quantity AS DECIMAL(22, 2))",
        net_line_total=rules.LINE_NET,
        is_discounted=rules.IS_DISCOUNTED,
        is_bulk_purchase="quantity > 3",
    )


def transaction_view(transactions: DataFrame) -> DataFrame:
    """Build the transaction view with calendar fields and flags.

    Flags are never null: a missing status or date makes the corresponding flags false.
    """
    statuses = ("failed", "chargeback", "refunded", "authorized")
    return select_in_order(
        transactions,
        _TRANSACTION_COLUMNS,
        **_calendar_exprs("transaction", "transaction_date"),
        **{f"is_{status}": rules.has_status(status) for status in statuses},
        transaction_date_day=dates.truncate_to_day("transaction_date"),
        is_night_transaction=rules.IS_NIGHT_PAYMENT,
        is_high_value=rules.IS_HIGH_VALUE_PAYMENT,
    )


def event_view(events: DataFrame) -> DataFrame:
    """Build the event view with user identity, calendar fields and event type flags.

    An empty customer ID counts as authenticated but resolves to the anonymous ID.
    """
    event_types = (
        "product_view",
        "add_to_cart",
        "purchase",
        "search",
        "checkout_start",
    )
    return select_in_order(
        events,
        _EVENT_COLUMNS,
        **_calendar_exprs("event", "event_timestamp"),
        **{
            f"is_{event_type}": rules.is_event(event_type) for event_type in event_types
        },
        resolved_user_id=rules.VISITOR_ID,
        identity_type="IF(customer_id IS NULL, 'anonymous', 'authenticated')",
        event_date=dates.truncate_to_day("event_timestamp"),
        time_of_day=dates.time_of_day("event_timestamp"),
        is_weekend=dates.is_weekend("event_timestamp"),
    )


def campaign_view(campaigns: DataFrame) -> DataFrame:
    """Build the campaign view with response flags, response times and engagement level.

    Responses are evaluated independently, so a click does not require a prior open.
    """
    predicates = {response: f"{response}_at IS NOT NULL" for response in RESPONSES}
    return select_in_order(
        campaigns,
        _CAMPAIGN_COLUMNS,
        **_calendar_exprs("sent", "sent_at"),
        **{f"is_{response}": expr for response, expr in predicates.items()},
        sent_date=dates.truncate_to_day("sent_at"),
        hours_to_open=rules.hours_after_sending("opened_at"),
        hours_to_click=rules.hours_after_sending("clicked_at"),
        hours_to_convert=rules.hours_after_sending("converted_at"),
        engagement_level=case_when(
            {expr: name for name, expr in predicates.items()}, NO_RESPONSE
        ),
    )


def product_view(products: DataFrame) -> DataFrame:
    """Build the product view with margins and price band rank.

    The margin percentage is rounded to two decimals, and is 0 unless the price is positive.
    """
    margin_expr = "(base_price - cost_price)"
    margin_pct_expr = f"IF(base_price > 0, 100 * {margin_expr} / base_price, 0)"
    return select_in_order(
        products,
        _PRODUCT_COLUMNS,
        gross_margin=margin_expr,
        margin_pct=f"CAST({margin_pct_expr} AS DECIMAL(22, 2))",
        price_band_rank=case_by_threshold("price_band", "=", PRICE_BAND_RANKS, 1),
    )
