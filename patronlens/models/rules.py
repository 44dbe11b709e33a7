"""Business rules shared across models, as SQL expressions over staged columns."""

from __future__ import annotations

from patronlens.functions.dates import boundaries_between
from patronlens.functions.expressions import literal, is_in

# Sentinel recency value used when there is no prior activity.
MISSING_RECENCY_DAYS = 999

IS_VOID_ORDER = is_in("order_status", ("cancelled", "returned"))
IS_VALID_ORDER = f"NOT {IS_VOID_ORDER}"
IS_DATED_VALID_ORDER = f"{IS_VALID_ORDER} AND order_date IS NOT NULL"
ORDER_NET = "(total_amount - discount_amount)"
LINE_NET = "(line_total - discount_amount)"
IS_DISCOUNTED = "(discount_amount > 0)"

# The staged order columns used by the rules above, plus the customer ID.
ORDER_FACT_COLUMNS = (
    "customer_id",
    "order_date",
    "order_status",
    "total_amount",
    "discount_amount",
)

IS_NIGHT_PAYMENT = "coalesce(hour(transaction_date) <= 5, false)"
IS_HIGH_VALUE_PAYMENT = "(amount > 300)"

VISITOR_ID = "IF(customer_id != '', customer_id, anonymous_id)"


def has_status(status: str) -> str:
    """Return a null-safe SQL predicate matching the given payment status."""
    return f"(payment_status <=> {literal(status)})"


def is_event(event_type: str) -> str:
    """Return a null-safe SQL predicate matching the given event type."""
    return f"(event_type <=> {literal(event_type)})"


def hours_after_sending(response_time: str) -> str:
    """Return SQL that counts the hour boundaries between ``sent_at`` and ``response_time``."""
    return boundaries_between("hour", "sent_at", response_time)
