"""Roll up signed-in events to sessions, and sessions to customers.

A customer's events with a null session ID are grouped into one session. It contributes to sums,
means and modes, but is excluded from session counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from patronlens.clock import start_of_day
from patronlens.functions import dates
from patronlens.functions.numbers import safe_divide
from patronlens.models.rules import is_event
from patronlens.operators.frames import select_in_order, derive, aggregate_by
from patronlens.operators.frequency import most_frequent, most_frequent_among
from patronlens.operators.joins import left_join_all

ACTIVITY_INPUT_COLUMNS = ("session_id", "customer_id", "event_timestamp", "event_type")
PREFERENCE_INPUT_COLUMNS = (*ACTIVITY_INPUT_COLUMNS, "category", "device_type")
SESSION_INPUT_COLUMNS = (*PREFERENCE_INPUT_COLUMNS, "channel", "dwell_time_seconds")

_ROLLUP_COLUMNS = """
    customer_id session_id session_start session_end session_duration_seconds events_in_session
    product_views add_to_cart_events purchase_events search_events checkout_starts
    total_dwell_seconds device_type channel top_category session_start_hour is_weekend_session
    time_of_day is_cart_abandoned
""".split()
_FEATURE_COLUMNS = """
    customer_id total_sessions sessions_last_30d sessions_last_7d avg_session_duration_seconds
    max_session_duration_seconds avg_events_per_session avg_product_views_per_session
    total_product_views total_searches total_add_to_cart avg_dwell_seconds_per_session
    total_cart_abandons cart_abandon_rate total_purchases_from_sessions cart_to_purchase_rate
    preferred_device preferred_channel time_of_day_preference weekday_preference
    most_browsed_category last_session_date days_since_last_session
""".split()

_EVENT_COUNTS = {
    "product_views": "product_view",
    "add_to_cart_events": "add_to_cart",
    "purchase_events": "purchase",
    "search_events": "search",
    "checkout_starts": "checkout_start",
}
_DWELL_AGGREGATES = {"total_dwell_seconds": "sum(dwell_time_seconds)"}
_PREFERRED_TIME_OF_DAY = most_frequent_among("time_of_day", dates.PARTS_OF_DAY.values())

# Maps each preference feature to its source event column.
_PREFERENCES = {"preferred_device": "device_type", "most_browsed_category": "category"}
_PREFERENCES_WITH_CHANNEL = {**_PREFERENCES, "preferred_channel": "channel"}

# Composite session key. It is non-null so that per-session aggregates join without another shuffle,
# and starts with a hash, which sorts faster than IDs with a common prefix.
_SESSION_KEYS = ["_hash", "customer_id", "_session", "_has_id"]


def _filter_signed_in_events(events: DataFrame) -> DataFrame:
    return derive(
        events.filter("customer_id IS NOT NULL"),
        _hash="xxhash64(customer_id, session_id)",
        _session="coalesce(session_id, '')",
        _has_id="session_id IS NOT NULL",
        time_of_day=dates.time_of_day("event_timestamp"),
    )


def _aggregate_by_session(events: DataFrame, **extra_aggs: str) -> DataFrame:
    totals = aggregate_by(
        _filter_signed_in_events(events),
        _SESSION_KEYS,
        session_start="min(event_timestamp)",
        session_end="max(event_timestamp)",
        session_start_hour="min(hour(event_timestamp))",
        is_weekend_session=f"bool_or({dates.is_weekend('event_timestamp')})",
        time_of_day=_PREFERRED_TIME_OF_DAY,
        events_in_session="count(*)",
        **{
            name: f"count_if({is_event(event_type)})"
            for name, event_type in _EVENT_COUNTS.items()
        },
        **extra_aggs,
    )
    return derive(
        totals,
        session_duration_seconds=dates.boundaries_between(
            "second", "session_start", "session_end"
        ),
        is_cart_abandoned="add_to_cart_events > 0 AND purchase_events = 0",
    )


def _compute_session_modes(events: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return the mode of each column per session, breaking ties by the lowest value.

    There are many sessions, each with few distinct devices, channels and categories. ``mode``
    shuffles their counts as one row per session, whereas :func:`most_frequent` would shuffle one
    row per value twice.
    """
    mode_exprs = {name: f"mode({name}, true)" for name in columns}
    return aggregate_by(_filter_signed_in_events(events), _SESSION_KEYS, **mode_exprs)


def _aggregate_by_customer(
    sessions: DataFrame, as_of: datetime, **extra_aggs: str
) -> DataFrame:
    def count_recent_sessions(days: int) -> str:
        is_recent = dates.in_last_days("session_start", days, start_of_day(as_of))
        return f"count_if(_has_id AND {is_recent})"

    totals = aggregate_by(
        sessions,
        ["customer_id"],
        total_sessions="count_if(_has_id)",
        sessions_last_30d=count_recent_sessions(30),
        sessions_last_7d=count_recent_sessions(7),
        last_session_date="max(session_start)",
        avg_session_duration_seconds="avg(session_duration_seconds)",
        max_session_duration_seconds="max(session_duration_seconds)",
        avg_events_per_session="avg(events_in_session)",
        avg_product_views_per_session="avg(product_views)",
        total_product_views="sum(product_views)",
        total_searches="sum(search_events)",
        total_add_to_cart="sum(add_to_cart_events)",
        total_purchases_from_sessions="sum(purchase_events)",
        total_cart_abandons="count_if(is_cart_abandoned)",
        time_of_day_preference=_PREFERRED_TIME_OF_DAY,
        weekday_preference="IF(2 * count_if(is_weekend_session) > count(*), 'weekend', 'weekday')",
        **extra_aggs,
    )
    return derive(
        totals,
        cart_abandon_rate=safe_divide("total_cart_abandons", "total_sessions"),
        cart_to_purchase_rate=safe_divide(
            "total_purchases_from_sessions", "total_add_to_cart"
        ),
        days_since_last_session=dates.days_until("last_session_date", as_of),
    )


def roll_up_sessions(events: DataFrame) -> DataFrame:
    """Aggregate events to one row per customer and session."""
    modes = _compute_session_modes(events, _PREFERENCES_WITH_CHANNEL.values())
    return select_in_order(
        _aggregate_by_session(events, **_DWELL_AGGREGATES).join(
            modes, _SESSION_KEYS, "left"
        ),
        _ROLLUP_COLUMNS,
        session_id="IF(_has_id, _session, NULL)",
        top_category="category",
    )


def browsing_activity(events: DataFrame, as_of: datetime) -> DataFrame:
    """Compute browsing volume, timing and cart abandonment metrics per customer.

    Requires ``ACTIVITY_INPUT_COLUMNS``.
    """
    return _aggregate_by_customer(_aggregate_by_session(events), as_of)


def browsing_preferences(
    events: DataFrame, preferences: Mapping[str, str] = _PREFERENCES
) -> DataFrame:
    """Return each customer's most frequent session-level mode for each preference.

    Requires ``PREFERENCE_INPUT_COLUMNS``.
    """
    session_modes = _compute_session_modes(events, preferences.values())
    return most_frequent(session_modes, ["customer_id"], preferences)


def build_session_features(events: DataFrame, as_of: datetime) -> DataFrame:
    """Combine activity, dwell time and preference features into one row per customer."""
    activity = _aggregate_by_customer(
        _aggregate_by_session(events, **_DWELL_AGGREGATES),
        as_of,
        avg_dwell_seconds_per_session="avg(total_dwell_seconds)",
    )
    preferences = browsing_preferences(events, _PREFERENCES_WITH_CHANNEL)
    return select_in_order(
        left_join_all(activity, [preferences], "customer_id"), _FEATURE_COLUMNS
    )
