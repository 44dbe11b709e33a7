"""Per-customer payment features and the fraud flags derived from them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from patronlens.functions.dates import epoch_second, in_last_days
from patronlens.functions.expressions import count_true, case_by_threshold, literal
from patronlens.functions.numbers import money_sum, ratio
from patronlens.models.rules import IS_HIGH_VALUE_PAYMENT, IS_NIGHT_PAYMENT, has_status
from patronlens.operators.frames import derive, project, aggregate_by
from patronlens.operators.frequency import most_frequent
from patronlens.operators.joins import lookup_join, left_join_all

PAYMENT_INPUT = """
    customer_id transaction_date amount payment_method card_bin payment_status device_id
    geo_country geo_city is_international
""".split()

PAYMENT_FEATURE_COLUMNS = """
    customer_id total_transactions total_txn_amount avg_txn_amount max_txn_amount failed_txn_count
    chargeback_count refund_count authorized_txn_count high_value_txn_count failed_txn_rate
    chargeback_rate refund_rate failed_txn_count_30d unique_cards_30d unique_devices_30d
    unique_countries_30d night_txn_count night_activity_ratio international_txn_count
    last_transaction_date preferred_payment_method
""".split()
FRAUD_SIGNAL_COLUMNS = """
    customer_id max_customers_per_device high_risk_device_flag unique_cards_30d multiple_cards_flag
    unique_countries_7d unique_cities_7d geo_velocity_flag rapid_repeat_txn_count rapid_txn_flag
    night_activity_ratio high_night_activity_flag failed_txn_rate high_failure_rate_flag
    chargeback_count has_chargeback_flag fraud_signal_count risk_tier
""".split()


class Threshold(NamedTuple):
    """The maximum value a measure can have without triggering a fraud flag."""

    measure: str
    highest: int | float

    def exceeded(self, value: str | None = None) -> str:
        return f"({value or self.measure} > {literal(self.highest)})"


FRAUD_FLAGS = {
    "high_risk_device_flag": Threshold("max_customers_per_device", 5),
    "multiple_cards_flag": Threshold("unique_cards_30d", 3),
    "geo_velocity_flag": Threshold("unique_countries_7d", 2),
    "rapid_txn_flag": Threshold("rapid_repeat_txn_count", 2),
    "high_night_activity_flag": Threshold("night_activity_ratio", 0.7),
    "high_failure_rate_flag": Threshold("failed_txn_rate", 0.3),
    "has_chargeback_flag": Threshold("chargeback_count", 0),
}

# Minimum number of triggered flags for each risk tier.
RISK_TIERS = {4: "HIGH", 2: "MEDIUM", 1: "LOW"}
NO_RISK = "NORMAL"

# A payment is a rapid repeat if it follows the customer's previous one by less than this.
RAPID_REPEAT_SECONDS = 60


def recent_payment_condition(days: int, as_of: datetime) -> str:
    """Return a SQL predicate for payments in the last ``days`` days.

    Payment lookback windows are anchored to the run time; order and session windows to midnight.
    """
    return in_last_days("transaction_date", days, as_of)


def aggregate_device_usage(transactions: DataFrame, as_of: datetime) -> DataFrame:
    """Count payments and distinct customers per device over the last 30 days."""
    usage = aggregate_by(
        transactions.filter(
            f"device_id IS NOT NULL AND {recent_payment_condition(30, as_of)}"
        ),
        ["device_id"],
        customers_per_device="count(DISTINCT customer_id)",
        txns_per_device="count(*)",
    )
    is_high_risk = FRAUD_FLAGS["high_risk_device_flag"].exceeded("customers_per_device")
    return derive(usage, is_high_risk=is_high_risk)


def payment_behaviour(transactions: DataFrame, as_of: datetime) -> DataFrame:
    """Compute all payment features and fraud signals for each customer with a transaction."""
    recent = transactions.filter(recent_payment_condition(30, as_of))
    last_7d_filter = f"FILTER (WHERE {recent_payment_condition(7, as_of)})"
    distinct_counts = {
        "unique_cards_30d": "count(DISTINCT card_bin)",
        "unique_devices_30d": "count(DISTINCT device_id)",
        "unique_countries_30d": "count(DISTINCT geo_country)",
        "unique_countries_7d": f"count(DISTINCT geo_country) {last_7d_filter}",
        "unique_cities_7d": f"count(DISTINCT geo_city) {last_7d_filter}",
    }
    mode_columns = {"preferred_payment_method": "payment_method"}
    feature_dfs = [
        aggregate_by(recent, ["customer_id"], **distinct_counts),
        count_rapid_repeats(recent),
        _aggregate_device_exposure(transactions, as_of),
        most_frequent(transactions, ["customer_id"], mode_columns),
    ]
    zero_defaults = {**dict.fromkeys(distinct_counts, 0), "rapid_repeat_txn_count": 0}
    metrics = left_join_all(
        _aggregate_payments(transactions, as_of), feature_dfs, "customer_id"
    ).fillna({**zero_defaults, "max_customers_per_device": 1})
    return with_risk_tier(metrics)


def with_risk_tier(metrics: DataFrame) -> DataFrame:
    """Add the threshold-based fraud flags, the count of triggered flags and the risk tier."""
    flags = {flag: threshold.exceeded() for flag, threshold in FRAUD_FLAGS.items()}
    flagged = derive(metrics, **flags, fraud_signal_count=count_true(flags.values()))
    return derive(
        flagged,
        risk_tier=case_by_threshold("fraud_signal_count", ">=", RISK_TIERS, NO_RISK),
    )


def _aggregate_payments(transactions: DataFrame, as_of: datetime) -> DataFrame:
    count_conditions = {
        "failed_txn_count": has_status("failed"),
        "failed_txn_count_30d": f"{has_status('failed')} AND {recent_payment_condition(30, as_of)}",
        "chargeback_count": has_status("chargeback"),
        "refund_count": has_status("refunded"),
        "authorized_txn_count": has_status("authorized"),
        "high_value_txn_count": IS_HIGH_VALUE_PAYMENT,
        "night_txn_count": IS_NIGHT_PAYMENT,
        "international_txn_count": "is_international",
    }
    numerators = {
        "avg_txn_amount": "total_txn_amount",
        "failed_txn_rate": "failed_txn_count",
        "chargeback_rate": "chargeback_count",
        "refund_rate": "refund_count",
        "night_activity_ratio": "night_txn_count",
    }
    totals = aggregate_by(
        transactions,
        ["customer_id"],
        total_transactions="count(*)",
        total_txn_amount=money_sum("amount"),
        max_txn_amount="max(amount)",
        last_transaction_date="max(transaction_date)",
        **{
            name: f"count_if({condition})"
            for name, condition in count_conditions.items()
        },
    )
    return derive(
        totals,
        **{
            name: ratio(total, "total_transactions")
            for name, total in numerators.items()
        },
    )


def _aggregate_device_exposure(transactions: DataFrame, as_of: datetime) -> DataFrame:
    """Return the highest 30-day customer count among shared devices each customer has ever used."""
    shared_devices = aggregate_device_usage(transactions, as_of).filter(
        "customers_per_device > 1"
    )
    return aggregate_by(
        lookup_join(transactions, shared_devices, "device_id"),
        ["customer_id"],
        max_customers_per_device="max(customers_per_device)",
    )


def count_rapid_repeats(
    transactions: DataFrame, keys: Sequence[str] = ("customer_id",)
) -> DataFrame:
    """Count rapid repeats without sorting a customer's payments.

    Payments are grouped into time buckets of ``RAPID_REPEAT_SECONDS``. Within a bucket, every
    payment after the first is a repeat. Only the first needs comparing with the previous bucket,
    so the window runs over buckets and its size is bounded by the time range.
    """
    timestamps = project(transactions, *keys, second=epoch_second("transaction_date"))
    buckets = aggregate_by(
        derive(timestamps, slot=f"floor(second / {RAPID_REPEAT_SECONDS})"),
        [*keys, "slot"],
        payments="count(*)",
        earliest="min(second)",
        latest="max(second)",
    )
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY slot"
    gaps = derive(buckets, gap=f"earliest - lag(latest) OVER ({window_spec})")
    repeat_count = f"sum(payments - 1) + count_if(gap < {RAPID_REPEAT_SECONDS})"
    return aggregate_by(gaps, keys, rapid_repeat_txn_count=repeat_count)
