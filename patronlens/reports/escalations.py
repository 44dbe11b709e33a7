"""Daily fraud risk monitoring that alerts whenever a customer's risk tier increases.

All days are computed in a single pass over the payment log. Each payment version is stored with the
range of runs in which it is valid, and is exploded per run only while it is in the 30-day window.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from patronlens.clock import DEFAULT_AS_OF, RunSeries, days_before
from patronlens.models.payments import (
    FRAUD_FLAGS,
    NO_RISK,
    count_rapid_repeats,
    with_risk_tier,
)
from patronlens.models.rules import IS_NIGHT_PAYMENT, has_status
from patronlens.models.staging import explode_runs, stage_across_runs
from patronlens.operators.frames import select_in_order, derive, aggregate_by
from patronlens.operators.joins import lookup_join
from patronlens.sources.feeds import CUSTOMERS, TRANSACTIONS
from patronlens.sources.folders import materialize
from patronlens.sources.readers import read_raw
from patronlens.sources.store import PRODUCTION, Store

_INPUT_COLUMNS = (
    "customer_id transaction_date card_bin payment_status device_id geo_country".split()
)
_KEYS = ["customer_id", "run"]
_SPAN_COLUMNS = ["first_run", "end_run"]


def risk_escalation_alerts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    first_day: date | None = None,
    environment: str = PRODUCTION,
) -> DataFrame:
    """Write an alert, listing the new flags, for each day-over-day rise in a customer's risk tier.

    Daily runs span ``first_day`` (default: 30 days earlier) through ``as_of``. The first run is
    only a baseline. Alerts from the remaining runs overwrite the stored alerts for their dates.
    """
    num_days = (as_of.date() - first_day).days if first_day else 30
    if num_days < 0:
        raise ValueError("The first run lies after the last")
    runs = RunSeries.daily(as_of, num_days + 1)
    customers = stage_across_runs(
        read_raw(spark, data_dir, CUSTOMERS), CUSTOMERS, [], runs
    )
    raw_payments = read_raw(spark, data_dir, TRANSACTIONS)
    payments = materialize(
        stage_across_runs(raw_payments, TRANSACTIONS, _INPUT_COLUMNS, runs)
    )
    metrics = _compute_fraud_metrics(payments, runs).join(
        explode_runs(customers), _KEYS, "semi"
    )

    alerts_table = Store.at(spark, store_dir).export(
        "risk_escalation_alerts", "alert_date", environment
    )
    alert_dates = [days_before(as_of, offset).date() for offset in range(num_days)]
    return alerts_table.replace_days(
        _find_escalations(with_risk_tier(metrics), runs), alert_dates
    )


def _compute_fraud_metrics(payments: DataFrame, runs: RunSeries) -> DataFrame:
    """Compute the input metrics for the fraud flags, per paying customer and run."""
    count_conditions = {
        "payments": "true",
        "at_night": IS_NIGHT_PAYMENT,
        "failed": has_status("failed"),
        "chargebacks": has_status("chargeback"),
    }
    span_counts = aggregate_by(
        payments,
        ["customer_id", *_SPAN_COLUMNS],
        **{n: f"count_if({c})" for n, c in count_conditions.items()},
    )
    metrics = aggregate_by(
        explode_runs(span_counts),
        _KEYS,
        night_activity_ratio="sum(at_night) / sum(payments)",
        failed_txn_rate="sum(failed) / sum(payments)",
        chargeback_count="sum(chargebacks)",
    )

    def expiry_run_expr(days: int) -> str:
        """Return SQL for the first run in which the payment is more than ``days`` days old."""
        return runs.first_run_from(
            f"transaction_date + INTERVAL {days} DAYS 1 MICROSECOND"
        )

    dated = payments.filter("transaction_date IS NOT NULL")
    windowed = select_in_order(
        dated, dated.columns, end_run=f"least(end_run, {expiry_run_expr(30)})"
    )
    recent = explode_runs(windowed.filter("first_run < end_run"))
    distinct_counts = aggregate_by(
        recent,
        _KEYS,
        unique_cards_30d="count(DISTINCT card_bin)",
        unique_countries_7d=f"count(DISTINCT geo_country) FILTER (WHERE run < {expiry_run_expr(7)})",
    )
    for df in (
        distinct_counts,
        count_rapid_repeats(recent, _KEYS),
        _find_shared_device_customers(payments, recent),
    ):
        metrics = metrics.join(df, _KEYS, "left")
    return metrics.fillna(0)


def _find_shared_device_customers(
    payments: DataFrame, recent_payments: DataFrame
) -> DataFrame:
    """Find, per run, customers who have ever used a device above the recent-customer threshold."""
    device_rule = FRAUD_FLAGS["high_risk_device_flag"]
    device_usage = aggregate_by(
        recent_payments, ["device_id", "run"], customers="count(DISTINCT customer_id)"
    )
    # The collected list is bounded: at most one entry per run for each device.
    shared_devices = aggregate_by(
        device_usage.filter(device_rule.exceeded("customers")),
        ["device_id"],
        crowds="collect_list(struct(run, customers))",
    )
    customer_devices = payments.select(
        "customer_id", "device_id", *_SPAN_COLUMNS
    ).distinct()
    joined = lookup_join(customer_devices, shared_devices, "device_id").selectExpr(
        "*", "inline(crowds)"
    )
    return aggregate_by(
        joined.filter("run >= first_run AND run < end_run"),
        _KEYS,
        max_customers_per_device="max(customers)",
    )


def _find_escalations(risk_tiers: DataFrame, runs: RunSeries) -> DataFrame:
    """Find day-over-day risk tier increases, treating a missing previous-day row as no flags."""
    flag_exprs = ", ".join(
        f"IF({flag}, '{flag}', NULL)" for flag in sorted(FRAUD_FLAGS)
    )
    flagged = derive(
        risk_tiers.filter("fraud_signal_count > 0"),
        flags=f"array_compact(array({flag_exprs}))",
    )
    previous_day_window = "PARTITION BY customer_id ORDER BY run RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    with_previous = derive(
        flagged,
        previous_risk_tier=f"coalesce(first(risk_tier) OVER ({previous_day_window}), '{NO_RISK}')",
        previous_flags=f"coalesce(first(flags) OVER ({previous_day_window}), array())",
    )
    is_escalation = "run > 0 AND risk_tier != previous_risk_tier AND size(flags) > size(previous_flags)"
    return select_in_order(
        with_previous.filter(is_escalation),
        "alert_date customer_id previous_risk_tier risk_tier fraud_signal_count new_flags".split(),
        alert_date=runs.date_of("run"),
        new_flags="array_except(flags, previous_flags)",
    )
