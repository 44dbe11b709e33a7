"""Reports and per-payment signals for the fraud team."""

from __future__ import annotations

from datetime import datetime, timedelta
from itertools import combinations_with_replacement
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronlens.clock import DEFAULT_AS_OF
from patronlens.functions.dates import (
    MICROS_PER_DAY,
    to_date_expr,
    epoch_micros,
    epoch_second,
)
from patronlens.functions.expressions import count_true, literal
from patronlens.functions.numbers import cast_money, money_sum, ratio
from patronlens.models.catalog import Models, read_staged
from patronlens.models.payments import (
    FRAUD_FLAGS,
    PAYMENT_INPUT,
    RAPID_REPEAT_SECONDS,
    recent_payment_condition,
    payment_behaviour,
)
from patronlens.models.rules import IS_HIGH_VALUE_PAYMENT, IS_NIGHT_PAYMENT, has_status
from patronlens.operators.frames import (
    derive,
    explode_rows,
    project,
    aggregate_by,
    union_all,
)
from patronlens.operators.running import (
    RunningAggregate,
    as_of_join,
    compute_distinct_count_deltas,
)
from patronlens.sources.feeds import CUSTOMERS, TRANSACTIONS
from patronlens.sources.folders import materialize

_FLAGS = sorted(FRAUD_FLAGS)
_TREND_WINDOW_DAYS = 30


class _RollingDistinctCount(NamedTuple):
    """Spec for counting distinct ``member`` values per ``owner`` over a trailing window of ``days``."""

    owner: str
    member: str
    days: int
    flag: str


_ROLLING_DISTINCT_COUNTS = {
    "cards_30d": _RollingDistinctCount(
        "customer_id", "card_bin", 30, "multiple_cards_flag"
    ),
    "countries_7d": _RollingDistinctCount(
        "customer_id", "geo_country", 7, "geo_velocity_flag"
    ),
    "device_customers_30d": _RollingDistinctCount(
        "device_id", "customer_id", 30, "high_risk_device_flag"
    ),
}


def fraud_review_queue(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, size: int = 100
) -> DataFrame:
    """Rank the highest-risk customers, with their fraud flags and recent payment volume."""
    transactions = read_staged(spark, data_dir, TRANSACTIONS, *PAYMENT_INPUT)
    recent_volume = aggregate_by(
        transactions.filter(recent_payment_condition(30, as_of)),
        ["customer_id"],
        spent="sum(amount)",
    )
    flagged = (
        payment_behaviour(transactions, as_of)
        .filter("fraud_signal_count > 0")
        .join(read_staged(spark, data_dir, CUSTOMERS, "email"), "customer_id")
        .join(recent_volume, "customer_id", "left")
    )
    flag_exprs = ", ".join(f"IF({flag}, {literal(flag)}, NULL)" for flag in _FLAGS)
    cases = project(
        flagged,
        "customer_id",
        "email",
        "fraud_signal_count",
        "risk_tier",
        amount_30d=cast_money("coalesce(spent, 0)"),
        reasons=f"array_compact(array({flag_exprs}))",
    )
    sort_keys = ("-fraud_signal_count", "-amount_30d", "customer_id")
    queue = cases.orderBy(*map(F.expr, sort_keys)).limit(size)
    position = f"row_number() OVER (ORDER BY {', '.join(sort_keys)})"
    return queue.selectExpr(f"{position} AS queue_position", "*")


def fraud_signal_overlap(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute co-occurrence counts and lift for each pair of fraud flags."""
    profile = Models(spark, data_dir, as_of).profile([*_FLAGS, "risk_tier"])
    flag_pairs = list(combinations_with_replacement(_FLAGS, 2))
    counts = aggregate_by(
        profile,
        [],
        everyone="count(*)",
        **{f"{a}_{b}": f"count_if({a} AND {b})" for a, b in flag_pairs},
        **{
            f"high_{a}_{b}": f"count_if({a} AND {b} AND risk_tier = 'HIGH')"
            for a, b in flag_pairs
        },
    )
    row_exprs = [
        {
            "flag_a": literal(a),
            "flag_b": literal(b),
            "customers_a": f"{a}_{a}",
            "customers_b": f"{b}_{b}",
            "customers_both": f"{a}_{b}",
            "high_risk_customers": f"high_{a}_{b}",
        }
        for a, b in flag_pairs
    ]
    lift = ratio(
        "double(customers_both) * everyone", "double(customers_a) * customers_b"
    )
    return derive(explode_rows(counts, ["everyone"], row_exprs), lift=lift).drop(
        "everyone"
    )


def device_risk_patterns(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Summarize payment outcomes over the last 30 days by the number of customers per device.

    Shows the customer count at which a shared device becomes risky, which helps validate the flag's
    threshold. Devices are grouped into power-of-two buckets: 1, 2 to 3, 4 to 7 and so on.
    """
    columns = (
        "customer_id",
        "transaction_date",
        "amount",
        "payment_status",
        "device_id",
    )
    recent_payments = Models(spark, data_dir, as_of).recent(TRANSACTIONS, columns, 30)
    rate_conditions = {
        "failure_rate": has_status("failed"),
        "chargeback_rate": has_status("chargeback"),
        "night_rate": IS_NIGHT_PAYMENT,
    }
    device_metrics = aggregate_by(
        recent_payments.filter("device_id IS NOT NULL"),
        ["device_id"],
        customers="count(DISTINCT customer_id)",
        attempts="count(*)",
        amount="sum(amount)",
        **{
            f"{name}_hits": f"count_if({condition})"
            for name, condition in rate_conditions.items()
        },
    )
    return aggregate_by(
        derive(
            device_metrics, fewest_customers="shiftleft(1L, length(bin(customers)) - 1)"
        ),
        ["fewest_customers"],
        most_customers="2 * fewest_customers - 1",
        devices="count(*)",
        flagged_devices=f"count_if({FRAUD_FLAGS['high_risk_device_flag'].exceeded('customers')})",
        payments="sum(attempts)",
        amount=money_sum("amount"),
        **{name: f"sum({name}_hits) / sum(attempts)" for name in rate_conditions},
    )


def chargeback_trend(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    days_back: int = 365,
) -> DataFrame:
    """Compute daily chargebacks and the trailing 30-day rate per payment method, filling date gaps."""
    first_day = as_of.date() - timedelta(days=days_back)
    lookback_start = literal(first_day - timedelta(days=_TREND_WINDOW_DAYS - 1))
    last_day = literal(as_of.date())
    columns = ("transaction_date", "amount", "payment_method", "payment_status")
    payments = derive(
        read_staged(spark, data_dir, TRANSACTIONS, *columns).filter(
            "transaction_date IS NOT NULL"
        ),
        date_day=to_date_expr("transaction_date"),
    )
    date_spine = derive(
        payments.select("payment_method").distinct(),
        date_day=f"explode(sequence({lookback_start}, {last_day}))",
    )
    daily = aggregate_by(
        union_all(
            [
                payments.filter(f"date_day BETWEEN {lookback_start} AND {last_day}"),
                date_spine,
            ]
        ),
        ["date_day", "payment_method"],
        transactions="count(transaction_date)",
        chargebacks=f"count_if({has_status('chargeback')})",
        chargeback_amount=money_sum("amount", has_status("chargeback")),
    )
    trailing_window = (
        "OVER (PARTITION BY payment_method ORDER BY date_day "
        f"ROWS {_TREND_WINDOW_DAYS - 1} PRECEDING)"
    )
    trend = derive(
        daily,
        transactions_30d=f"sum(transactions) {trailing_window}",
        chargebacks_30d=f"sum(chargebacks) {trailing_window}",
    )
    return derive(
        trend.filter(f"date_day >= {literal(first_day)}"),
        chargeback_rate_30d=ratio("chargebacks_30d", "transactions_30d"),
    )


def transaction_risk_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each dated payment using the fraud signals as of its transaction time.

    Rolling distinct counts are running sums of entry and expiry deltas, so the cost per payment
    does not grow for hot keys, such as a shop terminal with millions of payments.
    """
    columns = (
        "customer_id",
        "transaction_date",
        "amount",
        "card_bin",
        "device_id",
        "geo_country",
    )
    staged = read_staged(spark, data_dir, TRANSACTIONS, *columns)
    payments = materialize(
        derive(
            staged.filter("transaction_date IS NOT NULL"),
            micros=epoch_micros("transaction_date"),
            second=epoch_second("transaction_date"),
        )
    )
    by_customer = _with_rolling_distinct_counts(
        derive(payments, newest_first="struct(-micros, transaction_id)"),
        "customer_id",
        previous_second=RunningAggregate("max", "second", inclusive=False),
        first_of_instant=RunningAggregate("min", "newest_first"),
    )
    by_device = _with_rolling_distinct_counts(
        payments.filter("device_id IS NOT NULL"), "device_id"
    )
    metrics = by_customer.join(
        by_device.select("transaction_id", "device_customers_30d"),
        "transaction_id",
        "left",
    )
    gap_seconds = "IF(transaction_id = first_of_instant.transaction_id, second - previous_second, 0)"
    signals = [
        *(
            FRAUD_FLAGS[spec.flag].exceeded(name)
            for name, spec in _ROLLING_DISTINCT_COUNTS.items()
        ),
        f"{gap_seconds} < {RAPID_REPEAT_SECONDS}",
        IS_NIGHT_PAYMENT,
        IS_HIGH_VALUE_PAYMENT,
    ]
    return project(
        metrics,
        "transaction_id",
        "customer_id",
        "transaction_date",
        *_ROLLING_DISTINCT_COUNTS,
        seconds_since_previous=gap_seconds,
        signal_count=count_true(signals),
    )


def _with_rolling_distinct_counts(
    payments: DataFrame, key: str, **extra_aggs: RunningAggregate
) -> DataFrame:
    """Add all rolling distinct counts for ``key``, plus ``extra_aggs``, in a single as-of join."""
    specs = {
        name: spec
        for name, spec in _ROLLING_DISTINCT_COUNTS.items()
        if spec.owner == key
    }
    deltas = union_all(
        compute_distinct_count_deltas(
            payments, [key], spec.member, "micros", spec.days * MICROS_PER_DAY + 1
        ).withColumnRenamed("change", name)
        for name, spec in specs.items()
    )
    count_aggs = {
        name: RunningAggregate("sum", f"coalesce({name}, 0)") for name in specs
    }
    return as_of_join(payments, deltas, [key], **count_aggs, **extra_aggs)
