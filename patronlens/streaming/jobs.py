"""Entry points that process all available input for a streaming table and return the table.

Rerunning a job with the same ``store_dir`` processes only new data. To run a table continuously,
instantiate its class and call ``start`` with a trigger interval instead.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from patronlens.clock import DEFAULT_AS_OF
from patronlens.streaming.browsing import AbandonedCarts, OfferDecisions, Visits
from patronlens.streaming.ingest import CurrentPayments, PaymentFileLoads
from patronlens.streaming.payments import (
    HourlyPaymentHealth,
    OrderPaymentMatches,
    RapidRepeatAlerts,
    SharedDeviceAlerts,
)


def stream_landing_ingest(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Ingest each new payment file exactly once and return the hourly load totals."""
    return PaymentFileLoads(spark, data_dir, store_dir).catch_up()


def stream_transactions_upsert(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the latest version of each payment."""
    return CurrentPayments(spark, data_dir, store_dir).catch_up()


def stream_hourly_payment_health(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return payment attempts and failures per hour and country, flagging high failure rates."""
    return HourlyPaymentHealth(spark, data_dir, store_dir).catch_up()


def stream_rapid_repeat_alerts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return payments made within a minute of the same customer's previous payment."""
    return RapidRepeatAlerts(spark, data_dir, store_dir).catch_up()


def stream_shared_device_alerts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the sliding 30-day windows in which a device had more than five customers."""
    return SharedDeviceAlerts(spark, data_dir, store_dir).catch_up()


def stream_order_payment_match(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Match each order to any authorized payments made in the following hour."""
    return OrderPaymentMatches(spark, data_dir, store_dir).catch_up()


def stream_abandoned_carts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return signed-in sessions that have a cart but no purchase."""
    return AbandonedCarts(spark, data_dir, store_dir).catch_up()


def stream_visits_by_inactivity(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Sessionize events into visits with a 30-minute inactivity timeout, ignoring session IDs."""
    return Visits(spark, data_dir, store_dir).catch_up()


def stream_offer_decisions(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Return an offer and channel per add-to-cart event. Offers are built on the first call."""
    decisions = OfferDecisions(spark, data_dir, store_dir)
    decisions.prepare(as_of)
    return decisions.catch_up()
