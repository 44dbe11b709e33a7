"""Entry points that compute one model from an input directory, without storing anything."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from patronlens.clock import DEFAULT_AS_OF
from patronlens.models import campaigns, orders, payments, sessions
from patronlens.models.catalog import Models, read_staged
from patronlens.models.rules import ORDER_FACT_COLUMNS
from patronlens.models.scores import SCORECARDS
from patronlens.sources.feeds import CAMPAIGNS, CLICKSTREAM, ORDERS, TRANSACTIONS


def stg_customers(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return one cleaned row per customer, with age, tenure and loyalty rank."""
    return Models(spark, data_dir, as_of)["stg_customers"]


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned row per order, with calendar fields, net revenue and flags."""
    return Models(spark, data_dir)["stg_orders"]


def stg_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned row per order line, with gross and net totals."""
    return Models(spark, data_dir)["stg_order_items"]


def stg_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned row per payment, with status, night and high-value flags."""
    return Models(spark, data_dir)["stg_transactions"]


def stg_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned row per site or app event, with its visitor, time buckets and flags."""
    return Models(spark, data_dir)["stg_events"]


def stg_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned row per marketing message, with its responses and response times."""
    return Models(spark, data_dir)["stg_campaigns"]


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned row per product, with its margin and price band rank."""
    return Models(spark, data_dir)["stg_products"]


def customer_order_features(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each buyer's recency, frequency, spend and preferences, weighted by order lines."""
    return Models(spark, data_dir, as_of)["customer_order_features"]


def customer_order_features_per_order(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each buyer's totals and return rate, counting every order once."""
    staged_orders = read_staged(spark, data_dir, ORDERS, *ORDER_FACT_COLUMNS, "channel")
    return orders.unweighted_order_features(staged_orders, as_of)


def customer_payment_features(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each payer's volume, failures, recent card and device counts, and night activity."""
    return Models(spark, data_dir, as_of)["customer_payment_features"]


def customer_fraud_signals(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each payer's seven fraud flags, their underlying metrics and the risk tier."""
    return Models(spark, data_dir, as_of)["customer_fraud_signals"]


def device_sharing_30d(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count customers and payments per device over the last 30 days to detect shared devices."""
    columns = ("customer_id", "transaction_date", "device_id")
    recent_transactions = Models(spark, data_dir, as_of).recent(
        TRANSACTIONS, columns, 30
    )
    return payments.aggregate_device_usage(recent_transactions, as_of)


def session_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each signed-in session's duration, activity, main device and cart abandonment."""
    events = read_staged(spark, data_dir, CLICKSTREAM, *sessions.SESSION_INPUT_COLUMNS)
    return sessions.roll_up_sessions(events)


def customer_session_features(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each customer's browsing volume, depth, cart abandonment and preferences."""
    return Models(spark, data_dir, as_of)["customer_session_features"]


def category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer's affinity for every purchased category, from spend and product views."""
    return Models(spark, data_dir)["category_affinity"]


def customer_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's top three categories, spend entropy and price metrics."""
    return Models(spark, data_dir)["customer_top_categories"]


def customer_campaign_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's response counts, rates and revenue from marketing messages."""
    messages = read_staged(spark, data_dir, CAMPAIGNS, *campaigns.MESSAGE_INPUT)
    return campaigns.campaign_engagement(messages)


def fct_customer_value(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Build the unified customer profile: orders, browsing, marketing, payments, risk, scores."""
    return Models(spark, data_dir, as_of)["fct_customer_value"]


def score_customer_value(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each customer's value score (0 to 100) and its input metrics."""
    return _get_score_with_inputs(
        Models(spark, data_dir, as_of), "customer_value_score"
    )


def score_churn_risk(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each customer's churn risk score (0 to 100) and its input metrics."""
    return _get_score_with_inputs(Models(spark, data_dir, as_of), "churn_risk_score")


def score_personalization(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each customer's personalization score (0 to 100) and its input metrics.

    The score measures how much is known about the customer.
    """
    return _get_score_with_inputs(
        Models(spark, data_dir, as_of), "personalization_score"
    )


def _get_score_with_inputs(models: Models, score: str) -> DataFrame:
    return models.profile(["customer_id", *SCORECARDS[score], score])
