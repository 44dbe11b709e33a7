"""A trained counterpart to the heuristic churn score.

The model uses only data from before a historical cutoff to predict which customers place no order
between the cutoff and the run date. A quarter of the buyers are held out for evaluation.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession

from patronlens.clock import DEFAULT_AS_OF, days_before, start_of_day
from patronlens.functions.dates import days_until, in_last_days
from patronlens.functions.expressions import literal
from patronlens.models.catalog import Models
from patronlens.models.orders import weight_by_line_count
from patronlens.models.rules import (
    IS_DISCOUNTED,
    MISSING_RECENCY_DAYS,
    ORDER_FACT_COLUMNS,
    ORDER_NET,
    has_status,
    is_event,
)
from patronlens.operators.frames import derive, project, aggregate_by
from patronlens.operators.joins import left_join_all
from patronlens.sources.feeds import (
    CLICKSTREAM,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    TRANSACTIONS,
)
from patronlens.sources.folders import materialize
from patronlens.sources.store import Store

# Counts, amounts and durations are long-tailed, so they are log-transformed.
_FEATURES = {
    "order_recency": "log1p(days_since_order)",
    "order_silence": "sqrt(days_since_order)",
    "buyer_age": "log1p(days_since_first_order)",
    "missed_orders": "log1p(days_since_order * orders / (days_since_first_order + 30))",
    "order_count": "log1p(orders)",
    "recent_order_count": "log1p(orders_90d)",
    "order_value": "log1p(greatest(double(spend) / orders, 0))",
    "basket_size": "log1p(lines / orders)",
    "discount_share": "discounted / orders",
    "failed_payment_share": "coalesce(failed_share, 0)",
    "visit_recency": f"log1p(coalesce(days_since_event, {MISSING_RECENCY_DAYS}))",
    "recent_event_count": "log1p(coalesce(events_30d, 0))",
    "recent_cart_count": "log1p(coalesce(carts_30d, 0))",
}
_REGULARIZATION = 0.005


def churn_model(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    horizon_days: int = 90,
) -> DataFrame:
    """Return the predicted churn probability and actual outcome for each pre-cutoff buyer."""
    end = start_of_day(as_of)
    cutoff = days_before(end, horizon_days)
    examples = materialize(build_churn_examples(Models(spark, data_dir), cutoff, end))
    probability_expr = fit_churn(examples.filter("split = 'train'"))
    return project(
        examples, "customer_id", "split", "churned", churn_probability=probability_expr
    )


def churn_forecast(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    horizon_days: int = 90,
) -> DataFrame:
    """Store each buyer's churn probability for the next ``horizon_days``, for win-back campaigns.

    The model is trained on all buyers, with labels from the most recent ``horizon_days``.
    """
    models = Models(spark, data_dir)
    today = start_of_day(as_of)
    examples = materialize(
        build_churn_examples(models, days_before(today, horizon_days), today)
    )
    forecast = project(
        build_churn_examples(models, today, today),
        "customer_id",
        forecast_date=literal(today.date()),
        churn_probability=fit_churn(examples),
    )
    return Store.at(spark, store_dir).table("ML/churn_forecast").replace(forecast)


def build_churn_examples(models: Models, cutoff: datetime, end: datetime) -> DataFrame:
    """Return the split, label and features for each customer with an order before the cutoff."""
    orders = weight_by_line_count(
        models.staged(ORDERS, ORDER_FACT_COLUMNS).filter(
            f"order_date < {literal(end)}"
        ),
        models.staged(ORDER_ITEMS, ["order_id"]),
    )
    before_cutoff = f"FILTER (WHERE order_date < {literal(cutoff)})"
    buyers = aggregate_by(
        orders,
        ["customer_id"],
        churned=f"max(order_date) < {literal(cutoff)}",
        orders=f"count(*) {before_cutoff}",
        orders_90d=f"count_if({in_last_days('order_date', 90, cutoff)}) {before_cutoff}",
        discounted=f"count_if({IS_DISCOUNTED}) {before_cutoff}",
        spend=f"sum({ORDER_NET}) {before_cutoff}",
        lines=f"sum(weight) {before_cutoff}",
        days_since_order=days_until(f"max(order_date) {before_cutoff}", cutoff),
        days_since_first_order=days_until("min(order_date)", cutoff),
    ).filter("orders > 0")

    payments = models.staged(
        TRANSACTIONS, ["customer_id", "transaction_date", "payment_status"]
    )
    payment_features = aggregate_by(
        payments.filter(f"transaction_date < {literal(cutoff)}"),
        ["customer_id"],
        failed_share=f"count_if({has_status('failed')}) / count(*)",
    )
    events = models.staged(
        CLICKSTREAM, ["customer_id", "event_timestamp", "event_type"]
    )
    is_recent = in_last_days("event_timestamp", 30, cutoff)
    clickstream_features = aggregate_by(
        events.filter(f"event_timestamp < {literal(cutoff)}"),
        ["customer_id"],
        days_since_event=days_until("max(event_timestamp)", cutoff),
        events_30d=f"count_if({is_recent})",
        carts_30d=f"count_if({is_recent} AND {is_event('add_to_cart')})",
    )
    matched_buyers = buyers.join(models.staged(CUSTOMERS, []), "customer_id")
    return project(
        left_join_all(
            matched_buyers, [payment_features, clickstream_features], "customer_id"
        ),
        "customer_id",
        "churned",
        split="IF(md5(customer_id) < '4', 'test', 'train')",
        **_FEATURES,
    )


def fit_churn(examples: DataFrame) -> str:
    """Fit a logistic regression to materialized examples and return its SQL scoring expression."""
    num_churned, num_buyers = examples.selectExpr(
        "count_if(churned)", "count(*)"
    ).first()
    if num_churned in (0, num_buyers):
        # A classifier needs both classes, so fall back to the Laplace-smoothed base rate.
        return literal((num_churned + 1) / (num_buyers + 2))

    assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    # With so few features, reweighted least squares needs far fewer passes than L-BFGS.
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=_REGULARIZATION
    )
    model = regression.fit(
        assembler.transform(derive(examples, label="double(churned)"))
    )
    # Round the coefficients, as their last digits depend on the merge order of partial sums.
    intercept, *weights = (
        round(float(w), 5) for w in (model.intercept, *model.coefficients)
    )
    terms = (
        f"{literal(w)} * {name}" for w, name in zip(weights, _FEATURES, strict=True)
    )
    return f"1 / (1 + exp(-({literal(intercept)} + {' + '.join(terms)})))"
