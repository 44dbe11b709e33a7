"""Test reports against hand-calculated cases, each covering a boundary value, a tie and a null."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from patronlens.clock import month_start
from patronlens.graph.identities import visitor_identity_graph
from patronlens.models import features
from patronlens.models.catalog import Models
from patronlens.operators.frames import create_literal_df
from patronlens.plans.publishing import customer_history_backfill
from patronlens.reports import commerce, escalations, executive, risk, segmentation
from tests.shops import (
    NOW,
    ago,
    customer,
    make_event,
    make_order_item,
    make_order,
    make_payment,
    make_segment,
)

TICK = timedelta(microseconds=1)
MAY = date(2025, 5, 1)
JUNE = date(2025, 6, 1)
JULY = date(2025, 7, 1)
JUNE_RUN = month_start(NOW, 1)


def rows(df, columns="*", where="true"):
    records = list(map(tuple, df.filter(where).select(*columns.split()).collect()))
    return sorted(records, key=lambda row: [(value is None, value) for value in row])


def make_campaign_message(message_id, customer_id, **values):
    ids = {"campaign_response_id": message_id, "customer_id": customer_id}
    return {**ids, "campaign_id": "spring", "sent_at": ago(days=20), **values}


def make_chargeback(transaction_id, customer_id, timestamp, amount=0, **values):
    values = {"payment_status": "chargeback", "amount": Decimal(amount), **values}
    return make_payment(transaction_id, customer_id, timestamp, **values)


OFFER_COLUMN = "recommended_offer_type"

# Each case is (overrides to a no-activity customer profile, output column, expected value).
PERSONALIZATION_CASES = [
    ({}, OFFER_COLUMN, "new_arrival"),
    (
        {"discount_ratio": 0.7, "top_category_1_score": 1.0},
        OFFER_COLUMN,
        "discount_offer",
    ),
    ({"discount_ratio": 0.6999999999}, OFFER_COLUMN, "discount_offer"),
    ({"discount_ratio": 0.699999999}, OFFER_COLUMN, "new_arrival"),
    ({"top_category_1_score": 0.5}, OFFER_COLUMN, "category_recommendation"),
    ({"cart_abandon_rate": 0.6, "churn_risk_score": 99}, OFFER_COLUMN, "cart_recovery"),
    (
        {"churn_risk_score": 70, "customer_value_score": 75},
        OFFER_COLUMN,
        "winback_offer",
    ),
    ({"customer_value_score": 75}, OFFER_COLUMN, "loyalty_reward"),
    ({}, "recommended_channel", "email"),
    (
        {"preferred_campaign_type": "sms", "email_click_rate": 1},
        "recommended_channel",
        "sms",
    ),
    ({"email_click_rate": 0.1, "sessions_last_7d": 5}, "recommended_channel", "email"),
    ({"email_click_rate": 0.09, "sessions_last_7d": 5}, "recommended_channel", "push"),
    ({}, "recommended_send_time", "10:00-12:00"),
    ({"time_of_day_preference": "evening"}, "recommended_send_time", "18:00-21:00"),
    ({"avg_price_point": 200}, "price_segment", "premium"),
    ({"avg_price_point": 199.99}, "price_segment", "mid"),
    ({"avg_price_point": 50}, "price_segment", "value"),
    ({"discount_ratio": 0.4}, "discount_sensitivity", "medium"),
    ({"discount_ratio": 0.09}, "discount_sensitivity", "none"),
    ({"email_click_rate": 0.3}, "email_engagement_tier", "highly_engaged"),
    ({"email_click_rate": 0.05}, "email_engagement_tier", "low_engaged"),
    ({"orders_last_90d": 10}, "purchase_frequency_tier", "very_frequent"),
    ({"orders_last_90d": 4}, "purchase_frequency_tier", "occasional"),
    ({}, "purchase_frequency_tier", "inactive"),
]


def test_offers_and_tiers(spark, shop):
    baseline_df = Models(spark, shop(customers=[customer("a")])).profile(
        features.PERSONALIZATION_INPUT
    )
    defaults = baseline_df.first().asDict()
    profiles = [
        (defaults | overrides | {"customer_id": f"{index:02}"}).values()
        for index, (overrides, _, _) in enumerate(PERSONALIZATION_CASES)
    ]
    schema = ", ".join(map(" ".join, baseline_df.dtypes))
    actual = features.personalization_features(
        create_literal_df(spark, schema, profiles)
    ).collect()
    for row, (overrides, column, expected) in zip(
        sorted(actual), PERSONALIZATION_CASES, strict=True
    ):
        assert row[column] == expected, overrides


def test_value_score_trend(spark, shop):
    orders = [
        make_order(
            "o1",
            "a",
            5000,
            order_date=JUNE_RUN - timedelta(days=7),
            _loaded_at=JUNE_RUN,
        ),
        make_order(
            "o2",
            "b",
            5000,
            order_date=JUNE_RUN - timedelta(days=7),
            _loaded_at=JUNE_RUN + TICK,
        ),
        make_order("o3", "b", 5000, order_date=None, _loaded_at=None),
    ]
    trend_df = executive.value_score_trend(
        spark,
        shop(customers=[customer("a"), customer("b", is_active=False)], orders=orders),
    )
    assert rows(trend_df, where="cutoff_date >= '2025-05-01'") == [
        (MAY, 0, 2, 1, 0),
        (JUNE, 0, 1, 0, 0),
        (JUNE, 50, 1, 1, 25 + 2.5 + 30),
        (JULY, 40, 2, 1, 12.5 + 2.5 + 30),
    ]


def test_churn_risk_heatmap(spark, shop):
    # Churn risk is 50 with no activity. One old, discounted order raises it to exactly 70.
    customers = [
        customer("a", loyalty_tier="gold"),
        customer("b", loyalty_tier="gold"),
        customer("c"),
    ]
    old_order = make_order(
        "o1", "a", order_date=ago(days=181), discount_amount=Decimal(1)
    )
    data_dir = shop(
        customers=[*customers, customer("d", is_active=False)], orders=[old_order]
    )
    assert rows(
        executive.churn_risk_heatmap(spark, data_dir), where="tenure_band IS NULL"
    ) == [
        ("tier", None, "gold", 2, 60, 60, 1, 99),
        ("tier", None, None, 1, 50, 50, 0, 0),
        ("total", None, None, 3, pytest.approx(170 / 3), 50, 1, 99),
    ]


def test_acquisition_channel_performance(spark, shop):
    customers = [
        customer("a"),
        customer("b", is_active=False),
        customer("c", signup_date=None),
    ]
    orders = [
        make_order("o1", "a", order_date=datetime(2024, 1, 5)),
        make_order("o2", "a", order_date=datetime(2024, 1, 5)),
        make_order("o3", "b", order_date=datetime(2023, 12, 31, 23, 59)),
        make_order("o4", "b", order_status="returned"),
        make_order("o5", "stranger"),
    ]
    report_df = executive.acquisition_channel_performance(
        spark, shop(customers=customers, orders=orders)
    )
    assert rows(report_df) == [
        (None, 2024, 2, 2, 1, 0.5, 300, 150, (4 - 1) / 2),
        (None, None, 1, 0, 0, 0, 0, 0, None),
    ]


def test_cohort_lifetime_value(spark, shop):
    june = datetime(2025, 6, 1)
    dates = {"a1": june - TICK, "a2": june, "a3": june, "b1": june - TICK, "b2": None}
    orders = [
        make_order(order_id, order_id[0], order_date=ts)
        for order_id, ts in dates.items()
    ]
    assert rows(executive.cohort_lifetime_value(spark, shop(orders=orders))) == [
        (MAY, 0, 2, 200, 1, 100),
        (MAY, 1, 1, 200, 0.5, 200),
    ]


def make_tier_changes():
    """Return versions where silver wins a's tie-break at the June run and b drops out just after."""
    return [
        customer("a"),
        customer("a", loyalty_tier="gold", _loaded_at=JUNE_RUN),
        customer("a", loyalty_tier="silver", _loaded_at=JUNE_RUN),
        customer("b"),
        customer("b", email=None, _loaded_at=JUNE_RUN + TICK),
    ]


def test_loyalty_tier_migration(spark, shop):
    migrations_df = executive.loyalty_tier_migration(
        spark, shop(customers=make_tier_changes())
    )
    assert rows(migrations_df, where="month >= '2025-06-01'") == [
        (JUNE, "UNKNOWN", "UNKNOWN", 1, 0.5),
        (JUNE, "UNKNOWN", "silver", 1, 0.5),
        (JULY, "UNKNOWN", "ABSENT", 1, 1),
        (JULY, "silver", "silver", 1, 1),
    ]


def test_revenue_by_tier_at_order_time(spark, shop):
    dates = {
        "a1": JUNE_RUN - TICK,
        "a2": JUNE_RUN,
        "b1": JUNE_RUN,
        "b2": JUNE_RUN + TICK,
    }
    orders = [
        make_order(order_id, order_id[0], order_date=ts)
        for order_id, ts in {**dates, "b3": None}.items()
    ]
    data_dir = shop(customers=make_tier_changes(), orders=orders)
    assert rows(executive.revenue_by_tier_at_order_time(spark, data_dir)) == [
        (JUNE, "ABSENT", 1, 1, 100),
        (JUNE, "UNKNOWN", 2, 2, 200),
        (JUNE, "silver", 1, 1, 100),
    ]


def test_customer_history_backfill(spark, shop):
    history_df = customer_history_backfill(spark, shop(customers=make_tier_changes()))
    assert rows(history_df, "customer_id version valid_from valid_to loyalty_tier") == [
        ("a", 1, ago(days=365), JUNE_RUN, None),
        ("a", 2, JUNE_RUN, None, "silver"),
        ("b", 1, ago(days=365), JUNE_RUN + timedelta(days=1), None),
    ]


def write_fraud_dataset(shop):
    """Write a dataset where a, b and c each have a chargeback and only c has a night payment."""
    payments = [
        make_chargeback("t1", "b", ago(days=30), 10),
        make_chargeback("t2", "a", ago(days=30), 10),
        make_payment("t3", "a", None, amount=Decimal(99)),
        make_chargeback("t4", "c", ago(days=30) - TICK, 99),
        make_chargeback("t5", "stranger", NOW),
    ]
    return shop(customers=list(map(customer, "abcd")), transactions=payments)


def test_fraud_review_queue(spark, shop):
    queue_df = risk.fraud_review_queue(spark, write_fraud_dataset(shop))
    assert rows(
        queue_df, "queue_position customer_id risk_tier amount_30d reasons"
    ) == [
        (1, "c", "MEDIUM", 0, ["has_chargeback_flag", "high_night_activity_flag"]),
        (2, "a", "LOW", 10, ["has_chargeback_flag"]),
        (3, "b", "LOW", 10, ["has_chargeback_flag"]),
    ]


def test_fraud_signal_overlap(spark, shop):
    pairs = rows(risk.fraud_signal_overlap(spark, write_fraud_dataset(shop)))
    assert len(pairs) == 28
    assert [pair for pair in pairs if pair[-1] is not None] == [
        (
            "has_chargeback_flag",
            "has_chargeback_flag",
            3,
            3,
            3,
            0,
            pytest.approx(4 / 3),
        ),
        (
            "has_chargeback_flag",
            "high_night_activity_flag",
            3,
            1,
            1,
            0,
            pytest.approx(4 / 3),
        ),
        ("high_night_activity_flag", "high_night_activity_flag", 1, 1, 1, 0, 4),
    ]


def test_device_risk_patterns(spark, shop):
    payments = [
        make_payment(
            f"{device}{n}", f"c{n}", ago(days=30), device_id=device, amount=Decimal(1)
        )
        for device, customer_count in (("four", 4), ("five", 5), ("six", 6), (None, 9))
        for n in range(customer_count)
    ]
    payments += [
        make_payment("old", "c9", ago(days=30) - TICK, device_id="five"),
        make_chargeback("alone", "c0", ago(hours=1), device_id="own"),
    ]
    assert rows(risk.device_risk_patterns(spark, shop(transactions=payments))) == [
        (1, 1, 1, 0, 1, 0, 0, 1, 1),
        (4, 7, 3, 1, 15, 15, 0, 0, 0),
    ]


def test_chargeback_trend(spark, shop):
    payments = [
        make_chargeback("t1", "a", JUNE_RUN, 10),
        make_payment("t2", "a", JUNE_RUN),
    ]
    payments.append(make_chargeback("t3", "a", None))
    trend_df = risk.chargeback_trend(spark, shop(transactions=payments))
    assert rows(
        trend_df, where="string(date_day) IN ('2025-06-01', '2025-06-30', '2025-07-01')"
    ) == [
        (JUNE, None, 2, 1, 10, 2, 1, 0.5),
        (date(2025, 6, 30), None, 0, 0, 0, 2, 1, 0.5),
        (JULY, None, 0, 0, 0, 0, 0, None),
    ]


def test_transaction_risk_signals(spark, shop):
    payments = [
        make_payment("t1", "a", ago(days=30) - TICK, card_bin="1"),
        make_payment(
            "t2", "a", ago(days=30), card_bin="2", device_id="d", amount=Decimal(300)
        ),
        make_payment(
            "t3", "a", NOW, card_bin="3", geo_country="US", amount=Decimal("300.01")
        ),
        make_payment("t4", "a", NOW),
    ]
    signals_df = risk.transaction_risk_signals(spark, shop(transactions=payments))
    assert rows(signals_df.drop("customer_id", "transaction_date")) == [
        ("t1", 1, 0, None, None, 1),
        ("t2", 2, 0, 1, 1, 1),
        ("t3", 2, 1, None, 30 * 86_400, 1),
        ("t4", 2, 1, None, 0, 1),
    ]


def test_risk_escalation_alerts(spark, shop):
    versions = [
        make_chargeback("t1", "a", None, _loaded_at=ago(days=10)),
        make_payment("t1", "a", None, _loaded_at=ago(days=8)),
        make_chargeback("t1", "a", None, _loaded_at=ago(days=5) + TICK),
        make_payment("t1", "a", None, _loaded_at=ago(days=5) + TICK),
        make_chargeback("t2", "b", None, _loaded_at=None),
    ]
    data_dir = shop(customers=[customer("a"), customer("b")], transactions=versions)
    assert rows(escalations.risk_escalation_alerts(spark, data_dir)) == [
        (ago(days=days_ago).date(), "a", "NORMAL", "LOW", 1, ["has_chargeback_flag"])
        for days_ago in (10, 4)
    ]


def test_rule_based_segmentation(spark, shop):
    # With no activity, value is 0 and churn risk is 50. One order of 100 yesterday makes value 28.1.
    data_dir = shop(
        customers=[customer("a"), customer("b"), customer("c", is_active=False)],
        orders=[make_order("o1", "b")],
        segments=[
            make_segment(0, 0, 10, 49),
            make_segment(1, 0, 0, 50),
            make_segment(2, 0, 28, 100),
        ],
    )
    assignments_df = segmentation.segment_assignment(spark, data_dir)
    assert rows(
        assignments_df, "customer_id matching_segments segment_id channels"
    ) == [
        ("a", 2, 1, ["email", " sms", ""]),
        ("b", 0, None, None),
    ]
    distribution_df = segmentation.segment_distribution(spark, data_dir)
    assert rows(
        distribution_df, "segment_id customers contested total_revenue customer_share"
    ) == [
        (1, 1, 1, 0, 0.5),
        (None, 1, 0, 100, 0.5),
    ]


def test_rfm_heatmap(spark, shop):
    orders = [
        make_order("a1", "a", order_date=datetime(2025, 6, 1)),
        make_order("b1", "b", 50, order_date=datetime(2025, 6, 2) - TICK),
        make_order("b2", "b", 50, order_date=None),
        make_order("c1", "c", 101, order_date=datetime(2025, 6, 2)),
        make_order("d1", "d", order_date=None),
    ]
    data_dir = shop(customers=list(map(customer, "abcd")), orders=orders)
    assert rows(segmentation.rfm_heatmap(spark, data_dir)) == [
        (1, 1, 1, 1, 100, 1),
        (1, 4, 1, 1, 100, 2),
        (4, 1, 4, 1, 101, 1),
    ]


def test_order_payment_reconciliation(spark, shop):
    orders = [make_order(order_id, "a") for order_id in ("exact", "short", "unpaid")]
    paid_amounts = [
        ("exact", "50"),
        ("exact", "50"),
        ("short", "99.99"),
        ("back", "1"),
        ("lost", "2"),
    ]
    payments = [
        make_payment(f"t{index}", "b", NOW, order_id=order_id, amount=Decimal(amount))
        for index, (order_id, amount) in enumerate([*paid_amounts, (None, "3")])
    ]
    orders.append(make_order("back", "a", order_status="returned"))
    data_dir = shop(orders=orders, transactions=payments)
    assert rows(commerce.order_payment_reconciliation(spark, data_dir)) == [
        ("back", "overpaid", 0, 1, 1, 1),
        ("lost", "no_order", None, 2, 1, None),
        ("short", "underpaid", 100, Decimal("99.99"), 1, Decimal("-0.01")),
        ("unpaid", "unpaid", 100, 0, 0, -100),
    ]


def test_product_margin_by_month(spark, shop):
    # Neither version has a load timestamp, so the row comparison tie-break picks the higher cost.
    versions = [
        {"product_id": "p", "product_name": "P", "cost_price": Decimal(c)}
        for c in (3, 1)
    ]
    items = [
        make_order_item("o1", "p", quantity=2, line_total=Decimal(8)),
        make_order_item("o1", "x"),
        make_order_item("o2", "p"),
    ]
    orders = [make_order("o1", "a"), make_order("o2", "a", order_date=None)]
    data_dir = shop(products=versions, orders=orders, order_items=items)
    assert rows(commerce.product_margin_by_month(spark, data_dir)) == [
        (JUNE, "UNKNOWN", "UNKNOWN", 1, 1, 1, 0, 0, 0, 0),
        (JUNE, None, None, 1, 1, 2, 8, 6, 2, 25),
    ]


def test_visitor_identity_graph(spark, shop):
    emails = {"a": "x@shop.example", "b": "X@shop.example", "c": "none", "d": "none"}
    visits = [("b", "c"), (None, "c"), ("", "lone"), ("c", "")]
    data_dir = shop(
        customers=[
            customer(customer_id, email=email) for customer_id, email in emails.items()
        ],
        clickstream=[
            make_event(f"e{n}", customer_id, NOW, anonymous_id=browser_id)
            for n, (customer_id, browser_id) in enumerate(visits)
        ],
    )
    assert rows(visitor_identity_graph(spark, data_dir)) == [
        ("browser", "c", "a", 2, 1, 2),
        ("browser", "lone", None, 0, 1, 1),
        ("customer", "a", "a", 2, 1, 2),
        ("customer", "b", "a", 2, 1, 2),
        ("customer", "c", "c", 1, 0, 1),
        ("customer", "d", "d", 1, 0, 0),
    ]
